"""Tests for schema normalization, trip metrics and fraud rules, with hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from cordon import schemas
from cordon.functions.clock import slot_start
from cordon.operators import fraud, fraud_patterns
from cordon.operators.trips import normalize_trips, shift_years
from cordon.operators.zones import zone_trips
from cordon.settings import FraudLimits
from tests.building import as_published, make_classified_trips, make_df, trip, trips
from tests.comparing import assert_same_rows, collect_sorted_rows

# Each case is (seconds, miles, fare, expected minutes, expected speed, expected fraud reason).
FRAUD_CASES = [
    (1800, 5.0, 20.0, 30.0, 10.0, None),
    (3600, 65.0, 20.0, 60.0, 65.0, None),
    (3600, 66.0, 20.0, 60.0, 66.0, "Impossible Speed"),
    (60, 0.25, 5.0, 1.0, 15.0, None),
    (59.999999, 0.0, 0.0, 59.999999 / 60, 0.0, "Short Duration"),
    (30, 1.0, 1500.0, 0.5, 120.0, "Impossible Speed"),
    (0, 2.0, 5.0, 0.0, 0.0, "Short Duration"),
    (0, None, 5.0, 0.0, 0.0, "Short Duration"),
    (-1800, 5.0, 20.0, -30.0, -10.0, "Short Duration"),
    (-60, -5.0, 20.0, -1.0, 300.0, "Impossible Speed"),
    (1800, 0.0, 1500.0, 30.0, 0.0, "Stationary Ride"),
    (1800, 0.0, 0.0, 30.0, 0.0, None),
    (1800, 5.0, 1000.0, 30.0, 10.0, None),
    (1800, 5.0, 1000.01, 30.0, 10.0, "High Fare"),
    (1800, 5.0, -20.0, 30.0, 10.0, None),
    (None, 5.0, 20.0, None, None, None),
    (None, 5.0, 1500.0, None, None, "High Fare"),
]


def test_first_matching_rule_sets_fraud_reason(spark):
    rows = [
        trip(seconds=seconds, trip_distance=miles, fare=fare)
        for seconds, miles, fare, *_ in FRAUD_CASES
    ]
    result = make_classified_trips(spark, rows)
    columns = [
        "trip_distance",
        "fare",
        "duration_minutes",
        "speed_mph",
        "fraud_reason",
        "is_fraud",
    ]
    assert_same_rows(
        collect_sorted_rows(result.select(columns)),
        [(*case[1:], int(case[-1] is not None)) for case in FRAUD_CASES],
    )
    assert collect_sorted_rows(fraud.fraud_audit(result)) == collect_sorted_rows(
        fraud.flagged_trips(result)
    )
    assert fraud.fraud_count(result).first()[0] + fraud.clean_trips(
        result
    ).count() == len(rows)


def test_fraud_limits_and_rules_are_configurable(spark):
    trips_df = trips(spark, [trip(fare=20.0), trip(fare=-20.0)])
    custom_limits_df = fraud.classify_trips(trips_df, FraudLimits(max_fare=19))
    assert collect_sorted_rows(custom_limits_df.select("fare", "fraud_reason")) == [
        (-20.0, None),
        (20.0, "High Fare"),
    ]
    rules = [
        *fraud.build_fraud_rules(),
        fraud.FraudRule("Negative Fare", col("fare") < 0),
    ]
    custom_rules_df = fraud.classify_fraud(fraud.trip_metrics(trips_df), rules)
    assert collect_sorted_rows(custom_rules_df.select("fare", "fraud_reason")) == [
        (-20.0, "Negative Fare"),
        (20.0, None),
    ]


def test_durations_and_slots_use_wall_clock_time_across_dst_transitions(spark):
    rows = [
        trip(datetime(2025, 3, 9, 1, 50), dropoff_time=datetime(2025, 3, 9, 2, 31)),
        trip(datetime(2025, 3, 9, 1, 50), dropoff_time=datetime(2025, 3, 9, 3, 10)),
        trip(datetime(2025, 11, 2, 0, 50), dropoff_time=datetime(2025, 11, 2, 2, 15)),
    ]
    assert collect_sorted_rows(
        make_classified_trips(spark, rows).select(
            "duration_minutes", slot_start(col("dropoff_time"), 15)
        )
    ) == [
        (41.0, datetime(2025, 3, 9, 2, 30)),
        (80.0, datetime(2025, 3, 9, 3, 0)),
        (85.0, datetime(2025, 11, 2, 2, 15)),
    ]


def test_slot_length_must_evenly_divide_a_day():
    with pytest.raises(ValueError, match="7 minutes"):
        slot_start(None, 7)


def test_shift_years_preserves_time_of_day_and_clamps_leap_days(spark):
    pickups = [None, datetime(2024, 2, 29, 10, 0, 0, 1), datetime(2024, 3, 9, 2, 30)]
    shifted_df = shift_years(
        trips(spark, map(trip, pickups)), ["pickup_time"], 1
    ).select("pickup_time")
    assert collect_sorted_rows(shifted_df) == [
        (None,),
        (datetime(2025, 2, 28, 10, 0, 0, 1),),
        (datetime(2025, 3, 9, 2, 30),),
    ]


def test_normalize_trips_ignores_column_order_and_case(spark):
    row = trip(taxi_type="green")
    source_df = make_df(spark, [as_published(row)], schemas.get_service_schema("green"))
    source_df = source_df.select(
        [col(name).alias(name.upper()) for name in reversed(source_df.columns)]
    )
    assert collect_sorted_rows(normalize_trips(source_df, "green")) == [
        tuple(row[name] for name in schemas.TRIP_SCHEMA)
    ]


def test_normalize_trips_supports_new_service_via_column_mapping(spark):
    mapping = {name: name for name in schemas.get_column_mapping("yellow")} | {
        "fare": "tip_amount"
    }
    result = normalize_trips(trips(spark, [trip()]), "shuttle", mapping=mapping)
    assert collect_sorted_rows(result.select("taxi_type", "fare")) == [("shuttle", 3.0)]


def test_zone_filter_matches_pickup_or_dropoff(spark):
    routes = [(161, 162), (161, None), (None, 4), (1, 2), (1, None), (None, None)]
    trips_df = trips(
        spark,
        [
            trip(pickup_loc=pickup_loc, dropoff_loc=dropoff_loc)
            for pickup_loc, dropoff_loc in routes
        ],
    )
    assert_same_rows(
        collect_sorted_rows(zone_trips(trips_df).select("pickup_loc", "dropoff_loc")),
        routes[:3],
    )


def test_empty_rule_list_flags_no_trips(spark):
    metrics = fraud.trip_metrics(trips(spark, [trip(fare=2000.0)]))
    unflagged_df = fraud.classify_fraud(metrics, [])
    assert collect_sorted_rows(unflagged_df.select("is_fraud", "fraud_reason")) == [
        (0, None)
    ]
    assert fraud.fraud_audit(metrics, []).isEmpty()
    assert collect_sorted_rows(fraud_patterns.rule_overlap(metrics, [])) == [
        (1, 2000.0)
    ]
    assert fraud_patterns.vendor_ranking(unflagged_df, []).first().top_reason is None
