"""Report tests with hand-computed results, covering nulls, ties and boundary values."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from cordon.functions.stats import to_cents
from cordon.operators import (
    compliance,
    demand,
    fraud_patterns,
    quality,
    reports,
    revenue,
    traffic,
)
from cordon.operators.occupancy import daily_occupancy
from cordon.queries import upkeep
from tests.building import (
    NOON,
    make_classified_trips,
    make_df,
    trip,
    trips,
    write_archive,
    zone,
    zones,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def payments(spark):
    cases = [
        (161, 10.0, 15.0, 2.5),
        (161, 20.0, 30.0, 0.0),
        (161, 10.0, None, 0.0),
        (162, 10.0, 12.0, None),
        (163, 0.0, 5.0, 2.5),
        (164, -10.0, -12.5, -2.5),
        (None, 10.0, 10.0, 0.0),
        (4, 8.0, 14.0, 0.0),
    ]
    columns = ["pickup_loc", "fare", "total_amount", "congestion_surcharge"]
    return trips(
        spark, [trip(**dict(zip(columns, case, strict=True))) for case in cases]
    )


def test_null_surcharges_lower_compliance_rate(payments):
    assert collect_sorted_rows(reports.leakage_stats(payments)) == [(8, 2, 25.0)]
    assert collect_sorted_rows(reports.leakage_stats(payments.limit(0))) == [
        (0, None, None)
    ]


def test_missing_surcharge_ranking_excludes_null_surcharges_and_breaks_ties_nulls_last(
    payments,
):
    assert list(map(tuple, reports.top_missing_surcharge_locs(payments).collect())) == [
        (161, 2),
        (4, 1),
        (164, 1),
    ]


def test_implied_tip_is_mean_of_per_trip_ratios(payments):
    assert_same_rows(
        collect_sorted_rows(reports.tip_stats(payments)), [(1, 2.5 / 7, 7.25, 25.0)]
    )


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 1.0), (2, None), (3, 5.0), (4, 4.0)], (3, 0.8386278693775346)),
        ([], (0, None)),
        ([(1, 1.0)], (1, None)),
        ([(count, 0.1) for count in range(50)], (50, None)),
    ],
)
def test_correlation_is_null_when_undefined(spark, pairs, expected):
    daily_df = make_df(
        spark, pairs, {"trip_count": "bigint", "precipitation": "double"}
    ).repartition(7)
    assert_same_rows(collect_sorted_rows(demand.rain_elasticity(daily_df)), [expected])


def test_compliance_drop_equal_to_threshold_does_not_alert(spark):
    def make_daily_trips(vendor_id, day_offset, paid_count, unpaid_count):
        pickup = NOON + timedelta(day_offset)
        return [
            trip(pickup, vendor_id=vendor_id, congestion_surcharge=amount)
            for amount in [2.5] * paid_count + [0.0] * unpaid_count
        ]

    rows = (
        make_daily_trips(1, 0, 7, 5)
        + make_daily_trips(1, 28, 2, 4)
        + make_daily_trips(2, 0, 8, 4)
        + make_daily_trips(2, 28, 2, 4)
        + make_daily_trips(6, 0, 9, 0)
        + make_daily_trips(6, 29, 0, 6)
    )
    alerts = compliance.compliance_drop_alerts(trips(spark, rows)).filter("alert")
    assert collect_sorted_rows(alerts.select("vendor_id", "date")) == [
        (2, date(2025, 2, 3))
    ]


def test_modal_surcharge_tie_resolves_to_lower_amount(spark):
    rows = [
        trip(congestion_surcharge=amount)
        for amount in (2.75, 2.75, 2.5, 2.5, 0.0, 0.0, 0.0, None, -2.5)
    ]
    result = compliance.lost_surcharge_revenue(trips(spark, rows))
    assert collect_sorted_rows(result) == [
        ("yellow", date(2025, 1, 1), 10.5, 2.5, 3, 1, 7.5, 10.0)
    ]


def test_equal_fraud_rates_share_rank_and_reason_ties_follow_rule_order(spark):
    rows = [
        trip(vendor_id=1, fare=2000.0),
        trip(vendor_id=1, trip_distance=0.0),
        trip(fare=2000.0),
        trip(vendor_id=6),
    ]
    ranking = fraud_patterns.vendor_ranking(make_classified_trips(spark, rows)).select(
        "vendor_id", "vendor_rank", "top_reason"
    )
    assert collect_sorted_rows(ranking) == [
        (1, 1, "Stationary Ride"),
        (2, 1, "High Fare"),
        (6, 3, None),
    ]


def test_refunds_cancel_charges_one_to_one(spark):
    rows = [
        trip(vendor_id=None, total_amount=total)
        for total in (10.0, 10.0, 10.0, -10.0, 7.0, -7.0, -7.0, 0.0, None)
    ]
    assert collect_sorted_rows(revenue.refund_netting(trips(spark, rows))) == [
        ("yellow", date(2025, 1, 1), 4, 3, 1, 20.0)
    ]


def test_fare_equal_to_upper_fence_is_not_an_outlier(spark):
    fares = [10.0, 10.0, 10.0, 11.0, 11.0, 11.0, 14.0, 14.01]
    outliers = revenue.route_fare_outliers(
        trips(spark, [trip(fare=fare) for fare in fares])
    )
    assert collect_sorted_rows(outliers.select("fare", "fence_cents")) == [
        (14.01, 1400)
    ]


def test_feed_gap_must_exceed_one_day(spark):
    pickups = [NOON, NOON + timedelta(1), NOON + timedelta(2, microseconds=1)]
    gaps = quality.vendor_feed_gaps(trips(spark, map(trip, pickups)))
    assert collect_sorted_rows(gaps.select("gap_start", "gap_end")) == [
        tuple(pickups[1:])
    ]


def test_profile_counts_distinct_large_ids_without_precision_loss(spark):
    profile = quality.profile_columns(
        trips(spark, [trip(vendor_id=2**60 + offset) for offset in range(3)]),
        ["vendor_id"],
    )
    assert profile.first().distinct_count == 3


def test_occupancy_carries_over_midnight_and_excludes_dropoff_time(spark):
    rows = [
        trip(datetime(2024, 12, 31, 23), dropoff_time=datetime(2025, 1, 3)),
        trip(datetime(2025, 1, 2, 8), seconds=3600),
        trip(datetime(2025, 1, 2, 9), seconds=1800),
        trip(seconds=None),
    ]
    assert collect_sorted_rows(daily_occupancy(trips(spark, rows), 2025, 2025)) == [
        (date(2025, 1, 1), 1, datetime(2025, 1, 1), 24.0),
        (date(2025, 1, 2), 2, datetime(2025, 1, 2, 8), 25.5),
    ]


def test_median_interpolates_for_even_row_count(spark):
    rows = [trip(seconds=seconds) for seconds in (600, 600, 1200, 6000, None)] + [
        trip(seconds=None, dropoff_loc=999)
    ]
    assert_same_rows(
        collect_sorted_rows(
            traffic.route_flow_matrix(
                make_classified_trips(spark, rows), zones(spark, [zone(161), zone(162)])
            )
        ),
        [
            (161, 162, "Middle", "Middle", 5, 5 / 6, 15.0),
            (161, 999, "Middle", None, 1, 1 / 6, None),
        ],
    )


def test_half_cents_round_away_from_zero_using_decimal_value(spark):
    half_cents_df = spark.range(-100_000, 100_000).selectExpr(
        "id", "double(string((id + 0.5) / 100)) AS dollars"
    )
    assert (
        half_cents_df.withColumn("cents", to_cents(col("dollars")))
        .filter("cents <> id + int(id >= 0)")
        .isEmpty()
    )
    amounts = [(1.005, 1.01), (-1.005, -1.01)]
    rows = [
        trip(fare=fare, total_amount=total, congestion_surcharge=None, tip_amount=None)
        for fare, total in amounts
    ]
    assert collect_sorted_rows(revenue.reconcile_totals(trips(spark, rows))) == [
        ("yellow", 2, "balanced", 2, 0)
    ]
    outliers = revenue.route_fare_outliers(
        trips(spark, [trip(fare=8.16)] * 7 + [trip(fare=8.165)])
    )
    assert collect_sorted_rows(outliers.select("fare", "fence_cents")) == [(8.165, 816)]


def test_reconciliation_handles_overflowing_amounts(spark):
    amounts = [(1e17, 25.5), (20.0, 1e300), (1e300, 1e300), (-9e16, 9e16), (1e15, 5.5)]
    trips_df = trips(
        spark,
        [
            trip(vendor_id=index, fare=fare, total_amount=total)
            for index, (fare, total) in enumerate(amounts)
        ],
    )
    assert collect_sorted_rows(
        revenue.reconcile_totals(trips_df).select("vendor_id", "verdict", "gap_cents")
    ) == [
        (0, "under", None),
        (1, "over", None),
        (2, "balanced", 0),
        (3, "over", None),
        (4, "under", -(10**17)),
    ]
    outliers = revenue.route_fare_outliers(trips_df.union(trips(spark, [trip()] * 12)))
    assert collect_sorted_rows(outliers.select("fare", "fence_cents")) == [
        (1e15, 2000),
        (1e17, 2000),
        (1e300, 2000),
    ]


def test_duplicates_are_tracked_across_more_than_64_files(spark):
    rows = [
        trip(source_file=f"file-{file_index:03d}", vendor_id=file_index % 64)
        for file_index in [*range(130), 129]
    ]
    duplicates = quality.duplicate_trips(trips(spark, rows)).filter("vendor_id < 3")
    assert collect_sorted_rows(
        duplicates.select("copies", "file_count", "first_file")
    ) == [
        (2, 2, "file-002"),
        (3, 3, "file-000"),
        (4, 3, "file-001"),
    ]


def test_cbd_fee_status_is_cross_tabulated_with_surcharge_status(spark):
    amounts = [(0.75, 2.5), (0.75, 2.5), (0.75, None), (None, 2.5), (-0.75, 0.0)]
    rows = [
        trip(cbd_congestion_fee=fee, congestion_surcharge=surcharge)
        for fee, surcharge in amounts
    ]
    result = compliance.second_fee_compliance(
        trips(spark, [*rows, trip(datetime(2024, 12, 31)), trip(None)])
    )
    assert collect_sorted_rows(result) == [
        ("yellow", date(2025, 1, 1), "paid", "paid", 2, 1.5, 60.0),
        ("yellow", date(2025, 1, 1), "paid", "unknown", 1, 0.75, 60.0),
        ("yellow", date(2025, 1, 1), "unknown", "paid", 1, None, 60.0),
        ("yellow", date(2025, 1, 1), "unpaid", "unpaid", 1, -0.75, 60.0),
    ]


def test_report_revision_uses_only_latest_file_version(spark, tmp_path):
    unpaid_trip = trip(congestion_surcharge=0.0)
    december_trip = trip(datetime(2025, 12, 1))
    initial_rows = [
        trip(),
        unpaid_trip,
        trip(datetime(2025, 2, 1)),
        trip(taxi_type="green"),
        trip(datetime(2024, 1, 1)),
    ]
    versions = [
        (1, unpaid_trip),
        (2, trip()),
        (2, trip()),
        (2, trip(fare=2000.0)),
        (1, december_trip),
    ]
    redelivered_rows = [
        row | {"delivered_at": datetime(2026, 1, day)} for day, row in versions
    ]
    data_dir = write_archive(tmp_path, initial_rows, redelivered_rows)
    revisions = {
        row[:3]: row[3:]
        for row in upkeep.report_revision_after_redelivery(spark, data_dir).collect()
    }
    assert revisions["leakage_stats", "", "total_zone_trips"] == (4, 4, 0, 5)
    assert revisions["leakage_stats", "", "compliance_rate"] == (75, 100, 25, 100)
    assert revisions["top_missing_surcharge_locs", "161", "missing_count"] == (
        1,
        None,
        None,
        None,
    )
    assert revisions["yearly_comparison", "2025|1|yellow", "trip_count"] == (2, 2, 0, 2)
    assert revisions["tip_stats", "12", "avg_fare"] == (None, None, None, 20)
