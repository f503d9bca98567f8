"""Tests for the models against exact solutions, held-out trips and injected effects."""

from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cordon import schemas
from cordon.models import (
    anomalies,
    counterfactual,
    forecast,
    predictors,
    regressions,
    rhythms,
)
from cordon.operators.rows import repeat_rows
from cordon.operators.zones import with_zone_flags
from cordon.queries import models
from cordon.session import materialize
from cordon.sources.archive import Archive
from tests.building import (
    NOON,
    make_classified_trips,
    make_df,
    trip,
    trips,
    zone,
    zones,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, select

TIMED_TRIP_FILTER = "trip_distance > 0 AND duration_minutes <= 180"


def area_under_curve(rows: list[tuple]) -> float:
    """Return the ROC AUC for rows ending in (label, risk), with unpaid trips as the positive class."""
    paid, unpaid = (
        np.array([risk for *_, label, risk in rows if label == outcome])
        for outcome in (0, 1)
    )
    return (np.sign(unpaid[:, None] - paid).mean() + 1) / 2


def test_risk_model_ranks_unpaid_trips_above_paid_trips(spark, data_dir, tmp_path):
    scored_df = models.unpaid_surcharge_risk(spark, data_dir, str(tmp_path))
    holdout_sql = """SELECT taxi_type, vendor_id, pickup_time, pickup_loc, dropoff_loc, (congestion_surcharge <= 0)::INTEGER
               FROM tolled WHERE pickup_time >= '2025-09-01'"""
    result = collect_sorted_rows(scored_df)
    assert_same_rows([row[:-1] for row in result], select(data_dir, holdout_sql))
    assert all(0 <= row[-1] <= 1 for row in result)
    assert area_under_curve(result) >= 0.7
    assert (tmp_path / "models" / "unpaid_risk" / "metadata").exists()


def test_duplicate_trips_count_toward_training_weights(spark):
    def make_duplicates(count, **overrides):
        trip_df = with_zone_flags(
            make_classified_trips(spark, [trip(**overrides)]),
            zones(spark, [zone(161), zone(162)]),
        )
        return repeat_rows(trip_df.withColumn("times", lit(count)), "times").drop(
            "copy"
        )

    train_df = make_duplicates(9000, congestion_surcharge=0.0).union(
        make_duplicates(1000)
    )
    risk_model = predictors.fit_unpaid_risk(train_df)
    duration_model = predictors.fit_trip_duration(train_df)
    assert predictors.score_unpaid_risk(
        risk_model, make_duplicates(1)
    ).first().risk == pytest.approx(0.9, abs=0.005)
    for model, pseudo_count in [(risk_model, 2), (duration_model, 1)]:
        final_stage = model.stages[-1]
        assert (
            final_stage.summary.predictions.agg(
                F.sum(final_stage.getWeightCol())
            ).first()[0]
            == 10_000 + pseudo_count
        )


def test_duration_model_outperforms_median_baseline(spark, data_dir):
    result = collect_sorted_rows(models.trip_duration_model(spark, data_dir))
    holdout_sql = f"""SELECT taxi_type, pickup_time, pickup_loc, dropoff_loc, trip_distance, duration_minutes
                FROM clean WHERE {TIMED_TRIP_FILTER} AND pickup_time >= '2025-09-01'"""
    assert_same_rows([row[:-1] for row in result], select(data_dir, holdout_sql))
    baseline_sql = f"SELECT median(duration_minutes) FROM clean WHERE {TIMED_TRIP_FILTER} AND pickup_time < '2025-09-01'"
    [(median,)] = select(data_dir, baseline_sql)
    actual, predicted = np.array([row[-2:] for row in result]).T
    assert predicted.min() > 0
    assert np.abs(actual - predicted).mean() <= 0.65 * np.abs(actual - median).mean()


def test_predictors_handle_unseen_and_null_values_with_empty_training_data(spark):
    rows = [
        trip(),
        trip(pickup_loc=None, dropoff_loc=-7, vendor_id=None, trip_distance=1e-9),
    ]
    trips_df = with_zone_flags(
        make_classified_trips(spark, rows), zones(spark, [zone(161), zone(162)])
    )
    risks_df = predictors.score_unpaid_risk(
        predictors.fit_unpaid_risk(trips_df.limit(0)), trips_df
    )
    assert [row.risk for row in risks_df.collect()] == pytest.approx([0.5, 0.5])
    durations_df = predictors.predict_trip_duration(
        predictors.fit_trip_duration(trips_df.limit(0)), trips_df
    )
    assert [row.predicted_minutes > 0 for row in durations_df.collect()] == [True, True]


def test_fare_model_matches_least_squares_fit(spark, any_dir):
    groups = select(
        any_dir,
        f"""SELECT taxi_type, year(pickup_date), list([1, trip_distance, duration_minutes, fare]) FROM clean
            WHERE {TIMED_TRIP_FILTER} AND ratecodeid = 1 AND fare > 0 AND year(pickup_date) IN (2024, 2025) GROUP BY ALL""",
    )
    expected = []
    for service, year, rows in groups:
        features = np.array(rows)[:, :3]
        fares = np.array(rows)[:, 3]
        coefs = np.linalg.lstsq(features, fares)[0]
        expected.append(
            (
                service,
                year,
                len(rows),
                *coefs.tolist(),
                float(np.sqrt(np.mean((features @ coefs - fares) ** 2))),
            )
        )
    assert_same_rows(collect_sorted_rows(models.fare_model(spark, any_dir)), expected)


def test_fare_model_recovers_coefficients_unless_features_are_collinear(spark):
    def make_trip(service, miles, minutes):
        return trip(
            seconds=60 * minutes,
            taxi_type=service,
            trip_distance=miles,
            fare=3 + 1.7 * miles + 0.7 * minutes,
        )

    rows = [
        make_trip("yellow", *features)
        for features in [(1.1, 7), (2.3, 9), (4.9, 31), (0.7, 13)]
    ]
    rows += [make_trip("green", 0.1 * minutes, minutes) for minutes in (7, 11, 23, 29)]
    assert_same_rows(
        collect_sorted_rows(
            regressions.fit_fare_model(make_classified_trips(spark, rows))
        ),
        [
            ("yellow", 2025, 4, 3.0, 1.7, 0.7, 0.0),
            ("green", 2025, 4, None, None, None, None),
        ],
    )


def test_rain_regression_matches_dummy_variable_least_squares(spark, data_dir):
    days = select(
        data_dir,
        """SELECT date, ln(1 + max(precipitation)), ln(any_value(n)) FROM rain
           JOIN (SELECT pickup_date AS date, count(*) AS n FROM clean WHERE pickup_month = file_month GROUP BY ALL)
           USING (date) WHERE precipitation >= 0 GROUP BY date""",
    )
    features = [
        [log_rain, *np.eye(7)[day.weekday()], *np.eye(12)[day.month - 1]]
        for day, log_rain, _ in days
    ]
    coefficient = float(
        np.linalg.lstsq(features, [log_demand for *_, log_demand in days])[0][0]
    )
    assert_same_rows(
        collect_sorted_rows(models.rain_demand_regression(spark, data_dir)),
        [(len(days), coefficient)],
    )


@pytest.mark.parametrize("day_count", [0, 1, 70])
def test_rain_coefficient_is_null_when_collinear_with_calendar_effects(
    spark, day_count
):
    days = [date(2025, 1, 1) + timedelta(offset) for offset in range(day_count)]
    daily_df = make_df(
        spark,
        [(day, day.day) for day in days],
        {"date": "date", "trip_count": "bigint"},
    )
    rain_df = make_df(
        spark,
        [(day, 0.3 * day.weekday()) for day in days],
        {"date": "date", "precipitation": "double"},
    )
    assert collect_sorted_rows(
        regressions.fit_rain_demand_regression(daily_df, rain_df)
    ) == [(day_count, None)]


def test_forecast_outperforms_seasonal_naive_baseline_without_lookahead(
    spark, data_dir
):
    counts = Counter(select(data_dir, "SELECT pickup_loc, pickup_date FROM clean"))
    result = collect_sorted_rows(models.daily_demand_forecast(spark, data_dir))
    locations = sorted(select(data_dir, "SELECT locationid FROM taxi_zones"))
    grid = [(loc, date(2025, 9, day)) for (loc,) in locations for day in range(1, 29)]
    assert [row[:3] for row in result] == [(*key, counts[key]) for key in grid]
    actual, predicted = np.array([row[2:] for row in result]).T
    baseline = np.array(
        [counts[loc, date(2025, 8, 25 + day.weekday())] for loc, day in grid]
    )
    assert predicted.min() >= 0
    assert np.linalg.norm(actual - predicted) <= 0.9 * np.linalg.norm(actual - baseline)

    archive = Archive(spark, data_dir)
    history_df = archive.clean_trips().filter("pickup_time < '2025-09-01'")
    history_only = collect_sorted_rows(
        forecast.daily_demand_forecast(history_df, archive.zones(), date(2025, 9, 1))
    )
    assert [row[3] for row in history_only] == pytest.approx(predicted)


def forecast_means(spark, daily_counts: dict[tuple[int, int], int]) -> dict[int, float]:
    """Return the mean forecast per location, given trip counts keyed by (location, days before forecast start)."""
    start = datetime(2025, 9, 1)
    rows = [
        (loc, start - timedelta(lag), count)
        for (loc, lag), count in daily_counts.items()
    ]
    history_df = make_df(
        spark,
        rows,
        {"pickup_loc": "bigint", "pickup_time": "timestamp_ntz", "times": "bigint"},
    )
    zones_df = zones(spark, map(zone, {loc for loc, _ in daily_counts}))
    result = forecast.daily_demand_forecast(
        repeat_rows(history_df, "times"), zones_df, start.date()
    )
    return dict(result.groupBy("locationid").avg("forecast_trips").collect())


def test_forecast_tracks_recent_demand_for_location_with_four_weeks_of_history(spark):
    established = {(161, lag): 2000 for lag in range(1, 501)}
    new = {(4, lag): 500 for lag in range(1, 29)}
    assert forecast_means(spark, established | new) == pytest.approx(
        {161: 2000, 4: 500}, rel=0.12
    )


def test_prior_year_level_shift_is_weighted_by_prior_year_volume(spark):
    def get_mean_forecast(prior_year_level: int) -> float:
        prior_year_counts = {
            (161, lag): prior_year_level * (2 if lag <= 364 else 1)
            for lag in range(337, 500)
        }
        return forecast_means(
            spark, prior_year_counts | {(161, lag): 100 for lag in range(1, 200)}
        )[161]

    sparse, just_under, just_over, full = map(get_mean_forecast, (1, 24, 26, 100))
    assert sparse < 101 < just_under < just_over < just_under + 5 < 190 < full <= 200


def test_old_trips_contribute_to_forecast(spark):
    assert forecast_means(spark, {(161, 1): 7, (4, 600): 7})[4] > 0


def test_forecast_is_zero_without_history(spark, empty_dir):
    assert {
        row.forecast_trips
        for row in models.daily_demand_forecast(spark, empty_dir).collect()
    } == {0.0}


def test_each_location_is_assigned_to_nearest_centroid(spark, any_dir):
    pickup_hours = dict(
        select(
            any_dir,
            """SELECT pickup_loc, list(hour(pickup_time)) FROM clean
               WHERE pickup_loc IS NOT NULL AND pickup_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 30""",
        )
    )
    locations, counts, labels, distances = map(
        np.array,
        zip(*collect_sorted_rows(models.location_profile_clusters(spark, any_dir))),
    )
    assert dict(zip(locations, counts, strict=True)) == {
        loc: len(hours) for loc, hours in pickup_hours.items()
    }
    cluster_ids = np.unique(labels)
    assert [
        locations[labels == cluster_id].min() for cluster_id in cluster_ids
    ] == list(cluster_ids)
    assert len(cluster_ids) == 4

    profiles = (
        np.array([np.bincount(pickup_hours[loc], minlength=24) for loc in locations])
        / counts[:, None]
    )
    centroids = np.array(
        [profiles[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    distance_matrix = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(locations)), np.searchsorted(cluster_ids, labels)]
    )
    assert distances == pytest.approx(distance_matrix.min(axis=1))
    assert (distances**2).sum() <= 0.7 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize(
    ("busy_hours", "expected"), [([8, 8, 8], [1, 1, 1]), ([8, 20, 8], [1, 2, 1])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, busy_hours, expected):
    rows = [
        trip(NOON.replace(hour=hour), pickup_loc=loc)
        for loc, hour in enumerate(busy_hours, start=1)
    ]
    result = rhythms.cluster_location_profiles(trips(spark, rows), min_trips=1)
    assert collect_sorted_rows(result) == [
        (loc, 1, cluster, 0.0) for loc, cluster in enumerate(expected, start=1)
    ]


def test_injected_fraud_missed_by_rules_is_flagged_as_anomalous(spark):
    def make_trip(
        miles,
        minutes,
        fare_multiplier=1.0,
        tip_share=0.2,
        unexplained_amount=0.0,
        **overrides,
    ):
        fare = round((3 + 3.5 * miles) * fare_multiplier, 2)
        tip = round(tip_share * fare, 2)
        amounts = {
            "fare": fare,
            "tip_amount": tip,
            "total_amount": fare + tip + 2.5 + unexplained_amount,
        }
        return trip(seconds=60 * minutes, trip_distance=miles, **amounts, **overrides)

    rng = np.random.default_rng(0)
    normal_trips = [
        make_trip(miles, miles * rng.uniform(4, 7)) for miles in rng.uniform(2, 4, 600)
    ]
    fraud_by_signal = {
        "fare_for_distance": make_trip(3, 16, fare_multiplier=4, vendor_id=11),
        "time_for_distance": make_trip(3, 170, vendor_id=12),
        "distance_for_route": make_trip(25, 130, vendor_id=13),
        "tip_share": make_trip(3, 16, tip_share=5, vendor_id=14),
        "unexplained_total": make_trip(3, 16, unexplained_amount=40, vendor_id=15),
    }
    null_trip = dict.fromkeys(schemas.TRIP_SCHEMA) | {
        "taxi_type": "yellow",
        "vendor_id": 16,
    }
    trips_df = make_classified_trips(
        spark, [*normal_trips, *fraud_by_signal.values(), null_trip]
    )
    baselines = materialize(anomalies.fit_baselines(trips_df), "norms")
    scored_rows = anomalies.score_trips(trips_df, baselines).collect()
    detected = {
        row.main_signal: (row.vendor_id, row.fraud_reason)
        for row in scored_rows
        if row.is_anomaly
    }
    assert detected == {
        signal: (row["vendor_id"], None) for signal, row in fraud_by_signal.items()
    }
    assert sum(row.is_anomaly for row in scored_rows) == len(fraud_by_signal)
    assert [
        (row.anomaly_score, row.main_signal)
        for row in scored_rows
        if row.vendor_id == 16
    ] == [(0.0, None)]
    outlier_df = anomalies.score_trips(
        make_classified_trips(spark, [make_trip(3, 16, unexplained_amount=-1e12)]),
        baselines,
    )
    assert np.isfinite(outlier_df.first().anomaly_score)


def test_small_peer_groups_fall_back_to_broader_baseline(spark):
    def make_trip(miles, **overrides):
        fare = overrides.pop("fare", round(3 + 3.5 * miles, 2))
        amounts = {"fare": fare, "tip_amount": 0.0, "total_amount": fare + 2.5}
        return trip(seconds=300 * miles, trip_distance=miles, **amounts, **overrides)

    rng = np.random.default_rng(0)
    normal_trips = [
        make_trip(miles, dropoff_loc=i % 100)
        for i, miles in enumerate(rng.uniform(1.8, 3, 300))
    ]
    normal_trips += [
        make_trip(miles, pickup_loc=132) for miles in rng.uniform(15, 25, 300)
    ]
    baselines = materialize(
        anomalies.fit_baselines(
            make_classified_trips(spark, [*normal_trips, make_trip(20, dropoff_loc=7)])
        ),
        "norms",
    )
    cases = [
        (make_trip(2, fare=900.0, ratecodeid=77), "fare_for_distance"),
        (make_trip(20, dropoff_loc=7), "distance_for_route"),
        (make_trip(2, fare=1e17), "fare_for_distance"),
        (make_trip(2) | {"total_amount": 1e300}, "unexplained_total"),
        (make_trip(2, ratecodeid=77, dropoff_loc=999), None),
    ]
    trips_df = make_classified_trips(
        spark, [row | {"vendor_id": i} for i, (row, _) in enumerate(cases)]
    )
    scored_rows = (
        anomalies.score_trips(trips_df, baselines).orderBy("vendor_id").collect()
    )
    assert [row.main_signal if row.is_anomaly else None for row in scored_rows] == [
        signal for _, signal in cases
    ]


def test_all_trips_are_scored_and_known_fraud_has_high_anomaly_rate(spark, data_dir):
    result = collect_sorted_rows(models.trip_anomaly_scores(spark, data_dir))
    all_trips = select(
        data_dir,
        f"SELECT {', '.join(schemas.TRIP_SCHEMA)}, fraud_reason FROM classified",
    )
    assert_same_rows([row[:11] for row in result], all_trips)

    def get_anomaly_rate(fraud_reason):
        return np.mean([row[-1] for row in result if row[10] == fraud_reason])

    assert 0 < get_anomaly_rate(None) < 0.03
    assert (
        min(get_anomaly_rate("High Fare"), get_anomaly_rate("Impossible Speed")) > 0.7
    )


@pytest.mark.parametrize("effect", [0.0, -0.3])
def test_counterfactual_separates_injected_effect_from_trend_and_rain(spark, effect):
    rng = np.random.default_rng(0)
    days = [datetime(2024, 1, 1) + timedelta(offset) for offset in range(731)]
    is_rainy = {day: rng.random() < (0.2 if day.year == 2024 else 0.6) for day in days}
    # (location, peak hour, second-year growth factor). Location 3 borders the zone and gains spillover from the toll.
    locations = [
        (161, 8, 1.5 * (1 + effect)),
        (162, 20, 0.8 * (1 + effect)),
        (1, 8, 1.5),
        (2, 20, 0.8),
        (3, 8, 3.0),
    ]
    rows = []
    for day in days:
        for loc, hour, growth in locations:
            demand_factor = (
                (1.5 if is_rainy[day] else 1) * (0.5 if day.weekday() > 4 else 1)
                if loc > 100
                else 1
            )
            count = rng.poisson(
                10 * demand_factor * (growth if day.year == 2025 else 1)
            )
            rows += [trip(day.replace(hour=hour), pickup_loc=loc)] * count
    zones_df = zones(
        spark, [zone(loc, neighbors=[161] if loc == 3 else []) for loc, *_ in locations]
    )
    readings = [("central", day.date(), 5.0 * is_rainy[day]) for day in days]
    rain_df = make_df(
        spark, readings, {"site": "string", "date": "date", "precipitation": "double"}
    )

    result = counterfactual.toll_counterfactual_demand(
        trips(spark, rows), zones_df, rain_df
    ).collect()
    assert len(result) == 24
    for loc in (161, 162):
        actual, expected = np.sum(
            [row[2:4] for row in result if row.locationid == loc], axis=0
        )
        assert actual / expected - 1 == pytest.approx(effect, abs=0.08)
    interval_coverage = np.mean(
        [row.expected_low <= row.actual_trips <= row.expected_high for row in result]
    )
    assert interval_coverage >= 0.8 if effect == 0 else interval_coverage <= 0.3


def test_counterfactual_reports_actual_trips_for_every_toll_zone_location(
    spark, data_dir
):
    actual_sql = (
        "SELECT pickup_loc, pickup_month FROM placed WHERE year(pickup_month) = 2025"
    )
    counts = Counter(
        select(
            data_dir, f"{actual_sql} AND pickup_month IN (SELECT file_month FROM trips)"
        )
    )
    locations = select(data_dir, "SELECT locationid FROM taxi_zones WHERE in_toll_zone")
    expected = [
        (loc, month, counts[loc, month])
        for (loc,) in locations
        for month in {month for _, month in counts}
    ]
    result = collect_sorted_rows(models.toll_counterfactual_demand(spark, data_dir))
    assert_same_rows([row[:3] for row in result], expected)
    assert all(
        0 <= lower <= estimate <= upper for *_, estimate, lower, upper, _, _ in result
    )
    assert all(0 < matched_weight < 1 for *_, matched_weight in result)
