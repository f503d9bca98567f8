"""Tests that approximate queries stay within their stated error bounds."""

import math

import pytest
from pyspark.sql.functions import col, floor, lit, sqrt, when

from cordon import schemas
from cordon.operators.estimates import find_frequent_unpaid_routes
from cordon.queries import estimates
from tests.building import append_trips, trip, write_archive, zone
from tests.comparing import collect_sorted_rows, select


def test_speed_quantiles_are_within_one_percent_rank_error(spark, any_dir):
    sorted_speeds_sql = "list(speed_mph ORDER BY speed_mph)"
    query = f"SELECT pickup_loc, {sorted_speeds_sql} FROM clean WHERE speed_mph IS NOT NULL GROUP BY ALL"
    speeds = dict(select(any_dir, query))
    result = collect_sorted_rows(estimates.approx_speed_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in result} == {
        location: len(values) for location, values in speeds.items()
    }
    for location, count, *quantiles in result:
        assert quantiles == sorted(quantiles)
        for prob, estimate in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = max(math.floor((prob - 0.01) * count), 1)
            max_rank = math.ceil((prob + 0.01) * count)
            assert (
                speeds[location][min_rank - 1]
                <= estimate
                <= speeds[location][max_rank - 1]
            )


def test_approx_distinct_trips_is_within_five_percent(spark, any_dir, tmp_path):
    exact = select(
        any_dir,
        f"""SELECT scope, count(*), count(DISTINCT ({", ".join(schemas.TRIP_SCHEMA)}))
            FROM (SELECT *, unnest([source_file, taxi_type, 'all']) AS scope FROM trips) GROUP BY scope""",
    )
    result = collect_sorted_rows(
        estimates.approx_distinct_trips(spark, any_dir, str(tmp_path))
    )
    for (*scope, estimate), (*exact_scope, distinct_count) in zip(
        result, sorted(exact), strict=True
    ):
        assert scope == exact_scope
        assert abs(estimate - distinct_count) <= max(0.05 * distinct_count, 2)
    file_count = sum(scope.endswith(".parquet") for scope, *_ in exact)
    assert (
        spark.read.parquet(str(tmp_path / "file_sketches.parquet")).count()
        == file_count
    )


def assert_heavy_hitters(result, exact_counts):
    total = sum(exact_counts.values())
    estimated_counts = {row[:3]: row[3] for row in result}
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimated_counts)
    for route, estimate in estimated_counts.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.001 * total


def test_finds_all_heavy_hitter_routes(spark, any_dir):
    exact = select(
        any_dir,
        "SELECT vendor_id, pickup_loc, dropoff_loc, count(*) FROM tolled WHERE congestion_surcharge <= 0 GROUP BY ALL",
    )
    exact_counts = {row[:3]: row[3] for row in exact if None not in row}
    assert_heavy_hitters(
        collect_sorted_rows(estimates.approx_heavy_unpaid_routes(spark, any_dir)),
        exact_counts,
    )


def test_finds_heavy_hitters_when_route_cardinality_exceeds_sketch_capacity(spark):
    dropoff_loc = when(col("id") % 5 == 0, -floor(sqrt(col("id") / 5))).otherwise(
        col("id")
    )
    df = (
        spark.range(150_000)
        .select(lit(2), lit(161), dropoff_loc)
        .toDF("vendor_id", "pickup_loc", "dropoff_loc")
    )
    exact_counts = {
        row[:3]: row[3] for row in collect_sorted_rows(df.groupBy(df.columns).count())
    }
    result = collect_sorted_rows(
        find_frequent_unpaid_routes(df.withColumn("congestion_surcharge", lit(0.0)))
    )
    assert result
    assert_heavy_hitters(result, exact_counts)


def test_sampled_compliance_rate_is_close_to_exact_rate(spark, any_dir):
    exact = select(
        any_dir,
        "SELECT taxi_type, count(*), sum(congestion_surcharge > 0)::INT FROM tolled GROUP BY ALL",
    )
    result = collect_sorted_rows(estimates.sampled_compliance_estimate(spark, any_dir))
    for (service, sample_size, rate, margin), (exact_service, total, paid) in zip(
        result, sorted(exact), strict=True
    ):
        assert service == exact_service
        assert abs(sample_size - 0.1 * total) <= 1.5 * math.sqrt(total) + 1
        assert abs(rate - 100 * paid / total) <= 250 / math.sqrt(sample_size)
        assert margin == pytest.approx(
            1.96 * math.sqrt(rate * (100 - rate) / sample_size)
        )


def test_duplicates_at_same_row_index_across_files_are_sampled_independently(
    spark, tmp_path
):
    data_dir = write_archive(tmp_path, places=[zone(161)])
    for _ in range(200):
        append_trips(tmp_path, [trip()] * 100)
    for seed in range(4):
        sample_size = (
            estimates.sampled_compliance_estimate(spark, data_dir, seed)
            .first()
            .sample_trips
        )
        assert abs(sample_size - 2000) <= 1.5 * math.sqrt(20_000) + 1
