"""Sampling is unbiased and deterministic regardless of row order, partitioning and heavy duplication."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id

from cordon import schemas
from cordon.operators.rows import repeat_rows, with_running_totals, split_skewed_keys
from cordon.operators.sampling import (
    sample_fraction,
    stratified_sample,
    with_random_value,
)
from cordon.queries import fraud, runs
from cordon.queries import trips as trip_queries
from tests.building import make_df, make_edge_case_trips, trips
from tests.comparing import collect_sorted_rows, select

TRIP_COLUMNS = ", ".join(schemas.TRIP_SCHEMA)


def assert_representative_sample(sample, population, fraction, *key_funcs):
    """Assert that the sample is drawn without replacement and holds about ``fraction`` of every group."""
    assert not Counter(sample) - Counter(population)
    for key_func in (lambda row: None, *key_funcs):
        sample_counts = Counter(map(key_func, sample))
        for group, size in Counter(map(key_func, population)).items():
            assert (
                abs(sample_counts[group] - fraction * size)
                <= 5 * math.sqrt(fraction * (1 - fraction) * size) + 1
            ), group


def test_sample_is_proportional_by_file_vendor_and_location(spark, any_dir):
    population = select(any_dir, f"SELECT source_file, {TRIP_COLUMNS} FROM trips")
    sample = collect_sorted_rows(trip_queries.sample_fraction(spark, any_dir))
    assert_representative_sample(
        sample,
        population,
        0.3,
        lambda row: row[0],
        lambda row: row[3],
        lambda row: row[9],
    )


def test_imputed_month_is_time_shifted_sample_of_each_donor_month(spark, any_dir):
    imputed_rows = collect_sorted_rows(runs.impute_december(spark, any_dir))
    for year_offset, fraction in [(2, 0.3), (1, 0.7)]:
        file_name = f"yellow_tripdata_{2025 - year_offset}-12.parquet"
        shift_exprs = ", ".join(
            f"{column} + to_years({year_offset}) AS {column}"
            for column in schemas.TIME_COLUMNS["yellow"]
        )
        donor_rows = select(
            any_dir,
            f"SELECT * REPLACE ({shift_exprs}) FROM yellow_trips WHERE source_file = '{file_name}'",
        )
        sample = [row for row in imputed_rows if row[0] == file_name]
        assert_representative_sample(
            sample,
            donor_rows,
            fraction,
            lambda row: row[2] and row[2].date(),
            lambda row: row[8],
        )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: sample_fraction(df, 0.3, seed),
        lambda df, seed: stratified_sample(df, ["vendor_id"], 20, seed),
    ],
    ids=["fraction", "per stratum"],
)
def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark, draw):
    rows = make_edge_case_trips(300)
    sample = collect_sorted_rows(draw(trips(spark, rows), 1))
    assert (
        collect_sorted_rows(draw(trips(spark, reversed(rows)).repartition(5), 1))
        == sample
    )
    assert collect_sorted_rows(draw(trips(spark, rows), 2)) != sample


def test_rows_with_same_key_are_sampled_together(spark):
    df = spark.range(3000).withColumn("key", col("id") % 1000)
    key_counts = Counter(
        row.key for row in sample_fraction(df, 0.5, key_columns=["key"]).collect()
    )
    assert set(key_counts.values()) == {3}
    assert 420 < len(key_counts) < 580


def test_rejects_fraction_above_one(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_fraction(spark.range(1), 30)


def test_review_sample_has_up_to_twenty_weighted_trips_per_vendor_and_reason(
    spark, any_dir
):
    population = select(
        any_dir,
        f"SELECT {TRIP_COLUMNS}, fraud_reason FROM classified WHERE is_fraud = 1",
    )
    sample = collect_sorted_rows(fraud.fraud_review_sample(spark, any_dir))
    assert not Counter(row[:-1] for row in sample) - Counter(population)
    stratum_sizes = Counter((row[8], row[10]) for row in population)
    expected = {
        (*stratum, size / min(size, 20)): min(size, 20)
        for stratum, size in stratum_sizes.items()
    }
    assert Counter((row[8], row[10], row[11]) for row in sample) == expected


def test_duplicate_and_unique_rows_have_equal_sampling_probability(spark):
    half_duplicates_df = spark.range(40_000).selectExpr(
        "id % 100 AS stratum", "least(id, 20000) AS id"
    )
    duplicate_count = (
        stratified_sample(half_duplicates_df, ["stratum"], 20)
        .filter("id = 20000")
        .count()
    )
    assert abs(duplicate_count - 1000) < 5 * math.sqrt(500)


def test_large_sample_selects_smallest_random_values_per_stratum(spark):
    df = spark.range(30_000).selectExpr(
        "id", "CASE WHEN id < 5 THEN 1 WHEN id < 2000 THEN 2 END AS stratum"
    )
    sorted_rows = sorted(with_random_value(df).collect(), key=lambda row: row.draw)
    expected = []
    for stratum, count in Counter(row.stratum for row in sorted_rows).items():
        sampled_ids = [row.id for row in sorted_rows if row.stratum == stratum][:1500]
        expected += [
            (row_id, stratum, count / len(sampled_ids)) for row_id in sampled_ids
        ]
    assert collect_sorted_rows(stratified_sample(df, ["stratum"], 1500)) == sorted(
        expected
    )


def test_repeat_rows_distributes_large_counts_across_tasks(spark):
    counts = {"single": 1, "full chunk": 10, "one more": 11, "heap": 1005}
    repeated_df = repeat_rows(
        make_df(spark, counts.items(), {"name": "string", "times": "bigint"}),
        "times",
        chunk=10,
    )
    assert collect_sorted_rows(repeated_df) == sorted(
        (name, index + 1) for name, count in counts.items() for index in range(count)
    )
    counts_per_task = (
        repeated_df.withColumn("task", spark_partition_id())
        .filter("name = 'heap'")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(counts_per_task) > 1 or spark.sparkContext.defaultParallelism == 1


def test_skewed_key_is_isolated_without_losing_rows(spark):
    df = spark.range(3000).selectExpr("id", "if(id < 1000, null, id) AS key")
    non_skewed_df, skewed_df = split_skewed_keys(df, ["key"], min_rows=10)
    assert collect_sorted_rows(non_skewed_df.union(skewed_df)) == collect_sorted_rows(
        df
    )
    assert non_skewed_df.filter("key IS NULL").isEmpty()
    assert skewed_df.count() < 1010


def test_running_totals_accumulate_across_blocks(spark):
    df = spark.range(-50, 50).select(
        "id", (col("id") % 2 == 0).alias("even"), (col("id") * 3).alias("amount")
    )
    totals = with_running_totals(
        df, ["even"], "id", floor(col("id") / 7), {"total": "amount"}
    )
    assert collect_sorted_rows(totals.select("id", "total")) == [
        (row_id, 3 * sum(range(row_id, -51, -2))) for row_id in range(-50, 50)
    ]
