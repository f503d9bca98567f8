"""Skew-tolerant DataFrame utilities that never require all rows of a key to fit in one task."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cordon.schemas import to_ddl
from cordon.session import materialize

ROWS_PER_CHUNK = 100_000
_KEY_BUCKETS = 2**16
_SKEW_FACTOR = 4


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame. Unlike ``createDataFrame``, it has a known size and starts no Python workers."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    records = from_json(lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return spark.range(1, numPartitions=1).select(inline(records))


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but avoid re-evaluating an expensive expression.

    Spark inlines a column's expression into every filter that uses it and evaluates each copy. Generator output
    isn't inlined, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, explode(array(expr)))


def null_safe_anti_join(
    df: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``df`` whose keys aren't in ``other``, treating nulls as equal."""
    other_keys = other.select(*[col(key).alias(f"_taken_{key}") for key in keys])
    return df.join(
        other_keys,
        [col(key).eqNullSafe(col(f"_taken_{key}")) for key in keys],
        "left_anti",
    )


def split_skewed_keys(
    df: DataFrame, keys: Sequence[str], min_rows: int = ROWS_PER_CHUNK
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key safely fits in one task and rows whose key may be skewed.

    Counting rows in a fixed number of hash buckets avoids a large shuffle. A bucket is skewed if it exceeds both
    ``min_rows`` and several times the mean bucket size, so small keys that collide with a hot key are included too.
    """
    bucketed = df.withColumn("_bucket", pmod(xxhash64(*keys), lit(_KEY_BUCKETS)))
    bucket_sizes = materialize(bucketed.groupBy("_bucket").count(), "bucket-sizes")
    mean_bucket_size = (bucket_sizes.agg(F.sum("count")).first()[0] or 0) / _KEY_BUCKETS
    skewed_buckets = bucket_sizes.filter(
        col("count") > max(min_rows, _SKEW_FACTOR * mean_bucket_size)
    )
    non_skewed, skewed = (
        bucketed.join(skewed_buckets, "_bucket", how).drop("_bucket")
        for how in ("left_anti", "left_semi")
    )
    return non_skewed, skewed


def repeat_rows(
    df: DataFrame, count_column: str, chunk: int = ROWS_PER_CHUNK
) -> DataFrame:
    """Repeat each row by its positive ``count_column`` value, replacing that column with a 1-based ``copy`` index.

    Rows with more than ``chunk`` copies are first split into chunks and repartitioned. Other rows aren't shuffled.
    """
    count = col(count_column)
    first_copy = col("_first_copy")
    one = lit(1).cast("long")
    single_chunk_rows = df.filter(count <= chunk).withColumn("_first_copy", one)
    multi_chunk_rows = (
        df.filter(count > chunk)
        .withColumn("_first_copy", explode(sequence(one, count, lit(chunk))))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_first_copy"
        )
    )
    copy_indices = sequence(first_copy, least(first_copy + (chunk - 1), count))
    return (
        single_chunk_rows.unionByName(multi_chunk_rows)
        .withColumn("copy", explode(copy_indices))
        .drop("_first_copy", count_column)
    )


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows 1, 2, ... in ``copy``, making keyless rows uniquely identifiable regardless of order."""
    return repeat_rows(
        df.groupBy(df.columns).agg(F.count("*").alias("_copies")), "_copies"
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add running totals per key; ``totals`` maps each output column to the source column to sum.

    ``df`` must have one row per non-null key and ``order_by`` value. ``block`` must be a non-decreasing bucketing of
    ``order_by``. Rows are summed within each block, and only the block subtotals are summed across the whole key.
    """
    block_keys = [*keys, "_block"]
    df = df.withColumn("_block", block)
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_offsets = (
        df.groupBy(block_keys)
        .agg(*[F.sum(source).alias(source) for source in totals.values()])
        .select(
            *block_keys,
            *[
                F.sum(source).over(preceding_blocks_window).alias(name)
                for name, source in totals.items()
            ],
        )
    )
    block_window = (
        Window.partitionBy(block_keys)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: coalesce(name, lit(0)) + F.sum(source).over(block_window)
        for name, source in totals.items()
    }
    return df.join(block_offsets, block_keys).withColumns(running_totals).drop("_block")
