"""Versioning of redelivered monthly files. A delivery is all rows sharing a ``source_file`` and ``delivered_at``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    collect_set,
    count_if,
    inline,
    lead,
    least,
    lit,
    struct,
)

from cordon.session import materialize

DELIVERY_KEYS = ["source_file", "delivered_at"]


def file_names(df: DataFrame) -> set[str]:
    """Collect the distinct source file names. There is one per service and month, regardless of row count."""
    return set(
        df.select("source_file").distinct().agg(collect_set("source_file")).first()[0]
    )


def as_first_delivery(df: DataFrame) -> DataFrame:
    """Mark rows as the initial delivery with a null ``delivered_at``, which sorts before any redelivery."""
    return df.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    """Return the latest ``delivered_at`` for each file."""
    return deliveries.groupBy("source_file").agg(
        F.max("delivered_at").alias("delivered_at")
    )


def filter_to_versions(deliveries: DataFrame, versions: DataFrame) -> DataFrame:
    """Filter deliveries to ``versions``, which is materialized first so that Spark knows it is small enough to broadcast."""
    return deliveries.join(
        materialize(versions, "versions"), DELIVERY_KEYS, "left_semi"
    )


def get_first_and_latest_rows(
    landed_trips: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return each file's first and latest version, flagged with ``is_first`` and ``is_newest``. Most rows are both.

    ``had_landed`` is false for files that appear only in ``deliveries``.
    """
    source_file = col("source_file")
    true_lit = lit(True)
    first_rows = landed_trips.withColumns(
        {
            "is_first": true_lit,
            "is_newest": ~source_file.isin(file_names(deliveries)),
            "had_landed": true_lit,
        }
    )
    latest_rows = filter_to_versions(deliveries, get_latest_versions(deliveries)).drop(
        "delivered_at"
    )
    latest_flags = {
        "is_first": ~true_lit,
        "is_newest": true_lit,
        "had_landed": source_file.isin(file_names(landed_trips)),
    }
    return first_rows.unionByName(latest_rows.withColumns(latest_flags))


def redelivery_diff(landed_trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count the unchanged, added and removed rows in each delivery relative to the previous version of its file.

    Rows are compared on all trip columns, counting duplicates. Each row is joined to the comparisons for its own
    delivery and the next, so one aggregation covers all versions. Files that were never redelivered are not read.
    """
    trip_columns = [name for name in landed_trips.columns if name != "source_file"]
    delivered_versions = materialize(
        deliveries.select(DELIVERY_KEYS).distinct(), "deliveries"
    )
    original_rows = as_first_delivery(
        landed_trips.filter(col("source_file").isin(file_names(delivered_versions)))
    )
    version_window = Window.partitionBy("source_file").orderBy(
        asc_nulls_first("delivered_at")
    )
    all_versions = delivered_versions.unionByName(
        as_first_delivery(delivered_versions).distinct()
    )
    comparison_sides = array(
        struct(col("delivered_at").alias("compared_at"), lit(True).alias("is_new")),
        struct(col("replaced_at").alias("compared_at"), lit(False).alias("is_new")),
    )
    version_key = struct(DELIVERY_KEYS).alias("version")
    comparisons = (
        all_versions.withColumn(
            "replaced_at", lead("delivered_at").over(version_window)
        )
        .select(version_key, inline(comparison_sides))
        .dropna(subset="compared_at")
    )
    row_counts = (
        deliveries.unionByName(original_rows)
        .select(version_key, "source_file", *trip_columns)
        .join(comparisons, "version")
        .groupBy("source_file", col("compared_at").alias("delivered_at"), *trip_columns)
        .agg(count_if("is_new").alias("now"), count_if(~col("is_new")).alias("before"))
    )
    unchanged_count = least("now", "before")
    return row_counts.groupBy(DELIVERY_KEYS).agg(
        F.sum(unchanged_count).alias("rows_kept"),
        F.sum(col("now") - unchanged_count).alias("rows_added"),
        F.sum(col("before") - unchanged_count).alias("rows_removed"),
    )
