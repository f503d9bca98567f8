"""Streaming aggregations. Spark keeps them in its state store, and each batch upserts the groups that it changed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode

from cordon.functions.clock import minute_interval, slot_start
from cordon.functions.hashing import hash_shard
from cordon.operators.compliance import daily_compliance
from cordon.operators.demand import daily_trips_by_site
from cordon.operators.listings import extract_listed_files
from cordon.operators.zones import filter_trips_within_zone, filter_trips_touching_zone
from cordon.settings import AUDIT_YEAR
from cordon.sources.versioned import VersionedTable
from cordon.streaming.job import StreamJob


def _build_upsert_job(
    aggregates: DataFrame,
    root: str,
    keys: Sequence[str],
    partition_expr: Column,
    present: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamJob:
    """Build a job that upserts changed groups. Each carries its full new value, so replaying a batch is idempotent."""
    aggregates = aggregates.withColumn("part", partition_expr)
    table = VersionedTable(
        aggregates.sparkSession,
        f"{root}/table",
        dict(aggregates.dtypes),
        partition_by="part",
    )
    return StreamJob(
        aggregates,
        root,
        apply_batch=lambda batch_df, _: table.upsert(batch_df, keys),
        read=lambda: present(table.read().drop("part")),
        output_mode="update",
    )


def compliance_job(clean_trips: DataFrame, zones: DataFrame, root: str) -> StreamJob:
    """Build a job that tracks surcharge compliance per pickup date and service. Late rows update their pickup date."""
    daily_totals = daily_compliance(
        filter_trips_touching_zone(clean_trips, zones), "taxi_type"
    )
    return _build_upsert_job(daily_totals, root, ["date", "taxi_type"], F.year("date"))


def zone_speed_job(
    clean_trips: DataFrame,
    zones: DataFrame,
    root: str,
    step_minutes: int = 15,
    steps_per_window: int = 4,
) -> StreamJob:
    """Build a job that tracks mean trip speed within the toll zone over a sliding window of drop-off time.

    Sums are stored per step, so each trip updates one row. Steps are aggregated into windows at read time.
    """
    step_totals = (
        filter_trips_within_zone(clean_trips, zones)
        .dropna(subset="speed_mph")
        .groupBy(slot_start(col("dropoff_time"), step_minutes).alias("step_start"))
        .agg(count("*").alias("trips"), F.sum("speed_mph").alias("speed_sum"))
    )

    def aggregate_windows(df: DataFrame) -> DataFrame:
        window_starts = [
            col("step_start") - minute_interval(i * step_minutes)
            for i in range(steps_per_window)
        ]
        return (
            df.withColumn("window_start", explode(array(*window_starts)))
            .groupBy("window_start")
            .agg(
                F.sum("trips").alias("trip_count"),
                (F.sum("speed_sum") / F.sum("trips")).alias("avg_speed"),
            )
        )

    return _build_upsert_job(
        step_totals,
        root,
        ["step_start"],
        F.year("step_start"),
        present=aggregate_windows,
    )


def rain_demand_job(
    clean_trips: DataFrame,
    zones: DataFrame,
    rain: DataFrame,
    root: str,
    year: int = AUDIT_YEAR,
) -> StreamJob:
    """Count trips per weather site and day. ``rain`` is joined at read time, so revisions appear without new trips."""
    keys = ["site", "date"]
    counts = daily_trips_by_site(clean_trips, zones, year)
    return _build_upsert_job(
        counts,
        root,
        keys,
        F.year("date"),
        present=lambda df: df.join(rain, keys, "left"),
    )


def file_discovery_job(pages: DataFrame, root: str) -> StreamJob:
    """Build a job that catalogs trip files linked from listing pages, with first and last seen times and page count."""
    grouped_files = extract_listed_files(pages).groupBy("filename")
    catalog = grouped_files.agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        count("*").alias("page_count"),
    )
    return _build_upsert_job(catalog, root, ["filename"], hash_shard(["filename"]))
