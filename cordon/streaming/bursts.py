"""Alerts on bursts of suspicious trips by one vendor at one location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, sequence, unix_date

from cordon.functions.clock import minute_interval, month_start, slot_start
from cordon.operators.fraud import flagged_trips
from cordon.session import cached
from cordon.sources.versioned import VersionedTable
from cordon.streaming.history import DateRanges
from cordon.streaming.job import StreamJob

_BURST_KEYS = ["vendor_id", "pickup_loc"]
_RUN_SCHEMA = {
    "vendor_id": "bigint",
    "pickup_loc": "bigint",
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "trip_count": "bigint",
}
_CHANGE_SCHEMA = {**_RUN_SCHEMA, "change": "int", "batch": "bigint"}
_DATE_SCHEMA = {"first_day": "int", "last_day": "int", "last_month": "date"}


def fraud_burst_job(
    classified_trips: DataFrame, root: str, gap_minutes: int = 30, min_trips: int = 3
) -> StreamJob:
    """Build a job that detects runs of at least ``min_trips`` flagged trips, each within ``gap_minutes`` of the last.

    Shorter runs are also stored, since a late trip may extend or merge them. Both tables are append-only changelogs:
    a ``change`` of 1 inserts a run, and -1 retracts one that was merged into a longer run. A batch reads only the runs
    on dates within the gap of its trips. Trips in the same gap-sized time bucket always belong to the same run, so
    each batch is pre-aggregated by bucket and no task has to sort all the trips of a busy location.
    """
    spark = classified_trips.sparkSession
    first = col("first_pickup")
    last = col("last_pickup")
    first_day, last_day = (
        unix_date(timestamp.cast("date")) for timestamp in (first, last)
    )
    date_columns = {
        "first_day": first_day,
        "last_day": last_day,
        "last_month": month_start(last),
    }
    runs = VersionedTable(
        spark,
        f"{root}/runs",
        _CHANGE_SCHEMA | _DATE_SCHEMA,
        partition_by="last_month",
        sort_by="last_day",
    )
    alerts = VersionedTable(
        spark, f"{root}/alerts", _CHANGE_SCHEMA, partition_by="batch"
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_runs(batch_df, slot_start(first, gap_minutes))
        ) as buckets:
            affected_dates = sequence(
                (first - minute_interval(gap_minutes)).cast("date"),
                (last + minute_interval(gap_minutes)).cast("date"),
            )
            is_affected = DateRanges(buckets, explode(affected_dates)).meet(
                col("first_day"), col("last_day")
            )
            existing_runs = _compute_net_changes(
                runs.read().filter(is_affected & (col("batch") < batch_id))
            ).drop("change")
            merged_runs = _merge_adjacent_runs(
                existing_runs.unionByName(buckets), gap_minutes
            )
            changes = _compute_net_changes(
                merged_runs.withColumn("change", lit(1)).unionByName(
                    existing_runs.withColumn("change", lit(-1))
                )
            )
            with cached(changes.withColumn("batch", lit(batch_id))) as changes:
                runs.append(changes.withColumns(date_columns), batch_id)
                alerts.append(changes.filter(col("trip_count") >= min_trips), batch_id)

    suspicious_trips = flagged_trips(classified_trips).dropna(
        subset=[*_BURST_KEYS, "pickup_time"]
    )
    single_trip_runs = suspicious_trips.select(
        *_BURST_KEYS, "pickup_time", "pickup_time", lit(1)
    ).toDF(*_RUN_SCHEMA)
    return StreamJob(
        single_trip_runs,
        root,
        apply_batch,
        read=lambda: _compute_net_changes(alerts.read()).drop("change"),
    )


def _compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes for each run and drop those that net to zero."""
    return (
        changes.groupBy(*_RUN_SCHEMA)
        .agg(F.sum("change").alias("change"))
        .filter(col("change") != 0)
    )


def _aggregate_runs(runs: DataFrame, group_key: Column) -> DataFrame:
    return (
        runs.groupBy(*_BURST_KEYS, group_key)
        .agg(
            F.min("first_pickup").alias("first_pickup"),
            F.max("last_pickup").alias("last_pickup"),
            F.sum("trip_count").alias("trip_count"),
        )
        .select(*_RUN_SCHEMA)
    )


def _merge_adjacent_runs(runs: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge runs that overlap or are within ``gap_minutes`` of each other."""
    window = Window.partitionBy(_BURST_KEYS).orderBy("first_pickup")
    previous_max_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_boundaries = runs.withColumn(
        "breaks_off",
        col("first_pickup") > previous_max_end + minute_interval(gap_minutes),
    )
    return _aggregate_runs(
        with_boundaries.withColumn("run", count_if("breaks_off").over(window)),
        col("run"),
    )
