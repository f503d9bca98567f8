"""Trip concurrency metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from cordon.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    micros_between,
    microsecond_interval,
    start_of_day,
)
from cordon.operators.rows import with_column_once

# Durations in microseconds.
_HOUR_MICROS = SECONDS_PER_HOUR * MICROS_PER_SECOND
_DAY_MICROS = 24 * _HOUR_MICROS
# Small enough that a block fits in one task, even with a trip in every microsecond.
_BLOCK_MICROS = 10 * MICROS_PER_SECOND


def daily_occupancy(trips: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Compute each date's peak number of concurrent trips, the time it was first reached, and total vehicle hours.

    A trip is active over the half-open interval [pickup, drop-off). Start and end events are netted per timestamp and
    accumulated within short time blocks, so the running total across the day only needs one summary row per block.
    """
    offset, change = col("offset"), col("change")
    block_window = (
        Window.partitionBy("block", "date")
        .orderBy(offset)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = (
        _net_changes(
            _split_trips_by_day(trips, date(first_year, 1, 1), date(last_year, 12, 31))
        )
        .withColumn(
            "block", floor((unix_date("date") * _DAY_MICROS + offset) / _BLOCK_MICROS)
        )
        .withColumn("level", F.sum(change).over(block_window))
        # Total trip duration is the sum of end offsets minus the sum of start offsets.
        .withColumn("hours", -change * (offset / _HOUR_MICROS))
    )
    active_at_block_start = (
        F.sum(change).over(Window.partitionBy("date").orderBy("block")) - change
    )
    blocks = _summarize(events, "block", "date").withColumn(
        "level", active_at_block_start + col("level")
    )
    return _summarize(blocks, "date").select(
        "date",
        col("level").alias("peak_trips"),
        (start_of_day(col("date")) + microsecond_interval(offset)).alias("peak_at"),
        col("hours").alias("vehicle_hours"),
    )


def _split_trips_by_day(
    trips: DataFrame, first_date: date, last_date: date
) -> DataFrame:
    """Split trips at midnight so that each day's running count starts at zero.

    ``start`` and ``end`` are microsecond offsets from the start of ``date``.
    """
    pickup, dropoff = (
        micros_between(start_of_day(first_date), col(name))
        for name in ("pickup_time", "dropoff_time")
    )
    period_micros = ((last_date - first_date).days + 1) * _DAY_MICROS
    intervals = trips.dropna(subset=["pickup_time", "dropoff_time"])
    intervals = with_column_once(intervals, "since", greatest(pickup, lit(0)))
    intervals = with_column_once(intervals, "until", least(dropoff, lit(period_micros)))
    since = col("since")
    until = col("until")
    day = col("day")
    return (
        intervals.filter(since < until)
        .withColumn(
            "day",
            explode(
                sequence(floor(since / _DAY_MICROS), floor((until - 1) / _DAY_MICROS))
            ),
        )
        .select(
            date_add(lit(first_date), day.cast("int")).alias("date"),
            greatest(since - day * _DAY_MICROS, lit(0)).alias("start"),
            least(until - day * _DAY_MICROS, lit(_DAY_MICROS)).alias("end"),
        )
    )


def _net_changes(segments: DataFrame) -> DataFrame:
    """Compute the net ``change`` in active trips per date and ``offset``."""
    events = array(
        struct(col("start").alias("offset"), lit(1).alias("change")),
        struct(col("end").alias("offset"), lit(-1).alias("change")),
    )
    return (
        segments.select("date", inline(events))
        .groupBy("date", "offset")
        .agg(F.sum("change").alias("change"))
    )


def _summarize(changes: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate each time bucket to its net change, total hours, peak level and the offset of the first peak."""
    peak = F.max("level").over(Window.partitionBy(*group_cols))
    return (
        changes.withColumn("peak_offset", when(col("level") == peak, col("offset")))
        .groupBy(*group_cols)
        .agg(
            F.sum("change").alias("change"),
            F.sum("hours").alias("hours"),
            F.max("level").alias("level"),
            F.min("peak_offset").alias("offset"),
        )
    )
