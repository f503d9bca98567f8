"""Standard audit reports. Each is a single low-cardinality aggregation, so only partial aggregates are shuffled.

Reports accept either clean trips or a pre-aggregated summary from ``sums_by_hour`` or ``sums_by_route``. Together
the two summaries cover every report, so trips are scanned twice instead of once per report.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    lit,
    month,
    signum,
    trunc,
    try_divide,
    when,
)

from cordon.functions import terms
from cordon.functions.clock import start_of_day, minute_interval
from cordon.functions.stats import percent
from cordon.settings import BORDER_IDS, Comparison

_TRIP_COUNT_COLUMN = "summed_trips"
_AVERAGED_MEASURES = ("speed_mph", "congestion_surcharge", "fare", "tip_share")


def sums_by_hour(clean: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate trips by service and hour for the yearly, speed, tip and daily reports.

    ``pickup_time`` is truncated to the hour.
    """
    agg_exprs = [
        F.sum(_measure(name)).alias(f"{name}_sum") for name in _AVERAGED_MEASURES
    ]
    agg_exprs += [
        count(_measure(name)).alias(f"{name}_count") for name in _AVERAGED_MEASURES
    ]
    grouped = clean.groupBy(
        *by,
        "taxi_type",
        terms.pickup_date().alias("date"),
        terms.pickup_hour().alias("hour"),
    )
    hour_start = start_of_day(col("date")) + minute_interval(60 * col("hour"))
    return (
        grouped.agg(count("*").alias(_TRIP_COUNT_COLUMN), *agg_exprs)
        .withColumn("pickup_time", hour_start)
        .drop("date", "hour")
    )


def sums_by_route(clean: DataFrame, *by: str) -> DataFrame:
    """Pre-aggregate trips by route and year for the leakage and border reports, keeping only the surcharge's sign."""
    year_start = start_of_day(trunc(terms.pickup_date(), "year")).alias("pickup_time")
    surcharge_sign = signum("congestion_surcharge").alias("congestion_surcharge")
    return clean.groupBy(*by, *terms.ROUTE_COLUMNS, year_start, surcharge_sign).agg(
        count("*").alias(_TRIP_COUNT_COLUMN)
    )


def _measure(name: str) -> Column:
    return terms.tip_share() if name == "tip_share" else col(name)


def _trips_per_row(df: DataFrame) -> Column:
    return col(_TRIP_COUNT_COLUMN) if _TRIP_COUNT_COLUMN in df.columns else lit(1)


def _count_trips(df: DataFrame) -> Column:
    return (
        coalesce(F.sum(_TRIP_COUNT_COLUMN), lit(0))
        if _TRIP_COUNT_COLUMN in df.columns
        else count("*")
    )


def _mean(df: DataFrame, name: str) -> Column:
    if _TRIP_COUNT_COLUMN in df.columns:
        return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
    return avg(_measure(name))


def leakage_stats(zone_trips: DataFrame) -> DataFrame:
    """Count trips that owed and that paid the surcharge, with the compliance rate. Empty input gives (0, null, null)."""
    total = _count_trips(zone_trips)
    compliant = F.sum(when(terms.is_paid(), _trips_per_row(zone_trips)).otherwise(0))
    return zone_trips.agg(
        total.alias("total_zone_trips"),
        compliant.alias("compliant_trips"),
        percent(compliant, total).alias("compliance_rate"),
    )


def top_missing_surcharge_locs(zone_trips: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` pickup locations with the most unpaid trips. Ties are broken by ascending ID, nulls last."""
    return (
        zone_trips.filter(terms.is_unpaid())
        .groupBy("pickup_loc")
        .agg(_count_trips(zone_trips).alias("missing_count"))
        .orderBy(desc("missing_count"), asc_nulls_last("pickup_loc"))
        .limit(k)
    )


def yearly_comparison(
    clean: DataFrame, comparison: Comparison = Comparison()
) -> DataFrame:
    """Count trips per pickup year, month and service in both comparison periods."""
    return (
        clean.filter(terms.in_comparison_period(comparison))
        .groupBy(
            terms.pickup_year().alias("year"),
            month("pickup_time").alias("month"),
            "taxi_type",
        )
        .agg(_count_trips(clean).alias("trip_count"))
    )


def border_stats(clean: DataFrame, border_ids: Sequence[int] = BORDER_IDS) -> DataFrame:
    """Count drop-offs per border location and pickup year."""
    return (
        clean.filter(col("dropoff_loc").isin(*border_ids))
        .groupBy("dropoff_loc", terms.pickup_year().alias("year"))
        .agg(_count_trips(clean).alias("dropoff_count"))
    )


def velocity_heatmap(clean: DataFrame) -> DataFrame:
    """Compute the unweighted mean trip speed per pickup weekday (Sunday = 0) and hour."""
    grouped = clean.groupBy(
        terms.pickup_weekday().alias("dow"), terms.pickup_hour().alias("hour")
    )
    return grouped.agg(_mean(clean, "speed_mph").alias("avg_speed"))


def tip_stats(clean: DataFrame) -> DataFrame:
    """Compute the mean surcharge, fare and implied tip per calendar month, pooled across years.

    The implied tip is the amount paid beyond fare and surcharge, as a share of the fare. Trips without a
    positive total count as a zero tip, and trips with an undefined share are excluded from the tip mean.
    """
    return clean.groupBy(month("pickup_time").alias("month")).agg(
        _mean(clean, "congestion_surcharge").alias("avg_surcharge"),
        _mean(clean, "fare").alias("avg_fare"),
        (_mean(clean, "tip_share") * 100).alias("tip_pct"),
    )


def daily_trips(clean: DataFrame, *by: str) -> DataFrame:
    """Count trips per pickup ``date`` and any ``by`` columns. Days without trips are omitted."""
    return clean.groupBy(*by, terms.pickup_date().alias("date")).agg(
        _count_trips(clean).alias("trip_count")
    )


def unpivot_report(report: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
    """Unpivot a report to long format so that reports with different schemas can share one table."""
    row_key = concat_ws(
        "|", *[coalesce(col(key).cast("string"), lit("null")) for key in keys]
    )
    measures = [column for column in report.columns if column not in keys]
    return report.select(
        lit(name).alias("report"),
        row_key.alias("row_key"),
        *[col(measure).cast("double") for measure in measures],
    ).unpivot(["report", "row_key"], measures, "measure", "value")
