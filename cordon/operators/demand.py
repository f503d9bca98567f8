"""Daily demand and its correlation with rainfall. Trips are aggregated by day before being joined to weather readings."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    lag,
    size,
    try_divide,
    when,
)

from cordon.functions import terms
from cordon.functions.clock import explode_date_range, within_months
from cordon.functions.stats import correlation, percent_change
from cordon.operators.reports import daily_trips
from cordon.operators.rows import create_literal_df
from cordon.session import materialize
from cordon.settings import AUDIT_YEAR, SERVICES

HEAVY_RAIN_MM = 10
# 52 weeks, so that the weekday is the same.
YEAR_AGO_DAYS = 364


def join_trips_with_weather(daily_counts: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join daily trip counts to weather readings. Unmatched dates are dropped; null readings are kept."""
    return daily_counts.join(weather, "date").select(
        "date", "trip_count", "precipitation"
    )


def rain_elasticity(observations: DataFrame, *group_columns: str) -> DataFrame:
    """Compute the correlation between ``trip_count`` and ``precipitation``, and the number of non-null readings."""
    return observations.groupBy(*group_columns).agg(
        count("precipitation").alias("pair_count"),
        correlation(col("trip_count"), col("precipitation")).alias("rain_elasticity"),
    )


def rain_elasticity_by_location(
    clean_trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Correlate each location's daily pickups with precipitation at its weather site.

    Days with no pickups anywhere are skipped as missing data. On other days, locations without pickups count as 0.
    """
    pickups = materialize(
        daily_trips(clean_trips, "pickup_loc").withColumnRenamed(
            "pickup_loc", "locationid"
        ),
        "pickups",
    )
    matched_weather = weather.join(pickups.select("date").distinct(), "date").select(
        "site", "date", "precipitation"
    )
    observations = (
        zones.select("locationid", col("weather_site").alias("site"))
        .join(matched_weather, "site", "left")
        .join(pickups, ["locationid", "date"], "left")
        .fillna(0, ["trip_count"])
    )
    return rain_elasticity(observations, "locationid")


def wet_dry_hourly_demand(clean_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trips per day and mean speed by hour and rain band (dry, light, heavy). Expects one reading per date."""
    precipitation = col("precipitation")
    rain_band = (
        when(precipitation >= HEAVY_RAIN_MM, "heavy")
        .when(precipitation > 0, "light")
        .otherwise("dry")
    )
    daily_bands = weather.filter(precipitation.isNotNull()).select(
        "date", rain_band.alias("rain_band")
    )
    hourly_stats = clean_trips.groupBy(
        terms.pickup_date().alias("date"), terms.pickup_hour().alias("hour")
    ).agg(
        count("*").alias("trips"),
        F.sum("speed_mph").alias("speed_sum"),
        count("speed_mph").alias("speed_count"),
    )
    day_count = size(collect_set("date").over(Window.partitionBy("rain_band"))).cast(
        "long"
    )
    return (
        hourly_stats.join(daily_bands, "date")
        .withColumn("day_count", day_count)
        .groupBy("rain_band", "hour", "day_count")
        .agg(
            (F.sum("trips") / col("day_count")).alias("trips_per_day"),
            try_divide(F.sum("speed_sum"), F.sum("speed_count")).alias("avg_speed"),
        )
    )


def daily_demand_trend(
    clean_trips: DataFrame, year: int = AUDIT_YEAR, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Count trips per service for every day of the year, with a 7-day trailing mean and weekday-aligned YoY change."""
    start_date = date(year, 1, 1)
    end_date = date(year, 12, 31)
    date_spine = create_literal_df(
        clean_trips.sparkSession,
        [(service,) for service in services],
        {"taxi_type": "string"},
    ).withColumn(
        "date", explode_date_range(start_date - timedelta(YEAR_AGO_DAYS), end_date)
    )
    service_window = Window.partitionBy("taxi_type").orderBy("date")
    return (
        date_spine.join(
            daily_trips(clean_trips, "taxi_type"), ["taxi_type", "date"], "left"
        )
        .fillna(0, ["trip_count"])
        .withColumn(
            "avg_7_days", avg("trip_count").over(service_window.rowsBetween(-6, 0))
        )
        .withColumn(
            "year_ago_count", lag("trip_count", YEAR_AGO_DAYS).over(service_window)
        )
        .withColumn(
            "change_pct", percent_change(col("year_ago_count"), col("trip_count"))
        )
        .filter(col("date") >= start_date)
    )


def daily_trips_by_site(
    clean_trips: DataFrame, zones: DataFrame, year: int = AUDIT_YEAR
) -> DataFrame:
    """Count trips in ``year`` by date and by the pickup location's weather site."""
    site_lookup = zones.select(
        col("locationid").alias("pickup_loc"), col("weather_site").alias("site")
    ).dropna()
    return daily_trips(
        clean_trips.filter(within_months(col("pickup_time"), year)).join(
            site_lookup, "pickup_loc"
        ),
        "site",
    )
