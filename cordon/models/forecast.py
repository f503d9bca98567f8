"""Forecast of daily pickups per location from the full trip history, with exponentially decaying weights."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    try_divide,
    when,
)

from cordon.functions.clock import explode_date_range, weekday
from cordon.operators.reports import daily_trips
from cordon.session import materialize

_YEAR = timedelta(weeks=52)
# Half-lives in days for the citywide level, a location's recent share, and its weekday seasonality.
_LEVEL_HALF_LIFE = 14
_SHARE_HALF_LIFE = 7
_SEASONALITY_HALF_LIFE = 180
# Trip count at which a location's weekday seasonality gets the same weight as the citywide one.
_PRIOR_TRIPS = 500
# Recent trip count at which a location's recent share gets the same weight as its long-term share.
_RECENT_PRIOR_TRIPS = 50


def daily_demand_forecast(
    clean_trips: DataFrame, zones: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return ``forecast_trips`` and ``actual_trips`` per location and date for ``days`` days from ``start``.

    The forecast is the product of expected citywide daily trips, the location's share, and its weekday seasonality.
    The share mainly reflects recent weeks. Low-volume locations are shrunk towards their long-term share and the
    citywide seasonality. The forecast uses all trips picked up before ``start`` and no later ones.
    """
    end = start + timedelta(days - 1)
    day = col("date")
    trips = col("trip_count")
    counts = materialize(
        daily_trips(
            clean_trips.withColumnRenamed("pickup_loc", "locationid"), "locationid"
        ),
        "pickups",
    )

    history = counts.filter(day < start).withColumn("weekday", weekday(day))
    # Decay by whole weeks to avoid overweighting the weekdays just before the start date.
    age = 7 * floor((datediff(lit(start), day) - 1) / 7)
    recent = F.sum(trips * _decay_weight(age, _SHARE_HALF_LIFE)).alias("recent")
    long_term = F.sum(trips * _decay_weight(age, _SEASONALITY_HALF_LIFE)).alias(
        "lasting"
    )
    city_recent, city_long_term = (
        total or 1.0 for total in history.agg(recent, long_term).first()
    )
    city_seasonality = history.groupBy("weekday").agg(
        (long_term / city_long_term).alias("city_pattern")
    )

    loc_recent, loc_long_term = (
        F.sum(name).over(Window.partitionBy("locationid"))
        for name in ("recent", "lasting")
    )
    share = _blend_shares(
        loc_recent / city_recent, loc_long_term / city_long_term, city_recent
    )
    seasonality = (col("lasting") + _PRIOR_TRIPS * col("city_pattern")) / (
        loc_long_term + _PRIOR_TRIPS
    )
    weekly_trips = 7 * _forecast_citywide_daily_trips(history, start, end)
    forecast = (
        zones.select("locationid", explode(sequence(lit(0), lit(6))).alias("weekday"))
        .join(
            history.groupBy("locationid", "weekday").agg(recent, long_term),
            ["locationid", "weekday"],
            "left",
        )
        .join(city_seasonality, "weekday", "left")
        .fillna(0)
        .select(
            "locationid",
            "weekday",
            (weekly_trips * share * seasonality).alias("forecast_trips"),
        )
    )
    return (
        zones.select("locationid", explode_date_range(start, end).alias("date"))
        .withColumn("weekday", weekday(day))
        .join(forecast, ["locationid", "weekday"])
        .join(counts, ["locationid", "date"], "left")
        .select(
            "locationid",
            "date",
            coalesce("trip_count", lit(0)).alias("actual_trips"),
            "forecast_trips",
        )
    )


def _decay_weight(age: Column, half_life: float) -> Column:
    return F.pow(0.5, age / half_life)


def _blend_shares(
    recent_share: Column, long_term_share: Column, city_recent: float
) -> Column:
    """Blend the recent and long-term shares, weighting the former by the larger of actual and expected recent trips."""
    sample_size = greatest(recent_share, long_term_share) * city_recent
    return long_term_share + (recent_share - long_term_share) * sample_size / (
        sample_size + _RECENT_PRIOR_TRIPS
    )


def _forecast_citywide_daily_trips(history: DataFrame, start: date, end: date) -> float:
    """Return the recent daily mean, scaled by the prior year's change from the recent period to the forecast period.

    The adjustment is damped when prior-year data is comparatively sparse, as it may be just a few bad timestamps.
    """
    daily_totals = history.groupBy("date").agg(F.sum("trip_count").alias("trips"))
    day = col("date")

    def mean_and_days(weight: Column) -> list[Column]:
        mean = try_divide(F.sum(weight * col("trips")), F.sum(weight))
        return [coalesce(stat, lit(0.0)) for stat in (mean, F.sum(weight))]

    def decay_before(cutoff: date) -> Column:
        return when(
            day < cutoff, _decay_weight(datediff(lit(cutoff), day), _LEVEL_HALF_LIFE)
        )

    horizon_weight = when(day.between(start - _YEAR, end - _YEAR), 1.0)
    stats = [
        stat
        for weight in (decay_before(start), decay_before(start - _YEAR), horizon_weight)
        for stat in mean_and_days(weight)
    ]
    recent_mean, recent_days, prior_mean, prior_days, prior_horizon_mean, _ = (
        daily_totals.agg(*stats).first()
    )
    recent_volume = recent_mean * recent_days
    prior_volume = min(prior_mean, prior_horizon_mean) * prior_days
    seasonal_weight = prior_volume**2 / (prior_volume**2 + (recent_volume / 4) ** 2 + 1)
    return (
        recent_mean * (prior_horizon_mean / prior_mean) ** seasonal_weight
        if prior_mean
        else recent_mean
    )
