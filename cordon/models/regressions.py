"""Exact least-squares fits from aggregated moments."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    log,
    log1p,
    month,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from cordon.functions import terms
from cordon.functions.clock import weekday
from cordon.functions.stats import has_variation
from cordon.models.predictors import filter_plausible_durations
from cordon.operators.rows import create_literal_df
from cordon.settings import Comparison

METERED_RATE = 1
# Relative tolerance below which a residual variance is treated as floating-point noise.
_EPSILON = 1e-12


def fit_fare_model(
    clean_trips: DataFrame, years: tuple[int, ...] = Comparison().years
) -> DataFrame:
    """Regress metered fares on miles and minutes per taxi type and year, returning the base fare, rates and ``rmse``.

    All groups are fitted in one pass from their covariances. The estimates are null if the solution isn't unique.
    """
    miles = col("trip_distance")
    minutes = col("duration_minutes")
    fare = col("fare")
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    var_fare = var_pop(fare)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_fare_miles = covar_pop(fare, miles)
    cov_fare_minutes = covar_pop(fare, minutes)
    det = var_miles * var_minutes - cov_miles_minutes * cov_miles_minutes
    is_unique = (
        has_variation(miles)
        & has_variation(minutes)
        & (det > _EPSILON * var_miles * var_minutes)
    )

    per_mile = when(
        is_unique,
        try_divide(
            cov_fare_miles * var_minutes - cov_fare_minutes * cov_miles_minutes, det
        ),
    )
    per_minute = when(
        is_unique,
        try_divide(
            cov_fare_minutes * var_miles - cov_fare_miles * cov_miles_minutes, det
        ),
    )
    var_residual = var_fare - per_mile * cov_fare_miles - per_minute * cov_fare_minutes
    return (
        filter_plausible_durations(clean_trips)
        .filter(
            (col("ratecodeid") == METERED_RATE)
            & (fare > 0)
            & terms.pickup_year().isin(*years)
        )
        .groupBy("taxi_type", terms.pickup_year().alias("year"))
        .agg(
            count("*").alias("trip_count"),
            (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
                "base_fare"
            ),
            per_mile.alias("per_mile"),
            per_minute.alias("per_minute"),
            when(var_residual <= _EPSILON * var_fare, 0.0)
            .otherwise(sqrt(var_residual))
            .alias("rmse"),
        )
    )


def fit_rain_demand_regression(daily_counts: DataFrame, rain: DataFrame) -> DataFrame:
    """Estimate the coefficient of ln(1 + rain) in a regression of ln(trips) with weekday and month fixed effects.

    ``rain`` has one reading per date. Spark aggregates the days to moments per weekday and month, 84 rows at most. The
    fixed effects are then partialled out (Frisch-Waugh). The coefficient is null if rain is collinear with them.
    """
    log_rain = log1p("precipitation")
    log_trips = log("trip_count")
    moments = (
        daily_counts.join(rain.filter(col("precipitation") >= 0), "date")
        .groupBy(weekday(col("date")), month("date"))
        .agg(
            count("*"),
            avg(log_rain),
            avg(log_trips),
            var_pop(log_rain),
            covar_pop(log_rain, log_trips),
        )
        .collect()
    )
    weekdays, months, n_days, mean_log_rain, mean_log_trips, variance, covariance = (
        np.array(moments).reshape(-1, 7).T
    )

    weights = np.sqrt(n_days)[:, None]
    fixed_effects = (
        np.hstack([np.eye(7)[weekdays.astype(int)], np.eye(12)[months.astype(int) - 1]])
        * weights
    )
    means = np.column_stack([mean_log_rain, mean_log_trips]) * weights
    rain_residuals, trip_residuals = (
        means - fixed_effects @ np.linalg.lstsq(fixed_effects, means, rcond=1e-9)[0]
    ).T
    rain_rss = n_days @ variance + rain_residuals @ rain_residuals
    is_unique = rain_rss > _EPSILON * (n_days @ (variance + mean_log_rain**2))
    coefficient = (
        float((n_days @ covariance + rain_residuals @ trip_residuals) / rain_rss)
        if is_unique
        else None
    )
    schema = {"day_count": "bigint", "rain_coefficient": "double"}
    return create_literal_df(
        daily_counts.sparkSession, [(int(n_days.sum()), coefficient)], schema
    )
