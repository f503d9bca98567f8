"""Queries that fit models and score trips with them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cordon import schemas
from cordon.functions import terms
from cordon.functions.clock import start_of_day
from cordon.models import (
    anomalies,
    counterfactual,
    forecast,
    predictors,
    regressions,
    rhythms,
)
from cordon.operators import weather
from cordon.operators.reports import daily_trips
from cordon.settings import AUDIT_YEAR, Comparison
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder

# Trips picked up before this date form the training set; the rest form the holdout set.
HOLDOUT_START = date(AUDIT_YEAR, 9, 1)


def _split(trips: DataFrame, start: date) -> tuple[DataFrame, DataFrame]:
    is_train = col("pickup_time") < start_of_day(start)
    return trips.filter(is_train), trips.filter(~is_train)


def unpaid_surcharge_risk(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit and save a nonpayment risk model, then score holdout toll-zone trips, even if their surcharge is unknown."""
    train_trips, holdout_trips = _split(
        Archive(spark, data_dir).clean_zone_trips("ratecodeid", "payment_type"), start
    )
    path = OutputFolder(spark, out_dir).path("models/unpaid_risk")
    model = predictors.save_model(predictors.fit_unpaid_risk(train_trips), path)
    unpaid_label = terms.is_unpaid().cast("int").alias("unpaid")
    scored = predictors.score_unpaid_risk(model, holdout_trips)
    return scored.select(
        "taxi_type",
        "vendor_id",
        "pickup_time",
        *terms.ROUTE_COLUMNS,
        unpaid_label,
        "risk"
    )


def trip_duration_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = HOLDOUT_START,
) -> DataFrame:
    """Fit and save a trip duration model, then return predicted and metered durations for the holdout trips."""
    train_trips, holdout_trips = _split(
        predictors.filter_plausible_durations(Archive(spark, data_dir).clean_trips()),
        start,
    )
    path = OutputFolder(spark, out_dir).path("models/trip_duration")
    model = predictors.save_model(predictors.fit_trip_duration(train_trips), path)
    return predictors.predict_trip_duration(model, holdout_trips).select(
        "taxi_type",
        "pickup_time",
        *terms.ROUTE_COLUMNS,
        "trip_distance",
        "duration_minutes",
        "predicted_minutes"
    )


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the metered tariff per service and year from fares, to distinguish fare changes from the toll."""
    return regressions.fit_fare_model(
        Archive(spark, data_dir).clean_trips("ratecodeid")
    )


def rain_demand_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on daily demand, controlling for weekday and month."""
    archive = Archive(spark, data_dir)
    daily_counts = daily_trips(
        archive.clean_trips("source_file").filter(terms.in_file_month())
    )
    rain = weather.max_daily_rain(
        weather.get_latest_site_response(archive.weather_responses())
    )
    return regressions.fit_rain_demand_regression(daily_counts, rain)


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast four weeks of pickups per location, as an alternative to imputing a missing month from past trips."""
    archive = Archive(spark, data_dir)
    return forecast.daily_demand_forecast(archive.clean_trips(), archive.zones(), start)


def location_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup locations into four clusters by their time-of-day demand profile."""
    return rhythms.cluster_location_profiles(Archive(spark, data_dir).clean_trips())


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save baselines from clean trips, then score every trip against them.

    An anomaly without a ``fraud_reason`` was not caught by the fraud rules.
    """
    archive = Archive(spark, data_dir)
    baselines = anomalies.fit_baselines(archive.clean_trips(*anomalies.SOURCE_COLUMNS))
    stored_baselines = OutputFolder(spark, out_dir).write_parquet(
        "models/trip_norms", baselines, anomalies.BASELINE_PARTITION_COLUMNS
    )
    scored = anomalies.score_trips(
        archive.classified_trips(*anomalies.SOURCE_COLUMNS), stored_baselines
    )
    return scored.select(
        *schemas.TRIP_SCHEMA,
        "fraud_reason",
        "anomaly_score",
        "main_signal",
        "is_anomaly"
    )


def toll_counterfactual_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly pickups per toll-zone location with a counterfactual from matched controls, calendar and rain."""
    archive = Archive(spark, data_dir)
    rain = weather.max_daily_rain(
        weather.get_latest_responses(archive.weather_responses(), *Comparison().years)
    )
    return counterfactual.toll_counterfactual_demand(
        archive.clean_trips("source_file"), archive.zones(), rain
    )
