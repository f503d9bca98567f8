"""Data quality checks on the inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cordon.operators import deliveries, imputation, quality, resends
from cordon.operators.trips import union_services
from cordon.plans.quarantine import quarantine_responses, quarantine_trips
from cordon.plans.stages import load_donor_months
from cordon.settings import SERVICES, AuditSettings
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder


def validate_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid trips and return row counts per source file and ``verdict``.

    A trip is invalid if it has missing timestamps, out-of-range dates, unknown locations or impossible values.
    """
    archive = Archive(spark, data_dir)
    trips = union_services(
        {service: archive.service_rows_as_stored(service) for service in SERVICES},
        ["source_file"],
    )
    validation_results = quarantine_trips(
        trips, archive.zones(), OutputFolder(spark, out_dir)
    )
    return validation_results.groupBy("source_file", "verdict").agg(
        count("*").alias("row_count")
    )


def validate_weather_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid weather responses and return the validation result for every response."""
    validation_results = quarantine_responses(
        Archive(spark, data_dir).weather_responses(), OutputFolder(spark, out_dir)
    )
    return validation_results.select(
        "response_id", "verdict", "day_count", "null_readings"
    )


def trip_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the audited numeric columns of each monthly file to detect broken or changed feeds."""
    return quality.profile_columns(Archive(spark, data_dir).trips("source_file"))


def vendor_feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor feed gaps longer than one day, so missing data is not mistaken for falling demand."""
    return quality.vendor_feed_gaps(Archive(spark, data_dir).trips("source_file"))


def monthly_fare_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fare drift between consecutive monthly files to detect tariff changes and broken feeds."""
    return quality.monthly_fare_drift(Archive(spark, data_dir).trips("source_file"))


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips within and across files."""
    return quality.duplicate_trips(Archive(spark, data_dir).trips("source_file"))


def resent_trip_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate records of the same trip, resent with slightly different timestamps."""
    return resends.cluster_resent_trips(Archive(spark, data_dir).trips())


def imputation_backtest(
    spark: SparkSession, data_dir: str, settings: AuditSettings = AuditSettings()
) -> DataFrame:
    """Compare the imputed month's expected daily trip counts with the actuals once the real file is delivered."""
    archive = Archive(spark, data_dir)
    delivered = archive.redeliveries(settings.imputed_service).filter(
        col("source_file") == settings.imputed_file
    )
    actual = deliveries.filter_to_versions(
        delivered, deliveries.get_latest_versions(delivered)
    )
    return imputation.imputation_backtest(
        load_donor_months(archive, settings), actual, settings
    )
