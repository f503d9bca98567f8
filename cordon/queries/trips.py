"""Row-level trip queries: normalization, metrics, fraud classification, filtering, date shifting and sampling."""

from pyspark.sql import DataFrame, SparkSession

from cordon import schemas
from cordon.operators import fraud, sampling, trips, zones
from cordon.settings import SEED, SERVICES
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder


def union_services(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both services' trips using the common ten-column schema."""
    return Archive(spark, data_dir).trips()


def normalize_trips(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "normalized_trips",
) -> DataFrame:
    """Write normalized trips to one catalog table, overwriting it with the first service and appending the rest."""
    archive = Archive(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    for index, service in enumerate(SERVICES):
        normalized_df = trips.normalize_trips(archive.service_rows(service), service)
        outputs.save_table(
            table, normalized_df, mode="append" if index else "overwrite"
        )
    return spark.table(table)


def trip_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with duration and speed columns."""
    return fraud.trip_metrics(Archive(spark, data_dir).trips())


def classify_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all trips with duration, speed, fraud flag and first matching fraud reason."""
    return Archive(spark, data_dir).classified_trips()


def fraud_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that violate any fraud rule, with their duration and speed."""
    return fraud.fraud_audit(trip_metrics(spark, data_dir))


def fraud_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips flagged by the fraud rules."""
    return fraud.fraud_count(Archive(spark, data_dir).classified_trips())


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that are not flagged by any fraud rule."""
    return Archive(spark, data_dir).clean_trips()


def zone_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the clean trips that start or end in the toll zone."""
    return OutputFolder(spark, out_dir).write_parquet(
        "zone_trips", zones.zone_trips(clean_trips(spark, data_dir))
    )


def shift_years(spark: SparkSession, data_dir: str, years: int = 1) -> DataFrame:
    """Shift trip timestamps by whole calendar years so historical data can substitute for a later period."""
    return trips.shift_years(
        Archive(spark, data_dir).trips(), ["pickup_time", "dropoff_time"], years
    )


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.3, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of trips, without replacement."""
    trips_df = (
        Archive(spark, data_dir)
        .trips("source_file")
        .select("source_file", *schemas.TRIP_SCHEMA)
    )
    return sampling.sample_fraction(trips_df, fraction, seed)
