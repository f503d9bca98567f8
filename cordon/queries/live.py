"""Streaming queries that incrementally update tables from the archive.

Each call processes the files added since the last call with the same ``out_dir`` and returns the full result.
"""

from pyspark.sql import DataFrame, SparkSession

from cordon.operators import weather
from cordon.settings import AUDIT_YEAR
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder
from cordon.streaming import aggregates, bursts, trips


def stream_daily_compliance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute daily surcharge compliance per service, updating days that receive late-arriving rows."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("daily_compliance")
    return aggregates.compliance_job(
        archive.clean_trips(), archive.zones(), root
    ).catch_up()


def stream_zone_speed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute traffic speed inside the toll zone over a one-hour sliding window."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("zone_speed")
    return aggregates.zone_speed_job(
        archive.clean_trips(), archive.zones(), root
    ).catch_up()


def stream_rain_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return trip counts per weather site and day, joined with daily rainfall."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("rain_demand")
    rain = weather.max_daily_rain(
        weather.get_latest_responses(archive.weather_responses(), AUDIT_YEAR)
    )
    return aggregates.rain_demand_job(
        archive.clean_trips(), archive.zones(), rain, root
    ).catch_up()


def stream_file_discovery(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track when each trip file was first and last seen on a listing page."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("file_catalog")
    return aggregates.file_discovery_job(archive.listing_pages(), root).catch_up()


def stream_fraud_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Emit an alert for each burst of flagged trips from the same vendor and location."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("fraud_bursts")
    return bursts.fraud_burst_job(archive.classified_trips(), root).catch_up()


def stream_dedup_trips(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate trips, including duplicates that arrive in later files."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("dedup")
    return trips.dedup_job(archive.trips(), root).catch_up()


def stream_refund_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match refunds to their original trips to identify surcharges that were paid and then refunded."""
    archive = Archive(spark, data_dir, streaming=True)
    root = OutputFolder(spark, out_dir).path("refund_match")
    return trips.refund_match_job(archive.trips("source_file"), root).catch_up()
