"""Table maintenance for late-arriving, redelivered and corrected files and weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from cordon.operators import control_totals, deliveries
from cordon.operators.trips import normalize_trips
from cordon.plans.stages import report_revisions
from cordon.plans.stores import (
    DailyWeatherStore,
    MonthlyTripStore,
    write_by_pickup_month,
)
from cordon.settings import AUDIT_YEAR
from cordon.sources.archive import Archive
from cordon.sources.outputs import OutputFolder


def merge_redelivered_months(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    service: str = "yellow",
) -> DataFrame:
    """Merge late-arriving and redelivered files into the trip store, and report each month's current version."""
    archive = Archive(spark, data_dir)
    store = MonthlyTripStore(
        spark, OutputFolder(spark, out_dir).path(f"{service}_months"), service
    )
    store.initialize(archive.service_rows(service))
    store.merge(archive.redeliveries(service))
    return control_totals.summarize_file_versions(store.read())


def redelivery_diff(
    spark: SparkSession, data_dir: str, service: str = "yellow"
) -> DataFrame:
    """Count unchanged, added and removed rows in each redelivered file relative to its previous version."""
    archive = Archive(spark, data_dir)
    return deliveries.redelivery_diff(
        archive.service_rows(service), archive.redeliveries(service)
    )


def report_revision_after_redelivery(
    spark: SparkSession, data_dir: str, service: str = "yellow"
) -> DataFrame:
    """Show how the audit year's report metrics change after applying redelivered files, then also adding new months."""
    archive = Archive(spark, data_dir)
    in_audit_year = col("source_file").contains(str(AUDIT_YEAR))
    redelivered_df = normalize_trips(
        archive.redeliveries(service), service, keep=deliveries.DELIVERY_KEYS
    )
    return report_revisions(
        archive.trips("source_file").filter(in_audit_year),
        redelivered_df.filter(in_audit_year),
    )


def upsert_daily_weather(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert each site's daily rainfall from the weather responses, batched by fetch year."""
    responses_df = Archive(spark, data_dir).weather_responses()
    store = DailyWeatherStore(spark, OutputFolder(spark, out_dir).path("daily_weather"))
    fetch_year = F.year("fetched_at")
    for year in sorted(responses_df.agg(collect_set(fetch_year)).first()[0]):
        store.merge(responses_df.filter(fetch_year == year))
    return store.read()


def partitioned_trip_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write classified trips partitioned by service and pickup month, and count those from another month's file."""
    classified_df = Archive(spark, data_dir).classified_trips("source_file")
    return control_totals.summarize_monthly_arrivals(
        write_by_pickup_month(classified_df, OutputFolder(spark, out_dir))
    )
