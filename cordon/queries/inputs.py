"""Queries that inspect the raw inputs: monthly files, listing pages and weather responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cordon.operators import control_totals, listings, weather
from cordon.operators.rows import union_all
from cordon.operators.trips import normalize_trips
from cordon.settings import AUDIT_YEAR, SERVICES
from cordon.sources.archive import Archive


def scan_trip_files(
    spark: SparkSession,
    data_dir: str,
    years: range = range(AUDIT_YEAR - 2, AUDIT_YEAR + 1),
) -> DataFrame:
    """Unpack the monthly files, scan them by service and year, and summarize each file."""
    landing = Archive(spark, data_dir).unpack()
    trips = union_all(
        normalize_trips(
            landing.scan(service, year), service, keep=["source_file"]
        ).withColumn("file_year", lit(year))
        for service in SERVICES
        for year in years
    )
    return control_totals.summarize_files(
        trips.withColumnRenamed("taxi_type", "service"), "service", "file_year"
    )


def extract_file_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract links to yellow and green taxi Parquet files from every stored listing page."""
    return listings.extract_file_links(Archive(spark, data_dir).listing_pages())


def resolve_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link to each monthly file the audit requires."""
    return listings.resolve_source_files(
        listings.expected_files(spark), extract_file_links(spark, data_dir)
    )


def missing_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the required monthly files that no listing page links to, with the impact of each missing file."""
    return listings.missing_source_files(resolve_source_files(spark, data_dir))


def flatten_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid weather response into one row per daily reading."""
    readings = weather.flatten_daily_weather(
        Archive(spark, data_dir).weather_responses()
    )
    return readings.select("response_id", "pos", "site", "date", "precipitation")
