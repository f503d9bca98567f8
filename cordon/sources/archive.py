"""Reader for the archive: one Parquet table per input type, each a file or directory named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from cordon import schemas
from cordon.operators.fraud import classify_trips, clean_trips
from cordon.operators.trips import union_services
from cordon.operators.zones import filter_trips_touching_zone
from cordon.session import new_work_dir, map_concurrently
from cordon.settings import SERVICES
from cordon.sources.landing import LandingFolder
from cordon.sources.readers import read_files, stream_files

# Metadata column holding the Parquet file name and row index. Request it through ``keep`` like a source column.
ROW_POSITION = "row_place"


class Archive:
    """Reads the archive tables. Each trip table holds all of a service's monthly files, identified by ``source_file``.

    With ``streaming``, trips and listing pages are read as file streams; the other tables remain static.
    """

    def __init__(self, spark: SparkSession, root: str, streaming: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.streaming = streaming

    def service_rows(self, service: str) -> DataFrame:
        """Read a service's trips with their source column names."""
        schema = {"source_file": "string", **schemas.get_service_schema(service)}
        return self._read(f"{service}_trips", schema, self.streaming)

    def service_rows_as_stored(self, service: str) -> DataFrame:
        """Read a service's trips with an inferred schema; an explicit one would fill missing columns with nulls."""
        return self.spark.read.parquet(f"{self.root}/{service}_trips.parquet")

    def scan(self, service: str, year: int, month: int | None = None) -> DataFrame:
        """Read a service's trips for a year or month, filtering on the source file name only."""
        file_col = col("source_file")
        in_period = (
            file_col.contains(str(year))
            if month is None
            else file_col == schemas.monthly_file_name(service, year, month)
        )
        return self.service_rows(service).filter(in_period)

    def has_month(self, service: str, year: int, month: int) -> bool:
        return not self.scan(service, year, month).isEmpty()

    def file_names(self) -> DataFrame:
        """Return one ``filename`` row per landed monthly file."""
        return (
            self.trips("source_file")
            .select(col("source_file").alias("filename"))
            .distinct()
        )

    def trips(self, *keep: str) -> DataFrame:
        """Union all services' trips using the common schema, followed by the source columns in ``keep``."""
        service_dfs = {service: self.service_rows(service) for service in SERVICES}
        if ROW_POSITION in keep:
            position_col = struct("_metadata.file_name", "_metadata.row_index").alias(
                ROW_POSITION
            )
            service_dfs = {
                service: df.select("*", position_col)
                for service, df in service_dfs.items()
            }
        return union_services(service_dfs, keep)

    def classified_trips(self, *keep: str) -> DataFrame:
        """Return all trips with duration, speed, fraud flag and fraud reason."""
        return classify_trips(self.trips(*keep))

    def clean_trips(self, *keep: str) -> DataFrame:
        """Return trips that are not flagged by any fraud rule."""
        return clean_trips(self.classified_trips(*keep))

    def clean_zone_trips(self, *keep: str) -> DataFrame:
        """Return clean trips that start or end in the toll zone, as defined by the zone lookup table."""
        return filter_trips_touching_zone(self.clean_trips(*keep), self.zones())

    def unpack(
        self, raw_dir: str | None = None, only: Iterable[str] | None = None
    ) -> LandingFolder:
        """Restore the monthly files as originally delivered, optionally limited to the file names in ``only``.

        ``raw_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
        """
        file_filter = lit(True) if only is None else col("source_file").isin(list(only))
        landing = LandingFolder(
            self.spark, raw_dir or new_work_dir(self.spark, "landing")
        )
        map_concurrently(
            self.spark,
            landing.land,
            [self.service_rows(service).filter(file_filter) for service in SERVICES],
        )
        return landing

    def redeliveries(self, service: str) -> DataFrame:
        """Read redelivered monthly files. Each ``(source_file, delivered_at)`` pair identifies one version."""
        schema = {
            "source_file": "string",
            "delivered_at": "timestamp_ntz",
            **schemas.get_service_schema(service),
        }
        return self._read(f"{service}_redeliveries", schema)

    def listing_pages(self) -> DataFrame:
        return self._read("listing_pages", schemas.LISTING_PAGE_SCHEMA, self.streaming)

    def weather_responses(self) -> DataFrame:
        return self._read("weather_responses", schemas.WEATHER_RESPONSE_SCHEMA)

    def zones(self) -> DataFrame:
        return self._read("taxi_zones", schemas.ZONE_SCHEMA)

    def _read(
        self, table: str, schema: Mapping[str, str], streaming: bool = False
    ) -> DataFrame:
        if streaming:
            # Streaming sources reject a plain single-file path, so use a glob that matches a file or a directory.
            return stream_files(self.spark, schema, f"{self.root}/{{{table}}}.parquet")
        return read_files(self.spark, schema, f"{self.root}/{table}.parquet")
