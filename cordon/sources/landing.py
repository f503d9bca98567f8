"""Access to the landing folder, where monthly trip files arrive under their published names."""

import uuid
from collections.abc import Mapping
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, substring_index, when

from cordon import schemas
from cordon.operators.rows import create_literal_df, union_all
from cordon.sources.filesystem import Folder
from cordon.sources.readers import (
    read_files_with_schema_drift,
    read_files,
    stream_files,
)

QUARANTINE = "_quarantine"


class LandingFolder:
    """A folder of monthly files for all services. Each is one Parquet file, or a folder of part files if large.

    Each month is read with its stored column types and cast to the service's schema. Extra columns are ignored
    unless ``further_columns`` declares their types. The monthly file name is added to every row as ``source_file``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        further_columns: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.further_columns = dict(further_columns or {})

    def months(
        self, service: str, year: int | None = None, month: int | None = None
    ) -> list[str]:
        """List the file names matching ``*<service>*<year>*.parquet`` for all years, one year or one month.

        Raises if the folder is missing, so a mistyped path cannot overwrite every output with an empty result.
        """
        if not self.folder.exists():
            raise FileNotFoundError(
                f"The landing folder {self.folder.root} does not exist."
            )
        pattern = (
            schemas.monthly_file_name(service, year, month)
            if month
            else f"*{service}*{year or ''}*.parquet"
        )
        return [name for name in self.folder.names() if fnmatchcase(name, pattern)]

    def scan(
        self, service: str, year: int | None = None, month: int | None = None
    ) -> DataFrame:
        """Read the files listed by :meth:`months`, or return an empty DataFrame if there are none.

        Files are selected by name only, so rows with out-of-range timestamps are kept and other files are never opened.
        """
        paths = [self.folder.path(name) for name in self.months(service, year, month)]
        schema = self._layout(service)
        casts = [
            expr(f"TRY_CAST({name} AS {sql_type}) AS {name}")
            for name, sql_type in schema.items()
        ]
        dfs = read_files_with_schema_drift(self.spark, schema, *paths)
        return union_all(df.select(_source_file(service), *casts) for df in dfs)

    def stream(self, service: str) -> DataFrame:
        """Return a streaming DataFrame over all of a service's files."""
        df = stream_files(
            self.spark, self._layout(service), self.folder.path(f"*{service}*.parquet")
        )
        return df.select(_source_file(service), "*")

    def has_month(self, service: str, year: int, month: int) -> bool:
        return self.folder.exists(schemas.monthly_file_name(service, year, month))

    def file_names(self) -> DataFrame:
        """Return one ``filename`` row per file in the landing folder."""
        return create_literal_df(
            self.spark,
            [(name,) for name in self.folder.names()],
            {"filename": "string"},
        )

    def versions(self, service: str) -> dict[str, tuple[int, int]]:
        """Return the size and modification time of each of a service's files, for change detection."""
        return {
            name: self.folder.size_and_time(name)
            for name in self.folder.names()
            if service in name
        }

    def listing_pages(self) -> DataFrame | None:
        """Read the publisher's listing pages from the landing folder, or return ``None`` if they are missing."""
        return self._table("listing_pages.parquet", schemas.LISTING_PAGE_SCHEMA)

    def weather_responses(self) -> DataFrame | None:
        """Read the weather responses from the landing folder, or return ``None`` if they are missing."""
        return self._table("weather_responses.parquet", schemas.WEATHER_RESPONSE_SCHEMA)

    def land(self, df: DataFrame) -> None:
        """Write one service's archived rows as monthly files named by their ``source_file``.

        Each task writes its own part file to a staging folder, and a month is renamed into place only once complete.
        Raises if the month already exists.
        """
        staging_dir = f"_incoming/{uuid.uuid4().hex}"
        df.write.partitionBy("source_file").parquet(self.folder.path(staging_dir))
        for partition in self.folder.names(staging_dir):
            self.folder.rename(
                f"{staging_dir}/{partition}", partition.removeprefix("source_file=")
            )

    def set_aside(self, name: str, reason: str) -> None:
        """Move a file under ``_quarantine/<reason>`` to exclude it from ingestion, preserving earlier copies there."""
        quarantine_dir = f"{QUARANTINE}/{reason}/{uuid.uuid4().hex}"
        self.folder.make_folder(quarantine_dir)
        self.folder.rename(name, f"{quarantine_dir}/{name}")

    def _table(self, name: str, schema: Mapping[str, str]) -> DataFrame | None:
        return (
            read_files(self.spark, schema, self.folder.path(name))
            if self.folder.exists(name)
            else None
        )

    def _layout(self, service: str) -> dict[str, str]:
        return schemas.get_service_schema(service) | self.further_columns


def _source_file(service: str) -> Column:
    file_name = col("_metadata.file_name")
    parent_name = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    return (
        when(file_name.contains(service), file_name)
        .otherwise(parent_name)
        .alias("source_file")
    )
