"""Output storage for Parquet tables, CSV logs and text, each written as a folder of part files.

Spark writes a success marker after the last part file. A folder without the marker is treated as missing, so partial
output from an interrupted run is never read as a complete result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cordon.session import new_work_dir
from cordon.sources.filesystem import Folder

_SUCCESS = "_SUCCESS"
_STAMP_FILE = "_STAMP"
# Spark's default CSV timestamp format truncates to milliseconds.
_CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
# Always overwrite all partitions and write the success marker, regardless of cluster defaults.
_WRITE_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": True,
}


class OutputFolder:
    """A folder of named results. Without a ``root``, it is a new folder under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root or new_work_dir(spark, "output"))
        # Cache the schemas of written tables to avoid a schema inference job on every read.
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return self.folder.path(name)

    def write_parquet(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite ``<table>.parquet`` and return a DataFrame that reads it back."""
        path = self.path(f"{table}.parquet")
        _writer(df).parquet(path, partitionBy=list(partition_by) or None)
        if partition_by and not self.folder.names(f"{table}.parquet"):
            # An empty partitioned write creates no data files, so a later session could not infer the schema.
            _writer(df.limit(0)).parquet(path)
        self._schemas[f"{table}.parquet"] = df.schema
        return self.spark.read.schema(df.schema).parquet(path).select(df.columns)

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite ``<name>.csv`` with CSV part files, each with a header. Preserves microseconds and nulls."""
        _writer(df).options(**_CSV_OPTIONS).csv(self.path(f"{name}.csv"))

    def write_text(self, name: str, lines: DataFrame) -> None:
        """Overwrite ``<name>.txt`` with the values of a single string column, one per line."""
        _writer(lines).text(self.path(f"{name}.txt"))

    def save_table(
        self, table: str, df: DataFrame, mode: str = "overwrite"
    ) -> DataFrame:
        """Create, overwrite or ``append`` to a catalog table stored in this folder, for use from SQL."""
        _writer(df).saveAsTable(
            table,
            format="parquet",
            mode=mode,
            path=self.folder.qualified(f"{table}.parquet"),
        )
        self._schemas.pop(f"{table}.parquet", None)
        return self.spark.table(table)

    def table_names(self) -> list[str]:
        """List the complete Parquet tables at the top level of the folder."""
        return sorted(
            filter(
                self.has_table,
                {name.removesuffix(".parquet") for name in self.folder.names()},
            )
        )

    def has_table(self, table: str) -> bool:
        return self._is_whole(f"{table}.parquet")

    def table(self, table: str) -> DataFrame:
        """Read a Parquet table written by an earlier stage. Raises if it is missing or incomplete."""
        if not self.has_table(table):
            raise FileNotFoundError(
                f"{self.folder.root} holds no finished table {table}; run its stage first."
            )
        return self.read_result(f"{table}.parquet")

    def read_result(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame | None:
        """Read a result, choosing the format from its file extension.

        Returns ``None`` for a missing or incomplete result or an unknown extension; a corrupt file raises an error.
        Without a ``schema``, the column types of a CSV are inferred in an extra pass.
        """
        if not self._is_whole(name):
            return None
        schema = schema or self._schemas.get(name)
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        match name.rpartition(".")[2]:
            case "parquet":
                return reader.parquet(self.path(name))
            case "csv":
                return reader.options(**_CSV_OPTIONS).csv(
                    self.path(name), inferSchema=schema is None
                )
            case "txt":
                return reader.text(self.path(name))
        return None

    def stamp(self, table: str) -> str | None:
        """Return the input fingerprint recorded by :meth:`set_stamp`, if any. Overwriting the table clears it."""
        name = f"{table}.parquet/{_STAMP_FILE}"
        return (
            self.folder.read_text(name)
            if self.has_table(table) and self.folder.exists(name)
            else None
        )

    def set_stamp(self, table: str, fingerprint: str) -> None:
        """Record a fingerprint of the inputs that a complete table was built from."""
        self.folder.write_text(f"{table}.parquet/{_STAMP_FILE}", fingerprint)

    def _is_whole(self, name: str) -> bool:
        return self.folder.is_file(name) or self.folder.exists(f"{name}/{_SUCCESS}")


def _writer(df: DataFrame) -> DataFrameWriter:
    return df.write.mode("overwrite").options(**_WRITE_OPTIONS)
