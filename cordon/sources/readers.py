"""Parquet readers with an explicit schema."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cordon.schemas import to_ddl
from cordon.session import map_concurrently

# Approximate micro-batch size limit, so a restart reprocesses one batch rather than the whole backlog.
MAX_BATCH_BYTES = 256 * 2**30


def read_files(
    spark: SparkSession, schema: Mapping[str, str], *paths: str
) -> DataFrame:
    """Read Parquet files or folders. Missing columns are null, and the result is empty if no paths are given."""
    return spark.read.schema(to_ddl(schema)).parquet(*paths)


def read_files_with_schema_drift(
    spark: SparkSession, schema: Mapping[str, str], *paths: str
) -> list[DataFrame]:
    """Like ``read_files``, but allow column types to differ between paths, such as an id stored as a double.

    Returns one DataFrame per distinct file schema, and always at least one. The caller must cast them to ``schema``.
    """

    def infer_file_schema(path: str) -> tuple[tuple[str, str], ...]:
        # Read timestamps directly as the declared type; a cast would apply the session time zone.
        dtypes = spark.read.parquet(path).dtypes
        file_types = {
            name.lower(): sql_type
            for name, sql_type in dtypes
            if sql_type not in ("timestamp", "void")
        }
        return tuple(
            (name, file_types.get(name.lower(), sql_type))
            for name, sql_type in schema.items()
        )

    paths_by_schema = defaultdict(list)
    for path, file_schema in zip(
        paths, map_concurrently(spark, infer_file_schema, paths), strict=True
    ):
        paths_by_schema[file_schema].append(path)
    return [
        read_files(spark, dict(file_schema), *group)
        for file_schema, group in paths_by_schema.items()
    ] or [read_files(spark, schema)]


def stream_files(
    spark: SparkSession, schema: Mapping[str, str], pattern: str
) -> DataFrame:
    """Return a streaming DataFrame over the files or folders that match a glob pattern.

    ``maxFileAge`` is raised because by default Spark skips files a week older than the newest, such as restored files.
    """
    options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}
    return spark.readStream.schema(to_ddl(schema)).options(**options).parquet(pattern)
