"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    lit,
    make_valid_utf8,
    xxhash64,
)

from cordon.llm.arrays import split_by_weight
from cordon.session import new_work_dir

MAX_DOC_ID = 2**63 - 1
BROADCAST_ROWS = 1_000_000
SLICE_BYTES = 2**20
ROW_OVERHEAD_BYTES = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows can be several megabytes each, and readers load an entire row group into memory.
_WIDE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, a non-null ``text`` and ``extra_cols``, dropping other columns to avoid name collisions."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_cols,
    )


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return ``text`` with invalid UTF-8 bytes replaced by U+FFFD, so downstream steps can decode it."""
    return make_valid_utf8(text_or_empty())


def row_key() -> Column:
    """Build a join key that handles null and duplicate IDs. Only rows with the same ID and text share a key."""
    return F.struct(
        doc_id_sort_key().alias("id"),
        xxhash64(isnull("doc_id"), text_or_empty()).alias("digest"),
    )


def doc_id_sort_key() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "_fields")
    df = df.withColumn(tmp_col, struct)
    return df.withColumns(
        {name: col(tmp_col)[name] for name in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each row's size in bytes, including a fixed overhead that also applies to empty texts."""
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + ROW_OVERHEAD_BYTES
    )


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable:
    """Create an Arrow UDF that applies ``func`` to size-limited slices. The UDF's first argument is a text column."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = split_by_weight(estimate_row_bytes(columns[0]), slice_bytes)
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    # Marked nondeterministic only to stop Spark from re-evaluating the UDF for each filter on its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object along with its class definitions. Python workers cache it across tasks."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return cloudpickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of at most ``BROADCAST_ROWS`` rows; larger ones shuffle."""
    return broadcast(table) if table.count() <= BROADCAST_ROWS else table


def filter_by_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``left_semi`` or ``left_anti`` join of ``row_key`` to a materialized table's ``key``."""
    key_col = unique_column_name(docs, "_key")
    return docs.join(
        broadcast_if_small(keys.select(col("key").alias(key_col))),
        row_key() == col(key_col),
        how,
    )


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared work directory, where it survives executor loss, and read it back."""
    return _materialize(df, new_work_dir(df.sparkSession, label))


@contextmanager
def store_briefly(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize ``df`` like ``store``, and delete the table when the context exits."""
    spark = df.sparkSession
    tmp_dir = new_work_dir(spark, label)
    try:
        yield _materialize(df, tmp_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(tmp_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def limit_arrow_batch_bytes(
    spark: SparkSession, batch_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to about ``batch_bytes``. The JVM and Python each hold several batch copies."""
    return _override_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes)
    )


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Shuffle files are deleted at job end instead of waiting for GC."""
    with _override_conf(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
