"""Read a corpus from a directory containing one Parquet file or subdirectory per table."""

from pyspark.sql import DataFrame, SparkSession

from cordon.sources.filesystem import Folder

_MIN_TASK_BYTES = 2**20
_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, data_dir).path(f"{name}.parquet"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table. If it is too small for Spark to split, repartition it to use multiple cores."""
    documents_df = read_table(spark, data_dir, "documents")
    n_bytes = Folder(spark, data_dir).size_and_time("documents.parquet")[0]
    n_cores = spark.sparkContext.defaultParallelism
    if 2 * _MIN_TASK_BYTES <= n_bytes < n_cores * _SPLIT_BYTES:
        return documents_df.repartition(min(n_cores, n_bytes // _MIN_TASK_BYTES))
    return documents_df
