"""Pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet and passed to the next. All stages but the last preserve their input
columns, including extra ones. The first stage drops null, empty and short texts; later stages pass them through if
they receive any. Null or duplicate ids are tolerated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from cordon.llm.decontamination import drop_contaminated
from cordon.llm.near_dedup import drop_near_duplicates
from cordon.llm.packing import pack_documents
from cordon.llm.quality import drop_low_quality
from cordon.llm.queries import END_ID, tokenizer_path
from cordon.llm.secret_scan import redact_secrets
from cordon.llm.tables import read_documents, read_table
from cordon.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or match none of the corpus languages."""
    return drop_low_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates (80% five-word shingle overlap), keeping one row with each group's lowest id."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No documents are dropped."""
    redacted_docs = redact_secrets(docs)
    return (
        redacted_docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_docs
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence."""
    return pack_documents(docs, tokenizer_path(), END_ID).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
