"""Corpus operators configured with production settings, run against a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text) and ``labels``
(doc_id, quality, toxic). Where an operator returns texts or token ids, its query returns a digest of them.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from cordon.llm.decontamination import flag_contaminated
from cordon.llm.language_model import fit_and_score
from cordon.llm.licenses import scan_licenses
from cordon.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from cordon.llm.packing import pack_documents
from cordon.llm.quality import evaluate_quality
from cordon.llm.secret_scan import BASIC_RULES, scan_secrets
from cordon.llm.suffix_dedup import remove_repeated_bytes
from cordon.llm.tables import read_documents, read_table
from cordon.llm.toxicity import score_texts, train_classifier
from cordon.llm.window_dedup import remove_repeated_windows

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer path. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, distances from the closest language, and whether it passes the quality filter."""
    return evaluate_quality(
        read_documents(spark, data_dir).select("doc_id", "text", "lang")
    ).drop("text", "lang")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, along with the highest match confidence."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    phrases = col("phrases")
    evidence = concat("phrases", "detections")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(phrases).cast("long").alias("n_base"),
        array_min(phrases.start).cast("long").alias("first_word"),
        array_max(phrases.start).cast("long").alias("last_word"),
        format_labels(phrases.label).alias("base_labels"),
        format_labels(evidence.label).alias("labels"),
        coalesce(array_max(evidence.confidence), lit(0.0)).alias("score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring found in an earlier document."""
    deduped_df = remove_repeated_bytes(read_documents(spark, data_dir), length=50)
    summary_cols = [
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    ]
    return deduped_df.select("doc_id", "n_bytes", "n_removed", *summary_cols)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into sequences of 512 to 4096 tokens."""
    chunks_df = pack_documents(
        read_documents(spark, data_dir), tokenizer_path(tokenizer_dir), END_ID
    )
    position_cols = ["sequence_id", "offset", "tier", "step_group", "rank"]
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        *position_cols,
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every previously seen 20-word window."""
    deduped_df = remove_repeated_windows(read_documents(spark, data_dir), width=20)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with up to 15% of its words edited."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a classifier trained on four of five corpus folds."""
    documents_df = read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out)
        .select("doc_id", col("toxic").alias("label"))
    )
    scored_df = score_texts(documents_df, train_classifier(documents_df, labels_df))
    predicted = (col("score") >= 0.5).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on six of seven corpus folds."""
    model, scores_df = fit_and_score(
        read_documents(spark, data_dir), training=~_in_fold(2, of=7)
    )
    return scores_df.select(
        "doc_id",
        (~col("trained")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word-bigram similarity and flag the one to keep in each group."""
    groups_df = near_duplicate_groups(
        read_documents(spark, data_dir), SimilarityConfig(width=2)
    )
    return groups_df.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unencoded ``BASIC_RULES`` findings, plus the spans of all findings."""
    kinds = [rule.kind for rule in BASIC_RULES]

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(findings, lambda x: concat_ws(":", x.kind, x.start, x.end)), ","
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(basic_findings, lambda x: x.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    basic_findings = F.filter(
        "secrets", lambda x: x.kind.isin(kinds) & (size(x.encodings) == 0)
    )
    summary_cols = [
        sha2(format_findings(basic_findings), 256).alias("base_sha256"),
        format_findings(col("secrets")).alias("spans"),
    ]
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *map(count_findings, kinds), *summary_cols
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
