"""Tests for the corpus pipeline on synthetic documents. The credential used here is fake."""

import numpy as np
import pytest
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

import corpus_pipeline
from cordon.llm.queries import tokenizer_path
from tests.llm.corpora import (
    TextGenerator,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def write_corpus(spark, corpus_dir, rows, benchmark_rows) -> str:
    docs = make_docs_df(spark, rows).withColumns(
        {"lang": lit(None).cast("string"), "source": lit("web")}
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    make_docs_df(spark, benchmark_rows).toDF("item_id", "text").write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, tmp_path):
    generator = TextGenerator(0)
    clean_texts = {doc_id: generator.text(300) for doc_id in range(40)}
    benchmark_text = generator.text(30)
    prefix = generator.text(200)
    dirty_rows = [
        (100, generator.text(200).upper()),
        (101, generator.text(20)),
        (102, None),
        (1, clean_texts[1]),
        (103, clean_texts[2]),
        (104, generator.edited(clean_texts[3], 2)),
        (
            105,
            f"{generator.text(90)} {generator.edited(benchmark_text, 2)} {generator.text(90)}",
        ),
        (106, f"{prefix} token = MadeUpValue123"),
    ]
    pieces_df = corpus_pipeline.run(
        spark,
        write_corpus(
            spark, tmp_path, [*clean_texts.items(), *dirty_rows], [(0, benchmark_text)]
        ),
    )
    tokens_by_doc = {}
    tokenizer = Tokenizer.from_file(tokenizer_path())
    for piece in pieces_df.orderBy("start").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    expected = clean_texts | {106: f"{prefix} token = [SECRET]"}
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_filter_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    corpus_dir = write_corpus(spark, tmp_path, make_edge_case_rows(), [(None, None)])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "kept", "secrets"
    )
    results = {
        name: stage(spark, docs, corpus_dir)
        for name, stage in corpus_pipeline.STAGES[:-1]
    }
    assert all(result.dtypes == docs.dtypes for result in results.values())
    assert {
        name: result.filter("text IS NULL").count() for name, result in results.items()
    } == {
        "quality_rules": 0,
        "near_dedup": 3,
        "decontamination": 3,
        "secret_scan": 3,
    }
    assert results["secret_scan"].filter("doc_id = 10").select(
        "text", "n_chars"
    ).collect() == [("[SECRET]", 8)]


@pytest.mark.parametrize("rows", [[], [(1, "rejected")]])
def test_empty_or_fully_filtered_corpus_returns_no_pieces(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, [])).collect()
        == []
    )
