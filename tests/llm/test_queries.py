"""Tests for the corpus queries on the sample tables against pure-Python reference implementations."""

import hashlib
import zlib
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from cordon.llm import queries
from tests.llm.corpora import to_multiset
from tests.llm.test_exact_dedup import expected_byte_dedup, expected_window_dedup
from tests.llm.test_language_model import ReferenceModel, assert_scores_match_model
from tests.llm.test_licenses import reference_scan
from tests.llm.test_near_dedup import shingles
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_secret_scan import reference_findings


def table(data_dir, name, *columns) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir, f"{name}.parquet"), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def documents(data_dir):
    return table(data_dir, "documents", "doc_id", "text")


def test_quality_rules_match_reference_counts_and_labels(spark, data_dir, documents):
    result = queries.quality_rules(spark, data_dir).collect()
    assert list(result[0].asDict())[:8] == [*COUNT_COLUMNS, "kept"]
    assert to_multiset(row[:7] for row in result) == to_multiset(
        reference_counts(*row) for row in documents
    )
    labels = dict(table(data_dir, "labels", "doc_id", "quality"))
    eval_rows = [row for row in result if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.99


def test_license_labels(spark, data_dir, documents):
    def build_expected_row(doc_id, n_words, phrases, detections):
        starts = [start for start, *_ in phrases] or [None]
        all_matches = phrases + detections
        labels = [
            ",".join(sorted({label for *_, label, _ in matches}))
            for matches in (phrases, all_matches)
        ]
        return (
            doc_id,
            n_words,
            len(phrases),
            starts[0],
            starts[-1],
            *labels,
            max([0, *(match[-1] for match in all_matches)]),
        )

    result = queries.license_labels(spark, data_dir).collect()
    assert to_multiset(result) == to_multiset(
        build_expected_row(*reference_scan(*row)) for row in documents
    )


def test_suffix_array_dedup(spark, data_dir, documents):
    expected = [
        (*counts, len(spans), sha256(deduplicated))
        for *counts, spans, deduplicated in expected_byte_dedup(documents, 50)
    ]
    assert to_multiset(
        queries.suffix_array_dedup(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_substring_dedup(spark, data_dir, documents):
    expected = [
        (*counts, sha256(deduplicated))
        for *counts, _, deduplicated in expected_window_dedup(documents, 20)
    ]
    assert to_multiset(
        queries.substring_dedup(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_packed_sequences_contain_all_tokens_with_low_padding(
    spark, data_dir, documents
):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    sequence_lengths = defaultdict(int)
    remaining_tokens = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for doc_id, text in documents
    }
    for piece in queries.packed_sequences(spark, data_dir).orderBy("start").collect():
        assert piece.start + len(remaining_tokens[piece.doc_id]) == piece.doc_tokens
        assert piece.ids_crc32 == zlib.crc32(
            np.array(remaining_tokens[piece.doc_id][: piece.length], "<u4").tobytes()
        )
        del remaining_tokens[piece.doc_id][: piece.length]
        sequence_lengths[piece.sequence_id] += piece.length
    assert not any(remaining_tokens.values()) and max(sequence_lengths.values()) == 4096
    assert sum(
        4096 - length for length in sequence_lengths.values() if length.bit_count() > 1
    ) < 0.005 * sum(sequence_lengths.values())


def test_benchmark_contamination_flags_documents_containing_benchmark_text(
    spark, data_dir, documents
):
    benchmark_texts = [text.lower() for (text,) in table(data_dir, "benchmark", "text")]
    exact_match_ids = {
        doc_id
        for doc_id, text in documents
        if any(item in text.lower() for item in benchmark_texts)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, data_dir)
        .filter("contaminated")
        .collect()
    }
    assert exact_match_ids <= flagged_ids and 0 < len(flagged_ids) <= 1.1 * len(
        exact_match_ids
    )


def test_toxicity_scores_are_accurate_on_held_out_documents(spark, data_dir, documents):
    result = queries.toxicity_scores(spark, data_dir).collect()
    labels = dict(table(data_dir, "labels", "doc_id", "toxic"))
    assert to_multiset(row[:2] for row in result) == to_multiset(
        (doc_id, assign_fold(doc_id, 5) == 0) for doc_id, _ in documents
    )
    held_out = [row for row in result if row.held_out and row.doc_id in labels]
    y_true, y_pred = np.array(
        [(labels[row.doc_id], row.predicted) for row in held_out]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.75 and y_pred[y_true == 0].mean() <= 0.05


def test_language_model_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, data_dir, documents
):
    model = ReferenceModel(
        [text for doc_id, text in documents if assign_fold(doc_id, 7) != 2], 3
    )
    result = queries.language_model_scores(spark, data_dir)
    assert_scores_match_model(result.drop("train_tokens"), documents, model)
    held_out = result.filter("held_out").collect()
    assert {(assign_fold(row.doc_id, 7), row.train_tokens) for row in held_out} == {
        (2, model.unigrams.total())
    }
    assert np.median([row.score - row.base_score for row in held_out]) > 0


def test_near_duplicates(spark, data_dir, documents):
    shingle_sets = {
        doc_id: set(map(hash, shingles(text, 2))) for doc_id, text in documents
    }
    group_ids = {doc_id: doc_id for doc_id in shingle_sets}
    for left_id, right_id in combinations(
        sorted(shingle_sets, key=lambda doc_id: len(shingle_sets[doc_id])), 2
    ):
        smaller = shingle_sets[left_id]
        larger = shingle_sets[right_id]
        if 5 * len(smaller) >= 4 * len(larger) > 0 and 9 * len(
            smaller & larger
        ) >= 4 * (len(smaller) + len(larger)):
            ids_to_merge = {group_ids[left_id], group_ids[right_id]}
            group_ids = {
                doc_id: min(ids_to_merge) if group_id in ids_to_merge else group_id
                for doc_id, group_id in group_ids.items()
            }
    expected = [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in group_ids.items()
    ]
    assert to_multiset(
        queries.near_duplicates(spark, data_dir).collect()
    ) == to_multiset(expected)


def test_secret_findings(spark, data_dir, documents):
    def build_expected_row(doc_id, findings):
        spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in findings)
        return (
            doc_id,
            *(spans.count(kind) for kind in ("assign", "access", "hex")),
            sha256(spans),
            spans,
        )

    result = queries.secret_findings(spark, data_dir).collect()
    assert to_multiset(result) == to_multiset(
        build_expected_row(doc_id, reference_findings(text))
        for doc_id, text in documents
    )
