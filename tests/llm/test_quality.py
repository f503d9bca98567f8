"""Tests for quality metrics against a pure-Python reference, and for filtering of low-quality text."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from cordon.llm.quality import (
    QualityLimits,
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    fit_language_profiles,
)
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    make_overlapping_rows,
    with_conflicting_columns,
    split_words,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    generators = [TextGenerator(1, language=0), TextGenerator(2, language=1)]
    docs = make_docs_df(
        spark, [(doc_id, generators[doc_id % 2].text(200)) for doc_id in range(100)]
    )
    return fit_language_profiles(
        docs.withColumn("lang", when(col("doc_id") % 2 == 0, "first"))
    )


def test_counts_match_reference(spark):
    rows = (
        make_overlapping_rows(1, 30)
        + make_edge_case_rows()
        + [(30, TextGenerator(3).text(250_000))]
    )
    rows += [
        (31, "a #*\n \n \na #*\na #*\r\n\n\n<b>|\na #*"),
        (32, "x y z q x y z"),
        (33, "x y"),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "n_words", "kept")
    assert to_multiset(
        evaluate_quality(docs).select(COUNT_COLUMNS).collect()
    ) == to_multiset(reference_counts(*row) for row in rows)


def test_distance_is_zero_for_equal_and_one_for_disjoint_histograms():
    distances = jensen_shannon_distance(
        np.array([[2, 2, 0], [0, 0, 7], [5, 0, 0]]), np.array([0.5, 0.5, 0])
    )
    assert distances == pytest.approx([0, 1, np.sqrt(1.5 - 0.75 * np.log2(3))])


def test_keeps_prose_in_each_language_and_rejects_low_quality_text(spark, references):
    generator = TextGenerator(7)
    prose = generator.text(300)
    other_language_prose = TextGenerator(8, language=1).text(300)
    gibberish = prose.translate(str.maketrans("aeiouéü", "yyyyyyy"))
    low_quality_texts = [
        prose.upper(),
        prose.replace(" ", "$$ "),
        " ".join(map(str, range(10**5, 10**5 + 300))),
        gibberish,
    ]
    rows = list(
        enumerate([prose, other_language_prose, generator.text(50), *low_quality_texts])
    )
    result = (
        evaluate_quality(make_docs_df(spark, rows), references)
        .orderBy("doc_id")
        .collect()
    )
    assert not any(row.base_failed for row in result)
    assert [row.kept for row in result] == [True] * 3 + [False] * 4
    assert [row.reference for row in result[:2]] == ["first", None]
    assert result[-1].character_distance < 0.18 < result[-1].word_distance


def test_histogram_checks_skip_text_below_minimum_lengths(spark, references):
    docs = make_docs_df(
        spark,
        [(1, "1$ 2$ 3$"), (2, " ".join(f"{number}$" for number in range(100, 145)))],
    )
    result_df = evaluate_quality(docs, references, QualityLimits(min_words=1))
    assert {row.doc_id: row.kept for row in result_df.collect()} == {1: True, 2: False}


def test_drop_low_quality_preserves_input_columns(spark, references):
    docs = with_conflicting_columns(
        make_docs_df(spark, [(1, TextGenerator(4).text(99)), (2, None)]),
        "kept",
        "row",
        "n_words",
    )
    assert (
        drop_low_quality(docs, references).collect()
        == docs.filter("doc_id = 1").collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, "too short for any reference")]])
def test_handles_input_too_small_to_fit_language_profiles(spark, rows):
    assert evaluate_quality(make_docs_df(spark, rows)).select(
        "kept", "reference"
    ).collect() == [(False, None)] * len(rows)
