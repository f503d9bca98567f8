"""Tests for CGK hashing and benchmark matching, checked against exact edit distances."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cordon.llm.cgk import WalkHasher, find_best_match
from cordon.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_benchmark_passages,
    flag_contaminated,
)
from cordon.llm.texts import normalize_words
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def compute_edit_distances(pattern, text, anywhere):
    """Return the pattern's edit distance for each end position in the text. Matches start at 0 unless ``anywhere``."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_symbol in enumerate(pattern, start=1):
        prev_row, row = row, [i]
        for j, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_symbol != text_symbol),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_benchmark_df(spark, rows):
    return make_docs_df(spark, rows).withColumnRenamed("doc_id", "item_id")


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=9),
    st.lists(st.integers(0, 2), max_size=20),
)
def test_best_match_has_minimum_edit_distance(pattern, text):
    edits, start, end = find_best_match(np.array(pattern), np.array(text))
    assert (
        edits
        == min(compute_edit_distances(pattern, text, anywhere=True))
        == compute_edit_distances(pattern, text[start:end], False)[-1]
    )


def test_cgk_embedding_maps_small_edit_distance_to_small_hamming_distance():
    symbols = np.random.default_rng(0).integers(1, 2**32, 101, np.uint32)
    windows = np.stack((symbols[:50], np.delete(symbols[:51], 10), symbols[51:]))
    original, one_deleted, unrelated = np.moveaxis(
        WalkHasher.create(50, 200, seed=0).embed(windows), 2, 0
    )
    assert (windows[0] != windows[1]).mean() == 0.8
    assert (original != one_deleted).mean() < 0.25 and (
        original != unrelated
    ).mean() > 0.95


def test_normalize_words_lowercases_strips_punctuation_and_splits_ideographs():
    words = normalize_words(pa.array(["«ÉL» don’t—漢字。ok", None, "x"]))
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    assert (decoded, words.counts.tolist()) == (
        ["él", "don", "t", "漢", "字", "ok", "x"],
        [6, 0, 1],
    )


def test_finds_edited_items_with_exact_distance_and_no_false_positives(spark):
    generator = TextGenerator(1)
    config = MatchConfig()
    items = [generator.text(size) for size in range(8, 65, 2)]
    rows = [(-i, generator.text(300)) for i in range(1, 100)]
    expected = set()
    for doc_id in range(15 * len(items)):
        item = items[doc_id % len(items)]
        max_edits = config.edits(len(item.split()))
        edited_item = generator.edited(item, max_edits + (doc_id % 5 == 0))
        rows.append(
            (
                doc_id,
                f"{generator.text(doc_id % 3 * 9)} {edited_item.upper()} {generator.text(doc_id % 4 * 7)}",
            )
        )
        edits = min(
            compute_edit_distances(
                *(re.findall(r"\w+", text.lower()) for text in (item, rows[-1][1])),
                anywhere=True,
            )
        )
        expected |= (
            {(doc_id, doc_id % len(items), edits)} if edits <= max_edits else set()
        )
    matches = find_benchmark_passages(
        make_docs_df(spark, rows),
        make_benchmark_df(spark, list(enumerate(items))),
        per_pass=20,
    )
    actual = {(row.doc_id, row.item_id, row.edits) for row in matches.collect()}
    assert actual <= expected and len(actual) >= config.recall * len(expected) > 300


def test_handles_edge_cases_and_long_texts_in_documents_and_benchmark(spark):
    generator = TextGenerator(2)
    item = generator.text(30)
    long_item = generator.text(1280)
    items = make_benchmark_df(
        spark,
        [(1, item), (1, item), (None, long_item), (3, None), (4, ""), (5, "word")],
    )
    second_passage = " ".join(long_item.split()[64:128])
    contaminated_rows = [
        (70, f"{generator.text(200_000)} {item}"),
        (None, item),
        (None, item),
        (71, second_passage),
    ]
    docs = with_conflicting_columns(
        make_docs_df(spark, make_edge_case_rows() + contaminated_rows),
        "item_id",
        "contaminated",
    )
    matches = find_benchmark_passages(docs, items).select(
        "doc_id", "item_id", "item_word", "start", "end"
    )
    expected = [
        (70, 1, 0, 200_000, 200_030),
        *[(None, 1, 0, 0, 30)] * 2,
        (71, None, 64, 0, 64),
    ]
    assert to_multiset(matches.collect()) == to_multiset(expected)
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns and to_multiset(
        clean_docs.select("doc_id", "text").collect()
    ) == to_multiset(make_edge_case_rows())


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e f")]), ([(1, "a b c d e f"), (2, None)], [])]
)
def test_handles_empty_corpus_or_benchmark(spark, rows, items):
    flags = flag_contaminated(
        make_docs_df(spark, rows), make_benchmark_df(spark, items)
    )
    assert to_multiset(flags.collect()) == to_multiset(
        (doc_id, False, 0, None) for doc_id, _ in rows
    )


def test_drops_contaminated_document_shorter_than_benchmark_item(spark):
    words = TextGenerator(3).words(32)
    rows = [(i, " ".join(words[:i] + words[i + 1 :])) for i in range(32)]
    assert drop_contaminated(
        make_docs_df(spark, rows), make_benchmark_df(spark, [(1, " ".join(words))])
    ).isEmpty()
