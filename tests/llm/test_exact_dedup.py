"""Tests for byte-level and word-window deduplication, checked against a brute-force reference."""

from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cordon.llm.arrays import GOLDEN_RATIO_64
from cordon.llm.suffix_dedup import remove_repeated_bytes
from cordon.llm.suffix_sort import SuffixSorter
from cordon.llm.window_dedup import remove_repeated_windows
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    order_of,
    make_overlapping_rows,
    with_conflicting_columns,
    split_words,
)


def brute_force_dedup(rows, tokenize, width, within_document):
    """Yield each row's id, token count, removed token count, removed spans and remaining tokens."""
    sequences = [(doc_id, tokenize(text)) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, tokens in sorted(sequences, key=lambda row: order_of(row[0])):
        for start in range(len(tokens) - width + 1):
            min_id_by_window.setdefault(tokens[start : start + width], order_of(doc_id))
    for doc_id, tokens in sequences:
        removed_mask, seen_in_doc = [False] * len(tokens), set()
        for start in range(len(tokens) - width + 1):
            window = tokens[start : start + width]
            if min_id_by_window[window] < order_of(doc_id) or (
                within_document and window in seen_in_doc
            ):
                removed_mask[start : start + width] = [True] * width
            seen_in_doc.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(tokens)), removed_mask.__getitem__)
            if is_removed
        ]
        remaining_tokens = [
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        ]
        yield doc_id, len(tokens), sum(removed_mask), [
            (run[0], run[-1] + 1) for run in runs
        ], remaining_tokens


def expected_byte_dedup(rows, length):
    results = brute_force_dedup(
        rows, lambda text: (text or "").encode(), length, within_document=False
    )
    return to_multiset(
        (*fields, bytes(remaining_bytes)) for *fields, remaining_bytes in results
    )


def expected_window_dedup(rows, width):
    results = brute_force_dedup(
        rows, lambda text: tuple(split_words(text)), width, within_document=True
    )
    return to_multiset(
        (*fields, b" ".join(remaining_words).decode())
        for *fields, remaining_words in results
    )


@settings(deadline=None, max_examples=150)
@given(
    st.text("ab\x00", max_size=150),
    st.integers(1, 3),
    st.sampled_from([GOLDEN_RATIO_64, 1]),
)
def test_suffixes_are_sorted_even_when_hashes_collide(text, n_partitions, base):
    """A hash base of 1 forces collisions between all substrings that are permutations of each other."""
    data, starts = text.encode(), np.arange(len(text))
    sorter = SuffixSorter(np.frombuffer(data, np.uint8), base)
    order, lcp = sorter.sort(
        starts, np.full(len(data), len(data)), starts % n_partitions
    )
    assert order.tolist() == sorted(
        range(len(data)), key=lambda pos: (pos % n_partitions, data[pos:])
    )
    for prev, pos, prefix_len in zip(order, order[1:], lcp[1:]):
        assert prefix_len == (
            len(commonprefix([data[prev:], data[pos:]]))
            if (pos - prev) % n_partitions == 0
            else 0
        )


def test_hashed_extension_matches_exact_extension():
    rng = np.random.default_rng(0)
    sorter = SuffixSorter((rng.random(5000) < 0.02).astype(np.uint8))
    left, right = rng.integers(0, 4000, (2, 3000))
    limit = rng.integers(0, 300, 3000)
    assert (
        sorter.hashed_extension(left, right, limit)
        == sorter.exact_extension(left, right, limit)
    ).all()


def test_removes_duplicate_substrings_of_at_least_fifty_bytes(spark):
    shared = "".join(chr(65 + i) for i in range(50))
    rows = [
        (1, f"<{shared}>"),
        (2, f"(({shared}))"),
        (3, f"-{shared[:49]}-"),
        (4, shared[:25]),
        (5, shared[25:]),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_bytes(make_docs_df(spark, rows, 1)).collect()
    }
    assert {doc_id: row.n_removed for doc_id, row in result.items()} == {
        1: 0,
        2: 50,
        3: 0,
        4: 0,
        5: 0,
    }
    assert (bytes(result[2].kept), result[2].removed) == (b"(())", [(2, 52)])


@pytest.mark.parametrize(
    "length, crowded, block_bytes",
    [(50, 2**14, 2**22), (50, 3, 6000), (7, 20, 20000), (1, 5, 20000), (130, 4, 9000)],
)
def test_byte_dedup_matches_brute_force(spark, length, crowded, block_bytes):
    rows = make_overlapping_rows(length) + make_edge_case_rows()
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "n_bytes", "kept", "seeds"
    )
    result = remove_repeated_bytes(docs, length, crowded, block_bytes)
    assert to_multiset(result.collect()) == expected_byte_dedup(rows, length)


@pytest.mark.parametrize(
    "width, block_bytes", [(20, 2**22), (20, 900), (3, 20000), (1, 20000)]
)
def test_window_dedup_matches_brute_force(spark, width, block_bytes):
    rows = make_overlapping_rows(width) + make_edge_case_rows()
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "n_words", "kept_text", "seen"
    )
    assert to_multiset(
        remove_repeated_windows(docs, width, block_bytes).collect()
    ) == expected_window_dedup(rows, width)


def test_handles_long_texts_and_many_duplicates(spark):
    generator = TextGenerator(5)
    long_text = generator.text(60_000)
    duplicated_text = generator.text(40)
    rows = [
        (1, long_text),
        (2, f"{generator.text(30_000)} {long_text[-900:]}"),
        (3, generator.edited(long_text, 5)),
    ]
    rows += [(doc_id, f"{duplicated_text} {doc_id % 7}") for doc_id in range(10, 1500)]
    docs = make_docs_df(spark, rows)
    assert to_multiset(
        remove_repeated_bytes(docs, 50, 200, 2**17).collect()
    ) == expected_byte_dedup(rows, 50)
    assert to_multiset(
        remove_repeated_windows(docs, 20, 2**17).collect()
    ) == expected_window_dedup(rows, 20)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(None, ""), (2, "short")]])
def test_handles_inputs_without_a_full_window(spark, rows):
    assert to_multiset(
        remove_repeated_bytes(make_docs_df(spark, rows)).collect()
    ) == expected_byte_dedup(rows, 50)
    assert to_multiset(
        remove_repeated_windows(make_docs_df(spark, rows)).collect()
    ) == expected_window_dedup(rows, 20)
