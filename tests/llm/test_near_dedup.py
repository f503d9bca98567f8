"""Tests for similarity sketches and near-duplicate grouping against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cordon.llm import arrays, frames, sketches
from cordon.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cordon.llm.texts import Texts
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    order_of,
    make_overlapping_rows,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width):
    """Return each row's shingle set and its near-duplicate group as a list of row indices."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [[index] for index in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and groups[i] is not groups[j]
            and 100 * overlap >= 80 * len(shingle_sets[i] | shingle_sets[j])
        ):
            merged = groups[i] + groups[j]
            for index in merged:
                groups[index] = merged
    return shingle_sets, groups


def expected_groups(rows, width):
    shingle_sets, groups = brute_force_groups(rows, width)
    group_ids = [
        min((rows[index][0] for index in group), key=order_of) for group in groups
    ]
    return to_multiset(
        (doc_id, len(shingle_set), group_id)
        for (doc_id, _), shingle_set, group_id in zip(rows, shingle_sets, group_ids)
    )


def make_adversarial_rows():
    """Build near-threshold duplicates, a transitive chain, texts with shared boilerplate, and a very long pair."""
    generator = TextGenerator(4)
    original = generator.text(150)
    passage = generator.text(70)
    long_text = generator.text(20_000)
    chain = [generator.text(200)]
    for _ in range(15):
        chain.append(generator.edited(chain[-1], 4))
    variants = [
        generator.edited(original, generator.random.randrange(1, 12))
        for _ in range(150)
    ]
    boilerplate = [
        f"{passage} {generator.text(generator.random.randrange(4, 30))}"
        for _ in range(80)
    ]
    texts = [
        *variants,
        *chain,
        *boilerplate,
        long_text,
        generator.edited(long_text, 50),
        original.upper(),
    ]
    return list(zip(generator.random.sample(range(5000, 9000), len(texts)), texts))


@pytest.mark.parametrize("size", [1, 5, 60, 3000])
def test_sketches_fill_all_bins_and_estimate_jaccard_similarity(size):
    """Each pair of sets shares ``4 * size`` of ``5 * size`` elements, for a Jaccard similarity of 0.8."""
    num_pairs, sketch_length = 60, 288
    hashes = arrays.mix64(np.arange(num_pairs * 5 * size)).reshape(num_pairs, -1)
    full_sketches = sketches.similarity_sketches(
        hashes.ravel(), np.full(num_pairs, 5 * size), sketch_length
    )
    subset_sketches = sketches.similarity_sketches(
        hashes[:, size:].ravel(), np.full(num_pairs, 4 * size), sketch_length
    )
    agreement = (full_sketches == subset_sketches).mean(axis=1)
    assert (subset_sketches >> 48 < 2 * sketch_length).all()
    assert abs(agreement.mean() - 0.8) < 0.01 and agreement.std() < 1.3 * np.sqrt(
        0.8 * 0.2 / sketch_length
    )


def test_single_element_sketch_falls_back_to_fixed_bin_rounds():
    rounds = (
        sketches.similarity_sketches(arrays.mix64(np.arange(1)), np.array([1]), 64)
        >> 48
    )
    assert 64 <= rounds.max() < 128


def test_bitmap_hamming_distance_never_exceeds_symmetric_difference():
    texts = [text for _, text in make_adversarial_rows()[::4]]
    bitmaps = Texts.of(
        sketches.parity_bitmaps(*sketches.shingle_hashes(pa.array(texts), 2))
    )
    matrix = sketches.bitmap_matrix(bitmaps, np.arange(len(texts)), 64)
    shingle_sets = [shingles(text, 2) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert np.bitwise_count(matrix[i] ^ matrix[j]).sum() <= len(
            shingle_sets[i] ^ shingle_sets[j]
        )


def test_groups_match_brute_force_with_inclusive_threshold(spark):
    boundary_rows = [
        (20, "a b c d e f"),
        (21, "A b c d e"),
        (22, "p q r s t"),
        (23, "p q r s"),
    ]
    rows = (
        make_adversarial_rows()
        + make_overlapping_rows(2, 60)
        + make_edge_case_rows()
        + boundary_rows
    )
    docs = with_conflicting_columns(make_docs_df(spark, rows), "component_id", "group")
    result = to_multiset(
        near_duplicate_groups(docs, SimilarityConfig(width=2)).collect()
    )
    assert result == expected_groups(rows, 2)
    assert {(21, 4, 20), (23, 3, 23)} <= set(result)


def test_groups_match_brute_force_with_small_tiles_skewed_buckets_and_shuffle_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rows = make_adversarial_rows()
    config = SimilarityConfig(width=3, first_tile=1, second_tile=7, crowded_bucket=10)
    assert to_multiset(
        near_duplicate_groups(make_docs_df(spark, rows), config).collect()
    ) == expected_groups(rows, 3)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = make_overlapping_rows(6, 50) + make_edge_case_rows()
    docs = with_conflicting_columns(make_docs_df(spark, rows), "keeps")
    deduplicated_df = drop_near_duplicates(docs)
    groups = {tuple(group) for group in brute_force_groups(rows, 5)[1]}
    assert deduplicated_df.columns == docs.columns
    expected = Counter(
        min((rows[index][0] for index in group), key=order_of) for group in groups
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(make_docs_df(spark, [])).collect() == []
