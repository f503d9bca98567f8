"""Round-trip tests for tokenization and sequence packing."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cordon.llm import tokenizing
from cordon.llm.packing import (
    TIERS,
    Piece,
    assemble_sequences,
    pack_into_tiers,
    pack_documents,
    assign_step_groups,
)
from cordon.llm.queries import tokenizer_path
from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    make_docs_df,
    make_edge_case_rows,
    make_overlapping_rows,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\xa0\u0301İe🙂",
    "it's",
    "'ll",
    "ΟΔΟΣ",
    "12",
    "?!",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    path = os.path.join(os.environ["TOKENIZER_DIR"], request.param)
    return tokenizing.CachingEncoder(path), Tokenizer.from_file(path)


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids, counts = encoder.encode(pa.array(texts))
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 3)
    encoder = tokenizing.CachingEncoder(tokenizer_path())
    texts = pa.array([TextGenerator(0).text(40)])
    assert (
        encoder.by_word
        and encoder.encode(texts)[0].tolist() == encoder.encode(texts)[0].tolist()
    )


def test_long_sequences_are_filled_from_shorter_tiers():
    assert list(pack_into_tiers([21, 6, 2, 4, 1], (4, 8))) == [
        (8, [Piece(8, 0, 0)]),
        (8, [Piece(8, 0, 8)]),
        (8, [Piece(6, 1, 0), Piece(2, 2, 0)]),
        (8, [Piece(5, 0, 16), Piece(1, 4, 0), Piece(2, 3, 0)]),
        (4, [Piece(2, 3, 2)]),
    ]


def test_step_groups_have_one_tier_and_similar_costs():
    groups, ranks = assign_step_groups(
        np.array([8, 4, 8, 8, 8]), np.array([64, 16, 20, 60, 22]), 2
    )
    assert (groups.tolist(), ranks.tolist()) == ([1, 0, 2, 1, 2], [0, 0, 1, 1, 0])


def test_packing_fills_sequences_and_includes_each_token_once(spark):
    rows = (
        make_overlapping_rows(1)
        + make_edge_case_rows()
        + [(50, TextGenerator(2).text(30_000))]
    )
    docs = with_conflicting_columns(make_docs_df(spark, rows), "ids", "pool")
    packed_df = pack_documents(docs, tokenizer_path(), 2, pool_bytes=10**5)
    pieces = packed_df.orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert to_multiset(
        (piece.doc_id, piece.doc_tokens, position, token)
        for piece in pieces
        for position, token in enumerate(
            np.frombuffer(piece.ids, "<u4").tolist(), piece.start
        )
    ) == to_multiset(
        (doc_id, len(ids), position, token)
        for doc_id, ids in encoded
        for position, token in enumerate(ids)
    )

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert (4 * piece.offset, 4 * piece.length) == (
            len(sequences[piece.sequence_id, piece.tier]),
            len(piece.ids),
        )
        sequences[piece.sequence_id, piece.tier] += piece.ids
    unfilled_pools = [
        sequence_id >> 32
        for (sequence_id, tier), ids in sequences.items()
        if len(ids) != 4 * tier
    ]
    assert len(set(unfilled_pools)) == len(unfilled_pools)
    assert all(
        tier in TIERS and len(ids) <= 4 * tier for (_, tier), ids in sequences.items()
    )
    assert {
        (row.sequence_id, row.tier): row.ids
        for row in assemble_sequences(packed_df).collect()
    } == sequences


def test_packing_is_independent_of_row_order(spark):
    rows = make_overlapping_rows(2, 60)
    input_dfs = make_docs_df(spark, rows), make_docs_df(spark, rows[::-1], 1)
    forward_df, reversed_df = (
        pack_documents(docs, tokenizer_path(), 2) for docs in input_dfs
    )
    assert to_multiset(forward_df.collect()) == to_multiset(reversed_df.collect())


def test_duplicate_rows_are_distributed_across_pools(spark):
    pieces = pack_documents(
        make_docs_df(spark, [(1, "the same")] * 900, 1),
        tokenizer_path(),
        2,
        pool_bytes=2**13,
    ).collect()
    pool_sizes = np.bincount([piece.sequence_id >> 32 for piece in pieces])
    assert len(pool_sizes) > 5 and pool_sizes.max() < 2 * pool_sizes.mean()


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(make_docs_df(spark, []), tokenizer_path(), 2).collect() == []
