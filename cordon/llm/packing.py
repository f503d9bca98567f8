"""Sequence packing of tokenised documents into multiple context sizes, with load-balanced training steps.

This follows Yao et al., "Hierarchical Balance Packing" (2025). Documents are shuffled into *pools* of bounded size,
each a random partition of the corpus, and every pool is packed independently:

1. A document is assigned to the shortest *tier* it fits in. Documents exceeding the longest tier are first split into
   full windows.
2. Starting from the longest tier, each sequence greedily takes the longest pending pieces that fit, so gaps in long
   windows are filled from the shorter tiers. If no piece fits a gap, it is filled with a prefix of the shortest piece.
3. A tier's sequences are sorted by attention cost, and consecutive sequences form a *step group*: one sequence per
   data-parallel rank, all of similar cost.
"""

from bisect import bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from cordon.llm import arrays, blocks, frames
from cordon.llm.tokenizing import CachingEncoder

TIERS = (512, 1024, 2048, 4096)
POOL_BYTES = 8 * 2**20
_BATCH_BYTES = 2 * 2**20
_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, "
    "sequence_id long, offset long, tier long, step_group long, rank long"
)


class Piece(NamedTuple):
    length: int
    document: int
    start: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    tiers: Sequence[int] = TIERS,
    n_ranks: int = 8,
    pool_bytes: int = POOL_BYTES,
) -> DataFrame:
    """Tokenise every text, append ``eos_id``, and pack each token into exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and ``offset``, and the sequence's ``tier`` (context
    size), ``step_group`` and ``rank``. Other columns are dropped. All sequences are full except the last of each pool.

    A null or empty text yields only the EOS token. Rows with null or duplicate ids are each packed once, like any
    other. Unless entire rows are duplicated, the result is independent of input order and partitioning.
    """
    if min(tiers) < 1 or n_ranks < 1:
        raise ValueError("Context sizes and the number of ranks must be positive.")
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        frames.valid_utf8_text().alias("text"),
    )
    n_pools = (
        texts.agg(F.sum(octet_length("text") + lit(frames.ROW_OVERHEAD_BYTES))).first()[
            0
        ]
        or 0
    ) // pool_bytes + 1
    encoder = frames.broadcast_value(docs.sparkSession, CachingEncoder(tokenizer_path))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shuffle_keys = _shuffle_keys(batch)
            for chunk in arrays.split_by_weight(
                frames.estimate_row_bytes(batch["text"]), blocks.BLOCK_BYTES
            ):
                ids, counts = encoder.value.encode(batch["text"][chunk])
                ids = np.insert(ids, np.cumsum(counts), eos_id)
                payloads = blocks.compress_payloads(ids, counts + 1)
                pools = arrays.assign_buckets(shuffle_keys[chunk], n_pools).astype(
                    np.int64
                )
                columns = {
                    "pool": pools,
                    "draw": shuffle_keys[chunk].view(np.int64),
                    "doc_id": batch["doc_id"][chunk],
                }
                yield pa.record_batch({**columns, "ids": payloads})

    texts = texts.withColumns(
        {
            "digest": xxhash64("doc_id", "text"),
            "position": monotonically_increasing_id(),
        }
    )
    # Materialise the token ids so that a task retry cannot assign duplicate rows to different pools.
    with frames.limit_arrow_batch_bytes(docs.sparkSession, _BATCH_BYTES):
        tokenized = frames.store(
            texts.mapInArrow(
                tokenize_batches, "pool long, draw long, doc_id long, ids binary"
            ),
            "tokens",
        )
    return tokenized.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, sorted(tiers), n_ranks), _PIECES_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the piece ``lengths`` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id", "tier", "step_group", "rank").agg(
        sorted_pieces
    )
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.withColumns({"ids": ids, "lengths": col("pieces.length")}).drop(
        "pieces"
    )


def pack_into_tiers(
    lengths: Sequence[int], tiers: Sequence[int]
) -> Iterator[tuple[int, list[Piece]]]:
    """Pack documents of the given lengths, yielding each sequence's tier and pieces. ``tiers`` must be ascending."""
    max_tier, pending = tiers[-1], []
    for doc_index, length in enumerate(lengths):
        tail_start = length - length % max_tier
        yield from (
            (max_tier, [Piece(max_tier, doc_index, start)])
            for start in range(0, tail_start, max_tier)
        )
        if tail_start < length:
            pending.append(Piece(length - tail_start, doc_index, tail_start))
    pending.sort()
    for shorter_tier, tier in reversed(list(zip([0, *tiers], tiers))):
        while pending and pending[-1].length > shorter_tier:
            yield tier, _fill_window(pending, tier)


def _fill_window(pending: list[Piece], capacity: int) -> list[Piece]:
    pieces = []
    while capacity and pending:
        piece = pending.pop(max(bisect_right(pending, (capacity + 1,)) - 1, 0))
        if piece.length > capacity:
            insort(
                pending,
                Piece(piece.length - capacity, piece.document, piece.start + capacity),
            )
            piece = Piece(capacity, piece.document, piece.start)
        pieces.append(piece)
        capacity -= piece.length
    return pieces


def assign_step_groups(
    tiers: np.ndarray, costs: np.ndarray, n_ranks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's step group and rank. A group holds sequences of one tier that are adjacent by cost."""
    order = np.lexsort((-costs, tiers))
    groups, rank_ids = np.empty((2, len(order)), np.int64)
    rank_ids[order] = (
        arrays.concat_ranges(
            0, arrays.find_runs(arrays.run_start_mask(tiers[order]))[1]
        )
        % n_ranks
    )
    groups[order] = np.cumsum(rank_ids[order] == 0) - 1
    return groups, rank_ids


def _shuffle_keys(batch: pa.RecordBatch) -> np.ndarray:
    """Derive a pseudo-random key from each row's content. Duplicate rows are salted by position to avoid pool skew."""
    digests, positions = (
        batch[name].to_numpy().view(np.uint64) for name in ("digest", "position")
    )
    digest_ids = arrays.distinct(digests)[1]
    return arrays.mix64(digests + positions * (np.bincount(digest_ids)[digest_ids] > 1))


def _pack_pool(pool: pa.Table, tiers: Sequence[int], n_ranks: int) -> pa.Table:
    pool = pool.sort_by("draw")
    documents = [
        blocks.unpack(payload, np.dtype("<u4")) for payload in pool["ids"].to_pylist()
    ]
    doc_tokens = np.array([len(ids) for ids in documents])
    sequence_tiers, sequences = zip(*pack_into_tiers(doc_tokens.tolist(), tiers))
    pieces = [piece for sequence in sequences for piece in sequence]
    lengths, doc_indices, starts = np.array(pieces).T
    n_pieces = np.array([len(sequence) for sequence in sequences])
    sequence_indices = arrays.segment_ids(n_pieces)
    pool_offsets = arrays.segment_offsets(lengths)[:-1]
    groups, rank_ids = assign_step_groups(
        np.array(sequence_tiers), arrays.segment_sums(lengths**2, n_pieces), n_ranks
    )
    base_id = pool["pool"][0].as_py() << 32
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": [
                documents[piece.document][
                    piece.start : piece.start + piece.length
                ].tobytes()
                for piece in pieces
            ],
            "sequence_id": base_id + sequence_indices,
            "offset": pool_offsets
            - pool_offsets[arrays.segment_offsets(n_pieces)[:-1]][sequence_indices],
            "tier": np.array(sequence_tiers)[sequence_indices],
            "step_group": base_id + groups[sequence_indices],
            "rank": rank_ids[sequence_indices],
        }
    )
