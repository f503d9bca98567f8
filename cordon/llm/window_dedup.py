"""Passage-level deduplication using Rabin-Karp hashes of sliding word windows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cordon.llm import arrays, blocks
from cordon.llm.frames import MAX_DOC_ID, select_id_and_text, store
from cordon.llm.texts import Spans

# Windows are bucketed by a second hash, so a fingerprint only has to be unique within its bucket.
_BUCKET_BASE = 0xD1342543DE82EF95
_ENTRY_DTYPE = np.dtype([("fingerprint", np.uint64), ("doc_id", np.int64)])
_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_windows(
    docs: DataFrame, width: int = 20, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a duplicate window of ``width`` words.

    Words are split on ASCII whitespace. A window is a duplicate if it also occurs in a document with a smaller id, or
    earlier in the same document. Matching uses the original input, so a first occurrence counts even if it loses words.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_removed``, the merged ``removed`` intervals of word
    indices (end exclusive) and ``kept_text``, the remaining words joined by spaces. Other columns are dropped. Nothing
    is removed from null texts or texts shorter than a window. Rows that share an id, identical or not, are not
    deduplicated against each other, and null ids sort last. Windows match if their 64-bit hash and bucket are equal.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    corpus = store(blocks.build_blocks(select_id_and_text(docs), block_bytes), "blocks")
    n_buckets = blocks.bucket_count(corpus, 2 * block_bytes)

    def build_requests(block: dict) -> tuple[np.ndarray, np.ndarray]:
        windows = _Windows(block, width, n_buckets)
        return windows.entries(), windows.buckets

    def deduplicate_block(block: dict) -> dict:
        windows = _Windows(block, width, n_buckets)
        return windows.without(
            windows.repeated(
                blocks.restore_request_order(block["seen"], windows.buckets, bool)
            )
        )

    seen = blocks.scatter_gather(
        corpus, build_requests, _ENTRY_DTYPE, _seen_in_earlier_document, "seen"
    )
    return blocks.map_blocks(
        corpus.join(seen, "block", "left"), deduplicate_block, _RESULT_SCHEMA
    )


def _seen_in_earlier_document(_bucket: int, entries: np.ndarray) -> np.ndarray:
    """Flag the entries in a bucket whose fingerprint also occurs in a document with a smaller id."""
    first_idx, window_ids = arrays.distinct(entries["fingerprint"])
    duplicate_idx = np.flatnonzero(np.bincount(window_ids)[window_ids] > 1)
    min_doc_id = np.full(len(first_idx), MAX_DOC_ID)
    np.minimum.at(
        min_doc_id, window_ids[duplicate_idx], entries["doc_id"][duplicate_idx]
    )
    return entries["doc_id"] > min_doc_id[window_ids]


class _Windows:
    """The word windows of a block. Only each window's first occurrence, which has the smallest id, is shuffled."""

    def __init__(self, block: dict, width: int, n_buckets: int):
        self.documents = blocks.DocumentBlock(block)
        self.width = width
        self.words = self.documents.texts.words()
        self.rows, self.starts = self.words.windows(width)
        hashes = self.words.hashes()
        self.fingerprints = arrays.PolynomialHash(hashes).rolling(width)[self.starts]
        first_idx, window_ids = arrays.distinct(self.fingerprints)
        self.first_equal = first_idx[window_ids]
        self.sent = np.sort(first_idx)
        bucket_hashes = arrays.PolynomialHash(hashes, _BUCKET_BASE).rolling(width)[
            self.starts[self.sent]
        ]
        self.buckets = arrays.assign_buckets(bucket_hashes, n_buckets)

    def entries(self) -> np.ndarray:
        ids = self.documents.ids[self.rows[self.sent]]
        return blocks.make_records(
            _ENTRY_DTYPE, fingerprint=self.fingerprints[self.sent], doc_id=ids
        )

    def repeated(self, seen_in_other_blocks: np.ndarray) -> np.ndarray:
        """Return a duplicate mask over all windows, given the cross-block results for the shuffled ones."""
        is_duplicate = np.ones(len(self.starts), bool)
        is_duplicate[self.sent] = seen_in_other_blocks
        first_rows = self.rows[self.first_equal]
        ties = np.flatnonzero(self.rows != first_rows)
        ties = ties[
            self.documents.ids[self.rows[ties]] == self.documents.ids[first_rows[ties]]
        ]
        first_in_row = ties[
            arrays.distinct(
                self.first_equal[ties] * len(self.documents.ids) + self.rows[ties]
            )[0]
        ]
        is_duplicate[first_in_row] = is_duplicate[self.first_equal[first_in_row]]
        return is_duplicate

    def without(self, is_duplicate: np.ndarray) -> dict:
        words = self.words
        starts = self.starts[is_duplicate]
        rows, starts, ends = arrays.merge_intervals(
            self.rows[is_duplicate], starts, starts + self.width
        )
        keep_mask = ~arrays.interval_mask(len(words.starts), starts, ends)
        n_kept = arrays.segment_sums(keep_mask, words.counts)
        intervals = arrays.to_struct_array(
            start=starts - words.offsets[rows], end=ends - words.offsets[rows]
        )
        return {
            "doc_id": self.documents.rows["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - n_kept,
            "removed": arrays.to_list_array(
                intervals, np.bincount(rows, minlength=len(n_kept))
            ),
            "kept_text": _join_with_spaces(words, keep_mask, n_kept),
        }


def _join_with_spaces(
    words: Spans, keep_mask: np.ndarray, n_kept: np.ndarray
) -> pa.Array:
    """Join each text's kept words, converting the whitespace byte after every word but the last to a space."""
    starts = words.starts[keep_mask]
    ends = words.ends[keep_mask]
    needs_separator = np.ones(len(starts), bool)
    needs_separator[np.cumsum(n_kept)[n_kept > 0] - 1] = False
    data = words.data.copy()
    data[ends[needs_separator]] = ord(" ")
    ends = ends + needs_separator
    sizes = arrays.segment_sums(ends - starts, n_kept)
    return arrays.to_binary_array(
        data[arrays.interval_mask(len(data), starts, ends)], sizes
    ).view(pa.string())
