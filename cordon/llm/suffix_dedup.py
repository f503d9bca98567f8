"""Byte-exact substring deduplication across documents, using a distributed suffix array.

Suffixes that share their first ``length`` bytes (their *window*) must be in the same partition of the suffix array.
They are therefore partitioned by the window's *seed*, or minimizer: its minimum-hash substring of about half its
length. Consecutive suffixes usually share a seed and are shuffled together as one *fragment* of text.

1. Count seeds across the corpus. A partition whose suffixes all come from one document has no matches and is skipped.
   A skewed partition is split by the hash of the full window.
2. Shuffle the remaining fragments to their partitions and sort their suffixes. Adjacent suffixes with a longest common
   prefix (LCP) of at least ``length`` form an interval, in which all but those with the lowest id are marked.
3. Join the duplicate marks back to the documents and merge them into maximal byte ranges.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from cordon.llm import arrays, blocks
from cordon.llm.frames import select_id_and_text, store
from cordon.llm.suffix_sort import SuffixSorter

_IN_ONE_BLOCK, _SHARED, _CROWDED = range(3)
_SEED_ENTRY_DTYPE = np.dtype([("seed", np.uint32), ("count", np.uint32)])
_SCAN_BYTES = 2**16
_FRAGMENTS_PER_SORT = 2**15
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept binary"


def remove_repeated_bytes(
    df: DataFrame,
    length: int = 50,
    skew_threshold: int = 2**14,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``length``-byte substring that also occurs in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, the maximal ``removed`` byte intervals (end
    exclusive) and the ``kept`` bytes, which are binary because a removal may split a character. Other columns are
    dropped. Substrings are matched against the original input and never span documents; repeats within a document are
    kept. Nothing is removed from null or short texts. Rows that share an id, whether identical or not, are not
    deduplicated against each other, and null ids sort last.

    Seeds with more than ``skew_threshold`` fragments are split. Splitting and hash collisions don't affect the result.
    """
    if length < 1:
        raise ValueError("A repeated string needs at least one byte.")
    blocks_df = store(
        blocks.build_blocks(select_id_and_text(df), block_bytes), "blocks"
    )
    layout = _FragmentLayout(length, blocks.bucket_count(blocks_df, block_bytes))

    def build_seed_requests(block: dict) -> tuple[np.ndarray, np.ndarray]:
        seeds = _Seeds(blocks.DocumentBlock(block), layout)
        return seeds.entries, seeds.buckets

    def classify_seeds(_bucket: int, entries: np.ndarray) -> np.ndarray:
        seed_idx = arrays.distinct(entries["seed"])[1]
        conditions = [
            np.bincount(seed_idx, entries["count"]) > skew_threshold,
            np.bincount(seed_idx) > 1,
        ]
        return np.select(conditions, [_CROWDED, _SHARED], _IN_ONE_BLOCK).astype(
            np.uint8
        )[seed_idx]

    def build_suffix_requests(block: dict) -> tuple[np.ndarray, np.ndarray]:
        candidates = _Candidates(block, layout)
        return candidates.entries(), candidates.buckets

    seeds_df = store(
        blocks.scatter_gather(
            blocks_df, build_seed_requests, _SEED_ENTRY_DTYPE, classify_seeds, "seeds"
        ),
        "seeds",
    )
    blocks_df = blocks_df.join(seeds_df, "block", "left")
    marks_df = blocks.scatter_gather(
        blocks_df,
        build_suffix_requests,
        layout.entry_type,
        lambda _, entries: _mark_bucket_duplicates(entries, length),
        "marks",
    )
    marked_blocks_df = blocks_df.join(marks_df, "block", "left")
    return blocks.map_blocks(
        marked_blocks_df,
        lambda block: _Candidates(block, layout).cut(block["marks"]),
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class _FragmentLayout:
    length: int
    n_buckets: int

    @property
    def seeds_per_window(self) -> int:
        """Candidate seeds per window. Also the maximum windows per fragment, whose marks must fit a 32-bit mask."""
        return min(32, self.length, self.length // 2 + 2)

    @property
    def entry_type(self) -> np.dtype:
        text_field = ("text", np.uint8, (self.length + self.seeds_per_window - 1,))
        return np.dtype(
            [
                ("seed", np.uint32),
                ("lead", np.uint8),
                ("windows", np.uint8),
                ("doc_id", np.int64),
                text_field,
            ]
        )


@dataclass
class _Fragments:
    """Runs of ``windows`` consecutive suffixes beginning at ``starts`` that share the seed at ``starts + leads``."""

    starts: np.ndarray
    windows: np.ndarray
    leads: np.ndarray
    seeds: np.ndarray
    ids: np.ndarray

    def __getitem__(self, indices: np.ndarray) -> "_Fragments":
        return _Fragments(*(column[indices] for column in vars(self).values()))

    def partitions(self, offsets: np.ndarray | int = 0) -> np.ndarray:
        """Return the partition key (seed and distance to it) of the suffix ``offsets`` bytes into each fragment."""
        return self.seeds.astype(np.uint64) << 8 | (self.leads - offsets).astype(
            np.uint64
        )


class _DuplicateFragments:
    """Groups identical fragments by sorting their first suffixes. The copy with the lowest id represents each group."""

    def __init__(self, fragments: _Fragments, sorter: SuffixSorter, length: int):
        sizes = fragments.windows + length - 1
        order, lcp = sorter.sort(
            fragments.starts, fragments.starts + sizes, fragments.partitions()
        )
        group_starts, group_sizes = arrays.find_runs(lcp < sizes[order])
        self.originals = fragments[order[group_starts]]
        self.originals.ids = np.minimum.reduceat(fragments.ids[order], group_starts)
        self._original = np.empty(len(order), np.int64)
        self._original[order] = arrays.segment_ids(group_sizes)
        self._fragments = fragments

    def marks(self, original_marks: np.ndarray) -> np.ndarray:
        """Return each fragment's marks. Copies in later documents are fully marked; others inherit their original's."""
        in_later_doc = self._fragments.ids > self.originals.ids[self._original]
        return np.where(
            in_later_doc,
            (1 << self._fragments.windows) - 1,
            original_marks[self._original],
        )


class _Seeds:
    """All fragments of a block, and their distinct seeds."""

    def __init__(self, documents: blocks.DocumentBlock, layout: _FragmentLayout):
        self._fragments = _extract_fragments(documents, layout)
        self._firsts, self._seed = arrays.distinct(self._fragments.seeds)
        seeds = self._fragments.seeds[self._firsts]
        self.entries = blocks.make_records(
            _SEED_ENTRY_DTYPE, seed=seeds, count=np.bincount(self._seed)
        )
        self.buckets = arrays.assign_buckets(seeds, layout.n_buckets)

    def shared(self, responses: list[bytes] | None) -> _Fragments:
        """Return the fragments whose seed also occurs in another document."""
        is_shared = (
            blocks.restore_request_order(responses, self.buckets, np.uint8)
            != _IN_ONE_BLOCK
        )
        doc_ids = self._fragments.ids
        is_shared[self._seed[doc_ids != doc_ids[self._firsts][self._seed]]] = True
        return self._fragments[np.flatnonzero(is_shared[self._seed])]

    def crowded(self, responses: list[bytes] | None) -> np.ndarray:
        return self._fragments.seeds[
            self._firsts[
                blocks.restore_request_order(responses, self.buckets, np.uint8)
                == _CROWDED
            ]
        ]


class _Candidates:
    """A block's suffixes that may have a match, deduplicated into distinct fragments before the shuffle and sort."""

    def __init__(self, block: dict, layout: _FragmentLayout):
        self._documents = blocks.DocumentBlock(block)
        self._layout = layout
        seeds = _Seeds(self._documents, layout)
        sorter = SuffixSorter(self._documents.texts.data)
        self._shared = seeds.shared(block["seeds"])
        self._whole = _DuplicateFragments(self._shared, sorter, layout.length)
        self._split = _DuplicateFragments(
            self._pieces(seeds.crowded(block["seeds"])), sorter, layout.length
        )
        self.buckets = arrays.assign_buckets(
            self._split.originals.seeds, layout.n_buckets
        )

    def entries(self) -> np.ndarray:
        fragments = self._split.originals
        entry_type = self._layout.entry_type
        width = entry_type["text"].shape[0]
        padded = np.concatenate((self._documents.texts.data, np.zeros(width, np.uint8)))
        text = np.lib.stride_tricks.sliding_window_view(padded, width)[fragments.starts]
        text *= (
            np.arange(width) < (fragments.windows + self._layout.length - 1)[:, None]
        )
        fields = {
            "seed": fragments.seeds,
            "lead": fragments.leads,
            "windows": fragments.windows,
            "doc_id": fragments.ids,
            "text": text,
        }
        return blocks.make_records(entry_type, **fields)

    def cut(self, responses: list[bytes] | None) -> dict:
        """Remove the bytes covered by marked windows from the block's documents and return the result columns."""
        piece_marks = self._split.marks(
            blocks.restore_request_order(responses, self.buckets, np.uint32)
        )
        marks = self._whole.marks(
            arrays.segment_sums(piece_marks << self._piece_steps, self._piece_counts)
        )
        marked_idx = np.flatnonzero(marks)
        marks = marks[marked_idx]
        starts = self._shared.starts[marked_idx]
        # All windows in a fragment overlap, so its lowest and highest set bits define one contiguous interval.
        low_bit = np.frexp(marks & -marks)[1] - 1
        high_bit = np.frexp(marks)[1] - 1
        texts = self._documents.texts
        ends = starts + high_bit + self._layout.length
        rows, starts, ends = arrays.merge_intervals(
            texts.row_at(starts), starts + low_bit, ends
        )
        n_intervals = np.bincount(rows, minlength=len(texts))
        n_removed = arrays.segment_sums(ends - starts, n_intervals)
        intervals = arrays.to_struct_array(
            start=starts - texts.offsets[rows], end=ends - texts.offsets[rows]
        )
        kept_bytes = texts.data[~arrays.interval_mask(len(texts.data), starts, ends)]
        return {
            "doc_id": self._documents.rows["doc_id"],
            "n_bytes": texts.sizes,
            "n_removed": n_removed,
            "removed": arrays.to_list_array(intervals, n_intervals),
            "kept": arrays.to_binary_array(kept_bytes, texts.sizes - n_removed),
        }

    def _pieces(self, skewed_seeds: np.ndarray) -> _Fragments:
        """Return the distinct fragments, splitting those with skewed seeds into single windows keyed by window hash."""
        fragments = self._whole.originals
        is_skewed = np.isin(fragments.seeds, skewed_seeds)
        self._piece_counts = np.where(is_skewed, fragments.windows, 1)
        self._piece_steps = arrays.concat_ranges(0, self._piece_counts)
        pieces = fragments[arrays.segment_ids(self._piece_counts)]
        is_split = np.repeat(is_skewed, self._piece_counts)
        pieces.starts += self._piece_steps
        pieces.windows[is_split], pieces.leads[is_split] = 1, 0
        starts = pieces.starts[is_split]
        pieces.seeds[is_split] = arrays.span_hashes(
            self._documents.texts.data, starts, starts + self._layout.length
        )
        return pieces


def _extract_fragments(
    documents: blocks.DocumentBlock, layout: _FragmentLayout
) -> _Fragments:
    texts, length = documents.texts, layout.length
    n_windows = np.maximum(texts.sizes - length + 1, 0)
    is_window_start = arrays.interval_mask(
        len(texts.data), texts.offsets[:-1], texts.offsets[:-1] + n_windows
    )
    batches = [(np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)]
    for offset in range(0, len(texts.data) - length + 1, _SCAN_BYTES):
        data = texts.data[offset : offset + _SCAN_BYTES + length - 1]
        hashes = arrays.PolynomialHash(data).rolling(
            length - layout.seeds_per_window + 1
        )
        seed_pos = _sliding_argmin(hashes >> 32, layout.seeds_per_window)
        seed_pos[~is_window_start[offset : offset + len(seed_pos)]] = -1
        starts, windows = arrays.find_runs(arrays.run_start_mask(seed_pos))
        is_valid = seed_pos[starts] >= 0
        starts, seed_pos = starts[is_valid], seed_pos[starts[is_valid]]
        batches.append(
            (
                offset + starts,
                windows[is_valid],
                seed_pos - starts,
                arrays.mix64(hashes[seed_pos]),
            )
        )
    starts, windows, seed_offsets, seeds = map(np.concatenate, zip(*batches))
    doc_ids = np.repeat(documents.ids, np.diff(np.searchsorted(starts, texts.offsets)))
    return _Fragments(starts, windows, seed_offsets, seeds, doc_ids)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each sliding window of ``width`` 32-bit values."""
    minima = values << 32 | np.arange(len(values), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima = np.minimum(minima[:-step], minima[step:])
        current_width = current_width + step
    return (minima & np.uint64(0xFFFFFFFF)).view(np.int64)


def _mark_bucket_duplicates(entries: np.ndarray, length: int) -> np.ndarray:
    """Return each fragment's bitmask of windows also found in a lower-id document. Partitions are sorted in batches."""
    marks = np.empty(len(entries), np.uint32)
    n_batches = len(entries) // _FRAGMENTS_PER_SORT + 1
    batch_ids = entries["seed"] % n_batches
    for batch_id in range(n_batches):
        indices = np.flatnonzero(batch_ids == batch_id)
        marks[indices] = _mark_fragment_duplicates(entries.take(indices), length)
    return marks


def _mark_fragment_duplicates(entries: np.ndarray, length: int) -> np.ndarray:
    sorter = SuffixSorter(entries["text"].ravel())
    starts = np.arange(len(entries)) * entries["text"].shape[1]
    windows = entries["windows"].astype(np.int64)
    seed_offsets = entries["lead"].astype(np.int64)
    groups = _DuplicateFragments(
        _Fragments(starts, windows, seed_offsets, entries["seed"], entries["doc_id"]),
        sorter,
        length,
    )

    windows = groups.originals.windows
    suffixes = groups.originals[arrays.segment_ids(windows)]
    offsets = arrays.concat_ranges(0, windows)
    ends = suffixes.starts + suffixes.windows + length - 1
    order, lcp = sorter.sort(
        suffixes.starts + offsets, ends, suffixes.partitions(offsets)
    )
    interval_starts, interval_sizes = arrays.find_runs(lcp < length)
    doc_ids = suffixes.ids[order]
    is_duplicate = np.empty(len(order), np.int64)
    is_duplicate[order] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, interval_starts), interval_sizes
    )
    return groups.marks(arrays.segment_sums(is_duplicate << offsets, windows))
