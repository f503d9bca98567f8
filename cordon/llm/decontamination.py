"""Detect benchmark contamination in documents using approximate word-level matching.

Texts are compared as word sequences, ignoring case and punctuation. Items are bucketed by length, and a document's
sliding windows of each length are hashed with repeated CGK walks. An item that shares a hash key with a window is a
candidate and is verified by exact edit distance. A bigram filter prunes only windows that provably can't match: an
edit changes at most two bigrams, so a window must contain a minimum number of bigrams that occur in the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, xxhash64

from cordon.llm import arrays, blocks, frames
from cordon.llm.cgk import WalkHasher, find_best_match
from cordon.llm.texts import Spans, normalize_words

PASSAGE_WORDS = 64
PASSAGES_PER_PASS = 10_000
_WINDOW_WIDTHS = np.array([1, 2, 3, 4, 5, 6, 7, 9, 11, 14, 17, 21, 26, 32, 40, 50])
_WINDOWS_PER_CALL = 512
_FILTER_BITS = 22
_MATCH_FIELDS = dict.fromkeys(
    ("item_id", "item_word", "n_words", "start", "end", "edits"), pa.int64()
)


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings: allow up to ``edit_percent`` edits per 100 words, with a target ``recall``.

    Exact matches are always found. Items shorter than ``min_words`` words don't indicate contamination and are skipped.
    """

    edit_percent: int = 15
    recall: float = 0.99
    min_words: int = 5
    seed: int = 0

    def edits(self, n_words: int) -> int:
        return self.edit_percent * n_words // 100


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    per_pass: int = PASSAGES_PER_PASS,
) -> DataFrame:
    """Return the best match of each benchmark passage found in each document row.

    ``benchmark`` has an integer ``item_id`` and a ``text`` column. Items over 64 words are split evenly into passages.
    The output columns are ``doc_id``, the row ``key``, ``item_id``, the passage's word offset ``item_word`` and length
    ``n_words``, the match's ``start`` and ``end`` word offsets in the document, and the edit distance ``edits``.

    Null and empty texts on either side never match. IDs may be null or duplicated; duplicate documents are each
    reported, while duplicate items are reported once. At most ``per_pass`` passages are broadcast at a time, so a
    larger benchmark requires multiple passes over the documents.
    """
    if config.min_words < 1 or not 0 <= config.edit_percent < 50:
        raise ValueError(
            "An item needs at least one word, and fewer than half of its words may be edited."
        )
    spark = docs.sparkSession
    texts = frames.select_id_and_text(docs, frames.row_key().alias("key")).withColumn(
        "text", frames.valid_utf8_text()
    )
    schema = f"doc_id long, key {texts.schema['key'].dataType.simpleString()}, {' long, '.join(_MATCH_FIELDS)} long"
    match_dfs = []
    for passages in _batch_passages(
        _split_passages(benchmark, config.min_words), per_pass
    ):
        index = frames.broadcast_value(spark, _PassageIndex(passages, config))

        def search_partition(
            batches: Iterator[pa.RecordBatch], index=index
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_slice in arrays.split_by_weight(
                    frames.estimate_row_bytes(batch["text"]), blocks.BLOCK_BYTES
                ):
                    yield index.value.matches(batch[row_slice])

        match_dfs.append(
            frames.store(
                texts.mapInArrow(search_partition, schema), "benchmark-matches"
            )
        )
        index.unpersist()
    return reduce(DataFrame.union, match_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched item count ``n_items`` and ``least_edits``."""
    matches = find_benchmark_passages(docs, benchmark, config)
    item_edits = matches.groupBy("key", "item_id").agg(F.min("edits").alias("edits"))
    doc_stats = item_edits.groupBy("key").agg(
        count("*").alias("n_items"), F.min("edits").alias("least_edits")
    )
    doc_stats = frames.broadcast_if_small(frames.store(doc_stats, "contaminated"))
    joined = (
        frames.select_id_and_text(docs, frames.row_key().alias("key"))
        .drop("text")
        .join(doc_stats, "key", "left")
    )
    n_items = coalesce("n_items", lit(0))
    return joined.select(
        "doc_id",
        (n_items > 0).alias("contaminated"),
        n_items.alias("n_items"),
        "least_edits",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows matched by ``find_benchmark_passages``, preserving all input columns."""
    keys = frames.store(
        find_benchmark_passages(docs, benchmark, config).select("key").distinct(),
        "contaminated",
    )
    return frames.filter_by_key(docs, keys, "left_anti")


def _split_passages(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Split benchmark items into passages of bounded length, with one row of word hashes per passage."""

    def split_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = normalize_words(batch["text"])
            n_passages = -(-words.counts // PASSAGE_WORDS) * (words.counts >= min_words)
            rows, passage_idx = arrays.segment_ids(n_passages), arrays.concat_ranges(
                0, n_passages
            )
            starts, ends = (
                words.counts[rows] * bound // n_passages[rows]
                for bound in (passage_idx, passage_idx + 1)
            )
            hashes = _symbols(words)[
                arrays.concat_ranges(words.offsets[rows] + starts, ends - starts)
            ].view(np.int64)
            columns = [
                batch["item_id"].take(rows),
                starts,
                arrays.to_list_array(hashes, ends - starts),
            ]
            yield pa.record_batch(columns, ["item_id", "item_word", "words"])

    items = benchmark.select(
        col("item_id").cast("long").alias("item_id"),
        frames.valid_utf8_text().alias("text"),
    )
    return frames.store(
        items.distinct().mapInArrow(
            split_items, "item_id long, item_word long, words array<long>"
        ),
        "passages",
    )


def _batch_passages(
    passages: DataFrame, max_rows: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Yield batches of at most ``max_rows`` passages by recursively splitting them into two hash buckets."""
    if passages.count() <= max_rows:
        yield passages.toArrow()
    else:
        for bucket in (0, 1):
            hash_bit = xxhash64(
                lit(depth), isnull("item_id"), *passages.columns
            ).bitwiseAND(1)
            yield from _batch_passages(
                passages.filter(hash_bit == bucket).distinct(), max_rows, depth + 1
            )


def _symbols(words: Spans) -> np.ndarray:
    """Return word hashes whose low 32 bits, the only ones a CGK walk reads, never equal the padding symbol 0."""
    return words.hashes() | np.uint64(1)


def _bigram_filter_slots(symbols: np.ndarray) -> np.ndarray:
    return _filter_slots(symbols[:-1] * np.uint64(arrays.GOLDEN_RATIO_64) + symbols[1:])


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _FILTER_BITS)).view(np.int64)


@dataclass
class _SizeClass:
    """A length bucket: sorted hash ``keys`` of each passage's first and last ``width`` words, with passage indices."""

    width: int
    edits: int
    hasher: WalkHasher
    keys: np.ndarray
    passages: np.ndarray


class _PassageIndex:
    def __init__(self, passages: pa.Table, config: MatchConfig):
        words = passages["words"].combine_chunks()
        self._labels = passages.select(["item_id", "item_word"]).to_pylist()
        self._tolerance = config
        self._symbols = words.flatten().to_numpy().view(np.uint64)
        self._sizes = words.value_lengths().to_numpy().astype(np.int64)
        self._offsets = arrays.segment_offsets(self._sizes)
        self._has_pair, self._has_key = np.zeros((2, 2**_FILTER_BITS), bool)
        self._has_pair[_bigram_filter_slots(self._symbols)] = True
        widths = _WINDOW_WIDTHS[
            np.searchsorted(_WINDOW_WIDTHS, self._sizes, side="right") - 1
        ]
        self._classes = [
            self._index(width, np.flatnonzero(widths == width))
            for width in np.unique(widths).tolist()
        ]

    def matches(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = normalize_words(batch["text"])
        symbols, best_matches = _symbols(words), {}
        for passage, row, low, high in self._candidate_stretches(words, symbols):
            pattern = self._symbols[self._offsets[passage] : self._offsets[passage + 1]]
            edits, start, end = find_best_match(pattern, symbols[low:high])
            if edits <= self._tolerance.edits(len(pattern)):
                match = (
                    edits,
                    start + low - words.offsets[row],
                    end + low - words.offsets[row],
                )
                best_matches[row, passage] = min(
                    best_matches.get((row, passage), match), match
                )
        records = [
            {
                **self._labels[passage],
                "n_words": self._sizes[passage],
                "start": start,
                "end": end,
                "edits": edits,
            }
            for (_, passage), (edits, start, end) in best_matches.items()
        ]
        doc_keys = batch.select(["doc_id", "key"]).take(
            pa.array([row for row, _ in best_matches], pa.int64())
        )
        details = pa.RecordBatch.from_pylist(records, pa.schema(_MATCH_FIELDS))
        return pa.record_batch(
            doc_keys.columns + details.columns,
            doc_keys.column_names + details.column_names,
        )

    def _index(self, width: int, passages: np.ndarray) -> _SizeClass:
        max_edits = self._tolerance.edits(int(self._sizes[passages].max()))
        hasher = WalkHasher.for_recall(
            width, max_edits, self._tolerance.recall, self._tolerance.seed
        )
        starts = np.unique(
            np.concatenate(
                (self._offsets[passages], self._offsets[passages + 1] - width)
            )
        )
        key_batches = _window_keys(hasher, self._symbols, starts, starts + width, width)
        keys = np.concatenate([keys.T for _, keys in key_batches]).ravel()
        order = np.argsort(keys)
        self._has_key[_filter_slots(keys)] = True
        passage_idx = (np.searchsorted(self._offsets, starts, side="right") - 1).astype(
            np.int32
        )
        return _SizeClass(
            width, max_edits, hasher, keys[order], passage_idx[order // hasher.n_keys]
        )

    def _collisions(self, words: Spans, symbols: np.ndarray) -> Iterator[np.ndarray]:
        """Yield hash collisions between windows and passages, encoded as ``passage * len(symbols) + start``."""
        bigram_hits = np.pad(
            self._has_pair[_bigram_filter_slots(symbols)], (1, PASSAGE_WORDS)
        )
        # The uint8 prefix sums overflow, but their differences stay correct because a window has under 256 bigrams.
        prefix_sums = np.cumsum(bigram_hits, dtype=np.uint8)
        for bucket in self._classes:
            min_hits = max(bucket.width - 1 - 2 * bucket.edits, 0)
            window_hits = (
                prefix_sums[bucket.width - 1 :][: len(symbols)]
                - prefix_sums[: len(symbols)]
            )
            starts = np.flatnonzero(window_hits >= min_hits)
            ends = np.minimum(
                starts + bucket.width,
                words.offsets[np.searchsorted(words.offsets, starts, side="right")],
            )
            mask = prefix_sums[ends - 1] - prefix_sums[starts] >= min_hits
            for batch_starts, keys in _window_keys(
                bucket.hasher, symbols, starts[mask], ends[mask], bucket.width
            ):
                key_hits = np.flatnonzero(self._has_key[_filter_slots(keys)])
                low, high = (
                    np.searchsorted(bucket.keys, keys.ravel()[key_hits], side)
                    for side in ("left", "right")
                )
                passages = bucket.passages[
                    arrays.concat_ranges(low, high - low)
                ].astype(np.int64)
                yield np.unique(
                    passages * len(symbols)
                    + np.repeat(batch_starts[key_hits % len(batch_starts)], high - low)
                )

    def _candidate_stretches(
        self, words: Spans, symbols: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return the merged word ranges around the hash collisions of each passage and document."""
        collisions = np.unique(
            np.concatenate([np.empty(0, np.int64), *self._collisions(words, symbols)])
        )
        passages, starts = np.divmod(collisions, max(len(symbols), 1))
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        sizes = self._sizes[passages]
        lows = np.maximum(starts - sizes, words.offsets[rows])
        highs = np.minimum(starts + 2 * sizes, words.offsets[rows + 1])
        is_run_start = arrays.run_start_mask(passages) | arrays.run_start_mask(rows)
        is_run_start[1:] |= lows[1:] > highs[:-1]
        run_starts, run_lengths = arrays.find_runs(is_run_start)
        ranges = (
            passages[run_starts],
            rows[run_starts],
            lows[run_starts],
            highs[run_starts + run_lengths - 1],
        )
        return zip(*(column.tolist() for column in ranges))


def _window_keys(
    hasher: WalkHasher,
    symbols: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    width: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield window start offsets and hash keys in batches. Windows truncated by the end of a text are padded."""
    for offset in range(0, len(starts), _WINDOWS_PER_CALL):
        batch_slice = slice(offset, offset + _WINDOWS_PER_CALL)
        positions = starts[batch_slice, None] + np.arange(width)
        windows = np.where(
            positions < ends[batch_slice, None], symbols.take(positions, mode="clip"), 1
        )
        yield starts[batch_slice], hasher.keys(windows.astype(np.uint32))
