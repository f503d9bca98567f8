"""An n-gram language model that scales with its corpus, stored as sharded Elias-Fano tries in the shared folder.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text. Probabilities are
interpolated with absolute discounting, down to an add-one unigram model::

    P(w | h) = (c(h w) - discount) / (c(h) + strength)                                  discounted probability ("share")
             + (discount * followers(h) + strength) / (c(h) + strength) * P(w | shorter h)      backoff weight

N-grams are never pruned. Each term is quantised to one byte and stored in the shard of the context ``h``. No task or
broadcast holds the whole model: document blocks send their distinct n-grams to the shards and combine the responses.
To avoid skew, the n-grams of a hot context (one too frequent for a single shard) are distributed across all shards,
and its totals are stored in the model header.

During fitting, a block sends each word and n-gram only once, with its count in the training rows, which may be 0.
Each shard is built from those counts and then serves lookups for the same entries.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64

from cordon.llm import arrays, blocks
from cordon.llm.array_files import load_arrays, write_arrays
from cordon.llm.frames import select_id_and_text, store, store_briefly
from cordon.llm.ngram_trie import (
    PROBABILITIES,
    ZERO_CODE,
    build_levels,
    traverse_trie,
    quantise,
)
from cordon.operators.rows import union_all
from cordon.session import new_work_dir
from cordon.sources.filesystem import Folder

MAX_HOT_CONTEXTS = 2**18
_UNKNOWN_ID = 0
_END_HASH = 0
_WORD_COUNT_DTYPE = np.dtype([("hash", np.uint64), ("count", np.uint32)])
_WORD_LOOKUP_DTYPE = np.dtype([("id", np.int64), ("count", np.int64)])
_NGRAM_LOOKUP_DTYPE = np.dtype([("share", np.uint8), ("backoff", np.uint8)])
_DOCUMENT_SCORE_SCHEMA = "doc_id: long, trained: boolean, n_tokens: long, n_known: long, unigram_score: double"


@dataclass
class LanguageModel:
    """The header of a stored model. ``crowded`` holds at most ``MAX_HOT_CONTEXTS`` hot contexts per order."""

    folder: str
    order: int
    n_shards: int
    n_tokens: int = 0
    n_types: int = 0
    greatest_id: int = 0
    crowded: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        folder = Folder(spark, folder).qualified("")
        header = {
            name: values.copy()
            for name, values in load_arrays(f"{folder}/header.arrow").items()
        }
        return cls(folder, *header.pop("sizes").tolist(), header)

    def save(self) -> None:
        sizes = np.array(
            [self.order, self.n_shards, self.n_tokens, self.n_types, self.greatest_id]
        )
        write_arrays(f"{self.folder}/header.arrow", {"sizes": sizes, **self.crowded})

    def shard_path(self, order: int, shard: int) -> str:
        return f"{self.folder}/order-{order}/shard-{shard}.arrow"

    def facts_path(self, order: int, shard: int) -> str:
        return f"{self.folder}/order-{order}/facts-{shard}.arrow"

    def ngram_type(self, order: int, *extra_fields: tuple) -> np.dtype:
        return np.dtype(
            [
                *(
                    (f"word{i}", np.min_scalar_type(self.greatest_id))
                    for i in range(order)
                ),
                *extra_fields,
            ]
        )

    def unigram_probabilities(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 1) / (self.n_tokens + self.n_types + 1)

    def find_crowded(
        self, ngrams: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return which n-grams have a hot context, and the indices of those contexts."""
        return arrays.find_in_sorted(
            self.crowded[f"contexts{len(ngrams)}"], _hash_ngrams(ngrams[:-1])
        )

    def shards_of(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        keys = _hash_ngrams(ngrams[:-1])
        is_hot = arrays.find_in_sorted(self.crowded[f"contexts{len(ngrams)}"], keys)[0]
        keys[is_hot] = _hash_ngrams([column[is_hot] for column in ngrams])
        return arrays.assign_buckets(keys, self.n_shards)


def fit_and_score(
    docs: DataFrame,
    training: Column,
    order: int = 3,
    discount: float = 0.9,
    strength: float = 10.0,
    folder: str | None = None,
    block_bytes: int = blocks.BLOCK_BYTES,
) -> tuple[LanguageModel, DataFrame]:
    """Count all n-grams of the rows where ``training`` is true, store the model in ``folder``, and score every row.

    The scores have one row per input row: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen in training),
    and the log10 probability of the text under the unigram model (``unigram_score``) and the full model (``score``).
    Other columns are dropped. A null or empty text is a single end token. Rows are not deduplicated, ids do not affect
    the scores, and a null in ``training`` is treated as false. If there are no training rows, every score is 0.
    """
    if order < 2 or not 0 < discount < 1 or strength < 0:
        raise ValueError(
            "The order must be at least 2, the discount between 0 and 1, and the strength not negative."
        )
    spark = docs.sparkSession
    with _materialize_text_blocks(docs, training, block_bytes) as texts:
        folder = Folder(
            spark, folder or new_work_dir(spark, "language-model")
        ).qualified("")
        model = LanguageModel(
            folder, order, blocks.bucket_count(texts, 2 * block_bytes)
        )
        # There are fewer tokens than bytes, which bounds the number of contexts above this threshold.
        crowded_count = max(
            block_bytes // 8, blocks.total_bytes(texts) // MAX_HOT_CONTEXTS
        )
        with _fit_vocabulary(model, texts, crowded_count) as word_stats_df:
            encoded_df = _encode_blocks(model, texts, word_stats_df)
    stats_dfs = [
        _fit_ngrams(model, encoded_df, n, discount, strength, crowded_count)
        for n in range(2, order + 1)
    ]
    model.save()
    return model, _score_blocks(model, encoded_df, stats_dfs)


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = blocks.BLOCK_BYTES
) -> DataFrame:
    """Score documents with a stored model. The output schema matches the scores from ``fit_and_score``."""
    with _materialize_text_blocks(docs, lit(False), block_bytes) as texts:
        encoded_df = _encode_blocks(model, texts, _fetch_word_stats(model, texts))
    return _score_blocks(
        model,
        encoded_df,
        [_fetch_ngram_stats(model, encoded_df, n) for n in range(2, model.order + 1)],
    )


def _materialize_text_blocks(
    docs: DataFrame, training: Column, block_bytes: int
) -> AbstractContextManager[DataFrame]:
    rows_df = select_id_and_text(docs, coalesce(training, lit(False)).alias("trained"))
    return store_briefly(blocks.build_blocks(rows_df, block_bytes), "blocks")


class _HashedTokens:
    """The dictionary-encoded tokens of a text block: ``numbers`` indexes into the distinct ``hashes``."""

    def __init__(self, block: dict, n_shards: int):
        documents = blocks.DocumentBlock(block)
        words = documents.texts.ascii_lower().words()
        tokens = np.insert(arrays.mix64(words.hashes()), words.offsets[1:], _END_HASH)
        first_idx, self.numbers = arrays.distinct(tokens)
        self.rows = documents.rows
        self.lengths = words.counts + 1
        self.hashes = tokens[first_idx]
        self.shards = arrays.assign_buckets(self.hashes, n_shards)


class _EncodedTokens:
    """The tokens of an encoded block: ``numbers`` indexes into the distinct vocabulary ``ids``."""

    def __init__(self, block: dict):
        self.numbers = blocks.unpack(block["numbers"], np.uint32).astype(np.int64)
        self.ids = np.cumsum(blocks.unpack(block["id_gaps"], np.int64))
        self.lengths = np.array([row["n_tokens"] for row in block["rows"]])
        self.trained = np.array([row["trained"] for row in block["rows"]])

    def ngrams(self, order: int) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the n-gram end positions, the distinct n-grams, and the index of the n-gram ending at each position.

        The end token before a text doubles as its start marker; the first text uses the block's last one, at index -1.
        """
        counts = np.maximum(self.lengths - (order - 2), 0)
        end_idx = arrays.concat_ranges(
            arrays.segment_offsets(self.lengths)[:-1] + order - 2, counts
        )
        columns = [self.numbers[end_idx - lag] for lag in reversed(range(order))]
        ngram_idx = columns[0]
        for column in columns[1:]:
            first_idx, ngram_idx = arrays.distinct(ngram_idx * len(self.ids) + column)
        return end_idx, [self.ids[column[first_idx]] for column in columns], ngram_idx

    def counted_ngrams(self, order: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams of all rows and their counts in the training rows."""
        end_idx, ngrams, ngram_idx = self.ngrams(order)
        is_training = np.repeat(self.trained, self.lengths)[end_idx]
        return ngrams, np.bincount(ngram_idx[is_training], minlength=len(ngrams[0]))


def _hash_ngrams(ngrams: Sequence[np.ndarray]) -> np.ndarray:
    hashes = arrays.mix64(ngrams[0])
    for column in ngrams[1:]:
        hashes = arrays.mix64(hashes + column.astype(np.uint64))
    return hashes


def _look_up_words(model: LanguageModel, shard: int, hashes: np.ndarray) -> np.ndarray:
    """Look up each word's id and count in a stored shard."""
    results = np.zeros(len(hashes), _WORD_LOOKUP_DTYPE)
    if vocab := load_arrays(model.shard_path(1, shard)):
        is_known, positions = arrays.find_in_sorted(vocab["hashes"], hashes)
        results["id"][is_known], results["count"][is_known] = (
            vocab["ids"][positions],
            vocab["counts"][positions],
        )
    return results


def _look_up_ngrams(
    model: LanguageModel, order: int, shard: int, entries: np.ndarray
) -> np.ndarray:
    """Look up each n-gram's discounted probability and backoff weight in a stored shard."""
    results = blocks.make_records(
        _NGRAM_LOOKUP_DTYPE,
        share=np.full(len(entries), ZERO_CODE),
        backoff=quantise(1.0),
    )
    if trie := load_arrays(model.shard_path(order, shard)):
        ngrams = [entries[name] for name in entries.dtype.names[:order]]
        (context_found, context_idx), (ngram_found, leaf_idx) = traverse_trie(
            trie, ngrams
        )[-2:]
        results["backoff"][context_found] = trie["backoffs"][context_idx]
        results["share"][ngram_found] = trie["shares"][leaf_idx]
    return results


def _build_shards(
    model: LanguageModel,
    blocks_df: DataFrame,
    order: int,
    build_requests: blocks.RequestBuilder,
    entry_dtype: np.dtype,
    build_shard: Callable,
    look_up: Callable[[int, np.ndarray], np.ndarray],
    materialize: Callable[[DataFrame, str], DataFrame] = store,
) -> tuple[DataFrame, Callable[[str], tuple[np.ndarray, np.ndarray]]]:
    """Build and write the shards of one order.

    ``build_shard`` converts a shard's counted entries into its arrays and its statistics, the latter as
    ``{kind: (keys, values)}``.

    Returns the ``look_up`` results for all entries of each block, and a function that returns the sorted keys of one
    kind of statistic with their values, summed over all shards.
    """

    def write_shard(shard: int, training_entries: np.ndarray) -> None:
        shard_arrays, stats = (
            build_shard(shard, training_entries) if len(training_entries) else ({}, {})
        )
        write_arrays(model.shard_path(order, shard), shard_arrays)
        columns = {}
        for kind, (keys, values) in stats.items():
            columns[f"{kind}.keys"] = np.asarray(keys, np.uint64).view(np.int64)
            columns[f"{kind}.numbers"] = np.asarray(values, np.int64)
        write_arrays(model.facts_path(order, shard), columns)

    def build_and_look_up(shard: int, entries: np.ndarray) -> np.ndarray:
        write_shard(shard, entries[entries["count"] > 0])
        # Use two batches, because a lookup takes more memory per entry than building the shard does.
        return np.concatenate(
            [look_up(shard, batch) for batch in np.array_split(entries, 2)]
        )

    def read_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            columns = load_arrays(model.facts_path(order, shard))
            for kind in {name.partition(".")[0] for name in columns}:
                keys = columns[f"{kind}.keys"]
                values = columns[f"{kind}.numbers"]
                yield pa.record_batch(
                    {"kind": pa.repeat(kind, len(keys)), "key": keys, "number": values}
                )

    # Write a file even for shards that receive no requests, so that a missing file is always an error.
    results_df = blocks.scatter_gather(
        blocks_df,
        build_requests,
        entry_dtype,
        build_and_look_up,
        f"found{order}",
        model.n_shards,
        materialize,
    )
    stats_df = blocks_df.sparkSession.range(model.n_shards).mapInArrow(
        read_stats, "kind string, key long, number long"
    )
    totals = store(
        stats_df.groupBy("kind", "key").agg(F.sum("number").alias("number")), "facts"
    ).toArrow()
    kinds, keys, values = (column.to_numpy() for column in totals.columns)

    def get_stats(kind: str) -> tuple[np.ndarray, np.ndarray]:
        indices = np.flatnonzero(kinds == kind)
        indices = indices[np.argsort(keys[indices].view(np.uint64))]
        return keys[indices].view(np.uint64), values[indices]

    return results_df, get_stats


@contextmanager
def _fit_vocabulary(
    model: LanguageModel, texts: DataFrame, crowded_count: int
) -> Iterator[DataFrame]:
    """Count the words and assign vocabulary ids.

    Yields the same result as ``_fetch_word_stats``, backed by a temporary table that is removed on exit. Ids are
    interleaved across shards, in descending frequency within each shard, so common words get small ids.
    """

    def count_words(block: dict) -> tuple[np.ndarray, np.ndarray]:
        words = _HashedTokens(block, model.n_shards)
        is_training = np.repeat(
            words.rows["trained"].to_numpy(zero_copy_only=False), words.lengths
        )
        counts = np.bincount(words.numbers[is_training], minlength=len(words.hashes))
        return (
            blocks.make_records(_WORD_COUNT_DTYPE, hash=words.hashes, count=counts),
            words.shards,
        )

    def build_shard(shard: int, entries: np.ndarray) -> tuple[dict, dict]:
        first_idx, word_idx = arrays.distinct(entries["hash"])
        counts = np.bincount(word_idx, entries["count"]).astype(np.int64)
        ids = np.empty(len(counts), np.int64)
        ids[np.argsort(-counts, kind="stable")] = (
            _UNKNOWN_ID + 1 + shard + model.n_shards * np.arange(len(counts))
        )
        is_hot = counts > crowded_count
        stats = {
            "tokens": ([0], [counts.sum()]),
            "types by id width": ([int(ids.max()).bit_length()], [len(ids)]),
            "crowded": (_hash_ngrams([ids[is_hot]]), counts[is_hot]),
        }
        return {
            "hashes": entries["hash"][first_idx],
            "ids": ids,
            "counts": counts,
        }, stats

    def look_up(shard: int, entries: np.ndarray) -> np.ndarray:
        return _look_up_words(model, shard, entries["hash"])

    def store_temp_table(df: DataFrame, label: str) -> DataFrame:
        return stack.enter_context(store_briefly(df, label))

    with ExitStack() as stack:
        results_df, get_stats = _build_shards(
            model,
            texts,
            1,
            count_words,
            _WORD_COUNT_DTYPE,
            build_shard,
            look_up,
            store_temp_table,
        )
        id_widths, type_counts = get_stats("types by id width")
        model.n_tokens, model.n_types = int(get_stats("tokens")[1].sum()), int(
            type_counts.sum()
        )
        model.greatest_id = 2 ** int(id_widths.max(initial=0)) - 1
        model.crowded["contexts2"], model.crowded["counts2"] = get_stats("crowded")
        yield results_df


def _fetch_word_stats(model: LanguageModel, texts: DataFrame) -> DataFrame:
    """Fetch the id and count of each block's distinct words."""

    def build_requests(block: dict) -> tuple[np.ndarray, np.ndarray]:
        words = _HashedTokens(block, model.n_shards)
        return words.hashes, words.shards

    return blocks.scatter_gather(
        texts, build_requests, np.uint64, partial(_look_up_words, model), "found1"
    )


def _encode_blocks(
    model: LanguageModel, texts: DataFrame, word_stats_df: DataFrame
) -> DataFrame:
    """Encode each block's texts as vocabulary ids and score them under the unigram model."""

    def encode(block: dict) -> dict:
        words = _HashedTokens(block, model.n_shards)
        word_stats = blocks.restore_request_order(
            block["found1"], words.shards, _WORD_LOOKUP_DTYPE
        )
        probabilities = model.unigram_probabilities(word_stats["count"])
        rows = arrays.to_struct_array(
            doc_id=words.rows["doc_id"],
            trained=words.rows["trained"],
            n_tokens=words.lengths,
            n_known=arrays.segment_sums(
                (word_stats["count"] > 0)[words.numbers], words.lengths
            ),
            unigram_score=arrays.segment_sums(
                np.log10(probabilities)[words.numbers], words.lengths
            ),
        )
        first_idx, inverse_idx = arrays.distinct(word_stats["id"])
        return {
            "block": [block["block"]],
            "rows": arrays.to_list_array(rows, np.array([len(rows)])),
            "numbers": [
                blocks.compress_array(inverse_idx.astype(np.uint32)[words.numbers])
            ],
            "id_gaps": [
                blocks.compress_array(np.diff(word_stats["id"][first_idx], prepend=0))
            ],
            "unigrams": [blocks.compress_array(quantise(probabilities[first_idx]))],
        }

    joined_df = texts.join(word_stats_df, "block")
    schema = f"block long, rows array<struct<{_DOCUMENT_SCORE_SCHEMA}>>, numbers binary, id_gaps binary, unigrams binary"
    return store(blocks.map_blocks(joined_df, encode, schema), "tokens")


def _fit_ngrams(
    model: LanguageModel,
    encoded_df: DataFrame,
    order: int,
    discount: float,
    strength: float,
    crowded_count: int,
) -> DataFrame:
    """Count and store the n-grams of one order, and return the same result as ``_fetch_ngram_stats``."""
    entry_dtype = model.ngram_type(order, ("count", np.uint32))
    hot_context_counts = model.crowded[f"counts{order}"]

    def count_ngrams(block: dict) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = _EncodedTokens(block).counted_ngrams(order)
        fields = dict(zip(entry_dtype.names, [*ngrams, counts]))
        return blocks.make_records(entry_dtype, **fields), model.shards_of(ngrams)

    def compute_backoff_codes(
        follower_counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        return quantise((discount * follower_counts + strength) / (totals + strength))

    def build_shard(_shard: int, entries: np.ndarray) -> tuple[dict, dict]:
        ngrams = [entries[name] for name in entry_dtype.names[:order]]
        trie, leaf_idx, first_idx, context_idx = build_levels(ngrams)
        counts = np.bincount(leaf_idx, entries["count"])
        totals = np.bincount(context_idx, counts)
        follower_counts = np.bincount(context_idx)
        context_first_idx = first_idx[arrays.run_start_mask(context_idx)]
        is_hot, hot_context_idx = model.find_crowded(
            [column[context_first_idx] for column in ngrams]
        )
        totals[is_hot] = hot_context_counts[hot_context_idx]
        trie["shares"] = quantise(
            (counts - discount) / (totals[context_idx] + strength)
        )
        trie["backoffs"] = compute_backoff_codes(follower_counts, totals)
        hot_ngram_idx = np.flatnonzero(counts > crowded_count)
        hot_keys = _hash_ngrams([column[first_idx[hot_ngram_idx]] for column in ngrams])
        return trie, {
            "followers": (hot_context_idx, follower_counts[is_hot]),
            "crowded": (hot_keys, counts[hot_ngram_idx]),
        }

    look_up = partial(_look_up_ngrams, model, order)
    results_df, get_stats = _build_shards(
        model, encoded_df, order, count_ngrams, entry_dtype, build_shard, look_up
    )
    model.crowded[f"backoffs{order}"] = compute_backoff_codes(
        get_stats("followers")[1], hot_context_counts
    )
    model.crowded[f"contexts{order + 1}"], model.crowded[f"counts{order + 1}"] = (
        get_stats("crowded")
    )
    return results_df


def _fetch_ngram_stats(
    model: LanguageModel, encoded_df: DataFrame, order: int
) -> DataFrame:
    """Fetch the discounted probability and backoff weight of each block's distinct n-grams."""
    entry_dtype = model.ngram_type(order)

    def build_requests(block: dict) -> tuple[np.ndarray, np.ndarray]:
        ngrams = _EncodedTokens(block).ngrams(order)[1]
        return blocks.make_records(
            entry_dtype, **dict(zip(entry_dtype.names, ngrams))
        ), model.shards_of(ngrams)

    look_up = partial(_look_up_ngrams, model, order)
    # Split higher-order lookups into more batches, so that no shuffle is larger than the bigram shuffle.
    batches = [
        encoded_df.filter(pmod(xxhash64("block"), lit(order - 1)) == i)
        for i in range(order - 1)
    ]
    return union_all(
        store(
            blocks.scatter_gather(
                df, build_requests, entry_dtype, look_up, f"found{order}"
            ),
            "ngrams",
        )
        for df in batches
    )


def _score_blocks(
    model: LanguageModel, encoded_df: DataFrame, stats_dfs: Sequence[DataFrame]
) -> DataFrame:
    orders = range(2, model.order + 1)

    def score_block(block: dict) -> dict:
        tokens = _EncodedTokens(block)
        probabilities = PROBABILITIES[blocks.unpack(block["unigrams"], np.uint8)][
            tokens.numbers
        ]
        for order in orders:
            end_idx, ngrams, ngram_idx = tokens.ngrams(order)
            stats = blocks.restore_request_order(
                block[f"found{order}"], model.shards_of(ngrams), _NGRAM_LOOKUP_DTYPE
            )
            # A shard sees only some followers of a hot context, so read its backoff weight from the header.
            is_hot, hot_context_idx = model.find_crowded(ngrams)
            stats["backoff"][is_hot] = model.crowded[f"backoffs{order}"][
                hot_context_idx
            ]
            stats = stats.take(ngram_idx)
            probabilities[end_idx] = (
                PROBABILITIES[stats["share"]]
                + PROBABILITIES[stats["backoff"]] * probabilities[end_idx]
            )
        columns = {
            name: [row[name] for row in block["rows"]] for name in block["rows"][0]
        }
        scores = arrays.segment_sums(np.log10(probabilities), tokens.lengths)
        return {
            **columns,
            "doc_id": pa.array(columns["doc_id"], pa.int64()),
            "score": scores,
        }

    joined_df = encoded_df
    for stats_df in stats_dfs:
        joined_df = joined_df.join(stats_df, "block", "left")
    return blocks.map_blocks(
        joined_df, score_block, f"{_DOCUMENT_SCORE_SCHEMA}, score: double"
    )
