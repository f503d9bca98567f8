"""A fastText-style subword classifier, based on Joulin et al., "Bag of Tricks for Efficient Text Classification" (2017).

Each text is represented by the mean embedding of its words' character n-grams and classified by a linear softmax layer.
The embeddings and the layer are trained jointly. An unseen misspelling shares many n-grams with the original word, so
it gets a similar vector.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from cordon.llm import arrays, frames
from cordon.llm.texts import normalize_words


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The sample is capped at ``max_rows`` rows and ``max_bytes`` of text, split evenly by class.

    Toxicity depends on a few words, and an unconstrained model would overfit to the rest. Each embedding's learning
    rate therefore grows with its n-gram's frequency ratio between the classes. An embedding stays zero unless that
    ratio, adjusted for sampling noise, reaches ``min_contrast`` or ranks in the top ``min_embeddings``.
    """

    max_rows: int = 8000
    max_bytes: int = 16 * 2**20
    ngram_sizes: tuple[int, ...] = (3, 4, 5, 6, 7)
    buckets: int = 2**20
    dimensions: int = 4
    epochs: int = 120
    learning_rate: float = 0.5
    min_contrast: float = 3.0
    min_embeddings: int = 256
    seed: int = 0


class SubwordBags:
    """Sparse representation of texts as weighted bags of distinct words, and of words as bags of n-gram buckets."""

    def __init__(self, texts: pa.Array, ngram_sizes: tuple[int, ...], n_buckets: int):
        words = normalize_words(texts)
        vocab_idx, word_ids = arrays.distinct(words.hashes())
        rows = arrays.segment_ids(words.counts)
        pair_idx, pair_ids = arrays.distinct(rows * len(vocab_idx) + word_ids)
        self._word = word_ids[pair_idx]
        self._words_per_text = np.bincount(rows[pair_idx], minlength=len(texts))

        # Pad each word with spaces so that prefix and suffix n-grams differ from interior ones.
        lengths = words.ends[vocab_idx] - words.starts[vocab_idx] + 2
        starts = arrays.segment_offsets(lengths)
        padded = np.full(starts[-1], ord(" "), np.uint8)
        word_bytes = words.data[
            arrays.concat_ranges(words.starts[vocab_idx], lengths - 2)
        ]
        padded[arrays.concat_ranges(starts[:-1] + 1, lengths - 2)] = word_bytes
        char_offsets = np.append(np.flatnonzero(padded & 0xC0 != 0x80), len(padded))
        starts = np.searchsorted(char_offsets, starts)
        sizes = np.array(ngram_sizes)
        counts = np.maximum(np.diff(starts)[:, None] - sizes + 1, 0)
        ngram_starts = arrays.concat_ranges(
            np.repeat(starts[:-1], len(sizes)), counts.ravel()
        )
        ngram_ends = ngram_starts + np.repeat(
            np.tile(sizes, len(vocab_idx)), counts.ravel()
        )
        hashes = arrays.mix64(
            arrays.PolynomialHash(padded).of(
                char_offsets[ngram_starts], char_offsets[ngram_ends]
            )
        )
        self._bucket = arrays.assign_buckets(hashes, n_buckets)
        self._buckets_per_word = counts.sum(axis=1)
        ngrams_per_text = arrays.segment_sums(
            self._buckets_per_word[word_ids], words.counts
        )
        self._weights = np.bincount(pair_ids) / ngrams_per_text.clip(1)[rows[pair_idx]]
        self._n_buckets = n_buckets

    def restrict(self, buckets: np.ndarray) -> None:
        """Keep and reindex only ``buckets``, which must be sorted ascending. All others are treated as zero vectors."""
        keep_idx, self._bucket = arrays.find_in_sorted(buckets, self._bucket)
        self._buckets_per_word = np.diff(
            np.searchsorted(keep_idx, arrays.segment_offsets(self._buckets_per_word))
        )
        keep_idx = np.flatnonzero(self._buckets_per_word[self._word])
        self._words_per_text = np.diff(
            np.searchsorted(keep_idx, arrays.segment_offsets(self._words_per_text))
        )
        self._word, self._weights, self._n_buckets = (
            self._word[keep_idx],
            self._weights[keep_idx],
            len(buckets),
        )

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean bucket value over all n-grams of each text."""
        word_values = arrays.segment_sums(
            bucket_values[self._bucket], self._buckets_per_word
        )
        return arrays.segment_sums(
            word_values[self._word] * self._weights, self._words_per_text
        )

    def spread(self, text_values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``average`` to backpropagate gradients from texts to buckets."""
        return self._to_buckets(
            np.repeat(text_values, self._words_per_text) * self._weights
        )

    def occurrences(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each bucket in the selected texts, counting each word once per text."""
        return self._to_buckets(np.repeat(text_mask, self._words_per_text))

    def _to_buckets(self, pair_values: np.ndarray) -> np.ndarray:
        word_values = np.bincount(self._word, pair_values, len(self._buckets_per_word))
        return np.bincount(
            self._bucket,
            np.repeat(word_values, self._buckets_per_word),
            self._n_buckets,
        )


@dataclass
class SubwordModel:
    """A binary classifier with ``embeddings`` for the selected n-gram ``buckets`` and a softmax output layer."""

    training: TrainingConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the softmax probability of class 1. Averaging is linear, so embeddings are projected first."""
        margins = np.zeros(self.training.buckets, np.float32)
        margins[self.buckets] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        bags = SubwordBags(texts, self.training.ngram_sizes, self.training.buckets)
        return _sigmoid(bags.average(margins) + self.biases[1] - self.biases[0])


def train_classifier(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model to the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    Null ids and other labels are ignored, and conflicting labels resolve to 1. Each class is sampled by taking the
    distinct texts with the smallest hashes, up to half of the limits in ``training``, so row order and duplicates do
    not affect the model. If either class is empty, every text is scored with the smoothed prior of label 1.
    """
    labels = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("long").alias("label"))
    )
    texts = docs.select("doc_id", frames.valid_utf8_text().alias("text"))
    texts = texts.withColumns(
        {"draw": xxhash64(lit(training.seed), "text"), "size": octet_length("text")}
    )
    candidates = texts.join(frames.store(labels, "labels"), "doc_id")
    candidates = frames.store(
        candidates.groupBy("draw", "size").agg(F.max("label").alias("label")), "draws"
    )
    keys = pa.concat_tables(
        [
            _bottom_k_sample(candidates.filter(col("label") == label), training)
            for label in (0, 1)
        ]
    )
    keys = broadcast(docs.sparkSession.createDataFrame(keys, candidates.schema))
    sample = (
        texts.join(keys, ["draw", "size"])
        .select("draw", "text", "label")
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy(), training)


def score_texts(docs: DataFrame, model: SubwordModel) -> DataFrame:
    """Add ``score``, the probability of label 1. Null texts and texts without words are scored from the bias alone.

    The score depends only on the text. The model is broadcast and has at most ``TrainingConfig.buckets`` embeddings.
    """
    broadcast_model = frames.broadcast_value(docs.sparkSession, model)
    score_udf = frames.text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score_udf(frames.valid_utf8_text()))


def fit(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> SubwordModel:
    """Fit a model by minimising class-balanced cross-entropy with full-batch Adam."""
    rng = np.random.default_rng(training.seed)
    class_sizes = np.bincount(labels, minlength=2)
    weights = rng.normal(size=(training.dimensions, 2))
    if not class_sizes.all():
        no_embeddings = np.zeros((0, training.dimensions))
        return SubwordModel(
            training,
            np.empty(0, np.int64),
            no_embeddings,
            weights,
            np.log(class_sizes + [2.0, 1.0]),
        )

    chunks = list(
        arrays.split_by_weight(frames.estimate_row_bytes(texts), frames.SLICE_BYTES)
    )
    bags = [
        SubwordBags(texts[chunk], training.ngram_sizes, training.buckets)
        for chunk in chunks
    ]
    counts = [
        sum(bag.occurrences(labels[chunk] == label) for bag, chunk in zip(bags, chunks))
        for label in (0, 1)
    ]
    contrast = _log_count_ratio(*counts)
    threshold = min(
        np.log(training.min_contrast), np.sort(contrast)[-training.min_embeddings :][0]
    )
    buckets = np.flatnonzero((contrast >= threshold) & (contrast > 0))
    for bag in bags:
        bag.restrict(buckets)

    embeddings = np.zeros((len(buckets), training.dimensions))
    biases = np.zeros(2)
    lr = training.learning_rate
    lr_scale = contrast[buckets, None] ** 2
    optimizers = (
        _AdamOptimizer(embeddings, lr * lr_scale),
        _AdamOptimizer(weights, lr),
        _AdamOptimizer(biases, lr / 10),
    )
    sample_weights = 0.5 / class_sizes[labels]
    signs = np.array([-1.0, 1.0])
    for _ in range(training.epochs):
        direction = weights @ signs
        margins = embeddings @ direction
        logits = np.concatenate([bag.average(margins) for bag in bags]) + biases @ signs
        errors = (_sigmoid(logits) - labels) * sample_weights
        margin_grads = sum(
            bag.spread(errors[chunk]) for bag, chunk in zip(bags, chunks)
        )
        gradients = (
            np.outer(margin_grads, direction),
            np.outer(margin_grads @ embeddings, signs),
            errors.sum() * signs,
        )
        for optimizer, gradient in zip(optimizers, gradients):
            optimizer.step(gradient)
    return SubwordModel(
        training, buckets, embeddings.astype(np.float32), weights, biases
    )


def _log_count_ratio(neg_counts: np.ndarray, pos_counts: np.ndarray) -> np.ndarray:
    """Return each bucket's log ratio of observed to expected count, for the class in which that ratio is higher.

    The expected count comes from the other class. To discount sampling noise, one Poisson standard deviation is
    subtracted from the observed count and added to the other class's count.
    """
    ratio = (pos_counts.sum() + 1) / (neg_counts.sum() + 1)

    def lift(observed: np.ndarray, reference: np.ndarray, scale: float) -> np.ndarray:
        return (observed - np.sqrt(observed) + 1) / (
            (reference + np.sqrt(reference) + 1) * scale + 1
        )

    return np.log(
        np.maximum(
            lift(pos_counts, neg_counts, ratio), lift(neg_counts, pos_counts, 1 / ratio)
        )
    )


class _AdamOptimizer:
    """Adam optimizer that updates ``params`` in place."""

    def __init__(self, params: np.ndarray, learning_rate: np.ndarray | float):
        self._values = params
        self._rate = learning_rate
        self._steps = 0
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        self._mean += (gradient - self._mean) * max(0.1, 1 / self._steps)
        self._square += (gradient**2 - self._square) * max(0.01, 1 / self._steps)
        self._values -= self._rate * self._mean / (np.sqrt(self._square) + 1e-12)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    """Return the softmax probability of class 1, given the difference between the two logits."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _bottom_k_sample(candidates: DataFrame, training: TrainingConfig) -> pa.Table:
    eligible = candidates.filter(col("size") <= training.max_bytes // 2)
    bottom_k = eligible.orderBy("draw").limit(training.max_rows // 2).toArrow()
    return bottom_k.filter(
        pa.array(np.cumsum(bottom_k["size"].to_numpy()) <= training.max_bytes // 2)
    )
