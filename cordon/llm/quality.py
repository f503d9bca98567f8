"""Quality filtering based on how far a document's character and word distributions diverge from its language's.

A language profile consists of a histogram of character classes and a histogram of the most common words, with a final
bin for all other words. Documents are compared with it by Jensen-Shannon distance. Sampling noise puts short texts far
from any profile, so thresholds are adjusted for length and are not applied below a minimum length.
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from cordon.llm import arrays, blocks, frames
from cordon.llm.texts import Spans, Texts, normalize_words

CHARACTER_CLASSES = ("letter", "capital", "digit", "space", "punctuation", "symbol")
SYMBOLS = "#*$%&|<>"
MAX_LANGUAGES = 256
_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = range(len(CHARACTER_CLASSES))
_REPEAT_WINDOW = 3
_SHARE_BINS = 201
# Most texts have no digits, but a date or a phone number does not indicate low quality.
_MIN_DIGIT_SHARE = 0.02
_RESULT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, reference string, character_distance double, word_distance double"
)


@dataclass(frozen=True)
class QualityLimits:
    """Quality thresholds: a minimum word count, a maximum percentage of repeated words, and two maximum distances.

    The distance thresholds apply as given to very long texts and are relaxed for shorter ones to allow for sampling
    noise. They are only enforced on texts with at least ``min_judged_characters`` or ``min_judged_words`` respectively.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_character_distance: float = 0.18
    max_word_distance: float = 0.28
    min_judged_characters: int = 200
    min_judged_words: int = 50


@dataclass
class LanguageProfile:
    """A language's distributions over ``CHARACTER_CLASSES`` and over its common ``words`` (hashed) plus all others."""

    language: str | None
    character_shares: np.ndarray
    words: np.ndarray
    word_shares: np.ndarray


def fit_language_profiles(
    docs: DataFrame, n_common_words: int = 20, limits: QualityLimits = QualityLimits()
) -> list[LanguageProfile]:
    """Fit a profile for each ``lang`` value from all its documents that pass the length and repetition rules.

    Each character class uses its median share, which is robust to low-quality texts and duplicates. A null ``lang`` is
    treated as its own language, and a missing column as all null. Profiles are built for at most the ``MAX_LANGUAGES``
    largest languages; other languages are evaluated against the closest of those.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.split_by_weight(
                frames.estimate_row_bytes(batch["text"]), blocks.BLOCK_BYTES
            ):
                yield from _counts_by_language(batch[chunk], class_table, limits)

    class_table = _build_character_class_table()
    language = col("lang") if "lang" in docs.columns else lit(None)
    texts = docs.select(
        language.cast("string").alias("lang"), frames.valid_utf8_text().alias("text")
    )
    counts = texts.mapInArrow(
        count_batches, "lang string, kind string, key long, n long"
    )
    counts = counts.groupBy("lang", "kind", "key").agg(F.sum("n").alias("n"))
    # The top-N filter only applies to words. Every other bin is its own window partition, so it is always kept.
    rank_window = Window.partitionBy(
        "lang", "kind", when(col("kind") != "word", col("key"))
    )
    rank = row_number().over(rank_window.orderBy(desc("n"), "key"))
    top_counts = counts.withColumn("rank", rank).filter(col("rank") <= n_common_words)
    bins = sort_array(collect_list(struct("kind", "key", "n"))).alias("bins")
    languages = (
        top_counts.groupBy("lang")
        .agg(bins, F.max("n").alias("size"))
        .orderBy(desc("size"), "lang")
    )
    return [
        _build_language_profile(row.lang, row.bins)
        for row in languages.limit(MAX_LANGUAGES).collect()
    ]


def evaluate_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Add counts, distances and the ``kept`` flag to every row. Profiles are fitted on ``docs`` unless provided.

    The counts are ``n_words`` (split on ASCII whitespace), their ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words in trigrams that occur more than
    once). ``base_failed`` flags texts that are too short or repetitive. The others are compared with the closest
    profile (``reference``), regardless of ``lang``, giving ``character_distance`` and ``word_distance`` from 0 to 1.

    A null or empty text has counts of 0 and fails. Duplicate rows get the same result, and ids are ignored. Ties go to
    the first profile. If there are no profiles, distances are 0 and only the count-based rules apply.
    """
    profiles, class_table = (
        fit_language_profiles(docs, limits=limits) if profiles is None else profiles
    ), _build_character_class_table()

    def evaluate_batch(batch: pa.Array) -> pa.Array:
        texts = Texts.of(batch)
        counts = _basic_counts(texts)
        failed = _fails_basic_rules(counts["n_words"], counts["n_repeat_words"], limits)
        diverges, closest = _compare_to_profiles(
            _character_histograms(texts, class_table),
            normalize_words(batch),
            profiles,
            limits,
        )
        return arrays.to_struct_array(
            **counts, base_failed=failed, kept=~failed & ~diverges, **closest
        )

    return frames.with_struct_fields(
        docs, frames.text_udf(evaluate_batch, _RESULT_SCHEMA)(frames.valid_utf8_text())
    )


def drop_low_quality(
    docs: DataFrame,
    profiles: Sequence[LanguageProfile] | None = None,
    limits: QualityLimits = QualityLimits(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with their original columns unchanged."""
    profiles = (
        fit_language_profiles(docs, limits=limits) if profiles is None else profiles
    )
    evaluated = evaluate_quality(
        docs.select(struct("*").alias("row"), "text"), profiles, limits
    )
    return evaluated.filter("kept").select("row.*")


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the square root of each count row's base-2 Jensen-Shannon divergence from a ``reference`` distribution."""
    observed = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mixture = (observed + reference) / 2
    ratios = (
        np.divide(probs, mixture, out=np.ones_like(mixture), where=probs > 0)
        for probs in (observed, reference)
    )
    divergence = (
        sum(
            probs * np.log2(ratio)
            for probs, ratio in zip((observed, reference), ratios)
        ).sum(axis=1)
        / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _compare_to_profiles(
    char_counts: np.ndarray,
    words: Spans,
    profiles: Sequence[LanguageProfile],
    limits: QualityLimits,
) -> tuple[np.ndarray, dict]:
    """Return whether each text exceeds a threshold for every profile, and its distances from the best-matching one."""
    n_texts = len(char_counts)
    n_characters = char_counts.sum(axis=1)
    if not profiles:
        zeros = np.zeros(n_texts)
        return zeros > 0, _closest_profile_columns(
            pa.nulls(n_texts, pa.string()), zeros, zeros
        )
    vocabulary = np.unique(np.concatenate([profile.words for profile in profiles]))
    in_vocabulary, word_ids = arrays.find_in_sorted(vocabulary, words.hashes())
    rows = arrays.segment_ids(words.counts)[in_vocabulary]
    distances = np.empty((len(profiles), 2, n_texts))
    threshold_ratios = np.empty((len(profiles), 2, n_texts))
    for index, profile in enumerate(profiles):
        n_bins = len(profile.word_shares)
        word_to_bin = np.full(len(vocabulary), n_bins - 1)
        word_to_bin[np.searchsorted(vocabulary, profile.words)] = np.arange(n_bins - 1)
        counts = np.bincount(
            rows * n_bins + word_to_bin[word_ids], minlength=n_texts * n_bins
        ).reshape(n_texts, n_bins)
        counts[:, -1] += words.counts - counts.sum(axis=1)
        distances[index, 0] = jensen_shannon_distance(
            char_counts, profile.character_shares
        )
        distances[index, 1] = jensen_shannon_distance(counts, profile.word_shares)
        threshold_ratios[index] = distances[index] / [
            _distance_threshold(
                limits.max_character_distance,
                len(CHARACTER_CLASSES),
                n_characters,
                limits.min_judged_characters,
            ),
            _distance_threshold(
                limits.max_word_distance, n_bins, words.counts, limits.min_judged_words
            ),
        ]
    diverges = (threshold_ratios > 1).any(axis=1)
    best = np.argmin(2 * diverges + distances.sum(axis=1), axis=0)
    languages = pa.array([profile.language for profile in profiles], pa.string())
    return diverges.all(axis=0), _closest_profile_columns(
        languages.take(best), *distances[best, :, np.arange(n_texts)].T
    )


def _closest_profile_columns(
    language: pa.Array, character_distance: np.ndarray, word_distance: np.ndarray
) -> dict:
    return {
        "reference": language,
        "character_distance": character_distance,
        "word_distance": word_distance,
    }


def _distance_threshold(
    max_distance: float, n_bins: int, sizes: np.ndarray, min_size: int
) -> np.ndarray:
    """Return ``max_distance`` adjusted for sampling noise, or infinity for samples smaller than ``min_size``.

    A sample of size ``n`` from the profile itself diverges by about ``(n_bins - 1) / (8 n ln 2)``. Allow twice that.
    """
    sampling_noise = (n_bins - 1) / (4 * np.log(2) * np.maximum(sizes, 1))
    return np.where(sizes < min_size, np.inf, np.sqrt(max_distance**2 + sampling_noise))


def _fails_basic_rules(
    n_words: np.ndarray, n_repeat_words: np.ndarray, limits: QualityLimits
) -> np.ndarray:
    return (n_words < limits.min_words) | (
        100 * n_repeat_words > limits.max_repeat_percent * n_words
    )


def _basic_counts(texts: Texts) -> dict[str, np.ndarray]:
    words, lines = texts.words(), texts.lines()
    continuation_bytes = _count_per_text(texts, texts.data & 0xC0 == 0x80)
    has_words = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    rows = arrays.segment_ids(lines.counts)[has_words]
    duplicate_line_rows = np.delete(
        rows, arrays.distinct(lines.hashes()[has_words] + arrays.mix64(rows))[0]
    )
    is_symbol = np.logical_or.reduce([texts.data == ord(symbol) for symbol in SYMBOLS])
    return {
        "n_words": words.counts,
        "word_chars": arrays.segment_sums(words.ends - words.starts, words.counts)
        - continuation_bytes,
        "n_symbols": _count_per_text(texts, is_symbol),
        "n_dup_lines": np.bincount(duplicate_line_rows, minlength=len(texts)),
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_per_text(texts: Texts, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), texts.offsets))


def _count_repeated_words(words: Spans) -> np.ndarray:
    rows, starts = words.windows(_REPEAT_WINDOW)
    hashes = arrays.PolynomialHash(words.hashes()).rolling(_REPEAT_WINDOW)[starts]
    ngram_ids = arrays.distinct(hashes + rows.view(np.uint64))[1]
    repeated = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    rows, starts, ends = arrays.merge_intervals(
        rows[repeated], starts[repeated], starts[repeated] + _REPEAT_WINDOW
    )
    return arrays.segment_sums(
        ends - starts, np.bincount(rows, minlength=len(words.counts))
    )


def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from Basic Multilingual Plane code points to character classes.

    The last entry classifies all higher code points as symbols, since they are mostly emoji and other pictographs.
    """
    by_category = {
        "L": _LETTER,
        "M": _LETTER,
        "N": _DIGIT,
        "Z": _SPACE,
        "P": _PUNCTUATION,
    }
    categories = map(unicodedata.category, map(chr, range(2**16)))
    table = np.array(
        [
            _CAPITAL if name == "Lu" else by_category.get(name[0], _SYMBOL)
            for name in categories
        ],
        np.uint8,
    )
    table[list(b"\t\n\v\f\r")], table[list(SYMBOLS.encode())] = _SPACE, _SYMBOL
    return np.append(table, np.uint8(_SYMBOL))


def _character_histograms(texts: Texts, class_table: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer(
        texts.data.tobytes().decode().encode(f"utf-32-{sys.byteorder[0]}e"), np.uint32
    )
    lengths = texts.sizes - _count_per_text(texts, texts.data & 0xC0 == 0x80)
    char_classes = Texts(
        class_table.take(code_points, mode="clip"), arrays.segment_offsets(lengths)
    )
    other_counts = [
        _count_per_text(char_classes, char_classes.data == class_id)
        for class_id in range(1, len(CHARACTER_CLASSES))
    ]
    return np.column_stack([lengths - sum(other_counts), *other_counts])


def _counts_by_language(
    batch: pa.RecordBatch, class_table: np.ndarray, limits: QualityLimits
) -> Iterator[pa.RecordBatch]:
    words = Texts.of(batch["text"]).words()
    batch = batch.filter(
        pa.array(
            ~_fails_basic_rules(words.counts, _count_repeated_words(words), limits)
        )
    )
    encoded_langs = batch["lang"].dictionary_encode(null_encoding="encode")
    lang_ids = encoded_langs.indices.to_numpy().astype(np.int64)
    words = normalize_words(batch["text"])
    char_counts = _character_histograms(Texts.of(batch["text"]), class_table)
    shares = np.rint(
        (_SHARE_BINS - 1) * char_counts / char_counts.sum(axis=1, keepdims=True).clip(1)
    )
    share_bins = (shares + _SHARE_BINS * np.arange(len(CHARACTER_CLASSES))).astype(
        np.uint64
    )
    for kind, keys_per_text, keys, weights in (
        ("class", len(CHARACTER_CLASSES), share_bins.ravel(), None),
        ("word", words.counts, words.hashes(), None),
        ("all words", 1, np.zeros(len(batch), np.uint64), words.counts),
    ):
        key_lang_ids = np.repeat(lang_ids, keys_per_text)
        first_indices, inverse = arrays.distinct(
            keys + arrays.mix64(lang_ids).repeat(keys_per_text)
        )
        columns = [
            encoded_langs.dictionary.take(key_lang_ids[first_indices]),
            pa.repeat(kind, len(first_indices)),
            keys[first_indices].view(np.int64),
        ]
        yield pa.record_batch(
            [*columns, np.bincount(inverse, weights).astype(np.int64)],
            ["lang", "kind", "key", "n"],
        )


def _build_language_profile(language: str | None, bins: Sequence) -> LanguageProfile:
    class_bins, word_bins, (total,) = (
        [row for row in bins if row.kind == kind]
        for kind in ("class", "word", "all words")
    )
    n_classes = len(CHARACTER_CLASSES)
    word_counts = [row.n for row in word_bins]
    text_counts = np.bincount(
        [row.key for row in class_bins],
        [row.n for row in class_bins],
        n_classes * _SHARE_BINS,
    )
    cumulative_counts = text_counts.reshape(n_classes, _SHARE_BINS).cumsum(axis=1)
    medians = (2 * cumulative_counts < cumulative_counts[:, -1:]).sum(axis=1) / (
        _SHARE_BINS - 1
    )
    medians[_DIGIT] = max(medians[_DIGIT], _MIN_DIGIT_SHARE)
    return LanguageProfile(
        language,
        medians / medians.sum(),
        np.array([row.key for row in word_bins], np.int64).view(np.uint64),
        np.array([*word_counts, total.n - sum(word_counts)]) / max(total.n, 1),
    )
