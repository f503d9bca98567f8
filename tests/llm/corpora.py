"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ne",
    "ru",
    "sa",
    "te",
    "vo",
    "zu",
    "bé",
    "dü",
    "ño",
    "pri",
    "sto",
    "gen",
]


class TextGenerator:
    """Generate text with Zipf-distributed words. Generators with the same ``language`` share a vocabulary."""

    def __init__(self, seed: int, language: int = 0, vocab_size: int = 2000):
        self.random = random.Random(seed)
        vocab_rng = random.Random(language)
        lengths = [
            1 + (rank > 8) + (rank > 60) + (rank > 600) for rank in range(vocab_size)
        ]
        self.vocabulary = [
            "".join(vocab_rng.choices(_SYLLABLES, k=length)) for length in lengths
        ]
        self._weights = list(accumulate(1 / (rank + 2) for rank in range(vocab_size)))

    def words(self, n_words: int) -> list[str]:
        return self.random.choices(
            self.vocabulary, cum_weights=self._weights, k=n_words
        )

    def text(self, n_words: int) -> str:
        words = self.words(n_words)
        return " ".join(
            " ".join(words[start : start + 9]).capitalize() + "."
            for start in range(0, n_words, 9)
        )

    def edited(self, text: str, n_edits: int) -> str:
        """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
        words = text.split()
        for _ in range(n_edits):
            pos = self.random.randrange(len(words))
            edit_type = self.random.randrange(3)
            words[pos : pos + (edit_type != 1)] = [
                f"x{self.random.randrange(10**6)}"
            ] * (edit_type != 2)
        return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with nulls, empty and blank texts, duplicate rows and ids, negative ids and 1-4 byte characters."""
    generator = TextGenerator(99)
    text_a = generator.text(70)
    text_b = generator.text(90)
    text_c = generator.text(60)
    return [
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (None, text_a),
        (3, None),
        (3, None),
        (4, ""),
        (5, " \t\r\n\x0b\x0c"),
        (6, text_b),
        (6, f"{text_b} tail"),
        (None, text_c),
        (None, text_c),
        (None, None),
        (-7, "word"),
        (8, "a\x00b İK\u00a0ß 漢字 🙂 é " * 12),
        (9, "la " * 300),
        (10, "a" * 500),
        (11, "a" * 60),
        (2**62, f"{text_b}\n{text_b}"),
    ]


def make_overlapping_rows(seed: int, count: int = 120) -> list[tuple[int, str]]:
    """Generate unique texts, exact duplicates, near-duplicates and texts that share a passage, with random ids."""
    generator = TextGenerator(seed)
    passage = generator.text(45)
    texts = [generator.text(80)]
    while len(texts) < count:
        existing = generator.random.choice(texts)
        unique = generator.text(generator.random.randrange(12, 150))
        variants = [
            unique,
            unique,
            existing,
            generator.edited(existing, 3),
            f"{unique}\n{passage} {generator.text(6)}",
        ]
        texts.append(generator.random.choice(variants))
    return list(
        zip(generator.random.sample(range(100, 10 * count + 100), count), texts)
    )


def make_docs_df(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(
        n_partitions
    )


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with the operators' output or intermediate columns."""
    internal_names = (
        "_fields",
        "_key",
        "key",
        "block",
        "bucket",
        "count",
        "size",
        "node",
        "odd.name",
    )
    return docs.withColumns({name: lit("mine") for name in (*internal_names, *names)})


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison, making lists and bytearrays hashable."""

    def to_hashable(value):
        if isinstance(value, (list, tuple)):
            return tuple(to_hashable(item) for item in value)
        return bytes(value) if isinstance(value, bytearray) else value

    return Counter(to_hashable(row) for row in rows)


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()
