"""Tests for Elias-Fano encoding, the n-gram trie and the sharded language model, against list and dict references."""

from bisect import bisect_left
from collections import Counter
from functools import cache
from math import log10

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cordon.llm.array_files import load_arrays, write_arrays
from cordon.llm.elias_fano import EliasFano
from cordon.llm.language_model import LanguageModel, fit_and_score, score_documents
from cordon.llm.ngram_trie import PROBABILITIES, build_levels, traverse_trie, quantise
from tests.llm.corpora import (
    TextGenerator,
    make_docs_df,
    make_edge_case_rows,
    make_overlapping_rows,
    with_conflicting_columns,
)
from tests.metering import metered

END_TOKEN = b""


class ReferenceModel:
    """Dictionary-based model with the same smoothing. ``quantiser`` simulates the rounding of stored probabilities."""

    def __init__(
        self, texts, order, quantiser=cache(lambda p: float(PROBABILITIES[quantise(p)]))
    ):
        self.order, self.stored = order, quantiser
        self.unigrams = Counter(token for text in texts for token in self.tokens(text))
        self.ngrams = Counter(
            ngram
            for text in texts
            for history in self.histories(text)
            for ngram in history
        )
        self.totals, self.followers = Counter(), Counter()
        for ngram, count in self.ngrams.items():
            self.totals[ngram[:-1]] += count
            self.followers[ngram[:-1]] += 1
        self.mass = self.unigrams.total() + len(self.unigrams) + 1

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), END_TOKEN]

    def histories(self, text):
        tokens = (END_TOKEN, *self.tokens(text))
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - size : end] for size in range(2, min(self.order, end) + 1)
            ]

    def probability(self, history):
        prob = self.stored((self.unigrams[history[0][-1]] + 1) / self.mass)
        for ngram in history:
            if total := self.totals[ngram[:-1]]:
                prob *= self.stored(
                    (0.9 * self.followers[ngram[:-1]] + 10) / (total + 10)
                )
                prob += (
                    self.stored((self.ngrams[ngram] - 0.9) / (total + 10))
                    if self.ngrams[ngram]
                    else 0
                )
        return prob

    def row(self, text):
        counts = [self.unigrams[token] for token in self.tokens(text)]
        unigram_score = sum(log10((count + 1) / self.mass) for count in counts)
        score = sum(
            log10(self.probability(history)) for history in self.histories(text)
        )
        return len(counts), sum(count > 0 for count in counts), unigram_score, score


def assert_scores_match_model(scores, rows, model):
    actual = sorted((str(row.doc_id), *row[2:]) for row in scores.collect())
    expected = sorted((str(doc_id), *model.row(text)) for doc_id, text in rows)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.allclose(
        [row[3:] for row in actual], [row[3:] for row in expected], rtol=1e-9
    )


@settings(deadline=None, max_examples=60)
@given(
    st.sampled_from([1, 2, 511, 512, 513, 1024, 6000]),
    st.integers(1, 55),
    st.sampled_from([0, 3, 500]),
)
def test_elias_fano_access_and_successor_match_sorted_list(size, bits, n_queries):
    rng = np.random.default_rng(size + bits)
    values = np.sort(rng.integers(0, 2**bits, size))
    encoded = EliasFano.encode(values)
    positions = rng.integers(0, size, n_queries)
    assert (encoded.at(positions) == values[positions]).all()
    targets = np.concatenate(
        (values[positions], values[positions] + 1, [2**bits][:n_queries])
    ).astype(np.int64)
    expected = [bisect_left(values, target) for target in targets]
    indices, successors = encoded.successor(targets)
    assert indices.tolist() == expected
    assert successors.tolist() == [values[i] if i < size else -1 for i in expected]


def test_elias_fano_overhead_is_about_two_bits_per_value():
    encoded = EliasFano.encode(
        np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    )
    assert (
        8 * sum(array.nbytes for array in encoded.to_arrays("").values()) / encoded.size
        < 10 + 2.2
    )


def test_memory_mapped_trie_contains_exactly_the_input_ngrams(tmp_path):
    rng = np.random.default_rng(1)
    ngrams = rng.integers(0, 25, (3, 4000))
    queries = rng.integers(0, 27, (3, 9000))
    write_arrays(str(tmp_path / "trie"), build_levels(ngrams)[0])
    for depth, (matched, nodes) in enumerate(
        traverse_trie(load_arrays(str(tmp_path / "trie")), queries), start=1
    ):
        node_ids = {
            prefix: node
            for node, prefix in enumerate(sorted(set(zip(*ngrams[:depth]))))
        }
        expected = {
            i: node_ids[prefix]
            for i, prefix in enumerate(zip(*queries[:depth]))
            if prefix in node_ids
        }
        assert dict(zip(matched, nodes)) == expected


def test_probabilities_sum_to_one_before_and_after_quantisation():
    texts = [text for _, text in make_overlapping_rows(3, 30)]
    exact = ReferenceModel(texts, 3, lambda p: p)
    quantised = ReferenceModel(texts, 3)
    first, second = exact.tokens(texts[0])[:2]
    histories = [
        [(second, word), (first, second, word)] for word in [*exact.unigrams, b"unseen"]
    ]
    assert sum(map(exact.probability, histories)) == pytest.approx(1)
    assert sum(map(quantised.probability, histories)) == pytest.approx(1, abs=0.03)


@pytest.mark.parametrize("order, block_bytes", [(3, 2**22), (4, 160)])
def test_scores_match_reference_model(spark, order, block_bytes):
    """With the small block size, every context with over 20 occurrences is treated as a hot key."""
    rows = make_overlapping_rows(order, 40) + make_edge_case_rows()
    docs = with_conflicting_columns(
        make_docs_df(spark, rows), "trained", "score", "rows"
    )
    model, scores = fit_and_score(
        docs, col("doc_id") % 4 != 0, order, block_bytes=block_bytes
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 4], order
    )
    assert (model.n_tokens, model.n_types) == (
        reference.unigrams.total(),
        len(reference.unigrams),
    )
    assert (len(model.crowded["contexts3"]) > 0) == (block_bytes < 1000)
    assert_scores_match_model(scores, rows, reference)


def test_saved_model_scores_unseen_and_long_texts(spark, tmp_path):
    rows = make_overlapping_rows(8, 30)
    model_dir = str(tmp_path / "my model")
    fit_and_score(make_docs_df(spark, rows), lit(True), order=2, folder=model_dir)
    train_text = rows[0][1]
    eval_rows = [
        (1, train_text),
        (2, " ".join(reversed(train_text.split()))),
        (3, TextGenerator(1).text(20_000)),
    ]
    scores = score_documents(
        make_docs_df(spark, eval_rows),
        LanguageModel.load(spark, model_dir),
        block_bytes=2**15,
    )
    assert_scores_match_model(
        scores, eval_rows, ReferenceModel([text for _, text in rows], 2)
    )


def test_fitting_adds_little_shuffle_overhead_to_scoring(spark):
    generator = TextGenerator(4)
    docs = make_docs_df(
        spark, [(doc_id, generator.text(1000)) for doc_id in range(150)]
    )
    with metered(spark) as fit_metrics:
        model, scores = fit_and_score(docs, col("doc_id") % 4 != 0)
        scores.collect()
    with metered(spark) as score_metrics:
        score_documents(docs, model).collect()
    assert fit_metrics["shuffled"] < 1.1 * score_metrics["shuffled"]


def test_held_out_edge_case_rows_do_not_affect_saved_model(spark, tmp_path):
    train_rows = make_overlapping_rows(5, 40)
    model_dir = str(tmp_path / "model")
    rows = train_rows + make_edge_case_rows()
    train_filter = col("doc_id").isin([doc_id for doc_id, _ in train_rows])
    model, scores = fit_and_score(
        make_docs_df(spark, rows), train_filter, folder=model_dir, block_bytes=160
    )
    reference = ReferenceModel([text for _, text in train_rows], 3)
    assert len(model.crowded["contexts2"]) > 0
    assert_scores_match_model(scores, rows, reference)
    assert_scores_match_model(
        score_documents(
            make_docs_df(spark, rows), LanguageModel.load(spark, model_dir)
        ),
        rows,
        reference,
    )


def test_shard_not_queried_during_fit_serves_lookups_during_scoring(spark):
    model, _ = fit_and_score(make_docs_df(spark, [(1, None)]), lit(True), order=2)
    eval_rows = [(2, TextGenerator(2).text(300)), (3, "")]
    assert_scores_match_model(
        score_documents(make_docs_df(spark, eval_rows), model),
        eval_rows,
        ReferenceModel([None], 2),
    )


@pytest.mark.parametrize("rows", [[], [(1, "never seen"), (2, None)]])
def test_scores_are_zero_without_training_rows(spark, rows):
    _, scores = fit_and_score(make_docs_df(spark, rows), lit(None).cast("boolean"))
    assert sorted((row.doc_id, row.n_known, row.score) for row in scores.collect()) == [
        (doc_id, 0, 0) for doc_id, _ in rows
    ]
