"""Tests for the subword toxicity classifier on held-out texts. The insults are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from cordon.llm import toxicity
from cordon.llm.toxicity import (
    SubwordBags,
    TrainingConfig,
    fit,
    score_texts,
    train_classifier,
)
from tests.llm.corpora import (
    TextGenerator,
    make_docs_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

INSULTS = ["grumblewick", "snarfblatt", "quixwombat"]
MISSPELLED_INSULTS = ["grumblewik", "snarrfblatt", "QUIXWOMBATZ"]


def make_labeled_examples(seed, count, insults):
    generator = TextGenerator(seed)
    labels = np.arange(count) % 4 == 0
    insult_phrases = [
        " ".join(generator.random.choices(insults, k=2 * is_toxic))
        for is_toxic in labels.tolist()
    ]
    texts = [
        f"{generator.text(30)} {phrase} {generator.text(generator.random.randrange(50))}"
        for phrase in insult_phrases
    ]
    return texts, labels.astype(int)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


@pytest.mark.parametrize("insults", [INSULTS, MISSPELLED_INSULTS])
def test_classifier_generalizes_to_held_out_texts_and_misspellings(insults):
    (train_texts, y_train), (test_texts, y_test) = make_labeled_examples(
        1, 200, INSULTS
    ), make_labeled_examples(2, 400, insults)
    y_pred = (
        fit(pa.array(train_texts), y_train).probabilities(pa.array(test_texts)) >= 0.5
    )
    assert y_pred[y_test == 1].mean() > 0.95 and y_pred[y_test == 0].mean() < 0.02


def test_backpropagation_uses_transpose_of_average():
    rng = np.random.default_rng(0)
    bags = SubwordBags(
        pa.array([text for _, text in make_edge_case_rows()]), (3, 4), 97
    )
    bucket_weights = rng.normal(size=97)
    text_gradients = rng.normal(size=len(make_edge_case_rows()))
    assert bags.average(bucket_weights) @ text_gradients == pytest.approx(
        bucket_weights @ bags.spread(text_gradients)
    )
    assert set(bags.average(np.ones(97)).round(9)) == {0, 1}


def test_scores_edge_cases_and_long_texts_without_truncation(spark):
    texts, labels = make_labeled_examples(3, 120, INSULTS)
    long_text = TextGenerator(4).text(300_000)
    rows = [
        *enumerate(texts, 1000),
        *make_edge_case_rows(),
        (50, long_text),
        (51, long_text + " snarfblatt" * 30_000),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, rows), "score", "label", "draw")
    label_rows = [
        *enumerate(labels.tolist(), 1000),
        (None, 1),
        (3, None),
        (4, 7),
        (1000, 0),
    ]
    scored_rows = (
        score_texts(docs, train_classifier(docs, make_labels_df(spark, label_rows)))
        .select("doc_id", "score")
        .collect()
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[3] == scores[4] == scores[5] and scores[50] < 0.5 < min(
        scores[51], scores[1000]
    )


def test_training_sample_respects_limits_and_ignores_order_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels, _: (texts.to_pylist(), labels.tolist())
    )
    texts, labels = make_labeled_examples(5, 80, INSULTS)
    rows = list(enumerate(texts))
    labels_df = make_labels_df(spark, list(enumerate(labels.tolist())))
    config = TrainingConfig(max_rows=10)
    sample, reordered_sample = (
        train_classifier(make_docs_df(spark, input_rows), labels_df, config)
        for input_rows in (rows, rows[::-1] * 2)
    )
    assert sample == reordered_sample and sorted(sample[1]) == [0] * 5 + [1] * 5
    assert (
        0
        < len(
            "".join(
                train_classifier(
                    make_docs_df(spark, rows), labels_df, TrainingConfig(max_bytes=3000)
                )[0]
            ).encode()
        )
        <= 3000
    )


def test_model_trained_without_labels_returns_constant_low_score(spark):
    docs = make_docs_df(spark, [(1, "some text"), (2, None)])
    model = train_classifier(docs, make_labels_df(spark, []))
    assert [row.score for row in score_texts(docs, model).collect()] == pytest.approx(
        [1 / 3] * 2
    )
    assert score_texts(make_docs_df(spark, []), model).collect() == []
