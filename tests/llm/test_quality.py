"""Tests for the quality classifier. The corrupted texts are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from meritgrid.llm import quality
from meritgrid.llm.quality import (
    INTERCEPT,
    TrainingConfig,
    score_documents,
    train_classifier,
)
from tests.llm.corpus import collect_by_id, documents, generate_text, generate_words

TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join([words[0]] * len(words)),
]


def example(number):
    words = generate_words(20 + number % 90, number)
    return (
        (number, TEXT_CORRUPTIONS[number // 4 % 3](words), 0)
        if number % 4 == 0
        else (number, " ".join(words), 1)
    )


def make_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id LONG, label INT")


@pytest.fixture(scope="module")
def weights(spark):
    examples = list(map(example, range(400)))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(quality, "EXAMPLES_PER_SHARD", 150)
        docs_df = documents(spark, [(doc_id, text) for doc_id, text, _ in examples])
        return train_classifier(
            docs_df,
            make_labels_df(spark, [(doc_id, label) for doc_id, _, label in examples]),
        )


def test_classifies_held_out_texts_accurately(spark, weights):
    examples = list(map(example, range(1000, 1300)))
    scores = collect_by_id(
        score_documents(documents(spark, [row[:2] for row in examples]), weights),
        "score",
    )
    assert (
        np.mean([(scores[doc_id] >= 0.3) == label for doc_id, _, label in examples])
        > 0.98
    )


def test_score_uses_full_text_and_ignores_other_columns(spark, weights):
    clean_text = generate_text(100, 1)
    corrupted_text = TEXT_CORRUPTIONS[0](generate_words(200_000, 2))
    records = [
        (1, None),
        (2, ""),
        (3, clean_text, "a"),
        (4, f"{clean_text} {corrupted_text}"),
        (5, clean_text, "b"),
        (5, clean_text),
        (None, clean_text),
    ]
    scores = collect_by_id(score_documents(documents(spark, records), weights), "score")
    assert (
        scores[1] == scores[2] == pytest.approx(1 / (1 + math.exp(-weights[INTERCEPT])))
    )
    assert 0 <= scores[4] < 0.3 < scores[3] == scores[5] <= 1 and len(scores) == 5


def test_shard_update_matches_ftrl_proximal_formula():
    config = TrainingConfig(
        passes_per_round=2, learning_rate=1, smoothing=1, l1=0.1, l2=0.5
    )
    shard = pa.table({"doc_id": [1], "draw": [1], "text": [""], "label": [1]})
    first_weight = (0.5 - 0.1) / (1 + 0.5 + 0.5)
    gradient = 1 / (1 + math.exp(-first_weight)) - 1
    squared_grad_sum = 0.25 + gradient**2
    linear_term = -0.5 + gradient - (math.sqrt(squared_grad_sum) - 0.5) * first_weight
    deltas = quality._train_shard(
        shard, np.zeros((2, INTERCEPT + 1)), config
    ).to_pylist()
    assert deltas == [
        pytest.approx(
            {"feature": INTERCEPT, "pull": linear_term, "energy": squared_grad_sum}
        )
    ]


def test_training_respects_max_examples(spark):
    docs_df = documents(spark, [(doc_id, f"w{doc_id}") for doc_id in range(100, 200)])
    trained_weights = train_classifier(
        docs_df,
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(200)]),
        TrainingConfig(max_examples=7, l1=0),
    )
    assert np.count_nonzero(trained_weights) == 7 + len(
        ["their shape", "the intercept"]
    )


def test_scores_default_to_one_half_without_valid_labels(spark):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    untrained_weights = train_classifier(
        docs_df, make_labels_df(spark, [(1, None), (2, 5), (3, 1), (None, 0)])
    )
    assert collect_by_id(score_documents(docs_df, untrained_weights), "score") == {
        1: 0.5,
        2: 0.5,
    }
    assert score_documents(documents(spark, []), untrained_weights).isEmpty()
