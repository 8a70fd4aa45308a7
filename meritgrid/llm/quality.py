"""A text quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

Features are unigrams and bigrams of words and of word shapes. Shapes let signals such as all caps, symbol noise and
repetition generalise to unseen words. Training follows McMahan et al., "Ad Click Prediction: a View from the
Trenches" (2013), and runs on shards of the examples, averaging their optimiser states after every round.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import Workspace, deduplicate_by_key, select_texts
from meritgrid.llm.words import (
    TokenizedTexts,
    ngram_hashes,
    is_run_start,
    split_batches,
)

FEATURE_BITS = 18
# Index of the intercept, stored after the hashed features.
INTERCEPT = 1 << FEATURE_BITS
EXAMPLES_PER_SHARD = 2_500
BYTES_PER_SHARD = 32 << 20
# Added to a text's word count when normalising feature counts, so that one or two words are weak evidence.
DAMPING_WORDS = 4
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labelled documents are sampled by a hash of their ids."""

    max_examples: int = 20_000
    rounds: int = 2
    passes_per_round: int = 3
    learning_rate: float = 6.0
    smoothing: float = 0.1
    l1: float = 1e-3
    l2: float = 1e-3


def _encode_word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's shape: its case, length, trailing symbol, and whether it repeats the previous word."""
    vocabulary = words.vocabulary
    flags = [
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_lower(vocabulary),
        pc.match_substring_regex(vocabulary, r"[^\pL\pN.,]$"),
        pc.match_substring_regex(vocabulary, r"[.,]$"),
        pc.greater(pc.utf8_length(vocabulary), 4),
    ]
    shape_codes = sum(
        np.asarray(flag, np.uint64) << np.uint64(bit)
        for bit, flag in enumerate(flags, start=1)
    )
    is_repeat = ~is_run_start(words.codes) & ~is_run_start(words.rows)
    return shape_codes[words.codes] + is_repeat + np.uint64(1)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Yield each text's n-gram feature indices and the divisor that normalises their counts."""
    words = TokenizedTexts(texts)
    streams = [
        (
            (
                ngram_hashes(tokens, length) * _SCRAMBLE >> np.uint64(64 - FEATURE_BITS)
            ).astype(np.int32),
            length,
        )
        for tokens in (words.hashes(), _encode_word_shapes(words))
        for length in (1, 2)
    ]
    for start, stop in zip(words.offsets, words.offsets[1:]):
        ngrams = [
            stream[start : max(stop - length + 1, start)] for stream, length in streams
        ]
        yield np.concatenate(ngrams), stop - start + DAMPING_WORDS


def _sigmoid(margin: float) -> float:
    return 0.5 + 0.5 * math.tanh(margin / 2)


def _compute_ftrl_weights(
    pull: np.ndarray, energy: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute FTRL weights from the sums of adjusted gradients (``pull``, z) and squared gradients (``energy``, n)."""
    thresholded = np.sign(pull) * np.maximum(np.abs(pull) - config.l1, 0)
    return -thresholded / (
        (config.smoothing + np.sqrt(energy)) / config.learning_rate + config.l2
    )


def _train_shard(
    shard: pa.Table, state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Update a copy of the optimiser state with one shard's examples and return the per-feature deltas."""
    examples = []
    for batch in split_batches(
        shard.sort_by([("draw", "ascending"), ("doc_id", "ascending")]).to_batches()
    ):
        for (ngrams, divisor), label in zip(
            _extract_features(batch["text"]), batch["label"].to_pylist(), strict=True
        ):
            features, counts = np.unique(ngrams, return_counts=True)
            examples.append(
                (np.append(features, INTERCEPT), np.append(counts / divisor, 1), label)
            )
    pull, energy = state.copy()
    for features, values, label in examples * config.passes_per_round:
        old_sq_sum = energy[features]
        weights = _compute_ftrl_weights(pull[features], old_sq_sum, config)
        gradient = (_sigmoid(weights @ values) - label) * values
        new_sq_sum = old_sq_sum + gradient**2
        pull[features] += (
            gradient
            - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum))
            / config.learning_rate
            * weights
        )
        energy[features] = new_sq_sum
    changed = np.flatnonzero(energy != state[1])
    return pa.table(
        {
            "feature": changed,
            "pull": (pull - state[0])[changed],
            "energy": (energy - state[1])[changed],
        }
    )


def _train_round(
    examples: DataFrame, state: Broadcast, config: TrainingConfig
) -> pa.Table:
    """Train every shard for one round and return the state deltas summed per feature."""

    def train(shard: pa.Table) -> pa.Table:
        return _train_shard(shard, state.value, config)

    deltas = examples.groupBy("shard").applyInArrow(
        train, "feature LONG, pull DOUBLE, energy DOUBLE"
    )
    return (
        deltas.groupBy("feature")
        .agg(F.sum("pull").alias("pull"), F.sum("energy").alias("energy"))
        .toArrow()
    )


def train_classifier(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> np.ndarray:
    """Fit weights that predict ``labels.label`` (0 or 1) from ``documents.text``, joined on ``doc_id``.

    Invalid labels and labels without a document are ignored; conflicting labels resolve to 1. With no examples, all
    weights are zero and every text scores 0.5.
    """
    texts = select_texts(documents)
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    matched_labels = deduplicate_by_key(valid_labels, "doc_id", "label").join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        matched_labels.withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw", "doc_id")
        .limit(config.max_examples)
    )
    state = np.zeros((2, INTERCEPT + 1))
    with Workspace(documents.sparkSession) as workspace:
        examples = workspace.keep(texts.join(F.broadcast(sampled_labels), "doc_id"))
        n_examples, n_bytes = examples.selectExpr(
            "count(*)", "nvl(sum(octet_length(text)), 0)"
        ).first()
        n_shards = math.ceil(
            max(n_examples / EXAMPLES_PER_SHARD, n_bytes / BYTES_PER_SHARD, 1)
        )
        sharded = examples.withColumn("shard", F.pmod("draw", F.lit(n_shards)))
        for _ in range(config.rounds):
            deltas = _train_round(
                sharded, documents.sparkSession.sparkContext.broadcast(state), config
            )
            state[:, deltas["feature"].to_numpy()] += (
                np.array([deltas["pull"], deltas["energy"]]) / n_shards
            )
    return _compute_ftrl_weights(*state, config)


def score_documents(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return a ``score`` per ``doc_id``: the predicted probability of label 1, based only on its full ``text``.

    A null or empty text is scored by the intercept alone, and identical texts score the same. Rows with a null id are
    dropped, and rows that share an id are deduplicated by keeping the greatest text.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_weights.value
        for batch in split_batches(batches):
            margins = (
                model[ngrams].sum() / divisor + model[INTERCEPT]
                for ngrams, divisor in _extract_features(batch["text"])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": [_sigmoid(margin) for margin in margins],
                }
            )

    return select_texts(documents).mapInArrow(
        score_batches, "doc_id LONG, score DOUBLE"
    )
