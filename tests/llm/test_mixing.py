import random

import numpy as np
import pytest

from meritgrid.llm.mixing import run_flight_phase, run_landing_phase, mix_sources
from tests.llm.corpus import collect_by_id, documents
from tests.support import rows, session_settings


def redistribute_excess(sizes, weights, total, max_repeats):
    """Compute per-source targets by iteratively redistributing the excess from capped sources to the rest."""
    capped = set()
    while True:
        scale = (total - sum(max_repeats * sizes[s] for s in capped)) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s
            for s in sizes
            if s not in capped and scale * weights[s] > max_repeats * sizes[s]
        }
        if not over_cap:
            return {
                s: max_repeats * sizes[s] if s in capped else scale * weights[s]
                for s in sizes
            }
        capped |= over_cap


def test_balances_word_and_document_counts_per_source(spark):
    rng = random.Random(3)
    doc_counts = {"Z": 900, "a": 300, "b": 5, "é": 400, "😀": 30, None: 500}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    records = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), source)
        for doc_id, source in enumerate(sources)
    ]
    mix_rows = mix_sources(documents(spark, records), (3, 1, 2), 1.5, 2).collect()

    sizes = {
        source: sum(
            len(text) // 2 for _, text, doc_source in records if doc_source == source
        )
        for source in doc_counts
    }
    targets = redistribute_excess(
        sizes, dict(zip(doc_counts, [3, 1, 2] * 2)), 1.5 * sum(sizes.values()), 2
    )
    for source, target in targets.items():
        source_rows, rate = [
            row for row in mix_rows if row.source == source
        ], target / sizes[source]
        assert len(source_rows) == doc_counts[source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(
            abs(row.copies - rate) < 1 and row.taken == row.copies * row.size
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) < 25
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2
    repartitioned_rows = mix_sources(
        documents(spark, records[::-1]).repartition(5), (3, 1, 2), 1.5, 2
    ).collect()
    assert set(repartitioned_rows) == set(mix_rows)


def test_weights_thousands_of_sources_across_partitions(spark):
    rng = random.Random(8)
    sources = [
        *sorted({f"{rng.choice('aZé😀')}{rng.randrange(10**6)}" for _ in range(2000)}),
        None,
    ]
    sizes = {source: int(rng.lognormvariate(3, 1.5)) for source in sources}
    records = [
        (doc_id, "w " * size, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    weights = {source: (0.3, 0.1, 0.2)[i % 3] for i, source in enumerate(sources)}
    settings = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        mix_df = mix_sources(
            documents(spark, rng.sample(records, len(records))), (0.3, 0.1, 0.2), 1.5, 2
        )
        targets = collect_by_id(mix_df.select("source", "target"), "target")
    assert targets == pytest.approx(
        redistribute_excess(sizes, weights, 1.5 * sum(sizes.values()), 2)
    )


def test_flight_phase_preserves_inclusion_probabilities_and_balancing_totals():
    sizes = np.array([5, 5, 5, 1, 90, 14, 0, 3, 8, 40, 2, 7], float)
    sources = np.repeat([0, 1], 6)
    initial_probs = np.repeat([0.3, 0.8], 6)
    outcomes = np.tile(initial_probs, (2000, 1))
    for seed, probs in enumerate(outcomes):
        run_flight_phase(probs, sizes, sources, np.random.default_rng(seed))
    assert np.abs(outcomes.mean(axis=0) - initial_probs).max() < 0.04
    for mask in (sources == 0, sources == 1):
        assert np.allclose(outcomes @ mask, initial_probs @ mask) and np.allclose(
            outcomes @ (mask * sizes), initial_probs @ (mask * sizes)
        )
        assert (outcomes[:, mask] % 1 > 0).sum(axis=1).max() <= 2


def test_landing_phase_rounds_probabilities_for_equal_size_documents():
    probs = np.full(1000, 0.25)
    run_landing_phase(probs, np.full(1000, 7.0), np.random.default_rng(0))
    assert sorted(probs) == [0] * 750 + [1] * 250


def test_named_weights_with_duplicate_null_and_empty_documents(spark):
    long_text = "w " * 200_000
    records = [
        (1, long_text, "a"),
        (1, long_text, "a"),
        (2, None, "a"),
        (3, "", "b"),
        (4, long_text, "c"),
        (5, long_text),
        (None, long_text),
    ]
    mix_df = mix_sources(
        documents(spark, records), {"a": 2, "b": 5, None: 1}, max_repeats=2
    )
    assert collect_by_id(mix_df, "size", "target", "taken") == {
        1: (200_000, 400_000, 400_000),
        2: (0, 400_000, 0),
        3: (0, 0, 0),
        4: (200_000, 0, 0),
        5: (200_000, 200_000, 200_000),
    }


def test_caps_targets_at_max_repeats(spark):
    mix_df = mix_sources(
        documents(spark, [(1, "a b", "x"), (2, "c", "y")]),
        (1, 9),
        total_share=5,
        max_repeats=2,
    )
    assert rows(mix_df, "doc_id", "target", "taken") == [(1, 4, 4), (2, 2, 2)]


def test_handles_empty_input_and_rejects_negative_weights(spark):
    assert mix_sources(documents(spark, []), (1,)).isEmpty()
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents(spark, []), (1, -1))
