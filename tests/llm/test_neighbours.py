import math

import numpy as np

from meritgrid.llm import neighbours
from meritgrid.llm.neighbours import (
    GraphConfig,
    build_index,
    robust_prune,
    search_index,
)
from tests.llm.corpus import EMBEDDING_SCHEMA, make_df
from tests.support import rows


def make_embeddings_df(spark, records):
    return make_df(spark, EMBEDDING_SCHEMA, records)


def test_recall_on_clustered_vectors_with_varying_norms_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 90)
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(12, 32))[rng.integers(12, size=4500)] + rng.normal(
        size=(4500, 32)
    )
    vectors = (
        (clustered * rng.lognormal(0, 0.3, size=(4500, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0] * 2
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index_df = build_index(embeddings_df, GraphConfig(shard_size=2300))
    assert rows(index_df.selectExpr("explode(vec_ids)")) == [
        (vec_id,) for vec_id in range(4500)
    ]

    results_pdf = (
        search_index(index_df, embeddings_df.where("vec_id % 25 = 0"), count=20)
        .toPandas()
        .sort_values("rank")
    )
    recalls = []
    for query_id, hits in results_pdf.groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.lexsort([np.arange(4500), -scores])
            if vec_id != query_id
        ][:20]
        assert list(hits["rank"]) == list(range(1, 21)) and list(hits.score) == list(
            scores[hits.vec_id]
        )
        assert list(zip(-hits.score, hits.vec_id)) == sorted(
            zip(-hits.score, hits.vec_id)
        )
        recalls.append(len(set(expected_ids) & set(hits.vec_id)) / 20)
    assert len(recalls) == 180 and np.mean(recalls) >= 0.95


def test_skips_invalid_vectors_and_returns_all_candidates_from_small_index(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [-math.inf, 1]]
    records = [
        (1, [1, 0]),
        (2, [2, 0]),
        (3, [2, 0]),
        (3, [2, 0]),
        (4, [-3e38, 0]),
        (5, [1, 1, 1]),
        (None, [9, 9]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*records, *enumerate(invalid_vectors, start=10)]
    )
    assert rows(
        search_index(build_index(embeddings_df), embeddings_df),
        "query_id",
        "rank",
        "vec_id",
    ) == [
        *[(1, 1, 2), (1, 2, 3), (1, 3, 4), (2, 1, 3), (2, 2, 1), (2, 3, 4)],
        *[(3, 1, 2), (3, 2, 1), (3, 3, 4), (4, 1, 1), (4, 2, 2), (4, 3, 3)],
    ]


def test_pruning_keeps_diverse_edges_and_higher_relaxation_keeps_more():
    angles = np.radians([0, 10, 12, 100, -30])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)

    def prune_edges(relaxation):
        config = GraphConfig(degree=4, relaxation=relaxation)
        return robust_prune(
            points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0, -1]]), config
        )[0].tolist()

    assert (prune_edges(1), prune_edges(1.2)) == ([1, 4, -1, -1], [1, 4, 3, -1])


def test_returns_no_neighbours_for_empty_index_or_queries(spark):
    empty_df = make_embeddings_df(spark, [])
    assert search_index(
        build_index(empty_df), make_embeddings_df(spark, [(1, [1.0])])
    ).isEmpty()
    assert search_index(
        build_index(make_embeddings_df(spark, [(1, [1.0])])), empty_df
    ).isEmpty()
