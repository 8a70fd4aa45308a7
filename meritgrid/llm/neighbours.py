"""Approximate nearest neighbour search by inner product, with one robust-pruned directed graph per shard.

Graph construction follows Subramanya et al., "DiskANN" (2019). Starting from random edges, a greedy search finds
candidate neighbours for each vector, and pruning drops those already covered by a closer selected neighbour. Each
query runs a beam search in every shard, and the results are reranked by exact inner product.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    salted_lookup_join,
    deduplicate_by_key,
    materialize,
    get_shuffle_partitions,
)
from meritgrid.llm.words import to_list_array, is_run_start

QUERIES_PER_BLOCK = 8_192
ENTRY_POINTS = 32
# Maximum tasks per configured shuffle partition. Beyond this, groups share tasks and are processed sequentially.
TASKS_PER_PARTITION = 32
_SEARCHES_AT_ONCE = 256
_OPENED_PER_STEP = 4
_NODES = "dimensions INT, shard LONG, node INT, vec_ids ARRAY<LONG>, vector ARRAY<DOUBLE>, edges ARRAY<INT>"
_HITS = pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()})


@dataclass(frozen=True)
class GraphConfig:
    """Graph construction parameters.

    Each graph has about ``shard_size`` vectors with ``degree`` edges each, built in ``rounds`` search passes of width
    ``beam``. An edge is pruned if a selected neighbour is ``relaxation`` times closer to its target than its source is.
    """

    shard_size: int = 8_192
    degree: int = 32
    beam: int = 48
    rounds: int = 2
    relaxation: float = 1.2


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors uniformly and append a component that gives them unit norm, so a larger inner product means closer."""
    scaled = vectors / np.abs(vectors).max()
    sq_norms = (scaled**2).sum(axis=1)
    return (
        np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        / np.sqrt(sq_norms.max())
    ).astype(np.float32)


def _beam_search(
    points: np.ndarray, edges: np.ndarray, targets: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the top ``beam_width`` nodes found for each target by best-first expansion, padded with -1."""
    rows = np.arange(len(targets))[:, None]
    # Missing edges are -1, which indexes the extra last column and so counts as visited.
    visited = np.zeros((len(targets), len(points) + 1), bool)
    visited[:, -1] = True
    beam = np.full((len(targets), beam_width), -1)
    scores, unexpanded = np.full(beam.shape, -np.inf, np.float32), np.zeros(
        beam.shape, bool
    )
    candidate_groups = [
        np.tile(np.arange(min(ENTRY_POINTS, len(points))), (len(targets), 1))
    ]
    while True:
        for nodes in candidate_groups:
            nodes[visited[rows, nodes]] = -1
            visited[rows, nodes] = True
        candidates = np.hstack(candidate_groups)
        is_new, new_scores = candidates >= 0, np.full(
            candidates.shape, -np.inf, np.float32
        )
        new_scores[is_new] = np.einsum(
            "ij,ij->i",
            points[candidates[is_new]],
            targets.repeat(is_new.sum(axis=1), axis=0),
        )
        merged = [
            np.hstack(pair)
            for pair in ((beam, candidates), (scores, new_scores), (unexpanded, is_new))
        ]
        top_indices = np.argpartition(-merged[1], beam_width - 1, axis=1)[
            :, :beam_width
        ]
        beam, scores, unexpanded = (values[rows, top_indices] for values in merged)
        if not unexpanded.any():
            return beam
        to_expand = np.argsort(np.where(unexpanded, -scores, np.inf), axis=1)[
            :, :_OPENED_PER_STEP
        ]
        candidate_groups = list(
            np.where(
                unexpanded[rows, to_expand, None], edges[beam[rows, to_expand]], -1
            ).swapaxes(0, 1)
        )
        unexpanded[rows, to_expand] = False


def robust_prune(
    points: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, config: GraphConfig
) -> np.ndarray:
    """Select each node's edges nearest first, using strict pruning and then relaxed pruning up to the degree limit."""
    rows = np.arange(len(nodes))[:, None]
    candidates = np.sort(candidates, axis=1)
    is_valid = (
        (candidates >= 0)
        & (candidates != nodes[:, None])
        & (np.diff(candidates, prepend=-1) != 0)
    )
    sq_dists = np.where(
        is_valid,
        2 - 2 * np.einsum("nd,ncd->nc", points[nodes], points[candidates]),
        np.inf,
    )
    order = np.argsort(sq_dists, axis=1)
    candidates = candidates[rows, order]
    sq_dists = sq_dists[rows, order]
    pairwise_sq_dists = 2 - 2 * points[candidates] @ points[candidates].swapaxes(1, 2)

    selected = np.zeros(candidates.shape, bool)
    sq_dist_to_selected = np.full(candidates.shape, np.inf, np.float32)
    capacity = np.full(len(nodes), config.degree)
    for relaxation in (1, config.relaxation):
        for i in range(candidates.shape[1]):
            is_uncovered = relaxation**2 * sq_dist_to_selected[:, i] > sq_dists[:, i]
            accepted_rows = np.flatnonzero(
                is_uncovered & ~selected[:, i] & (capacity > 0)
            )
            selected[accepted_rows, i] = True
            capacity[accepted_rows] -= 1
            farther = accepted_rows, slice(i + 1, None)
            sq_dist_to_selected[farther] = np.minimum(
                sq_dist_to_selected[farther], pairwise_sq_dists[:, i][farther]
            )
    return np.where(selected, candidates, -1)[
        rows, np.argsort(~selected, axis=1, kind="stable")[:, : config.degree]
    ]


def _reverse_edges(edges: np.ndarray) -> np.ndarray:
    """Return each node's incoming neighbours up to the degree limit, preferring those that rank it highest."""
    dst = edges.T.ravel()
    src = np.tile(np.arange(len(edges)), edges.shape[1])
    order = np.argsort(dst, kind="stable")
    dst, src = dst[order], src[order]
    ranks = np.arange(len(dst)) - np.searchsorted(dst, dst)
    is_valid = (dst >= 0) & (ranks < edges.shape[1])
    incoming = np.full_like(edges, -1)
    incoming[dst[is_valid], ranks[is_valid]] = src[is_valid]
    return incoming


def build_graph(points: np.ndarray, config: GraphConfig) -> np.ndarray:
    """Build adjacency lists padded with -1. Each point's last edge links to the next point, so all are reachable."""
    all_nodes = np.arange(len(points))
    ring = np.roll(all_nodes, -1)[:, None]
    batches = np.array_split(all_nodes, math.ceil(len(points) / _SEARCHES_AT_ONCE))
    edges = np.hstack(
        [
            np.random.default_rng(0).integers(
                len(points), size=(len(points), config.degree)
            ),
            ring,
        ]
    )
    for _ in range(config.rounds):
        for nodes in batches:
            candidates = _beam_search(points, edges, points[nodes], config.beam)
            edges[nodes, :-1] = robust_prune(
                points, nodes, np.hstack([candidates, edges[nodes]]), config
            )
        bidirectional_edges = np.hstack([edges, _reverse_edges(edges[:, :-1])])
        for nodes in batches:
            edges[nodes, :-1] = robust_prune(
                points, nodes, bidirectional_edges[nodes], config
            )
    return np.hstack([np.where(edges[:, :-1] == ring, -1, edges[:, :-1]), ring])


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def _build_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    """Build a shard's graph as one row per distinct vector, in a pseudorandom order that depends only on the vectors."""
    vectors, inverse = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    nodes = np.argsort(permutation)[inverse]
    ids = rows["vec_id"].to_numpy()
    edges = build_graph(_project_to_unit_sphere(vectors), config).astype(np.int32)
    return pa.table(
        {
            "dimensions": rows["dimensions"][: len(vectors)],
            "shard": rows["shard"][: len(vectors)],
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": to_list_array(ids[np.lexsort([ids, nodes])], np.bincount(nodes)),
            "vector": to_list_array(vectors.ravel(), map(len, vectors)),
            "edges": to_list_array(edges.ravel(), map(len, edges)),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, count: int, beam_width: int
) -> pa.Table:
    """Return each query's top ``count`` vectors in one shard with exact scores, excluding self-matches."""
    nodes = nodes.sort_by("node")
    vectors = _to_matrix(nodes)
    id_lists = nodes["vec_ids"].combine_chunks()
    points = _project_to_unit_sphere(vectors)
    ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    edges = nodes["edges"].combine_chunks().flatten().to_numpy().reshape(len(nodes), -1)
    # Duplicate vectors are ranked by id, so only the first few ids of a node can appear in any result.
    id_offsets = np.cumsum(id_counts) - id_counts
    candidate_counts = np.minimum(id_counts, count + 1)
    hits = []
    for start in range(0, len(queries), _SEARCHES_AT_ONCE):
        batch = queries.slice(start, _SEARCHES_AT_ONCE)
        query_vectors = _to_matrix(batch)
        targets = np.pad(
            query_vectors / np.abs(query_vectors).max(axis=1, keepdims=True),
            [(0, 0), (0, 1)],
        ).astype(np.float32)
        beams = _beam_search(points, edges, targets, max(beam_width, count + 1))
        for query_id, query_vector, candidates in zip(
            batch["vec_id"].to_numpy(), query_vectors, beams, strict=True
        ):
            candidates = candidates[candidates >= 0].repeat(
                candidate_counts[candidates[candidates >= 0]]
            )
            positions = np.arange(len(candidates))
            candidate_ids = ids[
                id_offsets[candidates]
                + positions
                - np.maximum.accumulate(positions * is_run_start(candidates))
            ]
            scores = (vectors[candidates] * query_vector).sum(axis=1)
            order = np.lexsort([candidate_ids, -scores])
            top_indices = order[candidate_ids[order] != query_id][:count]
            hits.append(
                (
                    np.full(len(top_indices), query_id),
                    candidate_ids[top_indices],
                    scores[top_indices],
                )
            )
    return (
        pa.table([np.concatenate(column) for column in zip(*hits)], _HITS)
        if hits
        else _HITS.empty_table()
    )


def _filter_valid_vectors(embeddings_df: DataFrame) -> DataFrame:
    deduped_df = deduplicate_by_key(
        embeddings_df.select("vec_id", "embedding"), "vec_id", "embedding"
    )
    typed_df = deduped_df.selectExpr(
        "bigint(vec_id) AS vec_id", "cast(embedding AS ARRAY<DOUBLE>) AS vector"
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return typed_df.filter(is_finite & is_nonzero).withColumn(
        "dimensions", F.size("vector")
    )


def _count_partitions(vectors_df: DataFrame, size: int) -> DataFrame:
    """Count the partitions (``parts``) of about ``size`` vectors needed for each dimensionality."""
    return materialize(
        vectors_df.groupBy("dimensions").agg(F.ceil(F.count("*") / size).alias("parts"))
    )


def _assign_hash_partitions(
    vectors_df: DataFrame, partition_counts_df: DataFrame, name: str
) -> DataFrame:
    joined_df = salted_lookup_join(
        vectors_df, partition_counts_df, ["dimensions"], ["vec_id"]
    )
    return joined_df.withColumn(name, F.pmod(F.xxhash64("vec_id"), "parts")).drop(
        "parts"
    )


def _repartition_by_group(
    rows: DataFrame, num_groups: int | None, *keys: str
) -> DataFrame:
    """Repartition so most groups get their own task. Spark would otherwise coalesce these small, compute-heavy groups."""
    return rows.repartition(
        min(4 * (num_groups or 1), TASKS_PER_PARTITION * get_shuffle_partitions(rows)),
        *keys,
    )


def build_index(
    embeddings_df: DataFrame, config: GraphConfig = GraphConfig()
) -> DataFrame:
    """Index each ``embedding`` by its ``vec_id``. The result has one row per node and can be stored and searched later.

    Vectors that are null, empty or zero, or have a null or non-finite component, are skipped. Duplicate vectors are
    distributed across shards and share one node within each. Rows with a null id are dropped, and the rest are
    deduplicated by id, keeping the greatest vector.
    """
    vectors_df = _filter_valid_vectors(embeddings_df)
    shard_counts_df = _count_partitions(vectors_df, config.shard_size)
    sharded_df = _repartition_by_group(
        _assign_hash_partitions(vectors_df, shard_counts_df, "shard"),
        shard_counts_df.agg(F.sum("parts")).first()[0],
        "dimensions",
        "shard",
    )
    return materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            lambda rows: _build_shard(rows, config), _NODES
        )
    )


def search_index(
    index_df: DataFrame, queries_df: DataFrame, count: int = 10, beam_width: int = 128
) -> DataFrame:
    """Return the top ``count`` matches (``vec_id``, ``rank``, ``score``) for each ``query_id``, excluding self-matches.

    Queries use the input schema of ``build_index`` and are compared with vectors of the same dimensionality. The score
    is the double-precision inner product, with ties broken by the smaller id. If there are fewer than ``count``
    candidates, all are returned. A larger ``beam_width`` improves recall.
    """
    vectors_df = _filter_valid_vectors(queries_df)
    shard_counts_df = index_df.groupBy("dimensions").agg(
        (F.max("shard") + 1).alias("shards")
    )
    grid_df = materialize(
        _count_partitions(vectors_df, QUERIES_PER_BLOCK).join(
            shard_counts_df, "dimensions"
        )
    )
    shard_queries_df = _assign_hash_partitions(vectors_df, grid_df, "block").withColumn(
        "shard", F.expr("explode(sequence(0, shards - 1))")
    )
    replicated_index_df = salted_lookup_join(
        index_df, grid_df, ["dimensions"], ["shard", "node"]
    ).selectExpr(*index_df.columns, "explode(sequence(0, parts - 1)) AS block")
    num_groups = grid_df.selectExpr("sum(parts * shards)").first()[0]
    keys = ["dimensions", "shard", "block"]

    def search_group(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            _search_shard(nodes, queries, count, beam_width)
            if len(nodes)
            else _HITS.empty_table()
        )

    cogrouped = (
        _repartition_by_group(replicated_index_df, num_groups, *keys)
        .groupBy(keys)
        .cogroup(
            _repartition_by_group(shard_queries_df, num_groups, *keys).groupBy(keys)
        )
    )
    hits_df = cogrouped.applyInArrow(
        search_group, "query_id LONG, vec_id LONG, score DOUBLE"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= count
    )
