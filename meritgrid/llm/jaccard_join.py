"""Exact document similarity join, using the Jaccard distance between shingle sets as the metric.

Pivots partition the metric space into Voronoi regions. A document is a resident of its nearest pivot's region (its
home region). It is also replicated, with ``guest`` set, to the boundary window of every other region where the triangle
inequality cannot rule out a match. Large regions are split recursively, and the leaf regions are joined exactly in
tiles of bounded size.

Unrelated texts are all at a distance of almost 1, where the triangle inequality prunes nothing: with only a few pivots
sampled from the whole corpus, every document would be replicated to every region. The first level therefore has a pivot
in every populated part of the space, and uses the exact bounds from ``shingles`` to compare each document with nearby
pivots only.

Within a region, each set is stored as its ``delta``: its symmetric difference with the first-level pivot. Two sets have
the same symmetric difference as their deltas, and near duplicates have small deltas.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm import shingles
from meritgrid.llm.components import connected_components
from meritgrid.llm.frames import (
    Workspace,
    salted_lookup_join,
    materialize,
    get_shuffle_partitions,
    select_texts,
    with_group_aggregates,
)

PIVOTS_PER_REGION = 32
# When sizing blocks, this many delta shingles count as one additional member.
SHINGLES_PER_MEMBER = 2_048
_MATRIX_COLUMNS = 4_096
_ROUNDING_MARGIN = 1e-9
_MEMBER = ["doc_id", "size", "copies", "guest", "attached", "delta"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their shingles of ``shingle_words`` words reach a Jaccard similarity of ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "A shingle needs a word, and min_percent must lie between 1 and 100"
            )

    @property
    def reach(self) -> float:
        """The maximum Jaccard distance of a match, padded so that rounding never narrows a boundary window."""
        return 1 - self.min_percent / 100 + _ROUNDING_MARGIN


def _jaccard_distance(diff_size: Column, size_sum: Column) -> Column:
    """Compute the Jaccard distance of two sets from their symmetric difference size and the sum of their sizes."""
    return 2 * diff_size / (size_sum + diff_size)


def _find_candidate_pivots(
    shingle_sets: DataFrame, percent: int, workspace: Workspace
) -> DataFrame:
    """Return each document's candidate first-level pivots, flagging those ``eligible`` to be its home pivot.

    Each document nominates the most central document it shares a probe shingle with, so a near-duplicate cluster of any
    size gets only a few pivots, close to its centre. A document's candidates are the nominees of all documents that
    contain one of its probes. A candidate is eligible only if it is found through every probe, as the document's own
    nominee is, which guarantees that it is also a candidate for every matching document.
    """
    probes = workspace.keep(shingles.find_shared_probes(shingle_sets, percent))
    aggregates = {
        "holders": F.count("*"),
        "favourite": F.max(F.struct("centrality", "doc_id")),
    }
    shared_probes = with_group_aggregates(
        probes, ["shingle"], ["doc_id"], having="holders > 1", **aggregates
    )
    by_doc = Window.partitionBy("doc_id")
    nominee = F.max("favourite").over(by_doc)["doc_id"].alias("nominee")
    probe_count = F.count("*").over(by_doc).alias("probes")
    nominations = workspace.keep(
        shared_probes.select("doc_id", "shingle", nominee, probe_count)
    )
    return (
        with_group_aggregates(
            nominations, ["shingle"], ["doc_id"], pivots=F.collect_set("nominee")
        )
        .select("doc_id", "probes", F.explode("pivots").alias("pivot"))
        .groupBy("doc_id", "pivot")
        .agg((F.count("*") == F.max("probes")).alias("eligible"))
    )


def _compute_first_level_distances(
    shingle_sets: DataFrame, candidates: DataFrame, percent: int
) -> DataFrame:
    """Compute each document's ``delta`` and ``distance`` to its candidate pivots, setting ``attached`` on a match."""
    pivots = shingle_sets.select(
        F.col("doc_id").alias("pivot"), F.col("shingles").alias("pivot_shingles")
    )
    pairs = salted_lookup_join(candidates, pivots, ["pivot"], ["doc_id"]).join(
        shingle_sets.hint("merge"), "doc_id"
    )
    delta = F.concat(
        F.array_except("shingles", "pivot_shingles"),
        F.array_except("pivot_shingles", "shingles"),
    )
    diff_size = F.size("delta")
    size_sum = F.col("size") + F.size("pivot_shingles")
    return (
        pairs.withColumns(
            {
                "region": F.lit(""),
                "guest": F.lit(False),
                "size": F.size("shingles").cast("long"),
            }
        )
        .withColumn("delta", delta)
        .withColumn(
            "attached", 100 * (size_sum - diff_size) >= percent * (size_sum + diff_size)
        )
        .select(
            "region",
            *_MEMBER,
            "pivot",
            "eligible",
            _jaccard_distance(diff_size, size_sum).alias("distance"),
        )
    )


def _member_distance(left: Column, right: Column) -> Column:
    """Compute the Jaccard distance between two members of a region from their deltas."""
    overlap = F.size(F.array_intersect(left["delta"], right["delta"]))
    return _jaccard_distance(
        F.size(left["delta"]) + F.size(right["delta"]) - 2 * overlap,
        left["size"] + right["size"],
    )


def _sample_pivots(members: DataFrame, max_distance: float) -> DataFrame:
    """Sample each region's residents as pivots, skipping any that lie in an earlier sample's boundary window."""
    sample_hash = F.xxhash64("region", "doc_id")

    def is_well_separated(pivot: Column, index: Column) -> Column:
        return F.forall(
            F.slice("drawn", 1, index),
            lambda earlier: _member_distance(pivot, earlier) > 2 * max_distance,
        )

    return (
        members.filter("NOT guest")
        .groupBy("region", F.pmod(sample_hash, F.lit(PIVOTS_PER_REGION)))
        .agg(
            F.min_by(
                F.struct(sample_hash.alias("draw"), "doc_id", "size", "delta"),
                sample_hash,
            ).alias("pivot")
        )
        .groupBy("region")
        .agg(F.sort_array(F.collect_list("pivot")).alias("drawn"))
        .select("region", F.filter("drawn", is_well_separated).alias("pivots"))
    )


def _compute_next_level_distances(members: DataFrame, max_distance: float) -> DataFrame:
    """Compute each member's ``distance`` to the new pivots of its region whose boundary windows may contain it.

    A document that matches a resident is within ``max_distance`` of that resident's region, so it is at most twice that
    much farther from the region's pivot than from its own nearest pivot.
    """

    def compute_pivot_distance(pivot: Column) -> Column:
        distance = _member_distance(F.struct("size", "delta"), pivot)
        return F.struct(
            pivot["doc_id"].alias("pivot"),
            distance.alias("distance"),
            F.lit(True).alias("eligible"),
        )

    return (
        salted_lookup_join(
            members, _sample_pivots(members, max_distance), ["region"], ["doc_id"]
        )
        .withColumn(
            "measured",
            F.explode(F.array(F.transform("pivots", compute_pivot_distance))),
        )
        .select(
            "region",
            *_MEMBER,
            F.array_min("measured.distance").alias("nearest"),
            F.inline("measured"),
        )
        .filter(F.col("distance") <= F.col("nearest") + 2 * max_distance)
    )


def _assign_home_regions(distances: DataFrame) -> DataFrame:
    """Assign each resident to its nearest eligible pivot's region, and to other regions as a candidate guest.

    Residents of different regions only need to be compared once, so a resident is replicated only to pivots with a
    smaller id than its home pivot. Existing guests remain guests and can be replicated to any pivot.
    """
    nearest = F.min(F.when(F.col("eligible"), F.struct("distance", "pivot")))
    home_pivot = nearest.over(Window.partitionBy("region", "doc_id"))["pivot"]
    region_columns = {
        "parent": F.col("region"),
        "region": F.concat_ws("/", "region", "pivot"),
    }
    return (
        distances.withColumn("home", home_pivot)
        .filter("guest OR pivot <= home")
        .withColumns({**region_columns, "guest": F.expr("guest OR pivot != home")})
        .select("parent", "region", *_MEMBER, "pivot", "distance")
    )


def _filter_to_windows(members: DataFrame, max_distance: float) -> DataFrame:
    """Drop guests that are more than ``max_distance`` farther from the pivot than the region's farthest resident."""
    radius = F.max(F.when(~F.col("guest"), F.col("distance")))
    with_radius = with_group_aggregates(members, ["region"], ["doc_id"], radius=radius)
    return with_radius.filter(
        F.col("distance") <= F.col("radius") + max_distance
    ).select("parent", "region", *_MEMBER)


def _comparison_count() -> Column:
    """Estimate a region's join cost in comparisons. Attached pairs are skipped, as their pivot connects them."""
    return F.count_if(~F.col("attached")).cast("double") * (F.count("*") - 1)


def _partition_regions(
    members: DataFrame, max_distance: float, block_size: int, workspace: Workspace
) -> DataFrame:
    """Repeatedly split large regions while doing so at least halves their cost, which it cannot for a dense cluster."""
    leaves = []
    while True:
        with_cost = with_group_aggregates(
            members, ["region"], ["doc_id"], having="cost > 0", cost=_comparison_count()
        )
        current_level = workspace.keep(with_cost)
        is_large = F.col("cost") > (4 * block_size) ** 2
        leaves.append(current_level.filter(~is_large))
        oversized = current_level.filter(is_large)
        if oversized.isEmpty():
            return reduce(
                DataFrame.union, (df.select("region", *_MEMBER) for df in leaves)
            )
        assignments = workspace.keep(
            _assign_home_regions(_compute_next_level_distances(oversized, max_distance))
        )
        children = workspace.keep(_filter_to_windows(assignments, max_distance))
        child_costs = children.groupBy("parent", "region").agg(
            _comparison_count().alias("cost")
        )
        split_costs = child_costs.groupBy(F.col("parent").alias("region")).agg(
            F.sum("cost").alias("divided_cost")
        )
        cost_comparison = (
            oversized.select("region", "cost").distinct().join(split_costs, "region")
        )
        split_flags = workspace.keep(
            cost_comparison.selectExpr("region", "divided_cost <= cost / 2 AS pays")
        )
        leaves.append(
            workspace.keep(
                salted_lookup_join(
                    oversized, split_flags.filter("NOT pays"), ["region"], ["doc_id"]
                )
            )
        )
        members = salted_lookup_join(
            children,
            split_flags.filter("pays").selectExpr("region AS parent"),
            ["parent"],
            ["doc_id"],
        )


def _tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Hash each region into blocks, unattached first, and pair each unattached block with itself and all later ones."""
    weight = (1 + F.size("delta") / SHINGLES_PER_MEMBER) / block_size
    unattached, attached = (
        F.ceil(F.sum(weight * (F.col("attached") == flag).cast("int")))
        for flag in (False, True)
    )
    with_counts = with_group_aggregates(
        members,
        ["region"],
        ["doc_id"],
        loose_blocks=unattached,
        blocks=unattached + attached,
    )
    id_hash = "xxhash64(doc_id)"
    block = F.expr(
        f"if(attached, loose_blocks + pmod({id_hash}, blocks - loose_blocks), pmod({id_hash}, loose_blocks))"
    )
    paired_blocks = F.expr(
        "sequence(0, if(block < loose_blocks, blocks, loose_blocks) - 1)"
    )
    return (
        with_counts.groupBy("region", "loose_blocks", "blocks", block.alias("block"))
        .agg(F.collect_list(F.struct(*_MEMBER)).alias("members"))
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("tile", F.sort_array(F.array("block", "partner")))
        .repartition(get_shuffle_partitions(members), "region", "tile")
        .groupBy("region", "tile")
        .agg(F.collect_list("members").alias("sides"))
        .filter("size(sides) = size(array_distinct(tile))")
        .select("sides")
    )


def _symmetric_difference_sizes(deltas: pa.Array) -> np.ndarray:
    """Return the matrix of symmetric difference sizes for all pairs of deltas."""
    lengths = pc.list_value_length(deltas).to_numpy().astype(np.int64)
    _, columns, doc_counts = np.unique(
        deltas.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    is_shared = doc_counts[columns] > 1
    rows = np.repeat(np.arange(len(deltas)), lengths)[is_shared]
    chunks, columns = np.divmod(
        np.cumsum(doc_counts > 1)[columns[is_shared]] - 1, _MATRIX_COLUMNS
    )
    diff_sizes = np.add.outer(lengths, lengths)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        incidence = np.zeros((len(deltas), columns[in_chunk].max() + 1), np.float32)
        incidence[rows[in_chunk], columns[in_chunk]] = 1
        diff_sizes -= 2 * (incidence @ incidence.T).astype(np.int64)
    return diff_sizes


def _local_component_ids(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Label each member with the smallest id in its connected component within the tile."""
    order = np.argsort(ids)
    labels = np.argsort(order)
    while True:
        new_labels = np.minimum(labels, np.where(linked, labels, len(ids)).min(axis=1))
        if (new_labels == labels).all():
            return ids[order[labels]]
        labels = new_labels[order[new_labels]]


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Join each tile exactly, emitting one row per matched member with its tile-local ``root`` and ``links`` count."""
    for blocks in (tile.values for batch in batches for tile in batch["sides"]):
        *scalar_columns, deltas = blocks.flatten().flatten()
        ids, sizes, copies, is_guest, _ = (
            column.to_numpy(zero_copy_only=False) for column in scalar_columns
        )
        join_side = (
            np.arange(len(ids))
            if len(blocks) == 1
            else np.arange(len(ids)) < len(blocks[0])
        )
        diff_sizes = _symmetric_difference_sizes(deltas)
        size_sums = np.add.outer(sizes, sizes)
        linked = 100 * (size_sums - diff_sizes) >= percent * (size_sums + diff_sizes)
        linked &= np.not_equal.outer(join_side, join_side) & ~np.logical_and.outer(
            is_guest, is_guest
        )
        result = pa.record_batch(
            {
                "doc_id": ids,
                "root": _local_component_ids(linked, ids),
                "links": linked @ copies,
            }
        )
        yield result.filter(linked.any(axis=1))


def _deduplicate_shingle_sets(
    texts: DataFrame, similarity: SimilarityConfig, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate documents that have identical shingle sets.

    Return each document with its representative ``node`` (the smallest id) and number of ``copies``, along with the
    shingle sets of the representatives that could still have a match.
    """
    shingle_words = similarity.shingle_words
    percent = similarity.min_percent
    with Workspace(texts.sparkSession) as scratch:
        summaries = scratch.keep(
            shingles.summarise_shingle_sets(texts, shingle_words, percent)
        )
        grouped = with_group_aggregates(
            summaries, ["digest"], ["doc_id"], node=F.min("doc_id"), copies=F.count("*")
        )
        documents = workspace.keep(
            grouped.select("doc_id", "n_shingles", "node", "copies")
        )
        representatives = documents.filter("doc_id = node AND n_shingles > 0")
        with_unshared = representatives.join(
            shingles.count_unshared_witnesses(summaries), "doc_id", "left"
        )
        candidates = scratch.keep(
            with_unshared.filter(
                f"100 * (n_shingles - nvl(unshared, 0)) >= {percent} * n_shingles"
            )
        )
        candidate_texts = texts.join(
            candidates.select("doc_id", "copies").hint("merge"), "doc_id"
        )
        return documents, workspace.keep(
            shingles.build_shingle_sets(candidate_texts, shingle_words)
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    count_links: bool = False,
    block_size: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning ``n_shingles`` and ``component_id`` for each ``doc_id``.

    ``component_id`` is the smallest id in the document's connected component, or its own id if it has no matches.

    ``count_links`` adds ``n_links``, the number of other documents that each one matches. This requires comparing all
    members of a dense cluster, whereas finding components only requires that they match their pivot.

    Only the letters A to Z are lowercased for comparison, and texts are never truncated. A text shorter than a shingle
    counts as one shingle. A null or empty text has no shingles and matches nothing. The threshold is inclusive. Rows
    with a null id are dropped, and rows that share an id are deduplicated, keeping the greatest text. ``block_size``,
    half the number of members in a tile, only affects how the work is distributed.
    """
    percent = similarity.min_percent
    max_distance = similarity.reach
    with Workspace(documents.sparkSession) as workspace:
        result, shingle_sets = _deduplicate_shingle_sets(
            select_texts(documents), similarity, workspace
        )
        candidates = workspace.keep(
            _find_candidate_pivots(shingle_sets, percent, workspace)
        )
        distances = _compute_first_level_distances(shingle_sets, candidates, percent)
        assignments = workspace.keep(
            _assign_home_regions(
                distances.withColumn("attached", F.col("attached") & (not count_links))
            )
        )
        regions = _partition_regions(
            workspace.keep(_filter_to_windows(assignments, max_distance)),
            max_distance,
            block_size,
            workspace,
        )
        join_fn = partial(_join_tiles, percent=percent)
        matches = workspace.keep(
            _tiles(regions, block_size).mapInArrow(
                join_fn, "doc_id LONG, root LONG, links LONG"
            )
        )

        edges = matches.select("doc_id", "root").union(
            assignments.filter("attached").select("doc_id", "pivot")
        )
        result = salted_lookup_join(
            result, connected_components(edges, workspace), ["node"], ["doc_id"], "left"
        )
        columns = [
            "doc_id",
            "n_shingles",
            "if(n_shingles = 0, doc_id, nvl(component_id, node)) AS component_id",
        ]
        if count_links:
            link_counts = matches.groupBy(F.col("doc_id").alias("node")).agg(
                F.sum("links").alias("links")
            )
            result = salted_lookup_join(
                workspace.keep(result), link_counts, ["node"], ["doc_id"], "left"
            )
            columns.append(
                "if(n_shingles = 0, 0, copies - 1 + nvl(links, 0)) AS n_links"
            )
        return materialize(result.selectExpr(*columns))
