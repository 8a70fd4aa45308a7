"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meritgrid.llm.frames import Workspace, with_group_aggregates


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "inline(array((node, other), (other AS node, node AS other)))"
    )
    edges_with_min = with_group_aggregates(
        symmetric_edges, ["node"], ["other"], smallest=F.min("other")
    )
    return edges_with_min.filter("other > node").selectExpr(
        "other AS node", "least(node, smallest) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    edges_with_min = with_group_aggregates(
        edges, ["node"], ["other"], smallest=F.min("other")
    )
    return edges_with_min.selectExpr(
        "if(other = smallest, node, other) AS node", "smallest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has no other neighbour."""
    symmetric_edges = edges.selectExpr(
        "inline(array((node, other), (other AS node, node AS other)))"
    )
    neighbours = symmetric_edges.groupBy("node").agg(
        F.min("other").alias("smallest"), F.max("other").alias("largest")
    )
    return neighbours.filter("smallest < node AND largest > smallest").count() == 0


def connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each ``node`` in an edge list to its component's minimum id (``component_id``). Root nodes are omitted."""
    src_col, dst_col = pairs.columns
    ordered_pairs = pairs.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    edges = workspace.keep(ordered_pairs.filter("node != other").distinct())
    steps = [_large_star, _small_star]
    while not _is_star_forest(edges):
        edges = workspace.keep(steps[0](edges))
        steps.reverse()
    return edges.distinct().withColumnRenamed("other", "component_id")
