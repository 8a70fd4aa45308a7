"""Mix sources to target weights by balanced sampling, using the cube method of Deville and Tillé (2004).

With a sampling rate of 1.3, each document of a source is included once, and a second time with probability 0.3. The
flight phase runs a random walk on these inclusion probabilities, preserving the source's expected word and document
counts, until all but two are 0 or 1. The landing phase rounds the remaining two.

The flight phase first runs on about sqrt(n) hash stripes of the n documents. Each leaves two undecided documents per
source, which are then regrouped by source, so no task holds more than about 2 * sqrt(n) rows regardless of skew.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.llm.frames import (
    Workspace,
    salted_lookup_join,
    deduplicate_by_key,
    materialize,
)
from meritgrid.llm.words import is_run_start, word_count

Weights = Mapping[str | None, float] | Sequence[float]

# A source's last undecided documents are resolved largest first, so the two left for final rounding are small.
MAX_LANDING_DOCUMENTS = 256
_TOLERANCE = 1e-9


def _with_source_index(sources_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add a zero-based source index in code-point order, nulls last, using range partitioning to distribute the work."""
    sort_order = F.asc_nulls_last("source")
    partitioned_df = workspace.keep(
        sources_df.repartitionByRange(sort_order).withColumn(
            "part", F.spark_partition_id()
        )
    )
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("part").count().select("part", offset.alias("offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("part").orderBy(sort_order))
    return partitioned_df.join(offsets_df, "part").withColumn(
        "place", F.col("offset") + row_number - 1
    )


def _with_weights(
    sources_df: DataFrame, weights: Weights, workspace: Workspace
) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("A mix needs finite weights, and none may be negative")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(F.col("source").eqNullSafe(name), weight)
            for name, weight in zip(weights, values)
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    return _with_source_index(sources_df, workspace).withColumn(
        "weight", F.get(F.lit(values), F.col("place") % len(values))
    )


def _words_per_weight(sources_df: DataFrame, total_share: float) -> float:
    """Return the words per unit of weight after redistributing each source's excess over its cap (``stop``).

    Each iteration collects at most two rows of integer totals per distinct weight, so the result is deterministic.
    """
    agg_exprs = (
        F.count("*").alias("sources"),
        F.sum("stop").alias("stop"),
        F.sum("source_size").alias("size"),
    )
    words_per_unit = 0.0
    while True:
        is_capped = F.col("stop") <= F.col("weight") * words_per_unit
        groups = sorted(
            sources_df.groupBy("weight", is_capped.alias("is_full"))
            .agg(*agg_exprs)
            .collect()
        )
        capped_words = sum(group.stop for group in groups if group.is_full)
        remaining_words = (
            total_share * sum(group.size for group in groups) - capped_words
        )
        uncapped_weight = sum(
            group.weight * group.sources for group in groups if not group.is_full
        )
        if not (uncapped_weight and remaining_words / uncapped_weight > words_per_unit):
            return words_per_unit
        words_per_unit = remaining_words / uncapped_weight


def compute_source_targets(
    sizes_df: DataFrame,
    weights: Weights,
    total_share: float,
    max_repeats: int,
    workspace: Workspace,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target``, its weighted share of ``total_share`` * total size.

    Targets are capped at ``max_repeats`` times the source's size, and the excess is redistributed by weight. Sources
    are never gathered into a single task, so this scales to high-cardinality sources such as web domains.
    """
    weighted_df = _with_weights(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        workspace,
    )
    sources_df = workspace.keep(
        weighted_df.withColumn("stop", F.col("source_size") * max_repeats)
    )
    target = F.least(
        "stop", F.col("weight") * _words_per_weight(sources_df, total_share)
    )
    return sources_df.select("source", "source_size", target.alias("target"))


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _random_walk_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Randomly move each row along or against its direction until a probability is 0 or 1, preserving expectations."""
    is_increasing = directions > 0
    magnitudes = np.abs(directions)
    with np.errstate(divide="ignore"):
        forward = (np.where(is_increasing, 1 - probs, probs) / magnitudes).min(
            axis=1, keepdims=True
        )
        backward = (np.where(is_increasing, probs, 1 - probs) / magnitudes).min(
            axis=1, keepdims=True
        )
    updated = probs + directions * np.where(
        rng.random(forward.shape) * (forward + backward) < backward, forward, -backward
    )
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )


def run_flight_phase(
    probs: np.ndarray,
    sizes: np.ndarray,
    sources: np.ndarray,
    rng: np.random.Generator,
    max_undecided: int = 0,
) -> None:
    """Resolve probabilities in place until at most two per source, or ``max_undecided`` in total, remain fractional.

    Rows must be grouped by source. For any three documents, moving along the cross product of their sizes with
    (1, 1, 1) preserves both totals, so all triples are updated at once and each pass resolves a third of the remainder.
    """
    while len(undecided := np.flatnonzero(_is_fractional(probs))) > max(
        max_undecided, 2
    ):
        source_ids = sources[undecided]
        positions = np.arange(len(undecided))
        rank_in_source = positions - np.maximum.accumulate(
            positions * is_run_start(source_ids)
        )
        triple_starts = np.flatnonzero(
            (rank_in_source[:-2] % 3 == 0) & (source_ids[:-2] == source_ids[2:])
        )
        if not len(triple_starts):
            return
        triples = undecided[triple_starts[:, None] + np.arange(3)]
        directions = np.cross(sizes[triples], np.ones(3))
        directions[~directions.any(axis=1)] = (1, -1, 0)
        probs[triples] = _random_walk_step(probs[triples], directions, rng)


def _round_with_constraints(
    probs: np.ndarray,
    sizes: np.ndarray,
    constraints: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resolve the largest documents first, balancing on ``constraints``, then round the rest to minimize word error."""
    probs = probs.copy()
    while (
        len(undecided := np.flatnonzero(_is_fractional(probs))) > constraints.shape[1]
    ):
        basis, _ = np.linalg.qr(constraints[undecided])
        is_movable = (basis**2).sum(axis=1) < 1 - _TOLERANCE
        largest = np.where(is_movable, sizes[undecided], -1).argmax()
        direction = -basis @ basis[largest]
        direction[largest] += 1
        probs[undecided] = _random_walk_step(
            probs[None, undecided], direction[None], rng
        )[0]
    roundings = np.array(list(product((0, 1), repeat=len(undecided))))
    errors = roundings - probs[undecided]
    probs[undecided] = roundings[
        np.lexsort([np.abs(errors).sum(axis=1), np.abs(errors @ sizes[undecided])])[0]
    ]
    return probs


def run_landing_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> None:
    """Resolve all inclusion probabilities of one source to 0 or 1 in place.

    An oversized document can make it impossible to meet both totals. Word count then takes priority over document count.
    """
    run_flight_phase(probs, sizes, np.zeros(len(sizes)), rng, MAX_LANDING_DOCUMENTS)
    rounded = _round_with_constraints(
        probs, sizes, np.column_stack([sizes, np.ones(len(sizes))]), rng
    )
    if abs((rounded - probs) @ sizes) > np.median(sizes) / 2:
        rounded = _round_with_constraints(probs, sizes, sizes[:, None], rng)
    probs[:] = rounded


def _sample_balanced(documents: pa.Table, seed: int, landing: bool) -> pa.Table:
    sorted_docs = documents.sort_by(
        [("source", "ascending"), ("draw", "ascending"), ("doc_id", "ascending")]
    )
    probs = sorted_docs["chance"].to_numpy().copy()
    sizes = sorted_docs["size"].to_numpy().astype(float)
    rng = np.random.default_rng(
        [abs(seed), abs(sorted_docs["draw"][0].as_py()), landing]
    )
    if landing:
        run_landing_phase(probs, sizes, rng)
    else:
        run_flight_phase(
            probs, sizes, np.cumsum(is_run_start(sorted_docs["source"].to_numpy())), rng
        )
    return sorted_docs.set_column(
        sorted_docs.schema.get_field_index("chance"), "chance", pa.array(probs)
    )


def mix_sources(
    documents_df: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Sample documents so that each source's share of words matches its weight.

    Returns each ``doc_id`` with ``size`` in words, ``source_size``, ``target``, words ``taken``, ``copies`` and ``source``.

    ``weights`` is a mapping by source name (unlisted sources get 0) or a sequence cycled over the sources in code-point
    order. Null is a separate source that sorts last. Null or empty text has size 0, and a source with no words
    contributes nothing. Each source's word count is within half a document of its target. Its document count differs
    from the expected count by less than two, unless an oversized document prevents it. The result depends only on the
    rows and ``seed``. Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest text
    and then source.
    """
    deduped_df = deduplicate_by_key(
        documents_df.select("doc_id", "text", "source"), "doc_id", "text", "source"
    )
    with Workspace(documents_df.sparkSession) as workspace:
        size = word_count(F.col("text")).alias("size")
        sizes_df = workspace.keep(
            deduped_df.select("doc_id", F.col("source").cast("string"), size)
        )
        # Wrap the source in a struct to make the join null-safe.
        join_key = F.struct("source").alias("key")
        sources_df = compute_source_targets(
            sizes_df, weights, total_share, max_repeats, workspace
        )
        targets_df = sources_df.select(join_key, "source_size", "target")
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        probs_df = (
            salted_lookup_join(
                sizes_df.select("*", join_key), targets_df, ["key"], ["doc_id"]
            )
            .drop("key")
            .withColumns(
                {
                    "certain": F.floor(rate),
                    "chance": rate - F.floor(rate),
                    "draw": F.xxhash64("doc_id", F.lit(seed)),
                }
            )
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in probs_df.dtypes)
        stripes = probs_df.groupBy(
            F.pmod("draw", F.lit(math.isqrt(sizes_df.count()) + 1))
        )
        flight_df = materialize(
            stripes.applyInArrow(
                lambda rows: _sample_balanced(rows, seed, landing=False), schema
            )
        )
    is_undecided = F.expr("chance > 0 AND chance < 1")
    landing_df = (
        flight_df.filter(is_undecided)
        .groupBy("source")
        .applyInArrow(lambda rows: _sample_balanced(rows, seed, True), schema)
    )
    return (
        flight_df.filter(~is_undecided)
        .union(landing_df)
        .withColumn("copies", (F.col("certain") + F.col("chance")).cast("int"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
            "source",
        )
    )
