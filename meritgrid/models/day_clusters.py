"""Identify typical days by k-means clustering of the daily fuel mixes of all grids."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.timestamps import day_of
from meritgrid.schemas import FUELS
from meritgrid.sources.scratch import materialize

HOURS_PER_DAY = 24
# Mixes within this squared distance are treated as identical, to allow for floating-point error.
SAME_MIX_TOLERANCE = 1e-24

Centres = Sequence[Sequence[float]]


def daily_mixes(generation: DataFrame) -> DataFrame:
    """Compute each fuel's share of daily generation, for complete days with a positive total."""
    total = F.sum("total_mw")
    return (
        generation.groupBy("grid_id", day_of("datetime").alias("mix_date"))
        .agg(
            ((F.count("*") == HOURS_PER_DAY) & (total > 0)).alias("usable"),
            *[F.try_divide(F.sum(f"{fuel}_mw"), total).alias(fuel) for fuel in FUELS],
        )
        .filter("usable")
        .drop("usable")
    )


def _squared_distances(centres: Centres) -> Column:
    """Return an array of squared distances from a day's mix to each cluster centre."""

    def distance_sql(centre: Sequence[float]) -> str:
        return " + ".join(
            f"pow({fuel} - {fraction!r}D, 2)"
            for fuel, fraction in zip(FUELS, centre, strict=True)
        )

    return F.expr(
        f"CAST(array({', '.join(map(distance_sql, centres))}) AS ARRAY<DOUBLE>)"
    )


def _assign_clusters(days: DataFrame, centres: Centres) -> DataFrame:
    min_distance = F.array_min("distances")
    cluster_id = (F.array_position("distances", min_distance) - 1).cast("int")
    return days.withColumn("distances", _squared_distances(centres)).withColumns(
        {"cluster_id": cluster_id, "distance": min_distance}
    )


def reseed_empty_clusters(
    days: DataFrame, centres: Centres, clusters: int
) -> tuple[Centres, Centres]:
    """Reseed empty or missing clusters with the days farthest from their nearest centre.

    Returns the final centres and the mean mix of each cluster.
    """
    while True:
        cluster_stats = (
            _assign_clusters(days, centres)
            .groupBy("cluster_id")
            .agg(
                F.array(*map(F.avg, FUELS)).alias("mean"),
                F.max("distance").alias("radius"),
            )
            .collect()
        )
        cluster_stats.sort(key=lambda cluster: cluster.cluster_id)
        centres = [centres[cluster.cluster_id] for cluster in cluster_stats]
        if (
            len(centres) == clusters
            or max(cluster.radius for cluster in cluster_stats) <= SAME_MIX_TOLERANCE
        ):
            return centres, [cluster.mean for cluster in cluster_stats]
        centres.append(
            _assign_clusters(days, centres)
            .orderBy(F.desc("distance"), *FUELS)
            .select(*FUELS)
            .first()
        )


def cluster_days_by_fuel_mix(
    generation: DataFrame, clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Return each complete day's ``cluster_id`` and squared distance to the mean mix of its cluster.

    Clusters are never empty. Fewer clusters than requested are returned only if there are too few distinct mixes.
    """
    days = materialize(daily_mixes(generation))
    centres = means = []
    if not days.isEmpty():
        features = days.select(array_to_vector(F.array(*FUELS)).alias("features"))
        model = KMeans(k=clusters, seed=seed).fit(features)
        centres, means = reseed_empty_clusters(
            days, [centre.tolist() for centre in model.clusterCenters()], clusters
        )
    squared_distance = F.get(_squared_distances(means), "cluster_id").alias(
        "squared_distance"
    )
    return _assign_clusters(days, centres).select(
        "grid_id", "mix_date", "cluster_id", squared_distance
    )
