"""DataFrame helpers shared by the corpus operators: materialized intermediate tables and salted joins for hot keys."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.sources.scratch import ScratchFolder

# Salts are hash-partitioned, so several are needed per partition to balance the load.
SALTS_PER_PARTITION = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace(ScratchFolder):
    """Scratch space that cleans up shuffle files, so a multi-step job only needs enough disk for its largest step."""

    @contextmanager
    def releasing_shuffles(self) -> Iterator[None]:
        """Temporarily configure Spark to delete each write's shuffle files as soon as the write finishes."""
        previous_value = self.spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield
        finally:
            self.spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Write a DataFrame to scratch storage and read it back, deleting its upstream shuffle files."""
        with self.releasing_shuffles():
            return super().keep(rows)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and store it in the shared folder until the application ends."""
    return Workspace(rows.sparkSession).keep(rows)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, which is configured to match the cluster size."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_key(rows: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return one row per non-null ``key``, keeping the greatest by ``order_by``. Nulls rank lowest.

    Keys are counted first, so only the key column is shuffled when there are no duplicates.
    """
    keyed_df = rows.filter(F.col(key).isNotNull())
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(F.struct("*"), F.struct(*order_by)).alias("row"))
        .select("row.*")
    )


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicating by id and replacing null text with an empty string."""
    deduplicated_df = deduplicate_by_key(
        documents.select("doc_id", "text"), "doc_id", "text"
    )
    return deduplicated_df.select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )


def _add_salt(rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
    num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows)
    return rows.withColumn(
        "salt", F.pmod(F.hash(F.xxhash64(*spread_by)), F.lit(num_salts))
    )


def _join_salted(
    salted_df: DataFrame,
    replicated_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    # Some session settings let a join reuse an existing partitioning on the keys alone, which would defeat the salting.
    # Recomputing the keys with a no-op expression makes Spark discard that partitioning.
    rekeyed_df = replicated_df.withColumns(
        {key: F.when(F.col("salt") >= 0, F.col(key)) for key in keys}
    )
    return salted_df.join(rekeyed_df.hint("merge"), [*keys, "salt"], how).drop("salt")


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    having: str = "true",
    **aggregates: Column
) -> DataFrame:
    """Add group aggregates to each row, like a window over ``keys``, and keep the groups that satisfy ``having``.

    Unlike a window, this never shuffles a whole group to one task. Rows are salted by ``spread_by``, and aggregates
    are combined map-side, then replicated only to the salts present in the group. Keys must not be null.
    """
    salted_df = _add_salt(rows, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = (
        salted_df.groupBy(*keys)
        .agg(F.collect_set("salt").alias("salt"), *agg_exprs)
        .filter(having)
    )
    return _join_salted(
        salted_df, aggregated_df.withColumn("salt", F.explode("salt")), keys
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, salting by ``spread_by`` to distribute hot keys."""
    salted_df = _add_salt(rows, spread_by)
    replicated_df = (
        salted_df.select(*keys, "salt")
        .distinct()
        .join(lookup.hint("merge"), list(keys))
    )
    return _join_salted(salted_df, replicated_df, keys, how)
