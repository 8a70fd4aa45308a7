"""Merit-order dispatch: lost nuclear output is replaced by spare hydro first, then by spare gas, then by imports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import at_least_zero, integer_divide
from meritgrid.functions.timestamps import month_of
from meritgrid.schemas import HOUR_KEY

FILL_COLUMNS = (
    "nuclear_gap_mw",
    "hydro_headroom_mw",
    "hydro_fill_mw",
    "gas_fill_mw",
    "import_fill_mw",
)


class Fill(NamedTuple):
    """Replacement MW supplied by each source. The three values always sum to the supply gap."""

    hydro: Column
    gas: Column
    imports: Column


def dispatch(gap: Column, spare_hydro: Column, spare_gas: Column) -> Fill:
    """Allocate a supply gap to sources, cheapest first. Imports are uncapped, and a negative gap reduces hydro."""
    hydro_fill = F.least(gap, spare_hydro)
    domestic_fill = F.least(gap, spare_hydro + spare_gas)
    return Fill(hydro_fill, domestic_fill - hydro_fill, gap - domestic_fill)


def gas_headroom(assumptions: Assumptions = DEFAULTS) -> Column:
    """Return the spare gas capacity in MW above the hour's ``gas_mw``."""
    return at_least_zero(assumptions.gas_ceiling_mw - F.col("gas_mw").cast("long"))


def deduplicate_monthly_ceilings(ceilings_df: DataFrame) -> DataFrame:
    """Deduplicate the lookup to one ``hydro_ceiling_mw`` per grid and month, keeping the maximum."""
    return ceilings_df.groupBy("grid_id", "month_no").agg(
        F.max("hydro_seasonal_max_mw").alias("hydro_ceiling_mw")
    )


def join_by_month(hourly_df: DataFrame, monthly_df: DataFrame) -> DataFrame:
    """Left-join hourly rows to a table keyed by ``grid_id`` and ``month_no``.

    The monthly table grows with the number of grids, so Spark decides whether to broadcast it based on its size.
    """
    join_condition = [
        F.col("grid_id") == F.col("month_grid"),
        month_of("datetime") == F.col("month_no"),
    ]
    joined_df = hourly_df.join(
        monthly_df.withColumnRenamed("grid_id", "month_grid"), join_condition, "left"
    )
    return joined_df.drop("month_grid", "month_no")


def with_hydro_ceiling(hourly_df: DataFrame, ceilings_df: DataFrame) -> DataFrame:
    """Add ``hydro_ceiling_mw`` for each row's grid and calendar month."""
    return join_by_month(hourly_df, deduplicate_monthly_ceilings(ceilings_df))


def with_fills(hourly_df: DataFrame, assumptions: Assumptions = DEFAULTS) -> DataFrame:
    """Add ``FILL_COLUMNS`` for the loss of all nuclear output. Hydro headroom is zero when the ceiling is null."""
    gap = F.col("nuclear_mw").cast("long")
    hydro_headroom = at_least_zero(
        F.col("hydro_ceiling_mw").cast("long") - F.col("hydro_mw")
    )
    fill = dispatch(gap, hydro_headroom, gas_headroom(assumptions))
    return hourly_df.withColumns(
        dict(zip(FILL_COLUMNS, (gap, hydro_headroom, *fill), strict=True))
    )


def compute_merit_order_fill(
    generation_df: DataFrame,
    ceilings_df: DataFrame,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compute the hydro, gas and imports needed to replace all nuclear output in each hour."""
    fills_df = with_fills(with_hydro_ceiling(generation_df, ceilings_df), assumptions)
    return fills_df.select(*HOUR_KEY, "hydro_ceiling_mw", *FILL_COLUMNS)


def tolerable_nuclear_loss(
    fills_df: DataFrame, budget_per_mille: int = 1, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Compute the largest nuclear loss, in whole MW, that keeps imports within a given share of each grid's generation.

    Total imports are piecewise linear in the loss: an hour's imports start once the loss exceeds its hydro and gas
    headroom, and plateau once the loss reaches its nuclear output. A cumulative sum of these slope changes gives the
    exact result in one pass, whereas an iterative search would need many scans. ``fills_df`` is staged generation
    with ``with_fills`` applied.
    """
    nuclear = F.col("nuclear_gap_mw")
    headroom = F.col("hydro_headroom_mw") + gas_headroom(assumptions)
    needs_imports = (nuclear > headroom).cast("int")
    ramp_start = F.struct(
        headroom.alias("loss"), needs_imports.alias("bend"), F.lit(None).alias("mwh")
    )
    ramp_end = F.struct(
        at_least_zero(nuclear).alias("loss"),
        (-needs_imports).alias("bend"),
        F.col("total_mw").alias("mwh"),
    )
    breakpoints_df = (
        fills_df.select(
            "grid_id",
            F.inline(
                F.when(nuclear > headroom, F.array(ramp_start, ramp_end)).otherwise(
                    F.array(ramp_end)
                )
            ),
        )
        .groupBy("grid_id", "loss")
        .agg(F.sum("bend").alias("bend"), F.sum("mwh").alias("mwh"))
    )

    loss_window = Window.partitionBy("grid_id").orderBy("loss")
    grid_window = loss_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    loss = F.col("loss")
    slope = F.col("slope")
    imports = F.col("imports")
    segments_df = breakpoints_df.select(
        "grid_id",
        "loss",
        (F.coalesce(F.lead("loss").over(loss_window), loss) - loss).alias("width"),
        F.sum("bend").over(loss_window).alias("slope"),
        (
            loss * F.sum("bend").over(loss_window)
            - F.sum(F.col("bend") * loss).over(loss_window)
        ).alias("imports"),
        F.sum("mwh").over(grid_window).alias("generation_mwh"),
    )

    import_budget = integer_divide(
        at_least_zero(F.col("generation_mwh")) * budget_per_mille, F.lit(1000)
    )
    additional_loss = F.least(
        F.col("width"),
        F.when(slope > 0, integer_divide(import_budget - imports, slope)),
    )
    return (
        segments_df.filter(imports <= import_budget)
        .groupBy("grid_id", "generation_mwh")
        .agg(
            F.max(loss + additional_loss).cast("int").alias("max_loss_mw"),
            F.max(imports + additional_loss * slope).alias("import_mwh"),
        )
    )
