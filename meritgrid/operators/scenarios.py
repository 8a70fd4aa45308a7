"""What-if scenarios: reduce nuclear output by ``reduction_pct`` with gas priced at ``gas_cost``, over a range of years.

A parameter sweep never joins hourly rows to scenarios. The rows are pre-aggregated to a few sums per grid and year,
from which any scenario can be computed exactly, so hundreds of scenarios cost about the same as one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.functions.arithmetic import (
    BILLION,
    KG_PER_TONNE,
    UNITS_PER_DOLLAR,
    mean_price,
    price_units,
    safe_divide,
    sum_or_zero,
    integer_divide,
)
from meritgrid.functions.layers import stacked_layers
from meritgrid.functions.timestamps import years_between
from meritgrid.operators.counterfactual import can_reprice, net_co2_kg, price_delta
from meritgrid.operators.joins import join_by_year
from meritgrid.operators.merit_order import gas_headroom
from meritgrid.schemas import HOUR_KEY

SOURCES = ("hydro", "gas", "import")
KG_PER_MEGATONNE = 1e9


def _build_adjusted_columns(
    reduction_pct: float, gas_cost: float, assumptions: Assumptions
) -> dict[str, Column]:
    loss_fraction = reduction_pct / 100
    gap = F.col("nuclear_gap_mw") * loss_fraction
    gas_fill = F.col("gas_fill_mw") * loss_fraction
    price_change = price_delta(gas_fill, gas_cost)
    return {
        "adj_nuclear_gap": gap,
        **{
            f"adj_{source}_fill": F.col(f"{source}_fill_mw") * loss_fraction
            for source in SOURCES
        },
        "adj_price_delta": price_change,
        "adj_cf_price": F.col("actual_price") + price_change,
        "adj_cost_delta": price_change * F.col("demand_mw"),
        "adj_co2_mt": net_co2_kg(
            gas_fill, gap, assumptions.gas_co2, assumptions.nuclear_co2
        )
        / KG_PER_MEGATONNE,
    }


def apply_hourly_scenario(
    hourly_df: DataFrame,
    reduction_pct: float,
    gas_cost: float,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Reprice every hour for one scenario by scaling the full-outage fills. Results are not rounded."""
    adjusted_cols = _build_adjusted_columns(reduction_pct, gas_cost, assumptions)
    return hourly_df.withColumns(adjusted_cols).select(*HOUR_KEY, *adjusted_cols)


def what_if(
    hourly_df: DataFrame, reduction_pct: float, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Summarize one ``apply_hourly_scenario`` outage per grid and year: mean prices and fills, total cost and CO2."""
    return (
        hourly_df.withColumns(
            _build_adjusted_columns(reduction_pct, assumptions.gas_cost, assumptions)
        )
        .groupBy("grid_id", "year")
        .agg(
            F.count("*").alias("hours"),
            mean_price(F.col("actual_price")).alias("actual_price"),
            F.avg("adj_cf_price").alias("cf_price"),
            *[
                F.avg(f"adj_{source}_fill").alias(f"{source}_fill")
                for source in SOURCES
            ],
            sum_or_zero("adj_cost_delta").alias("cost_delta"),
            F.sum("adj_co2_mt").alias("co2_mt"),
        )
    )


def _fill_sum_aggs() -> list[Column]:
    return [
        F.count("*").alias("hours"),
        *[F.sum(f"{source}_fill_mw").alias(f"{source}_mwh") for source in SOURCES],
    ]


def aggregate_scenario_basis(hourly_df: DataFrame) -> DataFrame:
    """Pre-aggregate the sums per grid and year used by ``scenario_kpis`` and ``scenario_annual``.

    The scaled hourly price is ``price + loss_fraction * share * (gas_cost - price)``, where ``share`` is the
    full-outage gas fill divided by demand. This is linear in ``share`` and ``share * price``, so their sums can replace
    the hourly rows.
    """
    price = price_units(F.col("actual_price"))
    gas_fill = F.when(can_reprice(), F.col("gas_fill_mw").cast("double"))
    share = F.try_divide(gas_fill, F.col("demand_mw"))
    return hourly_df.groupBy("grid_id", "year").agg(
        *_fill_sum_aggs(),
        F.sum("nuclear_gap_mw").alias("nuclear_mwh"),
        F.count(price).alias("priced_hours"),
        F.sum(price).alias("price_units"),
        F.count(gas_fill).alias("repriced_hours"),
        F.sum(F.when(can_reprice(), price)).alias("repriced_price_units"),
        F.sum(share).alias("share"),
        (F.sum(share * price) / UNITS_PER_DOLLAR).alias("share_by_price"),
        F.sum(gas_fill).alias("billed_mwh"),
        (F.sum(gas_fill * price) / UNITS_PER_DOLLAR).alias("billed_mwh_by_price"),
    )


def _join_scenario_settings(
    annual_df: DataFrame, scenarios_df: DataFrame, years: range
) -> DataFrame:
    """Join annual rows to the scenarios covering their year. Year ranges are exploded to allow an equi-join."""
    scenario_years = years_between(F.col("first_year"), F.col("last_year"), years)
    return join_by_year(
        annual_df, scenarios_df.withColumn("year", F.explode(scenario_years))
    )


def _loss_fraction() -> Column:
    return F.col("reduction_pct") / 100


def _price_rise_sum(gas_cost: Column | int) -> Column:
    return _loss_fraction() * (F.col("share") * gas_cost - F.col("share_by_price"))


def _mean_fill(source: str) -> Column:
    return _loss_fraction() * F.col(f"{source}_mwh") / F.col("hours")


def scenario_kpis(
    basis_df: DataFrame,
    scenarios_df: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compute mean prices, mean gas fill, and additional cost and CO2 per year of data, for each scenario and grid.

    ``price_difference`` is a difference of two means that ignore nulls independently, not a mean of differences.
    """
    cf_price_sum = F.sum("repriced_price_units") / UNITS_PER_DOLLAR + F.sum(
        _price_rise_sum(F.col("gas_cost"))
    )
    avg_cf_price = safe_divide(cf_price_sum, F.sum("repriced_hours"))
    avg_actual_price = safe_divide(
        F.sum("price_units") / UNITS_PER_DOLLAR, F.sum("priced_hours")
    )
    cost_delta = _loss_fraction() * (
        F.col("billed_mwh") * F.col("gas_cost") - F.col("billed_mwh_by_price")
    )
    co2_kg = _loss_fraction() * net_co2_kg(
        F.col("gas_mwh"),
        F.col("nuclear_mwh"),
        assumptions.gas_co2,
        assumptions.nuclear_co2,
    )
    year_count = F.count("*")
    # Repartition by grid before the scenario join so that the fanned-out rows are not shuffled.
    return (
        _join_scenario_settings(basis_df.repartition("grid_id"), scenarios_df, years)
        .groupBy("scenario_id", "grid_id")
        .agg(
            year_count.cast("int").alias("years"),
            avg_cf_price.alias("avg_cf_price"),
            avg_actual_price.alias("avg_actual_price"),
            (avg_cf_price - avg_actual_price).alias("price_difference"),
            (sum_or_zero(cost_delta) / year_count / BILLION).alias("cost_per_year_bn"),
            (F.sum(co2_kg) / year_count / KG_PER_MEGATONNE).alias("co2_per_year_mt"),
            (F.sum(_loss_fraction() * F.col("gas_mwh")) / F.sum("hours")).alias(
                "avg_gas_fill_mw"
            ),
        )
    )


def scenario_annual(
    basis_df: DataFrame,
    scenarios_df: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Compute mean prices and fills per scenario, grid and year. Price bounds always use the low and high gas cost."""

    def mean_cf_price(gas_cost: Column | int) -> Column:
        price_sum = F.col("repriced_price_units") / UNITS_PER_DOLLAR + _price_rise_sum(
            gas_cost
        )
        return safe_divide(price_sum, F.col("repriced_hours"))

    return _join_scenario_settings(basis_df, scenarios_df, years).select(
        "scenario_id",
        "grid_id",
        "year",
        safe_divide(
            F.col("price_units") / UNITS_PER_DOLLAR, F.col("priced_hours")
        ).alias("actual_price"),
        mean_cf_price(F.col("gas_cost")).alias("cf_price"),
        mean_cf_price(assumptions.gas_cost_low).alias("cf_price_low"),
        mean_cf_price(assumptions.gas_cost_high).alias("cf_price_high"),
        *[_mean_fill(source).alias(f"{source}_fill") for source in SOURCES],
    )


def scenario_fill_layers(
    fills_df: DataFrame, scenarios_df: DataFrame, years: range = ANALYSIS_YEARS
) -> DataFrame:
    """Build stacked chart layers of mean fills per scenario, grid and year. Does not require demand or price."""
    layers = stacked_layers(
        {f"{source.capitalize()} fill": _mean_fill(source) for source in SOURCES},
        "fill_label",
    )
    annual_df = fills_df.groupBy("grid_id", "year").agg(*_fill_sum_aggs())
    return _join_scenario_settings(annual_df, scenarios_df, years).select(
        "scenario_id", "grid_id", "year", F.inline(layers)
    )


def aggregate_by_overflow_threshold(
    hourly_df: DataFrame, max_pct: int, assumptions: Assumptions = DEFAULTS
) -> DataFrame:
    """Aggregate hours per grid and year, bucketed by the integer percentage above which the gap exceeds a supply limit.

    Each hour is counted twice: against hydro headroom, and against combined hydro and gas headroom (``with_gas``).
    Above ``covered_pct``, overflow is linear in the reduction percentage, so it can be computed exactly from the sums.
    Hours that cover at least ``max_pct`` behave identically for reductions up to that size and share a bucket. Each
    grid and year therefore has at most ``max_pct + 1`` buckets per limit and direction, even with very small reactors.
    """
    headroom = F.col("hydro_headroom_mw")
    gap = F.col("nuclear_gap_mw")
    limit = F.col("limit")
    supply_limits = F.array(headroom, headroom + gas_headroom(assumptions))
    limits_df = hourly_df.select(
        "*", F.posexplode(supply_limits).alias("position", "limit")
    )
    weights = {
        "all": F.lit(1),
        "billed": F.when(can_reprice(), 1),
        "by_price": F.when(
            can_reprice(), price_units(F.col("actual_price")).cast("double")
        ),
    }
    covered_pct = F.least(integer_divide(limit * 100, F.abs(gap)), F.lit(max_pct))
    return limits_df.groupBy(
        "grid_id",
        "year",
        (F.col("position") == 1).alias("with_gas"),
        F.signum(gap).cast("int").alias("direction"),
        F.when(gap != 0, covered_pct).alias("covered_pct"),
    ).agg(
        F.count("*").alias("hours"),
        F.sum("gas_fill_mw").alias("gas_mwh"),
        *[
            F.sum(gap * weight).alias(f"nuclear_{name}")
            for name, weight in weights.items()
        ],
        *[
            F.sum(limit * weight).alias(f"limit_{name}")
            for name, weight in weights.items()
        ],
    )


def scenario_redispatch(
    hourly_df: DataFrame,
    scenarios_df: DataFrame,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Redispatch each partial outage in merit order, exhausting hydro headroom before using gas.

    ``scaled_gas_fill`` is the gas fill from linearly scaling the full outage, included for comparison.
    """
    pct = F.col("reduction_pct")
    with_gas = F.col("with_gas")
    exceeds_limit = pct * F.col("direction") > F.col("covered_pct")

    def sum_overflow(limit_filter: Column, weight_name: str) -> Column:
        overflow = pct * F.col(f"nuclear_{weight_name}") - 100 * F.col(
            f"limit_{weight_name}"
        )
        return sum_or_zero(F.when(limit_filter & exceeds_limit, overflow))

    def sum_gas_fill(weight_name: str) -> Column:
        return (
            sum_overflow(~with_gas, weight_name) - sum_overflow(with_gas, weight_name)
        ) / 100

    def sum_deduplicated(column: str) -> Column:
        return F.sum(F.when(with_gas, F.col(column)))

    outage_key = ["reduction_pct", "first_year", "last_year"]
    max_pct = scenarios_df.agg(F.max(F.abs(pct))).first()[0] or 0
    buckets_df = aggregate_by_overflow_threshold(
        hourly_df, max_pct, assumptions
    ).repartition("grid_id")
    totals_df = (
        _join_scenario_settings(
            buckets_df, scenarios_df.select(outage_key).distinct(), years
        )
        .groupBy("grid_id", *outage_key)
        .agg(
            sum_deduplicated("hours").alias("hours"),
            (pct * sum_deduplicated("nuclear_all") / 100).alias("gap"),
            (
                (pct * sum_deduplicated("nuclear_all") - sum_overflow(~with_gas, "all"))
                / 100
            ).alias("hydro"),
            sum_gas_fill("all").alias("gas"),
            (sum_overflow(with_gas, "all") / 100).alias("import"),
            (pct * sum_deduplicated("gas_mwh") / 100).alias("scaled_gas"),
            sum_gas_fill("billed").alias("billed_mwh"),
            (sum_gas_fill("by_price") / UNITS_PER_DOLLAR).alias("billed_mwh_by_price"),
        )
    )
    co2_kg = net_co2_kg(
        F.col("gas"), F.col("gap"), assumptions.gas_co2, assumptions.nuclear_co2
    )
    return totals_df.join(scenarios_df, outage_key).select(
        "scenario_id",
        "grid_id",
        *[
            (F.col(name) / F.col("hours")).alias(f"{name}_fill")
            for name in (*SOURCES, "scaled_gas")
        ],
        (F.col("billed_mwh") * F.col("gas_cost") - F.col("billed_mwh_by_price")).alias(
            "cost_delta"
        ),
        (co2_kg / KG_PER_TONNE).alias("co2_tonnes"),
    )
