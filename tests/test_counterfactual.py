import random
from dataclasses import replace
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meritgrid.assumptions import DEFAULTS
from meritgrid.datasets import GENERATION
from meritgrid.operators import merit_order, scenarios, staging
from meritgrid.operators.counterfactual import fact_counterfactual
from meritgrid.schemas import FACT_COUNTERFACTUAL
from tests.support import (
    START,
    demand,
    make_df,
    make_generation_row,
    make_hourly_timestamps,
    price,
    rows,
)

RESULT_COLUMNS = FACT_COUNTERFACTUAL.names[
    FACT_COUNTERFACTUAL.names.index("hydro_headroom_mw") :
]

# Inputs are nuclear, gas, hydro, hydro ceiling, demand and price. Expected results were calculated by hand.
WORKED_EXAMPLES = {
    "hydro and gas suffice": (
        (11564, 957, 3173, 5714, 14960, "3.28"),
        "2541 2541 9023 0 58.6002 43.5216 73.6787 55.3202 827589.56 4282502 4282.50",
    ),
    "the gas ceiling binds": (
        (11569, 1083, 5143, 5714, 18000, "30"),
        "571 571 9417 1581 64.0058 50.9267 77.0850 34.0058 612105.00 4475502 4475.50",
    ),
    "no spare hydro and a negative price": (
        (10000, 2000, 6000, 5714, 17000, "-4.5"),
        "0 0 8500 1500 45.25 32.75 57.75 49.75 845750 4045000 4045",
    ),
    "hydro covers everything": (
        (1000, 500, 3000, 5714, 12000, "20"),
        "2714 1000 0 0 20 20 20 0 0 -12000 -12",
    ),
    "gas is above its ceiling": (
        (9000, 10600, 4000, 5714, 24000, "80"),
        "1714 1714 0 7286 80 80 80 0 0 -108000 -108",
    ),
    "the price is above the gas cost": (
        (10000, 4000, 4500, 5714, 20000, "1402.5"),
        "1214 1214 6500 2286 977.5625 969.4375 985.6875 -424.9375 -8498750 3065000 3065",
    ),
    "zero demand": (
        (11564, 957, 3173, 5714, 0, "3.28"),
        "2541 2541 9023 0 - - - - - 4282502 4282.50",
    ),
    "no demand": (
        (11564, 957, 3173, 5714, None, "3.28"),
        "2541 2541 9023 0 - - - - - 4282502 4282.50",
    ),
    "no price": (
        (11564, 957, 3173, 5714, 14960, None),
        "2541 2541 9023 0 - - - - - 4282502 4282.50",
    ),
    "no ceiling": (
        (11564, 957, 3173, None, 14960, "3.28"),
        "0 0 9543 2021 61.7883 45.8408 77.7358 58.5083 875283.96 4537302 4537.30",
    ),
    "negative nuclear output": (
        (-5, 500, 3000, 5714, 12000, "20"),
        "2714 -5 0 0 20 20 20 0 0 60 0.06",
    ),
}


def run_counterfactual_cases(spark, cases, assumptions=DEFAULTS):
    """Compute a one-hour counterfactual for each case, using the case's index as its grid ID."""
    tables = {
        "raw_generation": [],
        "raw_demand": [],
        "raw_price": [],
        "hydro_seasonal_capacity": [],
    }
    for grid, (nuclear, gas, hydro, ceiling, demand_mw, actual_price) in enumerate(
        cases
    ):
        tables["raw_generation"].append(
            make_generation_row(START, grid, nuclear=nuclear, gas=gas, hydro=hydro)
        )
        tables["raw_demand"] += (
            [] if demand_mw is None else [demand(START, demand_mw, grid)]
        )
        tables["raw_price"].append(price(START, actual_price, grid))
        tables["hydro_seasonal_capacity"].append((grid, 1, "January", ceiling))
    *raw_dfs, ceilings_df = (
        make_df(spark, name, table_rows) for name, table_rows in tables.items()
    )
    return fact_counterfactual(
        staging.fact_grid_demand(*raw_dfs), ceilings_df, assumptions
    )


def test_counterfactual_matches_worked_examples(spark):
    actual_rows = rows(
        run_counterfactual_cases(
            spark, [inputs for inputs, _ in WORKED_EXAMPLES.values()]
        ),
        "grid_id",
        *RESULT_COLUMNS,
    )
    for (case, (_, expected)), (_, *actual) in zip(
        WORKED_EXAMPLES.items(), actual_rows, strict=True
    ):
        assert actual == [
            None if value == "-" else Decimal(value) for value in expected.split()
        ], case


def round_half_away_from_zero(value, scale):
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-scale)


def test_rounding_is_exact_for_signed_ties_and_extreme_values(spark):
    rng = random.Random(1)
    demands = [-2_000_000_000, -8, -2, -1, 1, 2, 4, 6, 8, 20_000, 2_000_000_000]
    prices = [
        Decimal(rng.randrange(-limit, limit)).scaleb(-4)
        for limit in [100, 10**6, 10**10 - 1] * 700
    ]
    cases = [
        (rng.choice([1, 3, 50, 10_499]), 0, 0, 0, rng.choice(demands), actual_price)
        for actual_price in prices
    ]
    expected = []
    for grid, (gas_fill, *_, demand_mw, actual_price) in enumerate(cases):
        cost_delta = gas_fill * (95 - Fraction(actual_price))
        price_delta = cost_delta / demand_mw
        expected.append(
            (
                grid,
                round_half_away_from_zero(Fraction(actual_price) + price_delta, 4),
                round_half_away_from_zero(price_delta, 4),
                round_half_away_from_zero(cost_delta, 2),
            )
        )
    assert (
        rows(
            run_counterfactual_cases(spark, cases),
            "grid_id",
            "counterfactual_price",
            "price_delta",
            "cost_delta_dollars",
        )
        == expected
    )


def test_custom_assumptions_propagate_to_results(spark):
    assumptions = replace(
        DEFAULTS, gas_cost=100.5, gas_ceiling_mw=600, gas_co2=400, nuclear_co2=5
    )
    row = run_counterfactual_cases(
        spark, [(1001, 100, 0, 0, 1000, "20.5")], assumptions
    ).first()
    assert (row.gas_fill_mw, row.import_fill_mw, row.price_delta) == (500, 501, 40)
    assert (row.co2_avoided_kg, row.co2_avoided_tonnes) == (194_995, Decimal("195.00"))


def test_scaled_outage_uses_more_gas_than_redispatch(spark):
    hour_df = staging.select_analysis_hours(
        run_counterfactual_cases(spark, [WORKED_EXAMPLES["hydro and gas suffice"][0]])
    )
    scaled = scenarios.apply_hourly_scenario(
        hour_df, reduction_pct=50, gas_cost=95
    ).first()
    assert (scaled.adj_hydro_fill, scaled.adj_gas_fill) == (1270.5, 4511.5)
    assert (scaled.adj_cost_delta, scaled.adj_co2_mt) == pytest.approx(
        (413_794.78, 0.002141251)
    )
    redispatched = scenarios.scenario_redispatch(
        hour_df, make_df(spark, "scenarios", [(1, 50, 95, 2015, 2024)])
    ).first()
    assert (
        redispatched.hydro_fill,
        redispatched.gas_fill,
        redispatched.scaled_gas_fill,
    ) == (2541, 3241, 4511.5)


def test_tolerable_nuclear_loss_matches_brute_force(spark):
    rng = random.Random(2)
    history_by_grid = {
        grid: [
            (rng.randrange(-5, 60), 10_500 - rng.randrange(-3, 40))
            for _ in range(rng.randrange(1, 9))
        ]
        for grid in range(150)
    }
    wind_by_grid = {grid: rng.choice([0, -8000, -20_000]) for grid in history_by_grid}
    generation_rows = [
        make_generation_row(ts, grid, nuclear=nuclear, gas=gas, wind=wind_by_grid[grid])
        for grid, history in history_by_grid.items()
        for ts, (nuclear, gas) in zip(make_hourly_timestamps(8), history, strict=False)
    ]
    expected = []
    for grid, history in history_by_grid.items():
        total_mwh = sum(nuclear + gas + wind_by_grid[grid] for nuclear, gas in history)
        losses = range(max(0, *(nuclear for nuclear, _ in history)) + 1)
        imports = [
            sum(max(min(loss, mw) - max(10_500 - gas, 0), 0) for mw, gas in history)
            for loss in losses
        ]
        tolerable_loss = max(
            loss for loss in losses if 1000 * imports[loss] <= max(total_mwh, 0)
        )
        expected.append((grid, total_mwh, tolerable_loss, imports[tolerable_loss]))

    staged_df = staging.stage(
        GENERATION, make_df(spark, "raw_generation", generation_rows)
    )
    fills_df = merit_order.with_fills(
        staged_df.withColumn("hydro_ceiling_mw", F.lit(0))
    )
    assert rows(merit_order.tolerable_nuclear_loss(fills_df)) == expected
