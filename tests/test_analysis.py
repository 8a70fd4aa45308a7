"""Tests for edge cases in the analytic operators that the sample tables do not cover."""

import random
from datetime import datetime
from decimal import Decimal

import pytest

from meritgrid.datasets import PRICE
from meritgrid.operators import coverage, episodes, fleet, hydro, joins, mix, staging
from meritgrid.operators.ranking import with_descending_rank
from meritgrid.plans.index import discover_queries
from tests.support import (
    HOUR,
    START,
    assert_matches_sql,
    make_df,
    make_generation_row,
    make_hourly_timestamps,
    price,
    rows,
)


def test_calendar_fields_ignore_dst_and_support_pre_epoch_dates(spark):
    days = [
        datetime(1969, 12, 31),
        datetime(2016, 2, 28),
        datetime(2019, 3, 10),
        datetime(2019, 11, 3),
    ]
    timestamps = [ts for day in days for ts in make_hourly_timestamps(50, day)]
    calendar_df = staging.with_calendar(
        make_df(spark, "raw_price", [price(ts, 1) for ts in timestamps])
    )
    assert rows(calendar_df, "datetime", "year", "month", "hour") == [
        (ts, ts.year, ts.month, ts.hour) for ts in timestamps
    ]


def test_descending_rank_matches_brute_force(spark):
    rng = random.Random(6)
    scales = [0, 3, 10**4, 10**12]
    values = [
        (n, n % 2, Decimal(rng.randint(-scale, scale)).scaleb(-2))
        for n, scale in enumerate(scales * 60)
    ]
    values += [(1000 + n, 0, Decimal(10**25 + n).scaleb(-2)) for n in range(5)]
    df = spark.createDataFrame(values, "id long, year int, amount decimal(28,2)")
    expected = [
        (n, 1 + sum(y == year and other > amount for _, y, other in values))
        for n, year, amount in values
    ]
    assert (
        rows(with_descending_rank(df, "year", {"amount": "rank"}), "id", "rank")
        == expected
    )


def test_surplus_episode_can_span_more_than_a_year(spark):
    episode_hours = make_hourly_timestamps(10_000, datetime(2016, 1, 31, 23))
    isolated_hour = episode_hours[-1] + 2 * HOUR
    episodes_df = episodes.surplus_episodes(
        make_df(
            spark,
            "raw_price",
            [price(ts, -1) for ts in [*episode_hours, isolated_hour]],
        )
    )
    assert rows(episodes_df) == [
        (1, episode_hours[0], episode_hours[-1], 10_000, -1, -10_000),
        (1, isolated_hour, isolated_hour, 1, -1, -1),
    ]


@pytest.mark.parametrize("start", [START, datetime(1969, 12, 20)])
def test_detects_gaps_at_every_block_offset(spark, start):
    present_hours = [
        ts for i, ts in enumerate(make_hourly_timestamps(65 * 65, start)) if i % 65 != 1
    ]
    gaps_df = coverage.missing_hour_gaps(
        {PRICE: make_df(spark, "raw_price", [price(ts, None) for ts in present_hours])}
    )
    assert rows(gaps_df) == [
        ("price", 1, ts, ts, 1)
        for ts in make_hourly_timestamps(65, start + HOUR, step=65)
    ]


def make_single_fuel_df(spark, fuel, mw_by_grid):
    """Build a single-fuel generation DataFrame from each grid's hourly MW series."""
    readings = [
        (grid, START + n * HOUR, mw)
        for grid, values in mw_by_grid.items()
        for n, mw in enumerate(values)
    ]
    return make_df(
        spark,
        "raw_generation",
        [make_generation_row(ts, grid, **{fuel: mw}) for grid, ts, mw in readings],
    )


def test_capacity_factors_round_half_to_even(spark):
    mw_by_grid = {
        1: [11_468] * 3 + [11_469],
        2: [11_482] * 3 + [11_481],
        3: [11_454],
        4: [-1],
    }
    factors_df = fleet.capacity_factor(
        mix.aggregate_fuel_totals(
            staging.select_analysis_hours(
                make_single_fuel_df(spark, "nuclear", mw_by_grid)
            ),
            "year",
        )
    )
    assert rows(factors_df, "grid_id", "factor_label", "meets_benchmark") == [
        (1, "85.0%", True),
        (2, "85.0%", True),
        (3, "84.8%", False),
        (4, "0.0%", False),
    ]


def test_hydro_ceilings_round_half_away_from_zero(spark):
    mw_by_grid = {1: [0, 10], 2: [-10, 0], 3: [0, 0, 5], 4: [0] * 6 + [5]}
    ceilings_df = hydro.derive_hydro_ceilings(
        make_single_fuel_df(spark, "hydro", mw_by_grid)
    )
    assert rows(ceilings_df, "grid_id", "hydro_seasonal_max_mw") == [
        (1, 10),
        (2, -1),
        (3, 5),
        (4, 4),
    ]


@pytest.mark.parametrize("name", ["scenario_kpis", "cumulative_savings"])
def test_query_matches_sql_when_lookup_exceeds_broadcast_threshold(
    spark, sample_dir, monkeypatch, name
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    run_query, sql = discover_queries()[name]
    assert_matches_sql(run_query(spark, sample_dir), sql, sample_dir)
