"""Check the analysis queries against hand-calculated values for five hours of one grid.

    hour            nuclear    gas  hydro  wind  demand  price | hydro  gas  import  new price    cost   CO2 (t)
    2018-01-01 00       600    200    200     0    1000     15 |   100  500       0         55  40,000     237.8
    2018-01-01 01      1100    700    200     0    4000     55 |   100 1000       0         65  40,000     476.8
    2019-01-01 00       400      0    100     0     400     -5 |   200  200       0         45  20,000      93.2
    2020-02-01 00      2000  10000      0  8000       -   1001 |     0  500    1500          -       -     221.0
    2020-02-01 01      1000  10000      0  9000     950      0 |     0  500     500         50  47,500     233.0

The hydro ceiling is 300 MW in January, and February has none. The reports defined below are synthetic.
"""

from datetime import date, datetime
from decimal import Decimal
from statistics import correlation

import pytest

from meritgrid.datasets import DEMAND, GENERATION, PRICE
from meritgrid.jobs.parallel import run_concurrently
from meritgrid.operators.ordering import sort_by_grid_and_period
from meritgrid.operators.scenarios import aggregate_by_overflow_threshold
from meritgrid.plans.index import discover_queries
from meritgrid.plans.inputs import read_counterfactual_hours
from tests.support import (
    HOUR,
    LANDED_AT,
    START,
    LandingBuilder,
    csv_line,
    make_data_dir,
    day_xml,
    demand,
    make_generation_row,
    make_hourly_timestamps,
    price,
    record_xml,
    regular_record_xml,
    rows,
)

QUERIES = discover_queries()
A, B = make_hourly_timestamps(2, datetime(2018, 1, 1))
C = datetime(2019, 1, 1)
D, E = make_hourly_timestamps(2, datetime(2020, 2, 1))

HOURLY_CORRELATION = correlation([20, 35, 0, 50, 50], [15, 55, -5, 1001, 0])

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "hourly_fuel_shares": (
        "hour(datetime) = 1",
        "datetime nuclear_share gas_share",
        [(B, 55, 35), (E, 5, 50)],
    ),
    # The price band uses monthly means (35 dollars, 750 of 2,500 MW), so its base is 53, not the mean of 55 and 65.
    "monthly_impact": (
        "year = 2018",
        "period cf_price_base cf_price_low cf_price_high cost_delta co2_avoided_base co2_low co2_high",
        [(date(2018, 1, 1), 53, 45.5, 60.5, 80_000, 714.6, 297.3, 477.3)],
    ),
    # 2019 has no deflator, so its cumulative real cost is null and later real totals exclude it.
    "cumulative_savings": (
        "true",
        "year cost_real cost_cumulative_nominal cost_cumulative_real",
        [
            (2018, 96_000, 80e-6, 96e-6),
            (2019, None, 100e-6, None),
            (2020, 52_250, 147.5e-6, 148.25e-6),
        ],
    ),
    # The share is the mean of 60, 55, 80, 10 and 5; the ratio of the sums would be 11.7.
    "headline_totals": (
        "true",
        "co2_base_mt co2_low_mt co2_low_total_mt savings_nominal_bn savings_real_bn nuclear_share_pct",
        [(1261.8e-6, (297.3 + 77.2 + 187) / 1e6, 1045.8e-6, 147.5e-6, 148.25e-6, 42)],
    ),
    "co2_error_bars": (
        "year = 2018",
        "co2_mt error_plus error_minus error_plus_total error_minus_total",
        [(714.6e-6, -237.3e-6, 417.3e-6, 240e-6, 120e-6)],
    ),
    "key_findings": (
        "true",
        "actual_price counterfactual_price price_ratio car_years",
        [(213.2, 53.75, 53.75 / 213.2, 1261.8 / 4.6)],
    ),
    # 2019 and 2020 tie at 50 dollars.
    "peak_premium_year": (
        "true",
        "year price_delta counterfactual_price actual_price",
        [(2019, 50, 45, -5)],
    ),
    "emissions_by_fuel": (
        "year = 2018 AND fuel IN ('GAS', 'HYDRO', 'WIND')",
        "fuel energy_mwh co2_tonnes is_renewable",
        [("GAS", 900, 441, False), ("HYDRO", 400, None, None), ("WIND", 0, 0, True)],
    ),
    "month_hour_profile": (
        "true",
        "month hour hours nuclear_share gas_share avg_price",
        [
            (1, 0, 2, 70, 10, 5),
            (1, 1, 1, 55, 35, 55),
            (2, 0, 1, 10, 50, 1001),
            (2, 1, 1, 5, 50, 0),
        ],
    ),
    "heatmap_matrix": (
        "month = 1",
        "metric h00 h01 h23",
        [
            ("avg_price", 5, 55, None),
            ("gas_share", 10, 35, None),
            ("nuclear_share", 70, 55, None),
        ],
    ),
    # Both February cells have a gas share of 50.
    "heatmap_extremes": (
        "metric = 'gas_share'",
        "extreme month_label hour_label cell_value unit",
        [("max", "Feb", "00:00", 50, "%"), ("min", "Jan", "00:00", 10, "%")],
    ),
    "share_correlations": (
        "pair = 'nuclear_gas'",
        "n r",
        [(4, correlation([70, 55, 10, 5], [10, 35, 50, 50]))],
    ),
    "hourly_correlations": (
        "pair = 'gas_price'",
        "n r t_stat",
        [
            (
                5,
                HOURLY_CORRELATION,
                HOURLY_CORRELATION * (3 / (1 - HOURLY_CORRELATION**2)) ** 0.5,
            )
        ],
    ),
    "mix_by_hour": (
        "true",
        "hour nuclear_mw gas_mw",
        [(0, 1000, 3400), (1, 1050, 5350)],
    ),
    # Hours are weighted equally, so January is 700, not the mean of 850 and 400.
    "mix_by_month": (
        "true",
        "month month_label nuclear_mw",
        [(1, "Jan", 700), (2, "Feb", 1500)],
    ),
    "mix_timeline": (
        "year != 2019",
        "year period nuclear_mw",
        [(2018, 2018, 850), (2020, 2020 + 1 / 12, 1500)],
    ),
    "stacked_mix_layers": (
        "fuel_label = 'Gas' AND bucket IN (2, 202002)",
        "chart layer_no lower_mw upper_mw",
        [("month", 6, 10_000, 20_000), ("timeline", 4, 8500, 18_500)],
    ),
    "price_distribution": (
        "hour = 0",
        "n q10 q25 q50 q75 q90 mean_price",
        [(3, -1, 5, 15, 508, 803.8, 337)],
    ),
    "price_extremes": (
        "year > 2018",
        "year negative_hours zero_hours spike_hours min_price max_price_at",
        [(2019, 1, 0, 0, -5, C), (2020, 0, 1, 1, 0, D)],
    ),
    "surplus_baseload_prices": (
        "true",
        "year surplus hours nonpositive_hours avg_price avg_margin_mw",
        [
            (2018, False, 2, 0, 35, -1450),
            (2019, True, 1, 1, -5, 100),
            (2020, True, 1, 1, 0, 50),
        ],
    ),
    # A 50% nuclear loss at a gas cost of $115 gives 40, 62.5, 25 and 30.26; the $1,001 hour only affects actual prices.
    "scenario_kpis": (
        "true",
        "years price_difference cost_per_year_bn co2_per_year_mt avg_gas_fill_mw",
        [(3, (127.5 + 115 * 250 / 950) / 4 - 213.2, 95_750 / 3e9, 630.9 / 3e6, 270)],
    ),
    "scenario_annual": (
        "year = 2018",
        "actual_price cf_price cf_price_low cf_price_high hydro_fill gas_fill import_fill",
        [(35, 51.25, 42.8125, 52.1875, 50, 375, 0)],
    ),
    "scenario_fill_layers": (
        "year = 2020",
        "layer_no fill_label lower_mw upper_mw",
        [
            (1, "Hydro fill", 0, 0),
            (2, "Gas fill", 0, 250),
            (3, "Import fill", 250, 750),
        ],
    ),
    "what_if": (
        "year = 2020",
        "hours actual_price cf_price gas_fill import_fill cost_delta co2_mt",
        [(2, 500.5, 50, 500, 1000, 47_500, 454e-6)],
    ),
    "assumption_sensitivity": (
        "variant IN ('base', 'high_gas_co2', 'low_gas_cost', 'smaller_gas_fleet')",
        "variant cost_delta co2_tonnes import_mwh",
        [
            ("base", 147_500, 1261.8, 2000),
            ("high_gas_co2", 147_500, 1693.8, 2000),
            ("low_gas_cost", 92_500, 1261.8, 2000),
            ("smaller_gas_fleet", 100_000, 771.8, 3000),
        ],
    ),
    "import_episodes": (
        "true",
        "start_hour end_hour hours import_mwh peak_import_mw",
        [(D, E, 2, 2000, 1500)],
    ),
    # The derived January ceiling is 200 MW.
    "derived_ceilings_impact": (
        "year = 2019",
        "ceilings hydro_fill_mwh gas_fill_mwh cost_delta_dollars co2_avoided_tonnes",
        [("derived", 100, 300, 30_000, 142.2), ("listed", 200, 200, 20_000, 93.2)],
    ),
    "seasonal_nuclear_output": (
        "month = 1",
        "n nuclear_mw nuclear_p10 nuclear_p90",
        [(3, 700, 440, 1000)],
    ),
    "refurbishment_months": (
        "true",
        "year unit_name",
        [(2018, None), (2019, "St. A Unit 1"), (2020, None)],
    ),
    "refurbishment_timeline": (
        "true",
        "span_label duration_years short_name",
        [
            ("2019\N{EN DASH}2020", 1, "Unit 1"),
            ("2026\N{EN DASH}2030", -1, "Sty A Unit 2"),
        ],
    ),
    "refurbishment_impact": (
        "true",
        "hours nuclear_mw price baseline_hours baseline_nuclear_mw baseline_gas_co2_tonnes baseline_price",
        [
            (0, None, None, 4, 1175, 2560.25, 267.75),
            (1, 400, -5, 4, 1175, 2560.25, 267.75),
        ],
    ),
    # A 775 MW shortfall dispatches 675, 675 and 500 MW of gas in the three baseline hours with demand data.
    "refurbishment_backtest": (
        "true",
        "shortfall_mw predicted_change observed_change",
        [(775, (54 + 6.75 + 50) / 3, -272.75)],
    ),
    "coverage_summary": (
        "dataset = 'demand'",
        "row_count first_hour last_hour missing_hours unmatched_hours other_year_rows last_loaded_at",
        [(5, A, E, (E - A) // HOUR - 4, 1, 1, LANDED_AT)],
    ),
    "mart_quality_profile": (
        "year > 2018",
        "year hours missing_demand missing_price missing_ceiling gas_over_ceiling fill_over_demand",
        [(2019, 1, 0, 0, 0, 0, 0), (2020, 2, 1, 0, 2, 0, 0)],
    ),
    # Both demand reports have the same landing timestamp. The second contains a null line and a two-byte line.
    "report_manifest": (
        "dataset = 'demand' AND source_year IN (2020, 2021)",
        "status file_count latest_report_id latest_bytes",
        [("found", 2, 2, 4), ("missing", 0, None, None)],
    ),
    "fuel_entry_audit": (
        "true",
        "outcome entries",
        [
            ("no_fuel", 1),
            ("no_output", 1),
            ("overridden", 1),
            ("unknown_fuel", 2),
            ("used", 7),
        ],
    ),
}


def reports():
    landing = LandingBuilder()
    landing.add(DEMAND, [])
    latest_report_id = landing.add(DEMAND, [])
    landing.tables["csv_lines"] += [
        (latest_report_id, 1, 1, None),
        (latest_report_id, 1, 2, "é"),
    ]
    entries = [
        (None, 1),
        ("gas", 1),
        ("OIL", None),
        ("WIND", None),
        ("GAS", 1),
        ("GAS", 2),
    ]
    records = [regular_record_xml(1), record_xml(2, entries), record_xml(None, entries)]
    landing.add(GENERATION, [day_xml("2020-01-01", *records)])
    price_lines = [csv_line(ts, 7) for ts in make_hourly_timestamps(8352)]
    landing.add(PRICE, price_lines)
    landing.add(
        PRICE,
        [csv_line(START, 9), csv_line(START + HOUR, ""), *price_lines[2:]],
        landed=LANDED_AT + HOUR,
    )
    return landing.tables


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = make_data_dir(
        tmp_path_factory.mktemp("by_hand"),
        raw_generation=[
            make_generation_row(A, nuclear=600, gas=200, hydro=200),
            make_generation_row(B, nuclear=1100, gas=700, hydro=200),
            make_generation_row(C, nuclear=400, hydro=100),
            make_generation_row(D, nuclear=2000, gas=10_000, wind=8000),
            make_generation_row(E, nuclear=1000, gas=10_000, wind=9000),
        ],
        raw_demand=[
            *map(demand, (A, B, C, E), (1000, 4000, 400, 950)),
            (1, C + HOUR, 1, 1, 2018, LANDED_AT),
        ],
        raw_price=list(map(price, (A, B, C, D, E), (15, 55, -5, 1001, 0))),
        grids=[(1, "The grid")],
        hydro_seasonal_capacity=[(1, 1, "January", 300)],
        cpi_deflators=[(2018, Decimal("1.20")), (2020, Decimal("1.10"))],
        fuel_co2_factors=[
            ("GAS", 490, False, False, True),
            ("WIND", 11, False, True, False),
        ],
        scenarios=[(1, 50, 115, 2015, 2024)],
        refurbishments=[
            (1, "St. A", "St. A Unit 1", 2019, 2020),
            (1, "St. A", "Sty A Unit 2", 2026, 2030),
        ]
        * 2,
        **reports(),
    )

    def run_query(name):
        condition, columns, _ = EXPECTED[name]
        return rows(
            QUERIES[name].run(spark, data_dir).filter(condition), *columns.split()
        )

    return dict(
        zip(EXPECTED, run_concurrently(spark, run_query, EXPECTED), strict=True)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_values(results, name):
    def convert_numerics(convert, records):
        return [
            [convert(v) if isinstance(v, int | float | Decimal) else v for v in row]
            for row in records
        ]

    expected = convert_numerics(
        lambda value: pytest.approx(float(value), rel=1e-9), EXPECTED[name][2]
    )
    assert convert_numerics(float, results[name]) == expected


def test_low_nuclear_output_yields_few_thresholds_and_matches_hourly_dispatch(
    spark, tmp_path
):
    history = [
        (ts, 1 + n % 7, n, 10_500 - n % 5)
        for n, ts in enumerate(make_hourly_timestamps(700))
    ]
    data_dir = make_data_dir(
        tmp_path,
        raw_generation=[
            make_generation_row(ts, nuclear=mw, hydro=3000 - headroom, gas=gas)
            for ts, mw, headroom, gas in history
        ],
        hydro_seasonal_capacity=[(1, 1, "January", 3000)],
        scenarios=[(pct, pct, 95, 2020, 2020) for pct in (35, 90)],
    )
    expected = []
    for pct in (35, 90):
        shortfalls = [
            (mw * pct / 100, headroom, 10_500 - gas) for _, mw, headroom, gas in history
        ]
        fills = [
            (min(mw, hydro), min(max(mw - hydro, 0), gas), max(mw - hydro - gas, 0))
            for mw, hydro, gas in shortfalls
        ]
        expected.append(
            pytest.approx(
                (
                    pct,
                    *(
                        sum(source) / len(history)
                        for source in zip(*fills, strict=True)
                    ),
                )
            )
        )
    result_df = QUERIES["scenario_redispatch"].run(spark, data_dir)
    assert (
        rows(result_df, "scenario_id", "hydro_fill", "gas_fill", "import_fill")
        == expected
    )
    assert (
        aggregate_by_overflow_threshold(
            read_counterfactual_hours(spark, data_dir), 90
        ).count()
        < 15
    )


def test_sorts_results_by_grid_then_period(spark):
    unsorted_rows = [
        (5, 2, 2020, 1),
        (6, 1, 2019, 2),
        (7, 12, 2019, 1),
        (8, 1, 2020, 1),
    ]
    df = spark.createDataFrame(
        unsorted_rows, "value INT, month INT, year INT, grid_id INT"
    )
    assert [row.value for row in sort_by_grid_and_period(df).collect()] == [7, 8, 5, 6]
    assert sort_by_grid_and_period(df.select("value")).count() == 4
