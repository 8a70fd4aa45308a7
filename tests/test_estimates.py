"""Check sketch-based approximations against exact values."""

import pytest

from meritgrid.operators.prices import QUANTILES
from meritgrid.plans import marts, profiles, reports, scenarios
from tests.support import rows, run_sql

RANK_ERROR = 0.002


@pytest.fixture(params=["larger_sample", "awkward"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_near_rank(estimate, quantile, values):
    assert min(values) <= estimate <= max(values)
    assert (
        sum(value < estimate for value in values)
        <= (quantile + RANK_ERROR) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - RANK_ERROR) * len(values) - 1
    )


def query_values_by_key(sql, data_dir):
    """Run a SQL query and return its last column as a dict keyed by the remaining columns."""
    return {
        tuple(key): value
        for *key, value in map(dict.values, run_sql(sql, data_dir).to_pylist())
    }


def test_approx_price_percentiles_are_within_rank_error(spark, data_dir):
    sql = f"SELECT hour, list(price::DOUBLE) FROM ({marts.OBSERVED_HOURS_SQL}) WHERE price IS NOT NULL GROUP BY ALL"
    prices_by_hour = query_values_by_key(sql, data_dir)
    estimates_df = profiles.approx_price_distribution(spark, data_dir)
    for row in estimates_df.collect():
        values = prices_by_hour.pop((row.hour,))
        assert (row.n, float(row.min_price), float(row.max_price)) == (
            len(values),
            min(values),
            max(values),
        )
        for name, quantile in QUANTILES.items():
            assert_near_rank(row[name], quantile, values)
    assert not prices_by_hour


def test_approx_hydro_ceilings_are_within_rank_error(spark, data_dir):
    history_sql = "raw_generation WHERE year(datetime) BETWEEN 2015 AND 2025"
    hydro_outputs = query_values_by_key(
        f"SELECT grid_id, month(datetime), list(hydro_mw) FROM {history_sql} GROUP BY ALL",
        data_dir,
    )
    for grid, month, count, ceiling in rows(
        scenarios.approx_hydro_ceilings(spark, data_dir)
    ):
        values = hydro_outputs.pop((grid, month))
        assert count == len(values)
        assert_near_rank(ceiling, 0.95, values)
    assert not hydro_outputs


def test_approx_distinct_report_hours_are_within_tolerance(spark, data_dir):
    sql_by_dataset = {
        "demand": reports.PARSE_DEMAND_REPORTS_SQL,
        "price": reports.PARSE_PRICE_REPORTS_SQL,
    }
    sql = " UNION ALL ".join(
        f"SELECT grid_id, '{dataset}', [count(*), count(DISTINCT datetime)] FROM ({parse_sql}) GROUP BY ALL"
        for dataset, parse_sql in sql_by_dataset.items()
    )
    exact_counts = query_values_by_key(sql, data_dir)
    for grid, dataset, count, estimate in rows(
        reports.approx_distinct_report_hours(spark, data_dir)
    ):
        row_count, distinct_count = exact_counts.pop((grid, dataset))
        assert count == row_count and 1 <= estimate <= count
        assert abs(estimate - distinct_count) <= 0.03 * distinct_count
    assert not exact_counts
