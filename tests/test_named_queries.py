"""Run every named query on sample, edge-case and empty tables, comparing with its reference SQL if it has any."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from meritgrid.plans.index import discover_queries
from meritgrid.plans.reports import MALFORMED_LINES_SQL
from tests.support import assert_tables_equal, run_sql

QUERIES = discover_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def check(spark, data_dir, name):
    run_query, reference_sql = QUERIES[name]
    result = run_query(spark, data_dir).toArrow()
    for column in result.columns:
        if pa.types.is_floating(column.type):
            assert pc.all(pc.is_finite(column), min_count=0).as_py()
    if name == "quarantine_report_lines":
        assert all(result["reason"].to_pylist())
        result = result.drop_columns("reason")
        reference_sql = MALFORMED_LINES_SQL
    if reference_sql:
        assert_tables_equal(result, run_sql(reference_sql, data_dir))


@pytest.fixture(scope="module")
def checks(request, spark, data_dir):
    """Check the selected queries concurrently, since a single query on tables this small leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_query
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(check, spark, data_dir, name)
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    checks[name].result()
