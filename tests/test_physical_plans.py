"""Test the physical plan properties that keep queries fast on large tables."""

import re

import pytest

from meritgrid.plans.index import discover_queries
from tests.support import session_settings

QUERIES = discover_queries()
NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
UNTUNED_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "true"}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name, settings=NO_BROADCAST_SETTINGS):
        with session_settings(
            spark, {"spark.sql.maxMetadataStringLength": "1000", **settings}
        ):
            QUERIES[name].run(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def get_shuffle_keys(plan):
    """Return each shuffle's keys, resolving join aliases and normalizing month expressions to ``month(datetime)``."""
    normalized_plan = (
        re.sub(r"#\d+L?", "", plan)
        .replace("other_grid", "grid_id")
        .replace("other_hour", "datetime")
    )
    keys = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", normalized_plan)
    return [re.sub(r"month\(.*datetime.*\)", "month(datetime)", key) for key in keys]


@pytest.mark.parametrize(
    "name",
    [
        "coverage_summary",
        "headline_totals",
        "import_episodes",
        "missing_hour_gaps",
        "price_share_regression",
        "refurbishment_impact",
        "refurbishment_months",
        "scenario_kpis",
        "scenario_redispatch",
        "stacked_mix_layers",
        "tolerable_nuclear_loss",
    ],
)
def test_generation_is_scanned_once_without_cross_join_single_partition_or_python_udf(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("raw_generation.parquet") == 1
    assert not re.search("NestedLoop|Cartesian|SinglePartition|Python|Pandas", plan)
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)#\d+L?[],]", plan)) <= {"year"}


def test_monthly_impact_shuffles_each_table_once(plan_of):
    keys = get_shuffle_keys(plan_of("monthly_impact"))
    assert sorted(keys) == [*["grid_id, month(datetime)"] * 3, "grid_id, month_no"]


@pytest.mark.parametrize(
    ("name", "tables"),
    [("fact_grid_demand", 3), ("annual_impact", 3), ("heatmap_matrix", 2)],
)
def test_untuned_session_shuffles_each_join_input_once(plan_of, name, tables):
    assert (
        sum(
            "datetime" in keys
            for keys in get_shuffle_keys(plan_of(name, UNTUNED_SETTINGS))
        )
        == tables
    )


def test_scans_push_down_year_filter_and_prune_columns(plan_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)].*PushedFilters: \[(.*?)]", plan_of("price_extremes")
    )
    assert [re.sub(r"#\d+L?", "", columns) for columns, _ in scans] == [
        "grid_id,datetime",
        "grid_id,datetime,price",
    ]
    assert all("LessThan(datetime,2025-01-01T00:00)" in filters for _, filters in scans)


def test_export_scan_prunes_year_partitions(plan_of):
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ <= 2024", plan_of("analysis_hours")
    )


def test_scenarios_are_expanded_after_last_shuffle(plan_of):
    assert not any(
        "scenario_id" in keys for keys in get_shuffle_keys(plan_of("scenario_kpis"))
    )


def test_each_line_is_parsed_once(plan_of):
    assert plan_of("parse_generation_reports").count("from_xml(") == 1
    assert plan_of("parse_demand_reports").count("split(") == 1


def test_unpriced_hours_cost_has_no_joins_or_raw_scans_after_modelling(plan_of):
    assert not re.search("Join|raw_", plan_of("unpriced_hours_cost"))


def test_ranks_are_joined_back_on_salted_keys(plan_of):
    assert {"year, co2_base, salt", "year, cost_delta, salt"} <= set(
        get_shuffle_keys(plan_of("grid_impact_ranking"))
    )
