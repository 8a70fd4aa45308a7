from contextlib import ExitStack
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from meritgrid.datasets import DEMAND
from meritgrid.jobs.dashboard import publish_dashboard
from meritgrid.jobs.quarantine import quarantine_malformed_lines
from meritgrid.plans.marts import FACT_COUNTERFACTUAL_SQL, fact_counterfactual
from meritgrid.plans.publishing import DASHBOARD_TABLES_SQL
from meritgrid.schemas import FACT_COUNTERFACTUAL
from meritgrid.session import session_defaults
from meritgrid.sources.export import read_export, write_export
from meritgrid.sources.scratch import ScratchFolder, get_checkpoint_dir
from meritgrid.sources.tables import read_table
from tests.support import (
    START,
    LandingBuilder,
    assert_matches_sql,
    make_data_dir,
    make_df,
    price,
    rows,
)


def make_prices_df(spark, price_value, grid_ids, ts=START):
    return make_df(
        spark, "raw_price", [price(ts, price_value, grid_id) for grid_id in grid_ids]
    )


def test_session_defaults_persist_until_last_context_exits_and_keep_explicit_settings(
    spark,
):
    unset_key = "meritgrid.test.setting"
    configured_key = "spark.sql.shuffle.partitions"
    with ExitStack() as first_context:
        first_context.enter_context(session_defaults(spark, {unset_key: "on"}))
        with session_defaults(spark, {unset_key: "on", configured_key: "77"}):
            first_context.close()
            assert (spark.conf.get(unset_key), spark.conf.get(configured_key)) == (
                "on",
                "3",
            )
    assert (spark.conf.get(unset_key, None), spark.conf.get(configured_key)) == (
        None,
        "3",
    )


def test_export_overwrites_previous_export_and_feeds_all_dashboard_tables(
    spark, sample_dir, tmp_path
):
    fact_df = fact_counterfactual(spark, sample_dir)
    export_dir = tmp_path / "export"
    (export_dir / "year=1999").mkdir(parents=True)
    # Simulate a partial file left by an interrupted export.
    (export_dir / "year=1999" / "part-0.parquet").write_text("PAR1")
    export_size = write_export(fact_df, str(export_dir))
    assert export_size == (
        fact_df.count(),
        sum(file.stat().st_size for file in export_dir.glob("*/*.parquet")),
    )
    assert_matches_sql(
        read_export(spark, str(export_dir)).drop("year"),
        FACT_COUNTERFACTUAL_SQL,
        sample_dir,
    )

    spark.range(3).write.parquet(str(tmp_path / "mix_by_hour.parquet"))
    deflators_df, scenarios_df = (
        read_table(spark, sample_dir, name) for name in ("cpi_deflators", "scenarios")
    )
    tables = publish_dashboard(
        spark, str(export_dir), str(tmp_path), deflators_df, scenarios_df
    )
    assert set(tables) == set(DASHBOARD_TABLES_SQL)
    for name, sql in DASHBOARD_TABLES_SQL.items():
        assert_matches_sql(tables[name], sql, sample_dir)


def test_export_does_not_overwrite_folder_with_unrelated_data(spark, tmp_path):
    data_dir = make_data_dir(tmp_path, raw_price=[price(START, 1)])
    with pytest.raises(FileExistsError):
        write_export(spark.createDataFrame([], FACT_COUNTERFACTUAL), data_dir)
    assert read_table(spark, data_dir, "raw_price").count() == 1


def test_quarantine_is_idempotent(spark, tmp_path):
    landing = LandingBuilder()
    # Synthetic malformed line.
    landing.add(DEMAND, ["2020-01-01,x,1,1"])
    for _ in range(2):
        quarantined_df = quarantine_malformed_lines(
            lambda dataset: landing.reports(spark, dataset), str(tmp_path)
        )
    assert rows(quarantined_df, "line_no", "reason") == [(5, "hour is not an integer")]


def test_scratch_folder_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    other_scratch = ScratchFolder(spark)
    with ScratchFolder(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(get_checkpoint_dir(spark))
    assert other_scratch.exists() and not scratch.exists()


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
