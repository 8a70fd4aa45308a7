"""End-to-end CLI tests, from synthetic report files to dashboard tables."""

from datetime import date, timedelta
from inspect import signature

import pytest

from meritgrid.cli import build_parser, main
from meritgrid.datasets import DEMAND, GENERATION, PRICE
from meritgrid.jobs import refresh
from tests.support import (
    START,
    csv_line,
    make_data_dir,
    day_xml,
    make_generation_row,
    make_hourly_timestamps,
    price,
    regular_record_xml,
    rows,
    write_report,
)


def run(command, **paths):
    main([arg.format(**paths) for arg in command.split()])


def write_annual_demand_report(report_dir):
    records = [
        regular_record_xml(hour, (10_000, 0, 6000, 0, 0, 0)) for hour in range(1, 25)
    ]
    write_report(
        report_dir,
        GENERATION,
        [day_xml(date(2020, 1, 1) + timedelta(n), *records) for n in range(348)],
    )
    write_report(
        report_dir,
        DEMAND,
        [csv_line(ts, 21_000, 20_000) for ts in make_hourly_timestamps(8352)],
    )


def test_single_grid_pipeline_end_to_end(spark, tmp_path, capsys):
    timestamps = make_hourly_timestamps(8352)
    paths = {name: tmp_path / name for name in ("landed", "data", "export", "out")}
    write_annual_demand_report(paths["landed"])
    run("manifest {landed} --grid-id 1 --years 2020", **paths)
    assert capsys.readouterr().out.count("missing") == 1

    run("default-lookups --data {data} --grid-id 1", **paths)
    run(
        "refresh --data {data} --reports {landed} --grid-id 1 --namespace cli --to {export}",
        **paths,
    )
    assert spark.read.parquet(str(paths["export"])).filter(
        "actual_price IS NULL"
    ).count() == len(timestamps)

    write_report(paths["landed"], PRICE, [csv_line(ts, 15) for ts in timestamps])
    run(
        "ingest price --data {data} --reports {landed} --grid-id 1 --years 2020",
        **paths,
    )
    assert "accepted" in capsys.readouterr().out
    run("build-marts --incremental --data {data} --namespace cli", **paths)
    assert rows(
        spark.sql("SELECT DISTINCT counterfactual_price FROM cli.fact_counterfactual")
    ) == [(55,)]
    assert rows(
        spark.sql("SELECT price, count(*) FROM cli.fact_grid_demand GROUP BY price")
    ) == [(15, len(timestamps))]

    run("query annual_impact --data {data} --to {out}", **paths)
    assert rows(spark.read.parquet(str(paths["out"])), "year", "cost_delta") == [
        (2020, len(timestamps) * 10_000 * 80)
    ]


@pytest.mark.parametrize(
    "result", ["counterfactual", "monthly-impact", "price-warnings", "surplus-episodes"]
)
def test_stream_writes_output_table(spark, tmp_path, result):
    data_dir = make_data_dir(
        tmp_path / "data",
        raw_generation=[make_generation_row(START)],
        raw_price=[price(START, -500)],
    )
    run(
        f"stream {result} --data {{data}} --to {{root}}/out --checkpoint {{root}}/progress",
        data=data_dir,
        root=tmp_path,
    )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_adopt_is_idempotent(spark, tmp_path):
    history_dir = make_data_dir(tmp_path / "old", raw_price=[price(START, 7)])
    for _ in range(2):
        run(
            "adopt --data {data} --history {history}",
            data=tmp_path,
            history=history_dir,
        )
    assert rows(
        spark.read.parquet(str(tmp_path / "raw_price.parquet")), "price", "load_id"
    ) == [(7, 1)]
    run("compact --data {data}", data=tmp_path)
    assert rows(
        spark.read.parquet(str(tmp_path / "raw_price.parquet")), "price", "first_load"
    ) == [(7, 1)]


@pytest.mark.parametrize(
    "command",
    ["query no_such_query --data d", "ingest price --data d --years 2020-2015"],
)
def test_rejects_invalid_arguments(command):
    with pytest.raises(SystemExit):
        build_parser().parse_args(command.split())
