"""Test reading reports directly from files. All report files are synthetic."""

import os
import re
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from meritgrid.datasets import DEMAND
from meritgrid.operators.manifest import build_folder_manifest
from meritgrid.sources.reports import list_report_files, reports_in_folder
from tests.support import (
    CSV_PREAMBLE,
    csv_line,
    make_hourly_timestamps,
    rows,
    collect_stage_metrics,
    write_report,
)


def test_reads_only_selected_files_and_preserves_line_order(spark, tmp_path):
    lines = [csv_line(ts, 20, i) for i, ts in enumerate(make_hourly_timestamps(5000))]
    lines[70] = ""
    write_report(
        tmp_path / "grid_id=3" / "issue [1] + 50% é", DEMAND, lines, newline="\r\n"
    )
    write_report(tmp_path / "grid_id=4", DEMAND, lines)
    write_report(tmp_path, DEMAND, lines[:1])
    files_df, read_lines = reports_in_folder(spark, tmp_path, DEMAND, grid_id=8)
    selected_df = files_df.filter("grid_id <> 4")
    lines_df = read_lines(selected_df)
    assert len(lines_df.inputFiles()) == 2
    assert rows(
        lines_df.join(selected_df, ["report_id", "grid_id"]),
        "grid_id",
        "line_no",
        "line_text",
    ) == [
        *[
            (3, line_no, line)
            for line_no, line in enumerate([*CSV_PREAMBLE, *lines, ""], 1)
        ],
        *[
            (8, line_no, line)
            for line_no, line in enumerate([*CSV_PREAMBLE, lines[0], ""], 1)
        ],
    ]


def test_folder_manifest_includes_empty_files_and_grids_with_only_unmatched_files(
    spark, tmp_path
):
    folder = tmp_path / "landed + more"
    files = {
        "grid_id=7/PUB_Demand_2020.csv": "",
        "grid_id=7/PUB_Demand_2021.csv": "é",
        "grid_id=8/.a": "",
        "notes": "",
    }
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)
        os.utime(folder / name, (86_400, 86_400))
    manifest_df = build_folder_manifest(
        list_report_files(spark, folder), range(2020, 2023)
    )
    counts = rows(manifest_df.groupBy("grid_id", "status").count())
    assert counts == [(7, "found", 2), (7, "missing", 7), (8, "missing", 9)]
    assert rows(
        manifest_df.dropna(), "dataset", "file_path", "size_bytes", "modified_at"
    ) == [
        ("demand", "grid_id=7/PUB_Demand_2020.csv", 0, datetime(1970, 1, 2)),
        ("demand", "grid_id=7/PUB_Demand_2021.csv", 2, datetime(1970, 1, 2)),
    ]


def test_listing_many_folders_and_files_uses_few_tasks(spark, tmp_path):
    for grid_id in range(60):
        write_report(tmp_path / f"grid_id={grid_id}", DEMAND, [])

    def list_all_files():
        files_df, read_lines = reports_in_folder(spark, tmp_path, DEMAND)
        assert len(read_lines(files_df).inputFiles()) == 60

    assert (
        max(stage.numTasks() for stage in collect_stage_metrics(spark, list_all_files))
        < 20
    )


def test_file_without_grid_id_raises(spark, tmp_path):
    write_report(tmp_path, DEMAND, [])
    with pytest.raises(SparkRuntimeException, match="No grid_id"):
        reports_in_folder(spark, tmp_path, DEMAND).files.collect()
