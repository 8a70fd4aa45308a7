"""Helpers for building test tables and reports and comparing results with SQL. All report text is synthetic."""

import math
import uuid
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema

from meritgrid.operators.manifest import get_landed_reports
from meritgrid.operators.parsing import parse_lines
from meritgrid.operators.validation import QualityRules
from meritgrid.schemas import FUELS, TABLES
from meritgrid.sources.reports import Reports

HOUR = timedelta(hours=1)
START = datetime(2020, 1, 1)
LANDED_AT = datetime(2025, 6, 1)
RELAXED_ROW_COUNT_RULES = QualityRules(min_rows=1, min_price_rows_by_year={})
CSV_PREAMBLE = [
    "\\\\Made-up report,,,",
    "\\\\Created for a test,,,",
    "\\\\,,,",
    "Date,Hour,First,Second",
]


def make_hourly_timestamps(count, start=START, step=1):
    return [start + HOUR * step * i for i in range(count)]


def make_generation_row(at, grid=1, **fuels):
    return (grid, at, *(fuels.get(fuel, 0) for fuel in FUELS), at.year, None)


def demand(at, mw, grid=1):
    return (grid, at, mw, mw + 100, at.year, None)


def price(at, dollars, grid=1):
    return (grid, at, None if dollars is None else Decimal(str(dollars)), at.year, None)


def make_arrow_table(schema, rows):
    arrow_schema = to_arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark, table_name, rows):
    """Create a DataFrame from rows using the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(TABLES[table_name], rows), TABLES[table_name]
    )


def append_parquet_file(data_dir, table_name, rows):
    """Append rows to a table in ``data_dir`` as a single Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLES[table_name], rows),
        table_dir / f"part-{uuid.uuid4().hex}.parquet",
    )


def make_data_dir(path, **tables):
    """Create a data directory with the given rows, writing all other tables empty."""
    for table_name in TABLES:
        append_parquet_file(path, table_name, tables.get(table_name, []))
    return str(path)


def entry_xml(fuel, output):
    fuel_element = "" if fuel is None else f"<Fuel>{fuel}</Fuel>"
    output_element = "" if output is None else f"<Output>{output}</Output>"
    return f"<FuelTotal>{fuel_element}<EnergyValue><OutputQuality>0</OutputQuality>{output_element}</EnergyValue></FuelTotal>"


def record_xml(hour, entries):
    hour_element = "" if hour is None else f"<Hour>{hour}</Hour>"
    return f"<HourlyData>{hour_element}{''.join(entry_xml(*entry) for entry in entries)}</HourlyData>"


def regular_record_xml(hour, outputs=(1, 2, 3, 4, 5, 6)):
    return record_xml(hour, zip([fuel.upper() for fuel in FUELS], outputs, strict=True))


def day_xml(day, *records):
    return f"<DailyData><Day>{day}</Day>{''.join(records)}</DailyData>"


def csv_line(at, *values):
    return ",".join(map(str, [at.date(), at.hour + 1, *values]))


def write_report(report_dir, dataset, lines, year=2020, newline="\n"):
    """Write a report file, adding the CSV preamble or the enclosing XML elements."""
    xml_lines = [
        '<?xml version="1.0"?>',
        '<Document xmlns="urn:example">',
        "<DocBody>",
        *lines,
        "</DocBody></Document>",
    ]
    path = Path(report_dir) / f"{dataset.file_prefix}{year}.{dataset.file_format}"
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(
            [*CSV_PREAMBLE, *lines] if dataset.file_format == "csv" else xml_lines
        )
        + "\n",
        newline=newline,
    )
    return path


class LandingBuilder:
    """Builds ``report_files``, ``xml_lines`` and ``csv_lines`` rows for test reports."""

    def __init__(self):
        self.tables = {"report_files": [], "xml_lines": [], "csv_lines": []}

    def add(
        self,
        dataset,
        lines,
        year=2020,
        grid=1,
        landed=LANDED_AT,
        report_id=None,
        name=None,
    ):
        """Add a report and return its ID. Non-empty CSV reports get a preamble."""
        report_id = report_id or len(self.tables["report_files"]) + 1
        name = name or f"{dataset.file_prefix}{year}.{dataset.file_format}"
        report_lines = (
            [*CSV_PREAMBLE, *lines] if lines and dataset.file_format == "csv" else lines
        )
        self.tables["report_files"].append((report_id, grid, name, landed))
        self.tables[dataset.lines_table] += [
            (report_id, grid, line_no, line)
            for line_no, line in enumerate(report_lines, 1)
        ]
        return report_id

    def reports(self, spark, dataset):
        files_df, lines_df = (
            make_df(spark, table_name, self.tables[table_name])
            for table_name in ("report_files", dataset.lines_table)
        )
        return Reports(files_df, lambda _: lines_df)

    def parsed(self, spark, dataset):
        """Return the landed reports and their parsed records."""
        files_df, read_lines = self.reports(spark, dataset)
        reports_df = get_landed_reports(dataset, files_df)
        return reports_df, parse_lines(dataset, reports_df, read_lines(reports_df))


def _to_sorted_rows(table):
    sort_keys = [
        column.name for column in table.schema if not pa.types.is_floating(column.type)
    ]
    sorted_table = (
        table.sort_by([(name, "ascending") for name in sort_keys])
        if sort_keys
        else table
    )
    return list(
        zip(*(column.to_pylist() for column in sorted_table.columns), strict=True)
    )


def rows(df, *columns):
    """Collect a DataFrame as tuples, sorted by its non-floating-point columns."""
    return _to_sorted_rows((df.select(*columns) if columns else df).toArrow())


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return connection.sql(sql).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, within floating-point tolerance."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_rows(actual), _to_sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def assert_matches_sql(df, sql, data_dir):
    assert_tables_equal(df.toArrow(), run_sql(sql, data_dir))


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def count_rows_per_file(root_dir):
    """Return the row count of each Parquet part file under ``root_dir``."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(root_dir).rglob("part-*.parquet")
    }


def count_scanned_rows(df, table_name):
    """Execute a DataFrame and return the number of rows scanned from the named table."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif (
            node.nodeName().startswith("Scan parquet")
            and table_name in node.relation().location().rootPaths().toString()
        ):
            total += node.metrics().apply("numOutputRows").value()
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    return total


def collect_stage_metrics(spark, action):
    """Call ``action`` and return the metrics of the Spark stages it ran."""
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    status_store, stages = context.statusStore(), {}
    for job in jobs:
        for stage_id in job.stageIds:
            # In a long-running session, the status store evicts skipped stages first, even recent ones.
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        completed_tasks = sum(
            stages[stage_id].numCompleteTasks()
            for stage_id in job.stageIds
            if stage_id in stages
        )
        assert (
            completed_tasks >= status_store.job(job.jobId).numCompletedTasks()
        ), "The metrics of a stage that ran are missing"
    return list(stages.values())


def count_shuffled_rows(spark, action):
    """Call ``action`` and return the number of shuffle records it wrote."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__):
    raise SimulatedCrash
