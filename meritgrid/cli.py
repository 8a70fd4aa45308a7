"""Load hourly grid reports, build the no-nuclear counterfactual, and publish or query the results."""

import argparse
import logging
from argparse import ArgumentParser
from argparse import Namespace as Arguments
from collections.abc import Callable, Sequence
from dataclasses import fields
from functools import partial
from inspect import signature

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meritgrid.assumptions import ANALYSIS_YEARS, REPORT_YEARS, Assumptions
from meritgrid.datasets import DATASETS, Dataset
from meritgrid.jobs.dashboard import publish_dashboard
from meritgrid.jobs.database import export_from_database, load_into_database
from meritgrid.jobs.ingest import ingest
from meritgrid.jobs.marts import COUNTERFACTUAL, FACT_SCHEMAS, Marts
from meritgrid.jobs.quarantine import quarantine_malformed_lines
from meritgrid.jobs.refresh import refresh_all
from meritgrid.operators.manifest import build_folder_manifest
from meritgrid.operators.ordering import sort_by_grid_and_period
from meritgrid.plans.index import discover_queries
from meritgrid.plans.inputs import Study
from meritgrid.schemas import FACT_COUNTERFACTUAL, LOOKUPS
from meritgrid.session import build_session
from meritgrid.sources import lookups
from meritgrid.sources.catalog import Namespace
from meritgrid.sources.database import URL_VARIABLE, Database
from meritgrid.sources.export import write_export
from meritgrid.sources.partitioned_table import PartitionedTable
from meritgrid.sources.raw_table import RawTable
from meritgrid.sources.reports import (
    ReportSource,
    list_report_files,
    reports_in_folder,
    reports_in_tables,
)
from meritgrid.sources.tables import read_table, stream_table
from meritgrid.streaming.counterfactual import start_counterfactual_stream
from meritgrid.streaming.ingest import start_ingest_stream, watch_folder
from meritgrid.streaming.monthly_impact import (
    MONTHLY_TOTALS,
    start_monthly_impact_stream,
)
from meritgrid.streaming.prices import (
    SURPLUS_EPISODES,
    start_price_warning_stream,
    start_surplus_episode_stream,
)

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}


def _get_report_source(
    spark: SparkSession, args: Arguments, follow: bool = False
) -> ReportSource:
    if args.reports:
        return partial(reports_in_folder, spark, args.reports, grid_id=args.grid_id)
    return partial(
        reports_in_tables, spark, args.report_tables or args.data, follow=follow
    )


def _get_marts(spark: SparkSession, args: Arguments) -> Marts:
    return Marts(
        args.data, Namespace(spark, args.namespace, f"{args.data}/{args.namespace}")
    )


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.to:
        result.write.parquet(args.to)
    else:
        sort_by_grid_and_period(result).show(args.rows, truncate=False)


def _get_selected_datasets(args: Arguments) -> Sequence[Dataset]:
    return DATASETS if args.dataset == "all" else [_DATASETS_BY_NAME[args.dataset]]


def _adopt(spark: SparkSession, args: Arguments) -> None:
    """Start the raw tables from the hours stored in another data folder."""
    for dataset in DATASETS:
        RawTable(spark, args.data, dataset).start_from(
            read_table(spark, args.history, dataset.raw_table)
        )


def _manifest(spark: SparkSession, args: Arguments) -> None:
    """List the yearly reports that lie in a folder for each grid and dataset, and those that are missing."""
    _write_or_show(
        build_folder_manifest(
            list_report_files(spark, args.reports, args.grid_id), args.years
        ),
        args,
    )


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Validate landed reports and load their new hours."""
    if args.database_table and args.dataset == "all":
        raise SystemExit("A database table holds one dataset")
    for dataset in _get_selected_datasets(args):
        landed = _get_report_source(spark, args)(dataset)
        if args.database_table:
            audit = load_into_database(
                dataset,
                landed,
                Database.from_environment(),
                args.database_table,
                args.years,
            )
        else:
            table = RawTable(spark, args.data, dataset)
            before = table.last_load()
            if not ingest(landed, table, args.years).new_reports:
                continue
            audit = table.audit().filter(F.col("load_id") > before)
        counts = [
            F.sum(name).alias(name)
            for name in ("rows_inserted", "skipped_stored", "skipped_repeated")
        ]
        audit.groupBy("dataset", "verdict").agg(
            F.count("*").alias("reports"), *counts
        ).show()


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Rewrite each raw table's loads and their audits as one load of few files."""
    for dataset in DATASETS:
        for path in RawTable(spark, args.data, dataset).compact():
            print(f"No longer read, and yours to delete: {path}")


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Write the malformed lines of the landed reports to a table."""
    lines = quarantine_malformed_lines(
        _get_report_source(spark, args), args.to, args.years
    )
    lines.groupBy("dataset", "reason").count().show(truncate=False)


def _load_lookup(spark: SparkSession, args: Arguments) -> None:
    """Replace a lookup table with the rows of a CSV file."""
    lookups.load_lookup(spark, args.csv, args.data, args.name, args.grid_id)


def _default_lookups(spark: SparkSession, args: Arguments) -> None:
    """Write the built-in lookups that the data folder lacks, for all its grids."""
    lookups.publish_missing_defaults(spark, args.data, args.grid_id)


def _build_marts(spark: SparkSession, args: Arguments) -> None:
    """Publish the staging views and rebuild the fact tables, or merge only what was loaded since."""
    marts = _get_marts(spark, args)
    if not args.incremental:
        marts.build()
        return
    marts.publish_views()
    for name in FACT_SCHEMAS:
        marts.refresh(name).groupBy(
            F.lit(name).alias("table"), "change_kind"
        ).count().show()


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export the counterfactual table to Parquet, replacing the last export."""
    if args.database_table:
        export_from_database(
            spark, Database.from_environment(), args.database_table, args.to
        )
    else:
        write_export(_get_marts(spark, args).read(COUNTERFACTUAL), args.to)


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Ingest all three datasets, load lookups, rebuild the marts and export."""
    tables = {
        name: lookups.read_lookup_csv(spark, path, name, args.grid_id)
        for name, path in args.lookup
    }
    refresh_all(
        _get_report_source(spark, args),
        tables,
        _get_marts(spark, args),
        args.to,
        args.years,
    )


def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Write the dashboard tables from an export."""
    deflators, settings = (
        read_table(spark, args.data, name) for name in ("cpi_deflators", "scenarios")
    )
    publish_dashboard(spark, args.export, args.to, deflators, settings)


def _stream_ingest(spark: SparkSession, args: Arguments) -> None:
    """Load reports as they land, and again whenever a file is republished."""
    tables = [
        RawTable(spark, args.data, dataset) for dataset in _get_selected_datasets(args)
    ]
    settings = {
        "checkpoint": args.checkpoint,
        "years": args.years,
        "interval": args.interval,
    }
    if args.reports:
        stream = watch_folder(args.reports, tables, grid_id=args.grid_id, **settings)
    elif args.dataset == "all":
        raise SystemExit("Report tables are followed one dataset at a time")
    else:
        stream = start_ingest_stream(
            _get_report_source(spark, args, follow=True)(tables[0].dataset),
            tables[0],
            **settings,
        )
    stream.awaitTermination()


def _start_stream(spark: SparkSession, args: Arguments) -> StreamingQuery:
    table = partial(PartitionedTable, spark, args.to)
    progress = {"checkpoint": args.checkpoint, "interval": args.interval}
    if args.result == "counterfactual":
        return start_counterfactual_stream(
            args.data, table(FACT_COUNTERFACTUAL), **progress
        )
    if args.result == "monthly-impact":
        return start_monthly_impact_stream(args.data, table(MONTHLY_TOTALS), **progress)
    prices = stream_table(spark, args.data, "raw_price", checkpoint=args.checkpoint)
    if args.result == "surplus-episodes":
        return start_surplus_episode_stream(prices, table(SURPLUS_EPISODES), **progress)
    return start_price_warning_stream(prices, args.to, **progress)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a result table current as hours are loaded."""
    _start_stream(spark, args).awaitTermination()


def _build_study(spark: SparkSession, args: Arguments) -> Study | None:
    """The study that the options describe; None if they leave everything as usual."""
    changed = {
        f.name: value
        for f in fields(Assumptions)
        if (value := getattr(args, f.name)) is not None
    }
    years = args.years or ANALYSIS_YEARS
    assumptions = Assumptions(**changed)
    if args.export:
        return Study.of_export(spark, args.export, years, assumptions)
    if args.namespace:
        return Study(years, assumptions, _get_marts(spark, args).read(COUNTERFACTUAL))
    return Study(years, assumptions) if args.years or changed else None


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a named query, and show its first rows or write all of them."""
    run = discover_queries()[args.name].run
    options = {"study": _build_study(spark, args), "reduction_pct": args.reduction_pct}
    given = {name: value for name, value in options.items() if value is not None}
    if not set(given) <= set(signature(run).parameters):
        raise SystemExit(f"{args.name} does not take these options")
    _write_or_show(run(spark, args.data, **given), args)


def _year_range(text: str) -> range:
    first, _, last = text.partition("-")
    years = range(int(first), int(last or first) + 1)
    if not years:
        raise argparse.ArgumentTypeError(f"{text} holds no years")
    return years


def _build_parent_parser(*options: tuple[str, dict]) -> ArgumentParser:
    group = ArgumentParser(add_help=False)
    for flag, settings in options:
        group.add_argument(flag, **settings)
    return group


def build_parser() -> ArgumentParser:
    """The command line. Each command's ``run`` is the function that carries it out."""
    data = _build_parent_parser(
        (
            "--data",
            {
                "required": True,
                "help": "the data folder, with a <name>.parquet for each table",
            },
        )
    )
    dataset = _build_parent_parser(
        ("dataset", {"choices": [*_DATASETS_BY_NAME, "all"]})
    )
    target = _build_parent_parser(
        ("--to", {"required": True, "help": "where to write"})
    )
    namespace = _build_parent_parser(
        (
            "--namespace",
            {"default": "marts", "help": "the catalog namespace of the marts"},
        )
    )
    database = _build_parent_parser(
        (
            "--database-table",
            {"help": f"use this table of the database at ${URL_VARIABLE}"},
        )
    )
    selection = [
        ("--grid-id", {"type": int, "help": "the grid of files that do not name one"}),
        (
            "--years",
            {
                "type": _year_range,
                "default": REPORT_YEARS,
                "help": "such as 2024 or 2015-2025",
            },
        ),
    ]
    landing = _build_parent_parser(
        ("--reports", {"help": "a folder of XML and CSV report files"}),
        (
            "--report-tables",
            {"help": "or a data folder with the reports as tables (default: --data)"},
        ),
        *selection,
    )
    delivery = _build_parent_parser(
        ("--to", {"help": "write the result to this new Parquet folder"}),
        ("--rows", {"type": int, "default": 20, "help": "or show this many rows"}),
    )
    study = _build_parent_parser(
        (
            "--years",
            {"type": _year_range, "help": "the years to analyse (default: 2015-2024)"},
        ),
        (
            "--export",
            {"help": "read the hours from this export and not from the raw tables"},
        ),
        ("--namespace", {"help": "or from the built marts of this namespace"}),
        (
            "--reduction-pct",
            {
                "type": float,
                "help": "the nuclear output lost, for what_if and scenario_hours",
            },
        ),
        *[
            (
                f"--{f.name.replace('_', '-')}",
                {"type": f.type, "metavar": str(f.default)},
            )
            for f in fields(Assumptions)
        ],
    )
    progress = _build_parent_parser(
        (
            "--checkpoint",
            {"required": True, "help": "where the stream saves its progress"},
        ),
        (
            "--interval",
            {
                "help": "such as '10 minutes'; without it, take what has arrived and stop"
            },
        ),
    )

    parser = ArgumentParser(prog="meritgrid", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Arguments], None],
        *parents: ArgumentParser,
        **details,
    ) -> ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary, **details
        )
        added.set_defaults(run=run)
        return added

    command(_adopt, data).add_argument(
        "--history", required=True, help="the data folder to copy from"
    )
    command(_manifest, _build_parent_parser(*selection), delivery).add_argument(
        "reports", help="a folder of report files"
    )
    command(_ingest, data, dataset, landing, database)
    command(_compact, data)
    command(_quarantine, data, landing, target)
    lookup = command(_load_lookup, data)
    lookup.add_argument("name", choices=LOOKUPS)
    lookup.add_argument("csv")
    lookup.add_argument(
        "--grid-id", type=int, help="the grid of a file without that column"
    )
    command(_default_lookups, data).add_argument(
        "--grid-id", type=int, help="a grid that has not been loaded yet"
    )
    command(_build_marts, data, namespace).add_argument(
        "--incremental", action="store_true"
    )
    command(_export, data, namespace, database, target)
    refresh = command(_refresh, data, landing, namespace, target)
    refresh.add_argument(
        "--lookup", nargs=2, action="append", default=[], metavar=("NAME", "CSV")
    )
    command(_dashboard, data, target).add_argument("--export", required=True)
    command(_stream_ingest, data, dataset, landing, progress)
    stream = command(_stream, data, target, progress)
    stream.add_argument(
        "result",
        choices=[
            "counterfactual",
            "monthly-impact",
            "price-warnings",
            "surplus-episodes",
        ],
    )

    queries = discover_queries()
    listing = "\n".join(
        f"  {name:30} {query.run.__doc__}" for name, query in queries.items()
    )
    details = {
        "epilog": f"queries:\n{listing}",
        "formatter_class": argparse.RawDescriptionHelpFormatter,
    }
    command(_query, data, study, delivery, **details).add_argument(
        "name", choices=queries, metavar="name"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the active Spark session or a new one."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("meritgrid").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
