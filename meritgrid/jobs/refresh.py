"""End-to-end refresh, from landed reports to the export that dashboards read."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from meritgrid.assumptions import REPORT_YEARS
from meritgrid.jobs.ingest import ingest_all
from meritgrid.jobs.marts import COUNTERFACTUAL, Marts
from meritgrid.jobs.parallel import run_concurrently
from meritgrid.sources.export import ExportStats, write_export
from meritgrid.sources.lookups import publish_lookup
from meritgrid.sources.reports import ReportSource


def refresh_all(
    source: ReportSource,
    lookups: Mapping[str, DataFrame],
    marts: Marts,
    export_path: str,
    years: Sequence[int] = REPORT_YEARS,
) -> ExportStats:
    """Ingest the three datasets into the marts' data directory, overwrite the lookups, rebuild the marts and export.

    Every stage is idempotent: it appends only missing data or fully overwrites its output. Rerun after an interruption.
    """
    spark, data_dir = marts.spark, marts.data_dir

    def load_lookup(name: str) -> None:
        publish_lookup(lookups[name], data_dir, name)
        marts.namespace.publish_view(name, data_dir, name)

    ingest_all(spark, source, data_dir, years)
    run_concurrently(spark, load_lookup, lookups)
    marts.build()
    return write_export(marts.read(COUNTERFACTUAL), export_path)
