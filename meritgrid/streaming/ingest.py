"""Ingest reports as they land, keeping the earliest landed record for each hour however late it arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meritgrid.assumptions import REPORT_YEARS
from meritgrid.jobs.ingest import load_reports
from meritgrid.jobs.parallel import run_concurrently
from meritgrid.operators.loading import Precedence
from meritgrid.operators.validation import DEFAULT_RULES, QualityRules
from meritgrid.sources.raw_table import RawTable
from meritgrid.sources.reports import Reports, reports_in_folder
from meritgrid.streaming.runner import start_foreach_batch


def start_ingest_stream(
    landing: Reports,
    table: RawTable,
    checkpoint: str,
    years: Sequence[int] = REPORT_YEARS,
    rules: QualityRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Validate each micro-batch of reports and append its new hours to the table as a single load.

    Loading is idempotent: the table's audit log tracks processed reports, so a replayed batch or a report that is
    listed twice adds no rows.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_reports(
            table,
            Reports(batch_df, landing.lines_of),
            years,
            Precedence.EARLIEST_LANDED,
            rules,
        )

    return start_foreach_batch(landing.files, process_batch, checkpoint, interval)


def watch_folder(
    folder: str,
    tables: Sequence[RawTable],
    checkpoint: str,
    grid_id: int | None = None,
    years: Sequence[int] = REPORT_YEARS,
    rules: QualityRules = DEFAULT_RULES,
    interval: str | None = None,
) -> StreamingQuery:
    """Load new and republished report files under a directory into their datasets' tables.

    A yearly report is republished under the same name, but Spark's file source processes each path only once. Each
    trigger therefore lists the directory and opens the files whose path and modification time are not yet in the
    table's audit log. The audit log tracks progress and is committed atomically with the hourly data.
    """
    spark = tables[0].spark

    def load_table(table: RawTable) -> None:
        reports = reports_in_folder(spark, folder, table.dataset, grid_id)
        load_reports(table, reports, years, Precedence.EARLIEST_FILE, rules)

    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return start_foreach_batch(
        trigger_df,
        lambda *_: run_concurrently(spark, load_table, tables),
        checkpoint,
        interval,
    )
