"""Quarantine malformed lines so they can be reported to publishers for correction."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from meritgrid.assumptions import REPORT_YEARS
from meritgrid.datasets import DATASETS, Dataset
from meritgrid.operators.manifest import get_landed_reports
from meritgrid.operators.parsing import get_malformed_lines, parse_lines
from meritgrid.sources.reports import ReportSource
from meritgrid.sources.tables import replace_table


def quarantine_malformed_lines(
    source: ReportSource, path: str, years: Sequence[int] = REPORT_YEARS
) -> DataFrame:
    """Overwrite the quarantine table with the malformed lines of all landed reports, and return the written table."""

    def find_malformed_lines(dataset: Dataset) -> DataFrame:
        files, read_lines = source(dataset)
        reports = get_landed_reports(dataset, files, years)
        return get_malformed_lines(
            dataset, reports, parse_lines(dataset, reports, read_lines(reports))
        )

    lines = reduce(DataFrame.union, map(find_malformed_lines, DATASETS))
    replace_table(lines, path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)
