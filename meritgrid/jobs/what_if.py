"""Run a what-if analysis using only the export."""

from pyspark.sql import DataFrame, SparkSession

from meritgrid.assumptions import ANALYSIS_YEARS, DEFAULTS, Assumptions
from meritgrid.operators import counterfactual, scenarios, staging
from meritgrid.sources.export import read_analysis_hours


def what_if_from_export(
    spark: SparkSession,
    export_path: str,
    reduction_pct: float = 100,
    years: range = ANALYSIS_YEARS,
    assumptions: Assumptions = DEFAULTS,
) -> DataFrame:
    """Summarize an outage by year with ``scenarios.what_if``, using the given gas and CO2 ``assumptions``.

    Hourly replacement generation is recomputed from the exported spare hydro, so no raw or lookup table is read.
    """
    inputs = staging.with_calendar(
        counterfactual.model_inputs(read_analysis_hours(spark, export_path, years))
    )
    return scenarios.what_if(
        counterfactual.with_counterfactual(inputs, assumptions),
        reduction_pct,
        assumptions,
    )
