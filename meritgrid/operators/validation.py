"""Data quality checks. Each version of a report is accepted or rejected in full before any of its rows are loaded.

Warnings are recorded but never cause a rejection. Profiling statistics cover the parsed rows regardless of the verdict.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.datasets import DEMAND, GENERATION, PRICE, Dataset
from meritgrid.functions.arithmetic import mean_price
from meritgrid.schemas import REPORT_KEY

ACCEPTED = "accepted"
_SUMMARY_COLUMNS = [
    *REPORT_KEY,
    "source_year",
    "landed_at",
    "first_hour",
    "last_hour",
    "row_count",
    "malformed_lines",
]


@dataclass(frozen=True)
class QualityRules:
    """Thresholds used to validate reports."""

    # 12 months of 29 days: tolerates gaps in a year, but not a missing month.
    min_rows: int = 8_352
    # The price series was retired at the end of April 2025.
    min_price_rows_by_year: Mapping[int, int] = field(
        default_factory=lambda: {2025: 2_800}
    )
    lowest_plausible_price: int = -200
    highest_plausible_price: int = 2_000
    # If true, reject a report with any zero or negative demand, rather than only an all-zero report.
    strict_demand: bool = False


DEFAULT_RULES = QualityRules()


def _summarize_reports(
    reports: DataFrame, records: DataFrame, conditions: dict[str, Column], *aggs: Column
) -> DataFrame:
    """Return one row per report, including empty reports, with a count of the records matching each condition."""
    conditions = {
        "row_count": F.col("datetime").isNotNull(),
        "malformed_lines": F.col("fault").isNotNull(),
        **conditions,
    }
    totals_df = records.groupBy(REPORT_KEY).agg(
        *[F.count_if(condition).alias(name) for name, condition in conditions.items()],
        F.min("datetime").alias("first_hour"),
        F.max("datetime").alias("last_hour"),
        *aggs,
    )
    metadata_df = reports.select(*REPORT_KEY, "source_year", "landed_at")
    return metadata_df.join(totals_df, REPORT_KEY, "left").fillna(0, list(conditions))


def _mask_malformed(column: str) -> Column:
    """Return the column with partially parsed values from malformed lines set to null."""
    return F.when(F.col("datetime").isNotNull(), F.col(column))


def _rejection_reason(min_rows: Column | int) -> Column:
    return F.when(F.col("malformed_lines") > 0, "malformed").when(
        F.col("row_count") < min_rows, "too_few_rows"
    )


def _null_to_false(condition: Column) -> Column:
    return F.coalesce(condition, F.lit(False))


def validate_generation(
    reports: DataFrame, records: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Reject malformed or incomplete reports, and warn about hours with no nuclear output."""
    mean_aggs = {
        f"avg_{column}": F.avg(column)
        for column in ("nuclear_mw", "hydro_mw", "gas_mw")
    }
    return _summarize_reports(
        reports,
        records,
        {"skipped_records": F.col("datetime").isNull() & F.col("fault").isNull()},
        F.min("nuclear_mw").alias("min_nuclear_mw"),
        *[agg.alias(name) for name, agg in mean_aggs.items()],
    ).select(
        *_SUMMARY_COLUMNS,
        "skipped_records",
        _rejection_reason(rules.min_rows).otherwise(ACCEPTED).alias("verdict"),
        _null_to_false(F.col("min_nuclear_mw") <= 0).alias("nuclear_warning"),
        *mean_aggs,
    )


def validate_demand(
    reports: DataFrame, records: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Reject malformed, incomplete or all-zero reports. ``strict_pass`` also requires all demand to be positive."""
    demand = _mask_malformed("demand_mw")
    min_demand = F.col("min_demand_mw")
    max_demand = F.col("max_demand_mw")
    verdict = (
        _rejection_reason(rules.min_rows)
        .when((min_demand == 0) & (max_demand == 0), "all_zero")
        .when((min_demand <= 0) & rules.strict_demand, "nonpositive_demand")
        .otherwise(ACCEPTED)
    )
    return _summarize_reports(
        reports,
        records,
        {},
        F.avg(demand).alias("avg_demand_mw"),
        F.min(demand).alias("min_demand_mw"),
        F.max(demand).alias("max_demand_mw"),
    ).select(
        *_SUMMARY_COLUMNS,
        verdict.alias("verdict"),
        _null_to_false((verdict == ACCEPTED) & (min_demand > 0)).alias("strict_pass"),
        "avg_demand_mw",
        min_demand,
        max_demand,
    )


def validate_price(
    reports: DataFrame, records: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Reject malformed or incomplete reports, count null prices, and warn about prices outside the plausible range."""
    min_rows = F.coalesce(
        *[
            F.when(F.col("source_year") == year, threshold)
            for year, threshold in rules.min_price_rows_by_year.items()
        ],
        F.lit(rules.min_rows),
    )
    price = _mask_malformed("price")
    return _summarize_reports(
        reports,
        records,
        {"null_prices": F.col("datetime").isNotNull() & F.col("price").isNull()},
        mean_price(price).alias("avg_price"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
    ).select(
        *_SUMMARY_COLUMNS,
        "null_prices",
        _rejection_reason(min_rows).otherwise(ACCEPTED).alias("verdict"),
        _null_to_false(F.col("max_price") > rules.highest_plausible_price).alias(
            "high_warning"
        ),
        _null_to_false(F.col("min_price") < rules.lowest_plausible_price).alias(
            "low_warning"
        ),
        "avg_price",
        "min_price",
        "max_price",
    )


_VALIDATORS = {
    GENERATION: validate_generation,
    DEMAND: validate_demand,
    PRICE: validate_price,
}


def validate(
    dataset: Dataset,
    reports: DataFrame,
    records: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per report with its ``verdict``, ``row_count``, time range, warnings and profiling statistics."""
    return _VALIDATORS[dataset](reports, records, rules)
