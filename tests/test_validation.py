from dataclasses import replace

from meritgrid.datasets import DEMAND, GENERATION, PRICE
from meritgrid.operators.validation import DEFAULT_RULES, validate
from tests.support import (
    RELAXED_ROW_COUNT_RULES,
    START,
    LandingBuilder,
    csv_line,
    day_xml,
    record_xml,
    regular_record_xml,
    rows,
)


def run_validation(spark, dataset, reports, *columns, rules=RELAXED_ROW_COUNT_RULES):
    """Validate reports given as ``(year, lines)`` pairs and return the selected columns for each."""
    landing = LandingBuilder()
    for year, lines in reports:
        landing.add(dataset, lines, year)
    results_df = validate(dataset, *landing.parsed(spark, dataset), rules)
    return [row[1:] for row in rows(results_df, "report_id", *columns)]


def test_min_row_count_is_inclusive_and_lower_for_last_price_year(spark):
    row_counts = [(2024, 8351), (2024, 8352), (2025, 2799), (2025, 2800), (2025, 0)]
    reports = [
        (year, [csv_line(START, "n/a")] * row_count) for year, row_count in row_counts
    ]
    assert run_validation(
        spark, PRICE, reports, "verdict", "null_prices", rules=DEFAULT_RULES
    ) == [
        ("too_few_rows", 8351),
        ("accepted", 8352),
        ("too_few_rows", 2799),
        ("accepted", 2800),
        ("too_few_rows", 0),
    ]


def test_out_of_range_prices_are_accepted_with_warning(spark):
    reports = [
        (2020, [csv_line(START, price_value)])
        for price_value in (2000, -200, 2000.0001, -200.0001)
    ]
    assert run_validation(
        spark, PRICE, reports, "verdict", "high_warning", "low_warning"
    ) == [
        ("accepted", False, False),
        ("accepted", False, False),
        ("accepted", True, False),
        ("accepted", False, True),
    ]


def test_rejects_all_zero_demand_by_default_and_nonpositive_demand_in_strict_mode(
    spark,
):
    reports = [
        (2020, [csv_line(START, 9, mw) for mw in demands])
        for demands in ([5, 7], [0, 8], [0, -2], [0, 0])
    ]
    # Synthetic malformed line: its demand value is parseable but must be excluded from the summary statistics.
    reports.append((2020, [csv_line(START, 9, 4), "Total,,9,1000"]))
    assert run_validation(
        spark, DEMAND, reports, "verdict", "strict_pass", "avg_demand_mw"
    ) == [
        ("accepted", True, 6),
        ("accepted", False, 4),
        ("accepted", False, -1),
        ("all_zero", False, 0),
        ("malformed", False, 4),
    ]
    strict_rules = replace(RELAXED_ROW_COUNT_RULES, strict_demand=True)
    assert run_validation(
        spark, DEMAND, reports[:2], "verdict", rules=strict_rules
    ) == [("accepted",), ("nonpositive_demand",)]


def test_accepts_reports_with_missing_hour_field_or_zero_nuclear_output(spark):
    days = [
        [regular_record_xml(1), record_xml(None, [])],
        [regular_record_xml(1), record_xml(2, [])],
    ]
    reports = [(2020, [day_xml("2020-01-01", *records)]) for records in days]
    assert run_validation(
        spark,
        GENERATION,
        reports,
        "verdict",
        "row_count",
        "skipped_records",
        "nuclear_warning",
    ) == [
        ("accepted", 1, 1, False),
        ("accepted", 2, 0, True),
    ]
