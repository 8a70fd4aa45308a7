"""Plans for landed reports: the file manifest, parsing and pre-load validation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meritgrid.datasets import DATASETS, DEMAND, GENERATION, PRICE, Dataset
from meritgrid.jobs.quarantine import quarantine_malformed_lines
from meritgrid.operators import manifest, parsing, validation
from meritgrid.operators.xml_reports import FUEL_NAMES
from meritgrid.sources.reports import reports_in_tables
from meritgrid.sources.scratch import ScratchFolder
from meritgrid.sources.tables import read_table


def _parse_reports(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> tuple[Dataset, DataFrame, DataFrame]:
    """Return the dataset, its landed reports and their records, as inputs to the parsing and validation operators."""
    files, read_lines = reports_in_tables(spark, data_dir, dataset)
    reports = manifest.get_landed_reports(dataset, files)
    return dataset, reports, parsing.parse_lines(dataset, reports, read_lines(reports))


def _validate_reports(
    spark: SparkSession, data_dir: str, dataset: Dataset
) -> DataFrame:
    return validation.validate(*_parse_reports(spark, data_dir, dataset)).drop(
        "landed_at", "first_hour", "last_hour"
    )


def reports_sql(dataset: Dataset) -> str:
    """Build SQL that selects a dataset's landed reports."""
    return f"""
SELECT DISTINCT report_id, grid_id, '{dataset.name}' AS dataset, landed_at,
       try_cast(file_name[-8:-5] AS SMALLINT) AS source_year
FROM report_files WHERE regexp_full_match(file_name, '{dataset.file_prefix}20(1[5-9]|2[0-5])[.]{dataset.file_format}')
"""


def _parse_int_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') THEN try_cast({text} AS INT) END"


def _parse_date_sql(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_cast({text} AS DATE) END"


def _tag_text_sql(tag: str) -> str:
    return f"string_split(string_split(xml, '<{tag}>')[2], '</{tag}>')[1]"


def _report_versions_sql(dataset: Dataset) -> str:
    return f"""
SELECT reports.*, coalesce(sum(coalesce(strlen(line_text), 0) + 1) FILTER (line_no IS NOT NULL), 0)::BIGINT AS bytes
FROM ({reports_sql(dataset)}) reports LEFT JOIN {dataset.lines_table} USING (report_id, grid_id) GROUP BY ALL
"""


REPORT_MANIFEST_SQL = f"""
SELECT grid_id, dataset, source_year, if(count(report_id) > 0, 'found', 'missing') AS status,
       count(report_id) AS file_count, last(report_id ORDER BY landed_at, report_id) AS latest_report_id,
       last(bytes ORDER BY landed_at, report_id) AS latest_bytes
FROM (
    SELECT *, unnest(range(2015, 2026))::SMALLINT AS source_year
    FROM (SELECT grid_id, unnest(['generation', 'demand', 'price']) AS dataset FROM grids)
) LEFT JOIN ({" UNION ALL ".join(map(_report_versions_sql, DATASETS))}) USING (grid_id, dataset, source_year)
GROUP BY grid_id, dataset, source_year
"""


def report_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed and missing annual reports for each grid and dataset."""
    lines_by_dataset = {
        dataset: read_table(spark, data_dir, dataset.lines_table)
        for dataset in DATASETS
    }
    grids = read_table(spark, data_dir, "grids")
    files = read_table(spark, data_dir, "report_files")
    return manifest.report_manifest(grids, files, lines_by_dataset)


# SQL has no XML parser, so this regex checks that a day is well-formed by matching the expected element nesting.
_DAY_PATTERN = (
    r"\s*<DailyData>(<Day>[^<]*</Day>|<HourlyData>(<Hour>[^<]*</Hour>|<FuelTotal>(<Fuel>[^<]*</Fuel>|<EnergyValue>"
    r"(<OutputQuality>[^<]*</OutputQuality>|<Output>[^<]*</Output>)*</EnergyValue>)*</FuelTotal>)*</HourlyData>)*"
    r"</DailyData>\s*"
)

_GENERATION_PARTS_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT *, regexp_replace(line_text, '<([A-Za-z]+)/>', '<\\1></\\1>', 'g') AS xml,
           {_tag_text_sql("Day")} AS day_text
    FROM xml_lines JOIN ({reports_sql(GENERATION)}) USING (report_id, grid_id) WHERE contains(line_text, '<DailyData')
), records AS MATERIALIZED (
    SELECT *, {_tag_text_sql("Hour")} AS hour_text
    FROM (
        SELECT report_id, line_no, generate_subscripts(parts, 1)::INT AS record_no, unnest(parts) AS xml
        FROM (SELECT report_id, line_no, string_split(xml, '<HourlyData>')[2:] AS parts FROM days)
    )
), entries AS MATERIALIZED (
    SELECT * EXCLUDE (xml), {_tag_text_sql("Fuel")} AS fuel, {_tag_text_sql("Output")} AS output,
           coalesce(fuel IN {FUEL_NAMES} AND output IS NOT NULL, false) AS counts
    FROM (
        SELECT report_id, line_no, record_no, generate_subscripts(parts, 1) AS entry_no, unnest(parts) AS xml
        FROM (SELECT *, string_split(xml, '<FuelTotal>')[2:] AS parts FROM records WHERE hour_text IS NOT NULL)
    )
), malformed AS MATERIALIZED (
    SELECT report_id, line_no FROM days WHERE NOT regexp_full_match(xml, '{_DAY_PATTERN}')
    UNION SELECT report_id, line_no FROM days WHERE {_parse_date_sql("day_text")} IS NULL
    UNION SELECT report_id, line_no FROM records WHERE hour_text IS NOT NULL AND {_parse_int_sql("hour_text")} IS NULL
    UNION SELECT report_id, line_no FROM entries WHERE counts AND {_parse_int_sql("output")} IS NULL
), sound_days AS (
    SELECT * EXCLUDE (xml, line_text) FROM days ANTI JOIN malformed USING (report_id, line_no)
)
"""

_LAST_OUTPUTS_SQL = ", ".join(
    f"coalesce(arg_max({_parse_int_sql('output')}, entry_no) FILTER (counts AND fuel = '{name}'), 0) AS {name.lower()}_mw"
    for name in FUEL_NAMES
)

PARSE_GENERATION_REPORTS_SQL = f"""
{_GENERATION_PARTS_SQL}
SELECT report_id, grid_id, line_no, record_no,
       {_parse_date_sql("day_text")} + to_hours({_parse_int_sql("hour_text")} - 1) AS datetime, {_LAST_OUTPUTS_SQL}, source_year
FROM sound_days JOIN records USING (report_id, line_no) LEFT JOIN entries USING (report_id, line_no, record_no)
WHERE hour_text IS NOT NULL GROUP BY ALL
"""


def parse_generation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten generation XML into one row per hourly record with six fuel columns."""
    return parsing.extract_hourly_records(
        *_parse_reports(spark, data_dir, GENERATION)
    ).drop("landed_at")


def _dated_lines_sql(dataset: Dataset) -> str:
    return f"""
SELECT *, {_parse_date_sql("fields[1]")} + to_hours({_parse_int_sql("fields[2]")} - 1) AS datetime
FROM (
    SELECT *, [trim(field, '"') FOR field IN regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1)] AS fields
    FROM csv_lines JOIN ({reports_sql(dataset)}) USING (report_id, grid_id) WHERE line_no > 4
) WHERE fields[1] <> ''
"""


DEMAND_LINES_SQL = f"""
SELECT *, {_parse_int_sql("fields[4]")} AS demand_mw, {_parse_int_sql("fields[3]")} AS market_demand_mw,
       len(fields) <> 4 OR datetime IS NULL OR demand_mw IS NULL OR market_demand_mw IS NULL AS is_malformed
FROM ({_dated_lines_sql(DEMAND)})
"""

PARSE_DEMAND_REPORTS_SQL = f"""
SELECT report_id, grid_id, line_no, datetime, demand_mw, market_demand_mw, source_year
FROM ({DEMAND_LINES_SQL}) WHERE NOT is_malformed
"""


def parse_demand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse demand report lines into typed hourly rows."""
    return parsing.extract_hourly_records(
        *_parse_reports(spark, data_dir, DEMAND)
    ).drop("landed_at")


PRICE_LINES_SQL = f"""
SELECT *, try_cast(replace(fields[3], ',', '') AS DECIMAL(10,4)) AS price, datetime IS NULL AS is_malformed
FROM ({_dated_lines_sql(PRICE)})
"""

PARSE_PRICE_REPORTS_SQL = f"""
SELECT report_id, grid_id, line_no, datetime, price, source_year FROM ({PRICE_LINES_SQL}) WHERE NOT is_malformed
"""


def parse_price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price report lines into typed hourly rows. Unparseable prices become null."""
    return parsing.extract_hourly_records(*_parse_reports(spark, data_dir, PRICE)).drop(
        "landed_at"
    )


VALIDATE_GENERATION_REPORTS_SQL = f"""
{_GENERATION_PARTS_SQL}, faults AS (
    SELECT report_id, count(*) AS bad_lines FROM malformed GROUP BY ALL
), hourless AS (
    SELECT report_id, count(*) AS skipped
    FROM sound_days JOIN records USING (report_id, line_no) WHERE hour_text IS NULL GROUP BY ALL
)
SELECT report_id, grid_id, source_year, count(datetime) AS row_count, coalesce(bad_lines, 0) AS malformed_lines,
       coalesce(skipped, 0) AS skipped_records,
       CASE WHEN bad_lines > 0 THEN 'malformed'
            WHEN row_count < 8352 THEN 'too_few_rows' ELSE 'accepted' END AS verdict,
       coalesce(bool_or(nuclear_mw <= 0), false) AS nuclear_warning,
       avg(nuclear_mw) AS avg_nuclear_mw, avg(hydro_mw) AS avg_hydro_mw, avg(gas_mw) AS avg_gas_mw
FROM ({reports_sql(GENERATION)})
LEFT JOIN ({PARSE_GENERATION_REPORTS_SQL}) USING (report_id, grid_id, source_year)
LEFT JOIN faults USING (report_id) LEFT JOIN hourless USING (report_id)
GROUP BY report_id, grid_id, source_year, bad_lines, skipped
"""


def validate_generation_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each generation report's validation result, warning flag and mean output."""
    return _validate_reports(spark, data_dir, GENERATION)


VALIDATE_DEMAND_REPORTS_SQL = f"""
SELECT report_id, grid_id, source_year, count(demand) AS row_count, count(*) FILTER (is_malformed) AS malformed_lines,
       CASE WHEN malformed_lines > 0 THEN 'malformed' WHEN row_count < 8352 THEN 'too_few_rows'
            WHEN bool_and(demand = 0) THEN 'all_zero' ELSE 'accepted' END AS verdict,
       verdict = 'accepted' AND bool_and(demand > 0) AS strict_pass,
       avg(demand) AS avg_demand_mw, min(demand) AS min_demand_mw, max(demand) AS max_demand_mw
FROM ({reports_sql(DEMAND)})
LEFT JOIN (SELECT report_id, is_malformed, if(is_malformed, NULL, demand_mw) AS demand FROM ({DEMAND_LINES_SQL}))
USING (report_id) GROUP BY report_id, grid_id, source_year
"""


def validate_demand_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each demand report's validation result, summary statistics and a strict check for non-positive demand."""
    return _validate_reports(spark, data_dir, DEMAND)


VALIDATE_PRICE_REPORTS_SQL = f"""
SELECT report_id, grid_id, source_year, count(*) FILTER (NOT is_malformed) AS row_count,
       count(*) FILTER (is_malformed) AS malformed_lines, row_count - count(price) AS null_prices,
       CASE WHEN malformed_lines > 0 THEN 'malformed'
            WHEN row_count < if(source_year = 2025, 2800, 8352) THEN 'too_few_rows' ELSE 'accepted' END AS verdict,
       coalesce(bool_or(price > 2000), false) AS high_warning, coalesce(bool_or(price < -200), false) AS low_warning,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM ({reports_sql(PRICE)})
LEFT JOIN (SELECT report_id, is_malformed, if(is_malformed, NULL, price) AS price FROM ({PRICE_LINES_SQL}))
USING (report_id) GROUP BY report_id, grid_id, source_year
"""


def validate_price_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each price report's validation result, out-of-range and null warnings, and summary statistics."""
    return _validate_reports(spark, data_dir, PRICE)


_QUARANTINED = "report_id, grid_id, dataset, source_year, line_no, line_text"

# The quarantine table without its free-text reason column.
MALFORMED_LINES_SQL = f"""
{_GENERATION_PARTS_SQL}
SELECT {_QUARANTINED} FROM days SEMI JOIN malformed USING (report_id, line_no)
UNION ALL SELECT {_QUARANTINED} FROM ({DEMAND_LINES_SQL}) WHERE is_malformed
UNION ALL SELECT {_QUARANTINED} FROM ({PRICE_LINES_SQL}) WHERE is_malformed
"""


def quarantine_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the malformed lines that cause reports to be rejected and return the quarantine table."""
    return quarantine_malformed_lines(
        partial(reports_in_tables, spark, data_dir),
        ScratchFolder(spark).child("quarantine").path,
    )


FUEL_ENTRY_AUDIT_SQL = f"""
{_GENERATION_PARTS_SQL}
SELECT report_id, grid_id, outcome, count(*) AS entries
FROM (
    SELECT report_id, grid_id,
           CASE WHEN fuel IS NULL THEN 'no_fuel' WHEN fuel NOT IN {FUEL_NAMES} THEN 'unknown_fuel'
                WHEN output IS NULL THEN 'no_output'
                WHEN entry_no < max(if(counts, entry_no, NULL)) OVER same_fuel THEN 'overridden'
                ELSE 'used' END AS outcome
    FROM sound_days JOIN entries USING (report_id, line_no)
    WINDOW same_fuel AS (PARTITION BY report_id, line_no, record_no, fuel)
) GROUP BY ALL
"""


def fuel_entry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fuel entries that the parser uses, overrides or silently ignores in each generation report."""
    files, read_lines = reports_in_tables(spark, data_dir, GENERATION)
    reports = manifest.get_landed_reports(GENERATION, files)
    return parsing.fuel_entry_audit(reports, read_lines(reports))


def approx_distinct_report_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct hours in each grid's demand and price reports to measure how much data is republished."""
    demand, price = (
        parsing.approx_count_distinct_hours(*_parse_reports(spark, data_dir, dataset))
        for dataset in (DEMAND, PRICE)
    )
    return demand.union(price)
