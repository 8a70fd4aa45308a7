"""Parsers for demand and price CSV reports: three preamble lines, a header, then rows starting with a date and hour."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.fields import split_csv_line, parse_day, parse_int, parse_price
from meritgrid.functions.timestamps import hour_start

HEADER_LINES = 4

# Maps field names to parsers, in column order. Price lines also have trailing forecast and reserve fields.
LineSchema = Mapping[str, Callable[[Column], Column]]
DEMAND_SCHEMA: LineSchema = {
    "day": parse_day,
    "hour": parse_int,
    "market_demand_mw": parse_int,
    "demand_mw": parse_int,
}
PRICE_SCHEMA: LineSchema = {"day": parse_day, "hour": parse_int, "price": parse_price}


def _parse_records(
    lines: DataFrame, schema: LineSchema, value_error: Column
) -> DataFrame:
    """Parse data lines into typed columns. ``value_error`` gives the error, if any, when day and hour are valid."""
    typed_cols = [
        parse(F.get("fields", position)).alias(name)
        for position, (name, parse) in enumerate(schema.items())
    ]
    day, hour = F.col("day"), F.col("hour")
    parse_error = (
        F.when(day.isNull(), "date is not a real yyyy-MM-dd date")
        .when(hour.isNull(), "hour is not an integer")
        .otherwise(value_error)
    )
    # Wrap each step in a generator to block predicate pushdown, which would re-evaluate the parsing expressions.
    return (
        lines.filter(F.col("line_no") > HEADER_LINES)
        .withColumn(
            "fields",
            F.explode(F.array(split_csv_line(F.col("line_text"), len(schema)))),
        )
        .filter(F.get("fields", 0) != "")
        .select("*", F.inline(F.array(F.struct(*typed_cols))))
        .withColumns(
            {
                "fault": parse_error,
                "datetime": F.when(parse_error.isNull(), hour_start(day, hour)),
            }
        )
        .drop("fields", "day", "hour")
    )


def demand_records(lines: DataFrame) -> DataFrame:
    """Parse one demand record per data line, requiring exactly four fields. See ``parsing.parse_lines``."""
    value_error = F.when(
        F.size("fields") != len(DEMAND_SCHEMA), "line does not have four fields"
    ).when(
        F.col("demand_mw").isNull() | F.col("market_demand_mw").isNull(),
        "demand is not an integer",
    )
    return _parse_records(lines, DEMAND_SCHEMA, value_error)


def price_records(lines: DataFrame) -> DataFrame:
    """Parse one price record per data line, ignoring extra fields. An unparseable price is null, not an error."""
    return _parse_records(lines, PRICE_SCHEMA, F.lit(None))
