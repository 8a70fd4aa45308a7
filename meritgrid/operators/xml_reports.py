"""Parse XML generation reports, which contain one ``DailyData`` element per line.

Each day contains ``HourlyData`` records, and each record has a ``FuelTotal`` entry per fuel. An entry is usable if it
exactly matches one of the six fuel names and has an output. The last usable entry for each fuel takes precedence, and
a fuel with no usable entry defaults to 0.

Nearly every record is regular: it lists the six fuels in order, with plain integers. Before a line is parsed,
consecutive regular records are packed into a single attribute as a JSON array, which makes parsing several times
faster. Everything else is passed through to the XML parser, so the parser still decides whether a day is well formed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meritgrid.functions.fields import parse_day, parse_int
from meritgrid.functions.timestamps import hour_start
from meritgrid.schemas import FUEL_COLUMNS, FUELS, REPORT_KEY

DAY_TAG = "<DailyData"
FUEL_NAMES = [fuel.upper() for fuel in FUELS]

# Leaf elements are read as strings to distinguish missing values from malformed ones. The last three columns capture
# sibling elements of DailyData, text outside it, and unparseable lines.
LINE_SCHEMA = """
    DailyData ARRAY<STRUCT<
        Day: STRING,
        HourlyData: ARRAY<STRUCT<
            _packedHours: STRING,
            Hour: STRING,
            FuelTotal: ARRAY<STRUCT<Fuel: STRING, EnergyValue: STRUCT<Output: STRING>>>>>>>,
    xs_any STRING,
    _VALUE STRING,
    _corrupt_record STRING
"""

_NUMBER_PATTERN = r"(-?\d{1,9}+)"
_ENERGY_PATTERN = rf"<EnergyValue><OutputQuality>-?\d++</OutputQuality><Output>{_NUMBER_PATTERN}</Output></EnergyValue>"
_FUEL_ENTRIES_PATTERN = "".join(
    f"<FuelTotal><Fuel>{name}</Fuel>{_ENERGY_PATTERN}</FuelTotal>"
    for name in FUEL_NAMES
)
_REGULAR_RECORD_PATTERN = (
    f"<HourlyData><Hour>{_NUMBER_PATTERN}</Hour>{_FUEL_ENTRIES_PATTERN}</HourlyData>"
)
_PACK_START = '<HourlyData packedHours="['
_PACK_END = ']" packed=""/>'
_PACKED_JSON_OPTIONS = {"allowNumericLeadingZeros": "true"}

# Outside the root, XML allows only whitespace, comments and processing instructions, plus a leading declaration and
# DOCTYPE. A DOCTYPE with internal declarations is rejected to prevent entity expansion.
_XML_MISC_PATTERN = r"(?:[ \t\r\n]++|<!--(?s:.*?)-->|<\?(?s:.*?)\?>)*+"
_QUOTED_PATTERN = """(?:"[^"]*+"|'[^']*+')"""
_DECLARATION_PATTERN = rf"<\?xml\s++version\s*=\s*{_QUOTED_PATTERN}(?:\s++(?:encoding|standalone)\s*=\s*{_QUOTED_PATTERN}){{0,2}}\s*\?>"
_DOCTYPE_PATTERN = rf"<!DOCTYPE\s++[\w:.-]++(?:\s++(?:SYSTEM|PUBLIC\s++{_QUOTED_PATTERN})\s++{_QUOTED_PATTERN})?\s*+(?:\[\s*]\s*)?>"
_PROLOG_PATTERN = rf"\A(?:{_DECLARATION_PATTERN})?({_XML_MISC_PATTERN})(?:{_DOCTYPE_PATTERN})?({_XML_MISC_PATTERN})(?={DAY_TAG})"
_EPILOG_PATTERN = rf"</DailyData\s*>{_XML_MISC_PATTERN}\z"


def _parse_xml(line: Column) -> Column:
    # All injected XML names start with "packed", so escape existing occurrences of that word to avoid collisions.
    escaped = F.replace(line, F.lit("packed"), F.lit("packed_"))
    packed = F.regexp_replace(
        escaped,
        _REGULAR_RECORD_PATTERN,
        f"{_PACK_START}[$1,$2,$3,$4,$5,$6,$7]{_PACK_END}",
    )
    merged = F.replace(packed, F.lit(_PACK_END + _PACK_START), F.lit(","))
    # The parser stops at the end of the root element, so a wrapper is needed to detect trailing content. A line with
    # an invalid prolog or epilog does not get the wrapper's start or end tag, and therefore fails to parse.
    with_start_tag = F.regexp_replace(merged, _PROLOG_PATTERN, "<packedLine>$1$2")
    wrapped = F.regexp_replace(with_start_tag, _EPILOG_PATTERN, "$0</packedLine>")
    document = F.regexp_extract(wrapped, r"(?s)\A<packedLine>.*+", 0)
    return F.from_xml(document, LINE_SCHEMA, {"ignoreSurroundingSpaces": "false"})


def _get_entry_output(entry: Column) -> Column:
    return entry["EnergyValue"]["Output"]


def _has_fuel_name(entry: Column) -> Column:
    return entry["Fuel"].isNotNull()


def _is_known_fuel(entry: Column) -> Column:
    return entry["Fuel"].isin(FUEL_NAMES)


def _is_usable_entry(entry: Column) -> Column:
    return _is_known_fuel(entry) & _get_entry_output(entry).isNotNull()


def _build_record(numbers: Column, fault: Column, entries: Column) -> Column:
    """Build a struct of ``numbers`` (hour and six outputs), any parse error, and an irregular record's ``entries``."""
    return F.struct(
        numbers.alias("numbers"), fault.alias("fault"), entries.alias("entries")
    )


def _parse_irregular_record(element: Column) -> Column:
    hour = parse_int(element["Hour"])
    entries = F.coalesce(element["FuelTotal"], F.array())
    usable_entries = F.filter(entries, _is_usable_entry)

    def get_last_output(fuel: Column) -> Column:
        last_entry = F.try_element_at(
            F.filter(usable_entries, lambda entry: entry["Fuel"] == fuel), F.lit(-1)
        )
        return F.coalesce(_get_entry_output(last_entry).try_cast("int"), F.lit(0))

    numbers = F.concat(F.array(hour), F.transform(F.lit(FUEL_NAMES), get_last_output))
    has_invalid_output = F.exists(
        usable_entries, lambda entry: parse_int(_get_entry_output(entry)).isNull()
    )
    fault = F.when(hour.isNull(), "Hour is not an integer").when(
        has_invalid_output, "Output is not an integer"
    )
    return F.when(element["Hour"].isNotNull(), _build_record(numbers, fault, entries))


def _extract_records(element: Column) -> Column:
    """Extract the packed regular records, or the single irregular record, from an ``HourlyData`` element."""
    packed_hours = F.from_json(
        element["_packedHours"], "ARRAY<ARRAY<INT>>", _PACKED_JSON_OPTIONS
    )
    regular_records = F.transform(
        packed_hours,
        lambda numbers: _build_record(numbers, fault=F.lit(None), entries=F.lit(None)),
    )
    return F.coalesce(regular_records, F.array(_parse_irregular_record(element)))


def _parse_day_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``DailyData`` line into ``day``, ``records`` and ``fault``. Records with no hour are null."""
    element = F.get("DailyData", 0)
    no_extra_content_sql = r"xs_any IS NULL AND nvl(_VALUE, '') NOT RLIKE r'\S'"
    is_well_formed = F.expr(
        f"_corrupt_record IS NULL AND array_size(DailyData) <=> 1 AND {no_extra_content_sql}"
    )
    parsed_day = F.struct(
        is_well_formed.alias("well_formed"),
        parse_day(element["Day"]).alias("day"),
        F.flatten(F.transform(element["HourlyData"], _extract_records)).alias(
            "records"
        ),
    )
    fault = (
        F.when(~F.col("well_formed"), "not a well-formed DailyData element")
        .when(F.col("day").isNull(), "Day is missing or not a real yyyy-MM-dd date")
        .otherwise(F.array_min("records.fault"))
    )
    # Wrap each step in a generator to block predicate pushdown, which would re-evaluate the parsing expressions.
    return (
        lines.filter(F.col("line_text").contains(DAY_TAG))
        .select(*lines.columns, F.inline(F.array(_parse_xml(F.col("line_text")))))
        .select(*lines.columns, F.inline(F.array(parsed_day)))
        .withColumn("fault", fault)
    )


def generation_records(lines: DataFrame) -> DataFrame:
    """Return one row per hourly record and one per malformed line. See ``parsing.parse_lines``."""
    records = F.when(F.col("fault").isNull(), F.col("records.numbers")).otherwise(
        F.array(F.lit(None))
    )
    return (
        _parse_day_lines(lines)
        .select(
            *lines.columns,
            "day",
            "fault",
            F.posexplode(records).alias("position", "numbers"),
        )
        .select(
            *lines.columns,
            "fault",
            (F.col("position") + 1).alias("record_no"),
            hour_start(F.col("day"), F.get("numbers", 0)).alias("datetime"),
            *[
                F.get("numbers", position).alias(column)
                for position, column in enumerate(FUEL_COLUMNS, start=1)
            ],
        )
    )


def count_fuel_entry_outcomes(lines: DataFrame) -> DataFrame:
    """Count the fuel entries in each report's parsed hours by outcome: used, overridden, or ignored (by reason)."""
    entries = F.col("record.entries")
    named_count, known_count, usable_count = (
        F.array_size(F.filter(entries, predicate))
        for predicate in (_has_fuel_name, _is_known_fuel, _is_usable_entry)
    )
    used_count = F.array_size(
        F.array_distinct(F.filter(entries, _is_usable_entry)["Fuel"])
    )
    outcome_counts = {
        "no_fuel": F.array_size(entries) - named_count,
        "unknown_fuel": named_count - known_count,
        "no_output": known_count - usable_count,
        "overridden": usable_count - used_count,
        "used": F.coalesce(used_count, F.lit(len(FUELS))),
    }
    return (
        _parse_day_lines(lines)
        .filter(F.col("fault").isNull())
        .select(*REPORT_KEY, F.explode("records").alias("record"))
        .filter(F.col("record").isNotNull())
        .groupBy(REPORT_KEY)
        .agg(
            *[F.sum(count).alias(outcome) for outcome, count in outcome_counts.items()]
        )
        .unpivot(REPORT_KEY, list(outcome_counts), "outcome", "entries")
        .filter(F.col("entries") > 0)
    )
