"""Parse report fields into typed values. Invalid input returns null, so a malformed field never fails a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meritgrid.schemas import PRICE_TYPE

_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d{1,3})? *\z"

# Match a comma and capture the next field: the contents of a fully quoted field, or everything up to the next comma.
_CSV_FIELD_PATTERN = r',"?((?<=")(?:[^"]|"")*+(?=" *(?:,|\z))|(?<=,)[^,]*)'


def parse_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_price(text: Column) -> Column:
    """Parse a finite price, stripping thousands separators and rounding to four places with ties away from zero."""
    cleaned = F.replace(text, F.lit(","))
    return F.when(cleaned.rlike(_NUMBER_PATTERN), cleaned.try_cast(PRICE_TYPE))


def split_csv_line(line: Column, num_fields: int) -> Column:
    """Split a CSV line into its first ``num_fields`` fields, plus at least one extra element if more fields follow.

    Enclosing quotes are stripped. The more expensive regex runs only on lines that contain a quote.
    """
    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CSV_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), quoted_fields).otherwise(
        F.split(line, ",", num_fields + 1)
    )
