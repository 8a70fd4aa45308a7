"""Calendar arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone.

Spark's built-in ``year``, ``month`` and ``hour`` apply time zone rules even to TIMESTAMP_NTZ, which accounts for a
sixth of the cost of an hourly join. The equivalents here divide epoch seconds instead, and take a column name.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_start(day: Column, hour: Column) -> Column:
    """Return the start of a report hour: hour 1 is 00:00, hour 24 is 23:00, and hour 25 rolls into the next day."""
    return day.cast("timestamp_ntz") + F.make_dt_interval(hours=hour, mins=F.lit(-60))


def to_epoch_hour(timestamp_col: str) -> Column:
    """Convert a timestamp to hours since the Unix epoch, so consecutive hours differ by one."""
    return F.expr(f"unix_timestamp({timestamp_col}) DIV 3600")


def from_epoch_hour(epoch_hour: Column) -> Column:
    """Convert hours since the Unix epoch to a timestamp. Inverse of ``to_epoch_hour``."""
    return year_start(1970) + F.expr("INTERVAL 1 HOUR") * epoch_hour


def day_of(timestamp_col: str) -> Column:
    """Extract the date from a TIMESTAMP_NTZ column."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_timestamp({timestamp_col}) / 86400)))"
    )


def month_of(timestamp_col: str) -> Column:
    """Extract the calendar month (1 to 12)."""
    return F.month(day_of(timestamp_col))


def year_of(timestamp_col: str) -> Column:
    """Extract the calendar year."""
    return F.year(day_of(timestamp_col))


def truncate_to_month(timestamp_col: str) -> Column:
    """Truncate a timestamp to the start of its month."""
    return F.trunc(day_of(timestamp_col), "month").cast("timestamp_ntz")


def date_parts(timestamp_col: str) -> dict[str, Column]:
    """Extract the ``year``, ``month`` and ``hour`` (0 to 23)."""
    hour = F.pmod(to_epoch_hour(timestamp_col), F.lit(24)).cast("int")
    return {
        "year": year_of(timestamp_col),
        "month": month_of(timestamp_col),
        "hour": hour,
    }


def year_start(year: int) -> Column:
    """Return the timestamp at the start of a year."""
    return F.expr(f"TIMESTAMP_NTZ '{year:04d}-01-01'")


def load_timestamp() -> Column:
    """Return the current UTC time as a literal, so all tasks and retries of a load write the same timestamp."""
    return F.expr(f"TIMESTAMP_NTZ '{datetime.now(UTC).replace(tzinfo=None)}'")


def in_years(timestamp_col: str, years: range) -> Column:
    """Check whether a timestamp is in ``years``, using a range predicate that pushes down through joins to the scan."""
    return (F.col(timestamp_col) >= year_start(years.start)) & (
        F.col(timestamp_col) < year_start(years.stop)
    )


def years_between(first: Column, last: Column, bounds: range) -> Column:
    """Return an array of the years from ``first`` to ``last`` within ``bounds``, or null if there are none."""
    first = F.greatest(first, F.lit(bounds.start))
    last = F.least(last, F.lit(bounds.stop - 1))
    return F.when(first <= last, F.sequence(first, last))


def month_start(year: Column, month: Column) -> Column:
    """Return the first day of a month."""
    return F.make_date(year, month, F.lit(1))


def fractional_year(year: Column, month: Column) -> Column:
    """Convert a year and month to a fractional year: January 2020 is 2020.0 and July is 2020.5."""
    return year + (month - 1) / 12
