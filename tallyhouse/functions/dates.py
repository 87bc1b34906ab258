"""Date expressions for ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0, tzinfo=None)


def timestamp_sql(timestamp: datetime) -> str:
    """Return a ``TIMESTAMP_NTZ`` SQL literal. ``F.lit`` would apply the system time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def start_of_day(timestamp: Column | str) -> Column:
    """Truncate to midnight. Avoids ``date_trunc``, which returns a timezone-aware timestamp."""
    return F.to_date(timestamp).cast("timestamp_ntz")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, a cheaper grouping key than a month string."""
    return F.trunc(F.to_date(timestamp), "month")


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def days_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(F.to_date(end), F.to_date(start))


def age_in_years(birth_date: Column | str, as_of: date) -> Column:
    """Return age as the ``as_of`` year minus the birth year, ignoring month and day."""
    return as_of.year - F.year(birth_date)
