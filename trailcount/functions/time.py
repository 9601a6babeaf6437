"""Time rules: the feed's fixed start-date format, run stamps, periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exactly yyyy-MM-ddTHH:mm:ssZ with zero-padded fields.
_START_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def parse_start_date(text: Column) -> Column:
    """TIMESTAMP_NTZ of the written clock time when the text is exactly
    yyyy-MM-ddTHH:mm:ssZ and a valid calendar time, else NULL.

    The Z is not applied as a shift.  The cast from text to TIMESTAMP_NTZ does
    not depend on the session time zone.
    """
    clock = F.concat(F.substring(text, 1, 10), F.lit(" "), F.substring(text, 12, 8))
    return F.when(text.rlike(_START_DATE_RE), clock.try_cast("timestamp_ntz"))


def is_start_date_text(text: Column) -> Column:
    return text.rlike(_START_DATE_RE)


def format_timestamp(ts: Column) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss', any fraction dropped."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def month_start(ts: Column) -> Column:
    """First day of the month of a timestamp, as DATE."""
    return F.trunc(ts.cast("date"), "month")


def year_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "year")


def period_label(period: Column, grain: str) -> Column:
    """'yyyy-MM' for months, 'yyyy' for years."""
    return F.date_format(period, "yyyy-MM" if grain == "month" else "yyyy")


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from start to end (both TIMESTAMP_NTZ)."""
    return F.timestamp_diff("SECOND", start, end)


def ntz_literal(value: dt.datetime | str | None) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime or 'yyyy-MM-dd HH:mm:ss[.f]' text."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
