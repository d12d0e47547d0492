"""Date and time column functions.

Month and day boundaries of event times are computed in UTC from epoch microseconds,
so the results do not depend on the session time zone of whoever runs the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from papertrail.functions.patterns import DATE_TEXT

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Reads raw date text as a date; unreadable text becomes NULL.

    Accepted after trimming: ``YYYY-M-D``, ``YYYY-M`` (day 1) or ``YYYY`` (1 January),
    optionally followed by ``T`` or a space and anything. An impossible day such as
    ``2019-02-30`` gives NULL, as does any other layout (``DD/MM/YYYY``, empty text).
    One regular expression isolates the date part; the cast checks the calendar.
    """
    return F.nullif(F.regexp_extract(_col(text), DATE_TEXT, 1), F.lit("")).try_cast("date")


def month_of_date(d: Column | str) -> Column:
    """First day of the month of a date, still a date."""
    return F.trunc(_col(d), "month")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    )


def utc_midnight(d: Column | str) -> Column:
    """The instant of UTC midnight at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def month_of_timestamp(ts: Column | str) -> Column:
    """Start of the UTC calendar month of an instant, as a timestamp."""
    return utc_midnight(F.trunc(utc_date(ts), "month"))


def utc_month_date(ts: Column | str) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(utc_date(ts), "month")


def utc_year(ts: Column | str) -> Column:
    """UTC calendar year of an instant."""
    return F.year(utc_date(ts))
