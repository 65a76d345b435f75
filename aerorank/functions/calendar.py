"""Calendar and delay expressions over local wall-clock timestamps.

All inputs are ``timestamp_ntz``, so hours, dates and weekdays are read from
the wall clock without any time-zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerorank.functions import as_col

# Route labels join origin and destination with a right arrow.
ROUTE_ARROW = "→"


def parse_local_timestamp(c, fmt: str | None = None) -> Column:
    """Text to a local wall-clock timestamp; unparsable text gives NULL.

    Without ``fmt`` ISO text (``yyyy-MM-dd HH:mm:ss[.ffffff]``, a ``T``
    separator allowed) is read; other layouts need their pattern.
    """
    x = as_col(c).cast("string")
    if fmt is None:
        return x.try_cast("timestamp_ntz")
    return F.try_to_timestamp(x, F.lit(fmt)).cast("timestamp_ntz")


def minutes_between(start, end) -> Column:
    """Signed minutes from ``start`` to ``end`` with microsecond precision; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)).cast("double") / F.lit(60_000_000.0)


def hour_of(ts) -> Column:
    return F.hour(as_col(ts)).cast("int")


def weekday_of(ts) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(as_col(ts)).cast("int")


def month_of(ts) -> Column:
    return F.month(as_col(ts)).cast("int")


def date_of(ts) -> Column:
    return F.to_date(as_col(ts))


def year_month_of(ts) -> Column:
    """Year and month as text ``yyyy-MM``."""
    return F.date_format(as_col(ts), "yyyy-MM")


def red_eye(hour) -> Column:
    """1 for departures from 22:00 to 05:59, else 0 (NULL hour gives 0)."""
    h = as_col(hour)
    return F.when((h >= 22) | (h <= 5), F.lit(1)).otherwise(F.lit(0)).cast("int")


def bank_window(hour) -> Column:
    """1 for the morning bank (06-09), 2 for the evening bank (17-21), else 0."""
    h = as_col(hour)
    return (
        F.when(h.between(6, 9), F.lit(1))
        .when(h.between(17, 21), F.lit(2))
        .otherwise(F.lit(0))
        .cast("int")
    )


def route_label(dep, arr) -> Column:
    return F.concat(as_col(dep), F.lit(ROUTE_ARROW), as_col(arr))
