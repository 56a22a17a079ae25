"""Time expressions.

Timestamps in the raw tables are instants. Local calendar dates are taken in an
explicit time zone, independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def local_date(ts, tz: str) -> Column:
    """Calendar date of instant ``ts`` in time zone ``tz``."""
    return F.to_date(F.convert_timezone(F.current_timezone(), F.lit(tz), _col(ts)))


def local_time(ts, tz: str) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) of instant ``ts`` in time zone ``tz``."""
    return F.convert_timezone(F.current_timezone(), F.lit(tz), _col(ts))


def week_start(date) -> Column:
    """The Monday on or before ``date``."""
    d = _col(date)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, with microsecond precision, as DOUBLE."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / 1_000_000.0
