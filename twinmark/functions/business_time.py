"""Business-zone time helpers.

Catalog times are ``timestamp_ntz`` wall-clock values in the business zone;
feed arrivals are true instants. Conversions here never depend on the
session time zone: an instant is first turned into UTC wall-clock through its
epoch microseconds, then converted to the business zone.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone whose wall clock defines business days and run dates (UTC+7, no daylight saving).
BUSINESS_ZONE = "Asia/Jakarta"
# Default wall-clock time of day at which a run stamps its rows.
RUN_TIME_OF_DAY = dt.time(0, 5, 0)

_EPOCH = dt.datetime(1970, 1, 1)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def to_datetime(t: str | dt.datetime) -> dt.datetime:
    return t if isinstance(t, dt.datetime) else dt.datetime.fromisoformat(t)


def business_now() -> dt.datetime:
    """The wall clock of the business zone."""
    return dt.datetime.now(ZoneInfo(BUSINESS_ZONE)).replace(tzinfo=None)


def business_today() -> dt.date:
    """Today's date in the business zone."""
    return business_now().date()


def midnight(d: str | dt.date) -> Column:
    """Midnight of ``d`` as a ``timestamp_ntz`` literal."""
    return ntz_literal(dt.datetime.combine(to_date(d), dt.time(0)))


def ntz_literal(t: str | dt.datetime) -> Column:
    """A wall-clock ``timestamp_ntz`` literal, built from text so no time zone applies."""
    return F.lit(to_datetime(t).isoformat(sep=" ")).cast("timestamp_ntz")


def default_run_ts(run_date: str | dt.date) -> dt.datetime:
    """The wall-clock stamp of a run on ``run_date`` (00:05 business time)."""
    return dt.datetime.combine(to_date(run_date), RUN_TIME_OF_DAY)


def business_ts(instant: str | Column, zone: str = BUSINESS_ZONE) -> Column:
    """Wall-clock ``timestamp_ntz`` in ``zone`` of a ``timestamp`` instant."""
    epoch = ntz_literal(_EPOCH)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(_col(instant)), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def business_date(instant: str | Column, zone: str = BUSINESS_ZONE) -> Column:
    """Business date in ``zone`` of a ``timestamp`` instant."""
    return F.to_date(business_ts(instant, zone))


def window_start(run_date: Column) -> Column:
    """Start date of the daily window that a run on ``run_date`` covers."""
    return F.date_sub(run_date, 1)
