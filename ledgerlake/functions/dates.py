"""Date expressions for the calendar dimension and validity windows.

Timestamps in the source tables carry no time zone, so moments are built as
``timestamp_ntz`` from text, which involves no session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Last instant of a day at microsecond precision; masters valid at this moment are staged.
END_OF_DAY = "23:59:59.999999"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(moment: str | dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text, a date (midnight) or a naive datetime."""
    if isinstance(moment, dt.datetime):
        text = moment.isoformat(sep=" ")
    elif isinstance(moment, dt.date):
        text = moment.isoformat() + " 00:00:00"
    else:
        text = moment
    return F.lit(text).cast("timestamp_ntz")


def as_date(day: str | dt.date) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def end_of_day(day: str | dt.date) -> Column:
    """``day`` at 23:59:59.999999 as timestamp_ntz."""
    return ntz(f"{as_date(day).isoformat()} {END_OF_DAY}")


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd``."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "MM")


def month_end(d: Column | str) -> Column:
    return F.last_day(_col(d))


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. February."""
    return F.date_format(_col(d), "MMMM")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name, e.g. Thursday."""
    return F.date_format(_col(d), "EEEE")
