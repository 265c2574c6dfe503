"""Local business time from stored epochs and wall clocks.

All helpers are pure integer or NTZ arithmetic, so results do not depend on
the Spark session time zone.  Month filters are turned into half-open epoch
bounds computed once on the Spark driver, which Catalyst pushes to the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.rules import LOCAL_OFFSET_S

EPOCH_DATE = dt.date(1970, 1, 1)


def as_date(value) -> dt.date:
    """Parse 'YYYY-MM', 'YYYY-MM-DD' or a date into a date (months give day 1)."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value)
    if len(text) == 7:
        text += "-01"
    return dt.date.fromisoformat(text[:10])


def as_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def month_start(value) -> dt.date:
    d = as_date(value)
    return d.replace(day=1)


def add_months(d: dt.date, n: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month end, like add_months."""
    idx = d.year * 12 + (d.month - 1) + n
    year, month = divmod(idx, 12)
    month += 1
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    last = (nxt - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last))


def local_midnight_epoch(d: dt.date, offset_s: int = LOCAL_OFFSET_S) -> int:
    """Epoch second of local midnight starting day d."""
    return (d - EPOCH_DATE).days * 86400 - offset_s


def epoch_bounds(start: dt.date, end_exclusive: dt.date, offset_s: int = LOCAL_OFFSET_S) -> tuple[int, int]:
    """Half-open epoch range [lo, hi) covering local days start .. end_exclusive - 1."""
    return local_midnight_epoch(start, offset_s), local_midnight_epoch(end_exclusive, offset_s)


def idiv(a, b) -> Column:
    """Integer division truncating toward zero, as integral SQL division does."""
    a = a if isinstance(a, Column) else F.lit(a)
    b = b if isinstance(b, Column) else F.lit(b)
    return F.call_function("div", a, b)


def epoch_day(col, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Local calendar date of an epoch-seconds column (NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor((c + F.lit(offset_s)) / F.lit(86400)).cast("int"))


def epoch_month(col, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """First day of the local month of an epoch-seconds column."""
    return F.trunc(epoch_day(col, offset_s), "month")


def ntz_lit(value) -> Column:
    """A TIMESTAMP_NTZ literal of a wall clock, independent of the session time zone.

    A Python datetime literal becomes a zoned timestamp first, so it is
    passed as text and cast instead; Catalyst folds the cast to a constant.
    """
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


EPOCH_NTZ = dt.datetime(1970, 1, 1)


def epoch_local_ts(col, offset_s: int = LOCAL_OFFSET_S) -> Column:
    """Local wall-clock TIMESTAMP_NTZ of an epoch-seconds column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("SECOND", c + F.lit(offset_s), ntz_lit(EPOCH_NTZ))


def ntz_shift_hours(col, hours: int) -> Column:
    """Shift a TIMESTAMP_NTZ column by whole hours."""
    c = F.col(col) if isinstance(col, str) else col
    return F.timestamp_add("HOUR", F.lit(hours), c)


def ntz_day(col, hours: int = -1) -> Column:
    """Calendar date of an NTZ wall clock after shifting by hours."""
    return ntz_shift_hours(col, hours).cast("date")


def ntz_bounds(start: dt.date, end_exclusive: dt.date, hours: int = -1) -> tuple[dt.datetime, dt.datetime]:
    """Raw NTZ range [lo, hi) whose shifted dates fall in start .. end_exclusive - 1."""
    shift = dt.timedelta(hours=hours)
    return (dt.datetime.combine(start, dt.time()) - shift,
            dt.datetime.combine(end_exclusive, dt.time()) - shift)


def seconds_between(start_ts: Column, end_ts: Column) -> Column:
    """Seconds from one NTZ wall clock to another, free of any time zone."""
    def sod(c: Column) -> Column:
        return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    days = F.datediff(end_ts.cast("date"), start_ts.cast("date")).cast("long")
    return days * 86400 + (sod(end_ts) - sod(start_ts))


def whole_days_between(start_ts: Column, end_ts: Column) -> Column:
    """Whole 24-hour spans from start to end (truncated toward zero)."""
    return idiv(seconds_between(start_ts, end_ts), 86400)
