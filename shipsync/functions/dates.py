"""Date conversions used by the staging jobs."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from shipsync.functions.text import ColumnOrName, col


def timestamp_ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp constant; folds at planning time and reaches the Parquet scan."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def date_offset(as_of: date, days: int) -> datetime:
    """Midnight of as_of plus days (negative days look back)."""
    d = as_of + timedelta(days=days)
    return datetime(d.year, d.month, d.day)


def cast_date(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp (time dropped)."""
    return F.to_date(col(c))


def date_text(c: ColumnOrName) -> Column:
    """A date or timestamp as 'yyyy-MM-dd' text."""
    return F.date_format(F.to_date(col(c)), "yyyy-MM-dd")


def date_from_key(c: ColumnOrName) -> Column:
    """A yyyyMMdd integer key as a date; NULL when it is not a real calendar date (e.g. -1)."""
    k = col(c).cast("long")
    y, m, d = F.floor(k / 10000), F.floor(k / 100) % 100, k % 100
    ok = (k >= 10000101) & (k <= 99991231)
    return F.when(ok, F.try_to_date(F.format_string("%04d-%02d-%02d", y, m, d), "yyyy-MM-dd"))
