"""Row filters. Each is a declarative predicate, so Catalyst pushes it to the scan."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.functions.dates import date_offset, timestamp_ntz_literal
from shipsync.functions.text import ColumnOrName, col, fold


def filter_equals(df: DataFrame, tests: Mapping[str, object]) -> DataFrame:
    """AND of column = value tests; a NULL column fails its test."""
    cond = F.lit(True)
    for name, value in tests.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def filter_in_list(df: DataFrame, c: ColumnOrName, values: Iterable[str], fold_text: bool = True) -> DataFrame:
    """Keep rows whose value is listed (ignoring case and trailing spaces when folding)."""
    values = list(values)
    if fold_text:
        return df.filter(fold(c).isin([v.lower().rstrip(" ") for v in values]))
    return df.filter(col(c).isin(values))


def hierarchy_role(id_col: ColumnOrName, parent_col: ColumnOrName) -> Column:
    """'root' when the parent is the row itself, 'child' when it differs, NULL without a parent."""
    i, p = col(id_col), col(parent_col)
    return F.when(p == i, F.lit("root")).when(p != i, F.lit("child"))


def filter_hierarchy(df: DataFrame, id_col: str, parent_col: str) -> tuple[DataFrame, DataFrame]:
    """Split into (roots, children). A NULL parent is in neither, since NULL compares to nothing."""
    return df.filter(F.col(parent_col) == F.col(id_col)), df.filter(F.col(parent_col) != F.col(id_col))


def load_window(c: ColumnOrName, as_of: date, days: int, closed_day: bool = False) -> Column:
    """Loaded strictly after midnight `days` days before as_of and, with `closed_day`, before the midnight that ends as_of."""
    after = col(c) > timestamp_ntz_literal(date_offset(as_of, -days))
    return after & (col(c) < timestamp_ntz_literal(date_offset(as_of, 1))) if closed_day else after


def filter_load_window(df: DataFrame, c: str, as_of: date, days: int = 10, closed_day: bool = False) -> DataFrame:
    return df.filter(load_window(c, as_of, days, closed_day))


def filter_current_rows(df: DataFrame, flag: str) -> DataFrame:
    """Keep the current version of each dimension row."""
    return df.filter(F.col(flag) == 1)


def filter_like_any(c: ColumnOrName, patterns: Iterable[str]) -> Column:
    """OR of SQL LIKE patterns."""
    cond = F.lit(False)
    for p in patterns:
        cond = cond | col(c).like(p)
    return cond


def filter_is_null(c: ColumnOrName) -> Column:
    return col(c).isNull()
