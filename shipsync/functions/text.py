"""Column expressions for text clean-up and external-key building.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation and push no row through Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold(c: ColumnOrName) -> Column:
    """Comparison form of text: letter case and trailing spaces ignored.

    Two values are "equal" for the warehouse collation exactly when their folded
    forms are equal. NULL folds to NULL.
    """
    return F.lower(F.rtrim(col(c)))


def fold_if(c: ColumnOrName, enabled: bool) -> Column:
    return fold(c) if enabled else col(c)


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other white space stay."""
    return F.trim(col(c))


def upper_case(c: ColumnOrName) -> Column:
    return F.upper(col(c))


def escape_quotes(c: ColumnOrName) -> Column:
    """Double every '"' so a raw CSV loader reads the value back unchanged."""
    return F.replace(col(c).cast("string"), F.lit('"'), F.lit('""'))


def escape_if(c: ColumnOrName, enabled: bool) -> Column:
    return escape_quotes(c) if enabled else col(c).cast("string")


def strip_quotes(c: ColumnOrName) -> Column:
    """Delete every '"'."""
    return F.replace(col(c), F.lit('"'), F.lit(""))


def strip_sentinel(c: ColumnOrName, token: str, any_case: bool = False) -> Column:
    """Delete every occurrence of a substring ('-12' loses '-1' and becomes '2')."""
    if any_case:
        return F.regexp_replace(col(c).cast("string"), "(?i)" + re.escape(token), "")
    return F.replace(col(c).cast("string"), F.lit(token), F.lit(""))


def key_concat_strict(parts: Iterable[ColumnOrName], prefix: str = "") -> Column:
    """Concatenate without separator; any NULL part makes the key NULL."""
    cols = [col(p) for p in parts]
    if prefix:
        cols = [F.lit(prefix)] + cols
    return F.concat(*cols)


def key_concat_tolerant(
    required: Iterable[ColumnOrName], optional: Iterable[ColumnOrName], prefix: str = "", suffix: Iterable[ColumnOrName] = ()
) -> Column:
    """Concatenate required parts, optional parts (NULL counting as ''), then suffix parts.

    The key is NULL only when a required or suffix part is NULL.
    """
    cols = [F.lit(prefix)] if prefix else []
    cols += [col(p) for p in required]
    cols += [F.coalesce(col(p), F.lit("")) for p in optional]
    cols += [col(p) for p in suffix]
    return F.concat(*cols)


def substring_prefix(c: ColumnOrName, n: int) -> Column:
    """First n characters, 1-based."""
    return F.substring(col(c), 1, n)


def zero_pad(c: ColumnOrName, width: int) -> Column:
    """Left-pad with '0' to width characters.

    The pad count is width minus the length without trailing spaces; a value
    longer than width pads to NULL rather than being cut.
    """
    c = col(c)
    n = F.lit(width) - F.length(F.rtrim(c))
    return F.when(n >= 0, F.concat(F.repeat(F.lit("0"), n), c))


def blank_fallback(c: ColumnOrName, fallback: ColumnOrName) -> Column:
    """Trimmed text, or the fallback when trimming leaves ''. NULL stays NULL."""
    t = trim_spaces(c)
    return F.when(t == "", col(fallback)).otherwise(t)


def coalesce_sources(*cs: ColumnOrName) -> Column:
    """The first non-NULL of several sources (preferred source first), or a default given as a literal."""
    return F.coalesce(*[col(c) for c in cs])


def cast_text(c: ColumnOrName) -> Column:
    return col(c).cast("string")


def cast_text_bounded(c: ColumnOrName, n: int = 30) -> Column:
    """Text form cut to n characters, as a length-less varchar conversion does."""
    return F.substring(col(c).cast("string"), 1, n)


def is_blank_token(c: ColumnOrName, token: str, fold_text: bool = True) -> Column:
    """True when the value equals token (ignoring case and trailing spaces when folding)."""
    if fold_text:
        return fold(c) == token.lower().rstrip(" ")
    return col(c) == token
