"""De-duplication and aggregation operators.

Text may compare ignoring case and trailing spaces (the warehouse collation).
Spark compares strings by code point, so the folded forms are used as grouping
keys and each group shows a deterministic spelling: the code-point-smallest for
keys, the code-point-largest among case-equal values for maxima. Rows are grouped
by a digest of the folded forms, so that only the texts themselves are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shipsync.functions.text import ColumnOrName, col, fold
from shipsync.operators.changes import digest


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def distinct_rows(df: DataFrame, fold_text: bool = True) -> DataFrame:
    """Remove duplicate rows; NULLs compare equal.

    With fold_text, text columns compare ignoring case and trailing spaces, and
    each column of a group keeps its code-point-smallest spelling.
    """
    if not fold_text:
        return df.distinct()
    text = [c for c in df.columns if _is_text(df, c)]
    if not text:
        return df.distinct()
    keys = [F.col(c) for c in df.columns if c not in text]
    aggs = [F.min(c).alias(c) for c in text]
    grouped = df.groupBy(digest([fold(c) for c in text]).alias("_folded"), *keys).agg(*aggs)
    return grouped.select(*[F.col(c) for c in df.columns])


def folded_max(c: ColumnOrName) -> Column:
    """Greatest text ignoring case; among case-equal values the code-point-largest. NULLs ignored."""
    c = col(c)
    return F.max(F.when(c.isNotNull(), F.struct(F.lower(c).alias("k"), c.alias("v"))))["v"]


def agg_survivorship_max(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], fold_text: bool = True
) -> DataFrame:
    """Group by keys and take an independent maximum of each other column.

    One output row may mix values of different input rows. Keys group NULLs
    together; with fold_text, text keys group ignoring case and trailing spaces
    and show the group's code-point-smallest spelling.
    """
    text = [k for k in keys if fold_text and _is_text(df, k)]
    key_exprs = [F.col(k) for k in keys if k not in text]
    if text:
        key_exprs.append(digest([fold(k) for k in text]).alias("_folded"))
    key_aggs = [F.min(k).alias(k) for k in text]
    value_aggs = [
        (folded_max(c) if fold_text and _is_text(df, c) else F.max(c)).alias(c) for c in columns
    ]
    grouped = df.groupBy(*key_exprs).agg(*key_aggs, *value_aggs)
    return grouped.select(*[F.col(k) for k in keys], *[F.col(c) for c in columns])


def agg_max_fallback(
    df: DataFrame, keys: Sequence[str], out: str, preferred: ColumnOrName, fallback: ColumnOrName,
    fold_text: bool = True,
) -> DataFrame:
    """Group by keys (exact) and take max(coalesce(preferred, fallback)) per group."""
    v = F.coalesce(col(preferred), col(fallback))
    agg = folded_max(v) if fold_text else F.max(v)
    return df.groupBy(*keys).agg(agg.alias(out))


def agg_product_list(df: DataFrame, key: str, value: str, sep: str = ";", out: str = "products") -> DataFrame:
    """One row per key: its distinct values in ascending code-point order, joined by sep.

    Built as a distributed aggregate: values are de-duplicated per key before
    the list is collected, so the list size is bounded by the distinct values of
    one key (the product lines one channel carries).
    """
    pairs = df.select(key, value).where(F.col(value).isNotNull()).distinct()
    return pairs.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_list(value)), sep).alias(out),
        F.count(F.lit(1)).alias("product_count"),
    )


def union_distinct(*dfs: DataFrame, fold_text: bool = False) -> DataFrame:
    """UNION: stack by name, then remove duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return distinct_rows(out, fold_text)


def union_append(*dfs: DataFrame) -> DataFrame:
    """Stack results with no de-duplication; columns missing on one side become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
