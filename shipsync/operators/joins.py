"""Join operators of the staging jobs.

Every join here is an equi-join, so Spark plans it as a hash or sort-merge join
and adaptive execution can re-plan it (broadcast a side whose bytes turned out few,
split a skewed partition).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsync.functions.text import ColumnOrName, col, fold_if, substring_prefix, zero_pad
from shipsync.operators.filters import filter_current_rows


def shuffled(df: DataFrame) -> DataFrame:
    """The table as a join side that is shuffled and never broadcast, for tables that grow with customers and orders.

    Spark estimates a side from the compressed files it comes from, which is far too low for a few columns of
    a wide table or for long texts, and a broadcast chosen by that estimate takes the driver's memory.
    """
    return df.hint("merge")


# A key is hot when it holds more than this share of the rows on the fact side.
HOT_KEY_SHARE = 0.01


def adaptive_skew_handling(spark) -> bool:
    """True when adaptive execution will split skewed sort-merge partitions at run time."""
    conf = spark.conf
    return (conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
            and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true")


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Key values holding more than `share` of df's rows; there are fewer than 1 / share of them.

    One aggregation with a map-side partial step; only the few hot values reach
    the driver, never rows.
    """
    counts = df.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_hn")).where(F.col("_hk").isNotNull())
    total = df.agg(F.count(F.lit(1)).alias("_t"))
    hot = counts.where(F.col("_hn") > total.scalar() * share)
    return [r["_hk"] for r in hot.collect()]


def lookup_join(
    left: DataFrame, dim: DataFrame, left_key: str, dim_key: str, how: str = "left", isolate: bool | None = None
) -> DataFrame:
    """Join fact-side rows to a dimension whose key is unique, robust to hot keys.

    When adaptive execution handles skew (the default) this is a plain equi-join.
    Otherwise, or when isolate=True, the hot key values of the left side are
    found first; their few dimension rows are broadcast to the rows holding them,
    and only the remaining rows take the shuffled join, so no task receives a hot
    key's share of the rows.
    """
    if isolate is None:
        isolate = not adaptive_skew_handling(left.sparkSession)
    if not isolate:
        return left.join(dim, left[left_key] == dim[dim_key], how)
    hot = hot_keys(left, left_key)
    if not hot:
        return left.join(dim, left[left_key] == dim[dim_key], how)
    hot_rows = left.where(F.col(left_key).isin(hot))
    cold_rows = left.where(~F.col(left_key).isin(hot) | F.col(left_key).isNull())
    hot_dim = F.broadcast(dim.where(F.col(dim_key).isin(hot)))
    return hot_rows.join(hot_dim, hot_rows[left_key] == hot_dim[dim_key], how).unionByName(
        cold_rows.join(dim, cold_rows[left_key] == dim[dim_key], how)
    )


def distinct_keys(df: DataFrame, key: ColumnOrName, alias: str) -> DataFrame:
    """Distinct non-NULL values of one key column.

    The aggregate runs partially on the map side, so a key that holds a large
    share of all rows is reduced to one row per input partition before the shuffle.
    """
    return df.select(col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def join_touched_members(dim: DataFrame, fact: DataFrame, dim_key: str, fact_key: str) -> DataFrame:
    """Dimension rows used by at least one fact row, each once however many facts use it."""
    keys = distinct_keys(fact, fact_key, "_touched_key")
    return dim.join(shuffled(keys), dim[dim_key] == keys["_touched_key"], "left_semi")


def join_current_version(df: DataFrame, dim: DataFrame, left_key: str, right_key: str, flag: str) -> DataFrame:
    """Left join to the current version only: a stale or missing match gives NULLs, the row stays."""
    current = filter_current_rows(dim, flag)
    return df.join(current, df[left_key] == current[right_key], "left")


def join_derived_table(df: DataFrame, derived: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a composed DataFrame (itself a join or aggregate) as one more lookup."""
    return df.join(derived, on, how)


def join_cross_source(df: DataFrame, lookups: Sequence[tuple]) -> DataFrame:
    """Left-join lookups that come from different sources (Parquet, JDBC, staged tables).

    lookups holds (source_df, condition-or-columns); each is an ordinary DataFrame,
    so the sources only meet inside Spark's join.
    """
    out = df
    for source, on in lookups:
        out = out.join(source, on(out, source) if callable(on) else on, "left")
    return out


def join_star(fact: DataFrame, dims: Sequence[tuple]) -> DataFrame:
    """Flatten a fact against several dimensions.

    dims holds (dim_df, fact_key, dim_key, how, current_flag or None). A current
    flag filters the dimension before the join, so for a left join a stale match
    yields NULLs instead of dropping the fact row. Dimension keys must be unique.
    """
    out = fact
    for dim, fact_key, dim_key, how, flag in dims:
        out = lookup_join(out, filter_current_rows(dim, flag) if flag else dim, fact_key, dim_key, how)
    return out


def join_cast_key(left: DataFrame, right: DataFrame, lkey: ColumnOrName, rkey: ColumnOrName, how: str = "left",
                  fold_text: bool = True) -> DataFrame:
    """Join keys of different types by comparing their text forms, so '007' does not equal 7."""
    lk = fold_if(col(lkey).cast("string"), fold_text)
    rk = fold_if(col(rkey).cast("string"), fold_text)
    return left.join(right, lk == rk, how)


# Parts into which the rows of every key are dealt in a spread join where adaptive execution doesn't split a hot key.
SPREAD = 8


def spread_join(left: DataFrame, left_key: ColumnOrName, keys: DataFrame, key: str) -> DataFrame:
    """Left join with distinct keys that deals the rows of a hot key over several tasks, and those without a key too.

    A side that was grouped on the join key keeps adaptive execution from
    splitting a hot key. So both sides are joined on a part number as well, which
    has them shuffled anew. Without adaptive skew handling each key gets several
    parts, and the key side is repeated once per part.
    """
    parts = 1 if adaptive_skew_handling(left.sparkSession) else SPREAD
    row = F.xxhash64(*left.columns)
    part = F.when(col(left_key).isNull(), row).otherwise(F.pmod(row, F.lit(parts)))
    dealt = keys.withColumn("_key_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    same = (col(left_key) == F.col(key)) & (F.col("_row_part") == F.col("_key_part"))
    return left.withColumn("_row_part", part).join(shuffled(dealt), same, "left").drop("_row_part", "_key_part")


def join_validate_reference(
    df: DataFrame,
    fk: str,
    parent: DataFrame,
    pk: str,
    out: str | None = None,
    fold_text: bool = True,
    keep: str = "own",
) -> DataFrame:
    """Keep a reference only when its parent was staged; otherwise NULL.

    The parent side is reduced to distinct (folded) keys first, so a parent key
    staged several times never multiplies rows. keep='own' outputs the row's own
    spelling; keep='parent' outputs the parent's (code-point-smallest) spelling.
    """
    out = out or fk
    p = parent.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull())
    keys = p.groupBy(fold_if("_pk", fold_text).alias("_pk_fold")).agg(F.min("_pk").alias("_pk_value"))
    tag = f"_v_{out}"
    keys = keys.select(F.col("_pk_fold").alias(tag + "_k"), F.col("_pk_value").alias(tag + "_v"))
    joined = spread_join(df, fold_if(fk, fold_text), keys, tag + "_k")
    value = F.col(fk) if keep == "own" else F.col(tag + "_v")
    kept = F.when(F.col(tag + "_k").isNotNull(), value)
    return joined.withColumn(out, kept).drop(tag + "_k", tag + "_v")


def padded_line_match_keys(
    order_lines: DataFrame,
    candidates: DataFrame,
    so_key: str,
    pad_key: str,
    cand_order: str,
    cand_line: str,
    width: int = 4,
    fold_text: bool = True,
) -> DataFrame:
    """Pairs (order line, candidate) where the candidate's order equals and its line is NULL
    or starts with the padded line number.

    order_lines holds distinct (so_key, pad_key) probe values (already folded when
    fold_text). Two equi-joins replace the OR predicate: one on (order, 4-character
    prefix) for candidates with a line number, one on order for candidates without;
    no join compares all lines of an order with each other.
    """
    c = candidates.withColumn("_c_order", fold_if(cand_order, fold_text))
    with_line = c.where(F.col(cand_line).isNotNull()).withColumn(
        "_c_prefix", fold_if(substring_prefix(cand_line, width), fold_text)
    )
    no_line = c.where(F.col(cand_line).isNull())
    a = order_lines.join(
        shuffled(with_line),
        (order_lines[so_key] == with_line["_c_order"]) & (order_lines[pad_key] == with_line["_c_prefix"]),
        "inner",
    ).drop("_c_order", "_c_prefix")
    b = order_lines.join(shuffled(no_line), order_lines[so_key] == no_line["_c_order"], "inner").drop("_c_order")
    return a.unionByName(b)


def join_padded_prefix(
    df: DataFrame,
    candidates: DataFrame,
    order_key: str,
    line_key: str,
    cand_order: str,
    cand_line: str,
    width: int = 4,
    fold_text: bool = True,
) -> DataFrame:
    """Left join rows to candidates on order and zero-padded line prefix (NULL line matches all).

    The match is computed once per distinct (order, padded line) and joined back,
    so many shipments of one order line cost one probe.
    """
    probe = df.select(
        fold_if(order_key, fold_text).alias("_p_so"),
        fold_if(zero_pad(line_key, width), fold_text).alias("_p_pad"),
    ).distinct()
    matches = padded_line_match_keys(probe, candidates, "_p_so", "_p_pad", cand_order, cand_line, width, fold_text)
    left = df.withColumn("_l_so", fold_if(order_key, fold_text)).withColumn(
        "_l_pad", fold_if(zero_pad(line_key, width), fold_text)
    )
    joined = left.join(
        shuffled(matches),
        left["_l_so"].eqNullSafe(matches["_p_so"]) & left["_l_pad"].eqNullSafe(matches["_p_pad"]),
        "left",
    )
    return joined.drop("_l_so", "_l_pad", "_p_so", "_p_pad")


def join_header_line(
    df: DataFrame,
    header: DataFrame,
    line: DataFrame,
    so_key: str,
    header_order: str,
    header_id: str,
    header_active: str,
    line_header_id: str,
    line_number: str,
    row_line: str,
    line_active: str,
    line_unit: str,
    unit: str = "EA",
    fold_text: bool = True,
) -> DataFrame:
    """Find each row's active header (order number matched as text), then its active
    lines of the given unit whose line number as text equals the row's line number."""
    h = header.where(F.col(header_active) == 1).select(
        fold_if(F.col(header_order).cast("string"), fold_text).alias("_h_order"), F.col(header_id).alias("_h_id")
    )
    unit_ok = fold_if(line_unit, fold_text) == (unit.lower() if fold_text else unit)
    ln = line.where((F.col(line_active) == 1) & unit_ok).select(
        F.col(line_header_id).alias("_l_hid"),
        fold_if(F.col(line_number).cast("string"), fold_text).alias("_l_num"),
        *[c for c in line.columns if c not in (line_header_id, line_number, line_active, line_unit)],
    )
    out = df.withColumn("_r_order", fold_if(col(so_key).cast("string"), fold_text)).withColumn(
        "_r_line", fold_if(col(row_line).cast("string"), fold_text)
    )
    out = out.join(h, out["_r_order"] == h["_h_order"], "left")
    out = out.join(ln, (out["_h_id"] == ln["_l_hid"]) & (out["_r_line"] == ln["_l_num"]), "left")
    return out.drop("_r_order", "_r_line", "_h_order", "_l_hid", "_l_num")
