"""Comparing two versions of a table by external ID, and applying feeds of changed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shipsync.functions.text import fold


def row_digest(df: DataFrame, ignore: Sequence[str] = ("id",), prefix: str = "") -> Column:
    """128 bits that differ between rows that differ in a column, NULL and '' included.

    With a prefix such as `row.`, the columns are fields of that struct.
    """
    return digest([F.col(prefix + c) for c in df.columns if c not in ignore])


def digest(columns: Sequence[Column]) -> Column:
    """128 bits that differ where one of the values differs, NULL and '' included."""
    # Spark's hash skips NULLs, so their places are hashed as well.
    nulls = F.concat(*(F.when(c.isNull(), "1").otherwise("0") for c in columns))
    return F.struct(F.xxhash64(F.lit(1), nulls, *columns).alias("a"), F.xxhash64(F.lit(2), *columns, nulls).alias("b"))


def external_id(df: DataFrame, key: str) -> Column:
    """The ID as it compares: text ignores case and trailing spaces."""
    return fold(key) if isinstance(df.schema[key].dataType, StringType) else F.col(key).cast("string")


def compare_versions(old: DataFrame, new: DataFrame, key: str, ignore: Sequence[str] = ("id",)) -> DataFrame:
    """What happened to each external ID between two versions of a table.

    Returns (external_id, spelling, change, old_rows, new_rows), where change is `insert`, `update`,
    `unchanged` or `expired`, for IDs that only the old version holds. An ID may have several rows; it is
    unchanged if both versions hold the same set of them, the `ignore` columns aside. Rows without an ID are left out.

    Only IDs and digests are shuffled: each version's copies are counted per digest, then the digests per ID.
    """

    def side(df: DataFrame, is_new: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(
            external_id(df, key).alias("external_id"), F.col(key).cast("string").alias("spelling"),
            row_digest(df, ignore).alias("digest"), F.lit(1 - is_new).alias("old"), F.lit(is_new).alias("new"),
        )

    copies = side(old, 0).unionByName(side(new, 1)).groupBy("external_id", "digest").agg(
        F.min("spelling").alias("spelling"), F.sum("old").alias("old"), F.sum("new").alias("new"),
    )
    ids = copies.groupBy("external_id").agg(
        F.min("spelling").alias("spelling"), F.sum("old").alias("old_rows"), F.sum("new").alias("new_rows"),
        F.bool_or((F.col("old") > 0) != (F.col("new") > 0)).alias("differs"),
    )
    change = (
        F.when(F.col("old_rows") == 0, "insert").when(F.col("new_rows") == 0, "expired")
        .when(F.col("differs"), "update").otherwise("unchanged")
    )
    return ids.select("external_id", "spelling", change.alias("change"), "old_rows", "new_rows")


def rows_to_send(new: DataFrame, key: str, changes: DataFrame) -> DataFrame:
    """All rows of the new version whose ID was inserted or updated."""
    sent = changes.where(F.col("change").isin("insert", "update")).select(F.col("external_id").alias("_sent"))
    return new.join(sent, external_id(new, key) == sent["_sent"], "left_semi")


def newest_changes(feed: DataFrame, key: str) -> DataFrame:
    """The change with the greatest change_key of each key, wherever it stands in the feed; copies count once."""
    last = feed.groupBy(key).agg(F.max("change_key").alias("change_key"))
    return feed.join(last, [key, "change_key"], "left_semi").dropDuplicates([key]).select(feed.columns)


def with_changes(dimension: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """The dimension after all changes of the feed: changed rows are replaced, new ones added, none removed."""
    newest = newest_changes(feed, key)
    return dimension.join(newest.select(key), key, "left_anti").select(dimension.columns).unionByName(newest.select(dimension.columns))
