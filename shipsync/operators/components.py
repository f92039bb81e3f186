"""Connected components of a table of links, by alternating star contraction.

Each round re-attaches every neighbour of a node to the smallest one, first the
larger neighbours, then the smaller ones, until only stars around the smallest
node of each component are left. Links stay distributed; each round is written
to the shared checkpoint folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsync.operators.tables import in_few_parts, materialised


def _to_smallest(links: DataFrame, rows: int) -> DataFrame:
    """The smallest of each node `a` and its neighbours `b`, written so that the join with the links can split a hub."""
    return materialised(links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least")), rows)


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node of the links (a, b) but the components' own smallest nodes. Self links and repeats are ignored."""
    # No round adds links, so all tables have at most twice as many rows.
    rows, before = 2 * links.count(), None
    links = in_few_parts(links.where("a <> b").select("a", "b"), rows)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = materialised(both.join(_to_smallest(both, rows), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), rows)
        least = _to_smallest(larger, rows)
        moved = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = materialised(moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct(), rows)
        # A count and a sum of hashes tell whether the round has changed any link.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
