"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

A fingerprint is cut into segments and embedded as the number of set bits in
each. Two fingerprints differ in at least as many bits as these counts differ in
sum (their Manhattan distance), so a range join over the grid of counts loses no
link. For a distance of two, each fingerprint registers at its own grid point and
at those one step away: two fingerprints within reach always share such a point.
What meets there is verified on the fingerprints themselves.

Grid points where many fingerprints meet aren't compared pair by pair. Their
members are embedded again with segments of one bit, where the Manhattan distance
is the exact one: all that meet at such a point are linked, so each needs only
one link to the smallest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.llm.source import id_and_text, slices
from shipsync.operators.components import components
from shipsync.operators.tables import materialised

#: Seed of the shingle hash.
SEED = 42
#: Bits of a segment. Each of the 16 counts, moved by up to one step, is a digit to base 7.
SEGMENT, BASE = 4, 7
#: Fingerprints at a grid point that are compared pair by pair.
SMALL = 64


def simhash(text: str, words: int = 3) -> int:
    """The 64-bit fingerprint of a text's word shingles, repeats included; 0 for a text without words.

    Words are runs without ASCII white space, A-Z in lower case. A text with fewer words is one shingle.
    """
    parts = text.encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(part) + 1 for part in parts]) - 1
    last = ends[min(words, len(parts)) - 1 :]
    first = np.concatenate([[0], ends + 1])[: len(last)]
    totals = np.zeros(64, np.int64)
    for start in range(0, len(last), 1 << 16):
        part = slice(start, start + (1 << 16))
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first[part].tolist(), last[part].tolist(), strict=True)]
        totals += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * totals > len(last), bitorder="little").view("<u8")[0])


def fingerprints(texts: DataFrame, words: int = 3) -> DataFrame:
    """(id, fingerprint long) of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in slices(batches):
            prints = np.array([simhash(value, words) for value in values], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(prints)], ["id", "fingerprint"])

    return texts.mapInArrow(run, "id long, fingerprint long")


def grid_points(fingerprint: Column) -> Column:
    """The fingerprint's point in the grid of segment counts and all points one step away, as numbers."""
    steps = [BASE**i for i in range(64 // SEGMENT)]
    own = sum(((F.bit_count(F.shiftrightunsigned(fingerprint, SEGMENT * i).bitwiseAND(F.lit(2**SEGMENT - 1))) + 1).cast("long") * step for i, step in enumerate(steps)), F.lit(0).cast("long"))
    return F.transform(F.array(*(F.lit(step).cast("long") for step in [0, *steps, *(-step for step in steps)])), lambda step: own + step)


def bit_points(fingerprint: Column) -> Column:
    """The fingerprint and all values that differ from it in one bit."""
    flips = F.array(*(F.lit(value).cast("long") for value in [0, *(1 << i for i in range(63)), -(2**63)]))
    return F.transform(flips, lambda flip: fingerprint.bitwiseXOR(flip))


def links_within_two_bits(prints: DataFrame) -> DataFrame:
    """Links (a, b) between distinct (id, fingerprint) that connect all fingerprints within two bits of each other.

    At crowded places a chain of links stands for all pairs.
    """
    points = prints.select("id", "fingerprint", F.explode(grid_points(F.col("fingerprint"))).alias("point"))
    meeting = points.groupBy("point").count().where("count > 1")
    members = materialised(points.join(meeting, "point"))
    few = members.where(F.col("count") <= SMALL)
    one, other = few.select("point", F.col("id").alias("a"), F.col("fingerprint").alias("of_a")), few.select("point", F.col("id").alias("b"), F.col("fingerprint").alias("of_b"))
    verified = one.join(other, "point").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("of_a").bitwiseXOR(F.col("of_b"))) <= 2)).select("a", "b")

    crowded = members.where(F.col("count") > SMALL).select("id", "fingerprint").distinct()
    exact = crowded.select("id", F.explode(bit_points(F.col("fingerprint"))).alias("point"))
    smallest = exact.groupBy("point").agg(F.min("id").alias("a"), F.count("*").alias("count")).where("count > 1").select("point", "a")
    starred = exact.join(smallest, "point").where("a < id").select("a", F.col("id").alias("b"))
    return materialised(verified.unionByName(starred).distinct())


def simhash_groups(docs: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by fingerprints that differ in at most two bits: (id, fingerprint, component).

    The component is the smallest id that is reachable, the document's own included. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Texts of any length count whole. One
    row per input row, repeated ones too; other columns are left behind, whatever their names.
    """
    prints = materialised(fingerprints(id_and_text(docs, id_col, text_col), words))
    distinct = materialised(prints.groupBy("fingerprint").agg(F.min("id").alias("id")))
    reached = components(links_within_two_bits(distinct))
    groups = distinct.join(reached, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(groups, "fingerprint").select("id", "fingerprint", "component")
