"""Dropping lines that many documents share, such as licence notes and page furniture.

Lines are exploded and hashed, the distinct documents of each hash are counted,
and the positions of frequent lines are sent back to their documents, whose text
is put together again from the positions that remain. Only hashes and positions
are joined on the line; a text moves once, keyed by its own document. Everything
runs on built-in expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.llm.source import id_and_text
from shipsync.operators.tables import materialised

SPACE = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without white space at its ends and with A-Z in lower case; other letters keep their case."""
    bare = F.btrim(line, F.lit(SPACE))
    return F.when(F.length(bare) == F.octet_length(bare), F.lower(bare)).otherwise(F.translate(bare, string.ascii_uppercase, string.ascii_lowercase))


def marks(positions: str) -> Column:
    """A byte per position up to the last of the sorted ones, `1` for those listed, so that each is looked up in one step."""
    step = F.transform(positions, lambda p, i: F.concat(F.repeat(F.lit("0"), p - F.when(i > 0, F.get(positions, i - 1)).otherwise(-1) - 1), F.lit("1")))
    return F.array_join(step, "").cast("binary")


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_length: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts without the lines whose key at least `min_docs` documents hold: (id, text, n_lines, n_dropped).

    Keys shorter than `min_length` code points never count. Every copy of a frequent line goes, the
    others stay in order, joined by a line feed. A null or empty text is one empty line. One row
    per input row; a repeated row counts as another document.
    """
    texts = id_and_text(docs, id_col, text_col).withColumn("version", F.xxhash64("text"))
    lines = F.split("text", "\n", -1)

    def digest(line: Column) -> Column:
        key = line_key(line)
        return F.when(F.length(key) >= min_length, F.md5(key.cast("binary")))

    per_document = texts.select(F.explode(F.array_distinct(F.transform(lines, digest))).alias("line"))
    frequent = materialised(per_document.where("line IS NOT NULL").groupBy(F.unhex("line").alias("line")).count().where(F.col("count") >= min_docs).select("line"))
    dropped = (
        texts.select("id", "version", F.posexplode(lines).alias("position", "line"))
        .select("id", "version", "position", F.unhex(digest(F.col("line"))).alias("line"))
        .where("line IS NOT NULL")
        .join(frequent, "line")
        .groupBy("id", "version")
        .agg(F.sort_array(F.collect_set("position")).alias("dropped"))
        .select("id", "version", F.size("dropped").alias("n_dropped"), marks("dropped").alias("marks"))
    )
    kept = F.filter(lines, lambda line, i: F.substr("marks", i + 1, F.lit(1)) != F.lit(b"1"))
    return texts.join(dropped, ["id", "version"], "left").select(
        "id",
        F.when(F.col("marks").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
