"""Exact duplicate documents, found by comparing lists of chunk identifiers.

A text is cut where its own bytes say so: after 32 bytes whose hash ends in
zeros. A chunk's digest becomes a verified identifier once all chunks that share
it are known to hold the same bytes; the few that don't are told apart by their
content. A document is then the ordered list of its identifiers, and only these
short lists are compared. The bytes of a chunk move at most once, whatever the
length of its document and however many copies it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipsync.llm.hashing import byte_windows
from shipsync.llm.source import id_and_text, slices
from shipsync.operators.tables import materialised

#: Bytes that decide a cut, average bytes between cuts as a power of two, and most bytes of a chunk.
WINDOW, AVERAGE_BITS, MOST = 32, 13, 1 << 16
#: Bytes of chunks that a task remembers, so as not to hand on what it has handed on already.
REMEMBERED = 1 << 25
DIGEST_BYTES = 16


def digest_of(chunk: bytes) -> bytes:
    return hashlib.blake2b(chunk, digest_size=DIGEST_BYTES).digest()


def chunks(texts: list[str]) -> list[list[bytes]]:
    """Each text's bytes in content-defined chunks; the empty text has none."""
    data = [text.encode("utf-8", "surrogatepass") for text in texts]
    starts = np.concatenate([[0], np.cumsum([len(d) for d in data])])
    cuts = np.flatnonzero(byte_windows(b"".join(data), WINDOW) >> np.uint64(64 - AVERAGE_BITS) == 0) + WINDOW
    out = []
    for begin, whole in zip(starts[:-1], data, strict=True):
        inside = cuts[np.searchsorted(cuts, begin + WINDOW) : np.searchsorted(cuts, begin + len(whole))] - begin
        edges = [0, *inside.tolist(), len(whole)]
        out.append([whole[i : min(i + MOST, end)] for start, end in zip(edges[:-1], edges[1:], strict=True) for i in range(start, end, MOST)])
    return out


def recipes(texts: DataFrame, digest: Callable[[bytes], bytes] = digest_of) -> DataFrame:
    """(id, recipe binary, text_sha256) of (id, text): the digests of the text's chunks in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in slices(batches):
            lists = [b"".join(map(digest, parts)) for parts in chunks(values)]
            sha = [hashlib.sha256(v.encode("utf-8", "surrogatepass")).hexdigest() for v in values]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(lists, pa.binary()), pa.array(sha, pa.string())], ["id", "recipe", "text_sha256"])

    return texts.mapInArrow(run, "id long, recipe binary, text_sha256 string")


def chunk_contents(texts: DataFrame, digest: Callable[[bytes], bytes] = digest_of) -> DataFrame:
    """(chunk digest, content) of every chunk; a task leaves out those that it has just handed on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size = set(), 0
        for _, values in slices(batches):
            fresh = []
            for chunk in (c for parts in chunks(values) for c in parts):
                if chunk not in seen:
                    seen.add(chunk)
                    size += len(chunk)
                    fresh.append(chunk)
            yield pa.RecordBatch.from_arrays([pa.array([digest(c) for c in fresh], pa.binary()), pa.array(fresh, pa.binary())], ["chunk", "content"])
            if size > REMEMBERED:
                seen, size = set(), 0

    return texts.mapInArrow(run, "chunk binary, content binary")


def _told_apart(texts: DataFrame, ambiguous: DataFrame, digest: Callable[[bytes], bytes]) -> DataFrame:
    """(id, recipe) of the documents with an ambiguous chunk: its number among the contents of its digest follows the digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in slices(batches):
            rows = [(key, i, digest(c), c) for key, parts in zip(keys, chunks(values), strict=True) for i, c in enumerate(parts)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary(), pa.binary()))], ["id", "position", "chunk", "content"])

    placed = texts.mapInArrow(run, "id long, position long, chunk binary, content binary").join(ambiguous, ["chunk", "content"], "left")
    identifier = F.concat("chunk", F.coalesce(F.encode(F.concat(F.lit("#"), F.col("number").cast("string")), "utf-8"), F.lit(b"")))
    listed = placed.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("position", identifier.alias("identifier")))).alias("parts"), F.max("number").alias("number"))
    return listed.where("number IS NOT NULL").select("id", F.expr("aggregate(parts.identifier, X'', (a, b) -> concat(a, b))").alias("told_apart"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest: Callable[[bytes], bytes] = digest_of) -> DataFrame:
    """Groups of documents with identical texts: (id, keep_id, group_size, text_sha256).

    Of equal texts the row with the largest id stays. A null text equals the empty text. One row per
    input row; ids should be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    listed = materialised(recipes(texts, digest))
    width = len(digest(b""))
    used = listed.select(F.explode(F.expr(f"transform(sequence(0, length(recipe) div {width}), i -> substring(recipe, i * {width} + 1, {width}))")).alias("chunk"))
    shared = materialised(used.where("length(chunk) > 0").groupBy("chunk").count().where("count > 1").select("chunk"))
    contents = chunk_contents(texts, digest).join(shared, "chunk", "left_semi").distinct()
    clashing = contents.groupBy("chunk").agg(F.count("*").alias("n")).where("n > 1").select("chunk")
    clashing = materialised(clashing)
    if not clashing.isEmpty():
        number = F.row_number().over(Window.partitionBy("chunk").orderBy("content"))
        ambiguous = materialised(contents.join(clashing, "chunk", "left_semi").select("chunk", "content", number.alias("number")))
        listed = materialised(listed.join(_told_apart(texts, ambiguous, digest), "id", "left").withColumn("recipe", F.coalesce("told_apart", "recipe")).drop("told_apart"))
    groups = materialised(listed.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"))
    return listed.join(groups, "recipe", "left").select("id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"), "text_sha256")
