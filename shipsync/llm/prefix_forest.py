"""Approximate nearest neighbours by cosine, with a forest of sorted hash strings.

In every tree a vector has a long bit string, one bit for the side of each random
plane it lies on, and the strings are kept as a sorted array. A query descends to
the strings that share its longest prefix; the best of these matches shows how
near its neighbours are at least. It then ascends in all trees at once, to the
shortest prefix at which a neighbour that near would be missed by every tree with
no more than the allowed probability, and all vectors under these prefixes are
scored exactly. Close neighbours therefore need few candidates, and vectors
without structure need many.

The vectors are dealt into blocks, each with a forest of its own that is built
once. The queries stream past every forest, so a task holds one block and a batch
of queries, however many there are of either.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TREES, DEPTH = 24, 24
#: Allowed probability of missing a neighbour that is as near as the last one wanted.
MISS = 0.03
#: Vectors of a block.
BLOCK = 16_384


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(vectors.flatten(), np.float64).reshape(rows, -1)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]:
    """Neighbouring rows with the same (size, block, asks): these values, the ids and the vectors."""
    keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
    edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1), len(keys)]
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        if end > start:
            rows = batch.slice(start, end - start)
            yield tuple(keys[start].tolist()), rows["id"].to_numpy(), _matrix(rows["vector"], end - start)


class Forest:
    def __init__(self, vectors: np.ndarray):
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        self.planes = np.random.Generator(np.random.PCG64(11)).standard_normal((vectors.shape[1], TREES * DEPTH)).astype(np.float32)
        strings = self.strings(self.vectors)
        self.order = np.argsort(strings, axis=0, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=0)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit string of each vector in each tree, as an integer."""
        sides = (vectors @ self.planes > 0).reshape(len(vectors), TREES, DEPTH)
        return sides @ (1 << np.arange(DEPTH - 1, -1, -1, dtype=np.int64))

    def candidates(self, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
        """For each query, the rows that may be among its `wanted` nearest."""
        queries = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
        strings, out = self.strings(queries), []
        places = np.stack([np.searchsorted(self.sorted[:, t], strings[:, t]) for t in range(TREES)], axis=1)
        around = np.arange(-wanted, wanted)
        for query, string, place in zip(queries, strings, places, strict=True):
            near = np.unique(self.order[np.clip(place[:, None] + around, 0, len(self.order) - 1), np.arange(TREES)[:, None]])
            scores = np.sort(self.vectors[near] @ query)
            agree = 1 - np.arccos(np.clip(scores[-wanted] if len(scores) >= wanted else -1, -1, 1 - 1e-6)) / np.pi
            # Misses of all trees at a depth: (1 - agree ** depth) ** TREES.
            depth = int(np.log(1 - MISS ** (1 / TREES)) / np.log(agree)) if agree > 0 else 0
            rest = DEPTH - min(depth, DEPTH)
            prefix = string >> rest << rest
            ranges = [self.order[slice(*np.searchsorted(self.sorted[:, t], (prefix[t], prefix[t] + (1 << rest)))), t] for t in range(TREES)]
            found = np.zeros(len(self.order), bool)
            found[near] = True
            for rows in ranges:
                found[rows] = True
            out.append(np.flatnonzero(found))
        return out


def usable(vector: Column) -> Column:
    """The vector has components, all of them finite numbers, and isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The `k` nearest vectors found for each query: (query_id, rank from 1, id, score), nearest first, ties to the smaller id.

    Both tables have the id and vector columns. The score is the cosine in double precision. A vector
    that is null, zero or has null or infinite components takes no part, and vectors of different
    length aren't compared. A row with the query's own id is no candidate; fewer than k candidates
    give fewer rows. Queries with repeated ids aren't told apart.
    """

    def clean(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.where(usable(F.col("vector"))).withColumn("size", F.size("vector"))

    vectors, queries = clean(vectors), clean(queries).dropDuplicates(["id"])
    blocks = -(-vectors.count() // BLOCK) or 1

    def answers(forest: Forest, ids: np.ndarray, matrix: np.ndarray, own: np.ndarray, wanted: np.ndarray) -> pa.RecordBatch:
        out: list[tuple[int, int, float]] = []
        for query_id, query, found in zip(own, wanted, forest.candidates(wanted, k + 1), strict=True):
            found = found[ids[found] != query_id]
            if len(found) > k:
                rough = forest.vectors[found] @ (query / np.linalg.norm(query)).astype(np.float32)
                found = found[rough >= np.partition(rough, -k)[-k] - 1e-5]
            lengths = np.sqrt((matrix[found] * matrix[found]).sum(axis=1))
            scores = (matrix[found] * query).sum(axis=1) / (lengths * np.sqrt((query * query).sum()))
            best = np.lexsort((ids[found], -scores))[:k]
            out += zip([query_id] * len(best), ids[found][best], scores[best], strict=True)
        columns = zip(*out, strict=True) if out else ([], [], [])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, forest = None, [], None
        for batch in batches:
            for (size, block, asks), ids, matrix in _stretches(batch):
                if (size, block) != current:
                    current, held, forest = (size, block), [], None
                if not asks:
                    held.append((ids, matrix))
                elif held:
                    if forest is None:
                        held = [tuple(np.concatenate(parts) for parts in zip(*held, strict=True))]
                        forest = Forest(held[0][1])
                    yield answers(forest, *held[0], ids, matrix)

    rows = vectors.select("size", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"), F.lit(0).alias("asks"), "id", "vector")
    asked = queries.select("size", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.lit(1).alias("asks"), "id", "vector")
    keys = ["size", "block"]
    found = rows.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "asks", "id").mapInArrow(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
