"""Near-duplicate documents by a chosen-path similarity join over their word shingles.

Every tree branches a document by a few of its shingles, each the smallest under
a random order (minwise), so two documents stay together for one more level with
a probability equal to their similarity. A node is compared exhaustively as soon
as it is small; only large nodes branch further. Independent trees bring the
recall of links to the target.

Nodes that stay large, as groups of near copies do, are dealt into small blocks.
A first round offers each document one link in every block and confirms it on the
full shingle sets. A second round looks at every remaining pair of a node whose
ends aren't connected yet, across its blocks too: their full sets meet inside one
task a block, which hands on a single link for two components. So no more rows
are written for a group than it has members, however alike these are.

Where many documents of a node stay unconnected, as pages that only share a
template do, that node branches once more, by shingles that are rare among such
documents: two sets that reach the threshold have one of their rarest in common.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipsync.llm.hashing import mix, shingle_sets
from shipsync.llm.source import id_and_text, slices
from shipsync.operators.components import components
from shipsync.operators.tables import materialised

#: Levels of the first nodes and of the deepest ones.
FIRST, LEVELS = 3, 6
#: Share of links at the threshold that may be missed where all nodes stay large down to the deepest level.
MISSED = 1e-4
#: Documents of a node that is compared exhaustively.
SMALL = 48
#: Documents on each side of a block in the second round.
PART = 256
#: Parts of documents outside a node's main component that meet the whole node; with more, the node branches by rare shingles.
FEW_PARTS = 4
#: Counters that tell rare shingles from common ones. Shingles share them, which costs time at most.
COUNTERS = 1 << 18
#: Agreement of two sketches under the threshold by this much, about five standard deviations, rules a link out.
MARGIN = 0.17


def trees_for(threshold: float) -> int:
    """Trees that keep to MISSED: two documents share a deepest node of one tree with probability threshold ** LEVELS.

    That makes 31 trees at 0.8 and 20 at 0.85.
    """
    apart = 1 - threshold**LEVELS
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart > MISSED else 1


def _orders(trees: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, trees * LEVELS, np.uint64) * np.uint64(2) + np.uint64(1)


def _minima(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each order, without its lowest bits."""
    least = np.full(len(orders), 2**64 - 1, np.uint64)
    for start in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[start : start + 1024, None] * orders).min(axis=0), out=least)
    return least >> np.uint64(16)


def _first_nodes(minima: np.ndarray) -> np.ndarray:
    """Each tree's node at level FIRST, as a hash of the tree's number and the minima on the way."""
    paths = minima.reshape(-1, LEVELS)
    nodes = np.arange(1, len(paths) + 1, dtype=np.uint64)
    for level in range(FIRST):
        nodes = mix(nodes * np.uint64(0x9E3779B97F4A7C15) + paths[:, level])
    return nodes.view(np.int64)


def fingerprints(texts: DataFrame, words: int, trees: int) -> DataFrame:
    """(id, n_shingles, same binary, nodes array<long>, sketch binary) of (id, text).

    `same` is equal for equal sets and null for empty ones. The sketch has a byte of every minimum, tree by tree.
    """
    orders = _orders(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in slices(batches):
            sets = shingle_sets(values, words)
            same = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            minima = [_minima(s, orders) if len(s) else None for s in sets]
            nodes = pa.array([None if m is None else _first_nodes(m) for m in minima], pa.list_(pa.int64()))
            sketches = pa.array([None if m is None else m.astype(np.uint8).tobytes() for m in minima], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()), pa.array(same, pa.binary()), nodes, sketches],
                ["id", "n_shingles", "same", "nodes", "sketch"],
            )

    return texts.mapInArrow(run, "id long, n_shingles long, same binary, nodes array<long>, sketch binary")


def _once(sizes: DataFrame, alike: Column, rows: int) -> DataFrame:
    """One node (node, count) of those with the same members, where `alike` tells members apart. There are up to `rows`."""
    return materialised(sizes.groupBy(alike.alias("alike"), "count").agg(F.min("node").alias("node")).select("node", "count"), rows)


def tree_nodes(prints: DataFrame, rows: int) -> tuple[DataFrame, DataFrame]:
    """Members of the nodes that are compared: small ones as (node, id), and those still large at the last level as (node, id, n).

    Large nodes branch one level at a time: a small node is compared if the one above it is large. The sizes of all
    deeper levels are counted together. Nodes of several trees with the same members are compared once. `rows` is
    how many nodes all documents have at one level.
    """
    size = [F.count("*").alias("count"), F.expr("bit_xor(xxhash64(id))").alias("members")]
    below = F.expr(f"substring(sketch, tree * {LEVELS} + {FIRST + 1}, {LEVELS - FIRST})")
    members = prints.select("id", "sketch", F.posexplode("nodes").alias("tree", "node")).select("node", "id", below.alias("below"))
    sizes = members.groupBy("node").agg(*size).where("count > 1")
    shared = materialised(members.join(_once(sizes, F.when(F.col("count") <= SMALL, F.col("members")).otherwise(F.col("node")), rows), "node"), rows)
    small = shared.where(F.col("count") <= SMALL).select("node", "id")

    def at(level: int) -> Column:
        return F.xxhash64("node", F.expr(f"substring(below, 1, {level - FIRST})"))

    steps = F.array(*(F.struct(F.lit(level).alias("level"), at(level - 1).alias("above"), at(level).alias("node")) for level in range(FIRST + 1, LEVELS + 1)))
    deeper = shared.where(F.col("count") > SMALL).select("id", F.explode(steps).alias("step")).select("id", "step.*")
    sizes = materialised(deeper.groupBy("level", "above", "node").agg(*size).where("count > 1"), rows)
    large = sizes.where(F.col("count") > SMALL)
    parted = sizes.where(F.col("count") <= SMALL)
    parted = parted.where(F.col("level") == FIRST + 1).unionByName(parted.join(large.select(F.col("node").alias("above")), "above", "left_semi").select(parted.columns))
    compared = _once(parted.unionByName(large.where(F.col("level") == LEVELS)), F.col("members"), rows)
    deepest = materialised(deeper.join(compared, "node").select("node", "id", "count"), rows)
    return small.unionByName(deepest.where(F.col("count") <= SMALL).select("node", "id")), deepest.where(F.col("count") > SMALL).select("node", "id", F.col("count").alias("n"))


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by their first column, `block`, regrouped so that no block is torn apart."""
    rest = None
    for batch in batches:
        if batch.num_rows:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            block = table.column(0).to_numpy()
            cut = int(np.searchsorted(block, block[-1]))
            rest = table.slice(cut)
            if cut:
                yield table.slice(0, cut)
    if rest is not None:
        yield rest


def _alike(table: pa.Table, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one block with different labels whose sketches allow the threshold: (earlier rows, later rows, agreement)."""
    block, labels = table["block"].to_numpy(), table["label"].to_numpy()
    sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint8).reshape(len(block), -1)
    for shift in range(1, len(block)):
        near = np.flatnonzero(block[shift:] == block[:-shift])
        if not len(near):
            return
        near = near[labels[near] != labels[near + shift]]
        alike = (sketches[near] == sketches[near + shift]).mean(axis=1)
        fits = alike >= threshold - MARGIN
        yield near[fits], near[fits] + shift, alike[fits]


def _sketched(blocks: DataFrame, prints: DataFrame) -> DataFrame:
    rows = blocks.join(prints.select("id", "sketch"), "id").select("block", "id", "label", "sketch")
    return rows.repartition("block").sortWithinPartitions("block", "id")


def offered_links(blocks: DataFrame, prints: DataFrame, threshold: float) -> DataFrame:
    """For each document of a block (block, id, label) its most similar partner with a smaller id: distinct (a, b), a < b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            ids = table["id"].to_numpy()
            best, partner = np.zeros(len(ids)), np.full(len(ids), -1)
            for earlier, later, alike in _alike(table, threshold):
                better = alike >= best[later]
                best[later[better]], partner[later[better]] = alike[better], earlier[better]
            has = np.flatnonzero(partner >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[partner[has]], pa.int64()), pa.array(ids[has], pa.int64())], ["a", "b"])

    return _sketched(blocks, prints).mapInArrow(run, "a long, b long").distinct()


def contested(blocks: DataFrame, prints: DataFrame, threshold: float) -> DataFrame:
    """The rows (block, id, label) that have a partner with another label in their block whose sketch allows the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            needed = np.zeros(table.num_rows, bool)
            for earlier, later, _ in _alike(table, threshold):
                needed[earlier] = needed[later] = True
            yield from table.select(["block", "id", "label"]).filter(pa.array(needed)).to_batches()

    return _sketched(blocks, prints).mapInArrow(run, "block long, id long, label long")


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets share, as a matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], (np.cumsum(times > 1) - 1)[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    counts = np.zeros((len(sets), len(sets)), np.float64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, (start, start + width)))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], column[part] - start] = 1
        counts += held @ held.T
    return counts


def linking_labels(blocks: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """Links (a, b) on full shingle sets between the labels of a block (block, id, label), one for any two labels."""
    texts = materialised(texts.join(blocks.select("id").distinct(), "id", "left_semi"))
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches):
            block = table["block"].to_numpy()
            edges = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1), len(block)]
            for start, end in zip(edges[:-1], edges[1:], strict=True):
                rows = table.slice(start, end - start)
                labels = rows["label"].to_numpy()
                sets = shingle_sets(rows["text"].to_pylist(), words)
                sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)
                one, other = np.nonzero((100 * shared >= percent * (sizes[:, None] + sizes - shared)) & (labels[:, None] < labels))
                if len(one):
                    pairs = np.unique(np.stack([labels[one], labels[other]]), axis=1)
                    yield pa.RecordBatch.from_arrays([pa.array(pairs[0], pa.int64()), pa.array(pairs[1], pa.int64())], ["a", "b"])

    rows = blocks.join(texts, "id").select("block", "id", "label", "text")
    return materialised(rows.repartition("block").sortWithinPartitions("block", "id").mapInArrow(run, "a long, b long").distinct())


def confirmed_links(pairs: DataFrame, texts: DataFrame, words: int, threshold: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the threshold. Only texts that some pair names are moved further."""
    named = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialised(texts.join(named, "id", "left_semi"))
    percent = round(100 * threshold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, last_set = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                a, b, text_a, text_b = (c.to_pylist() for c in batch.slice(start, 256).columns)
                keep = []
                for id_a, one, other in zip(a, text_a, shingle_sets(text_b, words), strict=True):
                    if id_a != last:
                        last, last_set = id_a, shingle_sets([one], words)[0]
                    shared = len(np.intersect1d(last_set, other, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(last_set) + len(other) - shared))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_b = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    with_both = with_b.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return materialised(with_both.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long"))


def _mixed(large: DataFrame, rows: int | None = None) -> DataFrame:
    """The nodes (node, main, parts, outer_parts) of (node, id, label) with several labels.

    `main` is the most frequent label. The parts say into how many pieces of bounded size all members and those with
    another label are cut.
    """
    counts = large.groupBy("node", "label").count()
    main = counts.groupBy("node").agg(F.max(F.struct("count", "label")).alias("main"), F.sum("count").alias("n")).where("main.count < n")
    parts, outer_parts = F.ceil(F.col("n") / PART), F.ceil((F.col("n") - F.col("main.count")) / PART)
    return materialised(main.select("node", F.col("main.label").alias("main"), parts.alias("parts"), outer_parts.alias("outer_parts")), rows)


def _crossing_blocks(large: DataFrame, mixed: DataFrame) -> DataFrame:
    """Blocks (block, id, label) in which every document outside the main component of a `mixed` node meets the whole node.

    Both sides are cut into parts, and each pair of parts is a block.
    """
    members = large.select("node", "id", "label").join(mixed, "node")

    def blocks(rows: DataFrame, own_parts: str, other_parts: str, own_first: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("id"), F.col(own_parts))
        spread = rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)))
        order = ("own", "other") if own_first else ("other", "own")
        return spread.select(F.xxhash64("node", *(F.col(c).cast("long") for c in order)).alias("block"), "id", "label")

    return blocks(members, "parts", "outer_parts", True).unionByName(blocks(members.where(F.col("label") != F.col("main")), "outer_parts", "parts", False))


def rare_nodes(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Nodes (node, id, label) of the documents (id, label, text) that share a shingle which is rare for both.

    All shingles have one order, rare ones first. Two sets that reach the threshold share one of the first that remain
    when each set is cut by the part they must have in common. Nodes with a single label are left out, and of those
    with the same members one is kept.
    """
    percent = round(100 * threshold)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(COUNTERS, np.int64)
        for _, texts in slices(batches):
            for shingles in shingle_sets(texts, words):
                np.add.at(held, shingles % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(held[used])], ["counter", "n"])

    # One row for each counter at most, whatever the number of documents.
    totals = docs.select("id", "text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    common = np.zeros(COUNTERS, np.int64)
    common[totals["counter"].to_numpy()] = totals["n"].to_numpy()

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            nodes = []
            for shingles in shingle_sets(texts, words):
                shared = -(-percent * len(shingles) // 100)
                order = np.lexsort((shingles, common[shingles % np.uint64(COUNTERS)]))
                nodes.append(shingles[order[: len(shingles) - shared + 1]].view(np.int64))
            ids = np.repeat(np.array(keys, np.int64), [len(n) for n in nodes])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(nodes)), pa.array(ids)], ["node", "id"])

    nodes = materialised(docs.select("id", "text").mapInArrow(rarest, "node long, id long").join(docs.select("id", "label"), "id"))
    sizes = nodes.groupBy("node").agg(F.count("*").alias("count"), F.expr("bit_xor(xxhash64(id))").alias("members"), (F.min("label") < F.max("label")).alias("mixed"))
    once = sizes.where("mixed").groupBy("members", "count").agg(F.min("node").alias("node")).select("node")
    return materialised(nodes.join(once, "node").select("node", "id", "label"))


def near_duplicate_groups(docs: DataFrame, words: int = 5, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents connected by links of at least `threshold` Jaccard similarity of their sets of `words` shingles.

    Returns (id, n_shingles, component): the component is the smallest id that is reachable, the
    document's own included. Texts with fewer words have one shingle, the whole sequence; null, empty
    and blank texts have none and are linked with nothing. One row per input row; ids should be unique.
    """
    texts = id_and_text(docs, id_col, text_col)
    prints = materialised(fingerprints(texts, words, trees_for(threshold)))
    size = prints.count()
    equal = materialised(prints.where("same IS NOT NULL").groupBy("same").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("same", "first"), size)
    with_first = prints.join(equal, "same", "left").select("id", "n_shingles", F.coalesce("first", "id").alias("first"), F.col("same").isNotNull().alias("linked"), "nodes", "sketch")
    distinct = materialised(with_first.where("linked AND id = first").select("id", "nodes", "sketch"), size)

    rows = size * trees_for(threshold)
    small, large = tree_nodes(distinct, rows)
    large = materialised(large, rows)
    blocks = materialised(small.select(F.xxhash64("node").alias("block"), "id"), rows)
    dealt = large.select(F.xxhash64("node", F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / SMALL))).alias("block"), "id")
    first_pairs = materialised(offered_links(blocks.unionByName(dealt).withColumn("label", F.col("id")), distinct, threshold), rows)
    links = confirmed_links(first_pairs, texts, words, threshold)
    labels = components(links)

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.join(labels, "id", "left").withColumn("label", F.coalesce("component", "id")).drop("component")

    large = materialised(labelled(large), rows)
    mixed = _mixed(large, rows)
    open_blocks = labelled(blocks).unionByName(_crossing_blocks(large, mixed.where(F.col("outer_parts") <= FEW_PARTS)))
    scattered = mixed.where(F.col("outer_parts") > FEW_PARTS)
    if not scattered.isEmpty():
        loose = large.join(scattered, "node", "left_semi").select("id", "label").distinct()
        rare = rare_nodes(materialised(texts.join(loose, "id")), words, threshold)
        open_blocks = open_blocks.unionByName(_crossing_blocks(rare, _mixed(rare)))
    open_blocks = materialised(contested(open_blocks, distinct, threshold))
    if not open_blocks.isEmpty():
        # A label is the smallest id of its component, so links between labels join whole components.
        joined = components(linking_labels(open_blocks, texts, words, threshold)).select(F.col("id").alias("component"), F.col("component").alias("joined"))
        again = labels.join(joined, "component", "left").select("id", F.coalesce("joined", "component").alias("component"))
        labels = materialised(again.unionByName(joined.select(F.col("component").alias("id"), F.col("joined").alias("component"))), size)
    return with_first.join(labels.select(F.col("id").alias("first"), "component"), "first", "left").select("id", "n_shingles", F.coalesce("component", "first").alias("component"))
