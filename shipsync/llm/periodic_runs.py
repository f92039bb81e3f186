"""Stretches of text that repeat a few words over and over, by string synchronising sets.

A run is a longest stretch of words with a period, repeated at least four times.
Periods under eight are found by comparing the words with themselves, moved by
the period. Longer ones are found scale by scale, for periods from `scale` up to
twice that. At each scale some positions are selected, by the hashes of the next
words alone: those whose window of `scale` words has the smallest hash within
reach. Equal texts select equal positions, so inside a run the selection repeats
with the period, and two neighbouring positions with the same context, one period
apart, propose it. The stretch around them is then compared word by word.

Windows that lie inside a run with a much shorter period would all be equal and
flood the selection. They take no part in it: their periods are known by then.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shipsync.llm.hashing import mix
from shipsync.llm.source import id_and_text, slices

#: A run repeats its period this often at least.
TIMES = 4
#: The first scale; shorter periods are found directly.
FIRST = 8
_ODD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.uint64(2**64 - 1)

RUNS = "array<struct<start: long, length: long, period: long>>"


def _stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every `size` values in a row."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    return values if width == size else np.minimum(values[: len(values) - (size - width)], values[size - width :])


def _agreement(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of the two arrays are equal."""
    at, step, size = 0, 64, min(len(left), len(right))
    while at < size:
        end = min(size, at + step)
        differs = np.flatnonzero(left[at:end] != right[at:end])
        if len(differs):
            return at + int(differs[0])
        at, step = end, 2 * step
    return size


def _proposals(names: np.ndarray, context: np.ndarray, known: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions followed by another with the same context, and the distance between them.

    `names` are hashes of the windows of `scale` words, `context` of twice that; `known` marks windows left out.
    """
    names = np.where(known, _NONE, names)
    least = _sliding_minimum(names, scale + 1)
    chosen = np.flatnonzero((least != _NONE) & ((least == names[: len(least)]) | (least == names[scale:])))
    order = chosen[np.argsort(context[chosen], kind="stable")]
    distance = np.diff(order)
    fits = (context[order[1:]] == context[order[:-1]]) & (distance >= scale) & (distance < 2 * scale)
    at = np.sort(order[:-1][fits] * (4 * scale) + distance[fits])
    return at // (4 * scale), at % (4 * scale)


def periodic_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs (start, end, smallest period) of numbered words, in order.

    `longest` bounds the length of a text where several follow each other, parted by unique numbers.
    """
    found: dict[tuple[int, int], int] = {}
    size = len(words)
    longest = longest or size
    for period in range(1, min(FIRST, longest // TIMES + 1)):
        starts, ends = _stretches(words[period:] == words[:-period])
        long = ends - starts >= (TIMES - 1) * period
        for start, end in zip(starts[long].tolist(), (ends[long] + period).tolist(), strict=True):
            found.setdefault((start, end), period)

    names, scale = mix(words.astype(np.uint64) * _ODD + np.uint64(1)), 1
    while TIMES * scale <= longest:
        context = mix(names[:-scale] * _ODD + names[scale:])
        if scale >= FIRST:
            inside = np.zeros(size + 1, np.int64)
            for (start, end), period in found.items():
                if TIMES * period <= scale <= end - start:
                    inside[start] += 1
                    inside[end - scale + 1] -= 1
            reached: dict[int, int] = {}
            known = np.cumsum(inside)[: len(names)] > 0
            for at, period in zip(*(part.tolist() for part in _proposals(names, context, known, scale)), strict=True):
                if at < reached.get(period, 0):
                    continue
                end = at + period + _agreement(words[at:], words[at + period :])
                start = at - _agreement(words[:at][::-1], words[: at + period][::-1])
                reached[period] = end - period
                if end - start >= TIMES * period:
                    found.setdefault((start, end), period)
        names, scale = context, 2 * scale
    return sorted((start, end, period) for (start, end), period in found.items())


def collapsed_runs(docs: DataFrame, min_words: int = 6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the runs of every text and keep one period of each: (id, runs, text).

    `runs` holds (start, length, period) in words, by start, then period: all longest stretches of at least
    `min_words` words that repeat their smallest period four times. A word is dropped from the text if a
    run holds it after its first period. Words are parted by ASCII white space and compared exactly; those
    that stay are joined by single spaces. Null, empty and blank texts have no runs and an empty text.
    Texts of any length are searched whole. One row per input row, repeated ones too; other columns are
    left behind, whatever their names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in slices(batches):
            texts = [value.encode("utf-8", "surrogatepass").split() for value in values]
            numbers: dict[bytes, int] = {}
            # Each text ends with a number of its own, so that no run crosses into the next.
            parts = [np.array([*(numbers.setdefault(word, len(numbers)) for word in text), -1 - k], np.int64) for k, text in enumerate(texts)]
            begins = np.cumsum([0, *(len(part) for part in parts)])
            runs: list[list[dict]] = [[] for _ in texts]
            keep = np.zeros(begins[-1] + 1, np.int64)
            for start, end, period in periodic_runs(np.concatenate(parts), max(len(text) for text in texts)):
                if end - start >= min_words:
                    owner = int(np.searchsorted(begins, start, "right")) - 1
                    runs[owner].append({"start": start - int(begins[owner]), "length": end - start, "period": period})
                    keep[start + period] += 1
                    keep[end] -= 1
            keep = np.cumsum(keep) == 0
            kept = (compress(text, keep[begin : begin + len(text)].tolist()) if own else text for text, begin, own in zip(texts, begins.tolist(), runs, strict=False))
            left = [b" ".join(words).decode("utf-8", "surrogatepass") for words in kept]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(runs, kind), pa.array(left, pa.string())], ["id", "runs", "text"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, f"id long, runs {RUNS}, text string")
