"""Packing documents into training sequences along a space-filling curve.

Each document's hashed words are projected to a few dimensions, and the place of
that point on a Hilbert curve orders the corpus, so documents with similar
vocabulary become neighbours. Ranges of the curve are packed independently: the
documents of a range form one stream of tokens that is cut every `length` tokens.
The last sequence of a range would need padding; it is cut into sequences whose
lengths are powers of two instead, which need none.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipsync.llm.byte_bpe import JsonVocabulary
from shipsync.llm.hashing import word_hashes
from shipsync.llm.source import id_and_text, slices

#: Dimensions of the projection, and bits of each; their product is the length of a key.
DIMENSIONS, BITS = 4, 12
PIECES = "id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points (n, dimensions) with coordinates below 2**bits."""
    x = points.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in range(len(x)):
            turned = (x[axis] >> level) & 1 == 1
            swap = np.where(turned, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(turned, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flips = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flips
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> level) & 1
    return key


def curve_keys(texts: list[str]) -> np.ndarray:
    """Each text's place on the curve. A text without words lies in the middle of the space."""
    words, starts = word_hashes(texts)
    points = np.zeros((len(texts), DIMENSIONS))
    sizes = np.maximum(np.diff(starts), 1)
    for axis in range(DIMENSIONS):
        # 16 bits of a word's hash are its random coordinate on this axis.
        sums = np.concatenate([[0.0], np.cumsum((words >> np.uint64(16 * axis) & np.uint64(0xFFFF)).astype(np.float64) - 32767.5)])
        points[:, axis] = np.diff(sums[starts]) / sizes
    scaled = 0.5 + np.arctan(points / 4000) / np.pi
    return hilbert_keys((scaled * (1 << BITS)).astype(np.int64).clip(0, (1 << BITS) - 1), BITS)


def pack(docs: DataFrame, vocabulary_file: str, end_id: int = 1, length: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of documents and where they lie: (id, start, length, ids_crc32, doc_tokens, sequence_id, offset).

    A document is its token ids and `end_id`; a null or empty text has the latter alone. Every id lies in
    exactly one piece, and pieces fill their sequence without gaps from offset 0. `ids_crc32` is that of the
    ids as little-endian unsigned 32-bit integers. `length` must be a power of two. A repeated row is packed
    as often as it occurs.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([pa.array(curve_keys(texts), pa.int64()), pa.array(keys, pa.int64()), pa.array(texts, pa.string())], ["place", "id", "text"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = JsonVocabulary(vocabulary_file)
        sequence = TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        open_pieces: list[tuple[int, int, bytes, int]] = []  # id, start, ids, the document's tokens
        filled = 0

        def close(size: int) -> None:
            """Make a sequence of the first `size` open tokens."""
            nonlocal sequence, filled
            offset = 0
            while offset < size:
                key, start, ids, total = open_pieces.pop(0)
                n = min(len(ids) // 4, size - offset)
                if 4 * n < len(ids):
                    open_pieces.insert(0, (key, start + n, ids[4 * n :], total))
                rows.append((key, start, n, zlib.crc32(ids[: 4 * n]), total, sequence, offset))
                offset += n
            sequence += 1
            filled -= size

        def batch() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows, strict=True) if rows else [[]] * 7)], [c.split()[0] for c in PIECES.split(", ")])
            rows.clear()
            return out

        for keys, texts in slices(batches):
            for key, text in zip(keys, texts, strict=True):
                ids = array("I", vocabulary.ids(text))
                ids.append(end_id)
                data, start = ids.tobytes(), 0
                while start < len(ids):
                    n = min(len(ids) - start, length - filled)
                    open_pieces.append((key, start, data[4 * start : 4 * (start + n)], len(ids)))
                    start, filled = start + n, filled + n
                    if filled == length:
                        close(length)
            yield batch()
        while filled:
            close(1 << filled.bit_length() - 1)
        yield batch()

    placed = id_and_text(docs, id_col, text_col).mapInArrow(place, "place long, id long, text string")
    return placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "text").mapInArrow(fill, PIECES)
