"""Byte-level BPE encoding and decoding as a reduction over a tree of text halves.

Encoded text forms a monoid: two encoded neighbours are joined by encoding a
small window around their boundary again. The window grows on each side until
it reaches a point at which the vocabulary's split pattern always cuts; tokens
beyond such a point can't depend on the other side, so they stay as they are.
Decoding concatenates the bytes of both halves up the same kind of tree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from shipsync.llm.byte_bpe import CUT, rank_file_encoding
from shipsync.llm.source import id_and_text, slices

#: Characters of a leaf, and of the first boundary window on each side.
LEAF, WINDOW = 16_384, 32


def encode(encoding: tiktoken.Encoding, text: str, leaf: int = LEAF) -> list[int]:
    """Token ids of the text, equal to encoding it in one go. The empty text has none."""
    if len(text) <= leaf:
        return encoding.encode_ordinary(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join(encoding, left, encode(encoding, left, leaf), right, encode(encoding, right, leaf))


def join(encoding: tiktoken.Encoding, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
    """Ids of left + right from the ids of both."""
    start, end = _last_cut(left), _first_cut(right)
    stale_left, stale_right = encoding.encode_ordinary(left[start:]), encoding.encode_ordinary(right[:end])
    window = encoding.encode_ordinary(left[start:] + right[:end])
    return left_ids[: len(left_ids) - len(stale_left)] + window + right_ids[len(stale_right) :]


def _last_cut(text: str) -> int:
    """Where the tokens at the end of the text may still change: its last independent point, or 0."""
    size = WINDOW
    while True:
        start = max(0, len(text) - size)
        cuts = [m.start() for m in CUT.finditer(text, start)]
        if cuts or not start:
            return cuts[-1] if cuts else 0
        size *= 2


def _first_cut(text: str) -> int:
    """Up to where the tokens at the start of the text may still change: its first independent point, or its end."""
    found = CUT.search(text)
    return found.start() if found else len(text)


def decode(encoding: tiktoken.Encoding, ids: list[int], leaf: int = LEAF) -> bytes:
    if len(ids) <= leaf:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(encoding, ids[:middle], leaf) + decode(encoding, ids[middle:], leaf)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text: (id, ids binary of little-endian unsigned 32-bit integers, n_tokens).

    A null or empty text has no ids. Repeated rows each give a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_file_encoding(rank_file)
        for keys, texts in slices(batches):
            ids = [np.array(encode(encoding, text), "<u4") for text in texts]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()), pa.array([len(x) for x in ids], pa.int64())], ["id", "ids", "n_tokens"])

    return id_and_text(docs, id_col, text_col).mapInArrow(run, "id long, ids binary, n_tokens long")


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Adds the decoded bytes to rows of `encode_documents`: (id, ids, n_tokens, decoded binary). Null ids decode to nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_file_encoding(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts = [decode(encoding, np.frombuffer(x or b"", "<u4").tolist()) for x in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], [*part.schema.names, "decoded"])

    return encoded.select("id", "ids", "n_tokens").mapInArrow(run, "id long, ids binary, n_tokens long, decoded binary")
