"""Token counts of documents from the counts of their distinct pieces.

A text is cut into pieces whose tokens don't depend on each other, mostly single
words. Each distinct piece of the corpus is tokenised once; a document's count is
the sum over its pieces of frequency times tokens, and no ids are kept.

The pieces that occur most often, a fixed number of them, are held by every task,
so the words that fill a corpus are never shuffled. The long rest is summed
through a join on the piece.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipsync.llm.byte_bpe import KIND_CUT, units
from shipsync.llm.source import id_and_text, slices
from shipsync.operators.tables import materialised

#: Frequent pieces known to every task, and distinct pieces that a task counts before it hands them on.
FREQUENT, MOST_COUNTED = 100_000, 100_000
#: Bytes of the longest piece that is broadcast, so that the table stays small whatever the texts hold.
LONGEST = 64


def special_strings(tokenizer_file: str) -> list[str]:
    """The strings that the tokenizer takes as one token wherever they stand."""
    return [t.content for t in Tokenizer.from_file(tokenizer_file).get_added_tokens_decoder().values()]


def _pieces(text: str, special: list[str]) -> list[str]:
    """Independent pieces; a text with special strings is cut only where it can't cut through one."""
    return [text] if any(s in text for s in special) else units(text)


def _parts(piece: str, special: list[str]) -> list[str]:
    """A piece without the punctuation and numbers next to its word, which are pieces of their own."""
    return [piece] if piece.strip().isalpha() or any(s in piece for s in special) else KIND_CUT.split(piece)


def piece_counts(texts: DataFrame, tokenizer_file: str, special: list[str]) -> DataFrame:
    """Distinct pieces of all texts: (piece, n occurrences, tokens)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()

        def flushed() -> pa.RecordBatch:
            parts = Counter()
            for piece, n in seen.items():
                for part in _parts(piece, special):
                    parts[part] += n
            return pa.RecordBatch.from_arrays([pa.array(list(parts), pa.string()), pa.array(list(parts.values()), pa.int64())], ["piece", "n"])

        for _, values in slices(batches):
            for text in values:
                seen.update(_pieces(text, special))
            if len(seen) > MOST_COUNTED:
                yield flushed()
                seen.clear()
        yield flushed()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already fill the cores
        tokenizer = Tokenizer.from_file(tokenizer_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1024):
                part = batch.slice(start, 1024)
                tokens = [len(e.ids) for e in tokenizer.encode_batch_fast(part.column(0).to_pylist(), add_special_tokens=False)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(tokens, pa.int64())], ["piece", "n", "tokens"])

    return texts.mapInArrow(count, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).mapInArrow(tokenise, "piece string, n long, tokens long")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Tokens of every whole text: (id, n_bytes, n_tokens).

    One row per input row, repeated ones too. A null or empty text has 0 bytes and 0 tokens.
    Special strings inside a text count as the tokenizer counts them by default; none are added.
    """
    texts = id_and_text(docs, id_col, text_col)
    special = special_strings(tokenizer_file)
    pieces = materialised(piece_counts(texts, tokenizer_file, special))
    top = pieces.where(F.octet_length("piece") <= LONGEST).orderBy(F.desc("n"), "piece").limit(frequent).select("piece", "tokens").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(top.column(0).to_pylist(), top.column(1).to_pylist(), strict=True)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = known.value
        row = TaskContext.get().partitionId() << 33
        for keys, values in slices(batches):
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for key, text in zip(keys, values, strict=True):
                found, rest = 0, Counter()
                for piece in _pieces(text, special):
                    if piece in tokens:
                        found += tokens[piece]
                        continue
                    for part in _parts(piece, special):
                        if part in tokens:
                            found += tokens[part]
                        else:
                            rest[part] += 1
                row += 1
                # The id and what is known already go with the document's first row; a document without other pieces gets a row that matches none.
                rest = rest or {f"\0{row}": 0}
                first = [0] * (len(rest) - 1)
                for column, more in zip(out, ([row] * len(rest), [key, *[None] * len(first)], [len(text.encode()), *first], [found, *first], rest.keys(), rest.values()), strict=True):
                    column.extend(more)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, (*[pa.int64()] * 4, pa.string(), pa.int64()), strict=True)], ["row", "id", "n_bytes", "found", "piece", "times"])

    rows = texts.mapInArrow(look_up, "row long, id long, n_bytes long, found long, piece string, times long")
    return (
        rows.join(pieces.select("piece", "tokens"), "piece", "left")
        .groupBy("row")
        .agg(F.max("id").alias("id"), F.sum("n_bytes").alias("n_bytes"), F.sum(F.col("found") + F.col("times") * F.coalesce("tokens", F.lit(0))).alias("n_tokens"))
        .drop("row")
    )
