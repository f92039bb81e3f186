"""Reading the text tables and the few helpers that every text operator shares."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows and characters that are worked on together inside a task; bounds a worker's memory.
SLICE_ROWS, SLICE_CHARS = 512, 4_000_000


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Two columns, `id` and `text`; a null text becomes the empty text. Other columns are left behind."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of (id, text) batches in slices of bounded size. A single longer text is a slice of its own."""
    for batch in batches:
        ids, texts = batch.column(0), batch.column(1)
        for start in range(0, batch.num_rows, SLICE_ROWS):
            keys, values, size = [], [], 0
            for key, text in zip(ids.slice(start, SLICE_ROWS).to_pylist(), texts.slice(start, SLICE_ROWS).to_pylist(), strict=True):
                if values and size + len(text) > SLICE_CHARS:
                    yield keys, values
                    keys, values, size = [], [], 0
                keys.append(key)
                values.append(text)
                size += len(text)
            if values:
                yield keys, values
