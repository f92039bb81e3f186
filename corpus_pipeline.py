"""From raw documents to packed training sequences.

Each stage reads what the stage before it has kept. The first three return the
columns of `documents` with fewer rows; the last returns the pieces of the
packed sequences. `run` writes every stage to Parquet in the shared working
folder, so an executor lost in one stage doesn't repeat the ones before it. A new
call starts from the documents again.

A null text counts as an empty one and stays null in what is returned. Texts of
any length count whole. Other columns are handed on, whatever their names, up to
packing. No documents give no rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.llm import curve_packing, exact_copies, near_duplicates, quality_model
from shipsync.llm.queries import held_out, tokenizer_file
from shipsync.llm.source import read_table
from shipsync.operators.tables import materialised
from shipsync.session import work_path

#: Documents that score lower are more likely bad than good.
LEAST_QUALITY = 0.5


def unused_name(docs: DataFrame, name: str) -> str:
    """The name, with underscores before it until no column of the documents has it."""
    while name.lower() in (column.lower() for column in docs.columns):
        name = "_" + name
    return name


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality classifier doesn't reject. Repeated rows and empty texts are scored like any other."""
    model = quality_model.train(docs, read_table(spark, sf_dir, "labels").where(~held_out("doc_id")))
    return docs.where(quality_model.quality_score(model, docs["text"]) >= LEAST_QUALITY)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with identical texts, the one with the largest id. Of a repeated row one stays.

    An id that has several texts loses only those that are copies.
    """
    digest = unused_name(docs, "text_hash")
    copies = materialised(exact_copies.exact_copies(docs).where("group_size > 1").select(F.col("id").alias("doc_id"), "keep_id", F.col("text_sha256").alias(digest)))
    row = ["doc_id", digest]
    kept = docs.withColumn(digest, text_hash()).join(copies.where("doc_id <> keep_id").select(row).distinct(), row, "left_anti")
    repeated = materialised(copies.where("doc_id = keep_id").groupBy(row).count().where("count > 1").select(row))
    if not repeated.isEmpty():
        kept = kept.join(repeated, row, "left_anti").unionByName(kept.join(repeated, row, "left_semi").dropDuplicates(row))
    return kept.select(docs.columns)


def text_hash() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)


def with_row_key(docs: DataFrame, key: str) -> DataFrame:
    """The documents with a column `key`: their id, or for ids that have several texts a number per text, larger than any usual id."""
    repeated = materialised(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs.withColumn(key, F.col("doc_id"))
    number = F.shiftrightunsigned(F.xxhash64("doc_id", text_hash()), 2) + F.lit(2**62)
    alone, several = docs.join(repeated, "doc_id", "left_anti"), docs.join(repeated, "doc_id", "left_semi")
    return alone.withColumn(key, F.col("doc_id")).unionByName(several.withColumn(key, number))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id. Texts whose id has several stay only if no other does.

    Texts without words are no near duplicates of any other.
    """
    key = unused_name(docs, "row_key")
    keyed = with_row_key(docs, key)
    dropped = near_duplicates.near_duplicate_groups(keyed, id_col=key).where("id <> component").select(F.col("id").alias(key))
    return keyed.join(dropped, key, "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents packed into sequences of 2048 tokens, a row per piece. An empty text is its end mark alone."""
    return curve_packing.pack(docs, tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


STAGES = [("quality", good_documents), ("exact_copies", without_copies), ("near_duplicates", without_near_copies), ("packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder and return the last one's rows."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
