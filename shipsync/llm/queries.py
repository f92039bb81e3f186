"""Each text operator applied to its whole table, as a function of (spark, source_dir).

The results hold ids, counts and digests instead of texts, so that two runs are
compared cheaply; the operators themselves return texts, spans and ids.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipsync.llm import (
    article_text, bpe_tree, chat_format, conversation_repair, curve_packing, exact_copies, near_duplicates, periodic_runs, prefix_forest, quality_model, repeated_lines,
    simhash_groups, token_counts,
)
from shipsync.llm.source import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: (doc_id, n_tokens, ids_sha256, decoded_sha256)."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = bpe_tree.decode_documents(bpe_tree.encode_documents(read_table(spark, source_dir, "documents"), ranks), ranks)
    return decoded.select(F.col("id").alias("doc_id"), "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share: (doc_id, n_lines, n_dropped, kept_sha256)."""
    kept = repeated_lines.drop_repeated_lines(read_table(spark, source_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: (conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)."""
    formatted = chat_format.format_conversations(conversations)
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["learned"]), lambda p: chat_format.unescape(p["text"])), "")
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select("conv_id", "formatted", learned.alias("learned"), chat_format.read_turns(F.col("formatted")).alias("turns")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the tokens of every document: (doc_id, n_bytes, n_tokens, over_limit beyond 512 tokens)."""
    counts = token_counts.count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, a row per piece."""
    return curve_packing.pack(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json")).withColumnRenamed("id", "doc_id")


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find identical documents: (doc_id, keep_id, group_size, kept, text_sha256)."""
    copies = exact_copies.exact_copies(read_table(spark, source_dir, "documents"))
    return copies.select(F.col("id").alias("doc_id"), "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept"), "text_sha256")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents that share 85 % of their three-word shingles: (doc_id, n_shingles, component_id, kept)."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, source_dir, "documents"), words=3, threshold=0.85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept"))


def page_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of every page: (page_id, url, text, n_chars)."""
    pages = read_table(spark, source_dir, "pages")
    text = article_text.article_text("html")
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def held_out(doc_id: str | Column) -> Column:
    """The quarter of the documents, by a checksum of their id, whose labels are never learnt."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.7) -> DataFrame:
    """Score every document with a model of the labels that aren't held out: (doc_id, held_out, score, predicted)."""
    docs, labels = read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    model = quality_model.train(docs, labels.where(~held_out("doc_id")))
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), quality_model.quality_score(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding: (query_id, rank, vec_id, score)."""
    vectors = read_table(spark, source_dir, "embeddings")
    found = prefix_forest.nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)
    return found.withColumnRenamed("id", "vec_id")


def collapsed_documents(docs: DataFrame) -> DataFrame:
    """Find periodic runs of words and collapse them, with the run that repeats most often.

    Returns (doc_id, n_runs, start, length, period, exponent_milli, runs_sha256, collapsed_sha256).
    """
    found = periodic_runs.collapsed_runs(docs)
    # Exponents are compared as fractions, by cross products, so that ties are exact.
    longest = F.reduce("runs", F.get("runs", F.lit(0)), lambda best, r: F.when(r["length"] * best["period"] > best["length"] * r["period"], r).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[name].cast("string") for name in ("start", "length", "period"))), F.lit("\n")))
    return found.select("id", "runs", "text", longest.alias("longest")).select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )


def repaired_conversations(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Repair conversations and report on each of `conv_ids`; one without turns has zeros and an empty text.

    Returns (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit, repaired_sha256).
    """
    report = conv_ids.select("conv_id").distinct().join(conversation_repair.repair_report(turns), "conv_id", "left")
    return report.fillna(0).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def fingerprint_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits: (doc_id, fingerprint, component_id)."""
    groups = simhash_groups.simhash_groups(read_table(spark, source_dir, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id"))
