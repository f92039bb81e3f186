"""Formatting conversations for chat training, with a mask of what the model learns to say.

A conversation's turns are collected and sorted, neighbouring turns of one role
share a block, and the pieces are concatenated:

    <|im_start|>user
    first text<|im_sep|>second text<|im_end|>
    <|im_start|>assistant
    answer<|im_end|>

Control strings inside a text (this template's own, sentence marks and
instruction marks) get a backslash after their first character; one that already
has backslashes there gets one more, so `unescape` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What makes a control string of a "<" or "[" before it.
CONTROL_REST = r"(?=\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)" + CONTROL_REST, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[]\\*)\\" + CONTROL_REST, "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: (conv_id, pieces array<struct<text, learned>>, formatted).

    `formatted` is all pieces in order; `learned` marks those under the loss mask, the escaped texts
    of `learned_role`. Turns are ordered by number, unnumbered ones first, ties by role and text,
    repeated rows all stay. A null role is the role "", a null text is empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        learned = t["role"] == learned_role
        opens = F.get("roles", i - 1).isNull() | (F.get("roles", i - 1) != t["role"])
        closes = F.get("roles", i + 1).isNull() | (F.get("roles", i + 1) != t["role"])
        return F.array(
            F.struct(F.when(opens, F.concat(F.lit(START), escape(t["role"]), F.lit("\n"))).otherwise(SEPARATOR).alias("text"), F.lit(False).alias("learned")),
            F.struct(escape(t["text"]).alias("text"), learned.alias("learned")),
            F.struct(F.when(closes, END).otherwise("").alias("text"), F.lit(False).alias("learned")),
        )

    return (
        sorted_turns.withColumn("roles", F.col("turns.role"))
        .select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
        .withColumn("formatted", F.array_join("pieces.text", ""))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    blocks = F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, "\n", 1)
        texts = F.split(F.substr(block, F.length(role) + 2, F.length(block) - F.length(role) - 1 - len(END)), r"<\|im_sep\|>", -1)
        return F.transform(texts, lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))
