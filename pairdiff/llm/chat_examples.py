"""Training examples from conversations: one for every assistant turn.

An example's text holds all turns up to and including one assistant reply,
and only that reply is trainable.  Turns after the last reply, or a
conversation without any, give one more example that trains nothing, so the
output always holds the whole conversation.

A turn reads ``<|turn|>role<|text|>text<|end|>``.  Control strings inside
roles and texts get a backslash after their first character, one more for
each they already have, so no text can imitate a control string and
``unescape`` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: What follows the first character of a control string: the template's own, and those of common tokenizers.
_REST = r"\||/?s>|/?INST\]|/?SYS>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({_REST})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_REST})", "$1$2$3")


def chat_examples(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end) from rows (conv_id, turn, role, text).

    Turns are ordered by turn, then role and text, so repeated turn numbers
    have one order; repeated rows count as turns of their own.  A null role or
    text is empty.  ``example`` counts from 0; ``loss_start`` and ``loss_end``
    bound the trainable reply in code points, end exclusive, and are null
    where nothing is trained.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    formatted = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == "assistant").alias("reply"),
        ),
    )
    ends = F.expr(
        "filter(sequence(0, size(parts) - 1), i -> parts[i].reply OR i = size(parts) - 1)"
    )
    return (
        turns.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(row)).alias("turns"))
        .select("conv_id", formatted.alias("parts"))
        .select("conv_id", "parts", F.posexplode(ends).alias("example", "last"))
        .select(
            "conv_id",
            "example",
            F.concat(
                F.array_join(
                    F.transform(
                        F.slice("parts", F.lit(1), F.col("last")), lambda t: F.concat(t["head"], t["body"], F.lit(END))
                    ),
                    "",
                ),
                F.get("parts", F.col("last"))["head"],
            ).alias("before"),
            F.get("parts", F.col("last")).alias("final"),
        )
        .select(
            "conv_id",
            "example",
            F.concat("before", "final.body", F.lit(END)).alias("text"),
            F.when(F.col("final.reply"), F.length("before")).alias("loss_start"),
            F.when(F.col("final.reply"), F.length("before") + F.length("final.body")).alias("loss_end"),
        )
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, what its examples hold: turns, trainable text and formatted length.

    The turns come from the longest example; ``turns`` is an array of
    (role, text), ``loss_text`` all text under the loss mask in order.
    """
    trained = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    turns = F.transform(
        F.slice(F.split("whole", r"<\|turn\|>"), F.lit(2), F.size(F.split("whole", r"<\|turn\|>"))),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )
    return (
        examples.groupBy("conv_id")
        .agg(
            F.max_by("text", "example").alias("whole"),
            F.sum(F.length("text")).alias("formatted_chars"),
            F.sort_array(F.collect_list(F.when(F.col("loss_start").isNotNull(), F.struct("example", trained.alias("text"))))).alias("replies"),
        )
        .select(
            "conv_id",
            turns.alias("turns"),
            F.array_join(F.transform("replies", lambda r: unescape(r["text"])), "").alias("loss_text"),
            F.col("formatted_chars").cast("long").alias("formatted_chars"),
        )
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe, read back from the examples, what can be recovered."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chat_examples(turns)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
