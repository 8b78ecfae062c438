"""Chat formatting with one training example for each assistant reply.

Every assistant turn becomes its own example: all turns before it are context and
only its text is trainable. Markers cannot occur inside turns, because the control
strings in texts are escaped, and the escapes can be undone without loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"


def escaped(text: Column) -> Column:
    """Text in which no marker can begin."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def reply_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn",
                   role: str = "role", text: str = "text") -> DataFrame:
    """One row per assistant turn: ``conv_id``, ``example`` (from 0), ``formatted``, and the
    trainable characters ``loss_start`` (from 0) and ``loss_chars``.

    Turns left after the last reply come as one more example in which nothing is
    trainable, so no turn is lost. Null roles and texts are empty, repeated rows are
    turns of their own, turns of equal number are ordered by role and text, and rows
    without a conversation id form one conversation.
    """
    parts = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                     F.coalesce(F.col(text), F.lit("")).alias("text"))
    whole = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(parts)).alias("turns"))
    shown = whole.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), F.concat(F.lit(ROLE), escaped(t["role"]), F.lit(TEXT)).alias("head"),
        escaped(t["text"]).alias("body"))).alias("turns"))
    last = F.size("turns") - 1
    ends = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    each = shown.select("conv_id", "turns", F.posexplode(ends).alias("example", "stop"))
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("stop")), lambda t: F.concat(t["head"], t["body"], F.lit(END))), "")
    target = F.get("turns", F.col("stop"))
    before = F.concat(context, target["head"])
    return (each.select("conv_id", "example", before.alias("before"), target["body"].alias("body"),
                        (target["role"] == "assistant").alias("trained"))
            .select("conv_id", "example", F.concat("before", "body", F.lit(END)).alias("formatted"),
                    F.length("before").cast("bigint").alias("loss_start"),
                    F.when(F.col("trained"), F.length("body")).otherwise(0).cast("bigint").alias("loss_chars")))


def parsed_turns(formatted: Column) -> Column:
    """Turns of a formatted example, as an array of (role, text)."""
    pieces = F.filter(F.split(formatted, r"<\|role\|>", -1), lambda _, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(p, TEXT, 1)).alias("role"),
        unescaped(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text")))


def example_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text."""
    trained = F.expr("substring(formatted, int(loss_start) + 1, int(loss_chars))")
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", unescaped(trained).alias("text")))).alias("losses"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
    rows = whole.select("conv_id", parsed_turns(F.col("longest")).alias("turns"),
                        F.array_join("losses.text", "").alias("loss"), "formatted_chars")
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(listed.cast("binary"), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
