"""Chat turns as one training text per conversation, with the spans that count for the loss.

Everything is a DataFrame expression: turns are collected as structs and sorted,
neighbours of one role are folded into one block, and the blocks are concatenated.

A block is ``<|role:ROLE|>`` with its texts, each closed by ``<|end|>``.  Inside texts
a backslash is doubled and ``<|`` gets one in its middle; inside roles every ``|`` gets
one before it.  So no text can forge a mark, and undoing it gives back the very text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
_OPENING = r"(?s)^<\|role:((?:[^\\|]++|\\.)*+)\|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row for each conv_id of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, formatted (the text) and loss_spans: start and end, in code points
    of ``formatted``, of every text of ``learned_role``.  Turns follow their number; equal
    numbers follow role and text, and nulls come first.  Repeated rows are repeated turns.
    A null text or role is an empty one.  Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("ts"))
    # A turn opens a block unless its role is that of the turn before it.
    previous = F.concat(F.array(F.lit(None).cast("string")), F.transform("ts", lambda t: t["role"]))
    pieces = F.zip_with("ts", F.slice(previous, F.lit(1), F.size("ts")), lambda t, before: F.struct(
        F.when(t["role"].eqNullSafe(before), "").otherwise(
            F.concat(F.lit("<|role:"), escape_role(t["role"]), F.lit("|>"))).alias("opening"),
        escape(t["text"]).alias("body"), (t["role"] == learned_role).alias("learned")))
    merged = grouped.select("conv_id", pieces.alias("pieces"))
    spans = F.aggregate(
        "pieces", F.struct(F.lit(0).cast("bigint").alias("at"),
                           F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans")),
        lambda seen, p: F.struct(
            (seen["at"] + F.length(p["opening"]) + F.length(p["body"]) + len(END)).alias("at"),
            F.when(p["learned"], F.concat(seen["spans"], F.array(F.struct(
                (seen["at"] + F.length(p["opening"])).alias("start"),
                (seen["at"] + F.length(p["opening"]) + F.length(p["body"])).alias("end")))))
            .otherwise(seen["spans"]).alias("spans")),
        lambda seen: seen["spans"])
    text = F.array_join(F.transform("pieces", lambda p: F.concat(p["opening"], p["body"], F.lit(END))), "")
    return merged.select("conv_id", text.alias("formatted"), spans.alias("loss_spans"))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as structs of role and text in order."""
    closed = F.split(formatted, r"<\|end\|>", -1)
    parts = F.slice(closed, F.lit(1), F.size(closed) - 1)
    opened = F.transform(parts, lambda p: F.struct(
        F.regexp_extract(p, _OPENING, 1).alias("role"), p.startswith("<|role:").alias("opens"),
        F.regexp_replace(p, _OPENING, "").alias("text")))
    return F.aggregate(
        opened, F.array().cast("array<struct<role:string,text:string>>"),
        lambda seen, p: F.concat(seen, F.array(F.struct(
            F.when(p["opens"], unescape(p["role"])).otherwise(F.try_element_at(seen, F.lit(-1))["role"]).alias("role"),
            unescape(p["text"]).alias("text")))))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and digest what reading the formatted text gives back.

    Returns conv_id, n_turns, turns_sha256 (over role, line feed, text, line feed of every
    turn), loss_chars and loss_sha256 (the texts under the loss spans, joined) and
    formatted_chars.
    """
    done = format_conversations(turns)
    read = read_back(F.col("formatted"))
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(
        F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))), "")
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (done.select("conv_id", read.alias("turns"), learned.alias("learned"), F.length("formatted").cast("bigint").alias("formatted_chars"))
            .select("conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                    F.length("learned").cast("bigint").alias("loss_chars"),
                    F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars"))
