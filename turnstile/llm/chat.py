r"""Chat formatting: conversations as training text with a loss mask, in Spark expressions only.

A formatted conversation is a row of blocks, one for each stretch of turns of the same role:

    <|turn|>role<|says|>first text<|next|>second text<|end|>\n

Control strings inside roles and texts are escaped with a backslash after their first character, and
backslashes are doubled, so that the turns can be read back exactly. Besides the template's own,
common control strings of other chat formats are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnstile.llm.words import column

#: What follows the first character of a control string: <s> </s> [INST] [/INST] [SYS] <<SYS>> <| ...
_CONTROL = r"(?=\||s>|/s>|/?INST\]|<SYS>|</SYS>)"


def escape(text: Column) -> Column:
    """Text without control strings."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])" + _CONTROL, r"$1\\")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.replace(F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1"), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", learned_role: str = "assistant") -> DataFrame:
    """One row for each conversation: its id, ``formatted`` and ``loss_mask``.

    ``loss_mask`` has lengths in characters, in turn of text that is not learned and text that is:
    exactly the escaped texts of ``learned_role``. Turns are in order of ``turn`` (null first), then role
    and text; repeated rows all stay. Null roles and texts are empty; a null id is a conversation of its own.
    Other columns are not used.
    """
    rows = turns.select(
        column(turns, conversation).alias("id"), column(turns, turn).alias("turn"),
        F.coalesce(column(turns, role), F.lit("")).alias("role"), F.coalesce(column(turns, text), F.lit("")).alias("text"))
    ordered = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    starts = ordered.withColumn("starts", F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"])))
    blocks = starts.select("id", F.transform("starts", lambda at, k: F.struct(
        F.get("turns", at - 1)["role"].alias("role"),
        F.transform(F.slice("turns", at, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - at),
                    lambda t: escape(t["text"])).alias("texts"))).alias("blocks"))
    # what stands before a text, and the text; the end of a block belongs to no text
    pieces = blocks.select("id", F.flatten(F.transform("blocks", lambda b: F.concat(
        F.transform(b["texts"], lambda t, i: F.struct(
            F.when(i == 0, F.concat(F.lit("<|turn|>"), escape(b["role"]), F.lit("<|says|>"))).otherwise(F.lit("<|next|>")).alias("before"),
            t.alias("text"), (b["role"] == learned_role).alias("learned"))),
        F.array(F.struct(F.lit("<|end|>\n").alias("before"), F.lit("").alias("text"), F.lit(False).alias("learned")))))).alias("pieces"))
    return pieces.select(
        F.col("id").alias(conversation),
        F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), "").alias("formatted"),
        F.flatten(F.transform("pieces", lambda p: F.when(p["learned"], F.array(F.length(p["before"]), F.length(p["text"])))
                              .otherwise(F.array(F.length(p["before"]) + F.length(p["text"]), F.lit(0))))).alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda b: b != "")
    return F.flatten(F.transform(blocks, lambda b: F.transform(
        F.split(F.substring_index(b, "<|says|>", -1), r"<\|next\|>"),
        lambda t: F.struct(unescape(F.substring(F.substring_index(b, "<|says|>", 1), 9, 1 << 30)).alias("role"), unescape(t).alias("text")))))


def learned_texts(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the loss mask, unescaped."""
    read = F.aggregate(
        F.filter(F.transform(loss_mask, lambda n, i: F.struct(n.alias("n"), (i % 2 == 1).alias("learned"))), lambda x: x["n"] > 0),
        F.struct(F.lit(1).alias("at"), F.array().cast("array<string>").alias("texts")),
        lambda s, x: F.struct((s["at"] + x["n"]).alias("at"),
                              F.when(x["learned"], F.concat(s["texts"], F.array(F.substring(formatted, s["at"], x["n"]))))
                              .otherwise(s["texts"]).alias("texts")))
    return F.transform(read["texts"], unescape)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and checksums of what can be read back from each formatted conversation."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_texts(F.col("formatted"), F.col("loss_mask")), "").alias("loss"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
