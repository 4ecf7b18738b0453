"""Training examples from conversations: one for each reply, with all that was said before as context.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Control strings, those of common chat templates
included, can't come from a role or text: a backslash goes behind their first character, and other
backslashes are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: The first characters of control strings: of this template, and of those with <s>, </s>, <<SYS>> or [INST].
_CONTROL = r"[<\[](?=\||/?s>|</?SYS>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\?)", "$1")


def reply_examples(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", reply: str = "assistant") -> DataFrame:
    """One row for each turn of the role ``reply``: the conversation up to it, only its text to be learned.

    Returns ``conv_id``, ``example`` (from 0), ``text``, ``loss_start`` and ``loss_end``, the characters of ``text``
    to be trained on, and ``is_last``, true if the example holds the whole conversation. A conversation that doesn't end with a reply gets a last example for its
    remaining turns, with nothing to be learned, so that no turn is lost.

    Null roles and texts count as empty. Turns are put in order by ``turn``, then role and text; equal rows
    all stay. Rows without ``conv_id`` make one conversation. Other columns are left out. A conversation is
    gathered in one row, as its last example also is.
    """
    one = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    talks = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(one)).alias("_turns"))
    talks = talks.select(
        "conv_id",
        F.transform("_turns", lambda t: t["role"] == reply).alias("_replies"),
        F.transform("_turns", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT))).alias("_heads"),
        F.transform("_turns", lambda t: F.concat(escape(t["text"]), F.lit(END))).alias("_bodies"),
    )
    size = F.size("_replies")
    last = F.filter(F.sequence(F.lit(1), size), lambda k: F.get("_replies", k - 1) | (k == size))
    rows = talks.select("*", F.posexplode(last).alias("example", "_last"))
    head, learned = F.get("_heads", F.col("_last") - 1), F.get("_replies", F.col("_last") - 1)
    before = F.array_join(F.zip_with(F.slice("_heads", 1, F.col("_last") - 1), F.slice("_bodies", 1, F.col("_last") - 1), lambda head, body: F.concat(head, body)), "")
    rows = rows.select("conv_id", "example", before.alias("_before"), head.alias("_head"), F.get("_bodies", F.col("_last") - 1).alias("_body"), learned.alias("_learned"), (F.col("_last") == size).alias("is_last"))
    start = F.length("_before") + F.length("_head")
    return rows.select(
        "conv_id",
        "example",
        F.concat("_before", "_head", "_body").alias("text"),
        start.alias("loss_start"),
        F.when(F.col("_learned"), start + F.length("_body") - len(END)).otherwise(start).alias("loss_end"),
        "is_last",
    )


def read_turns(text: Column) -> Column:
    """The turns of a formatted text, as an array of ``role`` and ``text``."""
    parts = F.split(text, r"<\|end\|>", -1)
    fields = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    return F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))


def read_learned(text: Column, start: Column, end: Column) -> Column:
    """The text between the limits of the loss, as it was before formatting."""
    return unescape(F.substr(text, start + 1, end - start))
