"""Conversations as training texts, with the assistant's words marked for the loss.

A conversation's turns are collected, sorted and merged where one role speaks
several times in a row.  Each such run is written as::

    <|im_start|>role<|im_sep|>text<|im_sep|>next text<|im_end|>

so the turns can be read back.  Control strings inside roles and texts, of this
and other common templates, get a backslash after their first character; one that
already has backslashes there gets one more, which makes this reversible.
Everything is a Spark expression.

Defined results for odd rows: null roles and texts are empty; turns with equal or
null numbers are ordered by role and text, nulls first; rows with a null
conversation are one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

#: What follows the first character of a control string.
_CONTROL = r"(\|im_(?:start|sep|end)\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _piece(text: Column | str, loss: Column | bool = False) -> Column:
    text = F.lit(text) if isinstance(text, str) else text
    return F.struct(text.alias("text"), (F.lit(loss) if isinstance(loss, bool) else loss).alias("loss"))


def format_conversations(conversations: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` and ``formatted``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    ``segments`` cuts the formatted text into stretches, each with ``text`` and
    ``loss``, true for what the trained role said.
    """
    clean = [escape(F.coalesce(c, F.lit(""))).alias(c) for c in ("role", "text")]
    turns = conversations.select("conv_id", F.struct("turn", *clean).alias("said")).groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("turns"))

    def changes(k: Column) -> Column:
        return (k == 0) | (F.get("turns", k)["role"] != F.get("turns", k - 1)["role"])

    starts = turns.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("turns") - 1), changes))

    def run(start: Column, k: Column) -> Column:
        return F.slice("turns", start + 1, F.coalesce(F.get("starts", k + 1), F.size("turns")) - start)

    def said(turn: Column, k: Column) -> Column:
        text = _piece(turn["text"], turn["role"] == trained_role)
        return F.when(k == 0, F.array(text)).otherwise(F.array(_piece(SEPARATOR), text))

    def written(run: Column) -> Column:
        head = _piece(F.concat(F.lit(START), F.get(run, F.lit(0))["role"], F.lit(SEPARATOR)))
        return F.concat(F.array(head), F.flatten(F.transform(run, said)), F.array(_piece(END)))

    runs = starts.select("conv_id", F.transform("starts", run).alias("runs"))
    segments = runs.select("conv_id", F.flatten(F.transform("runs", written)).alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``."""
    runs = F.filter(F.split(formatted, rf"\Q{END}\E"), lambda x: x != "")

    def turns(run: Column) -> Column:
        parts = F.split(F.substr(run, F.lit(len(START) + 1)), rf"\Q{SEPARATOR}\E")
        role = F.transform(F.slice(parts, 1, 1), unescape)
        return F.flatten(F.transform(role, lambda r: F.transform(F.slice(parts, 2, F.size(parts) - 1), lambda t: F.struct(r.alias("role"), unescape(t).alias("text")))))

    return F.flatten(F.transform(runs, turns))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text under the loss, read from the formatted text."""
    read = format_conversations(conversations).withColumn("turns", read_turns(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    read = read.withColumn("loss_text", F.array_join(trained, ""))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
