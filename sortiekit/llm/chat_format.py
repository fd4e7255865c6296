"""Format conversations as training text that parses back to exactly the same turns.

A turn is written as ``[INST]role[/INST]text</s>``. A text may itself hold these control strings.
Every turn is rendered, parsed again and compared with its source; where the two differ, the
control strings in it are escaped with a backslash after their first character, and one
that has backslashes there already gets one more. Unescaping takes one away again.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "[INST]", "[/INST]", "</s>"


def escape(text: Column) -> Column:
    for control in (BEGIN, MIDDLE, END):
        text = F.regexp_replace(text, rf"{re.escape(control[0])}(\\*){re.escape(control[1:])}",
                                rf"{control[0]}\\$1{control[1:]}")
    return text


def unescape(text: Column) -> Column:
    for control in (END, MIDDLE, BEGIN):
        text = F.regexp_replace(text, rf"{re.escape(control[0])}\\(\\*){re.escape(control[1:])}",
                                rf"{control[0]}$1{control[1:]}")
    return text


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    turns = F.split(formatted, re.escape(END), -1)

    def turn(part: Column) -> Column:
        sides = F.split(part, re.escape(MIDDLE), 2)
        return F.struct(unescape(F.substring(F.get(sides, F.lit(0)), len(BEGIN) + 1, 2**31 - 1)).alias("role"),
                        unescape(F.get(sides, F.lit(1))).alias("text"))
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), turn)


def _returns(role: Column, text: Column, source_role: str, source_text: str) -> Column:
    """Whether one rendered turn parses back to its source."""
    parsed = parse_turns(F.concat(F.lit(BEGIN), role, F.lit(MIDDLE), text, F.lit(END)))
    first = F.get(parsed, F.lit(0))
    return (F.size(parsed) == 1) & first["role"].eqNullSafe(F.col(source_role)) & first["text"].eqNullSafe(
        F.col(source_text))


def format_conversations(turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation, its turns in ascending order.

    Returns the conversation, ``segments`` (array of ``text`` and ``loss``: what the model is
    trained on are the texts of ``trained_role``, not the marks around them) and ``formatted``,
    the segments joined. Null roles and texts are empty. Turns with equal numbers are ordered by
    role and text, and repeated rows are repeated turns. Other columns are not read.
    """
    rows = turns.select(F.col(conversation_col).alias("c"), F.col(turn_col).alias("n"),
                        F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    plain = _returns(F.col("role"), F.col("text"), "role", "text")
    escaped = _returns(escape(F.col("role")), escape(F.col("text")), "role", "text")
    conflict = F.when(plain, False).when(escaped, True).otherwise(
        F.raise_error(F.lit("a turn does not parse back to its source")).cast("boolean"))
    # Most turns hold no control string, escaped or not, and need no comparison.
    suspect = F.concat("role", F.lit("\n"), "text").rlike(r"\[\\*/?INST\]|<\\*/s>")
    rows = rows.withColumn("conflict", F.when(suspect, conflict).otherwise(False))
    role = F.when(F.col("conflict"), escape(F.col("role"))).otherwise(F.col("role"))
    text = F.when(F.col("conflict"), escape(F.col("text"))).otherwise(F.col("text"))

    def segment(content: Column, loss: Column) -> Column:
        return F.struct(content.alias("text"), loss.alias("loss"))
    rendered = F.array(segment(F.concat(F.lit(BEGIN), role, F.lit(MIDDLE)), F.lit(False)),
                       segment(text, F.col("role") == trained_role), segment(F.lit(END), F.lit(False)))
    ordered = F.array_sort(F.collect_list(F.struct("n", "role", "text", rendered.alias("segments"))))
    grouped = rows.groupBy("c").agg(F.flatten(ordered["segments"]).alias("segments"))
    return grouped.select(F.col("c").alias(conversation_col), "segments",
                          F.array_join(F.col("segments")["text"], "").alias("formatted"))
