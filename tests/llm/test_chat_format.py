"""Formatted conversations parse back to their source, control strings included. The chats
are made up for the test."""

import itertools

from pyspark.sql import functions as F

from sortiekit.llm.chat_format import format_conversations, parse_turns

PARTS = ["[INST]", "[/INST]", "</s>", "\\", "[", "<", "/INST]", "INST]", "/s>", "ok", "\n", "$1", "é", "[\\INST]", "<\\\\/s>"]


def test_round_trip(spark):
    texts = ["".join(p) for p in itertools.product(PARTS, repeat=2)] + [None, "", "x" * 100_000]
    rows = [(k % 9, k // 9, ["user", "assistant", "system", None, "</s>"][k % 5], t) for k, t in enumerate(texts)]
    rows += [(50, None, "user", "b"), (50, 1, "user", "a"), (50, 1, "assistant", "z"), (50, 1, "user", "a")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as c", "2 as n")
    out = format_conversations(df.repartition(3))
    got = {r.conv_id: r for r in out.select("*", parse_turns(F.col("formatted")).alias("turns")).collect()}
    for c in {r[0] for r in rows}:
        source = sorted(((-1 if t is None else t), role or "", text or "") for i, t, role, text in rows if i == c)
        assert [(t.role, t.text) for t in got[c].turns] == [s[1:] for s in source]
        assert "".join(s.text for s in got[c].segments) == got[c].formatted
        assert sum(s.loss for s in got[c].segments) == sum(s[1] == "assistant" for s in source)


def test_plain_text_stays_as_it_is(spark):
    df = spark.createDataFrame([(1, 0, "user", "a \\ [b] <s>")], "conv_id long, turn long, role string, text string")
    assert format_conversations(df).first().formatted == "[INST]user[/INST]a \\ [b] <s></s>"


def test_no_rows(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert format_conversations(df).collect() == []
