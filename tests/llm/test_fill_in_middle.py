"""Rearranged texts against a plain version, on small invented texts."""

import hashlib
import random
import re
from collections import Counter

from sortiekit.llm.fill_in_middle import fill_in_middle, restored_text
from sortiekit.llm.queries import rearrangement_digests

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain(i, text):
    text = text or ""
    units = UNIT.findall(text)
    name = hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(name[8 * k:8 * k + 8], 16) for k in range(4))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return i, len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return i, len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return i, len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def invented():
    rng = random.Random(1)
    # Made up: white space of all kinds, marks, parts of marks, and characters of one to four bytes.
    pieces = ["one", "zwölf", " ", "  ", "\n", "\t", "\x0b", "\x85", "\xa0", "日本", "😀", "<", "P>", "<P", ">", "a<b", "\x00", "\\0", "\xff"]
    rows = [(k, "".join(rng.choice(pieces) for _ in range(rng.choice([1, 3, 20, 100])))) for k in range(600)]
    return rows + [(700 + k, f"with <{m}> inside") for k, m in enumerate("PSM" * 5)] + [
        (800, None), (801, ""), (3, "again"), (3, "again"), (None, "no id"), *((900 + k, "word " * 50_000) for k in range(6))]


def test_same_as_plain_version(spark):
    rows = invented()
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as form", "2 as cut1", "3 as id")
    found = fill_in_middle(df.repartition(3)).collect()
    assert Counter(tuple(r) for r in found) == Counter(plain(*r) for r in rows)
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_round_trip_and_digests(spark):
    rows = invented()
    df = spark.createDataFrame(rows, "doc_id long, text string")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert Counter(tuple(r) for r in rearrangement_digests(df).collect()) == Counter(
        (*plain(i, text)[:5], sha(plain(i, text)[5]), sha(text or "")) for i, text in rows)
    moved = fill_in_middle(df, percent=100)
    back = moved.select("id", restored_text(moved["output"], moved["form"]).alias("text")).collect()
    assert Counter(tuple(r) for r in back) == Counter((i, text or "") for i, text in rows)


def test_no_rows(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []
