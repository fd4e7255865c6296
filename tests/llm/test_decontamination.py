"""The positional index against a plain search of every window, on small invented texts."""

import random
import re

import pytest

from sortiekit.llm.decontamination import build_index, contamination, find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, items, window):
    out = {}
    for d, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, passage in items:
            p = words(passage)
            k = min(window, len(p))
            for i in range(len(p) - k + 1 if p else 0):
                for j in range(len(w) - k + 1):
                    if w[j:j + k] == p[i:i + k]:
                        hit |= set(range(j, j + k))
                        ids.add(item)
        out[d] = (len(w), len(hit), ids)
    return out


@pytest.mark.parametrize("window", [3, 10])
def test_same_hits_as_plain_search(spark, window):
    rng = random.Random(window)
    vocabulary = ["the", "of", "Straße", "naïve", "x1", "and", "B2", "日本", "cat", "dog"]
    prose = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, prose(rng.choice([1, 2, 9, 10, 11, 30]))) for k in range(12)] + [(50, None), (51, " !"), (52, "")]
    items.append((53, items[3][1]))
    docs = [(k, prose(rng.randint(0, 60)) + " " + (rng.choice(items[:12])[1] if k % 3 else "") + " " + prose(5))
            for k in range(60)]
    docs += [(100, None), (101, ""), (102, "..."), (103, docs[1][1]), (104, items[5][1] * 300)]
    d = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as block", "2 as item").repartition(3)
    i = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, set(r["items"])) for r in contamination(d, i, window=window).collect()}
    assert got == brute_force(docs, items, window)


def test_proximity(spark):
    d = spark.createDataFrame([(1, "one two extra three four five"), (2, "one two three four"), (3, "four three one")],
                              "doc_id long, text string")
    i = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    index = build_index(d)
    assert {(r.id, r.exact) for r in find_passages(index, i, window=4).collect()} == {(2, True)}
    assert {(r.id, r.exact) for r in find_passages(index, i, window=4, slop=1).collect()} == {(1, False), (2, True)}


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert contamination(none, items).collect() == []
    assert [tuple(r) for r in contamination(some, items).collect()] == [(1, 2, 0, [])]
