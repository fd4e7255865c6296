"""Exact duplicates against a plain grouping, on small invented texts."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from sortiekit.llm import exact_dedup
from sortiekit.llm.exact_dedup import decode_gaps, encode_gaps, exact_duplicates

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain(rows):
    groups = defaultdict(list)
    folded = lambda text: (text or "").translate(str.maketrans(UPPER, LOWER))
    for i, text in rows:
        groups[folded(text)].append(i)
    out = []
    for i, text in rows:
        ids = groups[folded(text)]
        keep = max((x for x in ids if x is not None), default=None)
        out.append((i, keep, len(ids), i == keep, hashlib.sha256(folded(text).encode()).digest()))
    return Counter(out)


@pytest.mark.parametrize("large_groups", [0, 10_000])
@pytest.mark.parametrize("sent", [7, 1 << 20])
def test_same_as_plain_grouping(spark, monkeypatch, large_groups, sent):
    monkeypatch.setattr(exact_dedup, "SENT_AT_ONCE", sent)
    monkeypatch.setattr(exact_dedup, "LARGE_GROUPS", large_groups)
    rng = random.Random(1)
    texts = ["Ä one", "ä one", "A one", "a ONE", "", None, "x\n", "x", "İ", "i̇", "\x00", "long " * 40_000, "LONG " * 40_000]
    rows = [(k, rng.choice(texts)) for k in range(300)] + [(1000 + k, f"Text {k}") for k in range(200)]
    rows += [(5, "text 5"), (None, "TEXT 6"), (None, "nobody"), (None, "Nobody"), (1007, "Text 7"), (-3, "text 8")]
    df = spark.createDataFrame(rows, "id long, text string").selectExpr("*", "1 as digest", "2 as group_size", "3 as keep_id")
    found = exact_duplicates(df.repartition(5), id_col="id").collect()
    assert Counter((r.id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found) == plain(rows)


def test_text_ids(spark):
    df = spark.createDataFrame([("a", "x"), ("b", "X"), ("c", "y")], "doc_id string, text string")
    assert {(r.id, r.keep_id, r.kept) for r in exact_duplicates(df).collect()} == {
        ("a", "b", False), ("b", "b", True), ("c", "c", True)}


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("values", [[0], [1], [2**56 - 1], [0, 1, 2, 3], [5, 2**40, 2**40 + 1, 2**55]])
def test_coded_gaps(values):
    assert decode_gaps(encode_gaps(np.array(values, np.uint64))).tolist() == values


def test_coded_gaps_are_short():
    values = np.unique(np.random.default_rng(2).integers(0, 1 << 40, 100_000).astype(np.uint64))
    coded = encode_gaps(values)
    assert np.array_equal(decode_gaps(coded), values)
    # An entropy coder could not go below log2(2**40 / 100,000) + 1.44 bits a value.
    assert len(coded) * 8 / len(values) < 23.3 + 1.44 + 0.4
