"""Line deduplication against a comparison of all lines, on small invented texts."""

import random

import numpy as np
import pytest

from sortiekit.llm import line_dedup
from sortiekit.llm.line_dedup import deduplicate_lines
from sortiekit.llm.long_lines import sharing_segment, within


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute_force(rows, min_chars, edits):
    seen, out = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        if text is None:
            out[i] = None
            continue
        kept = []
        for line in text.split("\n"):
            if len(line) >= min_chars:
                if not any(line == s or abs(len(line) - len(s)) <= edits and distance(line, s) <= edits for s in seen):
                    kept.append(line)
                seen.append(line)
            else:
                kept.append(line)
        out[i] = "\n".join(kept)
    return out


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_same_lines_as_plain_comparison(spark, edits):
    rng = random.Random(edits)
    letters = "abcdé😀 "
    bases = ["".join(rng.choice(letters) for _ in range(rng.randint(3, 14))) for _ in range(25)]

    def line():
        text = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3])):
            at = rng.randrange(len(text) + 1)
            text[at:at + rng.choice([0, 1])] = rng.choice([[], [rng.choice(letters)]])
        return "".join(text)

    rows = [(k, "\n".join(line() for _ in range(rng.randint(1, 6)))) for k in range(70)]
    rows += [(200, None), (201, ""), (202, "\n\n"), (203, bases[0]), (204, "a long line " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "1 as line", "2 as n", "3 as first", "4 as _id", "5 as _removed", "6 as n_removed", "7 as n_lines", "8 as doc")
    got = deduplicate_lines(df.repartition(4), min_chars=5, edits=edits).collect()
    assert {r.doc_id: r.text for r in got} == brute_force(rows, 5, edits)
    assert {r.doc_id: r.n_lines - r.n_removed for r in got if r.n_removed < r.n_lines} == {
        r.doc_id: len(r.text.split("\n")) for r in got if r.text is not None and r.n_removed < r.n_lines}


def test_edits_grow_with_length(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9)))
    rows, near = [], set()
    for k in range(400):
        words = [word() for _ in range(rng.choice([4, 6, 9, 12, 40, 150]))]
        line = " ".join(words)
        if len(line) < 60:  # letters changed anywhere
            changed = list(line)
            for _ in range(rng.randint(1, 7)):
                at = rng.randrange(len(changed))
                changed[at:at + rng.choice([0, 1])] = rng.choice([[], ["z"]])
            changed = "".join(changed)
        else:
            words[rng.randrange(len(words))] = word()
            changed = " ".join(words)
        rows += [(k, line), (1000 + k, changed)]
        if min(len(line), len(changed)) >= 20 and distance(line, changed) <= min(len(line), len(changed)) // 10:
            near.add(1000 + k)
    unspaced = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(90))
    rows += [(3000, unspaced), (3001, unspaced[:40] + "\u4e00\u4e01" + unspaced[41:])]
    got = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id for r in got if r.n_removed} == near | {3001}
    assert len(near) > 250


@pytest.mark.parametrize("chars", [60, 100, 200, 1000])
def test_recall_at_the_edit_limit(spark, chars):
    """Letters changed all over a line, as many as are allowed."""
    rng = random.Random(chars)
    syllables = ["th", "er", "on", "an", "re", "he", "in", "ed", "nd", "ha", "at", "en", "es", "of", "or", "nt", "ea", "ti", "to", "it"]
    rows = []
    for k in range(250):
        line = " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(chars))[:chars].replace("  ", " x")
        changed = list(line)
        for at in rng.sample(range(chars), chars // 10):
            changed[at] = rng.choice([c for c in "abcdefghijklmnop" if c != changed[at]])
        rows += [(k, line), (1000 + k, "".join(changed))]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where("n_removed > 0")
    ids = {r.doc_id for r in found.collect()}
    assert all(i >= 1000 for i in ids) and len(ids) >= 225


@pytest.mark.parametrize("chars", [60, 130, 500, 2500])
def test_no_near_line_is_missed(spark, chars):
    """Invented lines at the edit limit, changed every ten characters, and others just beyond it."""
    rng = random.Random(chars)
    rows, beyond = [], set()
    for k in range(60):
        line = [rng.choice("aeinorst lmé😀") for _ in range(chars)]
        changed = line.copy()
        places = [*range(9, chars, 10)][:chars // 10]
        for at in reversed(places):
            changed[at:at + 1] = rng.choice([["X"], ["X"], [line[at], "X"]])
        if k % 4 == 0:
            changed[0:1] = ["X"]
            beyond.add(k + 1000)
        rows += [(k, "".join(line)), (1000 + k, "".join(changed))]
    found = deduplicate_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).where("n_removed > 0")
    assert {r.doc_id for r in found.collect()} == {1000 + k for k in range(60)} - beyond


def test_unlike_lines_are_not_compared():
    """Of 2,000 invented lines of one length, only those near each other meet."""
    rng = np.random.default_rng(5)
    lines = rng.integers(97, 123, (2000, 200)).astype(np.uint32)
    lines[1000:1010] = lines[:10]
    lines[1000:1010, 9::10] = 32
    every = np.arange(2000)
    pairs = {(int(a), int(b)) for x, y in sharing_segment(lines.ravel(), np.arange(2001) * 200, every, every)
             for a, b in zip(x, y) if a < b}
    assert {(k, 1000 + k) for k in range(10)} <= pairs and len(pairs) < 100


def test_distance_of_long_lines():
    rng = random.Random(3)
    pairs = []
    for _ in range(300):
        a = [rng.randrange(4) for _ in range(rng.randint(1, 40))]
        b = a.copy()
        for _ in range(rng.randint(0, 9)):
            at = rng.randrange(len(b) + 1)
            b[at:at + rng.choice([0, 1])] = rng.choice([[], [rng.randrange(4)]])
        a, b = sorted([a, b], key=len)
        edits = rng.randint(len(b) - len(a), len(b) - len(a) + 6)
        if a:
            pairs.append((np.array(a, np.uint32), np.array(b, np.uint32), edits))
    a, b, edits = zip(*pairs)
    assert within(a, b, np.array(edits)).tolist() == [distance(x, y) <= e for x, y, e in pairs]


def test_no_rows(spark):
    assert deduplicate_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_only_short_lines_look_up_segments(spark, monkeypatch, capsys):
    """Lines too long to have keys go before the texts of lines that meet are gathered."""
    taken = []
    gather = line_dedup._distinct_texts
    monkeypatch.setattr(line_dedup, "_distinct_texts", lambda lines: taken.append(lines) or gather(lines))
    docs = spark.createDataFrame([(1, "the same short line of text"), (2, "the same short line of test"), (3, "long " * 30)],
                                 "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in deduplicate_lines(docs).collect()} == {1: 0, 2: 1, 3: 0}
    long, short = taken
    short.explain()
    assert f"<= {line_dedup.LONGEST_KEYED})" in capsys.readouterr().out
