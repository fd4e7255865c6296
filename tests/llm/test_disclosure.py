"""Personal data against plain regular expressions. All addresses and numbers are made up."""

import random
import re

from pyspark.sql import functions as F

from sortiekit.llm.disclosure import find_disclosures, personal_data, redact

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PIECES = ["a@b.c", "x.y", "@", ".", "_", "-", " ", "1.2.3.4", "255", "256", ".5", "+", "(", ")", "4111 1111 1111 1111", "4111-1111",
          "49", "30 1234567", "0", "00", "é", "😀", "b.com", "jo%e+1@mail.example.org", "\ue000", "\n", "7", "5500000000000004"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), rank, m.end()))
    return sorted(out)


def test_same_spans_as_plain_patterns(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    texts += [None, "", "1 " * 9_000, "a." * 600 + "@" + "b." * 900 + "c", "9" * 9_000]
    texts += ["pay " + joint.join("4111111111111111") + " now" for joint in " -"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)
    for r in df.select("id", personal_data(F.col("text")).alias("s")).collect():
        assert [(s.start, s.rank, s.end) for s in r.s] == expected(texts[r.id]), repr(texts[r.id])[:200]


def test_words_that_disclose(spark):
    rng = random.Random(4)
    filler = lambda n: " ".join(rng.choice(["the", "report", "and", "meeting", "was", "held"]) for _ in range(n))
    rows = [(k, f"{filler(9)} Quillon {filler(2)} quillon@example.org the {filler(9)}") for k in range(6)]
    rows += [(k, filler(30)) for k in range(100, 160)] + [(200, None), (201, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as spans")
    found = find_disclosures(df)
    got = {r.doc_id: [(s.kind, s.value) for s in r.spans] for r in found.collect()}
    assert len(got) == len(rows)
    for i, _ in rows:
        assert got[i] == ([("term", "quillon"), ("email", "quillon@example.org")] if i < 6 else [])
    clean = df.drop("spans").join(found, "doc_id").where("doc_id = 0").select(redact(F.col("text"), F.col("spans")).alias("t"))
    assert "uillon" not in clean.first().t and "<term>" in clean.first().t and "<email> the" in clean.first().t


def test_disclosing_words_are_marked_everywhere(spark):
    rng = random.Random(5)
    filler = lambda n: " ".join(rng.choice(["the", "report", "and", "meeting", "was", "held"]) for _ in range(n))
    far = filler(40)
    rows = [(k, f"{filler(9)} Quillon {filler(2)} q.q@example.org the {far} QUILLON, xquillon") for k in range(20)]
    rows += [(k, filler(30)) for k in range(100, 400)] + [(500, "Only Quillon came, quillon's idea")]
    got = {r.doc_id: r.spans for r in find_disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        places = [m.span() for m in re.finditer(r"\bquillon\b", text, re.I)]
        assert [(s.start, s.end) for s in got[i] if s.kind == "term"] == places
    assert len(got[500]) == 2


def test_no_rows(spark):
    assert find_disclosures(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_very_many_in_one_text(spark):
    text = "é " + " ".join(f"word{k % 7} a{k}@example.org" for k in range(100_000))
    df = spark.createDataFrame([(1, text), (2, "none")], "doc_id long, text string").repartition(2)
    places = [m.span() for m in re.finditer(PLAIN["email"], text)]
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in find_disclosures(df).collect()}
    assert got == {1: places, 2: []}
