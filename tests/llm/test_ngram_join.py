"""The n-gram join against a comparison of every pair, on small invented texts."""

import random
import re

import pytest

from sortiekit.llm import ngram_join
from sortiekit.llm.ngram_join import ngram_components


def brute_force(rows, ngram, percent):
    def grams(text):
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        w = [x for x in re.split("[\x20\x09-\x0D]", folded) if x]
        return {tuple(w[i:i + ngram]) for i in range(len(w) - ngram + 1)} if len(w) >= ngram else {tuple(w)} - {()}

    sets = {i: grams(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("ngram,percent,few_texts", [(3, 90, 32), (5, 80, 1), (2, 50, 4)])
def test_same_components_as_all_pairs(spark, monkeypatch, ngram, percent, few_texts):
    monkeypatch.setattr(ngram_join, "FEW_TEXTS", few_texts)
    monkeypatch.setattr(ngram_join, "LONG_SET", 40)
    rng = random.Random(ngram)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for base in range(12):
        text = [rng.choice(words) for _ in range(rng.randint(3, 120))]
        for copy in range(rng.choice([1, 2, 15])):
            edited = list(text)
            for _ in range(rng.choice([0, 1, 2, 5])):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            rows.append((len(rows) * 3 + 1, rng.choice([" ", "\n", " \t"]).join(edited)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One Two"), (904, "one two"), (905, "one"), (906, "ein Wört"),
             (907, "one two three"), (909, "one\0two three four"), (910, "one two three four"),
             (911, "one\x1ctwo three four"), (912, "one\xa0two three four"), (908, "é" * 5000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "body")
    df = df.selectExpr("doc_id", "body", "1 as component_id", "'x' as digest").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id)
           for r in ngram_components(df, text_col="body", ngram=ngram, percent=percent).collect()}
    assert got == brute_force(rows, ngram, percent)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_components(df).collect() == []
