"""Language identification and toxicity on invented words: accuracy on texts not learnt from."""

import random

import numpy as np
import pyarrow as pa
import pytest

from sortiekit.llm import toxicity
from sortiekit.llm.bytetext import ALPHANUMERIC, find_words, text_blocks
from sortiekit.llm.language_id import fit_language_model, identify_language
from sortiekit.llm.storage import stored
from sortiekit.llm.toxicity import _start, fit_toxicity_model, score_toxicity, word_ids

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "ein", "der"], "cc": ["été", "eau", "oux", "ille"]}


@pytest.fixture(scope="module")
def rows():
    """(id, text, language, toxic): a toxic text holds a word that starts with ``vile``, which is made up."""
    rng = random.Random(8)
    out = []
    for k in range(900):
        lang = rng.choice(sorted(SYLLABLES))
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(rng.randint(20, 60))]
        toxic = int(k % 3 == 0)
        for _ in range(2 * toxic):
            words[rng.randrange(len(words))] = "vile" + rng.choice(SYLLABLES[lang])
        out.append((k, " ".join(words), lang, toxic))
    return out


def test_held_out_accuracy(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").selectExpr("*", "doc_id as id")
    learnt = df.where("doc_id < 600")
    languages = fit_language_model(learnt, learnt.selectExpr("id", "lang as label"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 - 34"), (1003, "é")], "doc_id long, text string")
    held = df.where("doc_id >= 600").select("doc_id", "text").unionByName(odd)
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(held, languages).collect()}
    assert sum(found[k][0] == lang for k, _, lang, _ in rows[600:]) >= 297
    assert [found[k] for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3 and found[1003][0] != "und"

    model = fit_toxicity_model(learnt, learnt.selectExpr("id", "toxic as label"), languages)
    scores = {r.doc_id: (r.score, r.toxic) for r in score_toxicity(held, model).collect()}
    assert len(scores) == 304 and all(0 <= s <= 1 for s, _ in scores.values())
    assert sum(scores[k][1] == bool(toxic) for k, _, _, toxic in rows[600:]) >= 285


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "id long, text string, label string")
    languages = fit_language_model(none, none)
    df = spark.createDataFrame([(1, "abc")], "doc_id long, text string")
    assert identify_language(df, languages).first().lang_pred == "und"
    model = fit_toxicity_model(none, none.selectExpr("id", "int(label) as label"), languages)
    assert 0 <= score_toxicity(df, model).first().score <= 1


def test_all_labelled_texts_count(spark):
    """A made-up toxic word in few of many labelled texts is learnt, whichever texts hold it."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(SYLLABLES["aa"], k=rng.randint(2, 3)))
    rows = [(k, " ".join([word() for _ in range(8)] + ["vile" if k % 2 else "mild"] + ["rarest"] * (k % 1500 == 1)), k % 2)
            for k in range(9000)]
    df = spark.createDataFrame(rows, "id long, text string, label int").repartition(4)
    none = spark.createDataFrame([], "id long, text string, label string")
    seen = _start(df.select("text", "label"), 0.5, fit_language_model(none, none)).embedding
    words = find_words(next(text_blocks(pa.array(["rarest"]))), ALPHANUMERIC)
    # Six toxic texts of 4,500 and no other hold the word.
    assert seen[word_ids(words)[0, 0], 0] == pytest.approx(np.log(7) / 3, abs=1e-5)
    model = fit_toxicity_model(df, df, fit_language_model(none, none))
    docs = spark.createDataFrame([(1, "kato mire vile"), (2, "kato mire mild")], "doc_id long, text string")
    assert {r.doc_id: r.toxic for r in score_toxicity(docs, model).collect()} == {1: True, 2: False}


def test_labels_meet_texts_once(spark, monkeypatch):
    """Training reads joined texts from storage, where every labelled text stands once."""
    kept = []
    monkeypatch.setattr(toxicity, "stored", lambda df, purpose: kept.append(stored(df, purpose)) or kept[-1])
    texts = spark.createDataFrame([(k, f"kato {k}") for k in range(40)] + [(40, None)], "id int, text string")
    labels = spark.createDataFrame([(k, k % 4) for k in range(0, 50, 2)] + [(1 << 40, 1)], "id long, label int")
    none = spark.createDataFrame([], "id long, text string, label string")
    fit_toxicity_model(texts, labels.selectExpr("id", "if(label = 2, 1, label) as label"), fit_language_model(none, none))
    assert [sorted((r.text, r.label) for r in df.collect()) for df in kept] == [
        sorted((f"kato {k}", int(k % 4 == 2)) for k in range(0, 40, 2))]
