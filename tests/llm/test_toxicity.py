"""Toxicity scores on held-out made-up texts; the insults are invented words."""

import random

import numpy as np
import pytest

from corpdata.llm import toxicity

INSULTS = ["grobnik", "flanzer", "snurgle"]


def _text(rng, n, insults=()):
    words = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n)]
    for insult in insults:
        words[rng.randrange(n)] = insult
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(4)
    rows = [(_text(rng, rng.choice([5, 40, 400]), rng.choices(INSULTS, k=2) if i % 4 == 0 else ()), int(i % 4 == 0))
            for i in range(500)]
    return toxicity.fit(spark.createDataFrame(rows + [(None, 1), ("", 0), (" \n", 1)], "text string, label int"))


def _scores(spark, model, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, score string"), model).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    return [r.score for r in sorted(found, key=lambda r: r.doc_id)]


def test_held_out_texts(spark, model):
    rng = random.Random(5)
    toxic = [_text(rng, rng.choice([5, 40, 2000]), [rng.choice(INSULTS)]) for _ in range(60)]
    clean = [_text(rng, rng.choice([5, 40, 2000])) for _ in range(60)]
    found = np.array(_scores(spark, model, toxic + clean)) >= 0.5
    assert found[:60].mean() > 0.9 and found[60:].mean() < 0.1


def test_misspelt_insults_score_higher_than_other_words(spark, model):
    known, misspelt, other = _scores(spark, model, ["GROBNIK!!", "grobniks", "lamotur"])
    assert known > 0.5 and misspelt > 0.5 > other


def test_texts_without_words(spark, model):
    scores = _scores(spark, model, [None, "", " \n ", "...", "a"])
    assert all(0 <= s < 0.5 for s in scores)


def test_no_labelled_rows(spark):
    model = toxicity.fit(spark.createDataFrame([], "text string, label int"))
    assert _scores(spark, model, ["some words"])[0] < 0.5
    assert toxicity.score(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_every_ngram_is_in_one_passage(monkeypatch):
    text = " ".join(f"w{i}" for i in range(100)) + " é" + "x" * 50
    grams, places = toxicity.passages(text)
    data = " ".join(f"w{i}" for i in range(100)).encode()
    words = [b" " + w + b" " for w in text.encode().split()]
    assert len(grams) == sum(max(0, len(w) - k + 1) for w in words for k in toxicity.SIZES)
    assert places.max() == 100 // toxicity.PASSAGE_WORDS
    monkeypatch.setattr(toxicity, "SLICE", 40)
    assert sorted(toxicity.passages(text)[0]) == sorted(grams) and len(data)
