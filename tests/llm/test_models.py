"""Language identification and toxicity on held-out texts made up from small word lists."""

from __future__ import annotations

import random

import numpy as np
import pytest

from agora.llm.language_id import learn_language_model, predict_languages
from agora.llm.toxicity import learn_severity, logistic, severity

SYLLABLES = {"aa": ["tion", "the", "ing"], "bb": ["schaft", "ung", "keit"], "cc": ["eaux", "ê", "oi"]}
#: Stand-ins for insults, made up for the test.
INSULTS = ["grumblefop", "snarkle", "blethering"]


def text_in(language: str, draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES[language], k=draw.randrange(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def languages(spark):
    draw = random.Random(1)
    rows = [(i, text_in(name, draw, draw.randrange(5, 60)), name) for i, name in enumerate(list(SYLLABLES) * 100)]
    return rows[:240], rows[240:]


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_unseen_texts(spark, languages):
    known, unseen = languages
    model = learn_language_model(frame(spark, [*known, (900, None, "aa"), (901, "ung", None)]))
    odd = [(1000, None, None), (1001, "", None), (1002, "12 !? 3", None), (1003, "éé", None)]
    found = {r["doc_id"]: r for r in predict_languages(frame(spark, [*unseen, *odd]), model).collect()}
    right = sum(found[i]["lang_pred"] == name for i, _, name in unseen)
    assert right >= 0.95 * len(unseen)
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert [found[i]["lang_pred"] for i in (1000, 1001, 1002)] == ["und"] * 3
    assert found[1003]["lang_pred"] in SYLLABLES


def test_language_without_examples(spark):
    model = learn_language_model(frame(spark, []))
    assert [r["lang_pred"] for r in predict_languages(frame(spark, [(1, "text", None)]), model).collect()] == ["und"]


def test_toxic_texts_are_found_and_graded(spark):
    draw = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        words = [f"w{draw.randrange(60)}{'abcdefgh'[i % 8]}x" for _ in range(draw.randrange(5, 80))]
        insults = draw.choice([1, 2, 5]) if i % 5 == 0 else 0
        for _ in range(insults):
            words.insert(draw.randrange(len(words)), draw.choice(INSULTS) + draw.choice(["", "s", "!"]))
        rows.append((i, " ".join(words), str(insults)))
        labels.append((i, int(insults > 0)))
    train = spark.createDataFrame([x for x in labels if x[0] < 300] + [(None, 1), (5, None)], "doc_id long, toxic int")
    docs = frame(spark, [*rows, (1000, None, "0"), (1001, "", "0")])
    model = learn_severity(docs, train)
    found = docs.select("doc_id", "lang", severity(model).alias("f")).select("doc_id", "lang", "f.*").collect()
    unseen = [r for r in found if r["doc_id"] >= 300]
    assert sum(r["toxic"] == (r["lang"] != "0") for r in unseen) >= 0.97 * len(unseen)
    mean = lambda kind: np.mean([r["severity"] for r in unseen if r["lang"] == kind])
    assert mean("0") < mean("1") < mean("5")


def test_nothing_is_toxic_without_toxic_examples(spark):
    docs = frame(spark, [(1, "a", "x"), (2, None, "x")])
    model = learn_severity(docs, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert [r[0] for r in docs.select(severity(model)["toxic"]).collect()] == [False, False]


def test_chances_of_higher_grades_fall():
    thresholds = np.array([-1.0, 0.5, 2.0])
    chances = logistic(np.linspace(-5, 5, 11)[:, None] - thresholds)
    assert (np.diff(chances, axis=1) < 0).all()
