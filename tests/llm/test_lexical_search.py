"""Ranked search against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from agora.llm import lexical_search
from agora.llm.lexical_search import TERM, rank_documents


def terms_of(text: str | None) -> list[str]:
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, best: int) -> list[tuple]:
    docs = [(i, Counter(terms_of(t))) for i, t in enumerate(texts) if terms_of(t)]
    total = sum(sum(c.values()) for _, c in docs)
    weight = lambda t: math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * sum(t in c for _, c in docs) + 1)))
    result = []
    for key, text in set(items):
        query = {t: (n, weight(t)) for t, n in Counter(terms_of(text)).items()}
        scores = []
        for i, c in docs:
            m = 100 - 75 + 75 * sum(c.values()) * len(docs) // total
            score = sum(n * w * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, (n, w) in query.items() if t in c)
            if score:
                scores.append((-score, i))
        result += [(key, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)]
    return sorted(result)


def made_up_texts(draw: random.Random, count: int, longest: int) -> list[str]:
    words = [f"w{int(draw.paretovariate(0.7))}" for _ in range(500)] + ["Été", "ÉTÉ", "naïve", "x_y", "A-b", "🙂", "...", "\x00"]
    return [" ".join(draw.choices(words, k=draw.randrange(longest))) for _ in range(count)]


@pytest.mark.parametrize("block", [(8192, 256), (40, 3)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_TERMS", block[0])
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block[1])
    draw = random.Random(3)
    texts = made_up_texts(draw, 500, 60) + [None, "", "?!", "w1 " * 5000] + ["w2 w3 w9 same text"] * 90
    items = [*enumerate(made_up_texts(draw, 8, 30)), (100, None), (101, ""), (102, "unheard"), (103, "w2 w9 text w2"), (103, "w2 w9 text w2")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, n int, terms string")
    found = rank_documents(docs.repartition(3), spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_ranking(texts, items, 10)


def test_empty_tables(spark):
    empty, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(empty, one).collect() == []
    assert rank_documents(one.withColumnRenamed("item_id", "doc_id"), one.limit(0)).collect() == []
