"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from agora.llm.collocations import collocations

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain_collocations(rows, least: int, best: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in phrases.items():
            around = [b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if all(100 * b < 80 * a for b in around):
                score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(rows)[:best], 1):
            result.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(result)


def made_up_texts(count: int) -> list[tuple]:
    draw = random.Random(8)
    words = [f"w{i}" for i in range(12)] + ["Été", "ÉTÉ", "A b", "new york", "New\tYork City", "in spite of the", "\x00", "🙂"]
    between = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", " - "]
    texts = ["".join(draw.choice(words) + draw.choice(between) for _ in range(draw.randrange(60))) for _ in range(count)]
    return [(t, draw.choice(["en", "en", "fr", None, "und", ""])) for t in texts]


@pytest.mark.parametrize("shards", [1, 4])
def test_collocations_equal_plain_counts(spark, shards):
    rows = [*made_up_texts(300), (None, "en"), ("", None), ("one", "xx"), ("of the " * 400, "fr"), *[("same old text again", "de")] * 7]
    docs = spark.createDataFrame([(t, g, "x", 1) for t, g in rows], "text string, lang string, phrase string, n int").repartition(5)
    for least, best in ((5, 1000), (7, 10)):
        found = [tuple(r[c] for c in COLUMNS) for r in collocations(docs, least=least, best=best, shards=shards).collect()]
        assert sorted(found) == plain_collocations(rows, least, best)


def test_no_documents(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
