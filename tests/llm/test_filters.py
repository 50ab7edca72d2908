"""Benchmark search, URL rules and the whole corpus pipeline on small made-up rows."""

from __future__ import annotations

import random
from datetime import datetime

import numpy as np
from brute_force import shingle_set

import corpus_pipeline
from agora.llm.decontamination import find_benchmark_items
from agora.llm.url_filters import active_intervals, filter_captures


def words(draw: random.Random, n: int) -> list[str]:
    return [f"w{draw.randrange(3000)}" for _ in range(n)]


def test_benchmark_items_are_found_by_exact_containment(spark):
    draw = random.Random(8)
    items = [words(draw, n) for n in (6, 12, 20, 45, 90, 3, 1, 2, 4)]
    docs = [words(draw, draw.choice([0, 30, 400, 3000])) for _ in range(60)]
    for i, doc in enumerate(docs):
        item = items[i % 9]
        part = item[: len(item) * draw.choice([5, 9, 10]) // 10]
        at = draw.randrange(len(doc) + 1)
        doc[at:at] = part
    texts = [" ".join(d).capitalize().replace(" w1", ", W1") for d in docs] + [None, "", " ".join(items[5])]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    wanted = spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)] + [(9, None), (10, "")], "item_id int, text string"
    )
    found = {(r["doc_id"], r["item_id"]): r["containment"] for r in find_benchmark_items(rows, wanted).collect()}
    expected = {}
    for d, text in enumerate(texts):
        sets = shingle_set((text or "").replace(",", " "), 5)
        for i, item in enumerate(items):
            own = shingle_set(" ".join(item), 5)
            if len(item) < 5:
                if f" {' '.join(item)} " in f" {' '.join((text or '').replace(',', ' ').lower().split())} ":
                    expected[d, i] = 1.0
                continue
            if len(own & sets) >= 0.8 * len(own):
                expected[d, i] = len(own & sets) / len(own)
    assert found.keys() == expected.keys()
    assert np.allclose([found[k] for k in expected], list(expected.values()))
    assert find_benchmark_items(rows, wanted.limit(0)).collect() == []


def day(n: int) -> datetime:
    return datetime(2025, 1, n)


def test_rules_are_active_between_their_entries(spark):
    entries = [
        ("a.com", "add", day(2)), ("a.com", "add", day(3)), ("a.com", "remove", day(5)), ("A.com ", "add", day(8)),
        ("b.com", "remove", day(1)), ("c.com", "add", day(4)), ("c.com", "remove", day(4)), (None, "add", day(1)),
    ]
    found = active_intervals(spark.createDataFrame(entries, "rule string, action string, at timestamp"))
    assert {tuple(r) for r in found.collect()} == {("a.com", day(2), day(5)), ("a.com", day(8), None)}


def test_captures_are_judged_at_their_fetch_time(spark):
    entries = [("a.com", "add", day(2)), ("a.com", "remove", day(5)), ("b.com/bad", "add", day(3))]
    captures = [
        (1, "http://www.a.com/x?y=1", day(3)), (2, "https://a.com", day(5)), (3, "http://nota.com/", day(3)),
        (4, "http://u@B.com:80/bad/page", day(3)), (5, "http://b.com/badly", day(4)), (6, None, day(3)),
        (7, "http://a.com/", None), (8, "", day(3)), (1, "http://www.a.com/x?y=1", day(3)),
    ]
    found = filter_captures(
        spark.createDataFrame(captures, "id int, url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "rule string, action string, at timestamp"),
        ["id"],
    ).collect()
    assert {r["id"]: r["rules"] for r in found if not r["kept"]} == {1: ["a.com"], 4: ["b.com/bad"]}
    assert len(found) == 8


def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    draw = random.Random(9)
    clean = [" ".join(words(draw, 60)) for _ in range(60)]
    item = " ".join(words(draw, 20))
    near = clean[1].split()
    near[30] = "changed"
    texts = [*clean, clean[0].replace(" ", "  "), " ".join(near), f"{clean[2][:100]} {item} end"]
    toxic = [" ".join([*words(draw, 30), "grumblefop"]) for _ in range(20)]  # a made-up insult
    rows = [(i, t, "en", "s", 1) for i, t in enumerate([*texts, *toxic])]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    labels = [(i, 1, int(i >= len(texts))) for i in range(len(rows)) if i % 2 or i < 40]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == set(range(60))
    docs = spark.createDataFrame([], schema)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == docs.columns
