"""Searches read a small part of the stored index and rank by words found."""

from __future__ import annotations

from agora.plans.search import index_questions, look_up, read_index, search_questions, write_index
from agora.sources.tables import tables_from_rows


def made_up_forum(spark):
    questions = [(i, f"How to paint house{i}", f"common words about topic{i % 40} and Été", 1) for i in range(400)]
    questions += [questions[5], (5, "Another paint title", None, 1), (900, "", "?!", 1)]
    replies = [(1, 5, None, 1, "Paint it TOPIC5, paint"), (2, 900, 1, 1, "house7"), (3, 12345, None, 1, "lost")]
    return tables_from_rows(spark, {"questions": questions, "replies": replies})


def test_stored_index(spark, tmp_path):
    index = index_questions(made_up_forum(spark))
    write_index(index, str(tmp_path / "index"))
    stored = read_index(spark, str(tmp_path / "index"))
    assert sorted(map(tuple, stored.drop("folder").collect())) == sorted(map(tuple, index.collect()))
    entries = {(r["word"], r["question_id"]): (r["n_title"], r["n_body"], r["n_replies"]) for r in stored.collect()}
    assert entries["paint", 5] == (2, 0, 2) and entries["topic5", 5] == (0, 1, 1) and entries["été", 5] == (0, 1, 0)
    assert entries["house7", 900] == (0, 0, 1) and not any(word == "lost" for word, _ in entries)

    # Looking up one word opens one of many folders, and skips parts of files that lack the word.
    found = look_up(stored, ["house7"])
    assert {r["question_id"] for r in found.collect()} == {7, 900}
    folders = {file.split("folder=")[1].split("/")[0] for file in stored.inputFiles()}
    assert len(folders) > 100
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(word,house7)" in plan


def test_words_are_counted_once_to_write_the_index(spark, tmp_path):
    """Rows pass an accumulator as they are counted; measuring ranges first would count them twice."""
    passed = spark.sparkContext.accumulator(0)

    def watch(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch

    index = index_questions(made_up_forum(spark))
    write_index(index.mapInArrow(watch, index.schema), str(tmp_path / "index"))
    assert passed.value == index.count()


def test_search_ranks_questions(spark, tmp_path):
    write_index(index_questions(made_up_forum(spark)), str(tmp_path / "index"))
    index = read_index(spark, str(tmp_path / "index"))
    assert [r["question_id"] for r in search_questions(index, "PAINT house7?", 3).collect()] == [7, 5, 0]
    assert search_questions(index, "topic5 topic5", 100).count() == 10
    assert search_questions(index, "?!", 5).collect() == []
