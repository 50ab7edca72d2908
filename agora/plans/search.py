"""A word index over questions and their replies, and searches that read little of it.

The index is stored in folders by a hash of the word, sorted by word within each file.  A
lookup opens one folder per word and skips the parts of its files that hold other words.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.functions.ranking import top_n
from agora.sources.storage import job_folder
from agora.sources.tables import ForumTables, load_tables

# A word is a run of letters and decimal digits.
WORD = r"[\p{L}\p{Nd}]+"
FOLDERS = 256
FILES_PER_FOLDER = 4
INDEX_SCHEMA = "word string, question_id bigint, n_title bigint, n_body bigint, n_replies bigint, folder int"
# A word in a title says more about a question than one in its body or in a reply.
TITLE_WEIGHT, BODY_WEIGHT = 10, 3


def words_of(text: Column) -> Column:
    """All words of a text in lower case, repeats included."""
    return F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.lower)


def folder_of(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def distinct_questions(t: ForumTables) -> DataFrame:
    """Each different row of questions once; only rows whose id repeats are compared in full."""
    repeated = t.questions.groupBy("id").count().where("count > 1")
    rows = t.questions.join(repeated, "id", "left")
    return rows.where("count IS NULL").drop("count").unionByName(rows.where("count > 1").drop("count").distinct())


def index_questions(t: ForumTables) -> DataFrame:
    """How often each word stands in the titles, bodies and replies of each question.

    Replies to unknown questions are found by their distinct question ids, so reply texts
    are not shuffled; counts are added up within each task before they are.
    """
    named = t.replies.select(F.col("subject_question_id").alias("id")).distinct()
    unknown = named.join(t.questions, "id", "left_anti").select(F.col("id").alias("subject_question_id"))
    replies = t.replies.where("subject_question_id IS NOT NULL").join(unknown, "subject_question_id", "left_anti")
    questions = distinct_questions(t)
    counted = None
    for kind, rows, question, text in (
        ("n_title", questions, "id", "title"),
        ("n_body", questions, "id", "body"),
        ("n_replies", replies, "subject_question_id", "body"),
    ):
        words = rows.select(F.explode(words_of(F.col(text))).alias("word"), F.col(question).alias("question_id"), F.lit(kind).alias("kind"))
        counted = words if counted is None else counted.unionByName(words)
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(kind) for kind in ("n_title", "n_body", "n_replies")]
    return counted.groupBy("word", "question_id").agg(*counts)


def write_index(index: DataFrame, path: str) -> None:
    """Store an index for lookups.  A word that most questions hold is spread over several files.

    Rows are dealt by hashes, as finding ranges of equal size would count all words twice.
    """
    rows = index.withColumn("folder", folder_of(F.col("word")))
    rows = rows.repartition("folder", F.pmod(F.xxhash64("question_id"), F.lit(FILES_PER_FOLDER)))
    rows.sortWithinPartitions("folder", "word", "question_id").write.partitionBy("folder").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def look_up(index: DataFrame, words: list[str]) -> DataFrame:
    """The entries of some words, given in lower case."""
    spark = index.sparkSession
    words = sorted(set(words))
    folders = {r[0] for r in spark.createDataFrame([(w,) for w in words], "word string").select(folder_of(F.col("word"))).collect()}
    return index.where(F.col("folder").isin(*folders) & F.col("word").isin(*words)).drop("folder")


def search_questions(index: DataFrame, text: str, n: int = 10) -> DataFrame:
    """The ``n`` questions that hold most of the different words of ``text``.

    Among questions with equally many, those with more occurrences come first, where titles
    count most and replies least; then the smaller id.  A text without words finds nothing.
    """
    spark = index.sparkSession
    words = spark.createDataFrame([(text,)], "text string").select(words_of(F.col("text"))).first()[0] or []
    weight = TITLE_WEIGHT * F.col("n_title") + BODY_WEIGHT * F.col("n_body") + F.col("n_replies")
    found = look_up(index, words).groupBy("question_id").agg(F.count("*").alias("n_words"), F.sum(weight).alias("weight"))
    return top_n(found, [F.desc("n_words"), F.desc("weight"), F.asc("question_id")], n)


def question_search_index(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Build and store the index of the tables in ``root``; returns it as stored."""
    path = path or os.path.join(job_folder(spark, "question_search_index", root), f"run-{uuid.uuid4().hex}")
    write_index(index_questions(load_tables(spark, root)), path)
    return read_index(spark, path).drop("folder")


QUESTION_SEARCH_INDEX_SQL = r"""
WITH q AS (SELECT DISTINCT * FROM questions),
texts AS (SELECT id AS question_id, 1 AS kind, title AS text FROM q
          UNION ALL SELECT id, 2, body FROM q
          UNION ALL SELECT subject_question_id, 3, body FROM replies WHERE subject_question_id IN (SELECT id FROM questions)),
words AS (SELECT question_id, kind, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS word FROM texts)
SELECT word, question_id, COUNT(*) FILTER (kind = 1) AS n_title, COUNT(*) FILTER (kind = 2) AS n_body,
       COUNT(*) FILTER (kind = 3) AS n_replies
FROM words GROUP BY 1, 2
"""
