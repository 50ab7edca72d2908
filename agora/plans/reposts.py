"""Folding questions that were posted again into the first posting.

An author who posts a question twice under the same title splits its replies, likes and
follows.  The posting with the smallest id is kept and gets those of the others.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.storage import cut_lineage, job_folder
from agora.sources.tables import ForumTables, load_tables, table_path

#: Tables whose rows name a question, the column that does, and what their moved rows are counted as.
REFERRING = (
    ("replies", "subject_question_id", "n_replies"),
    ("questions_like", "question_id", "n_likes"),
    ("question_follows", "questions_id", "n_follows"),
)


def reposted_questions(t: ForumTables) -> DataFrame:
    """Questions posted again and the first posting: ``(question_id, kept_id)``.

    Postings belong together if author and title are exactly the same.  An id that is
    stored with several titles or authors is left alone, and so are rows without an id,
    title or author.
    """
    ids = t.questions.where("id IS NOT NULL").groupBy("id").agg(
        F.min("title").alias("title"),
        F.min("associated_author").alias("author"),
        (
            (F.min("title") == F.max("title"))
            & (F.min("associated_author") == F.max("associated_author"))
            & (F.count("title") == F.count("*"))
            & (F.count("associated_author") == F.count("*"))
        ).alias("clear"),
    )
    postings = ids.where("clear").select("id", "title", "author")
    groups = postings.groupBy("author", "title").agg(F.min("id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return postings.join(groups, ["author", "title"]).where("id > kept_id").select(F.col("id").alias("question_id"), "kept_id")


def merge_reposts(t: ForumTables, folder: str) -> DataFrame:
    """Write the four changed tables below ``folder``; one row per folded question.

    ``(question_id, kept_id, n_replies, n_likes, n_follows)`` counts the rows that moved.
    Questions lose the folded ids; replies, likes and follows name the kept id instead and
    are otherwise unchanged, so repeated likes and follows stay.
    """
    folded = cut_lineage(reposted_questions(t))
    gone = folded.select(F.col("question_id").alias("id"))
    t.questions.join(gone, "id", "left_anti").select(t.questions.columns).write.parquet(table_path(folder, "questions"))
    counts = []
    for name, column, count in REFERRING:
        rows = t.table(name)
        moved = rows.join(folded.withColumnRenamed("question_id", column), column, "left")
        moved.withColumn(column, F.coalesce("kept_id", column)).select(rows.columns).write.parquet(table_path(folder, name))
        named = rows.groupBy(F.col(column).alias("question_id")).agg(F.count("*").alias(count))
        counts.append(named)
    merged = reduce(lambda found, named: found.join(named, "question_id", "left"), counts, folded)
    return merged.na.fill(0, [count for _, _, count in REFERRING])


def merge_reposted_questions(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Questions of ``root`` folded into their first posting; the tables go to a new folder for each run."""
    folder = folder or os.path.join(job_folder(spark, "merge_reposted_questions", root), f"run-{uuid.uuid4().hex}")
    return merge_reposts(load_tables(spark, root), folder)


MERGE_REPOSTED_QUESTIONS_SQL = """
WITH postings AS (
  SELECT id, MIN(title) AS title, MIN(associated_author) AS author FROM questions WHERE id IS NOT NULL
  GROUP BY id HAVING COUNT(DISTINCT title) = 1 AND COUNT(DISTINCT associated_author) = 1
                 AND COUNT(title) = COUNT(*) AND COUNT(associated_author) = COUNT(*)),
kept AS (SELECT id, MIN(id) OVER (PARTITION BY author, title) AS kept_id FROM postings)
SELECT id AS question_id, kept_id,
       (SELECT COUNT(*) FROM replies WHERE subject_question_id = kept.id) AS n_replies,
       (SELECT COUNT(*) FROM questions_like WHERE question_id = kept.id) AS n_likes,
       (SELECT COUNT(*) FROM question_follows WHERE questions_id = kept.id) AS n_follows
FROM kept WHERE id <> kept_id
"""
