"""Repairing exported tables: rows that obey every declared constraint, and a quarantine.

The exports break the database's constraints now and then, and a row that refers to a bad
row is bad itself, all along the chain.  Users are judged first, then questions, then what
refers to both.  Replies refer to each other, so badness spreads along their parent links:
every round looks twice as far up as the one before, and a round that finds no new bad
reply is the last.  Replies on a loop of parents are good unless something else is wrong,
which makes the good rows the largest set that obeys the constraints.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from agora.sources.storage import cut_lineage, job_folder
from agora.sources.tables import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS, ForumTables, load_tables, table_path

GOOD, QUARANTINE = "good", "quarantine"


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions, F.lit(False))


def _by_id(rows: DataFrame, required: tuple[str, ...], references: list[str]) -> DataFrame:
    """One row per id: how often it is stored, whether with different contents or nulls, and its references.

    Contents are compared by 128 bits of hash, so texts are not shuffled.  Hashing skips
    nulls, so where they are is hashed too.
    """
    contents = [F.col(c) for c in rows.columns] + [F.col(c).isNull() for c in rows.columns]
    hashes = rows.where("id IS NOT NULL").withColumns({f"__h{i}": F.xxhash64(F.lit(i), *contents) for i in (0, 1)})
    return hashes.groupBy("id").agg(
        F.count("*").alias("n_rows"),
        _any([F.min(h) != F.max(h) for h in ("__h0", "__h1")]).alias("conflict"),
        F.max(_any([F.col(c).isNull() for c in required])).alias("has_null"),
        *[F.min(c).alias(c) for c in references],
    )


def _spread_along_parents(replies: DataFrame) -> DataFrame:
    """``bad`` of every reply after it has spread to all replies below a bad or missing one."""
    walks = cut_lineage(replies.select("id", F.col("parent_reply").alias("up"), "bad"))
    n_bad, before = walks.where("bad").count(), None
    while n_bad != before:
        above = walks.select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("bad").alias("bad_above"))
        bad = F.col("bad") | (F.col("up").isNotNull() & F.coalesce("bad_above", F.lit(True)))
        walks = cut_lineage(walks.join(above, "up", "left").select("id", F.col("next").alias("up"), bad.alias("bad")))
        n_bad, before = walks.where("bad").count(), n_bad
    return walks.select("id", "bad")


def judge_rows(t: ForumTables) -> dict[str, DataFrame]:
    """For each table the ids that need attention: ``id``, ``n_rows`` and ``reason``.

    ``reason`` says why the rows of an id are bad: ``conflict`` (the id is stored with
    different contents), ``null`` (a required value is missing) or ``reference`` (a row it
    refers to is missing or bad), the first that applies.  It is null for good rows, which
    are only listed if they are stored more than once.  Rows with a null id are not listed.
    """
    judged, good = {}, {}
    for name in FORUM_TABLES:
        keys = [(column, parent) for child, column, parent in FOREIGN_KEYS if child == name]
        rows = _by_id(t.table(name), REQUIRED_COLUMNS[name], [column for column, _ in keys])
        outside = [(column, parent) for column, parent in keys if parent != name]
        for column, parent in outside:
            rows = rows.join(good[parent].select(F.col("id").alias(column), F.lit(True).alias(f"__{column}")), column, "left")
        dangling = _any([F.col(column).isNotNull() & F.col(f"__{column}").isNull() for column, _ in outside])
        rows = rows.withColumn("bad", F.col("conflict") | F.col("has_null") | dangling)
        if len(outside) < len(keys):
            rows = cut_lineage(rows)
            rows = rows.drop("bad").join(_spread_along_parents(rows), "id")
        reason = F.when(F.col("conflict"), "conflict").when(F.col("has_null"), "null").when(F.col("bad"), "reference")
        rows = rows.select("id", "n_rows", reason.alias("reason"))
        if any(parent == name != child for child, _, parent in FOREIGN_KEYS):
            rows = cut_lineage(rows)
            good[name] = rows.where("reason IS NULL").select("id")
        judged[name] = rows.where("reason IS NOT NULL OR n_rows > 1")
    return judged


def repair_tables(t: ForumTables, folder: str) -> DataFrame:
    """Write the repaired tables and the quarantine below ``folder``; one row per bad id.

    ``folder/good`` holds the five tables with every good row once and unchanged, so it can
    be loaded like an export; ``folder/quarantine`` holds the bad rows with their reason,
    copies once.  Rows with a null id are bad for ``null``.  Texts of rows that are stored
    once and good are never shuffled unless a large share of all rows needs attention.
    """
    reports = []
    for name, listed in judge_rows(t).items():
        columns, listed = t.table(name).columns, cut_lineage(listed)
        rows = t.table(name).join(listed, "id", "left").withColumn("reason", F.when(F.col("id").isNull(), "null").otherwise(F.col("reason")))
        single = rows.where("reason IS NULL AND n_rows IS NULL").select(columns)
        copies = rows.where("reason IS NULL AND n_rows > 1").select(columns).dropDuplicates(["id"])
        single.unionByName(copies).write.parquet(table_path(os.path.join(folder, GOOD), name))
        quarantine = table_path(os.path.join(folder, QUARANTINE), name)
        rows.where("reason IS NOT NULL").select(*columns, "reason").distinct().write.parquet(quarantine)
        bad = t.users.sparkSession.read.parquet(quarantine)
        reports.append(bad.select(F.lit(name).alias("table_name"), "id", "reason").distinct())
    return reduce(DataFrame.unionByName, reports)


def repair_forum_tables(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The bad ids of the tables in ``root``; repaired tables and quarantine go to a new folder for each run."""
    folder = folder or os.path.join(job_folder(spark, "repair_forum_tables", root), f"run-{uuid.uuid4().hex}")
    return repair_tables(load_tables(spark, root), folder)


REPAIR_FORUM_TABLES_SQL = """
WITH RECURSIVE
u AS (SELECT id, COUNT(*) > 1 AS conflict, BOOL_OR(fname IS NULL OR lname IS NULL) AS missing
      FROM (SELECT DISTINCT * FROM users) GROUP BY id),
good_u AS (SELECT id FROM u WHERE NOT conflict AND NOT missing),
q AS (SELECT id, COUNT(*) > 1 AS conflict, BOOL_OR(title IS NULL OR body IS NULL OR associated_author IS NULL) AS missing,
             BOOL_OR(associated_author NOT IN (FROM good_u)) AS dangling
      FROM (SELECT DISTINCT * FROM questions) GROUP BY id),
good_q AS (SELECT id FROM q WHERE NOT conflict AND NOT missing AND NOT dangling),
w AS (SELECT id, COUNT(*) > 1 AS conflict, BOOL_OR(users_id IS NULL OR questions_id IS NULL) AS missing,
             BOOL_OR(users_id NOT IN (FROM good_u) OR questions_id NOT IN (FROM good_q)) AS dangling
      FROM (SELECT DISTINCT * FROM question_follows) GROUP BY id),
l AS (SELECT id, COUNT(*) > 1 AS conflict, BOOL_OR(question_id IS NULL OR user_id IS NULL) AS missing,
             BOOL_OR(user_id NOT IN (FROM good_u) OR question_id NOT IN (FROM good_q)) AS dangling
      FROM (SELECT DISTINCT * FROM questions_like) GROUP BY id),
r AS (SELECT id, COUNT(*) > 1 AS conflict, BOOL_OR(subject_question_id IS NULL OR writer IS NULL OR body IS NULL) AS missing,
             BOOL_OR(writer NOT IN (FROM good_u) OR subject_question_id NOT IN (FROM good_q)
                     OR parent_reply NOT IN (SELECT id FROM replies WHERE id IS NOT NULL)) AS dangling
      FROM (SELECT DISTINCT * FROM replies) GROUP BY id),
bad_r(id) AS (SELECT id FROM r WHERE conflict OR missing OR dangling
              UNION SELECT c.id FROM replies c JOIN bad_r b ON c.parent_reply = b.id),
judged AS (
  SELECT 'users' AS table_name, id, conflict, missing, FALSE AS dangling FROM u
  UNION ALL SELECT 'questions', id, conflict, missing, dangling FROM q
  UNION ALL SELECT 'question_follows', id, conflict, missing, dangling FROM w
  UNION ALL SELECT 'replies', id, conflict, missing, id IN (FROM bad_r) FROM r
  UNION ALL SELECT 'questions_like', id, conflict, missing, dangling FROM l)
SELECT table_name, id, CASE WHEN conflict THEN 'conflict' WHEN missing THEN 'null' ELSE 'reference' END AS reason
FROM judged WHERE conflict OR missing OR dangling
"""
