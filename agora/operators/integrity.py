"""Integrity checks for the forum tables.

The exports do not enforce the database's NOT NULL, primary-key and
foreign-key declarations, so these checks are the only enforcement.  Each
returns its violations; an empty result means the tables are valid.  The
checks are driven by the declarations in ``agora.sources.tables``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.sources.tables import FOREIGN_KEYS, FORUM_TABLES, REQUIRED_COLUMNS, ForumTables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(t: ForumTables) -> DataFrame:
    """One row per stored row and required column holding a null."""
    frames = []
    for table, columns in REQUIRED_COLUMNS.items():
        # One scan per table: each row lists the required columns it lacks.
        lacking = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
        frames.append(
            t.table(table)
            .where(F.exists(lacking, lambda c: c.isNotNull()))
            .select(
                F.lit(table).alias("table_name"),
                F.explode(lacking).alias("column_name"),
                F.col("id").cast("long").alias("id"),
            )
            .where(F.col("column_name").isNotNull())
        )
    return _union_all(frames)


def check_primary_key(t: ForumTables) -> DataFrame:
    """Ids stored in more than one row, and one row per table for null ids."""
    frames = []
    for table in FORUM_TABLES:
        counts = t.table(table).groupBy("id").agg(F.count(F.lit(1)).alias("n_rows"))
        frames.append(
            counts.where((F.col("n_rows") > 1) | F.col("id").isNull()).select(
                F.lit(table).alias("table_name"), F.col("id").cast("long"), "n_rows"
            )
        )
    return _union_all(frames)


def check_foreign_keys(t: ForumTables) -> DataFrame:
    """Non-null references that match no row of the referenced table (a multiset)."""
    frames = []
    for table, column, parent in FOREIGN_KEYS:
        child = t.table(table).where(F.col(column).isNotNull())
        parent_ids = t.table(parent).select(F.col("id").alias("__pid"))
        frames.append(
            child.join(parent_ids, child[column] == parent_ids["__pid"], "left_anti").select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.col("id").cast("long").alias("id"),
                F.col(column).cast("long").alias("missing_key"),
            )
        )
    return _union_all(frames)


def integrity_report(t: ForumTables) -> DataFrame:
    """Violation counts per table and check; ``valid`` when a table has none at all."""
    spark = t.users.sparkSession
    grid = spark.createDataFrame(
        [(tb, ck) for tb in FORUM_TABLES for ck in ("not_null", "primary_key", "foreign_key")],
        "table_name string, check_name string",
    )
    counts = _union_all(
        [
            check_not_null(t).groupBy("table_name").count().withColumn("check_name", F.lit("not_null")),
            check_primary_key(t)
            .groupBy("table_name")
            .count()
            .withColumn("check_name", F.lit("primary_key")),
            check_foreign_keys(t)
            .groupBy("table_name")
            .count()
            .withColumn("check_name", F.lit("foreign_key")),
        ]
    )
    # The grid has fifteen rows, so it is broadcast to the counts.
    report = F.broadcast(grid).join(counts, ["table_name", "check_name"], "left").select(
        "table_name",
        "check_name",
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n_violations"),
    )
    per_table = report.groupBy("table_name").agg(
        (F.sum("n_violations") == 0).alias("valid")
    )
    return report.join(F.broadcast(per_table), "table_name")


def exact_duplicate_rows(t: ForumTables) -> DataFrame:
    """Groups of identical rows (nulls equal, text byte for byte) with more than one member.

    Copies share their id and a hash of all columns, so rows are first
    counted on (id, hash): that shuffle carries 16 bytes per row instead of
    whole texts.  Only rows whose (id, hash) repeats are then grouped on all
    their columns, which makes the answer exact whatever the hash does.
    """
    frames = []
    for table in FORUM_TABLES:
        df = t.table(table)
        hashed = df.withColumn("__h", F.xxhash64(*df.columns))
        repeated = (
            hashed.groupBy(F.col("id").alias("__id"), F.col("__h").alias("__hk"))
            .agg(F.count(F.lit(1)).alias("__n"))
            .where(F.col("__n") > 1)
        )
        candidates = hashed.join(
            repeated,
            hashed["id"].eqNullSafe(repeated["__id"]) & (hashed["__h"] == repeated["__hk"]),
            "left_semi",
        ).drop("__h")
        frames.append(
            candidates.groupBy(*df.columns)
            .agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1)
            .select(F.lit(table).alias("table_name"), F.col("id").cast("long"), "n_copies")
        )
    return _union_all(frames)


def table_row_counts(t: ForumTables) -> DataFrame:
    """Stored rows per forum table, always one row for each of the five."""
    return _union_all(
        [
            t.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(name).alias("table_name"), "n_rows"
            )
            for name in FORUM_TABLES
        ]
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, id FROM {table} "
    f"WHERE {column} IS NULL"
    for table, columns in REQUIRED_COLUMNS.items()
    for column in columns
)

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, id, COUNT(*) AS n_rows FROM {table} "
    f"GROUP BY id HAVING COUNT(*) > 1 OR id IS NULL"
    for table in FORUM_TABLES
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, id, {column} AS missing_key "
    f"FROM {table} c WHERE {column} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.id = c.{column})"
    for table, column, parent in FOREIGN_KEYS
)

INTEGRITY_REPORT_SQL = f"""
WITH grid AS (
  SELECT t.table_name, c.check_name
  FROM (VALUES ('users'), ('questions'), ('question_follows'), ('replies'),
               ('questions_like')) t(table_name)
  CROSS JOIN (VALUES ('not_null'), ('primary_key'), ('foreign_key')) c(check_name)
),
v AS (
  SELECT table_name, 'not_null' AS check_name, COUNT(*) AS n
  FROM ({CHECK_NOT_NULL_SQL}) a GROUP BY 1
  UNION ALL
  SELECT table_name, 'primary_key', COUNT(*) FROM ({CHECK_PRIMARY_KEY_SQL}) b GROUP BY 1
  UNION ALL
  SELECT table_name, 'foreign_key', COUNT(*) FROM ({CHECK_FOREIGN_KEYS_SQL}) c GROUP BY 1
),
r AS (
  SELECT g.table_name, g.check_name, CAST(COALESCE(v.n, 0) AS BIGINT) AS n_violations
  FROM grid g LEFT JOIN v USING (table_name, check_name)
)
SELECT r.*, SUM(n_violations) OVER (PARTITION BY table_name) = 0 AS valid FROM r
"""

EXACT_DUPLICATE_ROWS_SQL = """
SELECT 'users' AS table_name, id, COUNT(*) AS n_copies FROM users
GROUP BY id, fname, lname HAVING COUNT(*) > 1
UNION ALL
SELECT 'questions', id, COUNT(*) FROM questions
GROUP BY id, title, body, associated_author HAVING COUNT(*) > 1
UNION ALL
SELECT 'question_follows', id, COUNT(*) FROM question_follows
GROUP BY id, users_id, questions_id HAVING COUNT(*) > 1
UNION ALL
SELECT 'replies', id, COUNT(*) FROM replies
GROUP BY id, subject_question_id, parent_reply, writer, body HAVING COUNT(*) > 1
UNION ALL
SELECT 'questions_like', id, COUNT(*) FROM questions_like
GROUP BY id, question_id, user_id HAVING COUNT(*) > 1
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS n_rows FROM {name}" for name in FORUM_TABLES
)
