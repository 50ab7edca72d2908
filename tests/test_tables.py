"""Loading under declared schemas: rows kept as stored, wrong files refused."""

from __future__ import annotations

import os
import tempfile

import pytest

from agora.plans import reports
from agora.sources.tables import FORUM_TABLES, SchemaMismatch, load_tables, read_table
from forum_data import data_dir, duck


def test_row_counts_match_files(spark):
    root = data_dir("odd")
    got = dict(reports.load_forum_tables(spark, root).collect())
    con = duck(root)
    assert got == {t: con.sql(f"SELECT COUNT(*) FROM {t}").fetchall()[0][0] for t in FORUM_TABLES}


def _write(spark, folder, name, ddl, rows):
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_missing_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _write(spark, folder, "users", "id bigint, fname string", [(1, "Ann")])
    with pytest.raises(SchemaMismatch, match="missing column lname"):
        read_table(spark, folder, "users")


def test_other_type_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    _write(spark, folder, "users", "id int, fname string, lname string", [(1, "Ann", "Lee")])
    with pytest.raises(SchemaMismatch, match="column id is int"):
        read_table(spark, folder, "users")


def test_text_kept_byte_for_byte(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    # Made-up names: decomposed accent, tab and outer blanks must survive a load.
    rows = [(1, "Zélie", " Lee\t"), (1, "Zélie", " Lee\t"), (2, None, "")]
    for name in FORUM_TABLES:
        if name == "users":
            _write(spark, folder, name, "id bigint, fname string, lname string", rows)
        else:
            from agora.sources.tables import FORUM_SCHEMAS

            spark.createDataFrame([], FORUM_SCHEMAS[name]).write.mode("overwrite").parquet(
                os.path.join(folder, f"{name}.parquet"))
    t = load_tables(spark, folder)
    assert sorted(map(tuple, t.users.collect()), key=str) == sorted(rows, key=str)


@pytest.mark.parametrize("ddl, problem", [("id int, fname string, lname string", "id is int"), ("id bigint, fname string", "lname")])
def test_one_wrong_part_file_is_refused(spark, ddl, problem):
    folder = tempfile.mkdtemp(prefix="part files ")
    good = [(i, "Ann", "Lee") for i in range(10)]
    spark.createDataFrame(good, "id bigint, fname string, lname string").repartition(4).write.parquet(f"{folder}/users.parquet")
    assert read_table(spark, folder, "users").count() == 10
    spark.createDataFrame(good, "id bigint, fname string, lname string").selectExpr(*[f"CAST({c.rpartition(' ')[0]} AS {c.rpartition(' ')[2]})" for c in ddl.split(", ")]).write.mode("append").parquet(f"{folder}/users.parquet")
    with pytest.raises(SchemaMismatch, match=problem):
        read_table(spark, folder, "users")
