"""Exact duplicates: documents whose texts are equal but for white space."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash=lambda text: F.unhex(F.md5(text)),
) -> DataFrame:
    """For every row the smallest id among the rows with an equal text.

    Texts are equal when they match after each run of white space is replaced by
    one space.  Rows are grouped by a 128-bit content hash together with the text
    itself, so texts that only share the hash stay apart; equal texts of one task
    become a single row before anything is shuffled, however many copies there are.
    The small rows of id and hashes then look up their group.

    Null counts as empty.  Rows are judged one by one, so equal rows that share the
    smallest id are all marked as kept.  Columns other than the id and the text are not read.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_column), F.lit("")), WHITE_SPACE, " ")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    digest = F.unhex(F.sha2("text", 256))
    groups = (
        rows.groupBy(content_hash(F.col("text")).alias("content"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content", digest.alias("digest"), "keep_id", "group_size")
    )
    members = rows.select("doc_id", content_hash(F.col("text")).alias("content"), digest.alias("digest"))
    return members.join(groups, ["content", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
