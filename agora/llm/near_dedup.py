"""Near duplicates: documents whose sets of word shingles overlap by a given share.

One hash function orders all shingles.  A document's sketch is its smallest
shingle hashes.  Documents with equal sets are one class from the start; between
classes, inverted lists from sketch values to classes give candidate pairs, the
smallest values of both sketches together estimate their similarity, and the full
sets of the remaining pairs decide.  Linked classes form components.

Two similar sketches have so many values in common that each must have one of them
among its rarest values.  Only those enter the inverted lists, which keeps passages
that many unlike documents share out of them.  The members of a short list are paired.
Long lists that overlap make up a family of texts with much in common, where nearly all
pairs are candidates.  Its members are compared by their full sets, all with all, in
blocks that give back no more than one link for each member.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from agora.llm.text_arrays import Texts, lower_ascii, shingles, slices
from agora.sources.storage import cut_lineage

SKETCH = 64
#: Five standard deviations of a similarity estimated from a sketch, at a similarity of 0.8.
SLACK = 0.25
SHORT_LIST = 32
#: About how many members of a family, and bytes of their sets, are compared with as many others in one task.
CELL = 256
CELL_BYTES = 8 << 20
_COLUMNS = 4096


def shingle_sets(texts: Texts, words: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; they fit a signed 64-bit integer."""
    hashes, filled = shingles(Texts(texts.first, lower_ascii(texts.data), texts.offsets), words)
    hashes = (hashes >> np.uint64(1)).astype(np.int64)
    return [np.unique(hashes[a:b]) for a, b in zip(filled[:-1], filled[1:])]


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, share: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """For each document the size of its shingle set and the smallest id it is linked with.

    Two documents are linked when their sets have at least ``share`` of their union in
    common; ``component_id`` is the smallest id that a chain of links reaches, and
    ``kept`` marks the document of that id.

    Words are runs without white space, with A-Z in lower case.  Documents without
    words are linked with nothing; those with fewer words than a shingle have one
    shingle of all words.  Columns other than the id and the text are not read.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    sketches = cut_lineage(rows.mapInArrow(_sketcher(shingle_words), _SKETCH_SCHEMA))
    classes = cut_lineage(
        sketches.where("n_shingles > 0")
        .groupBy("content")
        .agg(F.min("doc_id").alias("doc"), F.first("sketch").alias("sketch"))
    )
    lists = _inverted_lists(classes, share)
    pairs = cut_lineage(_similar(_candidates(lists), classes, share))
    families = _families(lists)
    named = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).union(families.select("doc")).distinct()
    sets = _full_sets(rows.join(named, "doc_id", "left_semi"), shingle_words)
    links = cut_lineage(_confirmed(pairs, sets, share).union(_links_in_families(families, sets, share)))
    found = (
        sketches.join(classes.select("content", "doc"), "content", "left")
        .join(connected_components(links), "doc", "left")
        .withColumn("component_id", F.coalesce("component", "doc", "doc_id"))
    )
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


_SKETCH_SCHEMA = "doc_id long, n_shingles long, content binary, sketch array<long>"


def _sketcher(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                sets = shingle_sets(texts, words)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "content", "sketch"],
                )

    return sketch


def _least_common(size: Column, share: float) -> Column:
    """How many values the sketches of two linked documents share at least."""
    return F.least(F.ceil(size * share), F.lit(int(SKETCH * (share - SLACK))))


def _inverted_lists(classes: DataFrame, share: float) -> DataFrame:
    """Each class under its rarest sketch values, with the number of ``docs`` that have the value."""
    size = F.size("sketch")
    values = classes.select(
        "doc", (size - _least_common(size, share) + 1).alias("rarest"), size.alias("size"), F.explode("sketch").alias("value")
    )
    common = values.groupBy("value").agg(F.count("*").alias("docs")).where("docs > 1")
    own = Window.partitionBy("doc")
    return cut_lineage(
        values.join(common, "value")
        .withColumn("shared", F.count("*").over(own))
        .withColumn("place", F.row_number().over(own.orderBy("docs", "value")))
        .where("place <= rarest - (size - shared)")
        .select("value", "doc", "docs")
    )


def _candidates(lists: DataFrame) -> DataFrame:
    """Pairs of classes (a < b) that meet in a short list."""
    short = lists.where(F.col("docs") <= SHORT_LIST)
    side = lambda name: short.select("value", F.col("doc").alias(name))
    return side("a").join(side("b"), "value").where("a < b").select("a", "b").distinct()


def _families(lists: DataFrame) -> DataFrame:
    """Classes that long lists connect, each ``doc`` with its ``family``."""
    long_lists = lists.where(F.col("docs") > SHORT_LIST)
    first = long_lists.groupBy("value").agg(F.min("doc").alias("a"))
    members = long_lists.join(first, "value").select("a", F.col("doc").alias("b")).where("a < b")
    return connected_components(members.distinct()).withColumnRenamed("component", "family")


def _similar(pairs: DataFrame, classes: DataFrame, share: float) -> DataFrame:
    """Pairs whose similarity, estimated from the smallest values of both sketches, may reach ``share``."""
    side = lambda name: classes.select(F.col("doc").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    both = F.array_intersect("sketch_a", "sketch_b")
    union = F.slice(F.array_sort(F.array_union("sketch_a", "sketch_b")), 1, SKETCH)
    estimate = F.size(F.array_intersect(union, both)) / F.size(union)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(estimate >= share - SLACK).select("a", "b")


def _full_sets(rows: DataFrame, words: int) -> DataFrame:
    """The shingle set of each ``doc`` as the bytes of its sorted hashes."""

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                sets = pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), sets], ["doc", "members"])

    return cut_lineage(rows.select("doc_id", "text").mapInArrow(full_sets, "doc long, members binary"))


def _confirmed(pairs: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Pairs whose full shingle sets overlap by ``share``."""

    @F.arrow_udf("boolean")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        percent = round(100 * share)
        linked = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.int64) for x in (a, b))
            common = len(np.intersect1d(a, b, assume_unique=True))
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        return pa.array(linked, pa.bool_())

    side = lambda name: sets.select(F.col("doc").alias(name), F.col("members").alias(f"set_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(overlap("set_a", "set_b")).select("a", "b")


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values each two of the sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)))
    shared = holders[column] > 1
    owner, column = owner[shared], (np.cumsum(holders > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [first, first + _COLUMNS])
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[a:b], column[a:b] - first] = 1
        common += holds @ holds.T
    np.fill_diagonal(common, [len(s) for s in sets])
    return common


def first_reached(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links the first row that a chain of them reaches."""
    first = np.full(len(linked), -1)
    for i in range(len(linked)):
        if first[i] < 0:
            reached = np.arange(len(linked)) == i
            while not np.array_equal(wider := reached | linked[reached].any(axis=0), reached):
                reached = wider
            first[reached] = i
    return first


def _links_in_families(families: DataFrame, sets: DataFrame, share: float) -> DataFrame:
    """Links (a, b) that connect the same members of each family as all pairs that overlap by ``share``.

    A family is dealt into cells, and every two cells meet in one block.
    """
    percent = round(100 * share)

    def compare(block: pa.Table) -> pa.Table:
        docs = block["doc"].to_numpy()
        members = [np.frombuffer(x.as_buffer(), np.int64) for x in block["members"]]
        common, sizes = common_counts(members), np.array([len(s) for s in members])
        first = first_reached(100 * common >= percent * (sizes[:, None] + sizes - common))
        later = first != np.arange(len(first))
        return pa.table({"a": docs[first[later]], "b": docs[later]})

    filled = families.join(sets, "doc")
    cells = F.ceil(F.greatest(F.count("*") / CELL, F.sum(F.octet_length("members")) / CELL_BYTES))
    return (
        filled.join(filled.groupBy("family").agg(cells.alias("cells")), "family")
        .withColumn("cell", F.pmod(F.xxhash64("doc"), "cells"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cells") - 1)))
        .where("cell != other OR cells = 1")
        .select("family", F.least("cell", "other").alias("low"), F.greatest("cell", "other").alias("high"), "doc", "members")
        .groupBy("family", "low", "high")
        .applyInArrow(compare, "a long, b long")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked ``doc`` reaches, as ``component``.

    Every round points each document to the smallest label around it and then to that
    label's own label, so long chains take few rounds.
    """
    edges = cut_lineage(links.union(links.select("b", "a")).distinct())
    labels = cut_lineage(edges.groupBy(F.col("a").alias("doc")).agg(F.least(F.min("a"), F.min("b")).alias("component")))
    while True:
        around = edges.join(labels, F.col("b") == F.col("doc")).groupBy("a").agg(F.min("component").alias("offer"))
        offered = labels.join(around, F.col("doc") == F.col("a")).select(
            "doc", F.col("component").alias("old"), F.least("component", "offer").alias("near")
        )
        further = labels.select(F.col("doc").alias("near"), F.col("component").alias("next"))
        stepped = cut_lineage(
            offered.join(further, "near", "left").select("doc", "old", F.least("near", "next").alias("component"))
        )
        labels = stepped.select("doc", "component")
        if stepped.where("component < old").isEmpty():
            return labels
