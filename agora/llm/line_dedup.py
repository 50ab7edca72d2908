"""Repeated runs of lines, found by winnowing.

Every two consecutive lines have a hash.  Of any two neighbouring hashes the smaller
one is a fingerprint, so each run of three lines has a fingerprint, and equal runs
have the same one.  It is joined together with the line before it and again with the
line after it, so that what it meets is a whole run.  Long passages may stand on fewer
lines, so each line of many words and each two lines that have as many together are
joined too.  All are joined by their first occurrence; from there a match is extended
line by line in both directions, and the later run is deleted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from agora.llm.text_arrays import keep_spans, line_bounds, mix, slices, span_hashes, window_hashes, word_bounds
from agora.sources.storage import cut_lineage

GRAM = 2


def fingerprints(grams: np.ndarray, window: int) -> np.ndarray:
    """Places of the rightmost minimum of every ``window`` hashes; of fewer hashes, the minimum."""
    if len(grams) == 0:
        return np.zeros(0, np.int64)
    window = min(window, len(grams))
    views = np.lib.stride_tricks.sliding_window_view(grams, window)
    return np.unique(np.arange(len(views)) + window - 1 - views[:, ::-1].argmin(axis=1))


def extend(lines: np.ndarray, earlier: np.ndarray, place: int, match: int) -> tuple[int, int]:
    """The run of ``lines`` around ``place`` that equals the one around ``match``, as start and end."""
    back = min(place, match)
    differ = np.flatnonzero(lines[place - back : place] != earlier[match - back : match])
    start = place - back + (int(differ[-1]) + 1 if len(differ) else 0)
    ahead = min(len(lines) - place, len(earlier) - match)
    differ = np.flatnonzero(lines[place : place + ahead] != earlier[match : match + ahead])
    return start, place + (int(differ[0]) if len(differ) else ahead)


def remove_repeated_lines(
    docs: DataFrame, window: int = 2, id_column: str = "doc_id", text_column: str = "text", long_words: int = 50
) -> DataFrame:
    """Every document without the runs of lines that repeat an earlier run.

    A run has at least ``window`` + 1 lines, or ``long_words`` words on one or two lines, and
    also stands in a document with a smaller id or further up in the same one.  Every such
    run is deleted; the first occurrence stays.

    Returns the id, the number of lines, how many were removed and the lines that are
    left, joined by line breaks.  Empty lines do not count and are dropped; null counts
    as empty.  Rows that share an id are treated as copies of one document.  Other
    columns are not read.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                starts, ends, before = line_bounds(texts)
                hashes = mix(span_hashes(texts.data, starts, ends)).view(np.int64)
                first_bytes = word_bounds(texts)[0]
                words = (np.searchsorted(first_bytes, ends) - np.searchsorted(first_bytes, starts)).astype(np.int32)
                places, prints = [], []
                for a, b in zip(before[:-1], before[1:]):
                    lines = hashes[a:b].view(np.uint64)
                    grams, runs = window_hashes(lines, GRAM), window_hashes(lines, window + GRAM - 1)
                    starts_of_runs = fingerprints(grams, window)[:, None] - np.arange(window)
                    whole = np.unique(starts_of_runs[(starts_of_runs >= 0) & (starts_of_runs < len(runs))])
                    long_lines = np.flatnonzero(words[a:b] >= long_words)
                    long_pairs = np.flatnonzero(words[a:b][:-1] + words[a:b][1:] >= long_words)
                    places.append(np.r_[whole, long_pairs, long_lines].astype(np.int32))
                    prints.append(np.r_[runs[whole], grams[long_pairs], lines[long_lines]].view(np.int64))
                offsets = pa.array(before.astype(np.int32))
                lines, words = (pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (hashes, words))
                columns = [pa.array(places, pa.list_(pa.int32())), pa.array(prints, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(texts.first, len(texts)), lines, words, *columns],
                    ["doc_id", "lines", "words", "places", "prints"],
                )

    @F.arrow_udf("array<int>")
    def runs(lines: pa.Array, words: pa.Array, earlier: pa.Array, places: pa.Array, matches: pa.Array) -> pa.Array:
        found = []
        for row in range(len(lines)):
            here, there = lines[row].values.to_numpy(), earlier[row].values.to_numpy()
            pairs = zip(places[row].values.to_pylist(), matches[row].values.to_pylist())
            spans = {extend(here, there, place, match) for place, match in pairs}
            total = np.r_[0, np.cumsum(words[row].values.to_numpy())]
            enough = lambda a, b: b - a >= window + GRAM - 1 or total[b] - total[a] >= long_words
            found.append([x for a, b in sorted(spans) if b > a and enough(a, b) for x in (a, b)])
        return pa.array(found, pa.list_(pa.int32()))

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                bounds = line_bounds(texts)
                before = bounds[2]
                covered = np.zeros(before[-1] + 1, np.int64)
                for row, spans in enumerate(batch.column(2).slice(texts.first, len(texts)).to_pylist()):
                    spans = np.minimum(np.array(spans or [], np.int64) + before[row], before[row + 1])
                    np.add.at(covered, spans[::2], 1)
                    np.add.at(covered, spans[1::2], -1)
                removed = np.cumsum(covered)[:-1] > 0
                total = np.r_[0, np.cumsum(removed)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(np.diff(before)),
                        pa.array(total[before[1:]] - total[before[:-1]]),
                        keep_spans(texts, bounds, ~removed, b"\n"),
                    ],
                    ["doc_id", "n_lines", "n_removed", "text"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    schema = "doc_id long, lines array<long>, words array<int>, places array<int>, prints array<long>"
    read_lines = cut_lineage(rows.mapInArrow(read, schema))
    marks = read_lines.select("doc_id", F.explode(F.arrays_zip("places", "prints")).alias("mark")).select(
        "doc_id", F.col("mark.places").alias("place"), F.col("mark.prints").alias("print")
    )
    first = marks.groupBy("print").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n"))
    matches = (
        marks.join(first.where("n > 1"), "print")
        .where("struct(doc_id, place) > first")
        .groupBy("doc_id", F.col("first.doc_id").alias("earlier_id"))
        .agg(F.collect_list("place").alias("places"), F.collect_list("first.place").alias("matches"))
    )
    lines = read_lines.select("doc_id", "lines", "words").dropDuplicates(["doc_id"])
    earlier = lines.select(F.col("doc_id").alias("earlier_id"), F.col("lines").alias("earlier"))
    spans = (
        matches.join(lines, "doc_id")
        .join(earlier, "earlier_id")
        .select("doc_id", runs("lines", "words", "earlier", "places", "matches").alias("runs"))
        .where(F.size("runs") > 0)
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )
    return rows.join(spans, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        strip, "doc_id long, n_lines long, n_removed long, text string"
    )
