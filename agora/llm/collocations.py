"""Collocations: phrases whose words stand together far more often than apart.

Phrases are mined by partitioning.  The documents are dealt into a few shards; a phrase
that is frequent in all documents together is frequent in at least one shard, if the
support asked for there is lowered in proportion.  Each shard is mined completely, from
single words up: a phrase can only be frequent if the two phrases that lack its first or
last word are.  The phrases found in any shard are the candidates.  A last pass counts
them by their exact words over all documents.

A shard is as many tasks as its documents need.  Until the last pass, phrases are 64-bit
hashes, and tasks know the candidates from a bit map of fixed size.  Hashes that collide and
bits that are set by chance let needless phrases through, but never hide one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from agora.llm.text_arrays import Texts, joined_words, lower_ascii, mix, slices, span_hashes, span_strings, window_hashes, word_bounds
from agora.sources.storage import cut_lineage

#: Bits of the map of candidates: 16 MB, whatever the number of documents.
MAP_BITS = 1 << 27
SLICE_BYTES = 2 << 20
#: A group's phrases are ranked in so many parts before the best of each are ranked together.
RANKING_PARTS = 64
SCORE_SCALE = 2_000_000

_PIECE_END = np.zeros(256, bool)
_PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN = _PIECE_END.copy()
_BETWEEN[[0x20, 0x09]] = True


@dataclass
class Words:
    """The words of some texts, with the group of each, and pieces within which phrases stand."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    group: np.ndarray

    @classmethod
    def read(cls, texts: Texts, groups: np.ndarray) -> Words:
        data = lower_ascii(texts.data)
        starts, ends, before = word_bounds(Texts(texts.first, data, texts.offsets), _BETWEEN)
        owner = np.repeat(np.arange(len(texts)), np.diff(before))
        piece = np.cumsum(_PIECE_END[data], dtype=np.int64)[starts] + owner
        return cls(data, starts, ends, span_hashes(data, starts, ends), piece, groups[owner])

    def phrases(self, length: int, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all phrases of ``length`` words, and a hash of each phrase and its group."""
        if len(self.hashes) < length:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        first = np.flatnonzero(self.piece[: len(self.piece) - length + 1] == self.piece[length - 1 :])
        return first, mix(window_hashes(self.hashes, length)[first] + seeds[self.group[first]])


class CandidateMap:
    """Says of a phrase's hash whether it may belong to a candidate; never denies a candidate."""

    def __init__(self, bits: int = MAP_BITS):
        self.bits = bits
        self.words = np.zeros(bits // 64, np.uint64)

    def add(self, keys: DataFrame) -> None:
        """Enter the ``key`` column; no more than the map itself reaches the driver."""
        places = [F.col("key"), F.shiftrightunsigned("key", 32)]
        places = F.explode(F.array(*[place.bitwiseAND(F.lit(self.bits - 1)) for place in places]))
        bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
        found = keys.select(places.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
        found = found.toArrow()
        self.words[found["word"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)

    def __contains__(self, key: int) -> bool:
        return bool(self.has(np.array([key], np.uint64))[0])

    def has(self, keys: np.ndarray) -> np.ndarray:
        result = np.ones(len(keys), bool)
        for place in (keys, keys >> np.uint64(32)):
            place = place & np.uint64(self.bits - 1)
            result &= (self.words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return result


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Words, list[str], np.ndarray]]:
    """The words of each slice of text, with the names of groups and a hash of each name."""
    for batch in batches:
        codes = batch.column(1).dictionary_encode()
        names = codes.dictionary.to_pylist()
        seeds = [int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest()) for name in names]
        groups = codes.indices.to_numpy()
        for texts in slices(batch.column(0), SLICE_BYTES):
            yield Words.read(texts, groups[texts.first : texts.first + len(texts)]), names, np.array(seeds, np.uint64)


def _count_hashes(length: int, candidates):
    """Counts phrases of ``length`` words by hash, leaving out those with a part that is no candidate."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _, seeds in _read_batches(batches):
            first, keys = words.phrases(length, seeds)
            if length > 1:
                known = np.zeros(len(words.hashes), bool)
                parts, part_keys = words.phrases(length - 1, seeds)
                known[parts] = candidates.value.has(part_keys)
                keys = keys[known[first] & known[first + 1]]
            keys, counts = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])

    return count


def _count_phrases(longest: int, candidates):
    """Counts the candidates by their words, and all words of each group under a null phrase."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, names, seeds in _read_batches(batches):
            joined, at = joined_words(words.data, words.starts, words.ends)
            totals = np.bincount(words.group, minlength=len(names))
            yield _counts(names, np.arange(len(names)), pa.nulls(len(names), pa.large_string()), totals, 0)
            for length in range(1, longest + 1):
                first, keys = words.phrases(length, seeds)
                first = first[candidates.value.has(keys)]
                phrases = span_strings(joined, at[first], at[first + length] - 1)
                found = pa.table({"group": words.group[first], "phrase": phrases})
                found = found.group_by(["group", "phrase"]).aggregate([([], "count_all")]).combine_chunks()
                if len(found):
                    yield _counts(names, found["group"], found["phrase"].chunk(0), found["count_all"], length)

    return count


def _counts(names, group, phrase, n, length) -> pa.RecordBatch:
    group = pa.array(names, pa.string()).take(pa.array(np.asarray(group)))
    size = pa.array(np.full(len(group), length, np.int32))
    columns = [group, phrase.cast(pa.string()), size, pa.array(np.asarray(n, np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["group", "phrase", "size", "n"])


def frequent_phrases(docs: DataFrame, least: int, longest: int, shards: int, text_column: str, group_column: str) -> DataFrame:
    """Phrases of up to ``longest`` words with at least ``least`` occurrences in their group.

    Returns group, phrase, size (in words) and n, and for each group a row of size 0 with a
    null phrase and the number of all its words.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"))
    context, candidates = docs.sparkSession.sparkContext, CandidateMap()
    for length in range(1, longest + 1):
        shared = context.broadcast(candidates)
        counted = texts.mapInArrow(_count_hashes(length, shared), "key long, n long")
        mined = (
            counted.groupBy((F.spark_partition_id() % shards).alias("shard"), "key")
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= -(-least // shards))
        )
        candidates.add(mined)
    counted = texts.mapInArrow(_count_phrases(longest, context.broadcast(candidates)), "group string, phrase string, size int, n long")
    counted = counted.groupBy("group", "phrase", "size").agg(F.sum("n").alias("n"))
    return cut_lineage(counted.where((F.col("n") >= least) | (F.col("size") == 0)))


def collocations(
    docs: DataFrame,
    least: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    best: int = 2000,
    shards: int = 4,
    text_column: str = "text",
    group_column: str = "lang",
) -> DataFrame:
    """The ``best`` collocations of each group, such as a language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at blanks and
    tabs; A-Z count as lower case.  A phrase has 2 to ``longest`` words of one piece and at least
    ``least`` occurrences, overlapping ones included.  Cut in two, it occurs ``a`` times as a
    whole and ``l`` and ``r`` times in parts; its score is ``2000000 * a / (l + r)``, rounded
    down, for the cut where that is lowest, and the earliest of equal cuts.  A phrase is left out
    if a longer one contains it and has ``covered_percent`` of its occurrences or more.

    Returns the group, rank (from 1), phrase, a, l, r, n (all words of the group) and score.
    Ties go to the larger ``a``, then to the phrase that comes first by its bytes.  A null group
    counts as ``und``; null and empty texts have no words; every copy of a repeated row counts.
    """
    found = frequent_phrases(docs, least, longest, shards, text_column, group_column)
    known = found.where("size > 0")
    phrases = known.where("size > 1").withColumnRenamed("n", "a")
    words = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(words, start, length), " ")

    cuts = phrases.select("group", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"), "size")
    cuts = cuts.select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("group", F.col("phrase").alias(side), F.col("n").alias(name)), ["group", side])
    score = F.expr(f"CAST(a AS DECIMAL(19, 0)) * {SCORE_SCALE} DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (
        cuts.withColumn("score", score.cast("long"))
        .groupBy("group", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
        .select("group", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")
    )

    longer = phrases.where("size > 2")
    inner = F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length")
    inner = longer.select("group", "phrase", "size", "a", inner)
    inner = inner.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    inner = inner.select("group", part(F.col("start"), F.col("length")).alias("phrase"), "a").groupBy("group", "phrase").agg(F.max("a").alias("around"))
    around = F.col("around").cast("decimal(19,0)") * 100 >= F.col("a").cast("decimal(19,0)") * covered_percent
    kept = scored.join(inner, ["group", "phrase"], "left").where(~F.coalesce(around, F.lit(False)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = Window.partitionBy("group", F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))).orderBy(*order)
    kept = kept.withColumn("rank", F.row_number().over(shares)).where(F.col("rank") <= best)
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("rank") <= best)
    totals = found.where("size = 0").select("group", F.col("n").alias("n"))
    return ranked.join(totals, "group").select(
        F.col("group").alias(group_column), F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
