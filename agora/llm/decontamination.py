"""Benchmark items inside documents, found by size-partitioned MinHash containment search.

A short item hardly changes the MinHash of a long document.  Items are therefore
put into classes by size, each twice the one before, and a document is compared
with a class in overlapping windows of about the class's size, where an item it
contains makes up a large part.  A window that shares a MinHash value with an
item makes the item a candidate, and the exact share of the item's shingles in
the whole document decides.  Items with fewer words than a shingle are looked up
among all runs of as many words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from agora.llm.text_arrays import Texts, letters_and_digits, mix, shingles, slices, word_bounds

SHINGLE_WORDS = 5
HASHES = 32
ITEM_BLOCK_BYTES = 16 << 20
_SEEDS = mix(np.arange(1, HASHES + 1, dtype=np.uint64))
_FILTER_BITS = 22


class ItemIndex:
    """MinHash signatures and shingles of benchmark items."""

    def __init__(self, items: pa.Array) -> None:
        self.sets: list[np.ndarray] = []
        sizes: list[int] = []
        for part in slices(items):
            plain = letters_and_digits(part)
            hashes, filled = shingles(plain, SHINGLE_WORDS)
            self.sets += [np.unique(hashes[a:b]) for a, b in zip(filled[:-1], filled[1:])]
            sizes += np.diff(word_bounds(plain)[2]).tolist()
        full = [i for i, size in enumerate(sizes) if size >= SHINGLE_WORDS]
        #: By number of words, the hash of each shorter item and the items that have it.
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, size in enumerate(sizes):
            if 0 < size < SHINGLE_WORDS:
                self.short.setdefault(size, {}).setdefault(int(self.sets[i][0]), []).append(i)
        least = [self.sets[i][mix(self.sets[i][None] ^ _SEEDS[:, None]).argmin(axis=1)] for i in full]
        values = np.concatenate(least) if full else np.zeros(0, np.uint64)
        order = np.argsort(values, kind="stable")
        self.values = values[order]
        self.items = np.repeat(np.array(full, np.int64), HASHES)[order]
        self.seeds = np.tile(np.arange(HASHES), len(full))[order]
        self.class_size = [1 << max(len(s) - 1, 0).bit_length() for s in self.sets]
        self.may_match = np.zeros(1 << _FILTER_BITS, bool)
        self.may_match[self.values >> np.uint64(64 - _FILTER_BITS)] = True

    def search(self, texts: Texts, least_share: float) -> Iterator[tuple[int, int, float]]:
        """(text, item, share of the item's shingles) for every item contained in a text."""
        plain = letters_and_digits(texts)
        for size, items in self.short.items():
            runs, filled = shingles(plain, size)
            at = np.flatnonzero(np.isin(runs, np.array([*items], np.uint64)))
            owner = np.searchsorted(filled, at, "right") - 1
            for text, run in sorted({*zip(owner.tolist(), runs[at].tolist())}):
                yield from ((text, item, 1.0) for item in items[run])
        hashes, filled = shingles(plain, SHINGLE_WORDS)
        at = np.flatnonzero(self.may_match[hashes >> np.uint64(64 - _FILTER_BITS)])
        first, last = (np.searchsorted(self.values, hashes[at], side) for side in ("left", "right"))
        at, first, last = (x[last > first] for x in (at, first, last))
        judged: set[tuple[int, int]] = set()
        for place, text, a, b in zip(at.tolist(), np.searchsorted(filled, at, "right") - 1, first, last):
            start, end = int(filled[text]), int(filled[text + 1])
            for entry in range(a, b):
                item = int(self.items[entry])
                if (text, item) in judged:
                    continue
                if self._least_in_window(hashes, start, end, place, self.class_size[item], self.seeds[entry]):
                    judged.add((text, item))
                    share = np.isin(self.sets[item], hashes[start:end]).mean()
                    if share >= least_share:
                        yield int(text), item, float(share)

    @staticmethod
    def _least_in_window(hashes: np.ndarray, start: int, end: int, place: int, size: int, seed: int) -> bool:
        """Whether the shingle at ``place`` is the MinHash of one of the two windows around it."""
        block = start + (place - start) // size * size
        value = mix(hashes[place : place + 1] ^ _SEEDS[seed])[0]
        return any(
            value <= mix(hashes[max(a, start) : min(a + 2 * size, end)] ^ _SEEDS[seed]).min() for a in (block - size, block)
        )


def find_benchmark_items(
    docs: DataFrame,
    items: DataFrame,
    least_share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """One row per document and item of which it contains ``least_share`` of the five-word shingles.

    Case and punctuation are ignored.  The items go to the documents in blocks of
    bounded size, one pass over the documents for each, so neither side is shuffled
    and a larger benchmark only takes more passes.

    An item of fewer than five words is contained where all its words stand in a row.
    Null and empty texts and items match nothing.  Repeated rows on either side each give their
    own rows.  Other columns are not read.
    """
    items = items.select(F.col(item_id_column).alias("item_id"), F.lower(item_text_column).alias("item_text"))
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = -(-total // ITEM_BLOCK_BYTES) or 1
    block = F.pmod(F.xxhash64("item_text"), F.lit(blocks))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.lower(text_column).alias("text"))
    return reduce(
        DataFrame.unionByName, (_search_block(rows, items.where(block == i), least_share) for i in range(blocks))
    )


def _search_block(rows: DataFrame, items: DataFrame, least_share: float) -> DataFrame:
    table = items.toArrow().combine_chunks()
    ids = table["item_id"].to_pylist()
    text = table["item_text"].combine_chunks()
    index = rows.sparkSession.sparkContext.broadcast(ItemIndex(text))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column(0)
            for texts in slices(batch.column(1)):
                found = list(index.value.search(texts, least_share))
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.take(pa.array([texts.first + text for text, _, _ in found], pa.int64())),
                        pa.array([ids[item] for _, item, _ in found], table["item_id"].type),
                        pa.array([share for _, _, share in found], pa.float64()),
                    ],
                    ["doc_id", "item_id", "containment"],
                )

    item_type = items.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(search, f"doc_id long, item_id {item_type}, containment double")
