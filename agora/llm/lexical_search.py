"""Ranked search by words: for each query the documents with the highest scores, exactly.

A score is the inner product of a query, which counts its terms, and a document, which
weighs its own: rare terms more, repeated ones with falling returns, and all of them less in
long documents.  Each task arranges its documents in ball trees.  A ball has a centroid and
a radius, so the score of every document in it is at most the score of the centroid plus
the radius times the length of the query.  A query opens the ball with the highest bound
first, and stops when no bound reaches its tenth best document so far.  Bounds are
floating-point numbers, rounded up by more than their error; scores are integers.

Queries are worked off in blocks of a fixed number of terms and texts.  Documents keep only
the terms of the block, so their vectors are small, and nothing else grows with the queries.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from agora.llm.text_arrays import Texts, lower_ascii, slices, span_strings, word_bounds
from agora.sources.storage import cut_lineage

#: A term is a run of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_TERMS, BLOCK_QUERIES = 8192, 256
TREE_DOCUMENTS, LEAF = 1024, 16
#: Bounds and radii are raised by this share, far more than sums of thousands of doubles can be off.
ROUNDING = 1e-9

_BETWEEN = np.ones(256, bool)
_BETWEEN[[*map(ord, string.ascii_letters + string.digits), *range(0x80, 0x100)]] = False
_VECTORS = "doc_id long, n long, terms array<int>, counts array<long>"


@dataclass
class Queries:
    """A block of queries: their ids, the terms they use, and how often each uses each term."""

    ids: list
    terms: list[str]
    counts: np.ndarray

    @classmethod
    def blocks(cls, items: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
        """The queries of a table, block by block; those without terms are left out."""
        lower = F.translate(text_column, string.ascii_uppercase, string.ascii_lowercase)
        rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias(text_column)).distinct()
        rows = rows.select("id", F.regexp_extract_all(lower, F.lit(TERM), F.lit(0)).alias("terms")).where("size(terms) > 0")
        chosen, known = [], {}
        for row in rows.toLocalIterator():
            counts = Counter(row["terms"])
            if chosen and (len(chosen) == BLOCK_QUERIES or len(known) + len(counts) > BLOCK_TERMS):
                yield cls._of(chosen, known)
                chosen, known = [], {}
            for term in counts:
                known.setdefault(term, len(known))
            chosen.append((row["id"], counts))
        if chosen:
            yield cls._of(chosen, known)

    @classmethod
    def _of(cls, chosen: list[tuple], known: dict[str, int]) -> Queries:
        table = np.zeros((len(chosen), len(known)), np.int64)
        for row, (_, counts) in zip(table, chosen):
            row[[known[term] for term in counts]] = list(counts.values())
        return cls([key for key, _ in chosen], list(known), table)


def _count_terms(terms):
    """Of each document with any terms, how many there are and how often each of ``terms`` occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(terms.value, pa.large_string())
        for batch in batches:
            for texts in slices(batch.column(1)):
                data = lower_ascii(texts.data)
                starts, ends, before = word_bounds(Texts(texts.first, data, texts.offsets), _BETWEEN)
                place = pc.index_in(span_strings(data, starts, ends), value_set=known).fill_null(-1).to_numpy()
                sizes, used = np.diff(before), place >= 0
                owner = np.repeat(np.arange(len(texts)), sizes)[used]
                found, counts = np.unique(owner * len(known) + place[used], return_counts=True)
                cuts = np.searchsorted(found, np.arange(len(texts) + 1) * len(known)).astype(np.int32)
                columns = [
                    batch.column(0).slice(texts.first, len(texts)),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array((found % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(pa.array(cuts), pa.array(counts)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"]).filter(pa.array(sizes > 0))

    return count


@dataclass
class Vectors:
    """Sparse vectors, one behind the other: vector ``i`` is ``values[offsets[i]:offsets[i + 1]]``; none is empty."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = np.diff(self.offsets)[rows]
        offsets = np.r_[0, np.cumsum(sizes)]
        source = np.arange(offsets[-1]) + np.repeat(self.offsets[rows] - offsets[:-1], sizes)
        return Vectors(self.ids[rows], offsets, self.terms[source], self.values[source])

    def products(self, dense: np.ndarray) -> np.ndarray:
        """The inner product of every vector with a dense one."""
        return np.add.reduceat(self.values * dense[self.terms], self.offsets[:-1])


class BallTree:
    """Vectors in nested balls, each split into two halves until a leaf has few vectors."""

    def __init__(self, vectors: Vectors, width: int):
        self.width, self.centroids, self.radii, self.spans, self.children = width, [], [], [], []
        self.leaves: list[Vectors | None] = []
        self._grow(vectors)
        self.centroids, self.radii = np.array(self.centroids), np.array(self.radii)

    def _grow(self, own: Vectors) -> int:
        node, count = len(self.radii), len(own.ids)
        dense = lambda v: np.bincount(v.terms, v.values, self.width)
        squares = np.add.reduceat(own.values.astype(float) ** 2, own.offsets[:-1])
        apart = lambda point: np.maximum(squares - 2 * own.products(point) + point @ point, 0)
        centroid = dense(own) / count
        from_centroid = apart(centroid)
        self.centroids.append(centroid)
        self.radii.append(math.sqrt((from_centroid + ROUNDING * (squares + centroid @ centroid)).max()))
        self.leaves.append(own if count <= LEAF else None)
        self.children.append(())
        if count > LEAF:
            from_one = apart(dense(own.take(from_centroid.argmax(keepdims=True))))
            from_other = apart(dense(own.take(from_one.argmax(keepdims=True))))
            order = np.argsort(from_one - from_other, kind="stable")
            self.children[node] = tuple(self._grow(own.take(half)) for half in (order[: count // 2], order[count // 2 :]))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and ball a number that no score in the ball exceeds."""
        lengths = np.sqrt((queries**2).sum(axis=1))
        return (queries @ self.centroids.T + np.outer(lengths, self.radii)) * (1 + ROUNDING) + 1

    def search(self, query: np.ndarray, bounds: list[float], best: list[tuple[int, int]], size: int) -> None:
        """Enter documents into ``best``, a heap of at most ``size`` scores and negative ids."""
        open_balls = [(-bounds[0], 0)]
        while open_balls:
            bound, node = heapq.heappop(open_balls)
            least = best[0][0] if len(best) == size else 1
            if -bound < least:
                return
            if (leaf := self.leaves[node]) is None:
                for child in self.children[node]:
                    heapq.heappush(open_balls, (max(-bounds[child], bound), child))
                continue
            scores = leaf.products(query)
            for i in np.flatnonzero(scores >= least):
                found = (int(scores[i]), -int(leaf.ids[i]))
                if len(best) < size:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def _search(queries, weights: np.ndarray, documents: int, all_terms: int, size: int):
    """The best documents of a task for each query of a block."""

    def weigh(batch: pa.RecordBatch) -> Vectors:
        terms, counts = batch["terms"], batch["counts"].flatten().to_numpy()
        offsets = terms.offsets.to_numpy().astype(np.int64)
        terms = terms.flatten().to_numpy()
        length = 100 - 75 + 75 * batch["n"].to_numpy() * documents // all_terms
        values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(length, np.diff(offsets)))
        return Vectors(batch["doc_id"].to_numpy(), offsets - offsets[0], terms, values * weights[terms])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = queries.value
        as_floats, best = block.counts.astype(float), [[] for _ in block.ids]
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                tree = BallTree(weigh(batch.slice(at, TREE_DOCUMENTS)), len(block.terms))
                for query, bounds, found in zip(block.counts, tree.bounds(as_floats).tolist(), best):
                    tree.search(query, bounds, found, size)
        rows = [(place, -doc, score) for place, found in enumerate(best) for score, doc in found]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "doc_id", "score"])

    return search


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    best: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """The ``best`` documents for the text of each item, with rank (from 1) and score.

    With ``N`` documents that have terms, ``L`` terms in all of them, ``n`` terms in one and
    ``df`` documents holding a term, the term weighs ``w = floor(1000 ln((2N + 2) / (2 df + 1)))``.
    A document that holds it ``tf`` times gets ``w * (10^9 tf div (1000 tf + 8 m))`` for each time
    the item does, where ``m = 25 + 75 n N div L``.  Only A-Z are lower-cased.

    Documents of equal score are ranked by id, and those without a common term are left out, so
    an item can have fewer than ``best``.  Null and empty texts have no terms.  Every repeated document
    row counts and is ranked by itself; documents without an id count but are not ranked.  Repeated
    rows of items count once, and each text stored under one item id is ranked by itself.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    results = docs.sparkSession.createDataFrame([], "place long, item_id long, doc_id long, score long")
    for number, block in enumerate(Queries.blocks(items, item_column, item_text_column)):
        vectors = cut_lineage(texts.mapInArrow(_count_terms(context.broadcast(block.terms)), _VECTORS))
        documents, all_terms = vectors.agg(F.count("*"), F.sum("n")).first()
        holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        df = np.zeros(len(block.terms), np.int64)
        df[holding["term"].to_numpy()] = holding["count"].to_numpy()
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()])
        search = _search(context.broadcast(block), weights, documents, all_terms, best)
        found = vectors.where("doc_id IS NOT NULL AND size(terms) > 0").mapInArrow(search, "place long, doc_id long, score long")
        # Texts are told apart by their place, as several can have the same id.
        places = docs.sparkSession.createDataFrame([*enumerate(block.ids)], "place long, item_id long")
        found = found.join(F.broadcast(places), "place").withColumn("place", F.col("place") + number * BLOCK_QUERIES)
        results = results.unionByName(found)
    ranks = Window.partitionBy("place").orderBy(F.desc("score"), "doc_id")
    return results.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
