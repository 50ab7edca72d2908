"""Severity of toxic language by ordinal regression on words and word beginnings.

Severity grades are ordered, so one weight per feature serves all of them: the
chance that a text's grade exceeds k is the logistic function of its summed
weights less the k-th of a row of rising thresholds.  The result is the expected
grade.  Weights are fitted with an L1 penalty, which leaves a short lexicon.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from agora.llm.sampling import hashed_sample
from agora.llm.text_arrays import Texts, slices, span_hashes, word_bounds

STEM_BYTES = 5
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
for _first in (ord("A"), ord("a")):
    _LETTERS[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)


def text_features(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, as (text, hash) pairs in text order.

    Features are the runs of letters, with A-Z in lower case, and the first five
    bytes of longer ones, which catch compounds and inflected forms.
    """
    folded = Texts(texts.first, _LETTERS[texts.data], texts.offsets)
    starts, ends, before = word_bounds(folded)
    owner = np.repeat(np.arange(len(texts)), np.diff(before))
    longer = ends - starts > STEM_BYTES
    stems = starts[longer]
    hashes = np.r_[
        span_hashes(folded.data, starts, ends),
        span_hashes(folded.data, stems, stems + STEM_BYTES) ^ np.uint64(1),
    ]
    owner = np.r_[owner, owner[longer]]
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return owner[new], hashes[new]


@dataclass
class SeverityModel:
    """Weights of the features that matter, by rising hash, and the thresholds between grades."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceed(self, texts: Texts) -> np.ndarray:
        """For each text the chances that its grade is above 0, above 1 and so on."""
        totals = np.zeros(len(texts))
        if len(self.features):
            owner, hashes = text_features(texts)
            at = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = self.features[at] == hashes
            totals = np.bincount(owner[hit], self.weights[at[hit]], len(texts))
        return logistic(totals[:, None] - self.thresholds)


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def severity_grades(row: np.ndarray, column: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Grades 0 to 3 from yes-or-no labels.

    Features found in at least three toxic texts and in no other are telling.  A toxic
    text is graded by how many telling features it has, in thirds of the toxic texts.
    """
    n = column.max(initial=-1) + 1
    among_toxic = np.bincount(column[toxic[row]], minlength=n)
    telling = (among_toxic >= 3) & (np.bincount(column, minlength=n) == among_toxic)
    found = np.bincount(row[telling[column]], minlength=len(toxic))
    if not toxic.any():
        return np.zeros(len(toxic), np.int64)
    cuts = np.quantile(found[toxic], [1 / 3, 2 / 3])
    return np.where(toxic, 1 + (found[:, None] > cuts).sum(axis=1), 0)


def fit(
    row: np.ndarray,
    features: np.ndarray,
    toxic: np.ndarray,
    importance: np.ndarray,
    rounds: int = 300,
    penalty: float = 2e-4,
    least_texts: int = 3,
) -> SeverityModel:
    """Fit weights and thresholds to texts given as (row, feature hash) pairs.

    ``importance`` says how many texts each row stands for.  Features in fewer than
    ``least_texts`` rows are left out.
    """
    known, column, count = np.unique(features, return_inverse=True, return_counts=True)
    often = count >= least_texts
    row, column, known = row[often[column]], (np.cumsum(often) - 1)[column[often[column]]], known[often]
    grade = severity_grades(row, column, toxic)
    levels = max(int(grade.max(initial=0)), 1)
    above = grade[:, None] > np.arange(levels)
    share = importance / max(importance.sum(), 1)
    weights, thresholds = np.zeros(len(known)), np.linspace(1.0, 2.0, levels)
    speed = np.full(len(known), 1e-8)
    speed_thresholds = np.full(levels, 1e-8)
    for _ in range(rounds if len(known) else 0):
        chance = logistic(np.bincount(row, weights[column], len(toxic))[:, None] - thresholds)
        error = (chance - above) * share[:, None]
        slope = np.bincount(column, error.sum(axis=1)[row], len(known))
        speed += slope**2
        speed_thresholds += error.sum(axis=0) ** 2
        step = 0.3 / np.sqrt(speed)
        weights -= step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        thresholds = np.sort(thresholds + 0.3 * error.sum(axis=0) / np.sqrt(speed_thresholds))
    used = weights != 0
    return SeverityModel(known[used], weights[used], thresholds)


def learn_severity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    toxic_column: str = "toxic",
    sample_rows: int = 8000,
) -> SeverityModel:
    """Fit on about ``sample_rows`` labelled texts, half of them toxic if there are as many.

    The sampled labels are bounded, so they are sent to the documents instead of
    shuffling texts; tasks extract the features of the whole texts.  Rows with a null
    id, label or text are left out.  Without toxic examples nothing is ever toxic.
    """
    labels = labels.select(F.col(id_column).cast("long").alias("key"), (F.col(toxic_column) > 0).alias("toxic")).dropna()
    totals = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    chosen = [hashed_sample(labels.where(F.col("toxic") == kind), sample_rows // 2, "key") for kind in (True, False)]
    chosen = F.broadcast(chosen[0].unionByName(chosen[1]))
    texts = docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text")).dropna()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column(1)):
                owner, hashes = text_features(part)
                cuts = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
                found = pa.ListArray.from_arrays(pa.array(cuts), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(part)), found], ["toxic", "features"]
                )

    rows = texts.join(chosen, "key").select("toxic", "text").mapInArrow(extract, "toxic boolean, features array<long>")
    found = rows.toArrow().combine_chunks()
    toxic = found["toxic"].to_numpy()
    if not toxic.any():
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, 40.0))
    lists = found["features"].combine_chunks()
    row = np.repeat(np.arange(len(toxic)), np.diff(lists.offsets.to_numpy()))
    taken = {kind: max(int((toxic == kind).sum()), 1) for kind in (True, False)}
    importance = np.where(toxic, totals.get(True, 0) / taken[True], totals.get(False, 0) / taken[False])
    return fit(row, lists.flatten().to_numpy().view(np.uint64), toxic, importance)


def severity(model: SeverityModel, text_column: str = "text") -> Column:
    """Expected grade of a whole text, and whether it is likelier toxic than not, as a struct column.

    The fields are ``severity`` (0: clean) and ``toxic``.  Null and empty texts have no
    features and are judged by the thresholds alone.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("severity double, toxic boolean")
    def score(column: pa.Array) -> pa.Array:
        chances = [shared.value.exceed(texts) for texts in slices(column)]
        chances = np.concatenate(chances) if chances else np.zeros((0, 1))
        return pa.StructArray.from_arrays(
            [pa.array(chances.sum(axis=1)), pa.array(chances[:, 0] >= 0.5)], ["severity", "toxic"]
        )

    return score(F.col(text_column).cast("string"))
