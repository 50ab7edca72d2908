"""Language identification from averaged subword embeddings.

A word's features are its character n-grams, hashed into a table of embeddings.
A text is the average of the embeddings of all its words' n-grams; a linear
softmax on top scores the languages.  Both layers are trained together by
stochastic gradient descent.  As the text vector is an average and the output
layer is linear, each n-gram can be scored once for every language, and a long
text costs one table look-up per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from agora.llm.sampling import hashed_sample
from agora.llm.text_arrays import Texts, mix, slices

UNDETERMINED = "und"
TABLE_BITS = 16
GRAM_BYTES = (2, 3, 4)
_LETTER = regex.compile(r"\p{L}")


def gram_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of all texts, and for each text how many come before its own.

    N-grams are runs of 2 to 4 bytes of the UTF-8 text, read with A-Z in lower case,
    digits and punctuation as blanks, so they mark word starts and ends as well.
    """
    data = _FOLD[texts.data]
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    slots, owners = [], []
    code = data.astype(np.uint64)
    for size in range(2, max(GRAM_BYTES) + 1):
        code = (code[:-1] << np.uint64(8)) | data[size - 1 :]
        if size in GRAM_BYTES and len(code):
            same = owner[: len(code)] == owner[size - 1 :]
            slot = mix(code[same] + np.uint64(size << 40)) >> np.uint64(64 - TABLE_BITS)
            slots.append(slot.astype(np.int32))
            owners.append(owner[: len(code)][same])
    if not slots:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.concatenate(slots), np.concatenate(owners)


_FOLD = np.full(256, 0x20, np.uint8)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _first in (ord("A"), ord("a")):
    _FOLD[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class LanguageModel:
    """Scores of every n-gram slot for each language, and how confident scores are calibrated."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, texts: Texts) -> np.ndarray:
        slots, owners = gram_slots(texts)
        n = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        sums = [np.bincount(owners, self.scores[slots, k], len(texts)) for k in range(len(self.languages))]
        return np.stack(sums, 1) / n[:, None] + self.bias

    def probabilities(self, logits: np.ndarray) -> np.ndarray:
        return softmax(logits / self.temperature)


def softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return logits / logits.sum(axis=1, keepdims=True)


def gram_counts(texts: Texts) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text its distinct n-gram slots and how often each occurs."""
    slots, owners = gram_slots(texts)
    order = np.argsort(owners, kind="stable")
    cuts = np.searchsorted(owners[order], np.arange(len(texts) + 1))
    return [np.unique(slots[order[a:b]], return_counts=True) for a, b in zip(cuts[:-1], cuts[1:])]


def train(
    features: list[tuple[np.ndarray, np.ndarray]],
    labels: list[str],
    width: int = 16,
    epochs: int = 6,
    rate: float = 0.5,
    wrong_share: float = 0.01,
    seed: int = 7,
) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts; calibrate on the rest.

    ``features`` are the ``gram_counts`` of each text.  Calibration picks the
    temperature with the smallest log loss and the lowest score at which at most
    ``wrong_share`` of the accepted texts are wrong.  Without labelled texts the
    model knows only ``und``.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([UNDETERMINED], np.zeros((1 << TABLE_BITS, 1), np.float32), np.zeros(1))
    target = np.searchsorted(languages, labels)
    random = np.random.default_rng(seed)
    embeddings = random.normal(0, 0.1, (1 << TABLE_BITS, width)).astype(np.float32)
    output = np.zeros((width, len(languages)))
    bias = np.zeros(len(languages))
    held = random.random(len(labels)) < 0.2
    fit = [i for i in range(len(labels)) if not held[i] and len(features[i][0])]
    steps = max(1, epochs * len(fit))
    for step in range(steps if fit else 0):
        if step % len(fit) == 0:
            random.shuffle(fit)
        row = fit[step % len(fit)]
        slots, counts = features[row]
        share = (counts / counts.sum()).astype(np.float32)
        hidden = share @ embeddings[slots]
        error = softmax((hidden @ output + bias)[None])[0]
        error[target[row]] -= 1
        now = rate * (1 - step / steps)
        back = output @ error
        output -= now * np.outer(hidden, error)
        bias -= 0.1 * now * error
        embeddings[slots] -= (now * len(slots) ** 0.5) * share[:, None] * back.astype(np.float32)
    model = LanguageModel(languages, (embeddings @ output).astype(np.float32), bias)
    check = [i for i in np.flatnonzero(held) if len(features[i][0])]
    if check:
        logits = [counts @ model.scores[slots] / counts.sum() + bias for slots, counts in map(features.__getitem__, check)]
        calibrate(model, np.array(logits), target[check], wrong_share)
    return model


def calibrate(model: LanguageModel, logits: np.ndarray, target: np.ndarray, wrong_share: float) -> None:
    rows = np.arange(len(target))
    loss = lambda t: -np.log(np.maximum(softmax(logits / t)[rows, target], 1e-12)).mean()
    model.temperature = float(min(np.geomspace(0.25, 20, 45), key=loss))
    found = model.probabilities(logits)
    score = found.max(axis=1)
    order = np.argsort(-score)
    wrong = np.cumsum(found.argmax(axis=1)[order] != target[order]) / np.arange(1, len(order) + 1)
    good = np.flatnonzero(wrong <= wrong_share)
    model.threshold = float(score[order[good[-1]]]) if len(good) else 1.0


def learn_language_model(
    docs: DataFrame,
    language_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 4000,
) -> LanguageModel:
    """Train on the n-gram counts of about ``sample_rows`` whole labelled texts.

    The tasks count the n-grams, so what reaches the driver is bounded by the number
    of rows and the size of the n-gram table.  Rows without a language or text are
    left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch.column(1)):
                slots, counts = zip(*gram_counts(texts))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(texts.first, len(texts)),
                        pa.array(slots, pa.list_(pa.int32())),
                        pa.array([c.astype(np.int32) for c in counts], pa.list_(pa.int32())),
                    ],
                    ["language", "slots", "counts"],
                )

    labelled = docs.select(
        F.col(language_column).alias("language"), F.col(text_column).alias("text"), F.col(id_column).alias("key")
    ).where("language IS NOT NULL AND text IS NOT NULL")
    sample = hashed_sample(labelled, sample_rows, "key").select("language", "text")
    found = sample.mapInArrow(count, "language string, slots array<int>, counts array<int>").toArrow()
    pairs = zip(*(found[name].combine_chunks() for name in ("slots", "counts")))
    return train([tuple(x.values.to_numpy() for x in pair) for pair in pairs], found["language"].to_pylist())


def predict_languages(
    docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The likeliest language of every whole text, its calibrated score and whether it is accepted.

    One pass without a shuffle.  Texts that are null or have no letter are ``und``
    with score 0.  ``accepted`` is false where the score is below the model's
    threshold.  Repeated rows are judged one by one; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            ids = batch.column(0)
            for texts in slices(batch.column(1)):
                found = model.probabilities(model.logits(texts))
                best, score = found.argmax(axis=1), found.max(axis=1)
                lettered = has_letter(texts)
                best, score = np.where(lettered, best, len(model.languages)), np.where(lettered, score, 0.0)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.slice(texts.first, len(texts)),
                        pa.array(names[best], pa.string()),
                        pa.array(score),
                        pa.array(lettered & (score >= model.threshold)),
                    ],
                    ["doc_id", "lang_pred", "score", "accepted"],
                )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double, accepted boolean")


def has_letter(texts: Texts) -> np.ndarray:
    """Whether each text has a letter of any script; ASCII letters are looked for first."""
    ascii_letters = np.r_[0, np.cumsum((_FOLD[texts.data] != 0x20) & (texts.data < 0x80))]
    found = ascii_letters[texts.offsets[1:]] > ascii_letters[texts.offsets[:-1]]
    for row in np.flatnonzero(~found):
        text = texts.data[texts.offsets[row] : texts.offsets[row + 1]].tobytes().decode("utf-8")
        found[row] = _LETTER.search(text) is not None
    return found
