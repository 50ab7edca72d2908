"""Documents packed into fixed token windows by a least-squares packing plan.

Each task works through its documents in blocks of a few million tokens.  For a
block it counts how many documents end in a piece of each length, enumerates the
combinations of up to three lengths that fill a window, and solves a non-negative
least-squares problem for how often to use each combination.  The rounded
solution places most documents whole.  What remains is cut to fill the small gaps
and then packed end to end; an unfilled last window waits for the next block.
Blocks bound the memory, and no rows are shuffled.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from agora.llm.text_arrays import Texts, firm_hashes, slices, span_hashes, word_bounds

BLOCK_TOKENS = 4_000_000
LENGTH_BINS = 64
MAX_WORDS = 1_000_000
#: A word of one token, put after each word when many are encoded in one call.
MARK = b"\x00"
SCHEMA = "doc_id long, start long, doc_tokens long, sequence_id long, offset long, tokens binary"


class WordEncoder:
    """Encodes texts with a vocabulary whose tokens never span white space.

    Every distinct word goes through the tokenizer once and is then looked up by
    its hash; the store starts afresh when it holds ``MAX_WORDS`` words.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        (self.mark,) = self.tokenizer.encode(MARK.decode(), add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.size = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
        odd = [i for i, word in enumerate(words) if MARK in word]
        alone = [words[i].decode("utf-8") for i in odd]
        for i in odd:
            words[i] = b""
        ids = self._encode(b"".join(b"%b %b " % (word, MARK) for word in words[i : i + 1000]) for i in range(0, len(words), 1000))
        marks = np.flatnonzero(ids == self.mark)
        size = np.diff(marks, prepend=-1) - 1
        first = len(self.pool) + marks - size
        self.pool = np.r_[self.pool, ids]
        for i, word in zip(odd, alone):
            own = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, np.uint32)
            first[i], size[i] = len(self.pool), len(own)
            self.pool = np.r_[self.pool, own]
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.first, self.size = np.insert(self.first, at, first), np.insert(self.size, at, size)

    def _encode(self, texts: Iterator[bytes]) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8") for t in texts], add_special_tokens=False)
        return np.concatenate([np.array(e.ids, np.uint32) for e in found])

    def encode(self, texts: Texts, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, each followed by ``end``, and where each text begins."""
        starts, ends, before = word_bounds(texts)
        hashes = firm_hashes(span_hashes(texts.data, starts, ends), texts.data, starts, ends)
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > MAX_WORDS:
            self.forget()
        new = ~np.isin(distinct, self.hashes, assume_unique=True)
        if new.any():
            self._learn(texts.data, distinct[new], starts[sample[new]], ends[sample[new]])
        at = np.searchsorted(self.hashes, distinct)[which]
        size, first = self.size[at], self.first[at]
        filled = np.r_[0, np.cumsum(size)]
        begins = filled[before] + np.arange(len(before))
        place = np.repeat(filled[:-1] - first, size)
        ids = self.pool[np.arange(filled[-1]) - place]
        return np.insert(ids, filled[before[1:]], np.uint32(end)), begins


@cache
def combinations(bins: int) -> np.ndarray:
    """Columns count how often each bin length occurs in a filling of ``bins`` by up to three lengths."""
    fillings = [(bins,)]
    fillings += [(a, bins - a) for a in range(1, bins // 2 + 1)]
    fillings += [(a, b, bins - a - b) for a in range(1, bins // 3 + 1) for b in range(a, (bins - a) // 2 + 1)]
    table = np.zeros((bins, len(fillings)))
    for column, lengths in enumerate(fillings):
        for length in lengths:
            table[length - 1, column] += 1
    return table


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that makes ``a @ x`` closest to ``b``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if gain.max() <= 1e-8 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            below = used & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = (x[below] / np.maximum(x[below] - trial[below], 1e-300)).min()
            x = x + step * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
    return x


def plan_windows(lengths: np.ndarray, window: int, bins: int = LENGTH_BINS) -> tuple[np.ndarray, int]:
    """Which window each piece goes to (-1: none yet) and how many windows the plan has.

    ``lengths`` are at most ``window``; no window gets more than it holds.
    """
    into = np.full(len(lengths), -1, np.int64)
    width = -(-window // bins)
    size = -(-lengths // width)
    order = np.argsort(size, kind="stable")
    ends = np.searchsorted(size[order], np.arange(1, bins + 1), "right")
    free = np.r_[np.searchsorted(size[order], 1), ends[:-1]]
    table = combinations(bins)
    weight = np.sqrt(np.arange(1, bins + 1))
    repeats = non_negative_least_squares(table * weight[:, None], (ends - free) * weight)
    windows = 0
    for column in np.argsort(-repeats, kind="stable"):
        need = table[:, column].astype(np.int64)
        parts = np.flatnonzero(need)
        times = min(int(round(repeats[column])), *((ends[parts] - free[parts]) // need[parts]).tolist())
        if times <= 0:
            continue
        for part in parts:
            taken = order[free[part] : free[part] + times * need[part]]
            into[taken] = windows + np.arange(len(taken)) % times
            free[part] += len(taken)
        windows += times
    return into, windows


class Packer:
    """Packs a stream of documents; full windows come out as pieces, the rest is kept."""

    def __init__(self, window: int, first_sequence: int) -> None:
        self.window, self.sequence = window, first_sequence
        self.held: list[tuple[int, int, int, np.ndarray]] = []
        self.n_held = 0

    def add(self, doc: int, start: int, total: int, ids: np.ndarray) -> None:
        self.held.append((doc, start, total, ids))
        self.n_held += len(ids)

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Pieces (doc, start, total, sequence, offset, ids) of the windows that can be filled.

        With ``last`` everything is placed: the final partial window is cut into
        sequences whose lengths are powers of two, which need no padding.
        """
        held, self.held, self.n_held = self.held, [], 0
        rest = []
        for doc, start, total, ids in held:
            whole = len(ids) // self.window * self.window
            for at in range(0, whole, self.window):
                yield doc, start + at, total, self.sequence, 0, ids[at : at + self.window]
                self.sequence += 1
            if len(ids) > whole:
                rest.append((doc, start + whole, total, ids[whole:]))
        lengths = np.fromiter((len(r[3]) for r in rest), np.int64, len(rest))
        into, windows = plan_windows(lengths, self.window)
        filled = np.bincount(into[into >= 0], lengths[into >= 0], windows).astype(np.int64)
        spare = int((self.window - filled).sum())
        unplaced = int(lengths[into < 0].sum())
        while unplaced < spare:  # too little is left to fill every gap, so a planned window goes back
            windows -= 1
            unplaced, spare = unplaced + int(filled[windows]), spare - self.window + int(filled[windows])
        into[into >= windows] = -1
        offsets = [0] * windows
        for (doc, start, total, ids), place in zip(rest, into.tolist()):
            if place >= 0:
                yield doc, start, total, self.sequence + place, offsets[place], ids
                offsets[place] += len(ids)
        left = [item for item, place in zip(rest, into.tolist()) if place < 0]
        gaps = [(self.sequence + place, offset, self.window) for place, offset in enumerate(offsets)]
        self.sequence += windows
        for sequence, offset, end in itertools.chain(gaps, self._new_windows(unplaced - spare, last)):
            while offset < end:
                doc, start, total, ids = left.pop()
                taken = ids[: end - offset]
                yield doc, start, total, sequence, offset, taken
                offset += len(taken)
                if len(taken) < len(ids):
                    left.append((doc, start + len(taken), total, ids[len(taken) :]))
        for item in left:
            self.add(*item)

    def _new_windows(self, tokens: int, last: bool) -> Iterator[tuple[int, int, int]]:
        while tokens >= self.window:
            yield self.sequence, 0, self.window
            self.sequence, tokens = self.sequence + 1, tokens - self.window
        while last and tokens > 0:
            size = 1 << (tokens.bit_length() - 1)
            yield self.sequence, 0, size
            self.sequence, tokens = self.sequence + 1, tokens - size


def pack_documents(
    docs: DataFrame,
    vocabulary_path: str,
    window: int = 2048,
    end_token: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's tokens, each document ended by ``end_token``, packed into windows.

    One row per piece: the document, the piece's place in it, the document's
    number of tokens, the sequence and the place in it, and the token ids as
    little-endian unsigned 32-bit integers.  Every token is in exactly one piece.
    All sequences are full but a few per task, whose lengths are powers of two.

    The vocabulary must drop white space, so that words are encoded on their own.
    Null and empty texts are just the end token; repeated ids are packed row by
    row.  Columns other than the id and the text are not read.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(vocabulary.value)
        packer = Packer(window, TaskContext.get().partitionId() << 33)
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for texts in slices(batch.column(1)):
                tokens, begins = encoder.encode(texts, end_token)
                for row, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
                    packer.add(ids[texts.first + row], 0, b - a, tokens[a:b])
                if packer.n_held >= BLOCK_TOKENS:
                    yield from _batches(packer.pack())
        yield from _batches(packer.pack(last=True))

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(pack, SCHEMA)


def _batches(pieces: Iterator[tuple], size: int = 2000) -> Iterator[pa.RecordBatch]:
    while some := list(itertools.islice(pieces, size)):
        docs, starts, totals, sequences, offsets, ids = zip(*some)
        tokens = [x.astype("<u4").tobytes() for x in ids]
        columns = [pa.array(x, pa.int64()) for x in (docs, starts, totals, sequences, offsets)]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(tokens, pa.binary())],
            ["doc_id", "start", "doc_tokens", "sequence_id", "offset", "tokens"],
        )
