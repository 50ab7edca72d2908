"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Everything here works on slices of a few megabytes, so memory does not depend
on how many rows a batch has; one text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20

_WHITE = np.zeros(256, bool)
_WHITE[[0x20, *range(0x09, 0x0E)]] = True
_LINE_BREAK = np.zeros(256, bool)
_LINE_BREAK[[0x0A, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32

_RANDOM = np.random.default_rng(20_24)
_BYTE_VALUES = _RANDOM.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_PRIME = (1 << 31) - 1
_PRIME_BASE = 1_103_515_245
_BYTE_RESIDUES = _RANDOM.integers(1, _PRIME, 256, np.uint64)
_powers: dict[str, np.ndarray] = {}


@dataclass
class Texts:
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole texts of about ``limit`` bytes; null is empty."""
    if len(texts) == 0:
        return
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Bytes with A-Z lower-cased and all others unchanged."""
    return _LOWER[data]


def word_bounds(texts: Texts, between: np.ndarray = _WHITE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every word, and for each text the number of words before it.

    ``between`` tells for each byte value whether it separates words.
    """
    inside = np.zeros(len(texts.data) + 1, bool)
    np.logical_not(between[texts.data], out=inside[:-1])
    before = np.zeros(len(texts.data) + 1, bool)
    before[1:] = inside[:-1]
    edges = texts.offsets[1:-1]
    before[edges] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.zeros(len(texts.data) + 1, bool)
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    return starts, ends, np.searchsorted(starts, texts.offsets)


def line_bounds(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``word_bounds``, for lines that are not empty."""
    return word_bounds(texts, _LINE_BREAK)


def keep_spans(texts: Texts, bounds: tuple[np.ndarray, np.ndarray, np.ndarray], kept: np.ndarray, joint: bytes) -> pa.Array:
    """Of each text the words or lines that are ``kept``, joined by the byte ``joint``."""
    starts, ends, before = bounds
    owner = np.repeat(np.arange(len(texts)), np.diff(before))
    data, use = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
    np.add.at(use, starts[kept], 1)
    np.add.at(use, ends[kept], -1)
    use = np.cumsum(use[:-1], dtype=np.int8).astype(bool)
    spans = np.flatnonzero(kept)
    followed = ends[spans[:-1][owner[spans[:-1]] == owner[spans[1:]]]]
    use[followed] = True
    data[followed] = joint[0]
    offsets = np.r_[0, np.cumsum(use)][texts.offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[use])]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(pa.string())


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All words one after another with a blank behind each, and where each begins and the last one ends.

    A run of words from ``i`` to ``j`` is ``joined[at[i] : at[j + 1] - 1]``.
    """
    at = np.r_[0, np.cumsum(ends - starts + 1)]
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts + 1)
    joined = np.r_[data, np.uint8(0x20)][source]
    joined[at[1:] - 1] = 0x20
    return joined, at


def span_strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans as an Arrow array of strings."""
    at = np.r_[0, np.cumsum(ends - starts)].astype(np.int64)
    source = np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(data[source])])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; equal inputs stay equal."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xA0761D6478BD642F)
    values ^= values >> np.uint64(32)
    return values


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        table[0] = 1
        table = _powers[name] = np.multiply.accumulate(table)
    return table


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, from one running sum over the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table("up", _BASE, len(data) + 1)[: len(data)], out=sums[1:])
    down = _power_table("down", pow(_BASE, -1, 1 << 64), len(data) + 1)
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[starts] + lengths * np.uint64(0xE7037ED1A0B428DB))


def _residues(ratio: int, size: int) -> np.ndarray:
    """Powers of ``ratio`` modulo the prime, each from those half as far along."""
    table = np.ones(1, np.uint64)
    while len(table) < size:
        table = np.r_[table, table * np.uint64(pow(ratio, len(table), _PRIME)) % np.uint64(_PRIME)]
    return table


def firm_hashes(hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The ``span_hashes`` of the same spans, each mixed with a sum modulo a prime.

    Some long words over two letters agree in every sum modulo a power of two.  Where equal
    hashes have to mean equal words, these are the ones to use.
    """
    size = len(data) + 1
    for name, ratio in ("prime up", _PRIME_BASE), ("prime down", pow(_PRIME_BASE, -1, _PRIME)):
        if name not in _powers or len(_powers[name]) < size:
            _powers[name] = _residues(ratio, max(size, SLICE_BYTES + 1))
    prime = np.uint64(_PRIME)
    terms = _BYTE_RESIDUES[data] * _powers["prime up"][: len(data)]
    sums = np.zeros(size, np.uint64)
    # As 2 ** 31 is 1 modulo the prime, upper bits can be added to the lower ones instead of dividing.
    np.cumsum((terms & prime) + (terms >> np.uint64(31)), out=sums[1:])
    residues = (sums[ends] - sums[starts]) % prime * _powers["prime down"][starts] % prime
    return mix(hashes * np.uint64(0x8EBC6AF09C88C6E3) + mix(residues))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive word hashes, built by doubling."""
    length, level, done, result = 1, words, 0, None
    while True:
        if width & length:
            if result is None:
                result = level
            else:
                keep = len(words) - done - length + 1
                result = _join(result[: max(keep, 0)], level[done : done + max(keep, 0)])
            done += length
        if done == width:
            return result
        level = join_halves(level, length)
        length *= 2


def join_halves(hashes: np.ndarray, length: int) -> np.ndarray:
    """From the hashes of all windows of ``length`` words, those of twice that length."""
    return _join(hashes[: max(len(hashes) - length, 0)], hashes[length:])


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(0x8EBC6AF09C88C6E3) + right)


def letters_and_digits(texts: Texts) -> Texts:
    """The same texts with A-Z in lower case and ASCII punctuation as blanks."""
    return Texts(texts.first, _PLAIN[texts.data], texts.offsets)


_PLAIN = np.full(256, 0x20, np.uint8)
_PLAIN[0x80:] = np.arange(0x80, 0x100)
_PLAIN[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
for _first in (ord("A"), ord("a")):
    _PLAIN[_first : _first + 26] = np.arange(ord("a"), ord("z") + 1)


def shingles(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words, and for each text how many come before its own.

    A text with fewer words, but at least one, has a single shingle of all its words.
    """
    starts, ends, before = word_bounds(texts)
    words = span_hashes(texts.data, starts, ends)
    sizes = np.diff(before)
    counts = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    owner = np.repeat(np.arange(len(texts)), counts)
    filled = np.r_[0, np.cumsum(counts)]
    first_word = before[owner] + np.arange(len(owner)) - filled[owner]
    hashes = np.zeros(len(owner), np.uint64)
    whole = sizes[owner] >= width
    hashes[whole] = window_hashes(words, width)[first_word[whole]]
    for size in range(1, width):
        short = np.flatnonzero(sizes[owner] == size)
        if len(short):
            run = words[first_word[short][:, None] + np.arange(size)].ravel()
            hashes[short] = window_hashes(run, size)[::size]
    return hashes, filled
