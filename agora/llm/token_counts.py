"""Token counts of a byte-level BPE vocabulary from a compiled transducer.

The vocabulary's merge rules become a deterministic transducer over bytes.
Reading a byte moves it to the next state and emits how much the number of
tokens of the text read so far changes, so a text's count is the sum of what
its bytes emit.  Long words are read in short chunks.  Each chunk has
a map from the states in which it may be entered to the state it is left in and the
tokens it adds; equal chunks share one.  Maps of neighbouring chunks are composed, then
those of neighbouring pairs, and so on, until each word has a single one.

What a state remembers: for each earlier position from which a token may still
be under way, the last token of the best split before that position.  The
split of a text by merge rules has the property that its last token, together
with the split of everything before that token, is enough to extend it.
States and transitions are compiled when a text first needs them and kept for
later texts; the table starts afresh when it reaches a fixed size.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from agora.llm.text_arrays import Texts, slices

CHUNK = 48
MAX_STATES = 200_000
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_UNKNOWN = -1
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_compiled: dict[str, "TokenTransducer"] = {}


def _byte_alphabet() -> dict[str, int]:
    """Printable stand-ins that byte-level vocabularies write for the 256 bytes."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_classes() -> np.ndarray:
    """Class of every code point: white space, letter, number or other."""
    table = np.full(0x110000, _OTHER, np.uint8)
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for kind, pattern in ((_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+"), (_SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, everything):
            first = ord(found[0][0])
            table[first : ord(found[0][-1]) + 1] = kind
    return table


class TokenTransducer:
    """Counts the tokens of texts for one byte-level BPE vocabulary file."""

    def __init__(self, vocabulary: str) -> None:
        content = json.loads(vocabulary)
        model, alphabet = content["model"], _byte_alphabet()
        encoded = lambda token: bytes(alphabet[c] for c in token)
        special = [t["content"] for t in content["added_tokens"]]
        self.special = re.compile(b"|".join(re.escape(t.encode()) for t in special)) if special else None
        self.classes = _character_classes()
        self.rank: dict[tuple[bytes, bytes], int] = {}
        self.parts: dict[bytes, tuple[int, bytes, bytes]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(encoded, pair.split(" ") if isinstance(pair, str) else pair)
            self.rank[left, right] = rank
            self.parts.setdefault(left + right, (rank, left, right))
        self.tokens = {*self.parts, *(bytes([b]) for b in range(256))}
        self.unfinished = {token[:end]: token[:end] for token in self.tokens for end in range(len(token))}
        self.fits: dict[tuple[bytes, bytes], bool] = {}
        self.reset()

    def reset(self) -> None:
        """Forget all compiled states but the first."""
        self.states: list[tuple] = []
        self.number: dict[tuple, int] = {}
        self.known = 0
        self._allocate(1 << 16)
        self.state(((b"", b"", 0),))

    def _allocate(self, size: int) -> None:
        """Room for ``size`` transitions, found by a hash of state and byte."""
        self.keys = np.full(size, _UNKNOWN, np.int64)
        self.targets = np.zeros(size, np.int32)
        self.emits = np.zeros(size, np.int8)
        self.shift = np.uint64(64 - (size.bit_length() - 1))

    def state(self, content: tuple) -> int:
        number = self.number.setdefault(content, len(self.states))
        if number == len(self.states):
            self.states.append(content)
        return number

    def stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether the merge rules leave ``left`` + ``right`` as exactly these two tokens.

        Walks back through the pieces that touch the boundary while both tokens
        are built up; a rule that joins two such pieces before either is used up
        would have crossed the boundary.
        """
        known = self.fits.get((left, right))
        if known is not None:
            return known
        a, b, a_used, b_used, apart = left, right, 1 << 40, 1 << 40, True
        while True:
            crossing = self.rank.get((a, b))
            if crossing is not None and crossing < a_used and crossing <= b_used:
                apart = False
                break
            a_made, b_made = self.parts.get(a), self.parts.get(b)
            if a_made is None and b_made is None:
                break
            if b_made is None or a_made is not None and a_made[0] > b_made[0]:
                a_used, _, a = a_made
            else:
                b_used, b, _ = b_made
        self.fits[left, right] = apart
        return apart

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each transition is stored, or the free slot where it would be."""
        slot = ((keys.astype(np.uint64) * _SPREAD) >> self.shift).astype(np.int64)
        found = self.keys[slot]
        away = np.flatnonzero((found != keys) & (found != _UNKNOWN))
        while len(away):
            slot[away] = (slot[away] + 1) % len(self.keys)
            found = self.keys[slot[away]]
            away = away[(found != keys[away]) & (found != _UNKNOWN)]
        return slot

    def add(self, key: int, target: int, count: int) -> None:
        """Store a transition; the table doubles when it is half full."""
        if 2 * self.known >= len(self.keys):
            held = self.keys != _UNKNOWN
            old = self.keys[held], self.targets[held], self.emits[held]
            self._allocate(2 * len(self.keys))
            for one in zip(*map(np.ndarray.tolist, old)):
                self._put(*one)
        self._put(key, target, count)
        self.known += 1

    def _put(self, key: int, target: int, count: int) -> None:
        slot = (key * int(_SPREAD) & (1 << 64) - 1) >> int(self.shift)
        while self.keys[slot] != _UNKNOWN:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.targets[slot], self.emits[slot] = key, target, count

    def compile(self, state: int, byte: int) -> None:
        """Work out the transition of ``state`` on ``byte``."""
        open_starts, last, count = [], None, 0
        added = bytes([byte])
        for begun, before, tokens in self.states[state]:
            token = begun + added
            if last is None and token in self.tokens and (not before or self.stay_apart(before, token)):
                last, count = token, tokens + 1
            if token in self.unfinished:
                open_starts.append((self.unfinished[token], before, tokens))
        content = (*((b, t, n - count) for b, t, n in open_starts), (b"", last, 0))
        self.add(state * 256 + byte, self.state(content), count)

    def run(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, entry: np.ndarray) -> tuple:
        """Exit state and token count of each chunk, entered in the given states."""
        order = np.argsort(-lengths, kind="stable")
        starts, state = starts[order], entry[order].astype(np.int64)
        active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        counts = np.zeros(len(order), np.int64)
        for step, n in enumerate(active):
            at = state[:n] * 256 + data[starts[:n] + step]
            slot = self.slots(at)
            new = self.keys[slot] == _UNKNOWN
            if new.any():
                for missing in np.unique(at[new]).tolist():
                    self.compile(*divmod(missing, 256))
                slot = self.slots(at)
            state[:n] = self.targets[slot]
            counts[:n] += self.emits[slot]
        out_state, out_counts = np.empty_like(state), np.empty_like(counts)
        out_state[order], out_counts[order] = state, counts
        return out_state, out_counts

    def chunk_maps(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, edges: np.ndarray) -> tuple:
        """Maps of different chunks, by sorted keys: ``chunk << 32 | entry``, the exit state and the tokens.

        Every chunk may be entered in the start state, and in each state that a chunk which
        stands before it somewhere (``edges``) is left in.
        """
        keys, exits, counts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        new = np.arange(len(starts)) << 32
        while len(new):
            chunk = new >> 32
            left_in, emitted = self.run(data, starts[chunk], sizes[chunk], new & 0xFFFFFFFF)
            keys, exits, counts = np.r_[keys, new], np.r_[exits, left_in], np.r_[counts, emitted]
            order = np.argsort(keys)
            keys, exits, counts = keys[order], exits[order], counts[order]
            first, last = (np.searchsorted(edges[:, 0], chunk, side) for side in ("left", "right"))
            times = last - first
            after = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            new = np.setdiff1d(edges[after, 1] << 32 | np.repeat(left_in, times), keys)
        return keys, exits, counts

    def count_long(self, data: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of words that take several chunks."""
        pieces = -(-lengths // CHUNK)
        first = np.cumsum(pieces) - pieces
        word = np.repeat(np.arange(len(words)), pieces)
        within = np.arange(len(word)) - first[word]
        starts = words[word] + within * CHUNK
        sizes = np.minimum(lengths[word] - within * CHUNK, CHUNK)
        rows = np.zeros((len(word), CHUNK + 1), np.uint8)
        rows[:, :CHUNK] = data[np.minimum(starts[:, None] + np.arange(CHUNK), len(data) - 1)]
        rows[:, :CHUNK][np.arange(CHUNK) >= sizes[:, None]] = 0
        rows[:, CHUNK] = sizes
        _, example, chunk = np.unique(rows.view(f"S{CHUNK + 1}").ravel(), return_index=True, return_inverse=True)
        inner = np.flatnonzero(within[1:] > 0)
        edges = np.unique(np.c_[chunk[inner], chunk[inner + 1]], axis=0)
        keys, exits, counts = self.chunk_maps(data, starts[example], sizes[example], edges)

        # One entry for each chunk of each word and each state in which it may be entered.
        begin = np.searchsorted(keys >> 32, np.arange(len(example) + 1))
        entries = np.diff(begin)[chunk]
        base = np.cumsum(entries) - entries
        place = np.repeat(np.arange(len(word)), entries)
        pair = np.arange(len(place)) - base[place] + begin[chunk[place]]
        ahead, total = np.full(len(place) + 1, len(place)), np.r_[counts[pair], 0]
        more = np.flatnonzero(np.r_[within[1:] > 0, False][place])
        after = place[more] + 1
        ahead[more] = base[after] + np.searchsorted(keys, chunk[after] << 32 | exits[pair[more]]) - begin[chunk[after]]
        while (ahead < len(place)).any():
            total, ahead = total + total[ahead], ahead[ahead]
        # The start state comes first among the entries of a chunk.
        return total[base[first]]

    def word_starts(self, codes: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Where the vocabulary's splitting rule begins a new word, from each character's neighbours.

        A word is a run of letters, numbers or other signs with at most one blank
        before it, an English contraction ending, or white space no word takes.
        """
        kind = self.classes[codes]
        white = kind == _SPACE
        earlier = np.r_[np.uint8(_OTHER), kind[:-1]]
        last = np.r_[edge[1:], True]
        following_word = ~last & ~np.r_[white[1:], True]
        after_blank = np.r_[False, codes[:-1] == 0x20]
        start = edge | np.where(white, (earlier != _SPACE) | following_word, (kind != earlier) & ~after_blank)
        end = len(codes)
        for at in np.flatnonzero((codes == 0x27) & start).tolist():
            tail = "".join(map(chr, codes[at + 1 : at + 3].tolist()))
            size = 1 if tail[:1] in ("s", "t", "m", "d") else 2 if tail in ("re", "ve", "ll") else 0
            if size and not edge[at + 1 : at + 1 + size].any():
                start[at + 1 : at + 1 + size] = False
                if at + 1 + size < end:
                    start[at + 1 + size] = True
        return start

    def count(self, texts: Texts) -> np.ndarray:
        """Number of tokens of each text; strings of special tokens count as one token."""
        totals = np.zeros(len(texts), np.int64)
        data = texts.data
        if not len(data):
            return totals
        if len(self.states) > MAX_STATES:
            self.reset()
        raw = data.tobytes()
        first_bytes = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), np.uint32)
        edge_bytes = [texts.offsets[:-1][texts.offsets[:-1] < len(data)]]
        skipped = []
        for found in self.special.finditer(raw) if self.special else ():
            text = np.searchsorted(texts.offsets, found.start(), "right") - 1
            if found.end() <= texts.offsets[text + 1]:
                totals[text] += 1
                skipped.append(found.start())
                edge_bytes.append(np.array([x for x in found.span() if x < len(data)]))
        edge = np.zeros(len(codes), bool)
        edge[np.searchsorted(first_bytes, np.concatenate(edge_bytes))] = True
        words = first_bytes[self.word_starts(codes, edge)]
        if skipped:
            inside = np.zeros(len(data) + 1, bool)
            inside[words] = True
            for at in skipped:
                end = self.special.match(raw, at).end()
                inside[at:end] = False
            kept = np.flatnonzero(inside)
            stops = np.sort(np.r_[words, len(data)])
            ends = np.minimum(stops[np.searchsorted(stops, kept, "right")], len(data))
            barrier = np.sort(np.r_[skipped, len(data)])
            ends = np.minimum(ends, barrier[np.searchsorted(barrier, kept, "right")])
            words, lengths = kept, ends - kept
        else:
            lengths = np.diff(words, append=len(data))
        counts, is_long = np.zeros(len(words), np.int64), lengths > CHUNK
        short = np.flatnonzero(~is_long)
        counts[short] = self.run(data, words[short], lengths[short], np.zeros(len(short), np.int64))[1]
        if is_long.any():
            counts[is_long] = self.count_long(data, words[is_long], lengths[is_long])
        owner = np.searchsorted(texts.offsets, words, "right") - 1
        return totals + np.bincount(owner, counts, len(texts)).astype(np.int64)


def transducer(vocabulary: str) -> TokenTransducer:
    """The compiled vocabulary, kept for later tasks of this Python process."""
    key = hashlib.sha256(vocabulary.encode()).hexdigest()
    if key not in _compiled:
        _compiled[key] = TokenTransducer(vocabulary)
    return _compiled[key]


def count_tokens(
    docs: DataFrame, vocabulary_path: str, limit: int = 512, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One pass without a shuffle.  Null and empty texts have no tokens; rows are
    counted one by one, so repeated ids and texts each give a row.  Columns other
    than the id and the text are not read.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = transducer(vocabulary.value)
        for batch in batches:
            parts = [(np.diff(t.offsets), counter.count(t)) for t in slices(batch.column(1))]
            n_bytes, n_tokens = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
