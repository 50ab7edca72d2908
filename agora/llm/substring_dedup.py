"""Repeated passages: word windows that also occur earlier, found level by level.

Looking for repeated windows of the full width at once would move a hash for every
word.  Instead all windows of half the width send a short fingerprint; only where
two neighbouring halves are repeated can a window of twice the length be, so only
those go on to the next level, until the full width is reached or none survive.

Documents lie in compressed blocks that are written once.  A block sends its
fingerprints to buckets by hash and gets back one bit for each.  A window that a block
holds many times is sent once, so filler that makes up much of the corpus costs its
bucket one fingerprint for every block.  The number of buckets grows with the number
of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from agora.llm.text_arrays import firm_hashes, keep_spans, slices, span_hashes, window_hashes, word_bounds
from agora.sources.storage import cut_lineage

BUCKET_WORDS = 2_000_000
#: Stands for a null id where documents are put in order.
LAST_ID = (1 << 63) - 1
#: What tells windows of the full width apart within a bucket: 80 bits of two hashes.
PRINT = np.dtype([("hash", "<u2"), ("second", "<u8")])
_MESSAGE = "bucket long, block long, prints binary, docs array<long>, sizes array<int>"


class Block:
    """Documents of one block, in order of their ids, with the hashes of their words."""

    def __init__(self, content: bytes) -> None:
        (batch,) = pa.ipc.open_stream(content)
        self.ids = batch.column(0)
        self.ranks = self.ids.fill_null(LAST_ID).to_numpy(zero_copy_only=False)
        (self.texts,) = slices(batch.column(1), limit=1 << 62)
        self.starts, self.ends, self.before = word_bounds(self.texts)
        self.words = span_hashes(self.texts.data, self.starts, self.ends)
        self.owner = np.repeat(np.arange(len(self.texts)), np.diff(self.before))

    def compare(
        self, lengths: list[int], width: int, answers: list[dict], buckets: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Repeated windows of the last length, and those that other blocks have to be asked about.

        Equal windows are asked about once for the block, by the first of them; what they
        are to each other is settled here.  Returns for each word whether a repeated window
        starts there, as far as it is known, and of the windows to ask about the starts,
        buckets and fingerprints, bucket by bucket.  ``answers`` holds the bits received for
        each length, by bucket.  At the full width a window counts as repeated only if the
        same one starts earlier.
        """
        repeated = None
        for level, length in enumerate(lengths):
            at = np.arange(max(len(self.words) - length + 1, 0))
            at = at[self.owner[at] == self.owner[at + length - 1]]
            if repeated is not None:
                at = at[repeated[at] & repeated[at + length // 2]]
            hashes = window_hashes(self.words, length)[at]
            new = np.ones(len(at) + 1, bool)
            if length < width:
                order, second = np.argsort(hashes), None
                hashes = hashes[order]
                new[1:-1] = hashes[1:] != hashes[:-1]
                known = ~(new[:-1] & new[1:])
            else:
                words = firm_hashes(self.words, self.texts.data, self.starts, self.ends)
                second = window_hashes(words, length)[at]
                order = np.lexsort((second, hashes))
                hashes, second = hashes[order], second[order]
                new[1:-1] = (hashes[1:] != hashes[:-1]) | (second[1:] != second[:-1])
                known = ~new[:-1]
            first = np.flatnonzero(new[:-1])
            bucket = ((hashes[first] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
            if length == width:  # document by document, so that each is named once for a bucket
                by_place = np.lexsort((order[first], bucket))
                first, bucket = first[by_place], bucket[by_place]
            if level < len(answers):
                known[first[self._bits(bucket, answers[level])]] = True
            repeated = np.zeros(len(self.words) + 1, bool)
            repeated[at[order[known]]] = True
        prints = np.zeros(len(first), PRINT if second is not None else np.uint32)
        if second is None:
            prints[:] = hashes[first] & np.uint64(0xFFFFFFFF)
        else:
            prints["hash"], prints["second"] = hashes[first] & np.uint64(0xFFFF), second[first]
        return repeated, at[order[first]], bucket, prints

    @staticmethod
    def _bits(bucket: np.ndarray, answer: dict[int, bytes]) -> np.ndarray:
        found, counts = np.unique(bucket, return_counts=True)
        parts = [
            np.unpackbits(np.frombuffer(answer[b], np.uint8), count=n)
            for b, n in zip(found.tolist(), counts.tolist())
        ]
        return np.concatenate(parts).astype(bool) if parts else np.zeros(0, bool)

    def without(self, removed: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Words removed from each text, and the other words joined by single spaces."""
        text = keep_spans(self.texts, (self.starts, self.ends, self.before), ~removed, b" ")
        return np.bincount(self.owner[removed], minlength=len(self.texts)), text


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write each few megabytes of documents as one compressed block."""
    number = TaskContext.get().partitionId() << 33
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for batch in batches:
        batch = batch.set_column(1, "text", batch.column(1).fill_null(""))
        for texts in slices(batch.column(1)):
            sink = pa.BufferOutputStream()
            part = batch.slice(texts.first, len(texts))
            with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                out.write_batch(part.take(pc.sort_indices(part.column(0))))
            columns = [[number], [len(word_bounds(texts)[0])], [sink.getvalue().to_pybytes()]]
            types = pa.int64(), pa.int64(), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["block", "words", "content"]
            )
            number += 1


def _read(batches: Iterator[pa.RecordBatch], levels: int) -> Iterator[tuple[int, Block, list[dict]]]:
    """Blocks with the answers they got at each level."""
    for batch in batches:
        for row in range(batch.num_rows):
            answers: list[dict] = [{} for _ in range(levels)]
            if levels:
                for mark in batch.column(2)[row].as_py() or ():
                    answers[mark["level"]][mark["bucket"]] = mark["bits"]
            yield batch.column(0)[row].as_py(), Block(batch.column(1)[row].as_py()), answers


def _send(blocks: DataFrame, lengths: list[int], width: int, buckets: int) -> DataFrame:
    """Fingerprints of the distinct candidate windows of the last length, one row per block and bucket.

    Before the last level 32 bits will do, as a false match only costs an extra
    candidate.  The last level sends 80 bits, to which the bucket adds more as the corpus
    grows, and which document each window is from.
    """
    last = lengths[-1] == width

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block, answers in _read(batches, len(lengths) - 1):
            _, at, bucket, prints = block.compare(lengths, width, answers, buckets)
            found, first = np.unique(bucket, return_index=True)
            docs, sizes = [], []
            for a, b in zip(first, np.r_[first[1:], len(at)]) if last else ():
                owner, n = np.unique(block.owner[at[a:b]], return_counts=True)
                docs.append(block.ranks[owner])
                sizes.append(n.astype(np.int32))
            none = [None] * len(found)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found),
                    pa.array([number] * len(found), pa.int64()),
                    pa.array([x.tobytes() for x in np.split(prints, first[1:])][: len(found)], pa.binary()),
                    pa.array(docs if last else none, pa.list_(pa.int64())),
                    pa.array(sizes if last else none, pa.list_(pa.int32())),
                ],
                ["bucket", "block", "prints", "docs", "sizes"],
            )

    return blocks.mapInArrow(send, _MESSAGE)


def _answer(sent: DataFrame, level: int, last: bool) -> DataFrame:
    """For each fingerprint whether it is repeated or, at the last level, also starts earlier."""

    def answer(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        parts = [np.frombuffer(x.as_buffer(), PRINT if last else np.uint32) for x in table["prints"]]
        prints = np.concatenate(parts)
        if last:
            docs = np.concatenate([np.repeat(d.values, s.values) for d, s in zip(table["docs"], table["sizes"])])
            order = np.lexsort((docs, prints["hash"], prints["second"]))
            ranked = prints[order]
            found = np.zeros(len(prints), bool)
            found[order[1:]] = ranked[1:] == ranked[:-1]
        else:
            _, which, counts = np.unique(prints, return_inverse=True, return_counts=True)
            found = counts[which] > 1
        bits = [np.packbits(x).tobytes() for x in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        levels = pa.array(np.full(len(parts), level, np.int32))
        return pa.table([table["block"], levels, table["bucket"], pa.array(bits)], ["block", "level", "bucket", "bits"])

    return sent.groupBy("bucket").applyInArrow(answer, "block long, level int, bucket long, bits binary")


def remove_repeated_passages(
    docs: DataFrame, width: int = 20, first_length: int = 10, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Every document without the words that lie in a repeated window of ``width`` words.

    A window is repeated when the same words in the same order also start earlier: in a
    document with a smaller id, or before it in the same document.  Windows are judged
    on the documents as they came, so the first occurrence of each passage stays whole.
    ``width`` must be ``first_length`` times a power of two.

    Returns the id, the number of words, how many were removed and the text that is
    left, its words joined by single spaces.  Null counts as empty, and a null
    id as the largest.  Of rows with the same id and text one keeps its words.  Other columns are not read.
    """
    lengths = [first_length]
    while lengths[-1] < width:
        lengths.append(2 * lengths[-1])
    if lengths[-1] != width:
        raise ValueError("width must be first_length times a power of two")
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    blocks = cut_lineage(rows.mapInArrow(_pack, "block long, words long, content binary"))
    words = blocks.agg(F.sum("words")).first()[0] or 0
    buckets = max(1, -(-words // BUCKET_WORDS))
    plain, marks = blocks.select("block", "content"), None
    current = plain
    for level, length in enumerate(lengths):
        sent = _send(current, lengths[: level + 1], width, buckets)
        found = cut_lineage(_answer(sent, level, length == width))
        marks = found if marks is None else marks.union(found)
        gathered = marks.groupBy("block").agg(F.collect_list(F.struct("level", "bucket", "bits")).alias("marks"))
        current = plain.join(gathered, "block", "left")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block, answers in _read(batches, len(lengths)):
            repeated, *_ = block.compare(lengths, width, answers, buckets)
            covered = np.zeros(len(block.words) + width + 1, np.int64)
            earlier = np.flatnonzero(repeated)
            covered[earlier] += 1
            covered[earlier + width] -= 1
            removed = np.cumsum(covered)[: len(block.words)] > 0
            n_removed, text = block.without(removed)
            yield pa.RecordBatch.from_arrays(
                [block.ids, pa.array(np.diff(block.before)), pa.array(n_removed), text],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return current.mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string")
