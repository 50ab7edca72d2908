"""Token counts and packing against the tokenizer library."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from brute_force import random_texts
from tokenizers import Tokenizer

from agora.llm.packing import non_negative_least_squares, pack_documents, plan_windows
from agora.llm.text_arrays import slices
from agora.llm.token_counts import TokenTransducer, count_tokens

SPECIAL = ["<|endoftext|>", "a<|endoftext|> b<|endoftext|>'s", "<|startoftext|>x", "<|endof", "text|>"]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode(path: str, texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def english_like(n: int) -> list[str]:
    """Made-up words with contractions, numbers and long runs without a blank."""
    draw = random.Random(2)
    parts = "the and ing tion er th he in 's 't 'll 've it's 12 ... ould ment".split()
    return ["".join(draw.choice(parts) + draw.choice(["", "", " "]) for _ in range(draw.randrange(80))) for _ in range(n)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, tokens string")


def test_token_counts(spark):
    texts = [*random_texts(400), *english_like(400), *SPECIAL, "ab" * 3000, " " * 300 + "x"]
    path = vocabulary("byte_bpe_50k.json")
    found = {r["doc_id"]: r for r in count_tokens(documents(spark, texts), path, limit=100).collect()}
    for i, ids in enumerate(encode(path, texts)):
        row = found[i]
        assert (row["n_tokens"], row["over_limit"]) == (len(ids), len(ids) > 100), texts[i]
        assert row["n_bytes"] == len((texts[i] or "").encode())


def test_long_runs_are_counted_from_composed_maps():
    """Runs of one to three repeated characters, words without blanks, and a million equal signs."""
    draw, path = random.Random(9), vocabulary("byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        counter = TokenTransducer(file.read())
    signs = ["=", "-", "a", "0", "é", "🙂", "_", "x", "*", ".", "\t", "\n", " "]
    texts = ["".join(draw.choices(signs, k=draw.randrange(1, 4))) * draw.randrange(2000) for _ in range(300)]
    texts += ["".join(draw.choices("abcdefgh", k=5000)), "".join(draw.choices("=-", k=5000)), "x" * 48, "y" * 49, "z" * 96, "=" * 1_000_000]
    began = time.process_time()
    found = [n for part in slices(pa.array(texts)) for n in counter.count(part)]
    assert time.process_time() - began < 60
    assert found == [len(ids) for ids in encode(path, texts)]


def test_packed_documents(spark):
    texts = [*random_texts(200), *english_like(300), *SPECIAL, "word " * 700]
    path, window = vocabulary("word_bpe_49k.json"), 256
    pieces = pack_documents(documents(spark, texts).repartition(3), path, window).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece["tokens"], "<u4").tolist()
        by_doc[piece["doc_id"]].append((piece["start"], ids, piece["doc_tokens"]))
        by_sequence[piece["sequence_id"]].append((piece["offset"], len(ids)))
    for i, want in enumerate(encode(path, texts)):
        got = []
        for start, ids, total in sorted(by_doc[i]):
            assert start == len(got) and total == len(want) + 1
            got += ids
        assert got == [*want, 1]
    for parts in by_sequence.values():
        length = 0
        for offset, size in sorted(parts):
            assert offset == length
            length += size
        assert length <= window and length & (length - 1) == 0


def test_least_squares_solution_is_optimal():
    random_numbers = np.random.default_rng(3)
    a, b = random_numbers.random((12, 30)), random_numbers.random(12) * 5
    x = non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and slope.min() > -1e-6 and np.abs(slope[x > 0]).max() < 1e-6


@pytest.mark.parametrize("lengths", [[], [1], [2048] * 5, [5] * 3000, list(range(1, 2048))])
def test_planned_windows_hold_their_pieces(lengths):
    lengths = np.array(lengths, np.int64)
    into, windows = plan_windows(lengths, 2048)
    placed = into >= 0
    assert into.max(initial=-1) < max(windows, 1)
    assert np.bincount(into[placed], lengths[placed], 1).max() <= 2048


def test_empty_tables(spark):
    none = documents(spark, [])
    assert count_tokens(none, vocabulary("byte_bpe_50k.json")).collect() == []
    assert pack_documents(none, vocabulary("word_bpe_49k.json")).collect() == []
