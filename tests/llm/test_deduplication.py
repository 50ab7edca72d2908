"""Exact, near, passage and line deduplication against plain Python versions."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from brute_force import near_components, random_texts, sha256, shingle_set, without_repeats, word_texts
from pyspark.sql import functions as F

from agora.llm.exact_dedup import exact_duplicates
from agora.llm.line_dedup import remove_repeated_lines
from agora.llm.near_dedup import connected_components, near_duplicates
from agora.llm.substring_dedup import Block, _pack, remove_repeated_passages
from agora.llm.text_arrays import firm_hashes, span_hashes

SCHEMA = "doc_id long, text string, sketch string, content string"


def documents(spark, texts):
    """Documents numbered by their place, with columns whose names operators use themselves."""
    rows = [(i, text, "x", None) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def check_exact(spark, texts, **options):
    found = by_id(exact_duplicates(documents(spark, texts), **options))
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(i)
    for text, ids in groups.items():
        for i in ids:
            row = found[i]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (ids[0], len(ids), i == ids[0])
            assert row["text_sha256"] == sha256(text)
    assert len(found) == len(texts)


def test_exact_duplicates(spark):
    check_exact(spark, random_texts(60, longest=4) + ["a  b", "a\n\tb", " a b", "a b"])


def test_texts_with_the_same_hash_stay_apart(spark):
    check_exact(spark, ["a", "b", "a", "c", "b"], content_hash=lambda text: F.lit(b"same"))


def test_repeated_passages(spark):
    texts = word_texts(60, words=3, longest=80) + ["w1 " * 200]
    found = by_id(remove_repeated_passages(documents(spark, texts), width=8, first_length=2))
    for i, (n_words, n_removed, text) in enumerate(without_repeats(texts, 8)):
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["text"]) == (n_words, n_removed, text)


def test_filler_in_a_third_of_all_words_is_sent_once_for_each_block(spark):
    texts = ["- " * 400 if i % 3 == 0 else f"{' '.join(f'a{i}b{j}' for j in range(390))} - - - - -" for i in range(30)]
    docs = documents(spark, texts)
    found = by_id(remove_repeated_passages(docs, width=8, first_length=4))
    for i, (n_words, n_removed, text) in enumerate(without_repeats(texts, 8)):
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["text"]) == (n_words, n_removed, text)
    blocks = docs.select("doc_id", "text").mapInArrow(_pack, "block long, words long, content binary").collect()
    for block in blocks:
        _, at, _, prints = Block(bytes(block["content"])).compare([4], 8, [], 1)
        assert len(np.unique(prints)) == len(at) < block["words"]


def test_documents_without_an_id_come_last(spark):
    passage = " ".join(f"w{i}" for i in range(10))
    rows = spark.createDataFrame([(None, passage), (7, passage), (None, None)], "doc_id long, text string")
    found = {(r["doc_id"], r["n_words"], r["n_removed"]) for r in remove_repeated_passages(rows, 8, 4).collect()}
    assert found == {(7, 10, 0), (None, 10, 10), (None, 0, 0)}


def alternating_words(length):
    """Two made-up words of a and b that agree in every sum modulo a power of two."""
    word = "a"
    while len(word) < length:
        word += word.translate({97: "b", 98: "a"})
    return word, word.translate({97: "b", 98: "a"})


def test_different_words_have_different_firm_hashes():
    words = alternating_words(2048)
    data = np.frombuffer("".join(words).encode(), np.uint8)
    starts, ends = np.array([0, 2048]), np.array([2048, 4096])
    same = span_hashes(data, starts, ends)
    assert same[0] == same[1]
    firm = firm_hashes(same, data, starts, ends)
    assert firm[0] != firm[1]
    again = np.r_[data[:5], data[:2048]]
    starts, ends = np.array([5]), np.array([2053])
    assert firm_hashes(span_hashes(again, starts, ends), again, starts, ends)[0] == firm[0]


def test_passage_width_must_be_reached_by_doubling(spark):
    with pytest.raises(ValueError):
        remove_repeated_passages(documents(spark, []), width=20, first_length=3)


def edited_copies():
    """Made-up texts with copies of which some words are changed."""
    texts = [f"{' '.join(f'word{(i * j) % 97}' for j in range(60))} end{i}" for i in range(1, 15)]
    for i, text in enumerate(list(texts)):
        words = text.split()
        for at in range(0, i % 5 * 7, 7):
            words[at] = f"new{i}x{at}"
        texts.append(" ".join(words).upper())
    return texts + ["a b", "A  b", "a", None, "", " ", *random_texts(20)]


def test_near_duplicates(spark):
    texts = edited_copies()
    found = by_id(near_duplicates(documents(spark, texts), shingle_words=4))
    for i, component in enumerate(near_components(texts, 4, 80)):
        assert found[i]["component_id"] == component, texts[i]
        assert found[i]["kept"] == (component == i)
        assert found[i]["n_shingles"] == len(shingle_set(texts[i], 4))


def test_a_large_family_of_copies_is_one_component(spark):
    base = [f"word{i}" for i in range(120)]
    texts = [" ".join([*base[:i], f"own{i}", *base[i + 1 :]]) for i in range(120)]
    assert {r["component_id"] for r in near_duplicates(documents(spark, texts)).collect()} == {0}


def form_letters(n):
    """Made-up letters of 20 sentences, 6 of which are chosen from 8 variants each."""
    draw = random.Random(3)
    sentence = lambda name: " ".join(f"{name}w{i}" for i in range(12))
    return [
        " ".join(sentence(f"s{i}v{draw.randrange(8)}" if i % 3 == 1 and i < 18 else f"s{i}") for i in range(20)) for _ in range(n)
    ]


def test_links_among_form_letters_are_complete(spark):
    texts = form_letters(600)
    found = by_id(near_duplicates(documents(spark, texts)))
    assert [found[i]["component_id"] for i in range(len(texts))] == near_components(texts, 5, 80)


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20], "a long, b long")
    found = {r["doc"]: r["component"] for r in connected_components(links).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_repeated_runs_of_lines(spark):
    shared = ["one", "two", "three", "four"]
    texts = [
        "\n".join(["start", *shared, "finish"]),
        "\n".join(["other", *shared, "", "end"]),
        "one\ntwo",
        "\r\n".join(shared[1:]),
        "\n".join(shared * 2),
        None,
        "",
        "one",
    ]
    found = by_id(remove_repeated_lines(documents(spark, texts)))
    assert [found[i]["n_removed"] for i in range(8)] == [0, 4, 0, 3, 8, 0, 0, 0]
    assert [found[i]["n_lines"] for i in range(8)] == [6, 6, 2, 3, 8, 0, 0, 1]
    assert found[1]["text"] == "other\nend" and found[2]["text"] == "one\ntwo"


def lines_left(texts, long_words: int) -> list[str]:
    """Of each text the lines that are in no run of three lines, or of many words, that also starts earlier."""
    split = [[line for line in re.split(r"[\n\r]", text or "") if line] for text in texts]
    seen, left = set(), []
    for lines in split:
        gone = set()
        for at in range(len(lines)):
            for size in (1, 2, 3):
                run = tuple(lines[at : at + size])
                if len(run) == size and (size == 3 or len(" ".join(run).split()) >= long_words):
                    gone |= {*range(at, at + size)} if run in seen else set()
                    seen.add(run)
        left.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return left


def test_repeated_lines_equal_a_plain_search(spark):
    draw = random.Random(6)
    line = lambda: " ".join(["w"] * draw.choice([1, 1, 1, 2, 6])) + str(draw.randrange(4))
    texts = ["\n".join(line() for _ in range(draw.randrange(14))) for _ in range(150)] + [None, "a\n" * 30]
    # The first text shares two lines with a run that only the second and third hold in full.
    texts[:3] = ["x\ny\nb", "a\nx\ny\nz", "q\na\nx\ny\nz\nq"]
    rows = documents(spark, texts)
    found = by_id(remove_repeated_lines(rows, long_words=9))
    assert [found[i]["text"] for i in range(len(texts))] == lines_left(texts, 9)
    assert by_id(remove_repeated_lines(rows.union(rows), long_words=9)) == found


def test_repeated_long_passages_on_one_or_two_lines(spark):
    passage = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    one, half, rest, short = passage("a", 50), passage("b", 30), passage("c", 20), passage("d", 49)
    texts = [f"start\n{one}\nmiddle\n{half}\n{rest}\nmore\n{short}", one, f"x\n{one}\ny", f"{half}\n{rest}", f"z\n{half}", short]
    found = by_id(remove_repeated_lines(documents(spark, texts)))
    assert [found[i]["n_removed"] for i in range(6)] == [0, 1, 1, 2, 0, 0]
    assert found[2]["text"] == "x\ny"


@pytest.mark.parametrize(
    "operator", [exact_duplicates, near_duplicates, remove_repeated_passages, remove_repeated_lines]
)
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
