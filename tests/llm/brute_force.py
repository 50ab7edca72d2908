"""Plain Python versions of the document operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import random

#: Letters, blanks and signs that texts made up for tests are drawn from.
ALPHABET = "abcdeABCDE''  \n\t.,!?019é日ßİ ́\u0000"


def random_texts(n: int, longest: int = 60, seed: int = 5) -> list[str | None]:
    """Made-up texts with odd characters, null, empty and blank ones among them."""
    draw = random.Random(seed)
    texts = ["".join(draw.choice(ALPHABET) for _ in range(draw.randrange(longest))) for _ in range(n - 5)]
    return [None, "", "  \n", "x" * 5000, *texts, texts[0]]


def word_texts(n: int, words: int = 12, longest: int = 60, seed: int = 6) -> list[str | None]:
    """Made-up texts over a few words, so that passages repeat within and between them."""
    draw = random.Random(seed)
    names = [f"w{i}" for i in range(words)]
    passage = [draw.choice(names) for _ in range(40)]
    texts = []
    for _ in range(n):
        text = [draw.choice(names) for _ in range(draw.randrange(longest))]
        if draw.random() < 0.5:
            at = draw.randrange(20)
            text[len(text) // 2 : len(text) // 2] = passage[at : at + draw.randrange(10, 40)]
        texts.append(draw.choice([" ", "\n", "\t "]).join(text))
    return [None, "", *texts, texts[0]]


def without_repeats(texts: list[str | None], width: int) -> list[tuple[int, int, str]]:
    """For each text the words, those in windows that start earlier, and the text that is left."""
    seen, found = set(), []
    for text in texts:
        words = (text or "").encode().split()
        removed = [False] * len(words)
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            if window in seen:
                removed[at : at + width] = [True] * width
            seen.add(window)
        kept = b" ".join(w for w, gone in zip(words, removed) if not gone)
        found.append((len(words), sum(removed), kept.decode()))
    return found


def shingle_set(text: str | None, width: int) -> frozenset:
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    return frozenset(tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def near_components(texts: list[str | None], width: int, percent: int) -> list[int]:
    """For each text the smallest index that a chain of similar shingle sets reaches."""
    sets, parent = [shingle_set(t, width) for t in texts], list(range(len(texts)))

    def top(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i

    for b, right in enumerate(sets):
        for a, left in enumerate(sets[:b]):
            if left and right and 100 * len(left & right) >= percent * len(left | right):
                low, high = sorted((top(a), top(b)))
                parent[high] = low
    return [top(i) for i in range(len(texts))]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
