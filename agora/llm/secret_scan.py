"""Credentials and keys in texts.

One pass of a keyword automaton over a text finds the few places where a secret can
begin; a regular expression anchored there then decides.  Kinds of keys that carry a
checksum are only reported if it is right, so random letters are not taken for keys.
Runs of hexadecimal digits have no keyword: of every run that is long enough some digit
lies on a multiple of its least length, so only those places are looked at.

Kinds of secrets, in their order in results:

===========  ==================================================================
``assign``   a value of at least six characters given to a password, secret or token
``access``   access key ids: ``AKIA`` and at least 16 capitals or digits
``hex``      at least 24 hexadecimal digits in lower case
``forge``    access tokens of code hosts (``ghp_`` and alike), with CRC-32 checksum
``package``  access tokens of package registries (``npm_``), with the same checksum
``wallet``   extended private keys (``xprv``), with a double SHA-256 checksum
===========  ==================================================================
"""

from __future__ import annotations

import hashlib
import re
import zlib
from functools import cache
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, functions as F

KINDS = ("assign", "access", "hex", "forge", "package", "wallet")
ASSIGN, ACCESS, HEX, FORGE, PACKAGE, WALLET = range(len(KINDS))
SPANS = "array<struct<kind:string,start:int,end:int>>"

#: Names that a value is assigned to, in upper or lower case.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: Keywords that begin a key, exactly as written.
PREFIXES = {
    "AKIA": ACCESS,
    "ghp_": FORGE, "gho_": FORGE, "ghu_": FORGE, "ghs_": FORGE, "ghr_": FORGE,
    "npm_": PACKAGE,
    "xprv": WALLET,
}

LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 6, 20, 24
_VALUE = re.compile(r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_SUMMED = re.compile(r"[a-z]{3}_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")
_WALLET = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def crc_digits(body: str) -> str:
    """The CRC-32 of ``body`` as six digits to base 62."""
    number, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        digits = _BASE62[digit] + digits
    return digits


def has_key_checksum(key: str) -> bool:
    """Whether a key to base 58 ends in the first four bytes of its double SHA-256."""
    number = 0
    for letter in key:
        number = number * 58 + _BASE58.index(letter)
    if number >> 82 * 8:
        return False
    raw = number.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


@cache
def _keywords() -> ahocorasick.Automaton:
    """Finds all keywords at once; names are entered in every mix of cases, so texts stay as they are."""
    automaton = ahocorasick.Automaton()
    for name in NAMES:
        for letters in product(*({c, c.upper()} for c in name)):
            automaton.add_word("".join(letters), (ASSIGN, len(name)))
    for prefix, kind in PREFIXES.items():
        automaton.add_word(prefix, (kind, len(prefix)))
    automaton.make_automaton()
    return automaton


def _match(kind: int, text: str, start: int, after: int) -> tuple[int, bool]:
    """Where the match ends whose keyword spans ``start`` to ``after`` (0: none), and whether it is a secret."""
    if kind == ASSIGN:
        found = _VALUE.match(text, after)
        return (found.end(), len(found[1]) >= LEAST_VALUE) if found else (0, False)
    if kind == ACCESS:
        found = _ACCESS.match(text, start)
        return (found.end(), found.end() - start >= LEAST_ACCESS) if found else (0, False)
    if kind == WALLET:
        found = _WALLET.match(text, start)
        return (found.end(), has_key_checksum(found[0])) if found else (0, False)
    found = _SUMMED.match(text, start)
    return (found.end(), crc_digits(found[1]) == found[2]) if found else (0, False)


def scan_text(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of every secret in one text, sorted.

    Matches of one kind don't overlap: the leftmost comes first, and a match that turns out
    too short still uses up its characters.  Matches of different kinds may overlap.
    """
    spans, done = [], [0] * len(KINDS)
    for last, (kind, length) in _keywords().iter(text):
        start = last + 1 - length
        if start >= done[kind]:
            end, is_secret = _match(kind, text, start, last + 1)
            done[kind] = max(done[kind], end)
            if is_secret:
                spans.append((start, kind, end))
    for probes in _HEX.finditer(text[LEAST_HEX - 1 :: LEAST_HEX]):
        for at in range((probes.start() + 1) * LEAST_HEX - 1, (probes.end() + 1) * LEAST_HEX - 1, LEAST_HEX):
            if at >= done[HEX]:
                before = text[max(at - LEAST_HEX, done[HEX]) : at]
                start = at - len(before) + len(before.rstrip("0123456789abcdef"))
                done[HEX] = _HEX.match(text, start).end()
                if done[HEX] - start >= LEAST_HEX:
                    spans.append((start, HEX, done[HEX]))
    return sorted(spans)


def _scan(texts: pa.Array) -> pa.Array:
    offsets, found = np.zeros(len(texts) + 1, np.int32), []
    for i, text in enumerate(texts):
        found += scan_text(text.as_py() or "")
        offsets[i + 1] = len(found)
    start, kind, end = np.array(found, np.int32).reshape(-1, 3).T
    spans = pa.StructArray.from_arrays(
        [pa.array(KINDS).take(pa.array(kind)), pa.array(start), pa.array(end)], ["kind", "start", "end"]
    )
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def secret_spans(text: Column) -> Column:
    """The secrets of a whole text as an array of ``kind``, ``start`` and ``end``.

    Places count code points from 0, with the end excluded.  Spans are sorted by start,
    and by the order of kinds where two begin together.  Null and empty texts have none.
    Each row is judged by itself, so repeated rows get the same spans.
    """
    return F.arrow_udf(_scan, SPANS)(text.cast("string"))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping secrets become one mark."""
    parts = F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, span: F.struct(
            F.when(span["start"] < done["at"], done["text"])
            .otherwise(F.concat(done["text"], F.substring(text, done["at"] + 1, span["start"] - done["at"]), F.lit(mark)))
            .alias("text"),
            F.greatest(done["at"], span["end"]).alias("at"),
        ),
    )
    return F.concat(parts["text"], F.substring(text, parts["at"] + 1, F.length(text)))
