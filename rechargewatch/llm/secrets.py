"""Secret scan: find credentials in whole texts and mask them.

One Aho-Corasick pass over the lower-cased text finds every place where a
credential could begin; only there is the detector's regular expression
tried, anchored at that place.  Formats that carry a checksum or an encoded
header are kept only if it holds.
"""

from __future__ import annotations

import base64
import binascii
import itertools
import json
import re
import string
import zlib
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import types as T

from rechargewatch.llm.arrow import text_udf

SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType(), False),
            T.StructField("start", T.IntegerType(), False),
            T.StructField("end", T.IntegerType(), False),
        ]
    ),
    False,
)

HEX_DIGITS = "0123456789abcdef"
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


class Detector(NamedTuple):
    """A kind of secret.  Every match of ``pattern`` begins with a keyword."""

    kind: str
    keywords: tuple[str, ...]
    pattern: re.Pattern
    accept: Callable[[re.Match], bool]


def crc_suffix_holds(m: re.Match) -> bool:
    """The last six characters are the CRC-32 of the random part in base 62."""
    body, rest, digits = m[1][:-6], zlib.crc32(m[1][:-6].encode()), ""
    while rest:
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return bool(body) and m[1][-6:] == digits.rjust(6, "0")


def header_is_json(m: re.Match) -> bool:
    """The first part of a signed web token decodes to a JSON object naming its algorithm."""
    part = m[1]
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, binascii.Error, RecursionError):
        return False
    return isinstance(header, dict) and "alg" in header


# A run of 24 hexadecimal digits begins with four of them, so all words of
# four digits are its keywords.
DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE),
        lambda m: m.end(2) - m.start(2) >= 6,
    ),
    Detector("access", ("akia",), re.compile("AKIA[A-Z0-9]+"), lambda m: m.end() - m.start() >= 20),
    Detector("hex", tuple(map("".join, itertools.product(HEX_DIGITS, repeat=4))), re.compile("[0-9a-f]+"), lambda m: m.end() - m.start() >= 24),
    Detector("forge_token", ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[opusr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_suffix_holds),
    Detector("package_token", ("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), crc_suffix_holds),
    Detector("web_token", ("eyj",), re.compile(r"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), header_is_json),
)
KINDS = tuple(d.kind for d in DETECTORS)


@lru_cache(maxsize=1)
def keyword_automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for rank, detector in enumerate(DETECTORS):
        for word in detector.keywords:
            automaton.add_word(word, (rank, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then kind.

    Offsets count code points; matches of one kind never overlap and are the
    leftmost ones, as a scan with the detector's expression alone would give.
    """
    if not text:
        return []
    # Lower-casing keeps the length of every character but this one.
    low = text.lower() if "İ" not in text else text.replace("İ", "i").lower()
    free = [0] * len(DETECTORS)
    found = []
    for last, (rank, length) in keyword_automaton().iter(low):
        start = last - length + 1
        if start < free[rank]:
            continue
        match = DETECTORS[rank].pattern.match(text, start)
        if match:
            free[rank] = match.end()
            if DETECTORS[rank].accept(match):
                found.append((start, rank, match.end()))
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def mask_text(text: str | None, mask: str = "[secret]") -> str | None:
    """``text`` with every secret replaced; overlapping secrets become one mask."""
    spans = find_secrets(text)
    if not spans:
        return text
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secret_spans(text: Column) -> Column:
    """The secrets of each text as an array of (kind, start, end); empty for null."""
    return text_udf(lambda: find_secrets, SPANS)(text)


def mask_secrets(text: Column, mask: str = "[secret]") -> Column:
    """Each text with its secrets masked; null stays null."""
    return text_udf(lambda: lambda t: mask_text(t, mask), T.StringType())(text)
