"""Secrets in texts: a keyword automaton finds the places, anchored patterns decide there.

Tokens that carry a checksum are reported only if it holds.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from resettle.llm.batches import id_and_text, small_slices

Span = tuple[str, int, int]

ASSIGN_WORDS = ["password", "passwd", "secret", "token", "apikey", "api_key"]
#: Prefixes of tokens whose last six characters are the CRC-32 of the thirty before, in base 62.
CHECKED_PREFIXES = {"ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github", "npm_": "npm"}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ORDER = {kind: i for i, kind in enumerate(["assign", "access", "hex", "github", "npm"])}

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")


@functools.cache
def automaton() -> ahocorasick.Automaton:
    """Keywords with their kind: assignment words in any case, key prefixes, and any four hex digits."""
    words = ahocorasick.Automaton()
    for word in ASSIGN_WORDS:
        for cased in itertools.product(*({c, c.upper()} for c in word)):
            words.add_word("".join(cased), ("assign", len(word)))
    words.add_word("AKIA", ("access", 4))
    for prefix, kind in CHECKED_PREFIXES.items():
        words.add_word(prefix, (kind, len(prefix)))
    for digits in itertools.product("0123456789abcdef", repeat=4):
        words.add_word("".join(digits), ("hex", 4))
    words.make_automaton()
    return words


def checksum_holds(body: str, checksum: str) -> bool:
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == checksum


def match_at(kind: str, text: str, start: int) -> tuple[int, bool] | None:
    """End of the pattern's match at ``start`` and whether it is a secret; None without a match."""
    if kind == "assign":
        found = ASSIGN.match(text, start)
        return found and (found.end(), len(found[1]) >= 12)
    if kind == "access":
        found = ACCESS.match(text, start)
        return found and (found.end(), found.end() - start >= 18)
    if kind == "hex":
        end = HEX.match(text, start).end()
        return end, end - start >= 16
    found = CHECKED.match(text, start)
    return found and (found.end(), checksum_holds(found[1], found[2]))


def secrets(text: str) -> list[Span]:
    """Secrets as (kind, start, end) in code points, by start; leftmost and non-overlapping per kind."""
    past = dict.fromkeys(ORDER, 0)
    spans = []
    for last, (kind, length) in automaton().iter(text):
        start = last - length + 1
        if start >= past[kind] and (found := match_at(kind, text, start)):
            past[kind] = found[0]
            if found[1]:
                spans.append((kind, start, found[0]))
    return sorted(spans, key=lambda s: (s[1], ORDER[s[0]]))


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document: counts, a digest of the pattern-only kinds, and all spans.

    Null and empty texts have none; repeated rows stay; an empty table gives no rows.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            found = [secrets(t) for t in batch.column("text").to_pylist()]
            base = [[s for s in spans if s[0] in ("assign", "access", "hex")] for spans in found]
            counts = [pa.array([sum(s[0] == kind for s in spans) for spans in base], pa.int64()) for kind in ("assign", "access", "hex")]
            digests = pa.array([hashlib.sha256(joined(spans).encode()).hexdigest() for spans in base])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digests, pa.array([joined(spans) for spans in found], pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return id_and_text(docs).mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
