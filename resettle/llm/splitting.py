"""The pieces of text that byte-level tokenizers encode one by one."""

from __future__ import annotations

import functools
import re
import sys
import unicodedata

#: Characters with the Unicode property White_Space, as inner text of a character class.
SPACES = r"\t-\r \x85\xa0  -     　"


def category_ranges(category: str) -> str:
    """All characters of a general category's letter (``L``, ``N``), as inner text of a character class."""
    members = [unicodedata.category(chr(i))[0] == category for i in range(sys.maxunicode + 1)] + [False]
    edges = [i for i in range(len(members)) if members[i] != members[i - 1]]
    return "".join(f"\\U{first:08x}-\\U{past - 1:08x}" for first, past in zip(edges[::2], edges[1::2]))


@functools.cache
def exact_pattern() -> re.Pattern:
    """The split pattern with its Unicode classes spelled out."""
    letters, numbers = category_ranges("L"), category_ranges("N")
    return re.compile(
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{SPACES}{letters}{numbers}]+"
        f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
    )


#: Separators that Python's ``\\s`` takes for spaces.
SEPARATORS = "\x1c\x1d\x1e\x1f"


@functools.cache
def odd_numbers() -> frozenset[str]:
    """Numbers beyond digits, which Python's ``\\w`` has among the letters."""
    return frozenset(c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) in ("Nl", "No"))


#: The same pattern in Python's own classes, which match twice as fast.
PLAIN = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")


def split_pieces(text: str) -> list[str]:
    """English contractions, words, numbers, runs of other marks, and spaces; joined, they are the text.

    Means ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    plain = not any(c in text for c in SEPARATORS) and (text.isascii() or odd_numbers().isdisjoint(text))
    return (PLAIN if plain else exact_pattern()).findall(text)
