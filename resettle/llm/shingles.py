"""Words and word shingles of text batches as arrays of hashes."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa

#: Words of a shingle.
SIZE = 5
WORD = re.compile(r"\w+")


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in small letters, without punctuation, and the number of words by text."""
    words = [WORD.findall(t.lower()) for t in texts]
    counts = np.array([len(w) for w in words], dtype=np.int64)
    coded = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
    distinct = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object)) if len(coded) else np.zeros(0, np.uint64)
    return distinct[coded.indices.to_numpy()], counts


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: number of the text, hash, and how often it occurs there.

    A text of one to four words is one shingle; a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    text = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    combined = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(SIZE):
        ahead = np.zeros_like(hashes)
        ahead[: max(0, len(hashes) - i)] = hashes[i:]
        combined = mix(combined + np.where(place + i < counts[text], ahead, np.uint64(0)) + np.uint64(i + 1))
    whole = place < np.maximum(counts[text] - SIZE + 1, 1)
    text, combined = text[whole], combined[whole]
    order = np.lexsort((combined, text))
    text, combined = text[order], combined[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (combined[1:] != combined[:-1])
    starts = np.flatnonzero(new)
    return text[starts], combined[starts], np.diff(np.append(starts, len(text)))
