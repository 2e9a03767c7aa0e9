"""Token counts by byte-pair merging, without making token ids.

A word's count is its number of bytes less the merges that its lowest-rank pairs allow. The merges
run over a linked list of symbols with a heap of adjacent pairs, so long words stay near-linear.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from resettle.llm.batches import id_and_text, small_slices
from resettle.llm.splitting import split_pieces

#: Words whose counts a worker keeps; any further words are counted each time they occur.
CACHE_WORDS = 600_000


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def merges_of(symbols: list[int], merges: dict[int, int]) -> int:
    """Number of merges that the symbols of one word go through; ``symbols`` is used up.

    ``merges`` gives, for ``left << 16 | right``, ``rank << 16 | merged symbol``.
    """
    last = len(symbols) - 1
    after = [*range(1, last + 2)]
    before = [*range(-1, last)]
    heap = []
    for i in range(last):
        found = merges.get(symbols[i] << 16 | symbols[i + 1])
        if found is not None:
            heap.append((found, i, symbols[i], symbols[i + 1]))
    heapq.heapify(heap)
    count = 0
    while heap:
        found, left, one, two = heapq.heappop(heap)
        right = after[left]
        if symbols[left] != one or right > last or symbols[right] != two:
            continue  # a neighbour was merged meanwhile
        count += 1
        merged = symbols[left] = found & 0xFFFF
        symbols[right] = -1
        after[left] = beyond = after[right]
        if beyond <= last:
            before[beyond] = left
            found = merges.get(merged << 16 | symbols[beyond])
            if found is not None:
                heapq.heappush(heap, (found, left, merged, symbols[beyond]))
        prior = before[left]
        if prior >= 0:
            found = merges.get(symbols[prior] << 16 | merged)
            if found is not None:
                heapq.heappush(heap, (found, prior, symbols[prior], merged))
    return count


class WordCounts(dict):
    """Token count by word, computed at first sight."""

    def __init__(self, symbols: list[int], merges: dict[int, int]):
        super().__init__()
        self.symbols = symbols
        self.merges = merges

    def __missing__(self, word: str) -> int:
        symbols = [self.symbols[b] for b in word.encode()]
        count = len(symbols) - merges_of(symbols, self.merges)
        if len(self) < CACHE_WORDS and len(word) <= 64:
            self[word] = count
        return count


@functools.cache
def word_counts(path: str) -> tuple[WordCounts, re.Pattern | None]:
    """The counts of a vocabulary file, and a pattern of its special tokens."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    ids = spec["model"]["vocab"]
    if len(ids) > 1 << 16:
        raise ValueError("the vocabulary has over 65,536 symbols")
    merges = {}
    for rank, merge in enumerate(spec["model"]["merges"]):
        left, right = merge.split(" ") if isinstance(merge, str) else merge
        merges[ids[left] << 16 | ids[right]] = rank << 16 | ids[left + right]
    special = [t["content"] for t in spec["added_tokens"]]
    pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True)))) if special else None
    return WordCounts([ids[c] for c in byte_alphabet()], merges), pattern


def count_tokens(text: str, path: str) -> int:
    """Tokens of one text; a special token's string inside it counts as that one token."""
    counts, special = word_counts(path)
    parts = special.split(text) if special else [text]
    return len(parts) - 1 + sum(sum(map(counts.__getitem__, split_pieces(part))) for part in parts)


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 512) -> DataFrame:
    """Bytes, tokens and whether the tokens exceed ``limit``, for every document.

    ``vocabulary`` is a byte-level BPE file in JSON that every executor can read. Null and empty
    texts have no tokens; repeated rows stay; an empty table gives no rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            texts = batch.column("text")
            tokens = pa.array([count_tokens(t, vocabulary) for t in texts.to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pc.binary_length(texts).cast(pa.int64()), tokens, pc.greater(tokens, limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    return id_and_text(docs).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
