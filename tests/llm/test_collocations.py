"""Phrases against a plain Python version on made-up documents, and exact counts of quotient filters."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from resettle.llm import collocations, quotient_filter as cqf

SCHEMA = "doc_id long, text string, lang string, phrase string"


@pytest.mark.parametrize("half, shared", [(2, 0), (9, 3), (27, 4), (36, 0), (64, 6)])
def test_filters_give_back_keys_and_counts(half, shared):
    draw = np.random.default_rng(half)
    keys = [draw.integers(0, (1 << half) - 1, 4000, dtype=np.uint64, endpoint=True) for _ in range(2)]
    times = draw.integers(1, 600, 4000)
    want = Counter()
    for high, low, n in zip(*keys, times):
        want[int(high), int(low)] += int(n)
    halves = []
    for part in (slice(0, 1500), slice(1500, None)):
        high, low, counts = cqf.merged([(*cqf.scatter(keys[0][part], keys[1][part], half), times[part])])
        prefixes = high >> np.uint64(half - shared) if shared else np.zeros(len(high), np.uint64)
        for prefix in np.unique(prefixes):
            inside = prefixes == prefix
            row = cqf.pack((high[inside], low[inside], counts[inside]), half, shared)
            halves.append(cqf.unpack(row, half, shared, int(prefix)))
    high, low, counts = cqf.merged(halves)
    assert (np.diff(high.astype(object)) >= 0).all()
    high, low = cqf.gather(high, low, half)
    assert {(int(h), int(w)): int(n) for h, w, n in zip(high, low, counts)} == want


@pytest.mark.parametrize("half", [3, 32, 36, 64])
def test_keys_are_counted_in_order_whatever_their_width(half):
    draw = np.random.default_rng(half)
    high = draw.integers(0, 3, 3000, dtype=np.uint64) << np.uint64(half - 2)
    low = draw.integers(0, 7, 3000, dtype=np.uint64) + (np.uint64(1) << np.uint64(half - 1)) * draw.integers(0, 2, 3000, dtype=np.uint64) // np.uint64(2)
    want = sorted(Counter(zip(high.tolist(), low.tolist())).items())
    for found in (cqf.counted(high, low), cqf.merged([(high, low, np.ones(3000, dtype=np.int64))])):
        assert [((h, w), n) for h, w, n in zip(*(c.tolist() for c in found))] == want


def test_many_small_filters_are_packed_and_read_together():
    # A large input has hundreds of parts for each slice: their number must not cost a call each.
    half, shared = 34, 9
    draw = np.random.default_rng(1)
    slices = [cqf.counted(*(draw.integers(0, 1 << half, n, dtype=np.uint64) for _ in range(2))) for n in (9000, 40_000)]
    filters = [cqf.pack_parts(counts, half, shared) for counts in slices]
    assert [f.num_rows for f in filters] == [1 << shared] * 2
    of_part = pa.Table.from_batches([f.filter(pc.equal(f["part"], 77)) for f in filters]).combine_chunks().to_batches()[0]
    found = cqf.merged([cqf.unpack_part(of_part, half, shared, 77)])
    high, low, times = cqf.merged(slices)
    inside = high >> np.uint64(half - shared) == 77
    assert all((a == b[inside]).all() for a, b in zip(found, (high, low, times)))


@pytest.mark.parametrize("bits", [2, 18, 32])
def test_words_are_joined_and_parted(bits):
    for size in (2, 3, 4):
        words = [np.random.default_rng(size + i).integers(1, 1 << bits, 500, dtype=np.uint64) for i in range(size)]
        high, low = collocations.join_words(words, bits)
        assert int(max(high.max(), low.max())).bit_length() <= size * bits // 2
        for want, got in zip(words, collocations.part_words(high, low, size, bits)):
            assert (want == got).all()


def plain_version(rows, min_count, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, _ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        listed = []
        for p, a in phrases.items():
            inside = lambda longer: any(longer[i : i + len(p)] == p for i in range(len(longer) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and inside(q) for q, b in phrases.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def some_rows():
    draw = random.Random(2)
    words = ["New", "york", "city", "of", "the", "ÉTÉ", "été", "日本", "a\x1cb", "x"]
    ends = [" ", " ", " ", "\t", ". ", ",", "\r\n", "  "]
    rows = []
    for i in range(400):
        text = "".join(draw.choice(["new york city", "once upon a time", draw.choice(words)]) + draw.choice(ends) for _ in range(draw.randrange(30)))
        rows.append((i, text, draw.choice(["en", "en", "de", None]), "p"))
    return rows + [(1, None, "en", None), (None, "", "fr", None), (5, "new york " * 3000, "en", "")] + rows[:3]


def test_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(collocations, "WORDS_PER_PART", 2000)
    rows = some_rows()
    for min_count, top in ((30, 2000), (5, 40)):
        found = collocations.mine_phrases(spark.createDataFrame(rows, SCHEMA).repartition(3), min_count, top)
        assert sorted(tuple(r) for r in found.collect()) == plain_version(rows, min_count, top)


def test_empty_table_and_rare_words(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], SCHEMA)).collect() == []
    assert collocations.mine_phrases(spark.createDataFrame([(1, "one of a kind", "en", "")], SCHEMA)).collect() == []
