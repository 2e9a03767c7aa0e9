"""Word differences between sources against a plain Python version, on made-up documents."""

from __future__ import annotations

import itertools
import random
import re
from collections import Counter, defaultdict

from resettle.llm.source_audit import audit_sources

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def plain_audit(rows, min_documents, top_terms):
    groups, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
        groups[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= min_documents]
        sources = {s: c for (other, s), c in groups.items() if other == lang}
        usual = sum(sources.values(), Counter())

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        all_shares, q = {s: shares(c) for s, c in sources.items()}, shares(usual)
        for source, p in all_shares.items():
            pairs = [(-sum(abs(p[t] - r[t]) for t in kept), s.encode()) for s, r in all_shares.items() if s != source]
            terms = [(q[t] - p[t], t.encode()) for t in kept if sources[source][t] and p[t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top_terms])):
                out |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)}
    return out


def some_rows():
    draw = random.Random(5)
    words = ["Ä", "ä", "the", "The", "of", "x1y", "naïve", "日本", "zeta", "rare", "it's"]
    rows = []
    for i in range(300):
        lang, source = draw.choice(["en", "de", None]), draw.choice(["a", "b", "ß", None, "z"])
        mix = words[: 4 + 2 * len(source or "")] if source != "z" else words[3:]
        rows.append((i, draw.choice([" ", "\x00", ". "]).join(draw.choices(mix, k=draw.randrange(20))), lang, source, "x"))
    odd = [(1, None, "fr", "only", None), (1, None, "fr", "only", None), (None, "12 34", "es", "a", None), (2, "", "es", "b", None)]
    return rows + odd + rows[:5]


def test_equals_a_plain_version(spark):
    rows = some_rows()
    for min_documents, top_terms in ((30, 3), (1, 50)):
        found = audit_sources(spark.createDataFrame(rows, SCHEMA), min_documents, top_terms).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == plain_audit(rows, min_documents, top_terms)


def test_empty_table(spark):
    assert audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_counts_stay_exact(spark):
    from resettle.llm.source_audit import share

    times, total, terms = 9_000_000_000_000, 17_000_000_000_000, 1_000_000
    row = spark.createDataFrame([(times, total, terms)], "a long, b long, c long").select(share("a", "b", "c")).first()
    assert row[0] == 1 + 10**9 * (times + 5) // (total + 5 * terms)
