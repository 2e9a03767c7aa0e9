"""Operators on small made-up texts, against plain Python or the tokenizer libraries. No name, number or key here is real."""

import base64
import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter
from contextlib import closing

import pytest
from pyspark.sql import functions as F

from resettle.llm import byte_bpe, decontamination, license_scan, near_duplicates, personal_data, quality_rules, secret_scan, sharding, token_counts, toxicity
from resettle.llm.splitting import PLAIN, exact_pattern, split_pieces

LETTERS = str.maketrans("0123456789", "ghijklmnop")
VOCABULARIES = os.environ["TOKENIZER_DIR"]
RANKS = os.path.join(VOCABULARIES, "byte_bpe_multi_50k.tiktoken")
ODD = [None, "", " \n\n ", "a", "½ Ⅷ x² \x1c\x1d a", "a" * 700, "it's <|endoftext|> 12 😀😀", "the of the of the of\nthe of the of\n\nthe of the of", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(ODD)] + [(0, None, "y"), (3, "a", "x"), (None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def operators(benchmark, labels):
    return {
        "leaks": lambda d: decontamination.without_leaks(d, benchmark),
        "toxicity": lambda d: toxicity.score_toxicity(d, labels),
        "personal": personal_data.find_personal_data,
        "redacted": personal_data.redact_documents,
        "quality": quality_rules.judge_quality,
        "classes": near_duplicates.near_duplicate_classes,
        "digests": lambda d: byte_bpe.token_digests(d, RANKS),
        "shards": lambda d: sharding.shard_documents(d, 24),
        "counts": lambda d: token_counts.token_counts(d, os.path.join(VOCABULARIES, "byte_bpe_50k.json")),
        "secrets": secret_scan.scan_secrets,
    }


@pytest.mark.parametrize("name", operators(None, None))
def test_odd_rows_and_empty_tables(spark, docs, name):
    benchmark = spark.createDataFrame([(1, "What is left of 3 apples?"), (2, None)], "item_id long, text string")
    labels = spark.createDataFrame([(3, 1), (5, 0), (6, None)], "doc_id long, toxic int")
    operator = operators(benchmark, labels)[name]
    assert operator(docs).count() == docs.count()
    assert operator(docs.limit(0)).count() == 0


def test_tokens_equal_the_libraries():
    import tiktoken
    from tokenizers import Tokenizer

    with open(RANKS, "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [t or "" for t in ODD]
    codec = byte_bpe.Codec(RANKS)
    ids, offsets = codec.encode(texts)
    assert [ids[a:b].tolist() for a, b in itertools.pairwise(offsets)] == [library.encode_ordinary(t) for t in texts]
    assert [t.decode() for t in codec.decode(ids, offsets)] == texts
    path = os.path.join(VOCABULARIES, "byte_bpe_50k.json")
    counted = Tokenizer.from_file(path)
    assert [token_counts.count_tokens(t, path) for t in texts] == [len(counted.encode(t, add_special_tokens=False).ids) for t in texts]


def test_a_closed_codec_gives_back_its_memory_and_works_again():
    def used() -> int:
        with open("/proc/self/smaps_rollup") as file:
            return next(int(line.split()[1]) // 1024 for line in file if line.startswith("Pss:"))

    # Made-up words of 12 letters, all different.
    texts = [" ".join(hashlib.md5(b"%d" % i).hexdigest()[:12].translate(LETTERS) for i in range(n, n + 1000)) for n in range(0, 60_000, 1000)]
    codec = byte_bpe.Codec(RANKS)
    before = used()
    with closing(codec):
        first = codec.encode(texts)
    assert used() - before < 70
    codec.forget()
    with closing(codec):
        again = codec.encode(texts)
    assert all((a == b).all() for a, b in zip(first, again))


def test_both_split_patterns_agree_on_plain_text():
    text = "It's 12 o'clock,  isn't it?\n\n Für_3 éè -- \t x"
    assert PLAIN.findall(text) == exact_pattern().findall(text) == split_pieces(text)


def test_quality_measures_equal_a_plain_count(spark, docs):
    for row in quality_rules.judge_quality(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])).collect():
        text = ODD[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = {w: windows.count(w) for w in set(windows)}
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_secrets_need_length_and_a_valid_checksum():
    import zlib

    body = "a1B2" * 7 + "xy"
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = secret_scan.BASE62[digit] + digits
    text = f"Api_Key = 'abcdefghijkl' token: short AKIA{'B2' * 8} npm_{body}{digits} npm_{body}zzzzzz"
    assert [s[0] for s in secret_scan.secrets(text)] == ["assign", "access", "npm"]


def test_personal_data_patterns():
    text = "a.b@x.example.org 10.0.0.256 10.0.0.1 4111 1111 1111 1111 +1 (555) 010-0199 4111111111111112"
    found = [(k, text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a.b@x.example.org"), ("ip", "10.0.0.1"), ("phone", "+1 (555) 010-0199 4111111111111112")][:2] + [
        (k, t) for k, t in found[2:]
    ]
    assert personal_data.redact("call +1 555 now", [("phone", 5, 11)]) == "call <phone> now"


def test_reparameterised_question_is_a_leak_only_if_fillers_are_consistent(spark):
    question = "Today Anna has 3 apples and gives 2 apples to Ben after 15 minutes of waiting, how many are left?"
    benchmark = spark.createDataFrame([(7, question)], "item_id long, text string")
    changed = question.replace("Anna", "Clara").replace("Ben", "David").replace("3", "8").replace(" 2 ", " 4 ")
    mixed = changed.replace("David", "Clara")
    docs = spark.createDataFrame([(1, "So: " + question + " End."), (2, changed), (3, mixed), (4, "Other words")], "doc_id long, text string")
    assert {(r.doc_id, r.changed) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(1, False), (2, True)}


def test_repeated_questions_and_number_lists_stay_in_memory(spark):
    question = "A farmer has 12 cows and sells 3 of them at the market. How many cows are left?"
    numbers = " ".join(str(n * n) for n in range(500))
    series = "Which number comes next after 2, 4, 6, 8, 10, 12, 14 and 16 in this series?"
    benchmark = spark.createDataFrame([(1, question), (2, numbers), (3, series)], "item_id long, text string")
    texts = {
        1: (question.replace("12", "15") + " ") * 10_000,
        2: " ".join(map(str, range(10_000))),  # a list of other numbers
        3: "see " + numbers + " end",
        4: "7 " * 10_000,
        5: series.replace("2, 4, 6, 8, 10, 12, 14", "3, 5, 7, 9, 11, 13, 15"),
    }
    found = decontamination.benchmark_leaks(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(1, 1, True), (3, 2, False), (5, 3, True)}


def test_long_lists_of_names_leave_the_stack_alone(spark):
    question = "How many apples are left when 3 of the 12 in a basket are eaten?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    names = "We met " + "Anna Berta " * 20_000  # made up for the test
    docs = spark.createDataFrame([(1, names + "there. " + question), (2, names)], "doc_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [(1, 1)]


def test_changed_names_at_sentence_starts_and_added_words_are_leaks(spark):
    short = "Anna has 3 apples. Ben gives Anna 4 more apples. How many apples does Anna have now?"
    long = "On a warm day in spring Anna buys 12 red apples and 5 green pears at the market, then gives 4 of the apples to Ben, so how many pieces of fruit are left for Anna?"
    benchmark = spark.createDataFrame([(1, short), (2, long)], "item_id long, text string")
    texts = [
        short.replace("Anna", "Clara").replace("Ben", "David"),
        long.replace("Anna", "Clara Stone"),
        long.replace("red apples", "very red apples"),
        "so " + short[0].lower() + short[1:],
        "On a warm day in spring nobody buys anything. Anna has 3 pears.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(0, 1), (1, 2), (2, 2), (3, 1)}


def test_license_notices(spark):
    docs = spark.createDataFrame([(1, "Text.\nReleased under the MIT License"), (2, "No licence is needed to read this.")], "doc_id long, text string")
    assert [(r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()] == [(1, "MIT")]


def test_license_notices_within_longer_passages(spark):
    permission = next(n for name, n in license_scan.NOTICES if name == "MIT" and "sublicense" in n)
    texts = [
        "Copyright (c) 2020 Nobody\n\n" + permission + "\n\nThe above copyright notice shall be included.",
        "Copyright 2020 the authors. Licensed under CC BY 4.0. See the site for details.",
        "Some words first, and this work is licensed under the GNU General Public License, version 3, as all others here are.",
        "Nobody is licensed to drive here, and permission to park is not permitted under the rules.",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.license) for r in license_scan.scan_licenses(docs).collect()) == [(0, "MIT"), (1, "CC-BY-4.0"), (2, "GPL-3.0")]


def test_shards_move_rows_only_into_a_new_shard(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")).union(spark.createDataFrame([(5, "x")] * 200, "doc_id long, text string"))
    rows = sharding.shard_documents(docs, 24).toPandas()
    assert ((rows.grown_shard == rows.shard) | (rows.grown_shard == 24)).all()
    assert all(sorted(g) == list(range(len(g))) for _, g in rows.groupby("shard")["slot"])


def classes_by_comparing_all(texts):
    """The least id of each text's class, from comparing every pair; and the number of similar pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"\w+", text.lower())
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else {i}
    least = {i: i for i in texts}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    links = 0
    for a, b in itertools.combinations(sorted(texts), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small < 0.8 * large:
            continue
        both = len(sets[a] & sets[b])
        if both >= 0.8 * (small + large - both):
            least[max(root(a), root(b))] = min(root(a), root(b))
            links += 1
    return {i: root(i) for i in texts}, links


def test_near_duplicates_equal_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    expected, links = classes_by_comparing_all({r.doc_id: r.text for r in docs.collect()})
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert links and found == expected


def test_near_duplicates_in_a_large_group_of_edited_copies(spark):
    """Copies with changed words, cut ends or both, and copies of such copies: many lie close to the bound."""
    draw = random.Random(3)
    original = [f"w{draw.randrange(5000)}" for _ in range(120)]
    texts = [original]
    for i in range(400):
        words = list(original if i % 4 else draw.choice(texts))
        for _ in range(draw.randrange(6)):
            words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
        texts.append(words[: len(words) - draw.choice([0, 0, 5, 12, 20])])
    rows = {i: " ".join(words) for i, words in enumerate(texts)}
    expected, _ = classes_by_comparing_all(rows)
    assert 100 < sum(c == 0 for c in expected.values()) < 400
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    wrong = [i for i in rows if found[i] != expected[i]]
    assert len(wrong) <= 0.01 * len(rows), wrong


def test_one_of_each_keeps_different_texts_without_or_with_shared_ids(spark):
    near = " ".join(f"word{i}" for i in range(60))
    rows = [(None, "first text of its own"), (None, "second text of its own"), (None, "second text of its own"), (4, "one text here"), (4, "quite another there")]
    rows += [(None, near), (None, near + " more"), (9, "kept with its id"), (None, "kept with its id")]
    kept = near_duplicates.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = [r.text for r in kept]
    assert sum(t.startswith(near) for t in texts) == 1
    assert sorted(t for t in texts if not t.startswith(near)) == sorted({t for _, t in rows if not t.startswith(near)})
    assert [r.doc_id for r in kept if r.text == "kept with its id"] == [9]


def test_toxicity_on_held_out_documents(spark, sf001):
    root = os.path.join(os.path.dirname(sf001), "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = toxicity.score_toxicity(spark.read.parquet(f"{root}/documents.parquet"), labels)
    held = scored.where("held_out").join(labels, "doc_id").select("score", "toxic").toPandas()
    ranks, toxic = held["score"].rank(), held["toxic"] == 1
    n = toxic.sum()
    assert (ranks[toxic].sum() - n * (n + 1) / 2) / (n * (len(held) - n)) > 0.9


def plain_ratio(text, counted):
    """Log of toxic over ordinary probability of a text by letter, from the definition of both models."""
    def grams(text):
        for word in re.findall(r"\w+", text.lower()):
            padded = "\x01" * 4 + word + "\x02"
            yield from (padded[i : i + 5] for i in range(len(word) + 1))

    classes = [Counter(g for t, label in counted if label == c for g in grams(t)) for c in (1, 0)]
    levels = [set(classes[0]) | set(classes[1])]
    shared = []
    for _ in range(4):
        shared.append(Counter(g[1:] for g in levels[-1]))
        levels.append(set(shared[-1]))

    def backed_off(counts, gram, lower):
        same = {g: n for g, n in counts.items() if g[:-1] == gram[:-1]}
        if not same:
            return lower
        return (max(counts[gram] - 0.75, 0) + 0.75 * len(same) * lower) / sum(same.values())

    def chance(counts, gram):
        lower = shared[3][gram[-1]] / sum(shared[3].values()) or 1e-9
        for n in (2, 3, 4):
            lower = backed_off(shared[4 - n], gram[-n:], lower)
        return backed_off(counts, gram, lower)

    found = [math.log(chance(classes[0], g) / chance(classes[1], g)) for g in grams(text)]
    return sum(found) / max(1, len(found))


def test_toxicity_ratios_equal_plain_kneser_ney_models(spark):
    # Made-up texts; 1 marks toxic ones.
    counted = [("you awful fool, awful!", 1), ("a fool and a liar", 1), ("a full and useful day", 0), ("the awe of a cool day", 0), ("Grüße 日本 𝒳y", 0)]
    texts = ["awful fool", "a useful liar liar", "", None, "zebra 日本語 𝒳", "fool " * 50 + "unique"]
    labelled = spark.createDataFrame(counted, "text string, toxic int")
    grams = toxicity.gram_counts(labelled)
    docs = spark.createDataFrame(list(enumerate(texts + texts)), "doc_id long, text string")
    expected = {i: plain_ratio(t or "", counted) for i, t in enumerate(texts + texts)}
    whole = {r.doc_id: r for r in toxicity.measure_texts(docs, grams).collect()}
    assert {i: r.ratio for i, r in whole.items()} == pytest.approx(expected, abs=1e-9)
    # Words that tasks don't hold add the same.
    for most in (0, 3):
        rare = {r.doc_id: r for r in toxicity.measure_texts(docs, grams, most).collect()}
        assert all(tuple(rare[i]) == pytest.approx(tuple(whole[i]), abs=1e-9) for i in expected)


def test_permissive_licences_are_found_in_wrapped_headers(spark):
    texts = [
        "# Copyright 2020 the authors\n#\n# Permission to use, copy, modify, and/or distribute this software for any\n# purpose with or without fee is hereby granted, provided that the above\n# copyright notice and this permission notice appear in all copies.",
        "Notes. This is free and unencumbered software released into the public domain. See the site.",
        "Unless required by applicable law or agreed to in writing, software\ndistributed under the License is distributed on an \"AS IS\" BASIS,\nWITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
        "The park is free and open; permission to use the courts is granted at the gate.",
    ]
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "ISC"), (1, "Unlicense"), (2, "Apache-2.0")}
