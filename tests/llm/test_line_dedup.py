"""Removal of common lines against a plain Python version, on made-up documents."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from resettle.llm import line_dedup
from resettle.llm.line_dedup import LineRuns, drop_common_lines

SCHEMA = "doc_id long, text string, line string"
BLANKS = " \t\n\v\f\r"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_version(rows, min_documents, min_characters):
    key = lambda line: line.strip(BLANKS).translate(SMALL)
    texts = [(i, (text or "").split("\n")) for i, text, _ in rows]
    documents = Counter(k for _, lines in texts for k in {key(line) for line in lines})
    out = Counter()
    for i, lines in texts:
        kept = [x for x in lines if len(key(x)) < min_characters or documents[key(x)] < min_documents]
        out[i, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    return out


def some_rows():
    draw = random.Random(3)
    lines = ["", "  ", "Menu", " menu\t", "Ä", "ä", "Home | About", "ÉCOLE", "école", "日", "\x1cMenu", "a\rb"]
    rows = [(i, "\n".join(draw.choices([*lines, f"own {i}"], k=draw.randrange(12))), "x") for i in range(120)]
    return rows + [(7, None, None), (None, "Menu", "y"), (None, "Menu\nno id", "y"), (3, "\n" * 5000 + "menu", "")] + rows[:6]


def test_equals_a_plain_version(spark):
    rows = some_rows()
    for min_documents, min_characters in ((10, 1), (40, 2), (1000, 1)):
        found = drop_common_lines(spark.createDataFrame(rows, SCHEMA).repartition(5), min_documents, min_characters)
        assert Counter(tuple(r) for r in found.collect()) == plain_version(rows, min_documents, min_characters)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_are_compacted_and_lose_no_count(spark):
    runs, total, batches = LineRuns(min_documents=10), Counter(), 2 * line_dedup.FANOUT + 1
    draw = random.Random(1)
    for _ in range(batches):
        batch = [(bytes([draw.randrange(30)]), draw.randrange(1, 4)) for _ in range(25)]
        for line, n in batch:
            total[line] += n
        runs.add(spark.createDataFrame(batch, "line binary, documents long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert {bytes(r[0]) for r in runs.common().collect()} == {line for line, n in total.items() if n >= 10}
    # A line that the runs know to be common isn't stored again.
    known = runs.levels[-1][0].where(F.col("documents") >= 10).first()["line"]
    runs.add(spark.createDataFrame([(bytes(known), 1)], "line binary, documents long"))
    assert runs.levels[0][-1].count() == 0
