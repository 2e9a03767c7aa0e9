"""Benchmark questions inside documents, also with other numbers, names and units.

Texts become templates: numbers, units after numbers and capitalised words turn into typed placeholders,
a name of several words within a sentence into one. Windows of five template words are joined by hash.
Where the windows of a question line up in a document, up to a few words more or fewer in between, each of
the question's fillers must stand for one filler of the document and back. Words that start a sentence are
exempt, as they need not be names.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window, functions as F

WINDOW = 5
#: Share of a question's windows that a document must have in line.
MIN_SHARE = 0.8
#: Words by which parts of a question may be moved against each other in a document.
REACH = 5
#: Question windows that are broadcast at most; above it the windows meet by a shuffled join.
BROADCAST_WINDOWS = 2_000_000

TYPES = ("_name", "_number", "_unit")
UNITS = "kg|g|mg|lb|km|m|cm|mm|mi|ft|l|ml|s|h|min|hours?|minutes?|seconds?|days?|weeks?|months?|years?|meters?|metres?|miles?|feet|inches|dollars?|euros?|cents?|percent|degrees?"


NAME = r"\p{Lu}\p{Ll}+(?![\p{L}\p{N}_])"
#: What stands before a name that doesn't start a sentence.
WITHIN = r"[\p{Ll},;]\s"


def templated(texts: DataFrame) -> DataFrame:
    """Add ``_template``, ``_plain`` and ``_words``: arrays of equal length with typed and with given words.

    ``_plain`` keeps the first words of sentences as they are.
    """
    words = F.regexp_replace(F.coalesce(F.col("text"), F.lit("")), r"(?<=\p{N})[.,](?=\p{N})", "")
    words = F.regexp_replace(words, rf"\s(?={NAME})(?<={WITHIN}\p{{Lu}}\p{{Ll}}{{1,30}}\s)", "_")

    def typed(name: str) -> Column:
        out = F.regexp_replace(words, name, "_name")
        out = F.regexp_replace(out, r"(?<![\p{L}\p{N}_])\p{N}+(?![\p{L}\p{N}_])", "_number")
        out = F.regexp_replace(out, rf"(?<=_number\s)(?:{UNITS})(?![\p{{L}}\p{{N}}_])", "_unit")
        return F.array_remove(F.split(F.lower(out), r"[^\p{L}\p{N}_]+"), "")

    # Possessive, as Java would recurse once for each name of a long list and run out of stack.
    run = r"\p{Lu}\p{Ll}+(?:_\p{Lu}\p{Ll}+)*+(?![\p{L}\p{N}_])"
    given = F.array_remove(F.split(F.lower(words), r"[^\p{L}\p{N}_]+"), "")
    return texts.withColumns({"_template": typed(rf"(?<![\p{{L}}\p{{N}}_]){run}"), "_plain": typed(rf"(?<={WITHIN}){run}"), "_words": given})


def windows(texts: DataFrame, at: str) -> DataFrame:
    """One row for each window of the template, with its position from 0 and a hash.

    A window of placeholders alone says nothing about a text: it isn't ``_literal`` and goes by its given words.
    """
    last = F.size("_template") - WINDOW
    starts = F.when(last >= 0, F.sequence(F.lit(0), last))
    rows = texts.withColumn(at, F.explode(starts))
    types, given = ([F.get(c, F.col(at) + i) for i in range(WINDOW)] for c in ("_template", "_words"))
    literal = reduce(or_, [~t.isin(*TYPES) for t in types])
    return rows.withColumns({"_literal": literal, "_window": F.when(literal, F.xxhash64(*types)).otherwise(F.xxhash64(*given))})


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of every question, with the first words of its sentences typed as names and as given.

    Within a document a sentence may follow other words without a capital letter. Windows of placeholders
    alone count only in a question that has no others, such as a list of numbers.
    """
    items = templated(benchmark.select(F.col("item_id"), "text").dropDuplicates(["item_id", "text"])).drop("text")
    items = items.withColumn("_count", F.size("_template") - WINDOW + 1).where("_count > 0")
    part = lambda c: F.slice(c, F.col("_item_at") + 1, WINDOW)
    question = ["item_id", "_words"]
    literals = F.count_if("_literal").over(Window.partitionBy(*question))
    rows = windows(items, "_item_at").withColumn("_literals", literals).where("_literal OR _literals = 0")
    rows = rows.withColumns({"_count": F.when(F.col("_literals") > 0, F.col("_literals")).otherwise(F.col("_count")), "_types": part("_template"), "_strict": part("_plain")})
    given = windows(items.drop("_count").withColumn("_template", F.col("_plain")), "_item_at").withColumns({"_types": part("_plain"), "_strict": part("_plain")})
    counted = rows.select(*question, "_item_at", "_count", F.col("_window").alias("_typed"))
    given = given.join(counted, [*question, "_item_at"]).where("_window <> _typed")
    columns = ["item_id", "_count", "_item_at", "_window", part("_words").alias("_item_words"), "_types", "_strict"]
    return rows.select(*columns).union(given.select(*columns))


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark question: one row for each document and question.

    ``share`` is the part of the question's windows found in line, ``changed`` tells whether any
    filler differs. Questions under five words are too common to search. Null and empty texts hold
    none; rows repeated under one id count once; an empty table on either side gives no rows.
    """
    items = benchmark_windows(benchmark)
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    # A window takes its own words along, never those of the whole text.
    found = windows(templated(docs.select("doc_id", "text")).drop("text"), "_at")
    found = found.select("doc_id", "_at", "_window", F.slice("_words", F.col("_at") + 1, WINDOW).alias("_doc_words")).join(items, "_window")
    zipped = F.arrays_zip(
        F.col("_types").alias("type"), F.col("_strict").alias("strict"), F.col("_item_words").alias("item"), F.col("_doc_words").alias("doc")
    )
    slots = F.transform(
        F.filter(zipped, lambda s: s["type"].isin(*TYPES)),
        lambda s: F.struct((s["type"] == s["strict"]).alias("strict"), s["item"].alias("item"), s["doc"].alias("doc")),
    )
    found = found.select("doc_id", "item_id", "_count", "_item_at", (F.col("_at") - F.col("_item_at")).alias("_shift"), slots.alias("_slots"))
    in_line = found.groupBy("doc_id", "item_id", "_count", "_shift").agg(
        F.collect_set("_item_at").alias("_places"), F.array_distinct(F.flatten(F.collect_set("_slots"))).alias("_slots")
    )
    # Each line of windows alone, and with those that are a few words further on: one for each shift at most,
    # however often a text repeats the question.
    near = Window.partitionBy("doc_id", "item_id", "_count").orderBy("_shift").rangeBetween(0, REACH)
    together = [F.array_distinct(F.flatten(F.collect_list(c).over(near))).alias(c) for c in ("_places", "_slots")]
    lines = in_line.select("doc_id", "item_id", "_count", F.struct("_places", "_slots").alias("_alone"), F.struct(*together).alias("_together"))
    joined = lines.select("doc_id", "item_id", "_count", F.explode(F.array("_alone", "_together")).alias("_near"))
    joined = joined.select("doc_id", "item_id", "_count", F.size("_near._places").alias("_found"), "_near._slots")
    # A name of several words is known by its first.
    first = lambda word: F.substring_index(word, "_", 1)
    strict = F.filter("_slots", lambda s: s["strict"])
    pairs = F.array_distinct(F.transform(strict, lambda s: F.struct(first(s["item"]).alias("item"), first(s["doc"]).alias("doc"))))
    joined = joined.where(F.col("_found") >= MIN_SHARE * F.col("_count")).withColumn("_pairs", pairs)
    one_to_one = (F.size(F.array_distinct("_pairs.item")) == F.size("_pairs")) & (F.size(F.array_distinct("_pairs.doc")) == F.size("_pairs"))
    changed = F.exists("_slots", lambda s: s["item"] != s["doc"])
    return joined.where(one_to_one).groupBy("doc_id", "item_id").agg(F.max(F.col("_found") / F.col("_count")).alias("share"), F.min(changed).alias("changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question, with their own columns; rows without an id stay."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leaked"], "left_anti")
