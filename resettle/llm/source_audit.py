"""How much the word frequencies of the sources of each language differ, and by which words.

A translation table turns every byte that is no letter into a blank and capital letters into small
ones, so one ``translate`` and one ``split`` give the words of a text, and a ``Counter`` for each document
gives both their frequency and the number of documents that have them. From there on only words that
occur in a source are kept and moved; a word that a source lacks has the same smoothed share as all others it lacks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from resettle.llm.batches import small_slices
from resettle.llm.tables import written

#: Documents of a language that must have a word for it to be compared.
MIN_DOCUMENTS = 30
#: Words listed for each source.
TOP_TERMS = 50
#: Occurrences added to every word of a source, so that none has the share 0.
SMOOTHING = 5
#: Shares are whole numbers of this part.
UNIT = 1_000_000_000
#: Words of a language that one task compares between all its sources.
TERMS_PER_TASK = 10_000
#: Cells of the table of words by sources held at a time.
CELLS = 2_000_000

#: Small letters for capitals, and a blank for any other ASCII character that is no letter.
WORD_BYTES = bytes(b if b > 127 or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else ord(" ") for b in range(256))

GROUP = ["lang", "source"]


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of every word by language and source; a null word stands for the group itself."""
    for batch in small_slices(batches):
        groups: dict[tuple[str, str], int] = {}
        of_text = [groups.setdefault(g, len(groups)) for g in zip(*(batch.column(c).to_pylist() for c in GROUP))]
        terms: list[bytes | None] = [None] * len(groups)
        times, sizes = [0] * len(groups), []
        for text in batch.column("text").to_pylist():
            counted = Counter(text.translate(WORD_BYTES).split())
            terms.extend(counted)
            times.extend(counted.values())
            sizes.append(len(counted))
        group = np.concatenate([np.arange(len(groups)), np.repeat(np.array(of_text, dtype=np.int64), sizes)])
        rows = pa.table({"group": group, "term": pa.array(terms, pa.binary()), "times": pa.array(times, pa.int64())})
        rows = rows.group_by(["group", "term"]).aggregate([("times", "sum"), ("times", "count")])
        names = [pa.array(x, pa.string()) for x in zip(*groups)]
        found = rows.column("group").combine_chunks()
        columns = [name.take(found) for name in names] + [rows.column(c).combine_chunks() for c in ("term", "times_sum", "times_count")]
        yield pa.RecordBatch.from_arrays(columns, [*GROUP, "term", "times", "documents"])


def share(times: str, total: str, terms: str) -> F.Column:
    """Smoothed share of a word in whole ``UNIT`` parts, exact at any size."""
    return F.expr(
        f"1 + (CAST({UNIT} AS DECIMAL(10, 0)) * CAST({times} + {SMOOTHING} AS DECIMAL(20, 0)))"
        f" div CAST({total} + {SMOOTHING} * {terms} AS DECIMAL(20, 0))"
    )


def compare_sources(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Summed differences between all sources of a language over some of its words.

    ``terms`` holds the words that occur in a source with their share, ``sources`` every source with the
    share of a word that it lacks.
    """
    names = sources.column("source").combine_chunks()
    lacking = sources.column("lacking").to_numpy()
    differences = np.zeros((len(names), len(names)), dtype=np.int64)
    if len(terms):
        words = terms.column("term").combine_chunks().dictionary_encode()
        row = words.indices.to_numpy()
        column = pa.compute.index_in(terms.column("source"), names).to_numpy()
        shares = terms.column("share").to_numpy()
        order = np.argsort(row, kind="stable")
        row, column, shares = row[order], column[order], shares[order]
        height = max(1, CELLS // len(names))
        for first in range(0, len(words.dictionary), height):
            cells = np.tile(lacking, (min(height, len(words.dictionary) - first), 1))
            inside = slice(*np.searchsorted(row, [first, first + height]))
            cells[row[inside] - first, column[inside]] = shares[inside]
            for i in range(len(names)):
                differences[i] += np.abs(cells - cells[:, i : i + 1]).sum(axis=0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([sources.column("lang")[0].as_py()] * len(one), pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": differences[one, other]})


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Differences between the sources of each language: ``lang, source, part, item, value, rank``.

    Rows of the part ``pair`` compare a source with each other one of its language: the summed difference
    of the shares of all words that at least ``min_documents`` documents of the language have. Rows of the
    part ``term`` name the words that a source uses more than its language does, and by how much, the first
    ``top_terms`` only. Shares count in parts of ``UNIT``.

    A null ``text``, ``lang`` or ``source`` is read as empty. A source without words takes part with equal
    shares; a language without such words has the difference 0 between its sources, and one with a single
    source no pairs. Repeated rows count each; ties are ordered by name; an empty table gives no rows.
    """
    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (*GROUP, "text")])
    found = rows.withColumn("text", F.col("text").cast("binary")).mapInArrow(
        count_terms, "lang string, source string, term binary, times long, documents long"
    )
    found = found.withColumn("term", F.col("term").cast("string")).groupBy(*GROUP, "term")
    counts = written(found.agg(F.sum("times").alias("times"), F.sum("documents").alias("documents")))

    by_lang = counts.where("term IS NOT NULL").groupBy("lang", "term")
    kept = written(by_lang.agg(F.sum("times").alias("lang_times"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_times").alias("lang_total"))
    used = written(counts.select(*GROUP, "term", "times").join(kept.select("lang", "term", "lang_times"), ["lang", "term"]))
    totals = used.groupBy(*GROUP).agg(F.sum("times").alias("total"))
    groups = counts.where("term IS NULL").select(*GROUP).join(totals, GROUP, "left").join(langs, "lang", "left")
    groups = groups.na.fill(0, ["total", "terms", "lang_total"])

    shares = used.join(groups, GROUP).select(
        *GROUP, "term", share("times", "total", "terms").alias("share"), share("lang_times", "lang_total", "terms").alias("usual"),
        F.pmod(F.xxhash64("term"), F.expr(f"1 + terms div {TERMS_PER_TASK}")).alias("part"),
    )
    lacking = F.when(F.col("terms") > 0, share("0", "total", "greatest(terms, 1)")).otherwise(F.lit(0))
    parts = F.explode(F.expr(f"sequence(0, terms div {TERMS_PER_TASK})"))
    everywhere = groups.select(*GROUP, lacking.alias("lacking"), parts.alias("part"))
    compared = shares.select("lang", "part", "source", "term", "share").groupBy("lang", "part").cogroup(everywhere.groupBy("lang", "part"))
    pairs = compared.applyInArrow(compare_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy(*GROUP, "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair"))
    more = shares.where("share > usual").select(*GROUP, F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    terms = more.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term"))
    columns = [*GROUP, "part", "item", "value", "rank"]
    return pairs.withColumn("rank", F.row_number().over(order)).select(*columns).union(terms.select(*columns))
