"""Near-duplicate documents by ProbMinHash signatures, banding and an exact check.

Every shingle of a text sends out points of a Poisson process whose rate is the shingle's weight; each
point falls on one register, and a register keeps the earliest. A shingle stops once its next point is
later than all registers of the text. Two registers agree as often as the texts' weighted shingles do
(probability Jaccard). Texts that agree in a band are candidates, and links are checked on shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from resettle.llm.batches import id_and_text, small_slices
from resettle.llm.components import components, saved
from resettle.llm.shingles import mix, shingles

SIMILARITY = 0.8
BANDS = 24
BAND_SIZE = 5
REGISTERS = BANDS * BAND_SIZE
#: Bands that a text must share with others to be a candidate; at the least similarity 999 of 1,000 pairs do.
COMMON_BANDS = 2
#: Bytes of the texts whose shingles a worker holds at once; they take some twenty times as much memory.
SHINGLED_BYTES = 1_000_000
#: Two sets are similar if at most this share of their summed sizes is in only one of them.
SLACK = (1 - SIMILARITY) / (1 + SIMILARITY)


def registers(text: np.ndarray, hashes: np.ndarray, weights: np.ndarray, n_texts: int) -> np.ndarray:
    """The shingle that reaches each register of each text first; 0 throughout for a text without any."""
    earliest = np.full(n_texts * REGISTERS, np.inf)
    winner = np.zeros(n_texts * REGISTERS, dtype=np.uint64)
    time = np.zeros(len(hashes))
    step = 0
    while len(hashes):
        step += 1
        drawn = mix(hashes + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((drawn >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / weights
        place = text * REGISTERS + (mix(drawn) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, place, time)
        won = earliest[place] == time
        winner[place[won]] = hashes[won]
        alive = time < earliest.reshape(n_texts, REGISTERS).max(axis=1)[text]
        text, hashes, weights, time = text[alive], hashes[alive], weights[alive], time[alive]
    return winner.reshape(n_texts, REGISTERS)


def signatures(docs: DataFrame) -> DataFrame:
    """Hashes of the bands for every row, with a digest of its text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, SHINGLED_BYTES):
            text, hashes, counts = shingles(batch.column("text").to_pylist())
            n = batch.num_rows
            signed = registers(text, hashes, 1.0 + np.log(counts), n)
            bands = np.zeros((n, BANDS), dtype=np.uint64)
            for i in range(BAND_SIZE):
                bands = mix(bands + signed[:, i::BAND_SIZE] + np.arange(1, BANDS + 1, dtype=np.uint64))
            filled = np.zeros(n, dtype=np.int32)
            filled[text] = BANDS
            kept = bands[filled > 0].astype(np.int64).ravel()
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("digest"),
                    pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(filled)]).astype(np.int32), pa.array(kept)),
                ],
                ["doc_id", "digest", "bands"],
            )

    rows = id_and_text(docs).withColumn("digest", F.md5("text"))
    return rows.mapInArrow(sign, "doc_id long, digest string, bands array<long>")


def shingle_sets(docs: DataFrame) -> DataFrame:
    """Distinct shingles of every row, four bytes each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches, SHINGLED_BYTES):
            text, hashes, _ = shingles(batch.column("text").to_pylist())
            sets = [np.unique(p) for p in np.split(hashes.astype(np.uint32).view(np.int32), np.searchsorted(text, np.arange(1, batch.num_rows)))]
            ends = np.cumsum([0] + [len(s) for s in sets]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("text_id"), pa.ListArray.from_arrays(ends, pa.array(np.concatenate(sets)))], ["text_id", "shingles"])

    return docs.select("text_id", "text").mapInArrow(collect, "text_id long, shingles array<int>")


def around_pivots(texts: DataFrame) -> DataFrame:
    """Every text beside the pivots of its bands, as ``(pivot, text_id)``.

    The pivot of a band is the text that meets most others over all its bands. In a group of edited
    copies that is the original or a text close to it, so the whole group has one or few pivots.
    """
    banded = texts.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = saved(banded.join(shared, "band"))
    reach = members.groupBy("text_id").agg(F.sum("n").alias("reach"), F.count(F.lit(1)).alias("bands")).where(F.col("bands") >= COMMON_BANDS)
    members = members.join(reach, "text_id").select("band", "text_id", "reach")
    pivots = members.groupBy("band").agg(F.max(F.struct("reach", "text_id"))["text_id"].alias("pivot"))
    return members.join(pivots, "band").where("pivot <> text_id").select("pivot", "text_id").distinct()


def differences(around: DataFrame, sets: DataFrame) -> DataFrame:
    """``around`` with the shingles that only one of text and pivot has, and whether the two are similar.

    ``excess`` is how far the difference exceeds the text's share of what a similar pair may differ by.
    """
    both = around.join(sets, "text_id").join(sets.select(F.col("text_id").alias("pivot"), F.col("shingles").alias("others")), "pivot")
    apart = F.concat(F.array_except("shingles", "others"), F.array_except("others", "shingles"))
    found = both.select("pivot", "text_id", F.size("shingles").alias("size"), (F.size("shingles") + F.size("others")).alias("sizes"), apart.alias("apart"))
    gap = F.size("apart")
    similar = (F.col("sizes") - gap) / (F.col("sizes") + gap) >= SIMILARITY
    return found.select("pivot", "text_id", "apart", similar.alias("similar"), (gap - SLACK * F.col("size")).alias("excess"))


def candidates(near: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` around one pivot that may be similar although ``a`` isn't similar to the pivot.

    Two similar texts differ from the pivot in common shingles, in at least half of their summed
    excess; this is above zero unless both are similar to the pivot, and then they are linked through it.
    So texts meet only on the rarest shingles of their differences, and only where enough follow.
    The filter is exact, and a text that was edited in places of its own meets nobody.
    """
    strangers = F.when(~F.col("similar"), F.col("excess"))
    groups = near.groupBy("pivot").agg(F.min(strangers).alias("stranger"), F.min("excess").alias("any"), F.count(F.lit(1)).alias("n"))
    needed = (F.col("excess") + F.when(F.col("similar"), F.col("stranger")).otherwise(F.col("any"))) / 2 - 1e-6
    open_groups = groups.where("n > 1 AND stranger IS NOT NULL")
    able = near.join(open_groups, "pivot").withColumn("needed", needed).where(F.col("needed") <= F.size("apart"))
    places = able.select("pivot", "text_id", "similar", "excess", "needed", F.explode("apart").alias("shingle"))
    common = places.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1")
    rarest_last = Window.partitionBy("pivot", "text_id").orderBy(F.desc("texts"), F.desc("shingle"))
    ranked = places.join(common, ["pivot", "shingle"]).withColumn("left", F.row_number().over(rarest_last))
    ranked = saved(ranked.where(F.col("left") >= F.col("needed")).select("pivot", "shingle", "text_id", "similar", "excess", "left"))
    ones, others = (ranked.select("pivot", "shingle", *[F.col(c).alias(f"{c}_{side}") for c in ("text_id", "similar", "excess", "left")]) for side in "ab")
    enough = F.least("left_a", "left_b") >= (F.col("excess_a") + F.col("excess_b")) / 2 - 1e-6
    once = F.col("similar_b") | (F.col("text_id_a") < F.col("text_id_b"))
    pairs = ones.where("NOT similar_a").join(others, ["pivot", "shingle"]).where(enough & once)
    return pairs.select(F.col("text_id_a").alias("a"), F.col("text_id_b").alias("b")).distinct()


def one_copy(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Each of ``texts`` with its ``text_id`` once: from its document with the least id, or from one without an id."""
    rows = docs.select("doc_id", "text", F.md5(F.coalesce("text", F.lit(""))).alias("digest"))
    known = rows.join(texts.select("text_id", "digest", "doc_id"), ["doc_id", "digest"]).select("text_id", "text").dropDuplicates(["text_id"])
    # Copies without an id are merged before the join, so a large group of them never meets in one task.
    unknown = rows.where("doc_id IS NULL").select("digest", "text").dropDuplicates(["digest"])
    return known.union(unknown.join(texts.where("doc_id IS NULL").select("text_id", "digest"), "digest").select("text_id", "text"))


def text_classes(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Classes of similar texts as ``(node, component)``; texts without a similar one don't appear.

    Texts are compared with the pivots of their bands, and with each other only where neither
    is settled by that. Both comparisons are on whole shingle sets.
    """
    around = saved(around_pivots(texts))
    met = around.select("text_id").union(around.select("pivot")).distinct()
    sets = saved(shingle_sets(one_copy(docs, texts.join(met, "text_id"))))
    near = saved(differences(around, sets))
    side = lambda name: sets.select(F.col("text_id").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    pairs = candidates(near).join(side("a"), "a").join(side("b"), "b")
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    similar = both / (F.size("shingles_a") + F.size("shingles_b") - both) >= SIMILARITY
    return components(near.where("similar").select(F.col("pivot").alias("a"), F.col("text_id").alias("b")).union(pairs.where(similar).select("a", "b")))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Every document with the class of its text: ``doc_id``, ``digest`` of the text, ``class_id`` and ``text_class``.

    Similar texts, and those linked through others, share the smallest id of their documents as
    ``class_id``. It is null where none of them has an id, and different texts stored under one id share
    it; ``text_class`` tells classes apart in these cases too. A document without copies is its own
    class. Null and empty texts are equal texts; texts of one to
    four words are similar only if their words are the same. Repeated rows stay; an empty table
    gives no rows.
    """
    rows = saved(signatures(docs))
    texts = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    # Texts with one least document id are told apart by their digest.
    texts = saved(texts.withColumn("text_id", F.xxhash64("digest")))
    classes = text_classes(docs, texts)
    ids = texts.select("digest", "text_id", "doc_id", F.col("text_id").alias("text_class"))
    ids = ids.join(classes, ids["text_id"] == classes["node"], "left")
    least = ids.where("component IS NOT NULL").groupBy("component").agg(F.min("doc_id").alias("least"))
    ids = ids.join(least, "component", "left").withColumns({"doc_id": F.coalesce("least", "doc_id"), "text_class": F.coalesce("component", "text_class")})
    found = ids.select("digest", F.col("doc_id").alias("class_id"), "text_class")
    return rows.select("doc_id", "digest").join(found, "digest").select("doc_id", "digest", "class_id", "text_class")


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest id, with its own columns.

    A document without an id is kept only where no document of its class has one.
    """
    classes = near_duplicate_classes(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "digest")).alias("first")
    kept = saved(classes.groupBy("text_class").agg(first).select(F.col("first.doc_id").alias("_id"), F.col("first.digest").alias("_digest")))
    digest = F.md5(F.coalesce("text", F.lit("")))
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["_id"]) & (digest == kept["_digest"]), "left_semi")
    repeated = classes.groupBy("doc_id", "digest").count().where("count > 1").limit(1).count()
    return rows.dropDuplicates(["doc_id", "text"]) if repeated else rows
