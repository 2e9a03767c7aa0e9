"""Toxicity by two Kneser-Ney models of the letters in words, one for each class.

Each model predicts a letter from the four before it. Where a class has seen too little it falls back
on shorter contexts, whose continuation counts both classes share, so rare words weigh little. A text's
score compares both log-likelihoods, divided by its length, and adds what its clearly toxic words say on
their own, which a long text would dilute.

The models keep every n-gram. All words of the texts meet them once in a join, which gives each word its
log-likelihood ratio. The most frequent words then go to the tasks that read the texts; the others, which
no large number of texts can share, are joined to their texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from resettle.llm.batches import id_and_text, small_slices
from resettle.llm.components import saved

ORDER = 5
#: Runs of more letters are read as several words.
WORD = re.compile(r"\w{1,64}")
DISCOUNT = 0.75
#: N-grams that are broadcast at most to meet the words; above it both sides are shuffled.
BROADCAST_GRAMS = 500_000
#: Words whose ratios the scoring tasks hold, at most.
FREQUENT_WORDS = 500_000
#: Labels that are broadcast at most; above it they meet the texts by a shuffled join.
BROADCAST_LABELS = 5_000_000
#: Labelled documents that the score's scale is fitted to, about, at most.
SCALE_DOCS = 20_000
#: Log-likelihood ratios up to which a single word may say nothing on its own; training picks one.
CLEAR = (1.0, 2.0, 3.0, 4.0, 6.0)


def fold(doc_id: Column) -> Column:
    """Stable part of the documents, 0 to 4; part 0 is never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5, F.lit(0))


def word_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams that end at each letter and at the end of every word, and their number by word."""
    lengths = np.array([len(w) + 1 for w in words], dtype=np.int64)
    if not len(words):
        return np.zeros(0, f"U{ORDER}"), lengths
    padded = "".join(["\x01" * (ORDER - 1) + w + "\x02" for w in words])
    codes = np.frombuffer(padded.encode("utf-32-le"), dtype=np.uint32)
    windows = np.lib.stride_tricks.sliding_window_view(codes, ORDER)
    # Each earlier word puts as many windows that run into the next word before this one's.
    starts = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), lengths)
    return np.ascontiguousarray(windows[starts]).view(f"U{ORDER}").ravel(), lengths


def coded_words(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words of a batch, the number of each word in order, and the number of words by text."""
    words = [WORD.findall(t.lower()) for t in texts]
    coded = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), np.array([len(w) for w in words], dtype=np.int64)


def gram_counts(labelled: DataFrame) -> DataFrame:
    """How often toxic and ordinary texts hold each n-gram: ``gram``, ``toxic``, ``plain``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words, indices, sizes = coded_words(batch.column("text").to_pylist())
            toxic = np.repeat(batch.column("toxic").to_numpy(zero_copy_only=False), sizes) == 1
            grams, lengths = word_grams(words)
            distinct, place = np.unique(grams, return_inverse=True)
            columns = [pa.array(distinct.tolist(), pa.string())]
            for chosen in (toxic, ~toxic):
                times = np.repeat(np.bincount(indices[chosen], minlength=len(words)), lengths)
                columns.append(pa.array(np.bincount(place, times, len(distinct)).astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, ["gram", "toxic", "plain"])

    rows = labelled.select("toxic", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(count, "gram string, toxic long, plain long")
    return rows.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))


def shared_probabilities(grams: DataFrame) -> DataFrame:
    """Probability of each shorter n-gram's last letter, from both classes' continuation counts."""
    tail = lambda n: F.substring("gram", 2, n)
    levels = {ORDER: grams}
    for n in range(ORDER - 1, 0, -1):
        levels[n] = levels[n + 1].groupBy(tail(n).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    total = levels[1].agg(F.sum("n")).first()[0] or 1
    below = levels[1].select("gram", (F.col("n") / total).alias("p"))
    for n in range(2, ORDER):
        level = levels[n].select("gram", "n", F.substring("gram", 1, n - 1).alias("context"), tail(n - 1).alias("tail"))
        sums = level.groupBy("context").agg(F.sum("n").alias("sum"), F.count(F.lit(1)).alias("types"))
        p = (F.col("n") - DISCOUNT + DISCOUNT * F.col("types") * F.col("p")) / F.col("sum")
        below = level.join(sums, "context").join(below.toDF("tail", "p"), "tail").select("gram", p.alias("p"))
    return below


def likelihood_ratios(grams: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Log of toxic over ordinary probability for every seen n-gram, and for unseen ones by context."""
    rows = grams.withColumn("context", F.substring("gram", 1, ORDER - 1))
    seen = lambda c: F.count(F.when(F.col(c) > 0, 1))
    contexts = rows.groupBy("context").agg(
        F.sum("toxic").alias("toxic_sum"), seen("toxic").alias("toxic_types"), F.sum("plain").alias("plain_sum"), seen("plain").alias("plain_types")
    )
    rest = lambda c: F.when(F.col(f"{c}_sum") > 0, DISCOUNT * F.col(f"{c}_types") / F.col(f"{c}_sum")).otherwise(1.0)
    own = lambda c: F.when(F.col(c) > 0, (F.col(c) - DISCOUNT) / F.col(f"{c}_sum")).otherwise(0.0)
    contexts = contexts.withColumns({"toxic_rest": rest("toxic"), "plain_rest": rest("plain")})
    shared = shared_probabilities(grams).toDF("tail", "p")
    rows = rows.withColumn("tail", F.substring("gram", 2, ORDER - 1)).join(contexts, "context").join(shared, "tail")
    ratio = F.ln((own("toxic") + F.col("toxic_rest") * F.col("p")) / (own("plain") + F.col("plain_rest") * F.col("p")))
    return rows.select("gram", ratio.alias("ratio")), contexts.select("context", F.ln(F.col("toxic_rest") / F.col("plain_rest")).alias("rest"))


def word_ratios(docs: DataFrame, grams: DataFrame) -> DataFrame:
    """Every word of the texts with the number of its occurrences and its log-likelihood ratio: ``word``, ``n``, ``ratio``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_slices(batches):
            words, indices, _ = coded_words(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(np.bincount(indices, minlength=len(words)))], ["word", "n"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, lengths = word_grams(batch.column("word").to_pylist())
            owner = np.repeat(np.arange(batch.num_rows), lengths)
            columns = [batch.column("word").take(owner), batch.column("n").take(owner), pa.array(found.tolist(), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["word", "n", "gram"])

    words = id_and_text(docs).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    seen, unseen = likelihood_ratios(grams)
    if grams.count() <= BROADCAST_GRAMS:
        seen, unseen = F.broadcast(seen), F.broadcast(unseen)
    spelled = words.mapInArrow(spell, "word string, n long, gram string").withColumn("context", F.substring("gram", 1, ORDER - 1))
    joined = spelled.join(seen, "gram", "left").join(unseen, "context", "left")
    return joined.groupBy("word").agg(F.first("n").alias("n"), F.sum(F.coalesce("ratio", "rest", F.lit(0.0))).alias("ratio"))


def split_by_frequency(ratios: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """Frequent words, ``most`` at most, and all others; the bound is a power of two of occurrences."""
    power = F.floor(F.log2("n")).cast("int")
    room, least = most, 64
    for row in sorted(ratios.groupBy(power.alias("power")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["power"]
    return tuple(ratios.where(side).select("word", "ratio") for side in (power >= least, power < least))


def measure_texts(docs: DataFrame, grams: DataFrame, most: int = FREQUENT_WORDS) -> DataFrame:
    """Evidence of every whole text: ``doc_id``; ``ratio``, the log-likelihood ratio by letter; and for each
    bound in ``CLEAR``, ``clear_0`` and on, the log of what single words exceed it by.

    A text without words has 0 for all. The result doesn't depend on ``most``, the number of words that tasks hold.
    """
    frequent, others = split_by_frequency(saved(word_ratios(docs, grams)), most)
    held = frequent.toArrow()
    shipped = docs.sparkSession.sparkContext.broadcast(dict(zip(held["word"].to_pylist(), held["ratio"].to_pylist())))
    sums = ["ratio", *[f"clear_{i}" for i in range(len(CLEAR))]]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shipped.value
        for batch in small_slices(batches):
            texts = batch.column("text").to_pylist()
            words, indices, sizes = coded_words(texts)
            text = np.repeat(np.arange(len(texts)), sizes)
            of_word = np.array([known.get(w, np.nan) for w in words], dtype=np.float64)
            letters = np.bincount(text, np.array([len(w) + 1 for w in words], dtype=np.int64)[indices], len(texts))
            rare: list[list[str]] = [[] for _ in texts]
            for place in np.flatnonzero(np.isnan(of_word)[indices]):
                rare[text[place]].append(words[indices[place]])
            of_word = np.nan_to_num(of_word)
            added = [np.bincount(text, v[indices], len(texts)) for v in (of_word, *[np.maximum(of_word - c, 0) for c in CLEAR])]
            digests = [hashlib.blake2b(t.encode(), digest_size=16).digest() if r else None for t, r in zip(texts, rare)]
            columns = [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(rare, pa.list_(pa.string())), pa.array(letters.astype(np.float64)), *[pa.array(a.astype(np.float64)) for a in added]]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "rare", "letters", *sums])

    schema = "doc_id long, digest binary, rare array<string>, letters double, " + ", ".join(f"{c} double" for c in sums)
    found = saved(id_and_text(docs).mapInArrow(add, schema))
    rare = found.where("digest IS NOT NULL").dropDuplicates(["digest"]).select("digest", F.explode("rare").alias("word"))
    over = [F.sum(F.greatest(F.col("ratio") - c, F.lit(0.0))).alias(f"rare_clear_{i}") for i, c in enumerate(CLEAR)]
    rest = rare.join(others, "word").groupBy("digest").agg(F.sum("ratio").alias("rare_ratio"), *over)
    whole = found.join(rest, "digest", "left")
    total = lambda c: F.col(c) + F.coalesce(f"rare_{c}", F.lit(0.0))
    return whole.select("doc_id", (total("ratio") / F.greatest("letters", F.lit(1.0))).alias("ratio"), *[F.log1p(total(c)).alias(c) for c in sums[1:]])


def fit_scale(measures: np.ndarray, labels: np.ndarray) -> tuple[tuple[float, ...], float]:
    """Weights and constant of a logistic score with both classes at equal weight, by Newton's steps, and its mean loss."""
    weight = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    spread = np.where(measures.std(axis=0) > 0, measures.std(axis=0), 1.0)
    x = np.column_stack([measures / spread, np.ones(len(measures))])
    beta = np.zeros(x.shape[1])
    chance = lambda: 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
    for _ in range(50):
        p = chance()
        slope = x.T @ (weight * (labels - p)) - 0.1 * beta
        beta += np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta)), slope)
    loss = -(weight * np.log(np.where(labels == 1, chance(), 1 - chance()))).mean()
    return tuple((beta / np.append(spread, 1.0)).tolist()), float(loss)


def fitted_score(measured: DataFrame, known: DataFrame) -> Column:
    """The score from 0 to 1 over the columns of ``measured``, with the bound for clear words that fits ``known`` best."""
    every = max(1, -(-known.count() // SCALE_DOCS))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    rows = measured.join(chosen, "doc_id").toPandas()
    labels = rows["toxic"].to_numpy()
    column, (a, b, c) = "clear_0", (1.0, 0.0, 0.0)
    if len(set(labels.tolist())) == 2:
        fits = {name: fit_scale(rows[["ratio", name]].to_numpy(), labels) for name in rows if name.startswith("clear_")}
        column = min(fits, key=lambda name: fits[name][1])
        a, b, c = fits[column][0]
    return 1 / (1 + F.exp(-(a * F.col("ratio") + b * F.col(column) + c)))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: whether it was held out from training, its score, and 1 from a half on.

    Three of the five parts of the labelled documents are counted whole, and the score's scale is fitted
    to a fourth. Null and empty texts get the score of a text without evidence. Rows without an id count
    as held out; repeated rows stay; an empty table gives no rows.
    """
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).where(fold(F.col("doc_id")) > 0)
    counted = known.where(fold(F.col("doc_id")) < 4)
    if known.count() <= BROADCAST_LABELS:
        counted = F.broadcast(counted)
    measured = saved(measure_texts(docs, saved(gram_counts(docs.select("doc_id", "text").join(counted, "doc_id")))))
    scored = measured.withColumn("score", fitted_score(measured, known.where(fold(F.col("doc_id")) == 4)))
    return scored.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
