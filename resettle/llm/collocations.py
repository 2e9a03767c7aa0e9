"""Phrases of two to four words that occur together more often than their parts suggest, by language.

Texts are first written as numbers of the words in their own slice. Words that are frequent enough for a
phrase get numbers that hold for all slices, and each slice gets those of its own words, so no task needs
the whole vocabulary. Every slice counts its phrases in counting quotient filters, one for each part of the
range of keys, and the filters of a part are merged across all slices. A frequent phrase has frequent parts
only, so the phrases left after that hold all counts that the scores need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from resettle.llm import quotient_filter as cqf
from resettle.llm.batches import small_slices
from resettle.llm.tables import written

#: Words of the longest phrases.
LONGEST = 4
#: Occurrences that a phrase needs.
MIN_COUNT = 30
#: Phrases listed for each language.
TOP_PHRASES = 2000
#: Percentage of a phrase's occurrences within one longer phrase from which on it is left out.
WITHIN = 80
#: Score of a phrase whose parts occur nowhere else.
SCALE = 1_000_000
#: Words of text for each part of the range of keys.
WORDS_PER_PART = 4_000_000
#: Counted phrases that wait to be merged.
WAITING = 2_000_000
#: Counted phrases that are read from small filters together.
UNPACKED = 500_000
#: Parts in which the phrases of one language are ranked before their best are ranked together.
RANKED_PARTS = 64

#: Small letters for capitals; a byte that no UTF-8 text has for each character that ends a piece.
BREAK = 0xFF
PIECES = bytes(BREAK if chr(b) in ".,;:!?\n\v\f\r" else ord(chr(b).lower()) if b < 128 else b for b in range(256))
SPACED_BREAK = bytes([ord(" "), BREAK, ord(" ")])


def split_words(text: bytes) -> list[bytes]:
    """Words in small letters, with ``BREAK`` between pieces; only blanks and tabs part words."""
    return text.translate(PIECES).replace(SPACED_BREAK[1:2], SPACED_BREAK).split()


def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each slice of texts as numbers of its own words from 1 on, 0 between pieces, with these words and their counts."""
    first = TaskContext.get().partitionId() << 32
    for number, batch in enumerate(small_slices(batches)):
        langs = batch.column("lang").dictionary_encode()
        of_text = langs.indices.to_numpy()
        texts = np.array(batch.column("text").to_pylist(), dtype=object)
        numbers, words, counts, word_langs = [], [], [], []
        known = 1
        for i, lang in enumerate(langs.dictionary.to_pylist()):
            # The first entry gives the break the number 0.
            split = split_words(SPACED_BREAK[1:] + SPACED_BREAK.join(texts[of_text == i]))
            coded = pa.array(split, pa.binary()).dictionary_encode()
            own = coded.indices.to_numpy()[1:].astype(np.int32)
            numbers.append(np.append(np.where(own > 0, own + np.int32(known - 1), 0), 0).astype(np.int32))
            words.append(coded.dictionary[1:])
            counts.append(np.bincount(own, minlength=len(coded.dictionary))[1:])
            word_langs += [lang] * len(words[-1])
            known += len(words[-1])
        lists = [pa.concat_arrays(words), pa.array(word_langs, pa.string()), pa.array(np.concatenate(counts), pa.int64())]
        columns = [pa.array([first + number]), pa.array([np.concatenate(numbers).tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(
            columns + [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in lists],
            ["slice", "numbers", "words", "langs", "counts"],
        )


def numbered(words: DataFrame) -> DataFrame:
    """The rows with numbers ``id`` from 1 on without gaps; one count for each partition passes the driver."""
    placed = written(words.withColumn("place", F.monotonically_increasing_id()))
    sizes = placed.groupBy(F.shiftright("place", 33).alias("part")).count().collect()
    starts, start = [], 1
    for part, size in sorted(sizes):
        starts.append((part, start))
        start += size
    firsts = words.sparkSession.createDataFrame(starts, "part long, first long")
    placed = placed.withColumn("part", F.shiftright("place", 33)).join(F.broadcast(firsts), "part")
    return placed.withColumn("id", F.col("first") + F.col("place") % (1 << 33)).drop("part", "place", "first")


def phrase_keys(ids: np.ndarray, size: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of ``size`` words as keys: their word numbers of ``bits`` bits side by side, in two halves.

    ``ids`` is 0 where no phrase may pass. ``bits`` is even, so each half has a whole number of bits.
    """
    n = max(0, len(ids) - size + 1)
    whole = np.ones(n, dtype=bool)
    for i in range(size):
        whole &= ids[i : i + n] > 0
    starts = np.flatnonzero(whole)
    return join_words([ids[starts + i] for i in range(size)], bits)


def join_words(words: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    high = np.zeros(len(words[0]), dtype=np.uint64)
    low = np.zeros(len(words[0]), dtype=np.uint64)
    half = len(words) * bits // 2
    for i, word in enumerate(words):
        above = (len(words) - 1 - i) * bits
        low |= (word << np.uint64(above) if above < 64 else np.uint64(0)) & cqf.mask(half)
        high |= word << np.uint64(above - half) if above >= half else word >> np.uint64(half - above)
    return high, low


def part_words(high: np.ndarray, low: np.ndarray, size: int, bits: int) -> list[np.ndarray]:
    """The word numbers that ``join_words`` joined."""
    half = size * bits // 2
    words = []
    for i in range(size):
        above = (size - 1 - i) * bits
        if above >= half:
            word = high >> np.uint64(above - half)
        else:
            word = high << np.uint64(half - above) | low >> np.uint64(above) if half - above < bits else low >> np.uint64(above)
        words.append(word & cqf.mask(bits))
    return words


FILTER = "size int, part long, n int, quotient_bits int, runs binary, high binary, low binary, times binary, large binary"


def count_phrases(slices: DataFrame, bits: int, part_bits: int, min_count: int) -> DataFrame:
    """Phrases of ``slices (numbers, places, ids)`` with at least ``min_count`` occurrences: ``ids, a``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                numbers, places, ids = (batch.column(c)[row] for c in ("numbers", "places", "ids"))
                numbers = np.frombuffer(numbers.as_buffer(), dtype=np.int32)
                known = np.zeros(numbers.max(initial=0) + 1, dtype=np.uint64)
                known[places.values.to_numpy()] = ids.values.to_numpy()
                words = known[numbers]
                for size in range(2, LONGEST + 1):
                    half = size * bits // 2
                    counts = cqf.counted(*cqf.scatter(*phrase_keys(words, size, bits), half))
                    filters = cqf.pack_parts(counts, half, part_bits)
                    if filters.num_rows:
                        sizes = pa.array(np.full(filters.num_rows, size, dtype=np.int32))
                        yield pa.RecordBatch.from_arrays([sizes, *filters.columns], ["size", *filters.schema.names])

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, part = (k.as_py() for k in key)
        half = size * bits // 2
        none = np.zeros(0, dtype=np.uint64)
        total, waiting, n = (none, none, np.zeros(0, dtype=np.int64)), [], 0
        for batch in batches:
            # Many small filters are read together, up to a bounded number of keys.
            ends = np.flatnonzero(np.diff(np.cumsum(batch.column("n").to_numpy(), dtype=np.int64) // UNPACKED, append=-1)) + 1
            for start, end in zip([0, *ends], ends):
                waiting.append(cqf.unpack_part(batch.slice(start, end - start), half, part_bits, part))
                n += len(waiting[-1][0])
                if n > max(WAITING, len(total[0])):
                    total, waiting, n = cqf.merged([total, *waiting]), [], 0
        high, low, times = cqf.merged([total, *waiting])
        often = times >= min_count
        words = np.stack(part_words(*cqf.gather(high[often], low[often], half), size, bits), axis=1).astype(np.int64)
        offsets = pa.array(np.arange(len(words) + 1) * size, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(offsets, pa.array(words.ravel())), pa.array(times[often])], ["ids", "a"])

    return slices.mapInArrow(count, FILTER).groupBy("size", "part").applyInArrow(merge, "ids array<long>, a long")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP_PHRASES) -> DataFrame:
    """The best phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts at its weakest cut, ``n`` all words of the language. The
    score is twice ``SCALE`` times ``a / (l + r)``, rounded down, for the cut where that is lowest, the first
    such on ties. A phrase with ``WITHIN`` percent of its occurrences in one longer phrase is left out.

    Phrases don't pass the characters ``.,;:!?`` or ends of lines; A to Z count as small letters. A null
    ``lang`` is read as ``und``, a null text as empty. Repeated rows count each, ties are ordered by
    phrase, and an empty table gives no rows.
    """
    rows = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    slices = written(rows.mapInArrow(number_words, "slice long, numbers binary, words array<binary>, langs array<string>, counts array<long>"))
    listed = slices.select("slice", F.posexplode(F.arrays_zip("langs", "words", "counts")).alias("place", "entry"))
    listed = listed.select("slice", (F.col("place") + 1).alias("place"), F.col("entry.langs").alias("lang"), F.col("entry.words").alias("word"), F.col("entry.counts").alias("times"))
    words = written(listed.groupBy("lang", "word").agg(F.sum("times").alias("times")))
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    frequent = written(numbered(words.where(F.col("times") >= min_count)))
    largest = frequent.agg(F.max("id")).first()[0] or 1
    bits = largest.bit_length() + largest.bit_length() % 2

    own = listed.join(frequent.select("lang", "word", "id"), ["lang", "word"]).groupBy("slice")
    own = own.agg(F.collect_list(F.struct("place", "id")).alias("own"))
    own = own.select("slice", F.col("own.place").alias("places"), F.col("own.id").alias("ids"))
    part_bits = min(bits - 1, (n_words // WORDS_PER_PART).bit_length())
    phrases = written(count_phrases(slices.select("slice", "numbers").join(own, "slice").drop("slice"), bits, part_bits, min_count))

    # Every word sequence that a score may need, phrases and single words.
    parts = phrases.select("ids", "a").union(frequent.select(F.array("id"), "times"))
    cut = F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")
    cuts = phrases.select("ids", "a", cut).withColumns({"left": F.expr("slice(ids, 1, k)"), "right": F.expr("slice(ids, k + 1, size(ids))")})
    cuts = cuts.join(parts.toDF("left", "l"), "left").join(parts.toDF("right", "r"), "right")
    score = F.expr(f"CAST({2 * SCALE} * CAST(a AS DECIMAL(19, 0)) AS DECIMAL(28, 0)) div CAST(l + r AS DECIMAL(20, 0))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("weakest")
    scored = cuts.groupBy("ids", "a").agg(weakest)

    inner = F.expr("flatten(transform(sequence(2, size(ids) - 1), m -> transform(sequence(1, size(ids) - m + 1), i -> slice(ids, i, m))))")
    longer = phrases.where("size(ids) > 2").select(F.explode(inner).alias("ids"), F.col("a").alias("longer"))
    longer = longer.groupBy("ids").agg(F.max("longer").alias("longer"))
    scored = scored.join(longer, "ids", "left").where(F.expr(f"longer IS NULL OR longer * 100 < a * {WITHIN}"))

    # The words of a phrase come back one position at a time.
    named = scored.select("ids", "a", "weakest.*").withColumn("phrase", F.array().cast("array<string>"))
    names = frequent.select("id", F.col("word").cast("string").alias("word"), F.col("lang").alias("of"))
    named = named.join(names.withColumnRenamed("of", "lang"), F.get("ids", F.lit(0)) == F.col("id")).withColumn("phrase", F.array("word")).drop("id", "word")
    for i in range(1, LONGEST):
        named = named.join(names.drop("of"), F.get("ids", F.lit(i)) == F.col("id"), "left")
        named = named.withColumn("phrase", F.array_append("phrase", F.col("word"))).drop("id", "word")
    named = named.withColumn("phrase", F.array_join("phrase", " "))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))).orderBy(*order)
    best = named.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
