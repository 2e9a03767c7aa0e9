"""Quality rules: how far a document's characters and common words are from ordinary text.

Each document gets two histograms, of character classes and of its language's commonest words. Their
Jensen-Shannon distances to references decide, once a document is long enough to have a shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: Documents with fewer words fail; histograms say little about them.
MIN_WORDS = 50
#: Distances go from 0 (the same shares) to 0.83 (nothing in common). Text fails beyond the first bound
#: on its characters alone, beyond the other two together.
FAR_CLASS_DISTANCE = 0.21
CLASS_DISTANCE = 0.13
WORD_DISTANCE = 0.20

#: Usual shares of characters: small letters, capitals, digits, spaces, sentence marks, other marks.
CLASS_SHARES = [0.795, 0.025, 0.004, 0.155, 0.020, 0.001]

#: Usual shares of the commonest words, in percent of all words, by language.
COMMON_WORDS = {
    "en": {"the": 6.0, "of": 3.0, "and": 2.8, "to": 2.5, "a": 2.2, "in": 2.0, "is": 1.1, "that": 1.0, "for": 0.9, "it": 0.9, "was": 0.8, "on": 0.7, "with": 0.7, "as": 0.7, "be": 0.6, "by": 0.5, "are": 0.5, "this": 0.5, "or": 0.4, "from": 0.4},
    "de": {"der": 3.3, "die": 3.2, "und": 2.8, "in": 1.9, "den": 1.3, "von": 1.2, "zu": 1.1, "das": 1.1, "mit": 1.0, "sich": 0.9, "des": 0.9, "auf": 0.9, "für": 0.8, "ist": 0.8, "im": 0.8, "dem": 0.7, "nicht": 0.7, "ein": 0.7, "eine": 0.6, "als": 0.6},
    "fr": {"de": 4.5, "la": 2.8, "le": 2.2, "et": 2.2, "les": 1.9, "des": 1.7, "en": 1.5, "un": 1.1, "du": 1.1, "une": 1.0, "que": 0.9, "est": 0.9, "pour": 0.8, "qui": 0.8, "dans": 0.8, "au": 0.6, "par": 0.6, "sur": 0.6, "pas": 0.5, "avec": 0.4},
    "es": {"de": 5.5, "la": 3.7, "que": 2.9, "el": 2.8, "en": 2.6, "y": 2.5, "a": 1.9, "los": 1.7, "del": 1.2, "se": 1.2, "las": 1.1, "por": 1.0, "un": 0.9, "para": 0.8, "con": 0.8, "una": 0.7, "su": 0.6, "no": 0.6, "al": 0.5, "es": 0.5},
}


def divergence_part(p: Column, q: Column) -> Column:
    """What one bin adds to the Jensen-Shannon divergence; an empty bin counts for the other side alone."""
    both = p + q
    side = lambda x: F.when(x > 0, x / 2 * F.ln(2 * x / both)).otherwise(0.0)
    return side(p) + side(q)


def class_distance(counts: list[Column], total: Column) -> Column:
    """Distance of a document's character classes from ``CLASS_SHARES``."""
    parts = [divergence_part(c / total, F.lit(q)) for c, q in zip(counts, CLASS_SHARES)]
    return F.sqrt(F.greatest(sum(parts[1:], parts[0]), F.lit(0.0)))


def word_distance(counts: Column, n_words: Column, language: str) -> Column:
    """Distance of a document's common words from one language's; ``counts`` has a word and its count each.

    All words beyond the language's own list share one bin.
    """
    shares = {word: percent / 100 for word, percent in COMMON_WORDS[language].items()}
    table = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    absent = F.log(F.lit(2.0)) / 2
    own = F.filter(counts, lambda c: c["word"].isin(*shares))
    seen = F.aggregate(
        own, F.lit(0.0),
        lambda sum_, c: sum_ + divergence_part(c["count"] / n_words, F.element_at(table, c["word"])) - F.element_at(table, c["word"]) * absent,
    )
    common = F.aggregate(own, F.lit(0).cast("long"), lambda sum_, c: sum_ + c["count"])
    rest = divergence_part((n_words - common) / n_words, F.lit(1 - sum(shares.values())))
    return F.sqrt(F.greatest(seen + absent * sum(shares.values()) + rest, F.lit(0.0)))


def repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``_n_repeat_words``: words in three-word windows that occur twice or more in ``_words``.

    A window is one long, with the high bits of its hash and its position below them. Sorted, equal
    windows are neighbours, so a long text costs a sort and not a comparison of all pairs.
    """
    out = docs.withColumn("_high", F.expr("-shiftleft(1L, CAST(ceil(log2(_n_words + 1.0D)) AS int))"))
    out = out.withColumn("_keys", F.expr("""
        sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)),
            (w, i) -> (xxhash64(w, get(_words, i + 1), get(_words, i + 2)) & _high) | i))
    """))
    out = out.withColumn("_repeats", F.expr("""
        transform(filter(_keys, (k, i) -> (k ^ get(_keys, i + 1)) & _high = 0 OR (k ^ get(_keys, i - 1)) & _high = 0),
            k -> k & ~_high)
    """))
    touched = "array_distinct(concat(_repeats, transform(_repeats, p -> p + 1), transform(_repeats, p -> p + 2)))"
    return out.withColumn("_n_repeat_words", F.expr(f"CAST(size({touched}) AS bigint)"))


def measured(docs: DataFrame) -> DataFrame:
    """Add the measures and distances of every text, in columns that start with ``_``."""
    common = sorted({word for words in COMMON_WORDS.values() for word in words})
    length = lambda c: F.char_length(c).cast("long")
    without = lambda c, pattern: length(c) - length(F.regexp_replace(c, pattern, ""))
    out = docs.withColumn("_text", F.coalesce("text", F.lit("")))
    out = out.withColumn("_words", F.array_remove(F.split("_text", SPACE), ""))
    out = out.withColumn("_n_words", F.size("_words").cast("long"))
    out = repeated_words(out)
    out = out.withColumns({
        "_word_chars": length(F.array_join("_words", "")),
        # All but small letters and spaces: a short string for the finer counts.
        "_rare": F.regexp_replace("_text", r"[\p{Ll}\p{Lo}\s]+", ""),
        "_lines": F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "_common": F.filter("_words", lambda w: w.isin(common)),
    })
    out = out.withColumns({
        "_n_symbols": length("_rare") - length(F.translate("_rare", SYMBOLS, "")),
        "_n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_capitals": without(F.col("_rare"), r"\p{Lu}+"),
        "_digits": without(F.col("_rare"), r"\p{N}+"),
        "_stops": without(F.col("_rare"), r"[.,;:'\"()-]+"),
        "_marks": length("_rare"),
        "_chars": length("_text"),
        "_distinct_common": F.array_distinct("_common"),
    })
    counts = F.transform("_distinct_common", lambda w: F.struct(w.alias("word"), (F.size("_common") - F.size(F.array_remove("_common", w))).alias("count")))
    out = out.withColumns({
        "_counts": counts,
        "_spaces": F.col("_chars") - F.col("_word_chars"),
        "_small": F.col("_word_chars") - F.col("_marks"),
        "_others": F.col("_marks") - F.col("_capitals") - F.col("_digits") - F.col("_stops"),
    })
    classes = [F.col(c) for c in ("_small", "_capitals", "_digits", "_spaces", "_stops", "_others")]
    n_words = F.greatest(F.col("_n_words"), F.lit(1))
    return out.withColumns({
        "_class_distance": class_distance(classes, F.greatest("_chars", F.lit(1))),
        "_word_distance": F.least(*[word_distance(F.col("_counts"), n_words, language) for language in COMMON_WORDS]),
    })


def verdicts() -> tuple[Column, Column]:
    """Whether a measured text fails for its length or repetition, and whether it passes altogether."""
    failed = (F.col("_n_words") < MIN_WORDS) | (100 * F.col("_n_repeat_words") > 50 * F.col("_n_words"))
    odd = (F.col("_class_distance") > CLASS_DISTANCE) & (F.col("_word_distance") > WORD_DISTANCE)
    return failed, ~failed & ~odd & (F.col("_class_distance") <= FAR_CLASS_DISTANCE)


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measures and verdict of every document.

    ``base_failed`` marks texts that are short or mostly repeat themselves. The others are kept if
    their distances stay within the bounds. Null and empty texts have no words and fail; repeated
    rows stay; an empty table gives no rows. Write the result before filtering it, or use
    ``keep_good``: the optimizer would copy all measures into a filter, which takes very long to plan.
    """
    failed, kept = verdicts()
    return measured(docs.select("doc_id", "text")).select(
        "doc_id",
        *[F.col(f"_{c}").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed.alias("base_failed"),
        kept.alias("kept"),
        F.col("_class_distance").alias("class_distance"),
        F.col("_word_distance").alias("word_distance"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns as they were."""
    given = docs.select(F.struct(*docs.columns).alias("_row"), F.col("text"))
    # The row number keeps the optimizer from moving the filter below the measures, which would copy them into it.
    judged = measured(given).select("_row", verdicts()[1].alias("_kept"), F.monotonically_increasing_id().alias("_n"))
    return judged.where("_kept AND _n >= 0").select("_row.*")
