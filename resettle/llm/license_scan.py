"""Licence notices in texts, found by the Dice coefficient of their word pairs with known notices.

Notices stand alone on a line or in a paragraph, or within a longer passage. For the latter, every word
like "licensed" is laid on the same word of each notice, and as many words as the notice has are compared.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, functions as F

MIN_DICE = 0.8

#: Notices by SPDX identifier, as projects and pages state them.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    (
        "Apache-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
]

#: Words of which every notice has one.
ANCHORS = ("licensed", "license", "permission", "permitted", "unencumbered")


def anchor(text: str) -> tuple[str, int, int]:
    """The first anchor of a notice, the number of words before it and the number of all words."""
    words = re.findall(r"[a-z0-9]+", text.lower())
    place = next(i for i, w in enumerate(words) if w in ANCHORS)
    return words[place], place, len(words)


def word_pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def pairs_in_order(words: Column) -> Column:
    """Neighbouring word pairs of a word array."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    return F.transform(firsts, lambda w, i: F.concat(w, F.lit(" "), F.get(words, i + 1)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence that a document names: the first passage that does, and the best likeness.

    Passages are the lines of a text, and its paragraphs of several lines for notices that are
    wrapped. Each is compared whole and around each of its anchors, where only the likeliest notice
    counts. Null and empty texts have none; rows repeated under one id count once; an empty table
    gives no rows.
    """
    templates = F.array(*[
        F.struct(
            F.lit(name).alias("license"), F.array(*map(F.lit, word_pairs(notice))).alias("pairs"),
            *[F.lit(v).alias(k) for k, v in zip(("anchor", "before", "length"), anchor(notice))],
        )
        for name, notice in NOTICES
    ])
    text = F.coalesce(F.col("text"), F.lit(""))
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: p.contains("\n"))
    passages = docs.select(F.col("doc_id"), F.posexplode(F.concat(F.split(text, "\n"), paragraphs)).alias("passage", "_passage"))
    passages = passages.where(F.lower("_passage").rlike("|".join(ANCHORS)))
    passages = passages.withColumn("_words", F.array_remove(F.split(F.lower("_passage"), "[^a-z0-9]+"), ""))
    passages = passages.withColumn("_pairs", pairs_in_order(F.col("_words")))
    anchors = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(*ANCHORS), i)), lambda i: i.isNotNull())
    # Place -1 stands for the whole passage.
    places = passages.where(F.size(anchors) > 0).withColumn("_at", F.explode(F.concat(F.array(F.lit(-1)), anchors)))
    places = places.withColumn("_anchor", F.when(F.col("_at") >= 0, F.get("_words", F.col("_at"))))
    places = places.withColumn("_whole", F.when(F.col("_at") < 0, F.array_distinct("_pairs"))).drop("_passage", "_words")

    def dice(pairs: Column, template: Column) -> Column:
        return 2.0 * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(pairs) + F.size(template["pairs"]))

    def alike(template: Column) -> Column:
        start = F.col("_at") - template["before"]
        end = start + template["length"] - 1
        around = F.array_distinct(F.slice("_pairs", F.greatest(start, F.lit(0)) + 1, F.greatest(end - F.greatest(start, F.lit(0)), F.lit(0))))
        possible = 2.0 * F.least(F.size("_whole"), F.size(template["pairs"])) >= MIN_DICE * (F.size("_whole") + F.size(template["pairs"]))
        likeness = F.when((F.col("_at") < 0) & possible, dice(F.col("_whole"), template)).when(F.col("_anchor") == template["anchor"], dice(around, template))
        return F.struct(F.coalesce(likeness, F.lit(0.0)).alias("dice"), template["license"].alias("license"))

    best = places.withColumn("_best", F.array_max(F.transform(templates, alike)))
    found = best.where(F.col("_best.dice") >= MIN_DICE).select("doc_id", "passage", "_best.license", "_best.dice")
    return found.groupBy("doc_id", "license").agg(F.min("passage").alias("passage"), F.max("dice").alias("dice"))
