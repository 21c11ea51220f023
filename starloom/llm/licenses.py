"""Licence notices in documents, on one line or wrapped over several.

A logistic regression over the words and word pairs of a passage names the licence family or `none`. It learns from
known notices and from ordinary passages, some of which speak of licences without granting one. A named family is
only reported if the passage also covers enough of one of the family's notices. Passages are lines and runs of
neighbouring lines, so that a wrapped notice is seen whole, also among prose.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NONE = "none"

#: Short notices by which files and pages name their licence, by family.
NOTICES: dict[str, tuple[str, ...]] = {
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "SPDX-License-Identifier: MIT",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ),
    "LGPL": (
        "This library is licensed under the GNU Lesser General Public License, version 2.1.",
        "SPDX-License-Identifier: LGPL-2.1-only",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}

#: Sentences that use the same words and grant nothing.
ORDINARY: tuple[str, ...] = (
    "The driver had to show a license and the terms of the insurance.",
    "A public hearing on the new fishing license was held in general session.",
    "This work is the third version of the report, and it is free of charge.",
    "The software is used by any person who wants a copy of the source.",
    "Apache is the name of several peoples of the Southwest and of a web server.",
    "She studied at MIT and released her first album under her own name.",
    "Creative work is common in the public schools of the city.",
    "The mozilla foundation published a form with conditions for the international meeting.",
    "The library is open to the general public, version or no version of the timetable.",
    "Permission to park in front of the library is granted for a week.",
    "He may use this file or the other one, with or without a password.",
    "Terms and conditions were discussed at length, and the binary choice was rejected.",
    "The licence fee pays for public radio in the country.",
    "",
)


def _plain_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _words(text: Column) -> Column:
    return F.split(F.lower(text), "[^a-z0-9]+")


def _terms(text: Column) -> Column:
    """Words and pairs of neighbouring words, each once."""
    words = F.filter(_words(text), lambda w: w != "")
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.array_union(words, F.filter(pairs, lambda p: p.contains(" ")))


@dataclass
class LicenseModel:
    """terms has a row per term: its weight for each class, and the notices it stands in."""

    classes: list[str]
    bias: list[float]
    terms: DataFrame
    notices: list[str]
    ordinary: list[str]

    def telling(self, least_overlap: float) -> list[str]:
        """Words so chosen that a text without any of them covers less than that of every notice.

        Words of many notices come first, numbers and words of ordinary passages last, the longer ones before the
        shorter, so that few texts hold any.
        """
        often = Counter(w for notice in self.notices for w in set(_plain_words(notice)))
        chosen, common = set(), {w for text in self.ordinary for w in _plain_words(text)}
        for notice in self.notices:
            words = _plain_words(notice)
            terms, lost = {(w,) for w in words} | set(zip(words, words[1:])), set()
            for word in sorted(set(words), key=lambda w: (1, -len(w), w) if w in common or w.isdigit() else (0, -often[w], -len(w), w)):
                if len(terms) - sum(not lost.isdisjoint(t) for t in terms) < least_overlap * len(terms):
                    break
                lost.add(word)
            chosen |= lost
        return sorted(chosen)


def train_license_model(spark: SparkSession, notices: dict[str, tuple[str, ...]] = NOTICES, ordinary: tuple[str, ...] = ORDINARY) -> LicenseModel:
    """Fit the classifier; notices are also learned with a copyright line and inside a sentence.

    The probability of `none` is calibrated by its weight: ordinary paragraphs count as many times as all notices
    together, and a paragraph without any known term is `none` by the bias alone.
    """
    classes = [NONE, *notices]
    frames = ("{}", "Copyright 2020 the authors. {}", "{} See the file for details.")
    known = [(float(classes.index(family)), frame.format(text)) for family, texts in notices.items() for text in texts for frame in frames]
    usual = [(0.0, frame.format(text)) for text in ordinary for frame in frames]
    rows = [(label, text, 1.0) for label, text in known] + [(label, text, len(known) / len(usual)) for label, text in usual]
    labelled = spark.createDataFrame(rows, "label double, text string, weight double").coalesce(1).withColumn("terms", _terms(F.col("text"))).cache()
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=2).fit(labelled)
    fitted = LogisticRegression(family="multinomial", weightCol="weight", regParam=2e-3, elasticNetParam=0.5, standardization=False, maxIter=60).fit(vectors.transform(labelled))
    labelled.unpersist()
    weights = fitted.coefficientMatrix.toArray().T.tolist()
    table = spark.createDataFrame([(t, w) for t, w in zip(vectors.vocabulary, weights)], "term string, weights array<double>")
    texts = spark.createDataFrame([(f, i, t) for f, ts in notices.items() for i, t in enumerate(ts)], "family string, notice int, text string")
    stated = texts.withColumn("terms", _terms(F.col("text"))).select("family", "notice", F.size("terms").alias("size"), F.explode("terms").alias("term"))
    places = stated.groupBy("term").agg(F.collect_list(F.struct("family", "notice", "size")).alias("notices"))
    bias = fitted.interceptVector.toArray().tolist()
    return LicenseModel(classes, bias, table.join(places, "term", "full"), [t for ts in notices.values() for t in ts], list(ordinary))


def _passages(docs: DataFrame, longest: int) -> DataFrame:
    """(doc_id, paragraph, last, text): every run of lines, from line `paragraph` to line `last`, that a notice can fill.

    Runs hold no line without a word, and at most `longest` words between their first and last line.
    """
    lines = docs.select("doc_id", F.split("text", r"\r?\n").alias("lines"))
    lines = lines.withColumn("words", F.transform("lines", lambda t: F.size(F.filter(_words(t), lambda w: w != ""))))

    def fits(first: Column, last: Column) -> Column:
        inner = F.slice("words", first + 2, F.greatest(last - first - 1, F.lit(0)))
        ends = (F.get("words", first) > 0) & (F.get("words", last) > 0)
        return (first == last) | (ends & ~F.exists(inner, lambda n: n == 0) & (F.aggregate(inner, F.lit(0), lambda a, n: a + n) <= longest))

    def runs(first: Column) -> Column:
        lasts = F.sequence(first, F.least(first + longest + 1, F.size("lines") - 1))
        return F.transform(F.filter(lasts, lambda last: fits(first, last)), lambda last: F.struct(first.alias("paragraph"), last.alias("last"), F.array_join(F.slice("lines", first + 1, last - first + 1), "\n").alias("text")))

    return lines.select("doc_id", F.explode(F.flatten(F.transform(F.sequence(F.lit(0), F.size("lines") - 1), runs))).alias("run")).select("doc_id", "run.*")


def find_licenses(docs: DataFrame, model: LicenseModel, least_probability: float = 0.5, least_overlap: float = 0.6) -> DataFrame:
    """(doc_id, paragraph, family, probability, overlap, text) of each licence notice.

    paragraph: the line, from 0, on which the notice begins; text: its line or lines. overlap: share of a known
    notice's words and word pairs that they hold. Of passages that share a line the one with the largest overlap is
    taken, and the shortest of equals. Null and empty texts have no notices.
    """
    telling = F.array(*map(F.lit, model.telling(least_overlap))).cast("array<string>")
    may_hold = F.arrays_overlap(_words(F.col("text")), telling)
    lines = _passages(docs.where(may_hold), max((len(_plain_words(n)) for n in model.notices), default=0)).where(may_hold)
    passage = ["doc_id", "paragraph", "last"]
    # The terms of all notices are a small table, whatever the documents hold.
    found = lines.select(*passage, F.explode(_terms(F.col("text"))).alias("term")).join(F.broadcast(model.terms), "term")
    sums = [F.sum(F.coalesce(F.col("weights")[i], F.lit(0.0))).alias(f"w{i}") for i in range(len(model.classes))]
    scores = found.groupBy(*passage).agg(*sums)
    odds = F.array(*[F.struct((F.col(f"w{i}") + b).alias("odds"), F.lit(c).alias("family")) for i, (c, b) in enumerate(zip(model.classes, model.bias))])
    named = (
        scores.select(*passage, odds.alias("odds")).withColumn("best", F.array_max("odds"))
        .withColumn("probability", 1 / F.aggregate("odds", F.lit(0.0), lambda s, o: s + F.exp(o["odds"] - F.col("best.odds"))))
        .where((F.col("best.family") != NONE) & (F.col("probability") >= least_probability))
        .select(*passage, F.col("best.family").alias("family"), "probability")
    )
    # Compare what was named with the family's notices.
    likely = lines.join(named, passage)
    shared = likely.withColumn("term", F.explode(_terms(F.col("text")))).join(F.broadcast(model.terms.select("term", F.explode("notices").alias("of"))), "term")
    shared = shared.where("family = of.family").groupBy(*passage, "family", "probability", "text", "of").agg((F.count("*") / F.first("of.size")).alias("overlap"))
    closest = shared.groupBy(*passage, "family", "probability", "text").agg(F.max("overlap").alias("overlap")).where(F.col("overlap") >= least_overlap)
    # The best passage first, then those that share no line with one taken before.
    rank = F.struct((-F.col("overlap")).alias("missing"), (F.col("last") - F.col("paragraph")).alias("more"), "paragraph", "last", "family", "probability", "overlap", "text")
    ranked = closest.groupBy("doc_id").agg(F.sort_array(F.collect_list(rank)).alias("found"))

    def take(taken: Column, one: Column) -> Column:
        shares = F.exists(taken, lambda t: (t["paragraph"] <= one["last"]) & (t["last"] >= one["paragraph"]))
        return F.when(shares, taken).otherwise(F.concat(taken, F.array(one)))

    best = F.aggregate("found", F.filter("found", lambda _: F.lit(False)), take)
    return ranked.select("doc_id", F.explode(best).alias("n")).select("doc_id", *[f"n.{c}" for c in ("paragraph", "family", "probability", "overlap", "text")])
