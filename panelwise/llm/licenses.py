"""Find license notices in documents by an exact set-similarity join with known notices.

A text block holds a notice when it has at least ``threshold`` of the notice's distinct
words close together: within :data:`SPREAD` times the notice's length.  Blocks are
overlapping runs of words; line ends don't matter, since notices are mostly wrapped.
Comparing every block with every notice is
avoided by the usual filters of such joins.  Words are ordered by how rare they are in the corpus.
A block that reaches the threshold must share one of the notice's few rarest words
(prefix filter), must have enough words at all (length filter), and the places of a
shared word in both ordered lists bound how many more words can be shared
(positional filter).  The blocks that remain are verified by counting.

Fixed phrases that name a license are searched besides, as consecutive words.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower case.
Defined results: a missing text has no words; a row that occurs twice is reported
twice; a row without an id is reported like any other; an empty table gives an empty
result; input columns named like an output column are replaced by it.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwise.llm.frames import unpacked, whole_row

APART = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WORD = "[^ ]+"
SPREAD = 2  # leaves room for inserted words, such as a comment mark at the start of each line

# Phrases that name a license, and the license's label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Usual notices of public licenses, each with the license's label.
NOTICES = {
    "released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache-2",
    "licensed under CC BY-NC": "cc-by-nc",
    "licensed under a Creative Commons Attribution-NonCommercial License": "cc-by-nc",
    "licensed under a Creative Commons Attribution-ShareAlike License": "cc-by-sa",
    "licensed under the GNU General Public License": "gpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}


def _plain(text: str) -> Column:
    """The text with A-Z in lower case and a blank for everything that separates words."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase + APART,
                       string.ascii_lowercase + " " * len(APART))


def _all_words(text: str) -> Column:
    return F.array_remove(F.split(_plain(text), " "), "")


def _words(text: str) -> Column:
    return F.array_remove(F.array_distinct(F.split(_plain(text), " ")), "")


def _most_shared(run: str, notice: str, span: str) -> Column:
    """The most distinct words of ``notice`` that stand within ``span`` consecutive words of ``run``."""
    return F.expr(f"array_max(transform(sequence(1, size({run})), "
                  f"i -> size(array_intersect(slice({run}, i, {span}), {notice}))))")


def _phrase(words: str) -> str:
    return f"(?<![^ ]){' +'.join(words.split())}(?![^ ])"


def _may_hold(text: str, words: str) -> Column:
    """Whether the words occur at all, which is quicker to tell than whether they stand together."""
    return reduce(lambda a, b: a & b, (F.contains(text, F.lit(word)) for word in words.split()))


def held_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES, threshold: float = 0.9,
                 key: str = "key") -> DataFrame:
    """Licenses whose notices stand in ``docs`` (columns ``key`` and ``body``): key, label, score."""
    spark = docs.sparkSession
    table = (spark.createDataFrame([(k, text, label) for k, (text, label) in enumerate(notices.items())],
                                   "notice int, text string, label string")
             .select("notice", "label", _words("text").alias("notice_words"),
                     (F.size(_all_words("text")) * SPREAD).alias("span")))
    known = table.collect()
    vocabulary = sorted({word for row in known for word in row["notice_words"]})
    every_known = F.array(*map(F.lit, vocabulary))
    counts = {r["word"]: r["count"] for r in docs.select(F.explode(F.array_intersect(_words("body"), every_known)).alias("word"))
              .groupBy("word").count().collect()}
    order = sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
    rank = F.create_map(*[F.lit(x) for k, word in enumerate(order) for x in (word, k)])

    def ordered(words: Column | str) -> Column:
        return F.array_sort(F.transform(words, lambda word: F.element_at(rank, word)))

    wanted = (table.withColumn("notice_ranks", ordered("notice_words"))
              .withColumn("n", F.size("notice_ranks"))
              .withColumn("needed", F.ceil(F.col("n") * F.lit(threshold) - 1e-9).cast("int")))
    prefixes = (wanted.select("*", F.posexplode("notice_ranks").alias("at", "rank"))
                .where(F.col("at") <= F.col("n") - F.col("needed")))
    rarest = F.array(*[F.lit(order[k]) for k in prefixes.agg(F.collect_set("rank")).first()[0]])

    # Each run is twice as long as the widest span and starts one span after the last, so every span lies in a run.
    step = max(row["span"] for row in known)
    starts = f"sequence(1, greatest(size(words) - {step}, 1), {step})"
    runs = (docs.select(key, _all_words("body").alias("words"))
            .where(F.arrays_overlap("words", rarest))
            .select(key, F.explode(F.expr(f"transform({starts}, i -> slice(words, i, {2 * step}))")).alias("run"))
            .where(F.arrays_overlap("run", rarest))
            .select(key, "run", F.array_distinct("run").alias("words"))
            .select(key, "run", F.size("words").alias("n_words"), ordered(F.array_intersect("words", every_known)).alias("ranks")))
    pairs = (runs.select(key, "n_words", "ranks", "run", F.posexplode("ranks").alias("own_at", "rank"))
             .join(prefixes, "rank")
             .where(F.col("n_words") >= F.col("needed"))
             .where(F.least("own_at", "at") + F.least(F.size("ranks") - F.col("own_at"), F.col("n") - F.col("at"))
                    >= F.col("needed")))
    return (pairs.where(F.size(F.array_intersect("ranks", "notice_ranks")) >= F.col("needed"))
            .withColumn("shared", _most_shared("run", "notice_words", "span"))
            .where(F.col("shared") >= F.col("needed"))
            .groupBy(key, "label").agg(F.max(F.col("shared") / F.col("n")).alias("score")))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES,
                  threshold: float = 0.9, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The columns of ``docs`` with the licenses they mention.

    Adds n_words; n_base, first_word and last_word (number, first and last start of
    the phrases, in words from 0); base_labels (labels of phrases); labels (those and
    the labels of notices); score (best share of a notice's words, 1 for a phrase).
    """
    # A row is known by its id and its text: rows equal in both have equal results.
    known = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    key = F.to_json(known)
    found = (held_notices(docs.select(key.alias("key"), F.col(text_column).alias("body")), notices, threshold)
             .groupBy("key").agg(F.collect_set("label").alias("found"), F.max("score").alias("best")))
    any_phrase = "|".join(map(_phrase, phrases))
    maybe = reduce(lambda a, b: a | b, (_may_hold("body", p) for p in phrases))
    rows = (docs.select(whole_row(docs), key.alias("key"), _plain(text_column).alias("body"))
            .withColumn("n_base", F.when(maybe, F.regexp_count("body", F.lit(any_phrase))).otherwise(0).cast("long"))
            .withColumn("n_words", F.regexp_count("body", F.lit(WORD)).cast("long"))
            .withColumn("hit", F.col("n_base") > 0))
    before_first = F.regexp_extract("body", f"(?s)^(.*?)(?:{any_phrase})", 1)
    before_last = F.regexp_extract("body", f"(?s)^(.*)(?:{any_phrase})", 1)
    named = [F.when(F.regexp_like("body", F.lit(_phrase(p))), F.lit(label)) for p, label in phrases.items()]
    none = F.array().cast("array<string>")
    rows = rows.select("row", "key", "n_words", "n_base",
                       F.when(F.col("hit"), F.regexp_count(before_first, F.lit(WORD)).cast("long")).alias("first_word"),
                       F.when(F.col("hit"), F.regexp_count(before_last, F.lit(WORD)).cast("long")).alias("last_word"),
                       F.when(F.col("hit"), F.array_sort(F.array_distinct(F.array_compact(F.array(*named)))))
                       .otherwise(none).alias("base"))
    joined = rows.join(found, "key", "left")
    every = F.array_sort(F.array_union("base", F.coalesce("found", none)))
    return unpacked(joined, docs.columns, {
        **{c: F.col(c) for c in ("n_words", "n_base", "first_word", "last_word")},
        "base_labels": F.array_join("base", ","), "labels": F.array_join(every, ","),
        "score": F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0)))})
