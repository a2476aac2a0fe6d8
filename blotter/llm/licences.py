"""Licence names and notices found through a positional index of rare words.

The document frequency of every template word is counted over the whole corpus.
A licence's name is a phrase, indexed by its two rarest words and their
positions in it. In a document, every place of such a word names the place where
the phrase would have to start. Where both words agree on a start, the whole
phrase is verified word by word.

A licence's notice is the paragraph that files carry. Of the notice's words that
a file holds, the rarest are looked up in the notice; two that stand as far apart
in the file as in the notice show where it would begin. There the notice's
mandatory key phrases must stand. Line breaks, comment marks and a few changed
words don't matter.

Documents without any indexed word are passed over after one cheap pattern test.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Phrases that name a licence outright: counted and located.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
# Names of other licences: these add labels.
FURTHER_PHRASES = {
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "boost software license": "boost",
}


class Notice(NamedTuple):
    """A licence's notice and the phrases without which it is another text."""
    label: str
    text: str
    keys: list[str]


NOTICES = [
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
           "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
           ["permission is hereby granted free of charge", "to deal in the software without restriction"]),
    Notice("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
           "accompanying documentation covered by this license (the Software) to use, reproduce, display, distribute, execute, and "
           "transmit the Software", ["permission is hereby granted free of charge", "accompanying documentation covered by this license"]),
    Notice("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
           "provided that the above copyright notice and this permission notice appear in all copies",
           ["distribute this software for any purpose with or without fee", "notice appear in all copies"]),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met", ["redistribution and use in source and binary forms", "following conditions are met"]),
    Notice("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
           "the License. You may obtain a copy of the License at", ["under the apache license", "except in compliance with the license"]),
    Notice("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
           ["redistribute it and or modify it", "gnu general public license as published by the free software foundation"]),
    Notice("lgpl", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
           ["redistribute it and or modify it", "gnu lesser general public license as published by the free software foundation"]),
    Notice("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
           ["redistribute it and or modify it", "gnu affero general public license as published by the free software foundation"]),
    Notice("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
           "distributed with this file, You can obtain one at", ["source code form is subject to the terms of the mozilla public license"]),
    Notice("zlib", "This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable "
           "for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose",
           ["in no event will the authors be held liable", "permission is granted to anyone to use this software for any purpose"]),
    Notice("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, "
           "compile, sell, or distribute this software", ["free and unencumbered software released into the public domain"]),
]
LETTER = r"[0-9a-z\x{80}-\x{10FFFF}]"
WORD = f"{LETTER}+"
INDEXED_WORDS = 2
NOTICE_WORDS = 12  # of each notice, the rarest are indexed
LOOKED_UP = 4  # of those that a file holds, the rarest are looked up
MOVED = 8  # words by which a key phrase may have moved within an edited notice


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def word_weights(docs: DataFrame, phrases: list[str]) -> dict[str, float]:
    """Inverse document frequency of each phrase word over all of ``docs``."""
    vocabulary = sorted({w for p in phrases for w in p.split()})
    present = docs.select(F.explode(F.concat(
        F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, vocabulary))), F.array(F.lit("")))).alias("word"))
    counts = {r["word"]: r["count"] for r in present.groupBy("word").count().collect()}
    total = F.lit(counts.get("", 0) + 1.0)
    row = docs.sparkSession.range(1).select(*[F.log(total / (counts.get(w, 0) + 0.5)).alias(w) for w in vocabulary]).first()
    return {w: max(row[w], 1e-3) for w in vocabulary}


def notice_words(notice: Notice) -> list[str]:
    return re.findall("[0-9a-z]+", notice.text.lower())


def _rarest(words: list[str], weights: dict[str, float], most: int) -> list[str]:
    return sorted(set(words), key=lambda w: (-weights[w], w))[:most]


def _begins(notice: Notice, weights: dict[str, float]) -> Column:
    """Where the notice would begin by each word looked up: one array of places for each of them.

    Reads ``marks``, the places ``at`` of indexed words in a document.
    """
    own = notice_words(notice)
    indexed = _rarest(own, weights, NOTICE_WORDS)
    postings = F.create_map(*[col for w in indexed for col in (F.lit(w), F.array(*[F.lit(i) for i, other in enumerate(own) if other == w]))])
    # An intersection keeps the order of its first side, here from the rarest word on.
    looked_up = F.slice(F.array_intersect(F.array(*map(F.lit, indexed)), "marks.word"), 1, LOOKED_UP)
    return F.transform(looked_up, lambda word: F.array_distinct(F.flatten(F.transform(
        F.filter("marks", lambda m: m["word"] == word), lambda m: F.transform(F.element_at(postings, word), lambda i: m["at"] - i)))))


def _stands(notice: Notice, begins: Column) -> Column:
    """Whether two looked-up words agree on a begin at which all key phrases follow."""
    none = F.array().cast("array<int>")
    agreed = F.array_distinct(F.concat(*[F.coalesce(F.array_intersect(F.get(begins, i), F.get(begins, j)), none)
                                         for i, j in combinations(range(LOOKED_UP), 2)]))

    def complete(begin: Column) -> Column:
        first = F.greatest(begin - MOVED, F.lit(0))
        passage = F.concat(F.lit(" "), F.array_join(F.slice("words", first + 1, len(notice_words(notice)) + 2 * MOVED), " "), F.lit(" "))
        return reduce(Column.__and__, [F.contains(passage, F.lit(f" {key} ")) for key in notice.keys])

    return F.exists(agreed, complete)


def find_licences(docs: DataFrame, base: dict[str, str] | None = None, further: dict[str, str] | None = None,
                  notices: list[Notice] | None = None) -> DataFrame:
    """Licence names and notices of every row of ``docs`` (``doc_id, text``; a null text is empty).

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels,
    score``: the number and the outermost starts of base phrases (words counted
    from 0, null without one), comma-joined labels, and the largest share of a
    phrase's word weight that the document's indexed words carry (1 if found).
    """
    base = BASE_PHRASES if base is None else base
    further = FURTHER_PHRASES if further is None else further
    notices = NOTICES if notices is None else notices
    phrases = {**base, **further}
    weights = word_weights(docs, [*phrases, *[" ".join(notice_words(n)) for n in notices]])

    index: dict[str, list[tuple[str, int]]] = {}
    for phrase in phrases:
        words = phrase.split()
        rarest = sorted(range(len(words)), key=lambda i: (-weights[words[i]], i))[:INDEXED_WORDS]
        index[phrase] = [(words[i], i) for i in rarest]
    rare = sorted({w for postings in index.values() for w, _ in postings})
    marking = sorted({w for n in notices for w in _rarest(notice_words(n), weights, NOTICE_WORDS)})
    # Every notice has a key phrase and so the rarest word of its key phrases.
    telling = sorted({_rarest(" ".join(n.keys).split(), weights, 1)[0] for n in notices})

    def holds_any(words: list[str]) -> Column:
        found = F.lower("text").rlike(f"(?<!{LETTER})(?:{'|'.join(words)})(?!{LETTER})") if words else F.lit(False)
        return F.coalesce(found, F.lit(False))

    def places(words: list[str]) -> Column:
        return F.filter(F.transform("words", lambda w, i: F.when(w.isin(words), F.struct(i.alias("at"), w.alias("word")))),
                        lambda h: h.isNotNull())

    none = F.array().cast("array<struct<at:int,word:string>>")
    found = (docs.select("doc_id", holds_any(rare).alias("likely"), holds_any(telling).alias("telling"), _words(F.col("text")).alias("words"))
             .select("doc_id", "words", F.size("words").cast("long").alias("n_words"),
                     F.when(F.col("likely"), places(rare)).otherwise(none).alias("hits"),
                     F.when(F.col("telling"), places(marking)).alias("marks"))
             .withColumn("begins", F.when(F.size("marks") > 0, F.array(*[_begins(n, weights) for n in notices]))))
    noticed = F.when(F.col("begins").isNotNull(), F.array_compact(F.array(
        *[F.when(_stands(n, F.get("begins", F.lit(i))), n.label) for i, n in enumerate(notices)]))).otherwise(F.array().cast("array<string>"))

    def places_of(word: str, position: int) -> Column:
        """Where a phrase starts if each place of ``word`` is its word number ``position``."""
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"] - position)

    def starts(phrase: str) -> Column:
        """Places where the phrase stands, from the places of its indexed words."""
        words = phrase.split()
        agreed = reduce(F.array_intersect, [places_of(*posting) for posting in index[phrase]])
        whole = F.array(*map(F.lit, words))
        return F.filter(agreed, lambda s: (s >= 0) & (F.slice("words", F.greatest(s, F.lit(0)) + 1, len(words)) == whole))

    def evidence(phrase: str) -> Column:
        own = [F.when(F.array_contains("hits.word", w), weights[w]).otherwise(0.0) for w, _ in index[phrase]]
        return reduce(Column.__add__, own) / sum(weights[w] for w in phrase.split())

    empty = F.size("hits") == 0
    standing = F.struct(*[starts(p).alias(f"p{i}") for i, p in enumerate(phrases)])
    placed = found.select("doc_id", "n_words", noticed.alias("noticed"), F.when(~empty, standing).alias("at"),
                          F.when(empty, 0.0).otherwise(F.greatest(*map(evidence, phrases))).alias("evidence"))
    named = lambda chosen: F.array_compact(F.array(
        *[F.when(F.size(f"at.p{i}") > 0, label) for i, (p, label) in enumerate(phrases.items()) if p in chosen]))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    all_base = F.coalesce(F.concat(*[F.col(f"at.p{i}") for i, p in enumerate(phrases) if p in base]), F.array().cast("array<int>"))
    return (placed.select("doc_id", "n_words", all_base.alias("places"), joined(named(base)).alias("base_labels"),
                          joined(F.concat(named(phrases), "noticed")).alias("labels"), "evidence")
            .select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                    F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
                    "base_labels", "labels",
                    F.when(F.col("labels") != "", 1.0).otherwise(F.least("evidence", F.lit(0.99))).alias("score")))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return find_licences(spark.read.parquet(f"{tables_dir}/documents.parquet"))
