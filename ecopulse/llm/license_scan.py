"""Find licence statements in texts with Spark's own expressions.

Two searches run side by side.  Short phrases are located word by word.  Whole
notices are found by an exact set-similarity join: a block of text matches a
notice when it contains at least ``CONTAINMENT`` of the notice's distinct words.
Words are ordered by their frequency in the corpus.  A block that meets the
threshold must hold one of a notice's rarest words (its prefix), with enough
words left in the block from there on, so only such blocks are compared in full.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are runs of letters, digits and non-ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Standard wording of common licence notices, and the whole text of some licences.
NOTICES = (
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("mit-permission", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                       "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("gnu-copyleft", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                     "Public License as published by the Free Software Foundation"),
    *((path.stem, path.read_text()) for path in sorted((Path(__file__).parent / "licenses").glob("*.txt"))),
)
CONTAINMENT = 0.9
LEAST_BLOCK = 128


def _words(text: Column) -> Column:
    return F.split(F.lower(text), SEPARATORS)


def notice_words(text: str) -> list[str]:
    return sorted(set(re.findall(WORD, text.lower())))


def needed(size: int, containment: float) -> int:
    """How many of ``size`` distinct words a block must hold."""
    return math.ceil(containment * size - 1e-9)


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """Occurrences of the given words (those of the notices) in all texts."""
    every = docs.select(F.explode(F.split(F.lower("text"), SEPARATORS)).alias("word"))
    return {r["word"]: r["count"] for r in every.where(F.col("word").isin(words)).groupBy("word").count().collect()}


def block_words(notice: str) -> int:
    """Length of the blocks a notice is looked for in; two lengths of the notice at least.

    Blocks overlap by half, so every run of words as long as the notice lies whole in one.
    """
    return max(LEAST_BLOCK, 2 << (len(re.findall(WORD, notice)) - 1).bit_length())


def notice_matches(text: Column, frequencies: dict[str, int], notices=NOTICES, containment: float = CONTAINMENT) -> Column:
    """Array of (label, score) of the notices that some block of ``text`` contains, score being the share of words held."""
    lengths = sorted({block_words(notice) for _, notice in notices})
    words = _words(text)
    return F.concat(*[_matches_in_blocks(words, frequencies, [n for n in notices if block_words(n[1]) == length], length, containment)
                      for length in lengths])


def _matches_in_blocks(words: Column, frequencies: dict[str, int], notices: list[tuple[str, str]], length: int, containment: float) -> Column:
    def rare_first(some: set[str]) -> list[str]:
        return sorted(some, key=lambda w: (frequencies.get(w, 0), w))

    def strings(some: list[str]) -> Column:
        return F.array(*[F.lit(w) for w in some])

    rows, prefixes = [], set()
    for label, notice in notices:
        own = rare_first(set(notice_words(notice)))
        least = needed(len(own), containment)
        prefixes.update(own[: len(own) - least + 1])
        rows.append(F.struct(F.lit(label).alias("label"), strings(own).alias("words"), strings(own[: len(own) - least + 1]).alias("prefix"),
                             F.lit(least).alias("least")))
    every_word = strings(rare_first({w for _, notice in notices for w in notice_words(notice)}))
    every_prefix = strings(rare_first(prefixes))

    def share(notice: Column, block: Column) -> Column:
        # A block that holds enough of the notice has, from their first common word on, as many words left as are
        # needed.  That word stands in the notice's prefix and as early in the block.
        early = F.slice(block, F.lit(1), F.greatest(F.size(block) - notice["least"] + 1, F.lit(0)))
        return F.when(F.arrays_overlap(early, notice["prefix"]),
                      F.size(F.array_intersect(notice["words"], block)) / F.size(notice["words"])).otherwise(0.0)

    half = length // 2
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(words) / half).cast("int")), lambda i: F.slice(words, i * half + 1, F.lit(length)))
    # Of each block only the notices' words are kept, the rarest first.
    known = F.transform(F.filter(blocks, lambda b: F.arrays_overlap(b, every_prefix)), lambda b: F.array_intersect(every_word, b))
    # The array of one holds the blocks while all notices are compared with them.
    scored = F.flatten(F.transform(F.array(known), lambda held: F.transform(F.array(*rows), lambda notice: F.struct(
        notice["label"].alias("label"), F.array_max(F.transform(held, lambda block: share(notice, block))).alias("score")))))
    none = F.array().cast("array<struct<label:string,score:double>>")
    return F.when(F.arrays_overlap(words, every_prefix), F.filter(scored, lambda x: x["score"] >= containment - 1e-9)).otherwise(none)


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def phrase_places(text: Column) -> Column:
    """Array of (label, places, first, last) for the phrases that ``text`` holds, counting words from 0."""
    longest = F.array(*[F.lit(w) for w in sorted({max(p.split(), key=len) for p in PHRASES})])
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # " w0 w1 ... ": the number of spaces ahead of a match is the number of its first word
    line = F.concat(F.lit(" "), F.regexp_replace(F.regexp_replace(
        F.translate(text, upper, upper.lower()), SEPARATORS, " "), r"^ | \z", ""), F.lit(" "))

    def places(phrase: str) -> Column:
        pieces = F.split(line, f" {phrase}(?= )", -1)
        last = _spaces(line) - _spaces(F.element_at(pieces, -1)) - len(phrase.split())
        return F.struct(F.lit(PHRASES[phrase]).alias("label"), (F.size(pieces) - 1).cast("long").alias("places"),
                        _spaces(F.element_at(pieces, 1)).cast("long").alias("first"), last.cast("long").alias("last"))

    none = F.array().cast("array<struct<label:string,places:bigint,first:bigint,last:bigint>>")
    found = F.filter(F.array(*[places(p) for p in PHRASES]), lambda x: x["places"] > 0)
    return F.when(F.arrays_overlap(_words(text), longest), found).otherwise(none)


def count_words(text: Column) -> Column:
    """Number of words; 0 for an empty text or one of separators only."""
    ends = F.when(text.rlike(rf"\A{SEPARATORS[:-1]}"), 1).otherwise(0) + F.when((text == "") | text.rlike(rf"{SEPARATORS[:-1]}\z"), 1).otherwise(0)
    return (F.size(_words(text)) - ends).cast("long")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, ``phrases`` and ``notices`` found in every row's whole ``text``; null text is empty.

    Counts the notices' words over all texts first, to order them.
    """
    frequencies = word_frequencies(docs, sorted({w for _, notice in NOTICES for w in notice_words(notice)}))
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", count_words(text).alias("n_words"), phrase_places(text).alias("phrases"),
                       notice_matches(text, frequencies).alias("notices"))


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of each row of ``documents`` and where their phrases stand.

    ``score`` is 1 where a phrase stands, else the best share of a notice's
    words among the notices found, else 0.
    """
    found = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))

    def pick(name: str, of: str) -> Column:
        return F.transform(F.col(name), lambda x: x[of])

    def joined(labels: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.array_distinct(labels)))

    return found.select(
        "doc_id", "n_words",
        F.aggregate(pick("phrases", "places"), F.lit(0).cast("long"), lambda a, b: a + b).alias("n_base"),
        F.array_min(pick("phrases", "first")).alias("first_word"), F.array_max(pick("phrases", "last")).alias("last_word"),
        joined(pick("phrases", "label")).alias("base_labels"),
        joined(F.concat(pick("phrases", "label"), pick("notices", "label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max(pick("notices", "score")), F.lit(0.0))).alias("score"))
