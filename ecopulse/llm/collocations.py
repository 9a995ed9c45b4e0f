"""Find phrases whose words stand together more often than chance, by set-oriented relational mining.

The relation of length k holds every occurrence of a frequent k-word phrase, in
the order of the texts.  Merging it with itself at neighbouring positions of the
same piece gives the occurrences of length k + 1; these are grouped and counted,
and only occurrences of frequent groups go on to the next length.  The texts
themselves are the relation of length 1; longer ones are stored.

Occurrences never move between tasks, only counts per phrase do.  Which phrases
are frequent reaches the tasks as a bitmap of fixed size.  It lets all of them
through and a few others, which the next count removes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopulse.llm.storage import small_batches, stored
from ecopulse.llm.words import BASE, FOLDED, mixed, split_words, text_blocks

FLAG_BITS = 25
BATCH_BYTES = 8 << 20
# Bytes that end a piece of text: . , ; : ! ? and line breaks.
BREAKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
IN_WORD = ~BREAKS & ~np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))

# Positions and items of one block; items at positions p and p + 1 stand in one piece.
Occurrences = tuple[np.ndarray, np.ndarray]


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(BASE) + second)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def _text_words(batch: pa.RecordBatch, seed: int) -> Iterator[tuple]:
    """Positions, items and rows of the words of each block, with its bytes and the words' places in them."""
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([xxhash.xxh3_64_intdigest(lang.encode(), seed) for lang in langs.dictionary.to_pylist()] or [0], np.uint64)
    lang = langs.indices.to_numpy(zero_copy_only=False)
    for first, data, offsets in text_blocks(batch.column("text")):
        words = split_words(data, offsets, IN_WORD)
        piece = np.concatenate(([0], np.cumsum(BREAKS[data])))[words.start] + words.row
        row = first + words.row
        yield np.arange(len(piece)) + piece, _joined(salts[lang[row]], words.hash), row, data, words


def _word_rows(seed: int) -> Callable:
    """Every distinct word of a batch with its language, item and count."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, item, row, data, words in _text_words(batch, seed):
                found, at, times = np.unique(item, return_index=True, return_counts=True)
                size = words.end[at] - words.start[at]
                ends = np.concatenate(([0], np.cumsum(size)))
                spread = np.arange(ends[-1]) - np.repeat(ends[:-1] - words.start[at], size)
                text = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(FOLDED[data[spread]]))
                yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(row[at])), text.cast(pa.string()), _signed(found), pa.array(times)],
                                                 ["lang", "phrase", "item", "a"])
    return rows


def _words(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, int]:
    """Frequent words, words per language, and the seed under which no two words share an item."""
    for seed in count():
        words = stored(docs.mapInArrow(_word_rows(seed), "lang string, phrase string, item bigint, a bigint")
                       .groupBy("lang", "phrase", "item").agg(F.sum("a").alias("a")), "words")
        if words.groupBy("item").count().where("count > 1").isEmpty():
            frequent = words.where(F.col("a") >= least).select(
                "item", "lang", "phrase", F.col("phrase").alias("last"), "a", F.array("a").alias("heads"), F.array("a").alias("tails"))
            return frequent, words.groupBy("lang").agg(F.sum("a").alias("n")), seed


def _flags(frequent: DataFrame) -> np.ndarray:
    """A bit for every value of the items' last ``FLAG_BITS`` bits, set where ``frequent`` has one."""
    bit = F.col("item").bitwiseAND(F.lit((1 << FLAG_BITS) - 1))
    set_bits = frequent.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(item & 63 AS INT))")).alias("bits")).toArrow()
    flags = np.zeros(1 << (FLAG_BITS - 6), np.int64)
    flags[set_bits["at"].to_numpy()] = set_bits["bits"].to_numpy()
    return flags.view(np.uint64)


def _flagged(item: np.ndarray, flags: np.ndarray) -> np.ndarray:
    at = item & np.uint64((1 << FLAG_BITS) - 1)
    return (flags[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _neighbours(at: np.ndarray, item: np.ndarray, flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge occurrences with themselves: position, item and next item wherever both are frequent and adjacent."""
    kept = _flagged(item, flags)
    at, item = at[kept], item[kept]
    here = np.flatnonzero(at[1:] == at[:-1] + 1)
    return at[here], item[here], item[here + 1]


def _pair_counts(read: Callable, flags: np.ndarray) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            met = [_neighbours(at, item, flags)[1:] for at, item in read(batch)]
            first, second = (np.concatenate([m[i] for m in met] or [np.zeros(0, np.uint64)]) for i in (0, 1))
            order = np.argsort(_joined(first, second))
            first, second = first[order], second[order]
            starts = np.flatnonzero(np.concatenate(([True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])))) if len(first) else order
            yield pa.RecordBatch.from_arrays([_signed(first[starts]), _signed(second[starts]), pa.array(np.diff(np.append(starts, len(first))), pa.int64())],
                                             ["first", "second", "a"])
    return rows


def _longer_occurrences(read: Callable, flags: np.ndarray, longer: np.ndarray) -> Callable:
    """Occurrences one word longer, those of infrequent groups left out."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, items = [], []
            for at, item in read(batch):
                at, first, second = _neighbours(at, item, flags)
                item = _joined(first, second)
                kept = _flagged(item, longer)
                places.append(at[kept].astype(np.int32))
                items.append(item[kept].view(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.list_(pa.int32())), pa.array(items, pa.list_(pa.int64()))], ["at", "item"])
    return rows


def _stored_occurrences(batch: pa.RecordBatch) -> Iterator[Occurrences]:
    for at, item in zip(batch.column("at"), batch.column("item"), strict=True):
        yield at.values.to_numpy().astype(np.int64), item.values.to_numpy().view(np.uint64)


def _extended(shorter: DataFrame, pairs: DataFrame) -> DataFrame:
    """Phrases made of two frequent ones that overlap in all but one word each.

    ``heads`` and ``tails`` count the phrase's beginnings and endings by length.
    """
    a, b = (shorter.select([F.col(c).alias(f"{side}_{c}") for c in shorter.columns]) for side in "xy")
    return (
        pairs.join(a, F.col("first") == F.col("x_item")).join(b, F.col("second") == F.col("y_item"))
        .select(F.pandas_udf(_pair_item, "bigint")("first", "second").alias("item"), F.col("x_lang").alias("lang"), F.concat_ws(" ", "x_phrase", "y_last").alias("phrase"), F.col("y_last").alias("last"), "a",
                F.array_append("x_heads", F.col("a")).alias("heads"), F.array_append("y_tails", F.col("a")).alias("tails"),
                "first", "second", F.col("x_a").alias("first_a"), F.col("y_a").alias("second_a")))


def _pair_item(first: pd.Series, second: pd.Series) -> pd.Series:
    return pd.Series(_joined(first.to_numpy(np.int64).view(np.uint64), second.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def _scored(phrases: DataFrame, length: int) -> DataFrame:
    """Add the lowest score over all cuts, with the counts of both parts; of equal ones the first cut."""
    def whole(c: Column) -> Column:
        return c.cast("decimal(15,0)")

    cuts = []
    for k in range(1, length):
        left, right = F.element_at("heads", k), F.element_at("tails", length - k)
        share = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * whole(F.col("a")) * whole(F.col("a")), whole(left) * whole(right))
        cuts.append(F.struct(share.alias("score"), F.lit(k).alias("k"), left.alias("l"), right.alias("r")))
    return phrases.withColumn("cut", F.array_min(F.array(*cuts))).select("item", "lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, absorbed: int = 50) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, best first.

    Words are runs of anything but spaces, tabs and the marks that end a piece;
    A-Z count as a-z, and a phrase never leaves its piece.  A phrase with ``a``
    occurrences, at least ``least``, scores a * a / (l * r) millionths, where l and r
    count the two parts of its weakest cut.  It gives way to a longer phrase that
    holds it and has ``absorbed`` percent of its occurrences.  Null and empty texts
    have no words, a null language counts as ``und``, and repeated rows count again.
    n counts the words of the language.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    with small_batches(docs.sparkSession, BATCH_BYTES):
        frequent, totals, seed = _words(docs, least)
        relation, flags, found = docs, _flags(frequent), []

        def read(batch: pa.RecordBatch) -> Iterator[Occurrences]:
            return ((at, item) for at, item, *_ in _text_words(batch, seed))

        for length in range(2, longest + 1):
            pairs = relation.mapInArrow(_pair_counts(read, flags), "first bigint, second bigint, a bigint").groupBy("first", "second").agg(
                F.sum("a").alias("a")).where(F.col("a") >= least)
            frequent = stored(_extended(frequent, stored(pairs, "pairs")), "phrases")
            taken = [frequent.where(100 * F.col("a") >= absorbed * F.col(f"{part}_a")).select(F.col(part).alias("item")) for part in ("first", "second")]
            if found:
                found[-1] = found[-1].join(taken[0].union(taken[1]), "item", "left_anti")
            found.append(_scored(frequent, length))
            frequent = frequent.drop("first", "second", "first_a", "second_a")
            if length < longest:
                longer = _flags(frequent)
                relation = stored(relation.mapInArrow(_longer_occurrences(read, flags, longer), "at array<int>, item array<bigint>"), "occurrences")
                read, flags = _stored_occurrences, longer
        best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
        ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
        return stored(ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"), "collocations")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language of ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
