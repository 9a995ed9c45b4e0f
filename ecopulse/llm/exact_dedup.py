"""Find equal texts by comparing recipes of content-defined chunks.

Each text is cut where its own bytes say so, and becomes a recipe: the ordered
list of its chunks' identifiers.  Texts are equal if their recipes are, so long
documents never move through a shuffle, only a few bytes per chunk do.

An identifier is a short hash, verified against the chunk's SHA-256.  Should two
different chunks share a short hash, their SHA-256 takes its place in recipes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.llm.storage import stored
from ecopulse.llm.words import BASE, NOT_BLANK, powers_for, text_blocks

WINDOW = 16
CHUNK_BYTES = 2048
LEAST, MOST = CHUNK_BYTES // 4, CHUNK_BYTES * 8


def single_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace every run of blanks within a row by one space."""
    blank = ~NOT_BLANK[data]
    again = np.zeros(len(data), bool)
    again[1:] = blank[1:] & blank[:-1]
    starts = offsets[:-1]
    again[starts[starts < len(data)]] = False
    dropped = np.concatenate(([0], np.cumsum(again)))
    return np.where(blank, np.uint8(0x20), data)[~again], offsets - dropped[offsets]


def cut_points(data: np.ndarray) -> np.ndarray:
    """Places after which the last ``WINDOW`` bytes have a hash with ``log2(CHUNK_BYTES)`` leading zeros."""
    if len(data) <= WINDOW:
        return np.zeros(0, np.int64)
    power, inverse = powers_for(data)
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[: len(data)])))
    h = (total[WINDOW:] - total[:-WINDOW]) * inverse[: len(total) - WINDOW] * np.uint64(BASE)
    return np.flatnonzero(h < np.uint64(2**64 // CHUNK_BYTES)) + WINDOW


def chunk_ends(cuts: np.ndarray, begin: int, end: int) -> list[int]:
    """Ends of the chunks of one text: at cut points, at least ``LEAST`` and at most ``MOST`` bytes apart.

    Cut points count from ``WINDOW`` bytes into the text, so they follow from the text alone.
    """
    out, last = [], begin
    for cut in cuts[np.searchsorted(cuts, begin + WINDOW): np.searchsorted(cuts, end)].tolist():
        while cut - last > MOST:
            last += MOST
            out.append(last)
        if cut - last >= LEAST:
            last = cut
            out.append(last)
    while end - last > MOST:
        last += MOST
        out.append(last)
    return [*out, end]


def recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """doc_id, text_sha256, and the chunks (id, proof) of every row, in order; null text is empty."""
    mask = (1 << id_bits) - 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, ids, proofs = [], [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                data, offsets = single_spaces(data, offsets)
                cuts, whole = cut_points(data), memoryview(data.tobytes())
                for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    digests.append(hashlib.sha256(whole[begin:end]).hexdigest())
                    own, proof = [], []
                    for at in chunk_ends(cuts, begin, end):
                        own.append((xxhash.xxh3_64_intdigest(whole[begin:at]) & mask) - (1 << 63 if id_bits == 64 else 0))
                        proof.append(hashlib.sha256(whole[begin:at]).digest())
                        begin = at
                    ids.append(own)
                    proofs.append(proof)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(digests, pa.string()), pa.array(ids, pa.list_(pa.int64())), pa.array(proofs, pa.list_(pa.binary()))],
                ["doc_id", "text_sha256", "ids", "proofs"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        rows, "doc_id bigint, text_sha256 string, ids array<bigint>, proofs array<binary>")


def verified_recipe(rows: DataFrame) -> Column:
    """Recipe column of ``rows``, in which equal entries stand for equal chunks.

    Looks for short hashes that stand for several chunks.  Among n chunks about
    n * n / 2**65 are expected, a few dozen in hundreds of terabytes, so their
    list is small on the driver.
    """
    chunks = rows.select(F.explode(F.arrays_zip("ids", "proofs")).alias("chunk")).select("chunk.ids", "chunk.proofs").distinct()
    shared = [r["ids"] for r in chunks.groupBy("ids").count().where("count > 1").select("ids").collect()]
    if not shared:
        return F.col("ids")
    return F.transform(F.arrays_zip("ids", "proofs"),
                       lambda c: F.when(c["ids"].isin(shared), F.hex(c["proofs"])).otherwise(c["ids"].cast("string")))


def equal_texts(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Group the rows of ``docs`` whose texts are equal but for the kind and number of blanks.

    Returns every row's doc_id with keep_id (the smallest doc_id of its group),
    group_size, kept (true for one row of the group, one with keep_id) and
    text_sha256.  A null doc_id is kept only if its group has no other.
    """
    rows = stored(recipes(docs, id_bits).withColumn("row", F.monotonically_increasing_id()), "recipes")
    rows = rows.select("doc_id", "row", "text_sha256", verified_recipe(rows).alias("recipe"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row"))
    groups = stored(rows.groupBy("recipe").agg(first.alias("first"), F.count("*").alias("group_size")), "equal-texts")
    return (
        rows.join(groups.withColumnRenamed("recipe", "same"), F.col("recipe") == F.col("same"))
        .select("doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256")
    )


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts among the rows of ``documents``, with the row that stays."""
    return equal_texts(spark.read.parquet(f"{folder}/documents.parquet"))
