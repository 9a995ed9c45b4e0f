"""Find every passage that stands more than once in a corpus, down to the byte.

In the order of all suffixes, those that begin with the same ``least`` bytes are
neighbours.  The one at the smallest position has no earlier match; each other one
follows a suffix with a smaller position, so its longest previous factor is at
least that long and the passage can go.  Grouping suffixes by their first ``least``
bytes finds these neighbours without sorting, and the smallest position of a group
is all that a task has to know of it.

A corpus has a suffix per byte, too many to move.  Each text is therefore cut into
runs: neighbouring suffixes whose first ``least`` bytes have the same rarest-hashed
half.  Equal suffixes always share that half.  Where it stands once there is no
match, and where a whole run repeats, so do all of its suffixes.  Only the suffixes
of runs that agree in part are compared one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.llm.storage import small_batches, stored, stored_result
from ecopulse.llm.words import BASE, mixed, powers_for, text_blocks

# Two unrelated numbers for every byte, for two independent hashes of one suffix.
PLAIN = np.arange(1, 257, dtype=np.uint64)
PROOF = mixed(PLAIN * np.uint64(BASE))
LOW = np.uint64((1 << 32) - 1)
NO_ID = (1 << 63) - 1
KEY = ["id", "digest"]


def _sums(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Running sums from which any part's hash is one subtraction away."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers_for(data)[0][: len(data)], out=total[1:])
    return total


def _hash(total: np.ndarray, inverse: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbours."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    ahead = np.minimum.accumulate(padded.reshape(blocks, width), axis=1).ravel()
    behind = np.minimum.accumulate(padded.reshape(blocks, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: len(values) - width + 1], ahead[width - 1: len(values)])


@dataclass
class Runs:
    """Runs of suffixes of one text: from start up to stop, the half that they share, and a hash of all their bytes."""

    start: np.ndarray
    stop: np.ndarray
    half: np.ndarray
    whole: np.ndarray
    text: np.ndarray


def text_runs(column: pa.Array, least: int) -> Iterator[tuple[int, Runs]]:
    """The runs of every row, in order; texts shorter than ``least`` bytes have none."""
    half = least // 2
    for first, data, offsets in text_blocks(column):
        total, inverse = _sums(data, PLAIN), powers_for(data)[1]
        size = np.diff(offsets)
        if size.max(initial=0) >= least:
            at = np.arange(len(data) - half + 1)
            hashes = _hash(total, inverse, at, at + half)
            shared = (_sliding_least((hashes & ~LOW) | at.astype(np.uint64), least - half + 1) & LOW).astype(np.int64)
            inside = np.flatnonzero(np.arange(len(shared)) + least <= np.repeat(offsets[1:], size)[: len(shared)])
            shared = shared[inside]
            begins = np.flatnonzero(np.concatenate(([True], shared[1:] != shared[:-1])))
            start, stop = inside[begins], inside[np.append(begins[1:], len(inside)) - 1] + 1
            shared, whole = hashes[shared[begins]], _hash(total, inverse, start, stop - 1 + least)
        else:
            start = stop = np.zeros(0, np.int64)
            shared = whole = np.zeros(0, np.uint64)
        cuts = np.searchsorted(start, offsets)
        for row, (a, b, begin, end) in enumerate(zip(cuts[:-1], cuts[1:], offsets[:-1], offsets[1:], strict=True)):
            yield first + row, Runs(start[a:b] - begin, stop[a:b] - begin, shared[a:b], whole[a:b], data[begin:end])


def suffix_hashes(text: np.ndarray, at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of the ``least`` bytes after each position."""
    inverse = powers_for(text)[1]
    return tuple(_hash(_sums(text, values), inverse, at, at + least) for values in (PLAIN, PROOF))


def _suffixes(runs: Runs, chosen: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in the chosen runs."""
    start, size = runs.start[chosen], (runs.stop - runs.start)[chosen]
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _cut_texts(least: int) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, sha, half, whole, times = [], [], [], [], []
            for _, runs in text_runs(batch.column("text"), least):
                found, at, count = np.unique(runs.whole, return_index=True, return_counts=True)
                size.append(len(runs.text))
                sha.append(hashlib.sha256(runs.text).hexdigest())
                half.append(_signed(runs.half[at]))
                whole.append(_signed(found))
                times.append(count)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *KEY)), pa.array(size, pa.int64()), pa.array(sha, pa.string()),
                 *(pa.array(c, longs) for c in (half, whole, times))],
                ["doc_id", *KEY, "n_bytes", "text_sha256", "half", "whole", "times"])
    return rows


def _open_suffixes(least: int) -> Callable:
    """Hashes of the suffixes in the runs that a text has to compare one by one, each once with its count."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            opened = batch.column("opened")
            for row, runs in text_runs(batch.column("text"), least):
                at = _suffixes(runs, np.isin(runs.whole, opened[row].values.to_numpy().view(np.uint64)))
                name, proof = suffix_hashes(runs.text, at, least)
                name, at, times = np.unique(name, return_index=True, return_counts=True)
                own = [batch.column(c).take(pa.array(np.full(len(at), row))) for c in KEY]
                yield pa.RecordBatch.from_arrays([*own, pa.array(_signed(name)), pa.array((proof[at] >> np.uint64(32)).astype(np.int64)), pa.array(times)],
                                                 [*KEY, "suffix", "proof", "times"])
    return rows


def _repeats_within(values: np.ndarray) -> np.ndarray:
    """True for values that stand further ahead already."""
    again = np.ones(len(values), bool)
    again[np.unique(values, return_index=True)[1]] = False
    return again


def _matched(least: int, keep_first: bool) -> Callable:
    """The spans to remove from each text, and the SHA-256 of what is left."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = {c: batch.column(c) for c in ("opened", "repeated", "later", "suffixes", "later_suffixes")}
            spans, sha = [], []
            for row, runs in text_runs(batch.column("text"), least):
                def among(values: np.ndarray, column: str, row: int = row) -> np.ndarray:
                    return np.isin(values, known[column][row].values.to_numpy().view(np.uint64)) if known[column][row].is_valid else np.zeros(len(values), bool)

                at = _suffixes(runs, among(runs.whole, "opened"))
                name = suffix_hashes(runs.text, at, least)[0] if len(at) else np.zeros(0, np.uint64)
                if keep_first:
                    whole = among(runs.whole, "later") | _repeats_within(runs.whole)
                    single = among(name, "later_suffixes") | _repeats_within(name)
                else:
                    whole, single = among(runs.whole, "repeated"), among(name, "suffixes")
                matched = np.sort(np.concatenate((_suffixes(runs, whole), at[single])))
                ends = np.flatnonzero(np.append(matched[1:] - matched[:-1] > least, [True] * bool(len(matched))))
                begin = matched[np.concatenate(([0], ends[:-1] + 1))[: len(ends)]] if len(ends) else matched
                end = matched[ends] + least
                left = hashlib.sha256()
                for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(runs.text)], strict=True):
                    left.update(runs.text[a:b])
                spans.append([{"start": a, "end": b} for a, b in zip(begin.tolist(), end.tolist(), strict=True)])
                sha.append(left.hexdigest())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in KEY), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(sha, pa.string())],
                [*KEY, "spans", "kept_sha256"])
    return rows


def repeated_passages(docs: DataFrame, least: int = 400, keep_first: bool = True) -> DataFrame:
    """doc_id, n_bytes, spans to remove and kept_sha256 of every row of ``docs``.

    A byte goes if it belongs to a string of ``least`` UTF-8 bytes that also starts
    earlier: in the same text, or in one with a smaller doc_id.  Without
    ``keep_first`` it goes wherever else the string starts, so no copy stays.
    Strings never cross texts, and all are judged on the texts as they are.
    Null and empty texts have no spans.  Rows without a doc_id come last, and
    rows with the same doc_id, or none, do not count as earlier than each other.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text.alias("text")).select(
        "doc_id", F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("digest"), "text")
    with small_batches(docs.sparkSession):
        longs = "array<bigint>"
        texts = stored(docs.mapInArrow(_cut_texts(least), f"doc_id bigint, id bigint, digest bigint, n_bytes bigint, text_sha256 string, half {longs}, "
                                                          f"whole {longs}, times {longs}"), "runs")
        known = stored_result("known-runs", lambda: _known_runs(texts))

        # both joins read one shuffle of the texts
        of_text = docs.where(F.octet_length("text") >= least).select(*KEY, "text").join(known, KEY)
        suffixes = of_text.where(F.size("opened") > 0).select(*KEY, "text", "opened").mapInArrow(
            _open_suffixes(least), "id bigint, digest bigint, suffix bigint, proof bigint, times bigint")
        groups = suffixes.groupBy("suffix", "proof").agg(F.sum("times").alias("n"), F.min("id").alias("first")).where("n > 1")
        matches = suffixes.select(*KEY, "suffix", "proof").join(groups, ["suffix", "proof"]).groupBy(KEY).agg(
            F.collect_set("suffix").alias("suffixes"), F.collect_set(F.when(F.col("first") < F.col("id"), F.col("suffix"))).alias("later_suffixes"))
        found = stored(of_text.join(matches, KEY, "left").mapInArrow(
            _matched(least, keep_first), "id bigint, digest bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"), "spans")
    return texts.join(found.dropDuplicates(KEY), KEY, "left").select(
        "doc_id", "n_bytes", F.coalesce("spans", F.array().cast(found.schema["spans"].dataType)).alias("spans"),
        F.coalesce("kept_sha256", "text_sha256").alias("kept_sha256"))


def _known_runs(texts: DataFrame) -> DataFrame:
    """For every text with a match in sight: runs to open, runs that repeat, and those of them that stand earlier."""
    runs = texts.select(*KEY, F.explode(F.arrays_zip("half", "whole", "times")).alias("run")).select(*KEY, "run.*")
    groups = stored(runs.groupBy("half", "whole").agg(F.sum("times").alias("n"), F.min("id").alias("first")), "equal-runs")
    halves = groups.groupBy("half").agg((F.min("whole") < F.max("whole")).alias("varied"), F.sum("n").alias("uses")).where("uses > 1")
    groups = groups.join(halves, "half").select("whole", "n", "first", "varied")
    run = F.col("whole")
    return runs.select(*KEY, "whole").join(groups, "whole").groupBy(KEY).agg(
        F.collect_set(F.when(F.col("varied") & (F.col("first") == F.col("id")), run)).alias("opened"),
        F.collect_set(F.when(F.col("n") > 1, run)).alias("repeated"),
        F.collect_set(F.when(F.col("first") < F.col("id"), run)).alias("later"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each of the ``documents`` without any passage of 400 bytes that stands elsewhere too."""
    found = repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"), keep_first=False)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), "kept_sha256")
