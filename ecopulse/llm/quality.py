"""Score text quality by kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over about twenty
statistics of each text.  The normal equations of the ridge regression are
summed over partitions, so training reads all labelled rows at any size and the
driver only solves one small system.  Isotonic regression turns the fitted
values into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.llm.folds import held_out
from ecopulse.llm.storage import stored
from ecopulse.llm.sums import partition_sums
from ecopulse.llm.words import shingles, split_words, text_blocks

ACCEPTED = 0.3
SCORE_BINS = 2000


def _classes() -> np.ndarray:
    """Byte classes whose shares are statistics: capitals, letters, digits, line ends, punctuation, other symbols, non-ASCII."""
    table = np.zeros((7, 256), bool)
    for b in range(256):
        c = chr(b)
        table[:, b] = ("A" <= c <= "Z", c.isascii() and c.isalpha(), c.isascii() and c.isdigit(), c == "\n",
                       c in ".,;:!?'\"()-", 0x21 <= b < 0x7F and not c.isalnum() and c not in ".,;:!?'\"()-", b >= 0x80)
    return table


CLASSES = _classes()
CLASS_CODE = (CLASSES * (1 << np.arange(7))[:, None]).sum(0).astype(np.uint8)
N_STATS = 17


def _repeats(h: np.ndarray) -> tuple[float, float]:
    """Share of distinct values and share of the most frequent one."""
    if not len(h):
        return 1.0, 0.0
    ordered = np.sort(h)
    edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    return (len(edges) - 1) / len(h), np.diff(edges).max() / len(h)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of ``N_STATS`` numbers per text, taken from the whole text; null and empty texts give zeros but for shares of distinct units."""
    out = np.zeros((len(column), N_STATS), np.float64)
    for first, data, offsets in text_blocks(column):
        words, rows = split_words(data, offsets), len(offsets) - 1
        into, size = out[first: first + rows], np.maximum(np.diff(offsets), 1)
        code = CLASS_CODE[data]
        for i in range(len(CLASSES)):
            seen = np.concatenate(([0], np.cumsum((code >> i) & 1, dtype=np.int64)))
            into[:, i] = np.diff(seen[offsets]) / size
        bounds = words.bounds()
        count = np.diff(bounds)
        into[:, 0] /= np.maximum(into[:, 1], 1e-9)  # capitals among letters
        into[:, 7], into[:, 8] = np.log1p(count), np.log1p(np.diff(offsets)) - np.log1p(count)
        # words that repeat the one before them
        same = np.concatenate(([False], (words.hash[1:] == words.hash[:-1]) & (words.row[1:] == words.row[:-1]))) if len(words.row) else np.zeros(0, bool)
        into[:, 9] = np.bincount(words.row[same], minlength=rows) / np.maximum(count, 1)
        # words that end in a symbol, as after a failed conversion
        into[:, 10] = np.bincount(words.row[(code[words.end - 1] & 0b110000) > 0], minlength=rows) / np.maximum(count, 1)
        triples, begins = shingles(words, 3)
        lines = split_words(data, offsets, data_lines)
        line_bounds = lines.bounds()
        for r in range(rows):
            into[r, 11:13] = _repeats(words.hash[bounds[r]: bounds[r + 1]])
            into[r, 13:15] = _repeats(triples[begins[r]: begins[r + 1]])
            into[r, 15:17] = _repeats(lines.hash[line_bounds[r]: line_bounds[r + 1]])
    return out


data_lines = np.arange(256) != 0x0A


@dataclass
class QualityModel:
    """Scaling, random projection, ridge weights and calibration curve."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: tuple[np.ndarray, np.ndarray]

    def features(self, stats: np.ndarray) -> np.ndarray:
        waves = np.cos(np.clip((stats - self.mean) / self.scale, -8, 8) @ self.directions + self.phases)
        return np.hstack([waves * np.sqrt(2 / len(self.phases)), np.ones((len(stats), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.features(stats) @ self.weights, -0.5, 1.5)

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(stats), *self.knots), 0, 1)


def isotonic(good: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over bins in order; returns centre (in bins) and level of each pool."""
    pools: list[list[float]] = []  # good, total, sum of bin * total
    for i in np.flatnonzero(total):
        pools.append([good[i], total[i], i * total[i]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last, strict=True)]
    p = np.array(pools)
    return p[:, 2] / p[:, 1], p[:, 0] / p[:, 1]


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("stats").to_pylist()), np.float64).reshape(-1, N_STATS)


def fit_quality(labelled: DataFrame, waves: int = 256, width: float = 4.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Train on all rows (stats binary, label 0 or 1).

    Without any labelled row every text scores 0.5.
    """
    def moments(batch: pa.RecordBatch, total: np.ndarray) -> None:
        x = _stats_of(batch)
        total += np.vstack([np.full(N_STATS, len(x)), x.sum(0), (x * x).sum(0)])

    n, s, q = partition_sums(labelled, moments, (3, N_STATS))
    rng = np.random.default_rng(seed)
    mean = s / np.maximum(n, 1)
    scale = np.sqrt(np.maximum(q / np.maximum(n, 1) - mean**2, 1e-6))
    model = QualityModel(mean, scale, rng.normal(0, 1 / width, (N_STATS, waves)), rng.uniform(0, 2 * np.pi, waves),
                         np.zeros(waves + 1), (np.array([0.0]), np.array([0.5])))
    if not n[0]:
        return model

    def equations(batch: pa.RecordBatch, total: np.ndarray) -> None:
        z = model.features(_stats_of(batch))
        total[:, :-1] += z.T @ z
        total[:, -1] += z.T @ batch.column("label").to_numpy(zero_copy_only=False)

    both = partition_sums(labelled, equations, (waves + 1, waves + 2))
    penalty = ridge * n[0] / waves * np.diag([1.0] * waves + [0.0]) + 1e-9 * np.eye(waves + 1)
    model.weights = np.linalg.solve(both[:, :-1] + penalty, both[:, -1])

    def binned(batch: pa.RecordBatch, total: np.ndarray) -> None:
        at = ((model.raw(_stats_of(batch)) + 0.5) / 2 * (SCORE_BINS - 1)).astype(int)
        label = batch.column("label").to_numpy(zero_copy_only=False)
        total[0] += np.bincount(at, label, SCORE_BINS)
        total[1] += np.bincount(at, minlength=SCORE_BINS)

    centre, level = isotonic(*partition_sums(labelled, binned, (2, SCORE_BINS)))
    # straight lines between the pools, and down to 0 and up to 1 at the ends, so that scores rank texts within a pool too
    centre = (centre + 0.5) / (SCORE_BINS - 1) * 2 - 0.5
    model.knots = (np.concatenate(([-0.5 - 1e-9], centre, [1.5 + 1e-9])), np.concatenate(([level[0] * 0.5], level, [(1 + level[-1]) / 2])))
    return model


def document_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the packed statistics of every text."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [r.tobytes() for r in text_statistics(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(packed, pa.binary())], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, "doc_id bigint, stats binary")


def train(stats: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the labelled documents outside the held-out fold; rows with a null id or label teach nothing."""
    known = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit_quality(stored(stats.where(~held_out()).join(known, "doc_id").select("stats", "label"), "quality-labelled"))


def quality_score(model: QualityModel) -> Column:
    """A function of a text column that returns its score."""
    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(text)))

    return score


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each row of ``documents``, learnt from ``labels``: doc_id, held_out, score and predicted (1 from 0.3 on)."""
    stats = stored(document_statistics(spark.read.parquet(f"{folder}/documents.parquet")), "quality-statistics")
    model = train(stats, spark.read.parquet(f"{folder}/labels.parquet"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_stats_of(batch)))], ["doc_id", "score"])

    return stats.mapInArrow(scored, "doc_id bigint, score double").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier trained on ``labels`` accepts, unchanged."""
    model = train(stored(document_statistics(docs), "quality-statistics"), labels)
    return docs.where(quality_score(model)(F.col("text").cast("string")) >= ACCEPTED)
