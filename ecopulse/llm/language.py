"""Identify the language of texts by averaged subword embeddings.

Every two and three bytes in a row of the lower-cased text are hashed to a row of
an embedding table; the mean of these rows enters a linear softmax.  Both are
trained by stochastic gradient descent in numpy on a bounded sample of labelled
texts.  Rows that training did not see set the temperature of the probabilities
and the score under which a prediction should be rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.llm.folds import held_out
from ecopulse.llm.words import text_blocks

BUCKETS = 1 << 15
DIMENSIONS = 8
SAMPLE_PER_LANGUAGE = 800
UNKNOWN = "und"
# All that is no letter, seen as bytes, separates words alike.
LETTER = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint32)


def subwords(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the subwords of each row, and where each row's begin.

    One bucket per byte and length; subwords that would leave the row end at its last byte.
    """
    last = np.repeat(offsets[1:] - 1, np.diff(offsets))
    at = np.arange(len(data))
    b = LETTER[data]
    second = b[np.minimum(at + 1, last)]
    pair = b | second << np.uint32(8)
    triple = pair | b[np.minimum(at + 2, last)] << np.uint32(16)
    out = np.empty((len(data), 2), np.uint32)
    out[:, 0] = (pair + np.uint32(1)) * np.uint32(0x9E3779B1) >> np.uint32(17)
    out[:, 1] = (triple + np.uint32(1 << 24)) * np.uint32(0x85EBCA6B) >> np.uint32(17)
    return out.reshape(-1), offsets * 2


@dataclass
class LanguageModel:
    """Embeddings, softmax weights, temperature and the least score to rely on."""

    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each text, and its probability."""
        means = np.zeros((len(column), DIMENSIONS), np.float32)
        for first, data, offsets in text_blocks(pc.utf8_lower(column)):
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                buckets, begins = subwords(data, offsets)
                means[first + full] = np.add.reduceat(self.embeddings[buckets], begins[full]) / np.diff(begins)[full, None]
        p = softmax(means @ self.weights / self.temperature)
        return p.argmax(1), p.max(1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_language(sample: list[tuple[str, np.ndarray, np.ndarray]], epochs: int = 6, rate: float = 2.0, seed: int = 3) -> LanguageModel:
    """Train on (language, buckets, shares of the text) triples; every fifth is kept for calibration."""
    languages = sorted({lang for lang, _, _ in sample})
    rng = np.random.default_rng(seed)
    model = LanguageModel(languages, rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32), np.zeros((DIMENSIONS, len(languages)), np.float32))
    code = {lang: i for i, lang in enumerate(languages)}
    order = rng.permutation(len(sample))
    apart, learn = order[: len(order) // 5], order[len(order) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            lang, buckets, share = sample[i]
            mean = share @ model.embeddings[buckets]
            error = softmax(mean @ model.weights)
            error[code[lang]] -= 1
            back = model.weights @ error
            model.weights -= step * np.outer(mean, error)
            # scaled so that short and long texts move their own mean alike
            model.embeddings[buckets] -= 0.2 * step * (share / (share @ share))[:, None] * back
    if len(apart):
        logits = np.array([sample[i][2] @ model.embeddings[sample[i][1]] @ model.weights for i in apart])
        truth = np.array([code[sample[i][0]] for i in apart])
        loss = {t: -np.log(softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.25, 16, 25)}
        model.temperature = float(min(loss, key=loss.get))
        p = softmax(logits / model.temperature)
        wrong = p.max(1)[p.argmax(1) != truth]
        model.least_score = float(np.quantile(wrong, 0.9)) if len(wrong) else 1 / max(len(languages), 1)
    return model


def training_sample(docs: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """About ``per_language`` texts of each language (all, if it has fewer), chosen by a hash of the id.

    Returns the subwords of the whole texts; only the sample reaches the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & ~held_out() & F.coalesce(F.col("text"), F.lit("")).rlike(r"\p{L}"))
    shares = known.groupBy("lang").count().select(F.col("lang").alias("of_lang"), F.least(F.lit(1.0), per_language / F.col("count")).alias("share"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("language")), 11) / F.lit(float(2**53))
    # one row per language, of which there are some thousands at most
    chosen = known.join(F.broadcast(shares), F.col("lang") == F.col("of_lang")).where(draw < F.col("share"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for first, data, offsets in text_blocks(pc.utf8_lower(batch.column("text"))):
                buckets, begins = subwords(data, offsets)
                for a, b in zip(begins[:-1], begins[1:], strict=True):
                    count = np.bincount(buckets[a:b], minlength=BUCKETS)
                    used = np.flatnonzero(count)
                    packed.append((used.astype(np.uint16).tobytes(), (count[used] / (b - a)).astype(np.float32).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array([p[0] for p in packed], pa.binary()),
                                              pa.array([p[1] for p in packed], pa.binary())], ["doc_id", "lang", "buckets", "shares"])

    rows = chosen.select("doc_id", "lang", "text").mapInArrow(counted, "doc_id bigint, lang string, buckets binary, shares binary").collect()
    rows.sort(key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"] or 0, bytes(r["buckets"]), bytes(r["shares"])))
    return [(r["lang"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]


def identify_languages(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """doc_id, lang_pred, score and reliable for every row of ``docs``.

    Learns from ``lang`` outside the held-out fold.  A null text or one without
    a letter is ``und`` with score 0, as is every text if nothing is labelled.
    ``reliable`` is false where the score is as low as that of most errors.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    sample = training_sample(docs, per_language)
    model = fit_language(sample) if sample else None

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            legible = batch.column("legible").to_numpy(zero_copy_only=False) & (model is not None)
            best, score = model.predict(batch.column("text")) if model else (np.zeros(len(legible), int), np.zeros(len(legible)))
            langs = [model.languages[i] if ok else UNKNOWN for i, ok in zip(best, legible, strict=True)]
            score = np.where(legible, score, 0.0).astype(np.float64)
            reliable = legible & (score > (model.least_score if model else 0))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(score), pa.array(reliable)],
                                             ["doc_id", "lang_pred", "score", "reliable"])

    legible = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", legible.alias("legible")).mapInArrow(
        predicted, "doc_id bigint, lang_pred string, score double, reliable boolean")


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each row of ``documents``, and whether the row was held out of training."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
