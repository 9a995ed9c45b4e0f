"""Mix document sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  Complete epochs (copies of the whole
source) come first; the rest is filled by Efraimidis-Spirakis sampling: every
document draws an exponential key whose rate is its quality weight, and the
documents with the smallest keys are taken until the budget is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopulse.llm.storage import stored, stored_result

BLANKS = r"[\x20\x09-\x0D]+"
KEY_BINS = 4096


def word_count(text: Column) -> Column:
    """Number of maximal runs of non-blank characters; 0 for null."""
    text = F.coalesce(text, F.lit(""))
    outer = F.when(text.rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0) + F.when(text.rlike(r"[\x20\x09-\x0D]\z"), 1).otherwise(0)
    return F.when(text == "", 0).otherwise(F.size(F.split(text, BLANKS)) - outer).cast("long")


def lexical_variety(text: Column) -> Column:
    """Quality weight in (0, 1]: log of distinct words over log of words; repeated junk scores low."""
    words = F.split(F.coalesce(text, F.lit("")), BLANKS)
    return F.log1p(F.size(F.array_distinct(words))) / F.log1p(F.size(words))


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3) -> DataFrame:
    """Word budget of every source; ``totals`` holds one row (source, source_size) per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the words of all sources.  No budget exceeds ``max_epochs`` times its
    source; what is cut off goes to the others by weight, until none is above.
    That fixed point is ``min(max_epochs * size, level * weight)`` for one common
    level, found by ordering the sources by the level at which each is full.
    The windows below run over one row per source, never over documents.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    full = F.lit(max_epochs) * F.col("source_size")
    filled = Window.orderBy("full_at", F.col("source").isNull(), "source")
    return (
        totals.withColumn("weight", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("full_at", full / F.col("weight"))
        .withColumn("capped", F.coalesce(F.sum(full).over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("open", F.sum("weight").over(filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
        # the first source that the level does not fill sets the level of all that follow
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size",
                F.least(full.cast("double"), F.coalesce(F.col("level") * F.col("weight"), full.cast("double"))).alias("target"))
    )


def sampling_key(seed: int) -> Column:
    """Exponential key of a row with ``draw`` and ``quality``; the same document draws the same number in every run."""
    # 53 random bits in (0, 1)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.col("draw"), F.lit(seed)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.col("quality")


def sample_to_targets(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """Decide how often each document enters the mix.

    ``docs`` holds doc_id, source, size (words), quality (a positive weight) and
    draw (a number that differs between documents, here a hash).  Returns those
    rows with source_size, target, copies (times taken) and taken (words).

    Documents of a source are ordered by key in bins, so that only the bin in
    which the budget ends is sorted by row; a source holding most of all rows is
    spread over all its bins.  The document at the edge is taken if that brings
    the source nearer to its target.  Ties in the key are broken by doc_id.
    Empty documents are taken with every complete epoch and add no words.
    """
    keyed = stored(
        docs.select("doc_id", "source", "size", "draw", sampling_key(seed).alias("key"))
        # 1 - exp(-key) grows with the key and spreads exponential keys evenly
        .withColumn("bin", F.floor((1 - F.exp(-F.col("key"))) * KEY_BINS).cast("int")),
        "mix-keys",
    )
    bins = stored(keyed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size")), "mix-bins")
    targets = source_targets(bins.groupBy("source").agg(F.sum("bin_size").alias("source_size")), weights, max_epochs)
    up_to = Window.partitionBy("source").orderBy("bin")
    starts = (
        bins.withColumn("before", F.sum("bin_size").over(up_to) - F.col("bin_size"))
        .join(targets.withColumnRenamed("source", "its_source"), F.col("source").eqNullSafe(F.col("its_source")))
        .withColumn("epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .select(F.col("source").alias("bin_source"), F.col("bin").alias("of_bin"), "bin_size", "before",
                "source_size", "target", "epochs", "rest")
    )
    rows = keyed.join(stored(starts, "mix-starts"),
                      F.col("source").eqNullSafe(F.col("bin_source")) & (F.col("bin") == F.col("of_bin")))
    edge = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("bin_size") > F.col("rest"))
    in_bin = Window.partitionBy("source").orderBy("key", "doc_id", "draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = rows.where(edge).withColumn("ahead", F.col("before") + F.sum("size").over(in_bin) - F.col("size"))
    whole = rows.where(~edge).withColumn("ahead", F.col("before"))
    # half of the document must fit: the nearer of taking and leaving it
    extra = F.when(edge, F.col("ahead") + F.col("size") / 2 <= F.col("rest")).otherwise(F.col("before") < F.col("rest"))
    copies = F.least(F.col("epochs") + extra.cast("long"), F.lit(max_epochs)).cast("long")
    return whole.unionByName(cut).select("doc_id", "source", "size", "draw", F.col("source_size").cast("long").alias("source_size"),
                                         "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"),
                                         "key", F.col("epochs").cast("long").alias("epochs"))


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, source, size, quality and draw of each row of a table of texts."""
    return docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                       lexical_variety(F.col("text")).alias("quality"),
                       F.xxhash64("doc_id", "text").alias("draw"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each row of ``documents``: doc_id, size, source_size, target, taken, copies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return sample_to_targets(measured(docs)).select("doc_id", "size", "source_size", "target", "taken", "copies")


def _last_taken(docs: DataFrame, weights: Sequence[float], max_epochs: int, seed: int) -> DataFrame:
    """Per source: complete epochs, the place of the last document taken once more, and how many equal rows at it are taken."""
    place = F.struct("key", "doc_id", "draw")
    sampled = stored(sample_to_targets(measured(docs), weights, max_epochs, seed).select(
        "source", "epochs", place.alias("place"), (F.col("copies") > F.col("epochs")).alias("more")), "mix-sample")
    last = sampled.groupBy("source").agg(F.max("epochs").alias("epochs"), F.max(F.when(F.col("more"), F.col("place"))).alias("last"))
    last = last.select(F.col("source").alias("of_source"), F.col("epochs").alias("of_epochs"), "last")
    at = sampled.join(last, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("place") == F.col("last"))).groupBy("source").agg(
        F.count("*").alias("equal"), F.count_if("more").alias("equal_taken")).withColumnRenamed("source", "at_source")
    return last.join(at, F.col("of_source").eqNullSafe(F.col("at_source")), "left").drop("at_source")


def mixed_corpus(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each repeated as often as the mix takes it, with the same columns.

    Within a source, documents are taken in the order of their keys.  So the last
    one taken decides for all others, and texts need not move: one row per source
    goes to them.  Only where rows that repeat an id and text lie at that edge
    are they numbered, so that no more of them are taken than fit.
    """
    last = stored_result("mix-last", lambda: _last_taken(docs, weights, max_epochs, seed))
    names = docs.columns
    place = F.struct("key", "doc_id", "draw")
    rows = (
        docs.select(F.struct(*[F.col(f"`{n}`") for n in names]).alias("doc"), F.col("doc_id"), "source", lexical_variety(F.col("text")).alias("quality"),
                    F.xxhash64("doc_id", "text").alias("draw"))
        .withColumn("key", sampling_key(seed)).join(last, F.col("source").eqNullSafe(F.col("of_source")))
    )
    at_edge = F.coalesce((place == F.col("last")) & (F.col("equal") > F.col("equal_taken")), F.lit(False))
    taken = rows.withColumn("more", F.coalesce(place <= F.col("last"), F.lit(False)))
    if not last.where("equal > equal_taken").isEmpty():
        nth = F.row_number().over(Window.partitionBy("source").orderBy("draw"))
        taken = taken.where(~at_edge).unionByName(rows.where(at_edge).withColumn("more", nth <= F.col("equal_taken")))
    copies = (F.col("of_epochs") + F.col("more").cast("long")).cast("int")
    return taken.where(copies > 0).withColumn("copy", F.explode(F.sequence(F.lit(1), copies))).select(*[F.col("doc")[n].alias(n) for n in names])
