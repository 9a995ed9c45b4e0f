"""Deal documents into shards by jump consistent hashing.

The shard of a key follows from the key and the number of shards alone, without
a ring table.  When shards are appended, a key either stays where it is or moves
to a new shard, and only the necessary fraction moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ecopulse.llm.storage import stored

# Jumps are about ln(shards) on average; rows that need more take the second, full pass.
USUAL_JUMPS = 24


def jump_hash(key: Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` of a bigint key.

    The jumps are driven by a pseudo-random sequence seeded by the key: from
    bucket b the next jump leads to ``floor((b + 1) / r)`` for the next r in
    (0, 1], and the last bucket below ``shards`` is the answer.
    """
    def step(state: Column, i: Column) -> Column:
        r = (F.shiftrightunsigned(F.xxhash64(key, i), 11) + 1) / F.lit(float(2**53))
        goes_on = state["next"] < shards
        jumped = F.least(F.floor((state["next"] + 1) / r), F.lit(shards).cast("long"))
        return F.struct(F.when(goes_on, state["next"]).otherwise(state["at"]).alias("at"),
                        F.when(goes_on, jumped).otherwise(state["next"]).alias("next"))

    def run(steps: int) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)

    if shards <= USUAL_JUMPS:
        return run(shards)["at"].cast("int")
    usual = run(USUAL_JUMPS)
    return F.when(usual["next"] >= shards, usual["at"]).otherwise(run(shards)["at"]).cast("int")


def shard_rows(rows: DataFrame, shards: int = 40) -> DataFrame:
    """Add shard, slot and grown_shard to rows holding a bigint ``doc_id``.

    ``slot`` numbers the rows of a shard from 0 without gaps.  Numbers are given
    within the parts in which the rows were stored and then shifted, so no task
    holds a whole shard.  ``grown_shard`` is the shard if there were one more.
    A null doc_id counts as a key of its own; repeated ids share a shard.
    """
    dealt = stored(
        rows.withColumn("shard_key", F.xxhash64("doc_id")).withColumn("shard", jump_hash(F.col("shard_key"), shards))
        .withColumn("grown_shard", jump_hash(F.col("shard_key"), shards + 1)).drop("shard_key")
        .withColumn("part", F.spark_partition_id()), "shards")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "part").count()
        .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    return (
        dealt.withColumn("place", F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id")))
        .join(starts, ["shard", "part"])
        .withColumn("slot", F.col("start") + F.col("place") - 1)
        .drop("part", "place", "start")
    )


def shard_documents(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Shard and slot of each row of ``documents``, with its size in bytes and the checksum of its text."""
    return shard_texts(spark.read.parquet(f"{folder}/documents.parquet"), shards)


def shard_texts(docs: DataFrame, shards: int = 40) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law, shard, slot and grown_shard; null text is empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shard_rows(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
