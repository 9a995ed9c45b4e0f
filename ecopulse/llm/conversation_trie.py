"""Build the tree of shared beginnings of conversations, to see what a prompt cache would save.

Every turn adds to a digest of the conversation so far.  Conversations are first
grouped by their digests at the ends of blocks of turns.  Where all conversations of
a group stay together for a whole block, the turns inside need no look; where they
part, the digests of the turns inside the block say after which one.  What a
conversation shares with no other follows from itself alone, so only shared
beginnings are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.llm.storage import stored

# What is known of the conversations that begin alike: how many, the smallest id, and the length of the longest.
GROUP = ["n", "owner", "longest"]


def _digests(turns: DataFrame) -> DataFrame:
    """Per conversation: its length, and the digest after and size of each turn, from the empty beginning on."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn"), F.unhex(F.md5(F.concat(F.md5(role), text))).alias("digest"), F.octet_length(text).cast("bigint").alias("size"))
    so_far = F.aggregate("turns", F.array(F.unhex(F.md5(F.lit("")))),
                         lambda keys, t: F.array_append(keys, F.unhex(F.md5(F.concat(F.element_at(keys, -1), t["digest"])))))
    return (turns.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.size("turns").alias("length"), so_far.alias("keys"),
                    F.concat(F.array(F.lit(0).cast("bigint")), F.col("turns.size")).alias("sizes")))


def _grouped(rows: DataFrame) -> DataFrame:
    return rows.groupBy("key").agg(F.count("*").alias("n"), F.min("conv_id").alias("owner"), F.max("length").alias("longest"))


def _blocks(conversations: DataFrame, block: int) -> DataFrame:
    """Add ``bounds``: the group at the end of each block for as long as it has several conversations."""
    ends = conversations.where(F.col("length") >= block).select("conv_id", "length", F.explode(F.sequence(F.lit(block), "length", F.lit(block))).alias("depth"), "keys")
    ends = ends.select("conv_id", "length", "depth", F.element_at("keys", F.col("depth") + 1).alias("key"))
    shared = ends.select("conv_id", "depth", "key").join(_grouped(ends).where("n > 1"), "key")
    bounds = shared.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("depth", *GROUP))).alias("bounds"))
    every = conversations.agg(F.count("*").alias("n"), F.min("conv_id").alias("owner"), F.max("length").alias("longest")).first()
    root = F.struct(F.lit(0).alias("depth"), *[F.lit(every[c]).cast("int" if c == "longest" else "bigint").alias(c) for c in GROUP])
    return conversations.join(bounds, "conv_id", "left").withColumn("bounds", F.concat(F.array(root), F.coalesce("bounds", F.array())))


def _shared_turns(conversations: DataFrame, block: int) -> DataFrame:
    """A row for every turn up to the end of the block in which a conversation parts from all others, with its group."""
    at, length = F.col("depth"), F.col("length")
    rows = conversations.select("conv_id", "length", "keys", "sizes", "bounds", F.explode(
        F.sequence(F.lit(0), F.least("length", F.size("bounds") * block))).alias("depth"))
    here = F.get("bounds", F.floor(at / block).cast("int"))
    ahead = F.get("bounds", F.floor(at / block).cast("int") + 1)
    alone = F.struct(at.alias("depth"), F.lit(1).cast("bigint").alias("n"), F.col("conv_id").alias("owner"), length.alias("longest"))
    group = F.when(at % block == 0, F.coalesce(here, alone)).when(ahead["n"] == here["n"], here)
    rows = rows.select("conv_id", "length", "depth", F.get("keys", at).alias("key"), F.get("sizes", at).alias("size"), group.alias("group"))
    parting = rows.where("group IS NULL").drop("group")
    columns = ["conv_id", "length", "depth", "key", "size", *GROUP]
    return rows.where("group IS NOT NULL").select("*", *[F.col(f"group.{c}") for c in GROUP]).select(columns).unionByName(
        parting.join(_grouped(parting), "key").select(columns))


def _end_digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, fed in order, so that no list of them is ever held."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            keys, digests = [], []
            for own, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if own == key:
                    digest.update(b",%d" % conv)
                    continue
                if key is not None:
                    keys.append(key)
                    digests.append(digest.hexdigest())
                key, digest = own, hashlib.sha256(b"%d" % conv)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(digests, pa.string())], ["key", "ends_sha256"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([digest.hexdigest()])], ["key", "ends_sha256"])

    return rows.select("key", "conv_id").repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(hashed, "key binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = 4) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text), the empty one included.

    Turns follow each other by ``turn``, null first; null roles and texts count as
    empty, and turns with the same number stand in a fixed order of their contents.
    Turns without a conv_id belong to no conversation.  ``conversations`` may list the
    conv_id of conversations without turns, which only share the empty beginning.

    A beginning is named by the smallest conv_id that has it, and its depth.
    saved_tokens counts the bytes, in its last turn and in all that follow,
    that need no second reading when equal beginnings are read once.
    """
    convs = _digests(turns)
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct().join(convs, "conv_id", "left_anti")
        convs = convs.unionByName(silent.select("conv_id", F.lit(0).alias("length"), F.array(F.unhex(F.md5(F.lit("")))).alias("keys"),
                                                F.array(F.lit(0).cast("bigint")).alias("sizes")))
    convs = stored(_blocks(stored(convs, "conversations"), block), "blocks")
    rows = stored(_shared_turns(convs, block), "shared-turns")

    order = Window.partitionBy("conv_id").orderBy("depth")
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    whole = Window.partitionBy("conv_id")
    own, ended = F.col("owner") == F.col("conv_id"), F.col("depth") == F.col("length")
    parts = rows.select(
        "conv_id", "depth", "key", "n", own.alias("own"), F.lag("owner").over(order).alias("parent"),
        # a conversation counts for all nodes it passes: its own part of the tree below them
        F.sum(F.when(own, (F.col("n") - 1) * F.col("size")).otherwise(0)).over(later).alias("saved"),
        F.coalesce(F.max(F.when(ended, (own & (F.col("longest") == F.col("length"))).cast("bigint"))).over(whole), F.lit(1)).alias("leaf"),
        F.when(ended, 0).otherwise(F.coalesce((F.lead("owner").over(order) == F.col("conv_id")).cast("bigint"), F.lit(1))).alias("child"))
    nodes = parts.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").cast("bigint").alias("depth"), F.max(F.when(F.col("own"), F.col("parent"))).alias("parent_conv_id"),
        F.first("n").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    nodes = nodes.join(_end_digests(rows.where(ended)), "key", "left").drop("key")

    at = F.col("depth")
    reach = F.size("bounds") * block
    tails = convs.where(F.col("length") > reach).select("conv_id", "length", F.explode(F.sequence(reach + 1, F.col("length"))).alias("depth")).select(
        "conv_id", at.cast("bigint").alias("depth"), F.col("conv_id").alias("parent_conv_id"), *_longs(n_convs=F.lit(1), n_children=(at < F.col("length")), n_leaves=F.lit(1), saved_tokens=F.lit(0)),
        F.when(at == F.col("length"), F.sha2(F.col("conv_id").cast("string"), 256)).alias("ends_sha256"))
    return nodes.unionByName(tails).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def _longs(**columns: Column) -> list[Column]:
    return [value.cast("bigint").alias(name) for name, value in columns.items()]
