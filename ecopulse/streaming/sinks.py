"""Idempotent batch sinks for ``foreachBatch``.

A micro-batch may be executed again after a failure; each writer here gives
the same table whether a batch runs once or twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.session import checkpoint_root
from ecopulse.sources.curated import rebalanced
from ecopulse.sources.versions import listed


def _stage(df: DataFrame, job: str, partition: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/ecopulse/staging/{job}/{uuid.uuid4().hex}"
    rebalanced(df, partition).write.partitionBy(partition).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def upsert_partitions(batch: DataFrame, path: str, keys: list[str], partition: str, job: str) -> None:
    """Replace rows of ``path`` that share ``keys`` with ``batch``, rewriting only touched partitions.

    Keys compare NULL-safe, so a NULL key (such as an unknown template) is
    one key like any other.

    ``batch`` holds the latest full value of each key it contains (as an
    update-mode aggregation emits), so replaying a batch writes the same rows.
    """
    spark = batch.sparkSession
    batch = batch.persist()
    merged = batch
    if listed(spark, path):
        old = spark.read.schema(batch.schema).parquet(path).select(*batch.columns)
        touched = batch.select(partition).distinct()
        old = old.join(touched, partition, "left_semi").select(*batch.columns)
        new_keys = batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        same = [old[k].eqNullSafe(new_keys[f"_k_{k}"]) for k in keys]
        merged = old.join(new_keys, same, "left_anti").unionByName(batch)
    staged = _stage(merged, job, partition)
    (rebalanced(staged, partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))
    batch.unpersist()


def write_batch_partition(batch: DataFrame, path: str, batch_id: int, partitions: list[str]) -> None:
    """Append ``batch`` under ``_batch=<batch_id>``; a replay overwrites its own partition only."""
    (rebalanced(batch.withColumn("_batch", F.lit(batch_id)), *partitions).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*partitions, "_batch").parquet(path))
