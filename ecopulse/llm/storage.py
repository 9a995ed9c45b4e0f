"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ecopulse.session import checkpoint_root

# Folders written since the innermost ``stored_result`` began.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the jobs inside the block with another value of a session setting."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under ``spark.checkpoint.dir`` and return it as read from there.

    This cuts the lineage, so a lost executor costs a reread and not a
    recomputation, and gives joins on the result plain scans whose skewed
    partitions adaptive execution can split.  Shuffle files of the write go at
    once.  The folder stays until the checkpoint folder is cleaned, because the
    returned frame reads it lazily; within ``stored_result`` it goes earlier.
    """
    path = f"{checkpoint_root(df.sparkSession)}/ecopulse-llm/{uuid.uuid4().hex}/{name}"
    folders = _written.get()
    if folders is not None:
        folders.append(path)
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_result(name: str, step: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``step`` returns, then remove the tables that it stored on the way."""
    folders: list[str] = []
    outer = _written.set(folders)
    try:
        df = step()
    finally:
        _written.reset(outer)
    result = stored(df, name)
    context = df.sparkSession.sparkContext
    for folder in folders:
        path = context._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
    return result


def small_batches(spark: SparkSession, size: int = 4 << 20) -> AbstractContextManager[None]:
    """Hand Python about ``size`` bytes of rows at a time in the jobs that run inside the block.

    A task holds two batches in Python and one in the JVM; at Spark's usual
    64 MB they take more memory than the work on them.
    """
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(size))
