"""Parquet tables that a stopped write leaves as they were.

A table is a folder with ``data``, to which every run adds a folder of its own,
and ``versions``, small listings of the folders that make up the table.  The
newest listing with a success mark counts, so a run takes effect at once, when
its listing is complete, or not at all.  Nothing is overwritten or deleted.
One run at a time may write to a table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def listed(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, sorted, on the file system that it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])


def current_parts(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder (below ``data``) of each part of the table; empty for a table not written yet."""
    complete = listed(spark, f"{table}/versions/*/_SUCCESS")
    if not complete:
        return {}
    return {row["part"]: row["folder"] for row in spark.read.parquet(complete[-1].rsplit("/", 1)[0]).collect()}


def read_parts(spark: SparkSession, table: str, schema: StructType, folders: list[str]) -> DataFrame:
    """The rows in some of the table's folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    data = f"{table}/data"
    return (spark.read.schema(schema).option("basePath", data).parquet(*[f"{data}/{folder}" for folder in folders])
            .select(*schema.fieldNames()))


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The table as its last complete run left it."""
    return read_parts(spark, table, schema, list(current_parts(spark, table).values()))


def add_folder(df: DataFrame, table: str, partition: str | None = None) -> str:
    """Write ``df`` to a new folder of the table, which counts only once it is published."""
    folder = f"run={uuid.uuid4().hex}"
    writer = df.write.partitionBy(partition) if partition else df.write
    writer.parquet(f"{table}/data/{folder}")
    return folder


def publish(spark: SparkSession, table: str, parts: dict[str, str]) -> None:
    """Make ``parts`` (name to folder) the content of the table."""
    taken = listed(spark, f"{table}/versions/*")
    number = int(taken[-1].rsplit("/", 1)[1]) + 1 if taken else 1
    (spark.createDataFrame(list(parts.items()), "part string, folder string").coalesce(1)
     .write.parquet(f"{table}/versions/{number:010d}"))
