"""Add up arrays of fixed size over all partitions of a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Tasks in which partial sums meet, one step after the other; the last number reaches the driver.
MERGE_WAYS = (64, 4)


def partition_sums(df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], shape: tuple[int, ...], dtype=np.float64) -> np.ndarray:
    """The sum of one array per partition, to which ``add`` adds every record batch.

    The arrays are merged in two steps, so the driver receives a handful of
    them however many partitions there are.
    """
    size = int(np.prod(shape))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            add(batch, total)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]}, pa.schema([("total", pa.binary())]))

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype)
        for batch in batches:
            for value in batch.column("total"):
                total += np.frombuffer(value.as_buffer(), dtype)
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]}, pa.schema([("total", pa.binary())]))

    parts = df.mapInArrow(summed, "total binary")
    for ways in MERGE_WAYS:
        parts = parts.repartition(ways).mapInArrow(merged, "total binary")
    return sum((np.frombuffer(row["total"], dtype) for row in parts.collect()), np.zeros(size, dtype)).reshape(shape)
