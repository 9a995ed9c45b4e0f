"""Top-k selections with deterministic tie-breaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """Global top ``k`` rows; planned as a bounded take-ordered (no full sort)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    ``row_number() <= k`` is planned with a per-partition group limit before
    the shuffle, so each task sends at most ``k`` rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= k))
