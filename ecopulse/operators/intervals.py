"""Interval joins relative to an anchor instant and first-event lookups."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _band(ts: Column, t0: Column, lo: timedelta, hi: timedelta) -> Column:
    return (ts >= t0 + F.lit(lo)) & (ts < t0 + F.lit(hi))


def activity_flags(anchors: DataFrame, events: DataFrame, bands: Mapping[str, tuple[timedelta, timedelta]],
                   key: str = "user_id", anchor_ts: str = "created_at", event_ts: str = "created_at") -> DataFrame:
    """One boolean per band: does ``key`` have an event in ``[anchor + lo, anchor + hi)``?

    ``anchors`` holds one row per key.  The events are joined once on the key
    with the union of all bands as the residual condition, so rows outside
    every band never leave the join, then reduced to one row per key before
    anything else is joined.  Callers should bound ``events`` by time first
    (the earliest anchor plus the smallest offset to the latest anchor plus
    the largest), which lets the bound reach the scan.
    Returns ``anchors`` with one column per band name, never NULL.
    """
    a = anchors.select(F.col(key).alias("_k"), F.col(anchor_ts).alias("_t0"))
    e = events.select(F.col(key).alias("_k"), F.col(event_ts).alias("_ts"))
    conds = {name: _band(F.col("_ts"), F.col("_t0"), lo, hi) for name, (lo, hi) in bands.items()}
    any_band = reduce(lambda x, y: x | y, conds.values())
    hits = (a.join(e, "_k").where(any_band)
            .groupBy("_k").agg(*[F.max(c).alias(n) for n, c in conds.items()]))
    out = anchors.join(hits.withColumnRenamed("_k", key), key, "left")
    return out.select(*anchors.columns, *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in bands])


def earliest_event(events: DataFrame, key: str, order: list[str], value: str | None = None,
                   where: Column | None = None, name: str = "first") -> DataFrame:
    """``(key, first)``: the row of each key that sorts first by ``order``.

    ``first`` is a struct of the ``order`` columns (and ``value``).  Rows
    failing ``where`` are skipped; a key whose rows all fail gets NULL, but
    keeps its row.  Partial aggregation keeps one candidate per key and task,
    so a key holding a large share of the rows costs no more than any other.
    """
    fields = [F.col(c) for c in order] + ([F.col(value)] if value else [])
    candidate = F.struct(*fields)
    if where is not None:
        candidate = F.when(where, candidate)
    return events.groupBy(key).agg(F.min(candidate).alias(name))
