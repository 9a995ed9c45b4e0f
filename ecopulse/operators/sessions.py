"""Gap-based sessions and "followed within" flags that do not concentrate hot keys.

A plain ``Window.partitionBy(user)`` puts every row of a user in one task;
an account holding a tenth of the log would make that task a tenth of the
job.  Here rows are partitioned by ``(key, time bucket)`` instead.  What a
bucket needs from its neighbours (the previous row's time, the latest open
session) is computed from one aggregate row per ``(key, bucket)`` and joined
back, so no task ever holds more than one key's bucket of raw rows.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US_PER_SECOND = 1_000_000


def _micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp (independent of the session zone)."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def _us(delta: timedelta) -> int:
    return int(delta.total_seconds() * _US_PER_SECOND)


def gap_sessions(events: DataFrame, key: str, ts: str, gap: timedelta, bucket: timedelta = timedelta(hours=1),
                 order: list[str] | None = None) -> DataFrame:
    """Label each event with ``session_start``: a new session begins at a key's
    first event and wherever the time since the key's previous event exceeds
    ``gap`` (a gap of exactly ``gap`` stays in the session).

    Returns ``events`` plus ``session_start`` (timestamp of the session's
    first event).  ``order`` breaks ties between equal timestamps.
    """
    b_us = _us(bucket)
    rows = events.withColumn("_us", _micros(F.col(ts))).withColumn("_b", F.floor(F.col("_us") / F.lit(b_us)))
    tie = [F.col(c) for c in (order or [])]
    in_bucket = Window.partitionBy(key, "_b").orderBy(F.col("_us"), *tie)
    # Last event time of the key's previous non-empty bucket.
    per_bucket = rows.groupBy(key, "_b").agg(F.max("_us").alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    carry = per_bucket.select(key, "_b", F.lag("_last").over(across).alias("_carry"))
    gap_us = _us(gap)
    rows = rows.join(carry, [key, "_b"])
    prev = F.coalesce(F.lag("_us").over(in_bucket), F.col("_carry"))
    rows = rows.withColumn("_start", prev.isNull() | ((F.col("_us") - prev) > F.lit(gap_us)))
    # The latest session start at or before each event.
    started = F.when(F.col("_start"), F.col(ts))
    starts = (rows.groupBy(key, "_b").agg(F.max(started).alias("_ls"))
              .select(key, "_b", F.max("_ls").over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_open")))
    # A range frame includes rows tied on time, so equal-time rows always share a session.
    running = Window.partitionBy(key, "_b").orderBy("_us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.join(starts, [key, "_b"])
    out = rows.withColumn("session_start", F.coalesce(F.max(started).over(running), F.col("_open")))
    return out.drop("_us", "_b", "_carry", "_start", "_open")


def followed_within(anchors: DataFrame, followers: DataFrame, key: str, anchor_ts: str, follower_ts: str,
                    lo: timedelta, hi: timedelta, bucket: timedelta, name: str = "followed") -> DataFrame:
    """Add ``name``: does ``key`` have a follower at ``s`` with ``t + lo <= s < t + hi``?

    Anchors and followers are stacked and counted by running sums over
    microseconds within ``(key, bucket)`` partitions; a follower is also
    copied into the previous bucket when it lies within ``hi`` of that
    bucket's end, so every anchor sees all its candidates.  ``bucket`` must
    be at least ``hi`` and ``lo`` must be >= 0.  Anchor rows keep all their
    columns; no pair of rows is ever materialised.
    """
    b_us, lo_us, hi_us = _us(bucket), _us(lo), _us(hi)
    if hi_us > b_us or lo_us < 0:
        raise ValueError("bucket must cover the window and lo must not be negative")
    a = anchors.withColumn("_us", _micros(F.col(anchor_ts)))
    a = a.withColumn("_b", F.floor(F.col("_us") / F.lit(b_us))).withColumn("_f", F.lit(0))
    f = followers.select(F.col(key), _micros(F.col(follower_ts)).alias("_us"))
    f = f.withColumn("_b", F.floor(F.col("_us") / F.lit(b_us)))
    f_prev = f.where(F.col("_us") - F.col("_b") * F.lit(b_us) < F.lit(hi_us)).withColumn("_b", F.col("_b") - 1)
    f = f.unionByName(f_prev).withColumn("_f", F.lit(1))
    extra = [c for c in a.columns if c not in (key, "_us", "_b", "_f")]
    f = f.select(key, "_us", "_b", "_f", *[F.lit(None).cast(a.schema[c].dataType).alias(c) for c in extra])
    a = a.withColumn("_anchor", F.lit(True))
    f = f.withColumn("_anchor", F.lit(False))
    stacked = a.unionByName(f)
    # Two running counts cost one pass each; a sliding frame would be summed anew for every row.
    up_to = Window.partitionBy(key, "_b").orderBy("_us")
    until_end = F.sum("_f").over(up_to.rangeBetween(Window.unboundedPreceding, hi_us - 1))
    before_start = F.coalesce(F.sum("_f").over(up_to.rangeBetween(Window.unboundedPreceding, lo_us - 1)), F.lit(0))
    out = stacked.withColumn(name, until_end > before_start).where(F.col("_anchor"))
    return out.drop("_us", "_b", "_f", "_anchor")


def next_in_sequence(events: DataFrame, key: str, ts: str, tie: str, values: list[str],
                     bucket: timedelta = timedelta(hours=1)) -> DataFrame:
    """Add ``next_<value>`` columns: the values of the key's next event by ``(ts, tie)``.

    Within a ``(key, time bucket)`` partition the next row comes from ``lead``;
    the last row of a bucket takes the first row of the key's next non-empty
    bucket, found from one aggregate row per bucket.  The key's last event
    has NULL.
    """
    b_us = _us(bucket)
    rows = events.withColumn("_b", F.floor(_micros(F.col(ts)) / F.lit(b_us)))
    payload = F.struct(*[F.col(v) for v in values])
    in_bucket = Window.partitionBy(key, "_b").orderBy(ts, tie)
    firsts = (rows.groupBy(key, "_b").agg(F.min(F.struct(ts, tie, payload.alias("_p"))).alias("_first"))
              .select(key, "_b", F.lead(F.col("_first._p")).over(Window.partitionBy(key).orderBy("_b"))
                      .alias("_carry")))
    rows = rows.join(firsts, [key, "_b"])
    nxt = F.coalesce(F.lead(payload).over(in_bucket), F.col("_carry"))
    out = rows.withColumn("_next", nxt)
    return out.select(*events.columns, *[F.col(f"_next.{v}").alias(f"next_{v}") for v in values])


def preceding_count(anchors: DataFrame, events: DataFrame, key: str, anchor_ts: str, event_ts: str,
                    span: timedelta, bucket: timedelta, name: str = "preceding") -> DataFrame:
    """Add ``name``: how many of the key's events lie at ``s`` with ``t - span <= s < t``?

    The mirror of ``followed_within``: anchors and events are stacked and
    counted by running sums over microseconds within ``(key, bucket)``
    partitions; an event is also copied into the next bucket when it lies
    within ``span`` of that bucket's start, so every anchor sees all the
    events it counts.  ``bucket`` must be at least ``span``.  Anchor rows keep
    all their columns; no pair of rows is ever materialised.
    """
    b_us, span_us = _us(bucket), _us(span)
    if span_us > b_us or span_us <= 0:
        raise ValueError("bucket must cover the span and the span must be positive")
    a = anchors.withColumn("_us", _micros(F.col(anchor_ts)))
    a = a.withColumn("_b", F.floor(F.col("_us") / F.lit(b_us))).withColumn("_f", F.lit(0))
    e = events.select(F.col(key), _micros(F.col(event_ts)).alias("_us"))
    e = e.withColumn("_b", F.floor(F.col("_us") / F.lit(b_us)))
    e_next = e.where((F.col("_b") + 1) * F.lit(b_us) - F.col("_us") <= F.lit(span_us)).withColumn("_b", F.col("_b") + 1)
    e = e.unionByName(e_next).withColumn("_f", F.lit(1))
    extra = [c for c in a.columns if c not in (key, "_us", "_b", "_f")]
    e = e.select(key, "_us", "_b", "_f", *[F.lit(None).cast(a.schema[c].dataType).alias(c) for c in extra])
    stacked = a.withColumn("_anchor", F.lit(True)).unionByName(e.withColumn("_anchor", F.lit(False)))
    up_to = Window.partitionBy(key, "_b").orderBy("_us")
    earlier = F.coalesce(F.sum("_f").over(up_to.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    too_early = F.coalesce(F.sum("_f").over(up_to.rangeBetween(Window.unboundedPreceding, -span_us - 1)), F.lit(0))
    out = stacked.withColumn(name, (earlier - too_early).cast("bigint")).where(F.col("_anchor"))
    return out.drop("_us", "_b", "_f", "_anchor")


def next_time(events: DataFrame, key: str, ts: str, marked: Column, name: str, bucket: timedelta = timedelta(days=1)) -> DataFrame:
    """Add ``name``: the time of the key's next event after this one (at a later instant) for which ``marked`` holds.

    Within a ``(key, time bucket)`` partition a running minimum from the end
    finds it; past the last one of a bucket, the first one of the key's later
    buckets counts, from one aggregate row per bucket.
    """
    rows = events.withColumn("_us", _micros(F.col(ts))).withColumn("_m", F.when(marked, F.col(ts)))
    rows = rows.withColumn("_b", F.floor(F.col("_us") / F.lit(_us(bucket)))).withColumn("_back", -F.col("_us"))
    firsts = rows.groupBy(key, "_b").agg(F.min("_m").alias("_first"))
    later = Window.partitionBy(key).orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(firsts.select(key, "_b", F.min("_first").over(later).alias("_carry")), [key, "_b"])
    ahead = Window.partitionBy(key, "_b").orderBy("_back").rangeBetween(Window.unboundedPreceding, -1)
    return rows.withColumn(name, F.coalesce(F.min("_m").over(ahead), F.col("_carry"))).select(*events.columns, name)
