"""Hourly counts over streams of searches and notification deliveries.

Every batch appends its own counts per key, hour and person, and nothing is written
twice.  Counts add up, so rows may arrive in any order and however late, and a batch
that runs again after a stop replaces what it wrote.  A busy hour is spread over its
people instead of being held as one growing set.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecopulse.functions.periods import date_lit, ts_lit
from ecopulse.functions.text import non_blank, search_term
from ecopulse.sources.versions import listed
from ecopulse.streaming.sinks import write_batch_partition

COUNTS = "key string, hour_start timestamp_ntz, person bigint, events bigint, day date, _batch bigint"
ALERTS = "query string, hour_start timestamp_ntz, failures bigint, searchers bigint, _batch bigint"
PROGRESS = "ended timestamp_ntz"


def _store_counts(events: DataFrame, path: str, batch_id: int) -> None:
    """Append the number of ``events`` (key, at, person) per key, clock hour and person."""
    hours = events.withColumn("hour_start", F.date_trunc("hour", "at").cast("timestamp_ntz"))
    counts = hours.groupBy("key", "hour_start", "person").agg(F.count(F.lit(1)).alias("events"))
    write_batch_partition(counts.withColumn("day", F.to_date("hour_start")), f"{path}/counts", batch_id, ["day"])


def _totals(counts: DataFrame) -> DataFrame:
    """Events and distinct known persons per key and hour."""
    return (counts.groupBy("key", "hour_start", "person").agg(F.sum("events").alias("events"))
            .groupBy("key", "hour_start").agg(F.sum("events").alias("events"), F.count("person").alias("persons")))


def _start(stream: DataFrame, store, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _publish_alerts(spark: SparkSession, path: str, step: int, now: datetime | None, threshold: int) -> None:
    """Append the alerts of the hours that ended by ``now`` since the step before, and of ended hours with new rows.

    Batch n is step 2n, so that a finished log can be closed in the step after it.
    """
    before = [s for s in (int(p.rsplit("=", 1)[1]) for p in listed(spark, f"{path}/progress/_batch=*")) if s < step]
    last = spark.read.schema(PROGRESS).parquet(f"{path}/progress/_batch={max(before)}").first().ended if before else datetime.min
    ended = max(last, now.replace(minute=0, second=0, microsecond=0)) if now else last
    if listed(spark, f"{path}/counts/day=*"):
        counts = spark.read.schema(COUNTS).parquet(f"{path}/counts").where(F.col("_batch") <= step // 2)
        is_new = F.col("_batch") == step / 2
        due = (counts.where((F.col("hour_start") < ts_lit(ended)) & (is_new | (F.col("day") >= date_lit(last.date())) & (F.col("hour_start") >= ts_lit(last))))
               .select("key", "hour_start", "day").distinct())
        alerts = _totals(counts.join(due, ["key", "hour_start", "day"], "left_semi")).where(F.col("events") >= threshold)
        write_batch_partition(alerts.select(F.col("key").alias("query"), "hour_start", F.col("events").alias("failures"),
                                            F.col("persons").alias("searchers")), f"{path}/alerts", step, [])
    write_batch_partition(spark.createDataFrame([(ended,)], PROGRESS).coalesce(1), f"{path}/progress", step, [])


def start_failed_search_alerts(stream: DataFrame, path: str, checkpoint: str, threshold: int = 20, available_now: bool = True) -> StreamingQuery:
    """Alert for each normalised term failing at least ``threshold`` times in one clock hour, once that hour has passed.

    Hours pass by the time that the searches have reached.  Late failures add a
    newer version of their hour's alert.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        failed = batch.where((F.col("results_count") == 0) & non_blank("query"))
        _store_counts(failed.select(search_term("query").alias("key"), F.col("created_at").alias("at"), F.col("created_by").alias("person")), path, batch_id)
        _publish_alerts(batch.sparkSession, path, 2 * batch_id, batch.agg(F.max("created_at")).first()[0], threshold)

    return _start(stream, store, checkpoint, available_now)


def close_failed_search_alerts(spark: SparkSession, path: str, now: datetime, threshold: int = 20) -> None:
    """Publish the hours up to ``now``, for a log that has ended and brings no later search to show that they have passed."""
    steps = listed(spark, f"{path}/progress/_batch=*")
    if steps:
        _publish_alerts(spark, path, max(int(p.rsplit("=", 1)[1]) for p in steps) | 1, now, threshold)


def failed_search_alerts(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of every alert published so far."""
    if not listed(spark, f"{path}/alerts/_batch=*"):
        return spark.createDataFrame([], ALERTS).drop("_batch")
    newest = (spark.read.schema(ALERTS).parquet(f"{path}/alerts").groupBy("query", "hour_start")
              .agg(F.max_by(F.struct("failures", "searchers"), "_batch").alias("_a")))
    return newest.select("query", "hour_start", "_a.failures", "_a.searchers")


def start_notification_delivery_counts(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Count sent notifications per template, hour and recipient as they arrive."""
    def store(batch: DataFrame, batch_id: int) -> None:
        sent = batch.where(F.col("sent_at").isNotNull())
        _store_counts(sent.select(F.col("template").alias("key"), F.col("sent_at").alias("at"), F.col("user_id").alias("person")), path, batch_id)

    return _start(stream, store, checkpoint, available_now)


def notification_delivery_counts(spark: SparkSession, path: str) -> DataFrame:
    """Hourly deliveries and distinct recipients per template, as far as deliveries have arrived."""
    stored = listed(spark, f"{path}/counts/day=*")
    counts = spark.read.schema(COUNTS).parquet(f"{path}/counts") if stored else spark.createDataFrame([], COUNTS)
    return _totals(counts).select(F.col("key").alias("template"), "hour_start", F.col("events").alias("deliveries"), F.col("persons").alias("recipients"))
