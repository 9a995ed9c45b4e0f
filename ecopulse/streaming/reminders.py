"""Notifications left unopened for a day, found while deliveries and openings stream in.

Both logs run through one query, which stores their rows by day and then closes the
days that have passed.  Days pass by the time that the slower log has reached, so
neither log needs to keep up with the other.  What is found is appended and never
written again; an opening that arrives after its delivery was listed is stored as a
correction.  A step reads only the days it closes and those its late rows belong to.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ecopulse.functions.periods import date_lit, ts_lit
from ecopulse.sources.versions import listed
from ecopulse.streaming.sinks import write_batch_partition

WAIT = timedelta(days=1)
LOG = "delivery_id bigint, template string, user_id bigint, at timestamp_ntz, kind string, day date, _batch bigint"
UNOPENED = "delivery_id bigint, template string, user_id bigint, sent_at timestamp_ntz"
LATE_OPENINGS = "delivery_id bigint, at timestamp_ntz"
PROGRESS = "closed_to timestamp_ntz, deliveries_to timestamp_ntz, openings_to timestamp_ntz, stored_batch bigint"


def _in_time(delivery: DataFrame, opening: DataFrame):
    """The opening belongs to the delivery and falls in the day after it was sent."""
    return ((delivery["delivery_id"] == opening["delivery_id"]) & (opening["at"] >= delivery["sent_at"])
            & (opening["at"] < delivery["sent_at"] + F.lit(WAIT)))


def _last_step(spark: SparkSession, path: str) -> tuple[int, Row]:
    """Number and progress of the last complete step; number -1 before the first."""
    numbers = [int(step.rsplit("=", 1)[1]) for step in listed(spark, f"{path}/progress/_batch=*")]
    if not numbers:
        return -1, Row(closed_to=datetime.min, deliveries_to=None, openings_to=None, stored_batch=-1)
    return max(numbers), spark.read.schema(PROGRESS).parquet(f"{path}/progress/_batch={max(numbers)}").first()


def close_days(spark: SparkSession, path: str, now: datetime | None = None) -> None:
    """List the deliveries whose day has passed since the last step and that nobody opened in time.

    ``now`` is an instant up to which both logs are known to be stored, such as the end
    of a finished log; without it, the time that the slower of the two has reached.  A
    step counts once its progress is written, so one that stopped halfway is repeated.
    """
    if not listed(spark, f"{path}/log"):
        return
    number, last = _last_step(spark, path)
    log = spark.read.schema(LOG).parquet(f"{path}/log")
    is_new = F.col("_batch") > last.stored_batch
    new = {row.kind: row for row in log.where(is_new).groupBy("kind").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max("_batch").alias("batch")).collect()}

    def reached(kind: str, before: datetime | None) -> datetime | None:
        return max((at for at in (before, new[kind].last if kind in new else None) if at), default=None)

    deliveries_to, openings_to = reached("delivery", last.deliveries_to), reached("opening", last.openings_to)
    clock = now or (min(deliveries_to, openings_to) if deliveries_to and openings_to else None)
    closed_to = max(last.closed_to, clock - WAIT) if clock else last.closed_to

    oldest = min(last.closed_to, new["delivery"].first) if "delivery" in new else last.closed_to
    due = (log.where((F.col("kind") == "delivery") & ((F.col("day") >= date_lit(last.closed_to.date())) | is_new))
           .where((F.col("at") <= ts_lit(closed_to)) & ((F.col("at") > ts_lit(last.closed_to)) | is_new))
           .select("delivery_id", "template", "user_id", F.col("at").alias("sent_at")))
    openings = log.where((F.col("kind") == "opening") & (F.col("day") >= date_lit(oldest.date()))).select("delivery_id", "at")
    write_batch_partition(due.join(openings, _in_time(due, openings), "left_anti"), f"{path}/unopened", number + 1, [])
    if "opening" in new and last.closed_to > datetime.min:
        late = log.where((F.col("kind") == "opening") & is_new & (F.col("at") < ts_lit(last.closed_to + WAIT)))
        write_batch_partition(late.select("delivery_id", "at"), f"{path}/late_openings", number + 1, [])

    stored = max([last.stored_batch, *(row.batch for row in new.values())])
    progress = spark.createDataFrame([(closed_to, deliveries_to, openings_to, stored)], PROGRESS).coalesce(1)
    write_batch_partition(progress, f"{path}/progress", number + 1, [])


def start_unopened_notifications(deliveries: DataFrame, events: DataFrame, path: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """Keep the list of unopened notifications under ``path`` current while both logs arrive.

    Deliveries that were never sent are left out.  Clicks count as openings.
    """
    sent = deliveries.where(F.col("sent_at").isNotNull()).select(
        F.col("id").alias("delivery_id"), "template", "user_id", F.col("sent_at").alias("at"), F.lit("delivery").alias("kind"))
    opened = events.where(F.col("event_type").isin("opened", "clicked")).select(
        "delivery_id", F.col("occurred_at").alias("at"), F.lit("opening").alias("kind"))
    rows = sent.unionByName(opened, allowMissingColumns=True).withColumn("day", F.to_date("at"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, f"{path}/log", batch_id, ["kind", "day"])
        close_days(batch.sparkSession, path)

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def unopened_notifications(spark: SparkSession, path: str) -> DataFrame:
    """Deliveries not opened within a day, as far as days are closed, without those whose opening arrived late."""
    if not listed(spark, f"{path}/unopened/*"):
        return spark.createDataFrame([], UNOPENED)
    found = spark.read.schema(UNOPENED).parquet(f"{path}/unopened")
    if listed(spark, f"{path}/late_openings/*"):
        late = spark.read.schema(LATE_OPENINGS).parquet(f"{path}/late_openings")
        found = found.join(late, _in_time(found, late), "left_anti")
    return found.dropDuplicates(["delivery_id"]).select("delivery_id", "template", "user_id", "sent_at")
