"""Streams over the action log: deduplicated load, daily active users and user sessions."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType

from ecopulse.sources.tables import schema_of
from ecopulse.sources.versions import listed
from ecopulse.streaming.sinks import upsert_partitions, write_batch_partition

LATENESS = "21 days"
ACTION_COLUMNS = ["id", "user_id", "ecosystem_id", "action", "created_at", "day"]


def raw_stream(spark: SparkSession, folder: str, table: str, glob: str | None = None,
               max_files: int | None = None) -> DataFrame:
    """Raw files of ``table`` under ``folder`` as a stream, read with the declared schema."""
    reader = spark.readStream.schema(schema_of(table))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)


def extract_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The extract ``<folder>/<table>.parquet`` as a stream, whether it is one file or a folder of part files.

    Raises ``FileNotFoundError`` if there is neither, as a stream over nothing
    would end without rows and without an error.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{table}.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        raise FileNotFoundError(f"{folder}/{table}.parquet")
    if fs.getFileStatus(path).isDirectory():
        return raw_stream(spark, f"{folder}/{table}.parquet", table)
    return raw_stream(spark, folder, table, glob=f"{table}.parquet")


def _event_time(df: DataFrame, col: str = "created_at") -> DataFrame:
    """Watermarks need a zoned timestamp; the zone-less column is kept unchanged for output."""
    return df.withColumn("_event_time", F.col(col).cast("timestamp"))


def deduplicated_actions(stream: DataFrame) -> DataFrame:
    """Actions with re-delivered copies dropped; ids are remembered for 21 days of event time."""
    deduped = (_event_time(stream).withWatermark("_event_time", LATENESS)
               .dropDuplicatesWithinWatermark(["id"]))
    return deduped.withColumn("day", F.to_date("created_at")).select(*ACTION_COLUMNS)


def start_deduplicated_actions(stream: DataFrame, table_path: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Append deduplicated actions to a day-partitioned Parquet table (exactly once via the checkpoint)."""
    writer = (deduplicated_actions(stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy("day"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(table_path)


def start_daily_active_users(stream: DataFrame, ecosystem: DataFrame, dau_path: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Keep ``(ecosystem_id, day, dau)`` current, late rows updating their own day in place.

    The stream emits each ``(ecosystem, day, user)`` cell once (deduplicated
    in the state store), so a day's count only grows by the new cells of a
    micro-batch.  Each stored row remembers the batch that last changed it;
    a batch replayed after a failure finds its own id and adds nothing
    twice.  Only the day partitions a batch touches are rewritten.
    """
    eco = ecosystem.select(F.col("id").alias("ecosystem_id"))
    cells = (_event_time(stream.where(F.col("user_id").isNotNull())).join(eco, "ecosystem_id", "left_semi")
             .withWatermark("_event_time", LATENESS)
             .withColumn("day", F.to_date("created_at"))
             .dropDuplicatesWithinWatermark(["ecosystem_id", "day", "user_id"])
             .select("ecosystem_id", "day", "user_id"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = (batch.groupBy("ecosystem_id", "day").agg(F.count(F.lit(1)).alias("_inc"))
               .withColumn("_batch", F.lit(batch_id).cast("bigint"))).persist()
        # Batches that only advance the watermark bring no cells: leave the table alone.
        if new.isEmpty():
            new.unpersist()
            return
        if listed(spark, dau_path):
            old = (spark.read.schema(DAU_SCHEMA).parquet(dau_path)
                   .join(new.select("day").distinct(), "day", "left_semi")
                   .select("ecosystem_id", "day", "dau", F.col("_batch").alias("_old_batch")))
            rows = new.join(old, ["ecosystem_id", "day"], "left")
            applied = F.coalesce(F.col("_old_batch") == F.col("_batch"), F.lit(False))
            rows = rows.select("ecosystem_id", "day",
                               F.when(applied, F.col("dau"))
                               .otherwise(F.coalesce("dau", F.lit(0)) + F.col("_inc")).cast("bigint").alias("dau"),
                               "_batch")
        else:
            rows = new.select("ecosystem_id", "day", F.col("_inc").cast("bigint").alias("dau"), "_batch")
        upsert_partitions(rows, dau_path, ["ecosystem_id", "day"], "day", "stream_dau")
        new.unpersist()

    writer = (cells.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


DAU_SCHEMA = "ecosystem_id bigint, day date, dau bigint, _batch bigint"


SESSION_OUTPUT = "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, actions long, ecosystems long"
SESSION_STATE = "users array<long>, starts array<long>, ends array<long>, counts array<long>, ecos array<array<long>>"


def _merge_sessions(gap_us: int):
    """State function: fold a user bucket's new events into the open sessions of its users.

    Open sessions and new events are intervals; sorted by user and start, an
    interval joins the chain while its start is at most ``gap`` after the
    user's running end (vectorised pandas over all users of the bucket, so
    one Python call serves many users).  Distinct ecosystem ids travel as
    ``(interval, ecosystem)`` rows.  Sessions touched by new events are
    emitted; sessions ending more than ``gap`` before the watermark are
    final and leave the state.
    """
    epoch = pd.Timestamp("1970-01-01")
    one_us = pd.Timedelta(microseconds=1)

    def fn(key, batches, state):
        if state.hasTimedOut:
            state.remove()
            return
        new = pd.concat(list(batches), ignore_index=True)
        us = ((pd.to_datetime(new["created_at"]) - epoch) // one_us).astype("int64").to_numpy()
        iv = pd.DataFrame({"u": new["user_id"].astype("int64").to_numpy(), "s": us, "e": us, "c": 1, "new": True})
        eco = pd.DataFrame({"i": range(len(new)), "eco": new["ecosystem_id"]}).dropna()
        if state.exists:
            users, starts, ends, counts, ecos = state.get
            base = len(iv)
            old = pd.DataFrame({"u": list(users), "s": list(starts), "e": list(ends), "c": list(counts),
                                "new": False})
            iv = pd.concat([iv, old], ignore_index=True)
            old_eco = pd.DataFrame({"i": range(base, base + len(old)), "eco": [list(x) for x in ecos]})
            eco = pd.concat([eco, old_eco.explode("eco").dropna()], ignore_index=True)
        order = iv.sort_values(["u", "s", "e"], kind="mergesort")
        reach = order.groupby("u", sort=False)["e"].cummax()
        prev_reach = reach.shift(1)
        same_user = order["u"].eq(order["u"].shift(1))
        starts_group = ~same_user | ((order["s"] - prev_reach) > gap_us)
        iv["g"] = starts_group.cumsum().reindex(iv.index)
        merged = iv.groupby("g").agg(u=("u", "first"), s=("s", "min"), e=("e", "max"), c=("c", "sum"),
                                     new=("new", "max"))
        eco["g"] = iv["g"].to_numpy()[eco["i"].to_numpy(dtype="int64")]
        eco_sets = (eco.drop_duplicates(["g", "eco"]).sort_values("eco")
                    .groupby("g")["eco"].agg(lambda x: [int(v) for v in x]))
        merged["eco"] = [eco_sets.get(g, []) for g in merged.index]
        watermark_us = state.getCurrentWatermarkMs() * 1000
        keep = merged[merged["e"] + gap_us >= watermark_us]
        if len(keep):
            state.update((keep["u"].tolist(), keep["s"].tolist(), keep["e"].tolist(), keep["c"].tolist(),
                          keep["eco"].tolist()))
            state.setTimeoutTimestamp(int((keep["e"].max() + gap_us) // 1000) + 1)
        else:
            state.remove()
        out = merged[merged["new"]]
        if len(out):
            yield pd.DataFrame({
                "user_id": out["u"].astype("int64").to_numpy(),
                "session_start": epoch + pd.to_timedelta(out["s"].to_numpy(), unit="us"),
                "session_end": epoch + pd.to_timedelta(out["e"].to_numpy(), unit="us"),
                "actions": out["c"].astype("int64").to_numpy(),
                "ecosystems": [len(x) for x in out["eco"]],
            })

    return fn


def start_user_sessions(deduplicated: DataFrame, versions_path: str, checkpoint: str,
                        gap: timedelta = timedelta(minutes=30), buckets: int = 256,
                        available_now: bool = True) -> StreamingQuery:
    """Maintain 30-minute-gap sessions from a stream of deduplicated actions.

    State is kept per bucket of users (``buckets`` of them; raise it with the
    number of active users so each bucket's open sessions stay small).  Each
    micro-batch appends the new version of every session it touched under its
    batch partition; ``current_sessions`` keeps, per user, the versions not
    covered by a later one, so a late row that merges two emitted sessions
    leaves only the merged session.
    """
    gap_us = int(gap.total_seconds() * 1_000_000)
    events = (_event_time(deduplicated.where(F.col("user_id").isNotNull()))
              .withWatermark("_event_time", LATENESS)
              .withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)))
              .select("_bucket", "user_id", "created_at", "ecosystem_id", "_event_time"))
    sessions = events.groupBy("_bucket").applyInPandasWithState(
        _merge_sessions(gap_us), SESSION_OUTPUT, SESSION_STATE, "update", GroupStateTimeout.EventTimeTimeout)

    def append(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, versions_path, batch_id, [])

    writer = (sessions.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(append))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_sessions(spark: SparkSession, versions_path: str) -> DataFrame:
    """Latest sessions: versions not contained in a version of a later batch of the same user.

    The containment test joins on ``(user, day of the covered session's
    start)``, each later version being offered to every day it spans, so the
    work per user is bounded by the versions that share a day.
    """
    schema = StructType.fromDDL(SESSION_OUTPUT + ", _batch long")
    v = spark.read.schema(schema).parquet(versions_path)
    later = (v.select("user_id", F.col("session_start").alias("_s"), F.col("session_end").alias("_e"),
                      F.col("_batch").alias("_lb"))
             .withColumn("_day", F.explode(F.sequence(F.to_date("_s"), F.to_date("_e")))))
    mine = v.withColumn("_day", F.to_date("session_start"))
    covered = (mine.join(later, ["user_id", "_day"])
               .where((F.col("_lb") > F.col("_batch")) & (F.col("_s") <= F.col("session_start"))
                      & (F.col("session_end") <= F.col("_e")))
               .select("user_id", "session_start", "_batch").distinct())
    alive = mine.join(covered, ["user_id", "session_start", "_batch"], "left_anti")
    return alive.select("user_id", "session_start", "session_end", "actions", "ecosystems")
