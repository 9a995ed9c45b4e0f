"""Curated tables built from raw extracts: loads, merges and rollups that reruns leave unchanged.

Each job writes what it changes to new folders and then publishes them in one
step (see ``versions``), so a run that stops anywhere leaves the table as it was
and a rerun gives the table that an undisturbed run would have given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ecopulse.functions.text import non_blank, search_term
from ecopulse.sources.tables import check_schema, schema_of
from ecopulse.sources.versions import add_folder, current_parts, listed, publish, read_parts, read_table


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Cluster rows by the partition columns before a partitioned write.

    The rebalance hint lets adaptive execution split a large day into several
    tasks and merge small days, so a write yields few, evenly sized files per
    partition instead of one file per task and partition.
    """
    return df.hint("rebalance", *cols)


def read_raw(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read raw Parquet files with the declared schema of ``table``.

    All file footers are merged first; a file whose columns or types differ
    from the declared schema makes the read fail instead of being coerced.
    """
    check_schema(spark.read.option("mergeSchema", "true").parquet(path), table)
    return spark.read.schema(schema_of(table)).parquet(path)


def _day_names(df: DataFrame) -> list[str]:
    """Names of the partition folders for the days in ``df``; there is one per calendar day at most."""
    return [f"day={row['day'] or '__HIVE_DEFAULT_PARTITION__'}" for row in df.select("day").distinct().collect()]


def _publish_days(days: DataFrame, table_path: str, touched: list[str]) -> None:
    """Make ``days`` the content of the ``touched`` days of the table."""
    spark = days.sparkSession
    folder = add_folder(rebalanced(days, "day"), table_path, "day")
    written = [path.rsplit("/", 1)[1] for path in listed(spark, f"{table_path}/data/{folder}/day=*")]
    others = {day: old for day, old in current_parts(spark, table_path).items() if day not in touched}
    publish(spark, table_path, others | {day: f"{folder}/{day}" for day in written})


def _merge_actions(new: DataFrame, table_path: str, touched: list[str]) -> None:
    """Merge ``new`` (with a ``day`` column) into the day-partitioned table, deduplicated by id.

    Only the ``touched`` days, those of ``new``, are read and written again.
    """
    stored = current_parts(new.sparkSession, table_path)
    old = read_parts(new.sparkSession, table_path, new.schema, [stored[day] for day in touched if day in stored])
    # dealt by id first: copies are rare, so looking for them in each piece of the input only takes memory
    _publish_days(old.unionByName(new).repartition("id").dropDuplicates(["id"]), table_path, touched)


def curate_user_actions(spark: SparkSession, raw_path: str, table_path: str) -> DataFrame:
    """Load raw action files into the day-partitioned action table, one row per action id.

    Re-delivered copies carry their original's ``created_at`` and so land in
    the same day partition; deduplicating the touched days against what is
    already stored drops copies across runs.  Returns the curated table.
    """
    new = read_raw(spark, raw_path, "user_actions").withColumn("day", F.to_date("created_at"))
    _merge_actions(new, table_path, _day_names(new))
    return read_table(spark, table_path, new.schema)


def curate_search_log(spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Load raw searches with the normalised term ``q``; blank or NULL queries go to quarantine.

    Searches have no id, so equal rows may be real repeats and all are kept.
    Each extract is a part of its own, named by ``raw_path``: loading it again
    replaces its rows, and loading another adds to them.
    """
    raw = read_raw(spark, raw_path, "track_search_results")
    ok = non_blank("query")
    good = raw.where(ok).withColumn("q", search_term("query")).withColumn("day", F.to_date("created_at"))
    for rows, path, partition in ((raw.where(~ok), quarantine_path, None), (rebalanced(good, "day"), table_path, "day")):
        folder = add_folder(rows, path, partition)
        publish(spark, path, current_parts(spark, path) | {raw_path: folder})
    return read_table(spark, table_path, good.schema)


DIMENSION_COLUMNS = ["id", "email", "created_at", "verified_at", "last_login", "deleted_at"]


def merge_users_dimension(spark: SparkSession, snapshot: DataFrame, dim_path: str) -> DataFrame:
    """Upsert a users snapshot into the dimension at ``dim_path`` (created when missing).

    Matched ids take the snapshot's values, new ids are inserted and ids
    missing from the snapshot are kept; soft-deleted accounts stay with
    ``deleted_at`` set.  Merging the same snapshot twice changes nothing.
    """
    snap = (check_schema(snapshot, "users").select(*DIMENSION_COLUMNS)
            .withColumn("is_live", F.col("deleted_at").isNull()))
    old = read_table(spark, dim_path, snap.schema)
    merged = snap.unionByName(old.join(snap.select("id"), "id", "left_anti"))
    publish(spark, dim_path, {"users": add_folder(merged, dim_path)})
    return read_table(spark, dim_path, snap.schema)


#: Actions that one task rolls up, so that its memory stays the same however long the log is.
ACTIONS_A_TASK = 1_000_000


def daily_activity(actions: DataFrame) -> DataFrame:
    """Per ``(user, ecosystem, day)``: number of actions and of action types, first and last time.

    ``actions`` holds each action once, as the curated action table does.
    """
    a = (actions.where(F.col("user_id").isNotNull())
         .select("id", "user_id", "ecosystem_id", "action", "created_at", F.to_date("created_at").alias("day")))
    keys = ["user_id", "ecosystem_id", "day"]
    return a.repartition(a.count() // ACTIONS_A_TASK + 1, *keys).groupBy(*keys).agg(
        F.count("id").alias("actions"),
        F.count_distinct("action").alias("action_types"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))


def update_daily_activity(spark: SparkSession, raw_path: str, actions_path: str, rollup_path: str) -> DataFrame:
    """Fold new raw actions into the curated action table, then rebuild the rollup's touched days.

    The rollup is recomputed from the deduplicated action table for exactly
    the days the run touched, so a re-delivered action never counts twice
    and rerunning after a stop gives the same rollup.
    """
    raw = read_raw(spark, raw_path, "user_actions").withColumn("day", F.to_date("created_at"))
    touched = _day_names(raw)
    _merge_actions(raw, actions_path, touched)
    stored = current_parts(spark, actions_path)
    rollup = daily_activity(read_parts(spark, actions_path, raw.schema, [stored[day] for day in touched]))
    _publish_days(rollup, rollup_path, touched)
    return read_table(spark, rollup_path, rollup.schema)


def update_daily_users(actions: DataFrame, ecosystem: DataFrame, table_path: str, lg_k: int = 14) -> DataFrame:
    """Fold ``actions`` into a table with one summary of the active users per ecosystem and day.

    A summary is a HyperLogLog sketch of at most ``2 ** lg_k`` bytes (standard error
    below 1% for 14) that can be merged with others, so any period can be answered
    without the actions.  Late actions change only their own day, and actions that are
    loaded again change nothing.  Returns the table.
    """
    spark = actions.sparkSession
    known = ecosystem.select(F.col("id").alias("ecosystem_id"))
    new = (actions.where(F.col("user_id").isNotNull()).join(known, "ecosystem_id", "left_semi")
           .groupBy("ecosystem_id", F.to_date("created_at").alias("day")).agg(F.hll_sketch_agg("user_id", lg_k).alias("users"))
           .select("ecosystem_id", "users", "day")).persist()
    touched = _day_names(new)
    if touched:
        stored = current_parts(spark, table_path)
        old = read_parts(spark, table_path, new.schema, [stored[day] for day in touched if day in stored])
        merged = old.unionByName(new).groupBy("ecosystem_id", "day").agg(F.hll_union_agg("users").alias("users"))
        _publish_days(merged.select(*new.columns), table_path, touched)
    new.unpersist()
    return read_table(spark, table_path, new.schema)
