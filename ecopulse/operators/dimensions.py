"""Cohorts, memberships and the small dimension joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.periods import Period, in_period, live
from ecopulse.sources.tables import Tables


def ecosystems(t: Tables) -> DataFrame:
    """``(ecosystem_id, ecosystem)``.

    No broadcast hint: the planner broadcasts this side only when its
    measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (the
    usual case for a list of communities) and shuffles it otherwise, so a
    dimension that grows can never be replicated to every task unchecked.
    """
    return t["ecosystem"].select(F.col("id").alias("ecosystem_id"), F.col("name").alias("ecosystem"))


def memberships(t: Tables, how: str = "inner") -> DataFrame:
    """``(user_id, ecosystem_id, ecosystem)``: one row per bridge row, repeats kept.

    With ``how="left"`` unknown ecosystem ids keep their row with a NULL name.
    """
    bridge = t["users_ecosystems"].select("user_id", "ecosystem_id")
    return bridge.join(ecosystems(t), "ecosystem_id", how)


def live_user_ids(t: Tables) -> DataFrame:
    return t["users"].where(live()).select(F.col("id").alias("user_id"))


def deleted_user_ids(t: Tables) -> DataFrame:
    return t["users"].where(F.col("deleted_at").isNotNull()).select(F.col("id").alias("user_id"))


def cohort(t: Tables, period: Period, *extra: str) -> DataFrame:
    """Live users created in ``period``: ``(user_id, created_at, *extra)``."""
    cols = [F.col("id").alias("user_id"), "created_at", *extra]
    return t["users"].where(live() & in_period("created_at", period)).select(*cols)


def without_deleted_users(df: DataFrame, t: Tables, key: str) -> DataFrame:
    """Drop rows whose ``key`` names a soft-deleted user; NULL and unknown keys stay.

    Rows with a NULL key go around the join and are appended back, so the
    NULL group (often the largest one, such as anonymous searches) is never
    hashed into a single shuffle partition.
    """
    deleted = deleted_user_ids(t).withColumnRenamed("user_id", key)
    known = df.where(F.col(key).isNotNull()).join(deleted, key, "left_anti")
    return known.unionByName(df.where(F.col(key).isNull()))


def categories(t: Tables) -> DataFrame:
    """``(category_id, category)``: the name resources carry for each category id."""
    return (t["resources"].where(F.col("category_id").isNotNull())
            .groupBy("category_id").agg(F.max("category_name").alias("category")))
