"""Wide per-account and per-ecosystem-day tables for dashboards and downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.periods import DEFAULT_PERIOD, Period, in_period
from ecopulse.functions.text import email_key
from ecopulse.operators.calendar import day_sequence, per_row
from ecopulse.operators.dimensions import live_user_ids
from ecopulse.sources.tables import Tables


def user_profile_360(t: Tables) -> DataFrame:
    """One row per live account with memberships, groups and lifetime activity counts.

    Each source is reduced to one row per user before the joins; all sides
    are then partitioned by user id, so the chain of joins shuffles each side
    once.  The id and label lists are bounded by one user's memberships.
    """
    users = t["users"].where(F.col("deleted_at").isNull()).select(
        F.col("id").alias("user_id"), email_key("email").alias("email_key"))
    eco_ids = t["ecosystem"].select(F.col("id").alias("ecosystem_id"))
    ecos = (t["users_ecosystems"].join(eco_ids, "ecosystem_id", "left_semi")
            .groupBy("user_id").agg(F.sort_array(F.collect_set("ecosystem_id")).alias("ecosystems")))
    groups = (t["users_stakeholder_groups_profile"].groupBy("user_id")
              .agg(F.sort_array(F.collect_set("label")).alias("groups")))
    acts = (t["user_actions"].where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count_distinct("id").alias("actions"), F.min("created_at").alias("first_action_at"),
        F.max("created_at").alias("last_action_at"),
        F.count_distinct(F.to_date("created_at")).alias("active_days")))
    srch = (t["track_search_results"].where(F.col("created_by").isNotNull())
            .groupBy(F.col("created_by").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("searches"), F.count_if(F.col("results_count") == 0)
                 .alias("zero_result_searches")))
    marks = (t["bookmarks"].where(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("bookmarks")))
    notes = (t["notification_user"].where(F.col("user_id").isNotNull() & F.col("sent_at").isNotNull())
             .groupBy("user_id").agg(F.count(F.lit(1)).alias("notifications")))
    rows = users
    for side in (ecos, groups, acts, srch, marks, notes):
        rows = rows.join(side, "user_id", "left")
    zero = F.lit(0).cast("bigint")
    empty_ids = F.array().cast("array<bigint>")
    empty_labels = F.array().cast("array<string>")
    return rows.select(
        "user_id", "email_key",
        F.coalesce("ecosystems", empty_ids).alias("ecosystems"),
        F.coalesce("groups", empty_labels).alias("groups"),
        F.coalesce("actions", zero).alias("actions"), "first_action_at", "last_action_at",
        F.coalesce("active_days", zero).alias("active_days"),
        F.coalesce("searches", zero).alias("searches"),
        F.coalesce("zero_result_searches", zero).alias("zero_result_searches"),
        F.coalesce("bookmarks", zero).alias("bookmarks"),
        F.coalesce("notifications", zero).alias("notifications"))


def ecosystem_daily_kpis(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Signups, active users, searches, failed searches and bookmarks per ecosystem id and day.

    Every ecosystem id and day of the period has a row, zeros included; ids
    sharing a name stay apart.
    """
    eco = t["ecosystem"].select(F.col("id").alias("ecosystem_id"), F.col("name").alias("ecosystem"))
    grid = per_row(eco, day_sequence(period.start, period.end), "day")
    signups = (t["users"].where(F.col("deleted_at").isNull() & in_period("created_at", period))
               .select(F.col("id").alias("user_id"), F.to_date("created_at").alias("day"))
               .join(t["users_ecosystems"].select("user_id", "ecosystem_id"), "user_id")
               .groupBy("ecosystem_id", "day").agg(F.count_distinct("user_id").alias("signups")))
    active = (t["user_actions"].where(in_period("created_at", period) & F.col("user_id").isNotNull()
                                      & F.col("ecosystem_id").isNotNull())
              .select("ecosystem_id", "user_id", F.to_date("created_at").alias("day")).distinct()
              .join(live_user_ids(t), "user_id", "left_semi")
              .groupBy("ecosystem_id", "day").agg(F.count(F.lit(1)).alias("active_users")))
    searches = (t["track_search_results"].where(in_period("created_at", period))
                .groupBy("ecosystem_id", F.to_date("created_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("searches"),
                     F.count_if(F.col("results_count") == 0).alias("zero_result_searches")))
    marks = (t["bookmarks"].where(in_period("created_at", period))
             .groupBy("ecosystem_id", F.to_date("created_at").alias("day"))
             .agg(F.count(F.lit(1)).alias("bookmarks")))
    rows = grid
    for side in (signups, active, searches, marks):
        rows = rows.join(side, ["ecosystem_id", "day"], "left")
    counts = ["signups", "active_users", "searches", "zero_result_searches", "bookmarks"]
    return (rows.select("ecosystem_id", "ecosystem", "day",
                        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
            .orderBy("ecosystem_id", "day"))


def write_daily_partitions(df: DataFrame, path: str, day_col: str = "day") -> None:
    """Write ``df`` partitioned by day, replacing only the day partitions it holds."""
    (df.hint("rebalance", day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).parquet(path))
