"""Activation: whether and how fast new accounts start acting."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import exact_mean, flag_sum, pct
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, between_instants, ts_lit
from ecopulse.operators.dimensions import cohort, memberships
from ecopulse.operators.intervals import activity_flags, earliest_event
from ecopulse.sources.tables import Tables


def _actions_per_user(t: Tables) -> DataFrame:
    """``(user_id, n)``: action rows per user over the whole log (partial-aggregated per task)."""
    return t["user_actions"].where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"))


def never_acted(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Signups of the period with no action, counted over the cohort-to-actions join.

    ``total_signups`` is the number of joined rows: a user with k action rows
    adds k and a user with none adds 1.  Action rows are counted per user
    first, so the join sees one row per user instead of the whole log.
    """
    joined = cohort(t, period).join(_actions_per_user(t), "user_id", "left")
    out = joined.agg(
        F.coalesce(F.sum(F.coalesce(F.col("n"), F.lit(1))), F.lit(0)).cast("bigint").alias("total_signups"),
        flag_sum(F.col("n").isNull()).alias("never_acted"),
    )
    return out.withColumn("inactive_pct", pct("never_acted", "total_signups", 2))


def never_acted_users(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Signups of the period with no action of any date, each user counted once."""
    actors = t["user_actions"].where(F.col("user_id").isNotNull()).select("user_id").distinct()
    joined = cohort(t, period).join(actors.withColumn("_acted", F.lit(True)), "user_id", "left")
    out = joined.agg(
        F.count(F.lit(1)).alias("total_signups"),
        F.count_if(F.col("_acted").isNull()).alias("never_acted"),
    )
    return out.withColumn("inactive_pct", pct("never_acted", "total_signups", 2))


def first_action_mix(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Users per first action, the first action being the earliest of any date.

    The earliest row with a non-NULL action wins, ties broken by action id,
    and its text is cut at the first comma.  A user whose rows all have a
    NULL action forms the NULL group; users without rows are absent.
    """
    actions = t["user_actions"].where(F.col("user_id").isNotNull())
    first = earliest_event(actions, "user_id", ["created_at", "id"], "action",
                           where=F.col("action").isNotNull())
    rows = first.join(cohort(t, period).select("user_id"), "user_id")
    return (rows.groupBy(F.substring_index(F.col("first.action"), ",", 1).alias("first_action"))
            .agg(F.count(F.lit(1)).alias("users"))
            .orderBy(F.desc("users"), "first_action"))


def _after_signup(t: Tables, period: Period) -> DataFrame:
    """Cohort users joined to their actions at or after signup."""
    c = cohort(t, period).withColumnRenamed("created_at", "signup_at")
    a = (t["user_actions"].where(F.col("user_id").isNotNull() & (F.col("created_at") >= ts_lit(period.lo)))
         .select("user_id", "id", "action", "created_at"))
    return c.join(a, "user_id").where(F.col("created_at") >= F.col("signup_at"))


def first_action_after_signup(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Users per first action at or after signup, full text kept (commas included)."""
    rows = _after_signup(t, period).where(F.col("action").isNotNull())
    first = earliest_event(rows, "user_id", ["created_at", "id"], "action")
    return (first.groupBy(F.col("first.action").alias("first_action"))
            .agg(F.count(F.lit(1)).alias("users"))
            .orderBy(F.desc("users"), "first_action"))


def time_to_first_action(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean whole minutes from signup to the earliest action of any date (may be negative)."""
    first = (t["user_actions"].where(F.col("user_id").isNotNull())
             .groupBy("user_id").agg(F.min("created_at").alias("first_at")))
    rows = cohort(t, period).join(first, "user_id")
    minutes = F.timestamp_diff("MINUTE", F.col("created_at"), F.col("first_at"))
    return rows.agg(exact_mean(minutes, 1).alias("avg_minutes_to_first_action"))


def time_to_first_action_after_signup(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Mean whole minutes from signup to the first action at or after signup."""
    first = _after_signup(t, period).groupBy("user_id", "signup_at").agg(F.min("created_at").alias("first_at"))
    minutes = F.timestamp_diff("MINUTE", F.col("signup_at"), F.col("first_at"))
    return first.agg(exact_mean(minutes, 1).alias("avg_minutes_to_first_action"))


def activated_cohort(t: Tables, period: Period, days: int = 7, *extra: str) -> DataFrame:
    """Cohort users with ``activated``: an action in ``[signup, signup + days)``, any ecosystem."""
    actions = t["user_actions"].where(between_instants("created_at", period.lo, period.hi + timedelta(days=days)))
    return activity_flags(cohort(t, period, *extra), actions, {"activated": (timedelta(0), timedelta(days=days))})


def activation_rate(t: Tables, period: Period = DEFAULT_PERIOD, days: int = 7) -> DataFrame:
    """Share of the period's signups per ecosystem who act within ``days`` of signing up.

    Bands start at the signup instant.  The action may be in any ecosystem
    and credits all of the user's memberships; it may fall after the period.
    The flag is computed once per user and only then expanded by membership.
    """
    flagged = activated_cohort(t, period, days).join(memberships(t), "user_id")
    col = f"activated_within_{days}d"
    out = flagged.groupBy("ecosystem").agg(
        F.count_distinct("user_id").alias("signups"),
        flag_sum(F.col("activated")).alias(col),
    )
    return (out.withColumn(f"activation_{days}d_pct", pct(col, "signups", 2))
            .orderBy(F.desc(f"activation_{days}d_pct"), "ecosystem"))
