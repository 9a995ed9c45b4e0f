"""Retention: daily and weekly signup cohorts, dormant accounts and the signup funnel."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.metrics import flag_sum, pct
from ecopulse.functions.periods import (DEFAULT_AS_OF, DEFAULT_PERIOD, Period, between_instants, shift_months,
                                        shift_years, ts_lit, week_start)
from ecopulse.operators.calendar import per_row, single, month_sequence
from ecopulse.operators.dimensions import cohort, memberships
from ecopulse.operators.intervals import activity_flags
from ecopulse.sources.tables import Tables


def cohort_retention(t: Tables, period: Period = DEFAULT_PERIOD, offsets: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Day-N retention of each daily signup cohort per ecosystem name.

    Day N is the 24 hours starting N days after the signup instant.  The
    action log is read once, bounded by the period plus the largest offset,
    and joined to the cohort once with all bands; flags are reduced per user
    before the membership expansion.  A cohort too young for day N shows 0.
    """
    bands = {f"d{n}": (timedelta(days=n), timedelta(days=n + 1)) for n in offsets}
    lo, hi = period.lo + timedelta(days=min(offsets)), period.hi + timedelta(days=max(offsets) + 1)
    actions = t["user_actions"].where(between_instants("created_at", lo, hi))
    flagged = activity_flags(cohort(t, period), actions, bands).join(memberships(t), "user_id")
    out = flagged.groupBy("ecosystem", F.to_date("created_at").alias("signup_day")).agg(
        F.count_distinct("user_id").alias("signups"),
        *[flag_sum(F.col(name)).alias(f"_{name}") for name in bands])
    return (out.select("ecosystem", "signup_day", "signups",
                       *[pct(f"_{name}", "signups", 2).alias(f"{name}_pct") for name in bands])
            .orderBy("signup_day", "ecosystem"))


def dormant_users(t: Tables, as_of: date = DEFAULT_AS_OF, years: int = 2) -> DataFrame:
    """Live users per stakeholder label whose last login is before ``as_of`` minus ``years``.

    The cut-off is midnight at the start of that day; 29 February moves to
    28 February.  A NULL last login is not counted.
    """
    cutoff = shift_years(as_of, -years)
    dormant = t["users"].where(F.col("deleted_at").isNull() & (F.col("last_login") < ts_lit(cutoff)))
    groups = t["users_stakeholder_groups_profile"].select("user_id", "label")
    return (dormant.select(F.col("id").alias("user_id")).join(groups, "user_id")
            .groupBy(F.col("label").alias("stakeholder_group"))
            .agg(F.count_distinct("user_id").alias("inactive_users"))
            .orderBy(F.desc("inactive_users"), "stakeholder_group"))


def weekly_cohort_retention_matrix(t: Tables, first_week: date = date(2025, 10, 6),
                                   last_week: date = date(2026, 2, 23), horizon: int = 12,
                                   last_activity_week: date = date(2026, 3, 2)) -> DataFrame:
    """Share of each Monday-to-Sunday signup cohort active in each of the following weeks.

    Activity is reduced to distinct ``(user, week)`` cells before joining the
    cohort, so the join is linear in active user-weeks.  Rows exist for every
    cohort week and offset 0..``horizon`` whose week starts by
    ``last_activity_week``, zeros included.
    """
    first_week, last_week = week_start(first_week), week_start(last_week)
    users = (t["users"].where(F.col("deleted_at").isNull())
             .select(F.col("id").alias("user_id"), F.date_trunc("week", "created_at").cast("date").alias("cohort_week"))
             .where((F.col("cohort_week") >= F.lit(first_week)) & (F.col("cohort_week") <= F.lit(last_week))))
    sizes = users.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    lo = first_week
    hi = last_activity_week + timedelta(days=7)
    weeks = (t["user_actions"].where(between_instants("created_at", lo, hi) & F.col("user_id").isNotNull())
             .select("user_id", F.date_trunc("week", "created_at").cast("date").alias("week")).distinct())
    active = (users.join(weeks, "user_id")
              .withColumn("week_offset", (F.datediff("week", "cohort_week") / 7).cast("int"))
              .where((F.col("week_offset") >= 0) & (F.col("week_offset") <= horizon))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    spark = t["users"].sparkSession
    cohorts = single(spark, F.sequence(F.lit(first_week), F.lit(last_week), F.expr("INTERVAL 7 DAY")), "cohort_week")
    grid = (per_row(cohorts, F.sequence(F.lit(0), F.lit(horizon)), "week_offset")
            .where(F.date_add("cohort_week", F.col("week_offset") * 7) <= F.lit(last_activity_week)))
    out = (grid.join(sizes, "cohort_week", "left").join(active, ["cohort_week", "week_offset"], "left")
           .select("cohort_week", F.col("week_offset").cast("int"),
                   F.coalesce("cohort_size", F.lit(0)).cast("bigint").alias("cohort_size"),
                   F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users")))
    return (out.withColumn("retention_pct", pct("active_users", "cohort_size", 2))
            .orderBy("cohort_week", "week_offset"))


def signup_conversion_funnel(t: Tables, first_month: date = date(2025, 10, 1),
                             last_month: date = date(2026, 2, 1)) -> DataFrame:
    """Monthly funnel of live signups: verified, verified within 24 h, active in week 1, back on day 7."""
    lo, hi = first_month, shift_months(last_month, 1)
    users = (t["users"].where(F.col("deleted_at").isNull() & between_instants("created_at", lo, hi))
             .select(F.col("id").alias("user_id"), "created_at", "verified_at"))
    actions = t["user_actions"].where(between_instants("created_at", lo, hi + timedelta(days=8)))
    bands = {"activated": (timedelta(0), timedelta(days=7)), "returned": (timedelta(days=7), timedelta(days=8))}
    flagged = activity_flags(users, actions, bands)
    v = F.col("verified_at")
    out = flagged.groupBy(F.trunc("created_at", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("signups"),
        F.count_if(v.isNotNull()).alias("verified"),
        F.count_if((v >= F.col("created_at")) & (v <= F.col("created_at") + F.expr("INTERVAL 24 HOURS")))
        .alias("verified_24h"),
        F.count_if("activated").alias("activated_7d"),
        F.count_if("returned").alias("returned_d7"),
    )
    months = single(t["users"].sparkSession, month_sequence(first_month, last_month), "month")
    cols = ["signups", "verified", "verified_24h", "activated_7d", "returned_d7"]
    return (months.join(out, "month", "left")
            .select("month", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in cols])
            .orderBy("month"))
