"""Acquisition: who signs up, where, and how that compares with last year."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.functions.metrics import flag_sum, pct
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, between_instants, in_period, live, shift_months
from ecopulse.operators.calendar import month_sequence, per_row
from ecopulse.operators.dimensions import cohort, memberships
from ecopulse.sources.tables import Tables


def signups_by_ecosystem(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Signups of the period per ecosystem name, split by email verification.

    A user counts in each of their ecosystems; users without a membership
    drop out.  ``verified``/``unverified`` count joined bridge rows, so a
    repeated bridge row counts twice and ``verified_pct`` may exceed 100.
    """
    joined = cohort(t, period, "verified_at").join(memberships(t), "user_id")
    out = joined.groupBy("ecosystem").agg(
        F.count_distinct("user_id").alias("total_signups"),
        flag_sum(F.col("verified_at").isNotNull()).alias("verified"),
        flag_sum(F.col("verified_at").isNull()).alias("unverified"),
    )
    return (out.withColumn("verified_pct", pct("verified", "total_signups", 1))
            .orderBy(F.desc("total_signups"), "ecosystem"))


def signup_growth(t: Tables, period: Period = DEFAULT_PERIOD, previous: Period | None = None) -> DataFrame:
    """Live signups of ``period`` against ``previous`` (default: a year earlier).

    One scan of ``users`` with six conditional counts, turned into the rows
    ``total``, ``validated`` and ``non_validated``.  ``total`` always
    appears; a segment appears only when either period has a user in it.
    User ids are unique, so counting rows counts distinct users.
    """
    previous = previous or period.previous_year()
    users = t["users"].where(live() & (in_period("created_at", period) | in_period("created_at", previous)))
    cur, prev = in_period("created_at", period), in_period("created_at", previous)
    ver = F.col("verified_at").isNotNull()
    totals = users.agg(
        F.count_if(cur).alias("tc"), F.count_if(prev).alias("tp"),
        F.count_if(cur & ver).alias("vc"), F.count_if(prev & ver).alias("vp"),
        F.count_if(cur & ~ver).alias("nc"), F.count_if(prev & ~ver).alias("np"),
    )
    rows = totals.selectExpr(
        "stack(3, 'total', tc, tp, 1, 'validated', vc, vp, 2, 'non_validated', nc, np, 3) "
        "as (user_type, current_period, previous_period, _pos)")
    rows = rows.where((F.col("user_type") == "total") | ((F.col("current_period") + F.col("previous_period")) > 0))
    return (rows.withColumn("growth_pct", pct(F.col("current_period") - F.col("previous_period"),
                                              "previous_period", 2))
            .orderBy("_pos").drop("_pos"))


def signups_by_stakeholder(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct signups of the period per stakeholder group label."""
    groups = t["users_stakeholder_groups_profile"].select("user_id", "label")
    return (cohort(t, period).join(groups, "user_id")
            .groupBy(F.col("label").alias("stakeholder_group"))
            .agg(F.count_distinct("user_id").alias("users"))
            .orderBy(F.desc("users"), "stakeholder_group"))


def signups_rollup(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Distinct signups by ecosystem name and stakeholder label with subtotals and a grand total.

    Grouping sets (ecosystem, group), (ecosystem) and (group) come from one
    pass over the cohort's memberships and labels; a user without membership
    or label counts only where that column is rolled up.  The overall row is
    a separate global count, so it exists even for an empty cohort.
    """
    users = cohort(t, period)
    names = memberships(t).select("user_id", "ecosystem").distinct()
    labels = (t["users_stakeholder_groups_profile"]
              .select("user_id", F.col("label").alias("stakeholder_group")).distinct())
    rows = users.select("user_id").join(names, "user_id", "left").join(labels, "user_id", "left")
    sets = rows.groupingSets([["ecosystem", "stakeholder_group"], ["ecosystem"], ["stakeholder_group"]],
                             "ecosystem", "stakeholder_group").agg(
        F.count_distinct("user_id").alias("users"),
        F.grouping("ecosystem").cast("int").alias("ecosystem_rolled"),
        F.grouping("stakeholder_group").cast("int").alias("group_rolled"))
    sets = sets.where(((F.col("ecosystem_rolled") == 1) | F.col("ecosystem").isNotNull())
                      & ((F.col("group_rolled") == 1) | F.col("stakeholder_group").isNotNull()))
    total = users.agg(F.count(F.lit(1)).alias("users")).select(
        F.lit(None).cast("string").alias("ecosystem"), F.lit(None).cast("string").alias("stakeholder_group"),
        F.lit(1).alias("ecosystem_rolled"), F.lit(1).alias("group_rolled"), "users")
    cols = ["ecosystem", "stakeholder_group", "ecosystem_rolled", "group_rolled", "users"]
    return (sets.select(*cols).unionByName(total)
            .orderBy("ecosystem_rolled", "group_rolled", "ecosystem", "stakeholder_group"))


def ecosystem_monthly_growth(t: Tables, first_month: str = "2025-01-01", last_month: str = "2026-02-01") -> DataFrame:
    """Monthly live signups per ecosystem name with month-over-month and year-over-year growth.

    Every name and month has a row (zeros included); counts reach back a
    year before ``first_month`` for the year-over-year base.
    """
    fm, lm = date.fromisoformat(first_month), date.fromisoformat(last_month)
    base = shift_months(fm, -12)
    users = t["users"].where(live() & between_instants("created_at", base, shift_months(lm, 1)))
    per_month = (users.select(F.col("id").alias("user_id"), F.trunc("created_at", "month").alias("month"))
                 .join(memberships(t), "user_id")
                 .groupBy("ecosystem", "month").agg(F.count_distinct("user_id").alias("signups")))
    names = t["ecosystem"].select(F.col("name").alias("ecosystem")).distinct()
    grid = per_row(names, month_sequence(base, lm), "month")
    dense = (grid.join(per_month, ["ecosystem", "month"], "left")
             .withColumn("signups", F.coalesce("signups", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("ecosystem").orderBy("month")
    out = (dense.withColumn("prev_month", F.lag("signups", 1).over(w))
           .withColumn("prev_year", F.lag("signups", 12).over(w))
           .where(F.col("month") >= F.lit(fm)))
    return (out.select("ecosystem", "month", "signups", "prev_month", "prev_year",
                       _growth("prev_month").alias("mom_pct"), _growth("prev_year").alias("yoy_pct"))
            .orderBy("ecosystem", "month"))


def _growth(base_col: str) -> Column:
    return pct(F.col("signups") - F.col(base_col), base_col, 2)
