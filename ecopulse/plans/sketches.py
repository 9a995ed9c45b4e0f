"""Approximate reports from mergeable sketches, for long ranges and very large logs.

Distinct counts use theta sketches (exact while a cell holds fewer values
than the sketch's nominal size, about 1.6% relative error beyond with
lgK = 14); quantiles use Greenwald-Khanna summaries; frequent terms use a
frequent-items summary.  Every sketch is built by partial aggregation per
task and merged, so no task ever sees more than one summary per cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.periods import DEFAULT_PERIOD, Period, date_lit, in_period, shift_months, ts_lit
from ecopulse.functions.text import non_blank, search_term
from ecopulse.operators.dimensions import cohort, memberships
from ecopulse.sources.tables import Tables


def _distinct_estimate(col: str, lg_k: int = 14):
    return F.theta_sketch_estimate(F.theta_sketch_agg(F.col(col), lg_k))


def approx_daily_active_users(t: Tables, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per ecosystem id and day over the whole action log."""
    eco = t["ecosystem"].select(F.col("id").alias("ecosystem_id"))
    a = (t["user_actions"].where(F.col("user_id").isNotNull()).join(eco, "ecosystem_id", "left_semi"))
    return (a.groupBy("ecosystem_id", F.to_date("created_at").alias("day"))
            .agg(_distinct_estimate("user_id", lg_k).cast("bigint").alias("dau_estimate"))
            .orderBy("ecosystem_id", "day"))


def approx_searchers_per_query(t: Tables, lg_k: int = 14) -> DataFrame:
    """Exact searches and estimated distinct searchers per normalised term, whole search log."""
    s = t["track_search_results"].where(F.col("created_by").isNotNull() & non_blank("query"))
    return (s.groupBy(search_term("query").alias("query"))
            .agg(F.count(F.lit(1)).alias("searches"),
                 _distinct_estimate("created_by", lg_k).cast("bigint").alias("searchers_estimate"))
            .orderBy(F.desc("searches"), "query"))


def approx_top_search_terms(t: Tables, period: Period = DEFAULT_PERIOD, k: int = 100,
                            tracked: int = 10000) -> DataFrame:
    """The most frequent normalised terms of the period from a frequent-items summary of ``tracked`` items."""
    s = (t["track_search_results"].where(in_period("created_at", period) & non_blank("query"))
         .select(search_term("query").alias("q")))
    top = s.agg(F.expr(f"approx_top_k(q, {int(k)}, {int(tracked)})").alias("_top"))
    return (top.select(F.explode("_top").alias("_e"))
            .select(F.col("_e.item").alias("query"), F.col("_e.count").cast("bigint").alias("searches_estimate"))
            .orderBy(F.desc("searches_estimate"), "query"))


def approx_first_action_quantiles(t: Tables, period: Period = DEFAULT_PERIOD, accuracy: int = 10000) -> DataFrame:
    """Quartiles and tail percentiles of minutes from signup to first later action, per ecosystem name.

    Each user's first action at or after signup comes from one grouped
    minimum; the percentiles come from mergeable summaries with rank error
    below ``1 / accuracy``.
    """
    c = cohort(t, period).withColumnRenamed("created_at", "signup_at")
    a = (t["user_actions"].where(F.col("user_id").isNotNull() & (F.col("created_at") >= ts_lit(period.lo)))
         .select("user_id", "created_at"))
    first = (c.join(a, "user_id").where(F.col("created_at") >= F.col("signup_at"))
             .groupBy("user_id", "signup_at").agg(F.min("created_at").alias("first_at")))
    minutes = first.select("user_id", F.timestamp_diff("MINUTE", F.col("signup_at"), F.col("first_at"))
                           .alias("minutes"))
    names = memberships(t).select("user_id", "ecosystem").distinct()
    rows = minutes.join(names, "user_id")
    q = F.percentile_approx("minutes", [0.25, 0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("ecosystem").agg(F.count(F.lit(1)).alias("users"), q.alias("_q"))
    return (out.select("ecosystem", "users", *[F.col("_q")[i].cast("bigint").alias(n)
                                               for i, n in enumerate(["p25", "p50", "p90", "p99"])])
            .orderBy("ecosystem"))


def month_spans(first: Period, months: int) -> list[Period]:
    """Every span of one or more whole months among ``months`` months, the earliest being ``first``."""
    starts = [shift_months(first.start, i) for i in range(months + 1)]
    return [Period(start, end - timedelta(days=1)) for i, start in enumerate(starts) for end in starts[i + 1:]]


def active_users_any_period(daily_users: DataFrame, ecosystem: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Estimated distinct active users of each period, per ecosystem id and for all together (NULL).

    Reads only the stored daily summaries (see ``curated.update_daily_users``) of the
    days that a period covers.  A period or ecosystem without activity has 0.
    """
    if not periods:
        raise ValueError("no periods given")
    spans = F.array(*[F.struct(date_lit(p.start).alias("first_day"), date_lit(p.end).alias("last_day")) for p in periods])
    stored = (daily_users.where(F.col("day").between(date_lit(min(p.start for p in periods)), date_lit(max(p.end for p in periods))))
              .select("users", F.explode(F.array("ecosystem_id", F.lit(None))).alias("ecosystem_id"), "day")
              .select(F.explode(F.filter(spans, lambda p: F.col("day").between(p["first_day"], p["last_day"]))).alias("p"), "ecosystem_id", "users"))
    everyone = ecosystem.sparkSession.range(1).select(F.lit(None).cast("bigint").alias("ecosystem_id"))
    asked = (ecosystem.select(F.col("id").alias("ecosystem_id")).unionByName(everyone)
             .select(F.explode(spans).alias("p"), "ecosystem_id", F.lit(None).cast("binary").alias("users")))
    merged = stored.unionByName(asked).groupBy("p", "ecosystem_id").agg(
        F.count("users").alias("days"), F.hll_sketch_estimate(F.hll_union_agg("users")).alias("estimate"))
    return (merged.select("p.first_day", "p.last_day", "ecosystem_id",
                          F.when(F.col("days") > 0, F.col("estimate")).otherwise(0).cast("bigint").alias("active_users_estimate"))
            .orderBy("first_day", "last_day", "ecosystem_id"))
