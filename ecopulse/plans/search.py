"""Search behaviour: volume, quality, popular and failing terms, recovery and bursts."""

from __future__ import annotations

from datetime import date, timedelta

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ecopulse.functions.metrics import pct
from ecopulse.functions.periods import DEFAULT_PERIOD, Period, between_instants, in_period, week_start
from ecopulse.functions.text import non_blank, search_term
from ecopulse.operators.calendar import per_row
from ecopulse.operators.dimensions import ecosystems, without_deleted_users
from ecopulse.operators.ranking import top_k
from ecopulse.operators.segments import steady_runs
from ecopulse.operators.sessions import followed_within, gap_sessions
from ecopulse.plans.content import resource_bookmarks
from ecopulse.sources.tables import Tables


def _searches(t: Tables, period: Period) -> DataFrame:
    return t["track_search_results"].where(in_period("created_at", period))


def _terms(t: Tables, period: Period) -> DataFrame:
    """Non-blank searches of the period with their normalised term ``q``."""
    return _searches(t, period).where(non_blank("query")).withColumn("q", search_term("query"))


def search_quality(t: Tables, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Searches, searchers, mean results and zero-result rate per ecosystem name (NULL row included).

    Only searches by known deleted users are dropped.  Searches are first
    reduced to one row per ``(ecosystem_id, searcher)`` with partial sums, so
    the user check and the name lookup see one row per cell, and anonymous
    searches (a NULL searcher) are a single cell per ecosystem.
    """
    rc = F.col("results_count")
    cells = _searches(t, period).groupBy("ecosystem_id", "created_by").agg(
        F.count(F.lit(1)).alias("n"), F.sum(rc).alias("s"), F.count(rc).alias("c"),
        F.count_if(rc == 0).alias("z"))
    cells = without_deleted_users(cells, t, "created_by").join(ecosystems(t), "ecosystem_id", "left")
    out = cells.groupBy("ecosystem").agg(
        F.sum("n").alias("searches"),
        F.count_distinct("created_by").alias("unique_searchers"),
        F.round(F.try_divide(F.sum("s").cast("decimal(20,0)"), F.sum("c").cast("decimal(20,0)")), 2)
        .cast("double").alias("avg_results"),
        F.when(F.sum("c") > 0, F.sum("z")).alias("zero_results"),
    )
    return (out.withColumn("zero_result_pct", pct("zero_results", "searches", 2))
            .orderBy(F.desc("searches"), "ecosystem"))


def weekly_search_quality_by_ecosystem(t: Tables, first_week: date = date(2025, 12, 1),
                                       last_week: date = date(2026, 3, 2)) -> DataFrame:
    """Search quality per ecosystem name and Monday-to-Sunday week, to watch zero-result rates over time.

    The same measures as ``search_quality`` (only searches by known deleted
    users are dropped; a NULL ecosystem row collects NULL and unknown ids)
    for every week from ``first_week`` to ``last_week`` that has searches,
    plus the change of the zero-result rate from the ecosystem's previous
    calendar week (NULL when that week has no searches).  Searches are
    reduced to one row per ``(week, ecosystem_id, searcher)`` before the user
    check and the name lookup.
    """
    first_week, last_week = week_start(first_week), week_start(last_week)
    period = Period(first_week, last_week + timedelta(days=6))
    rc = F.col("results_count")
    cells = (_searches(t, period)
             .groupBy(F.date_trunc("week", "created_at").cast("date").alias("week"), "ecosystem_id", "created_by")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(rc).alias("s"), F.count(rc).alias("c"),
                  F.count_if(rc == 0).alias("z")))
    cells = without_deleted_users(cells, t, "created_by").join(ecosystems(t), "ecosystem_id", "left")
    out = cells.groupBy("week", "ecosystem").agg(
        F.sum("n").alias("searches"),
        F.count_distinct("created_by").alias("unique_searchers"),
        F.round(F.try_divide(F.sum("s").cast("decimal(20,0)"), F.sum("c").cast("decimal(20,0)")), 2)
        .cast("double").alias("avg_results"),
        F.when(F.sum("c") > 0, F.sum("z")).alias("zero_results"),
    ).withColumn("zero_result_pct", pct("zero_results", "searches", 2))
    w = Window.partitionBy("ecosystem").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev_pct = F.when(F.date_diff("week", prev_week) == 7, F.lag("zero_result_pct").over(w))
    out = out.withColumn("zero_result_pct_change",
                         F.round(F.col("zero_result_pct") - prev_pct, 2))
    return out.orderBy("week", F.desc("searches"), "ecosystem")


def top_searches(t: Tables, period: Period = DEFAULT_PERIOD, limit: int = 100) -> DataFrame:
    """The most searched normalised terms of the period, ties by term."""
    rc = F.col("results_count")
    out = _terms(t, period).groupBy(F.col("q").alias("query")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("created_by").alias("unique_searchers"),
        F.sum((rc == 0).cast("long")).alias("_zero"),
    )
    out = out.select("query", "searches", "unique_searchers", pct("_zero", "searches", 2).alias("zero_result_pct"))
    return top_k(out, limit, F.desc("searches"), F.asc("query"))


def zero_result_searches(t: Tables, period: Period = DEFAULT_PERIOD, limit: int = 100) -> DataFrame:
    """Terms that returned nothing at least once, by number of zero-result searches."""
    out = (_terms(t, period).where(F.col("results_count") == 0).groupBy(F.col("q").alias("query"))
           .agg(F.count(F.lit(1)).alias("times_searched"), F.count_distinct("created_by").alias("users_affected")))
    return top_k(out, limit, F.desc("times_searched"), F.asc("query"))


def always_zero_searches(t: Tables, period: Period = DEFAULT_PERIOD, limit: int = 100) -> DataFrame:
    """Terms whose every search with a known result count returned nothing in the period."""
    rows = _terms(t, period).where(F.col("results_count").isNotNull())
    out = (rows.groupBy(F.col("q").alias("query"))
           .agg(F.count(F.lit(1)).alias("times_searched"), F.count_distinct("created_by").alias("users_affected"),
                F.max("results_count").alias("_max"))
           .where(F.col("_max") == 0).drop("_max"))
    return top_k(out, limit, F.desc("times_searched"), F.asc("query"))


def repeated_failed_searches(t: Tables, period: Period = DEFAULT_PERIOD, min_repeats: int = 2,
                             limit: int = 200) -> DataFrame:
    """Live users repeating the same failing raw query in one ecosystem (a frustration signal).

    The result holds email addresses, which are personal data.  Rows are
    counted per ``(ecosystem_id, user, raw query)`` before the user and
    ecosystem lookups.
    """
    rows = _searches(t, period).where((F.col("results_count") == 0) & non_blank("query")
                                      & F.col("created_by").isNotNull())
    cells = rows.groupBy("ecosystem_id", "created_by", "query").agg(F.count(F.lit(1)).alias("n"))
    users = t["users"].where(F.col("deleted_at").isNull()).select(F.col("id").alias("created_by"), "email")
    cells = cells.join(users, "created_by").join(ecosystems(t), "ecosystem_id")
    out = (cells.groupBy("ecosystem", "email", "query").agg(F.sum("n").alias("repeated_searches"))
           .where(F.col("repeated_searches") >= min_repeats))
    return top_k(out, limit, F.desc("repeated_searches"), F.asc("ecosystem"), F.asc("email"), F.asc("query"))


def search_term_weekly_trend(t: Tables, first_week: date = date(2025, 12, 1),
                             last_week: date = date(2026, 3, 2)) -> DataFrame:
    """Weekly searches per normalised term with the change from the previous week.

    Every week from a term's first searched week to ``last_week`` has a row,
    zeros included.
    """
    first_week, last_week = week_start(first_week), week_start(last_week)
    period = Period(first_week, last_week + timedelta(days=6))
    counts = (_terms(t, period).groupBy(F.col("q").alias("query"),
                                        F.date_trunc("week", "created_at").cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("searches")))
    firsts = counts.groupBy("query").agg(F.min("week").alias("_first"))
    grid = per_row(firsts, F.sequence(F.col("_first"), F.lit(last_week), F.expr("INTERVAL 7 DAY")), "week")
    dense = (grid.join(counts, ["query", "week"], "left")
             .select("query", "week", F.coalesce("searches", F.lit(0)).cast("bigint").alias("searches")))
    w = Window.partitionBy("query").orderBy("week")
    out = dense.withColumn("prev_searches", F.coalesce(F.lag("searches").over(w), F.lit(0)).cast("bigint"))
    return (out.withColumn("change_pct", pct(F.col("searches") - F.col("prev_searches"), "prev_searches", 2))
            .orderBy("query", "week"))


def search_recovery(t: Tables, period: Period = DEFAULT_PERIOD, within: timedelta = timedelta(minutes=10)) -> DataFrame:
    """How often a failed search is followed by a successful one of the same user within ``within``.

    A failure at t is recovered by a search with results in (t, t + within].
    """
    base = _searches(t, period)
    failed = (base.where((F.col("results_count") == 0) & F.col("created_by").isNotNull() & non_blank("query"))
              .select("created_by", "created_at", search_term("query").alias("q")))
    lo, hi = period.widen(after=within)
    ok = (t["track_search_results"].where((F.col("results_count") > 0) & F.col("created_by").isNotNull()
                                          & (F.col("created_at") > F.lit(lo.isoformat(sep=" ")).cast("timestamp_ntz"))
                                          & (F.col("created_at") <= F.lit(hi.isoformat(sep=" ")).cast("timestamp_ntz")))
          .select("created_by", "created_at"))
    one = timedelta(microseconds=1)
    flagged = followed_within(failed, ok, "created_by", "created_at", "created_at", one, within + one,
                              bucket=timedelta(hours=1), name="recovered")
    out = flagged.groupBy(F.col("q").alias("query")).agg(
        F.count(F.lit(1)).alias("failures"), F.count_if("recovered").alias("recovered"))
    return out.withColumn("recovery_pct", pct("recovered", "failures", 2)).orderBy(F.desc("failures"), "query")


def search_to_bookmark_conversion(t: Tables, period: Period = DEFAULT_PERIOD,
                                  within: timedelta = timedelta(minutes=30)) -> DataFrame:
    """Share of signed-in searches followed by a resource bookmark of the searcher, per ecosystem name.

    A search at t converts when the same user bookmarks a resource at s with
    ``t <= s < t + within`` (any ecosystem, either spelling of the type).
    Every search row counts, repeats included; searches without a searcher
    are left out.  The check is a range-frame window over ``(user, hour)``
    partitions, so no search is ever paired with a user's bookmarks.
    """
    s = (_searches(t, period).where(F.col("created_by").isNotNull())
         .select("ecosystem_id", "created_by", "created_at", "results_count"))
    lo, hi = period.widen(after=within)
    marks = (resource_bookmarks(t).where(F.col("user_id").isNotNull() & between_instants("created_at", lo, hi))
             .select(F.col("user_id").alias("created_by"), "created_at"))
    flagged = followed_within(s, marks, "created_by", "created_at", "created_at", timedelta(0), within,
                              bucket=max(within, timedelta(hours=1)), name="converted")
    out = flagged.join(ecosystems(t), "ecosystem_id", "left").groupBy("ecosystem").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("created_by").alias("searchers"),
        F.count_if("converted").alias("converted"),
        F.count_if(F.col("converted") & (F.col("results_count") == 0)).alias("converted_after_zero_results"),
    )
    return out.withColumn("conversion_pct", pct("converted", "searches", 2)).orderBy(F.desc("searches"), "ecosystem")


def search_sessions(t: Tables, period: Period = DEFAULT_PERIOD, gap: timedelta = timedelta(minutes=10)) -> DataFrame:
    """Search bursts (gaps over ``gap`` split them) per burst ecosystem: bursts, searches, failed bursts.

    A burst belongs to the ecosystem of its earliest search (ties: smallest
    id, NULL last) and failed when every search at its last instant found
    nothing.
    """
    rows = _searches(t, period).where(F.col("created_by").isNotNull())
    labelled = gap_sessions(rows, "created_by", "created_at", gap)
    bad = F.coalesce(F.col("results_count") != 0, F.lit(True))
    bursts = labelled.groupBy("created_by", "session_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("created_at", F.col("ecosystem_id").isNull().alias("_nul"), "ecosystem_id")).alias("_first"),
        F.max(F.struct("created_at", bad.alias("_bad"))).alias("_last"),
    )
    out = bursts.groupBy(F.col("_first.ecosystem_id").alias("ecosystem_id")).agg(
        F.count(F.lit(1)).alias("bursts"), F.sum("n").alias("searches"),
        F.count_if(~F.col("_last._bad")).alias("failed_bursts"))
    return out.orderBy("ecosystem_id")


def related_search_terms(t: Tables, period: Period = DEFAULT_PERIOD, within: timedelta = timedelta(minutes=10),
                         min_users: int = 3) -> DataFrame:
    """Pairs of normalised terms one user searches within ``within`` of each other, by distinct users.

    Time is cut into ``within``-wide buckets.  A pair ``(a, b)`` occurs in one
    bucket exactly when a's first search there precedes b's last one, and
    across two adjacent buckets exactly when b's first search in the later
    one is at most ``within`` after a's last search in the earlier one.  So
    each user's searches are first reduced to one row per ``(user, term,
    bucket)`` holding the first and last instant, and only those rows are
    paired: a user repeating the same terms adds no join rows, and the
    candidates of a bucket are the distinct term pairs the result needs.
    """
    w_us = int(within.total_seconds() * 1_000_000)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    us = F.timestamp_diff("MICROSECOND", epoch, F.col("created_at"))
    spans = (_terms(t, period).where(F.col("created_by").isNotNull())
             .groupBy("created_by", "q", F.floor(us / F.lit(w_us)).alias("b"))
             .agg(F.min(us).alias("lo"), F.max(us).alias("hi")))
    first = spans.select("created_by", F.col("q").alias("query"), "b", F.col("lo").alias("a_lo"),
                         F.col("hi").alias("a_hi"), F.lit(False).alias("_next"))
    # Each (user, term, bucket) row is also offered to the following bucket.
    first = first.unionByName(first.withColumn("b", F.col("b") + 1).withColumn("_next", F.lit(True)))
    second = spans.select("created_by", F.col("q").alias("related_query"), "b", F.col("lo").alias("b_lo"),
                          F.col("hi").alias("b_hi"))
    occurs = F.when(F.col("_next"), F.col("b_lo") - F.col("a_hi") <= F.lit(w_us)).otherwise(
        F.col("a_lo") < F.col("b_hi"))
    pairs = (first.join(second, ["created_by", "b"])
             .where((F.col("query") != F.col("related_query")) & occurs)
             .select("query", "related_query", "created_by").distinct())
    return (pairs.groupBy("query", "related_query").agg(F.count(F.lit(1)).alias("users"))
            .where(F.col("users") >= min_users).orderBy(F.desc("users"), "query", "related_query"))


def _failure_runs(days: pd.DataFrame) -> pd.DataFrame:
    """Runs of days with a steady share of failed searches, from one ecosystem's daily counts."""
    days = days.sort_values("day", ignore_index=True)
    cut = steady_runs(days["searches"].to_numpy(), days["failed"].to_numpy())
    return pd.DataFrame([(days["ecosystem_id"][a], days["day"][a], days["day"][b], days["searches"][a:b + 1].sum(), days["failed"][a:b + 1].sum())
                         for a, b in cut], columns=["ecosystem_id", "first_day", "last_day", "searches", "failed"])


def search_failure_shifts(t: Tables) -> DataFrame:
    """Spans of days between which an ecosystem's share of failed searches changed for good.

    Runs over the whole search log without searches by deleted users.  An ecosystem
    whose share only varies by chance has one span.  Spark reduces the log to one row
    per ecosystem and day; only these counts reach the search for the cuts.
    """
    cells = (t["track_search_results"].join(ecosystems(t), "ecosystem_id", "left_semi")
             .groupBy("ecosystem_id", F.to_date("created_at").alias("day"), "created_by")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("results_count") == 0).alias("z")))
    days = (without_deleted_users(cells, t, "created_by").groupBy("ecosystem_id", "day")
            .agg(F.sum("n").alias("searches"), F.sum("z").alias("failed")))
    runs = days.groupBy("ecosystem_id").applyInPandas(
        _failure_runs, "ecosystem_id bigint, first_day date, last_day date, searches bigint, failed bigint")
    return runs.withColumn("failed_pct", pct("failed", "searches", 2)).orderBy("ecosystem_id", "first_day")
