"""One entry point that runs every period report and writes each result to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecopulse.functions.periods import DEFAULT_PERIOD, Period
from ecopulse.plans import (accounts, acquisition, activation, content, engagement, error_ranges, health, models, notifications,
                            profiles, retention, search, sketches, visitors)
from ecopulse.sources.tables import Tables

# The reports that take a reporting period, by output folder name.
PERIOD_REPORTS: dict[str, Callable[[Tables, Period], DataFrame]] = {
    "signups_by_ecosystem": acquisition.signups_by_ecosystem,
    "signup_growth": acquisition.signup_growth,
    "signups_by_stakeholder": acquisition.signups_by_stakeholder,
    "signups_rollup": acquisition.signups_rollup,
    "visitor_conversion": visitors.visitor_conversion,
    "overall_visitor_conversion": visitors.overall_visitor_conversion,
    "missed_conversions": visitors.missed_conversions,
    "browsing_by_visitor_type": visitors.browsing_by_visitor_type,
    "visitor_engagement_histogram": visitors.visitor_engagement_histogram,
    "never_acted": activation.never_acted,
    "never_acted_users": activation.never_acted_users,
    "first_action_mix": activation.first_action_mix,
    "first_action_after_signup": activation.first_action_after_signup,
    "time_to_first_action": activation.time_to_first_action,
    "time_to_first_action_after_signup": activation.time_to_first_action_after_signup,
    "activation_rate": activation.activation_rate,
    "verification_latency": accounts.verification_latency,
    "action_volume": engagement.action_volume,
    "daily_active_users": engagement.daily_active_users,
    "repeat_engagement": engagement.repeat_engagement,
    "rolling_active_users": engagement.rolling_active_users,
    "dau_anomalies": engagement.dau_anomalies,
    "action_heatmap": engagement.action_heatmap,
    "action_transitions": engagement.action_transitions,
    "engagement_by_stakeholder": engagement.engagement_by_stakeholder,
    "cohort_retention": retention.cohort_retention,
    "publish_rate": content.publish_rate,
    "publish_latency_by_category": content.publish_latency_by_category,
    "creator_leaderboard": content.creator_leaderboard,
    "resource_bookmark_uptake": content.resource_bookmark_uptake,
    "resource_lifecycle_funnel": content.resource_lifecycle_funnel,
    "top_bookmarked_resources": content.top_bookmarked_resources,
    "search_quality": search.search_quality,
    "top_searches": search.top_searches,
    "zero_result_searches": search.zero_result_searches,
    "always_zero_searches": search.always_zero_searches,
    "repeated_failed_searches": search.repeated_failed_searches,
    "search_recovery": search.search_recovery,
    "search_to_bookmark_conversion": search.search_to_bookmark_conversion,
    "search_sessions": search.search_sessions,
    "related_search_terms": search.related_search_terms,
    "search_query_clusters": models.search_query_clusters,
    "notification_reach": notifications.notification_reach,
    "notification_followthrough": notifications.notification_followthrough,
    "template_fatigue": notifications.template_fatigue,
    "ecosystem_health_flags": health.ecosystem_health_flags,
    "content_demand_gap": health.content_demand_gap,
    "unmet_content_demand": health.unmet_content_demand,
    "rate_error_ranges": error_ranges.rate_error_ranges,
    "ecosystem_daily_kpis": profiles.ecosystem_daily_kpis,
    "approx_top_search_terms": sketches.approx_top_search_terms,
    "approx_first_action_quantiles": sketches.approx_first_action_quantiles,
}

# The reports on the state of one day; the run takes the last day of its period.
SNAPSHOT_REPORTS: dict[str, Callable[[Tables, date], DataFrame]] = {
    "dormant_users": retention.dormant_users,
    "entity_ytd": content.entity_ytd,
    "stale_drafts": content.stale_drafts,
}


def run_report(name: str, t: Tables, period: Period) -> DataFrame:
    """The report ``name`` for ``period``, or as of its last day."""
    return SNAPSHOT_REPORTS[name](t, period.end) if name in SNAPSHOT_REPORTS else PERIOD_REPORTS[name](t, period)


def monthly_report_run(t: Tables, out_folder: str, period: Period = DEFAULT_PERIOD,
                       reports: list[str] | None = None, parallel: int = 4) -> DataFrame:
    """Run every period and snapshot report for ``period`` and write each to ``<out_folder>/<report>/``.

    Each report is its own Spark job writing Parquet, and ``parallel`` of
    them are submitted at once so small reports do not leave the cluster
    idle; a failed run can be repeated and overwrites only its own folders.  Returns one row per
    report with its folder and row count (read back from the written files).
    """
    spark = t["users"].sparkSession
    root = out_folder.rstrip("/")
    names = reports or [*PERIOD_REPORTS, *SNAPSHOT_REPORTS]

    def write(name: str) -> tuple:
        path = f"{root}/{name}"
        run_report(name, t, period).write.mode("overwrite").parquet(path)
        return name, path, period.start, period.end

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        done = list(pool.map(write, names))
    listing = spark.createDataFrame(done, "report string, path string, period_start date, period_end date")
    counts = [spark.read.parquet(p).select(F.lit(n).alias("report")).groupBy("report").count()
              for n, p, _, _ in done]
    rows = counts[0]
    for c in counts[1:]:
        rows = rows.unionByName(c)
    return (listing.join(rows.withColumnRenamed("count", "rows"), "report", "left")
            .select("report", "path", "period_start", "period_end",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))
            .orderBy("report"))
