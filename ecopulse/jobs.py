"""Runnable jobs: each takes a session and a folder of raw tables.

``report(spark, folder)`` reads ``<folder>/<table>.parquet`` and runs the
report of the same name with its default parameters (period January 2026,
snapshot date 2026-03-09).  Jobs that maintain tables write under the
cluster's shared ``spark.checkpoint.dir`` and return the written result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ecopulse.functions.periods import DEFAULT_AS_OF, Period
from ecopulse.plans import (accounts, acquisition, activation, content, engagement, error_ranges, graph, health, journeys, models,
                           notifications, profiles, quality, report_run, retention, search, sketches, visitors)
from ecopulse.session import checkpoint_root
from ecopulse.sources import curated
from ecopulse.sources.tables import Tables
from ecopulse.sources.versions import listed
from ecopulse.streaming import actions as stream_actions
from ecopulse.streaming import events as stream_events
from ecopulse.streaming import reminders

ACTIONS_DDL = ("id bigint, user_id bigint, ecosystem_id bigint, action string, created_at timestamp_ntz, "
               "day date")


def _t(spark: SparkSession, folder: str) -> Tables:
    return Tables.from_folder(spark, folder)


def _read_daily(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned table back with the writer's column order and types."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for this run's tables under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/ecopulse/{job}/{uuid.uuid4().hex}"


def signups_by_ecosystem(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.signups_by_ecosystem(_t(spark, folder))


def signup_growth(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.signup_growth(_t(spark, folder))


def signups_by_stakeholder(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.signups_by_stakeholder(_t(spark, folder))


def visitor_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.visitor_conversion(_t(spark, folder))


def overall_visitor_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.overall_visitor_conversion(_t(spark, folder))


def missed_conversions(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.missed_conversions(_t(spark, folder))


def browsing_by_visitor_type(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.browsing_by_visitor_type(_t(spark, folder))


def visitor_engagement_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.visitor_engagement_histogram(_t(spark, folder))


def visitor_signup_lag(spark: SparkSession, folder: str) -> DataFrame:
    return visitors.visitor_signup_lag(_t(spark, folder))


def never_acted(spark: SparkSession, folder: str) -> DataFrame:
    return activation.never_acted(_t(spark, folder))


def never_acted_users(spark: SparkSession, folder: str) -> DataFrame:
    return activation.never_acted_users(_t(spark, folder))


def first_action_mix(spark: SparkSession, folder: str) -> DataFrame:
    return activation.first_action_mix(_t(spark, folder))


def first_action_after_signup(spark: SparkSession, folder: str) -> DataFrame:
    return activation.first_action_after_signup(_t(spark, folder))


def time_to_first_action(spark: SparkSession, folder: str) -> DataFrame:
    return activation.time_to_first_action(_t(spark, folder))


def time_to_first_action_after_signup(spark: SparkSession, folder: str) -> DataFrame:
    return activation.time_to_first_action_after_signup(_t(spark, folder))


def activation_rate(spark: SparkSession, folder: str) -> DataFrame:
    return activation.activation_rate(_t(spark, folder))


def action_volume(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.action_volume(_t(spark, folder))


def daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.daily_active_users(_t(spark, folder))


def repeat_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.repeat_engagement(_t(spark, folder))


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.rolling_active_users(_t(spark, folder))


def dau_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.dau_anomalies(_t(spark, folder))


def action_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.action_heatmap(_t(spark, folder))


def user_lifecycle_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.user_lifecycle_monthly(_t(spark, folder))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return retention.cohort_retention(_t(spark, folder))


def dormant_users(spark: SparkSession, folder: str) -> DataFrame:
    return retention.dormant_users(_t(spark, folder))


def weekly_cohort_retention_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return retention.weekly_cohort_retention_matrix(_t(spark, folder))


def signup_conversion_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return retention.signup_conversion_funnel(_t(spark, folder))


def publish_rate(spark: SparkSession, folder: str) -> DataFrame:
    return content.publish_rate(_t(spark, folder))


def entity_ytd(spark: SparkSession, folder: str) -> DataFrame:
    return content.entity_ytd(_t(spark, folder))


def publish_latency_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return content.publish_latency_by_category(_t(spark, folder))


def creator_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return content.creator_leaderboard(_t(spark, folder))


def stale_drafts(spark: SparkSession, folder: str) -> DataFrame:
    return content.stale_drafts(_t(spark, folder))


def resource_bookmark_uptake(spark: SparkSession, folder: str) -> DataFrame:
    return content.resource_bookmark_uptake(_t(spark, folder))


def resource_lifecycle_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return content.resource_lifecycle_funnel(_t(spark, folder))


def top_bookmarked_resources(spark: SparkSession, folder: str) -> DataFrame:
    return content.top_bookmarked_resources(_t(spark, folder))


def bookmark_entity_mix(spark: SparkSession, folder: str) -> DataFrame:
    return content.bookmark_entity_mix(_t(spark, folder))


def search_quality(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_quality(_t(spark, folder))


def weekly_search_quality_by_ecosystem(spark: SparkSession, folder: str) -> DataFrame:
    return search.weekly_search_quality_by_ecosystem(_t(spark, folder))


def search_to_bookmark_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_to_bookmark_conversion(_t(spark, folder))


def top_searches(spark: SparkSession, folder: str) -> DataFrame:
    return search.top_searches(_t(spark, folder))


def zero_result_searches(spark: SparkSession, folder: str) -> DataFrame:
    return search.zero_result_searches(_t(spark, folder))


def always_zero_searches(spark: SparkSession, folder: str) -> DataFrame:
    return search.always_zero_searches(_t(spark, folder))


def repeated_failed_searches(spark: SparkSession, folder: str) -> DataFrame:
    return search.repeated_failed_searches(_t(spark, folder))


def search_term_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_term_weekly_trend(_t(spark, folder))


def search_recovery(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_recovery(_t(spark, folder))


def search_failure_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_failure_shifts(_t(spark, folder))


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return search.search_sessions(_t(spark, folder))


def related_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return search.related_search_terms(_t(spark, folder))


def notification_reach(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_reach(_t(spark, folder))


def notification_followthrough(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_followthrough(_t(spark, folder))


def template_fatigue(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.template_fatigue(_t(spark, folder))


def notification_open_curve(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_open_curve(_t(spark, folder))


def signup_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.signup_attribution(_t(spark, folder))


def referrer_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.referrer_removal_effect(_t(spark, folder))


def resource_signup_paths(spark: SparkSession, folder: str) -> DataFrame:
    return journeys.resource_signup_paths(_t(spark, folder))


def notification_load(spark: SparkSession, folder: str) -> DataFrame:
    return notifications.notification_load(_t(spark, folder))


def ecosystem_health_flags(spark: SparkSession, folder: str) -> DataFrame:
    return health.ecosystem_health_flags(_t(spark, folder))


def content_demand_gap(spark: SparkSession, folder: str) -> DataFrame:
    return health.content_demand_gap(_t(spark, folder))


def unmet_content_demand(spark: SparkSession, folder: str) -> DataFrame:
    return health.unmet_content_demand(_t(spark, folder))


def rate_error_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return error_ranges.rate_error_ranges(_t(spark, folder))


def duplicate_account_emails(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.duplicate_account_emails(_t(spark, folder))


def account_deletions_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_deletions_monthly(_t(spark, folder))


def verification_latency(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.verification_latency(_t(spark, folder))


def ecosystem_member_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.ecosystem_member_overlap(_t(spark, folder))


def signups_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.signups_rollup(_t(spark, folder))


def ecosystem_monthly_growth(spark: SparkSession, folder: str) -> DataFrame:
    return acquisition.ecosystem_monthly_growth(_t(spark, folder))


def user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.user_sessions(_t(spark, folder))


def action_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.action_transitions(_t(spark, folder))


def engagement_by_stakeholder(spark: SparkSession, folder: str) -> DataFrame:
    return engagement.engagement_by_stakeholder(_t(spark, folder))


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.data_quality_profile(_t(spark, folder))


def referential_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the orphan rows of each link under the shared checkpoint folder, then reports."""
    return quality.referential_integrity_report(_t(spark, folder), quarantine=_run_folder(spark, "quarantine"))


def user_profile_360(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.user_profile_360(_t(spark, folder))


def ecosystem_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Writes one partition per day of the period to a new table, then reads it back."""
    path = _run_folder(spark, "ecosystem_daily_kpis")
    df = profiles.ecosystem_daily_kpis(_t(spark, folder))
    profiles.write_daily_partitions(df, path)
    return _read_daily(spark, path, df.schema)


def approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_daily_active_users(_t(spark, folder))


def active_users_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Stores daily summaries of the action log in a new table and answers every span of months from October 2025 to February 2026."""
    t = _t(spark, folder)
    daily = curated.update_daily_users(t["user_actions"], t["ecosystem"], _run_folder(spark, "daily_users"))
    return sketches.active_users_any_period(daily, t["ecosystem"], sketches.month_spans(Period.month(2025, 10), 5))


def approx_searchers_per_query(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_searchers_per_query(_t(spark, folder))


def approx_top_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_top_search_terms(_t(spark, folder))


def approx_first_action_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_first_action_quantiles(_t(spark, folder))


def curate_user_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw action log into a new day-partitioned table and returns it."""
    return curated.curate_user_actions(spark, f"{folder}/user_actions.parquet",
                                       _run_folder(spark, "curated_user_actions"))


def curate_search_log(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the raw search log into a new day-partitioned table (blank queries to quarantine)."""
    run = _run_folder(spark, "curated_search_log")
    return curated.curate_search_log(spark, f"{folder}/track_search_results.parquet", f"{run}/log",
                                     f"{run}/quarantine")


def users_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merges the users snapshot into a new, empty dimension and returns the dimension."""
    snapshot = curated.read_raw(spark, f"{folder}/users.parquet", "users")
    return curated.merge_users_dimension(spark, snapshot, _run_folder(spark, "users_dimension"))


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Folds the raw action log into a new curated action table and its daily rollup."""
    run = _run_folder(spark, "user_daily_activity")
    return curated.update_daily_activity(spark, f"{folder}/user_actions.parquet", f"{run}/actions",
                                         f"{run}/rollup")


def _await(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    if not listed(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def stream_deduplicated_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the raw action file into a new day-partitioned table and returns the table."""
    run = _run_folder(spark, "stream_deduplicated_actions")
    stream = stream_actions.extract_stream(spark, folder, "user_actions")
    _await(stream_actions.start_deduplicated_actions(stream, f"{run}/table", f"{run}/checkpoint"))
    return _read_or_empty(spark, f"{run}/table", ACTIONS_DDL)


def stream_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the raw action file into a new daily active user table and returns it."""
    run = _run_folder(spark, "stream_daily_active_users")
    stream = stream_actions.extract_stream(spark, folder, "user_actions")
    query = stream_actions.start_daily_active_users(stream, _t(spark, folder)["ecosystem"], f"{run}/dau",
                                                    f"{run}/checkpoint")
    _await(query)
    return _read_or_empty(spark, f"{run}/dau", "ecosystem_id bigint, day date, dau bigint")


def stream_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Streams raw actions through deduplication into 30-minute-gap sessions and returns the current sessions."""
    run = _run_folder(spark, "stream_user_sessions")
    raw = stream_actions.extract_stream(spark, folder, "user_actions")
    _await(stream_actions.start_deduplicated_actions(raw, f"{run}/actions", f"{run}/checkpoint-actions"))
    deduped = spark.readStream.schema(StructType.fromDDL(ACTIONS_DDL)).parquet(f"{run}/actions")
    _await(stream_actions.start_user_sessions(deduped, f"{run}/versions", f"{run}/checkpoint-sessions"))
    if not listed(spark, f"{run}/versions"):
        return spark.createDataFrame([], StructType.fromDDL(stream_actions.SESSION_OUTPUT))
    return stream_actions.current_sessions(spark, f"{run}/versions")


def stream_failed_search_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the raw search file into new alerts, closed at the end of the log, and returns them."""
    run = _run_folder(spark, "stream_failed_search_alerts")
    stream = stream_actions.extract_stream(spark, folder, "track_search_results")
    _await(stream_events.start_failed_search_alerts(stream, f"{run}/alerts", f"{run}/checkpoint"))
    stream_events.close_failed_search_alerts(spark, f"{run}/alerts", now=Period(DEFAULT_AS_OF, DEFAULT_AS_OF).hi)
    return stream_events.failed_search_alerts(spark, f"{run}/alerts")


def stream_notification_delivery_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the raw delivery file into new hourly counts and returns them."""
    run = _run_folder(spark, "stream_notification_delivery_counts")
    stream = stream_actions.extract_stream(spark, folder, "notification_user")
    _await(stream_events.start_notification_delivery_counts(stream, f"{run}/counts", f"{run}/checkpoint"))
    return stream_events.notification_delivery_counts(spark, f"{run}/counts")


def stream_unopened_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the delivery and opening logs into a new list of unopened notifications, closed at the end of the logs."""
    run = _run_folder(spark, "stream_unopened_notifications")
    deliveries = stream_actions.extract_stream(spark, folder, "notification_user")
    events = stream_actions.extract_stream(spark, folder, "notification_events")
    _await(reminders.start_unopened_notifications(deliveries, events, f"{run}/reminders", f"{run}/checkpoint"))
    reminders.close_days(spark, f"{run}/reminders", now=Period(DEFAULT_AS_OF, DEFAULT_AS_OF).hi)
    return reminders.unopened_notifications(spark, f"{run}/reminders")


def resource_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    return graph.resource_influence_rank(_t(spark, folder))


def co_bookmark_communities(spark: SparkSession, folder: str) -> DataFrame:
    return graph.co_bookmark_communities(_t(spark, folder))


def bookmark_core_groups(spark: SparkSession, folder: str) -> DataFrame:
    return graph.bookmark_core_groups(_t(spark, folder))


def account_identity_map(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_identity_map(_t(spark, folder))


def activation_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.activation_propensity(_t(spark, folder))


def churn_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_risk_scores(_t(spark, folder))


def resource_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    return models.resource_recommendations(_t(spark, folder))


def search_query_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.search_query_clusters(_t(spark, folder))


def signup_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.signup_forecast(_t(spark, folder))


def monthly_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs every period report for January 2026 into a new folder and lists what it wrote."""
    return report_run.monthly_report_run(_t(spark, folder), _run_folder(spark, "monthly_report_run"))
