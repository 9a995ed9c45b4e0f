"""Physical plans: no Python evaluation, no Cartesian products, filters and columns reach the scan."""

from __future__ import annotations

import pytest

from ecopulse import jobs

BATCH_REPORTS = [
    "signups_by_ecosystem", "signup_growth", "visitor_conversion", "never_acted", "first_action_mix",
    "activation_rate", "action_volume", "daily_active_users", "repeat_engagement", "rolling_active_users",
    "cohort_retention", "publish_rate", "entity_ytd", "search_quality", "top_searches", "repeated_failed_searches",
    "notification_reach", "ecosystem_health_flags", "content_demand_gap", "unmet_content_demand",
    "user_sessions", "action_transitions", "search_recovery", "notification_followthrough", "user_profile_360",
    "related_search_terms", "weekly_search_quality_by_ecosystem", "resource_lifecycle_funnel",
    "search_to_bookmark_conversion", "template_fatigue",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_or_cartesian(spark, sf001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


def test_period_filter_and_pruning_reach_the_scan(spark, sf001):
    plan = plan_text(jobs.cohort_retention(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at)" in plan or "GreaterThanOrEqual(created_at" in plan
    assert "GreaterThanOrEqual(created_at,2026-01-01" in plan.replace(" ", "") or "created_at,2026-01-01" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "user_actions" in line]
    assert scan and all("action," not in line.split("ReadSchema")[-1] for line in scan)


def test_action_log_scanned_once_for_retention(spark, sf001):
    plan = plan_text(jobs.cohort_retention(spark, sf001))
    assert sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "user_actions.parquet" in line) == 1
