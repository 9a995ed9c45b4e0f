"""Active users of any period from stored daily summaries, against exact counts."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ecopulse.functions.periods import Period, in_period
from ecopulse.plans import sketches
from ecopulse.sources import curated
from ecopulse.sources.tables import Tables
from tests.tables import action, bundle


def test_late_and_repeated_actions(spark, tmp_path):
    path = str(tmp_path / "daily")
    january, both = Period.month(2026, 1), Period.of("2026-01-31", "2026-02-01")

    def load(*rows):
        t = bundle(spark, user_actions=rows)
        daily = curated.update_daily_users(t["user_actions"], t["ecosystem"], path)
        return {(r.first_day, r.ecosystem_id): r.active_users_estimate
                for r in sketches.active_users_any_period(daily, t["ecosystem"], [january, both]).collect()}

    first, last = january.start, both.start
    assert load() == {(day, eco): 0 for day in (first, last) for eco in (1, 2, None)}
    rows = [action(1, 5, "2026-01-03 10:00"), action(2, 5, "2026-01-31 23:59", eco=2), action(3, 6, "2026-02-01 00:00"), action(4, None, "2026-01-05 00:00"),
            action(5, 9, "2026-01-05 00:00", eco=42), action(6, 9, "2026-01-05 00:00", eco=None)]
    expected = {(first, 1): 1, (first, 2): 1, (first, None): 1, (last, 1): 1, (last, 2): 1, (last, None): 2}
    assert load(*rows) == expected
    assert load(*rows, rows[0]) == expected
    assert load(action(7, 8, "2026-01-03 00:00")) == expected | {(first, 1): 2, (first, None): 2}


def test_month_spans():
    spans = sketches.month_spans(Period.month(2025, 12), 3)
    assert [(p.start, p.end) for p in spans[:3]] == [(date(2025, 12, 1), date(2025, 12, 31)), (date(2025, 12, 1), date(2026, 1, 31)), (date(2025, 12, 1), date(2026, 2, 28))]
    assert len(spans) == 6


def test_estimates_stay_near_exact_counts(spark, tmp_path):
    from tests.conftest import data_root
    t = Tables.from_folder(spark, f"{data_root()}/sf0.1")
    periods = [Period.month(2025, 11), Period.of("2025-10-01", "2026-02-28")]
    daily = curated.update_daily_users(t["user_actions"], t["ecosystem"], str(tmp_path / "daily"))
    known = t["user_actions"].where("user_id IS NOT NULL").join(t["ecosystem"].select(F.col("id").alias("ecosystem_id")), "ecosystem_id", "left_semi")
    exact = {(p.start, r.ecosystem_id): r.n for p in periods
             for r in known.where(in_period("created_at", p)).rollup("ecosystem_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {(r.first_day, r.ecosystem_id): r.active_users_estimate for r in sketches.active_users_any_period(daily, t["ecosystem"], periods).collect()}
    assert {key: n for key, n in got.items() if n} == {key: pytest.approx(n, rel=0.05) for key, n in exact.items()}
