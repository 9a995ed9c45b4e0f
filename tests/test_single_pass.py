"""Reports over the action log move it through few tasks' memory and read it no more often than they must."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from ecopulse import Tables
from ecopulse.sources import curated
from ecopulse.sources.tables import TABLE_SCHEMAS


@pytest.fixture
def log(spark):
    """Made-up tables of 60 accounts with four actions each, and a counter of the actions read."""
    signup = {i: datetime(2025, 10, 1) + timedelta(days=2 * i, hours=i % 24) for i in range(60)}
    rows = {"users": [(i, f"{i}@example.org", at, None, None, None) for i, at in signup.items()],
            "ecosystem": [(1, "one"), (2, "two")], "track_visitors": [],
            "user_actions": [(4 * i + k, i, 1 + k % 2, "open", at + timedelta(hours=30 * k * (i % 3) - 1))
                             for i, at in signup.items() for k in range(4)]}
    frames = {name: spark.createDataFrame(r, TABLE_SCHEMAS[name]) for name, r in rows.items()}
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    frames["user_actions"] = frames["user_actions"].mapInArrow(counted, TABLE_SCHEMAS["user_actions"])
    return Tables(frames), read, rows["user_actions"]


def test_daily_activity_is_dealt_into_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(curated, "ACTIONS_A_TASK", 10)
    at = datetime(2026, 1, 1, 12)
    rows = [(i, i % 5, None if i % 2 else 1, None if i == 0 else "open" if i % 3 else "edit", at + timedelta(minutes=i)) for i in range(35)]
    out = curated.daily_activity(spark.createDataFrame([*rows, (99, None, 1, "open", at)], TABLE_SCHEMAS["user_actions"]))
    assert "Expand" not in out._jdf.queryExecution().executedPlan().toString()
    assert out.rdd.getNumPartitions() == 4
    want = set()
    for user in range(5):
        for ecosystem in (None, 1):
            own = [r for r in rows if r[1] == user and r[2] == ecosystem]
            want.add((user, ecosystem, date(2026, 1, 1), len(own), len({r[3] for r in own} - {None}), own[0][4], own[-1][4]))
    assert {tuple(r) for r in out.collect()} == want
