"""Runs of steady shares: against every possible cut, on planted changes and on the search log."""

from __future__ import annotations

from itertools import combinations
from math import log

import numpy as np
import pytest

from ecopulse.operators.segments import steady_runs
from ecopulse.plans import search
from tests.tables import bundle, ts, user


def cheapest_cut(total, hits):
    """The cheapest of all cuts, ties to fewer runs and then to earlier starts."""
    def cost(a, b):
        n, z = sum(total[a:b]), sum(hits[a:b])
        return -2 * sum(k * log(k / n) for k in (z, n - z) if k) + 3 * log(sum(total))

    size = len(total)
    cuts = [[0, *inner, size] for k in range(size) for inner in combinations(range(1, size), k)]
    best = min(cuts, key=lambda c: (round(sum(cost(a, b) for a, b in zip(c, c[1:])), 6), len(c), c))
    return [(a, b - 1) for a, b in zip(best, best[1:])]


def test_equals_the_best_of_all_cuts():
    rng = np.random.default_rng(5)
    for _ in range(60):
        size = int(rng.integers(1, 10))
        total = rng.integers(1, 40, size)
        hits = rng.binomial(total, rng.choice([0.0, 0.1, 0.6, 1.0], size))
        assert steady_runs(total, hits) == cheapest_cut(total.tolist(), hits.tolist())
    assert steady_runs([9, 9, 9], [9, 0, 9]) == cheapest_cut([9, 9, 9], [9, 0, 9])
    assert steady_runs([], []) == []


def test_finds_planted_changes_and_none_in_a_flat_series():
    assert steady_runs([50] * 60, [10] * 60) == [(0, 59)]
    assert steady_runs([50] * 60, [10] * 25 + [25] * 20 + [10] * 15) == [(0, 24), (25, 44), (45, 59)]


def test_shifts_of_the_search_log(spark):
    def searches(day, found, failed, eco=1, who=None):
        return [(eco, who, "q", n, ts(f"2026-01-{day:02d} 12:00")) for n in [3] * found + [0] * failed]

    rows = [row for day in (1, 2, 4) for row in searches(day, 20, 1)] + [row for day in (5, 6) for row in searches(day, 4, 17)]
    rows += searches(1, 0, 50, who=7) + searches(1, 5, 0, eco=77) + searches(3, 1, 0, eco=2) + [(2, 8, None, None, ts("2026-01-03 00:00"))]
    t = bundle(spark, users=[user(7, "2025-01-01", deleted="2026-02-01")], track_search_results=rows)
    got = [(r.ecosystem_id, r.first_day.day, r.last_day.day, r.searches, r.failed, r.failed_pct) for r in search.search_failure_shifts(t).collect()]
    assert got == [(1, 1, 4, 63, 3, 4.76), (1, 5, 6, 42, 34, 80.95), (2, 3, 3, 2, 0, 0.0)]
    assert search.search_failure_shifts(bundle(spark)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_runs_add_up_to_all_searches(spark, request, folder):
    from ecopulse.sources.tables import Tables
    t = Tables.from_folder(spark, request.getfixturevalue(folder))
    runs = search.search_failure_shifts(t).groupBy("ecosystem_id").sum("searches").collect()
    deleted = [r.id for r in t["users"].where("deleted_at IS NOT NULL").collect()]
    log_rows = [r for r in t["track_search_results"].collect() if r.created_by not in set(deleted)]
    known = {r.id for r in t["ecosystem"].collect()}
    assert sum(r[1] for r in runs) == sum(r.ecosystem_id in known for r in log_rows)
