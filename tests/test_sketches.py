"""Sketch-based reports stay within their stated error of the exact answers."""

from __future__ import annotations

from ecopulse import jobs
from tests.compare import duck

EXACT_DAU = """
SELECT a.ecosystem_id, CAST(a.created_at AS DATE) AS day, count(DISTINCT a.user_id) AS n
FROM user_actions a WHERE a.user_id IS NOT NULL AND a.ecosystem_id IN (SELECT id FROM ecosystem) GROUP BY 1, 2
"""

EXACT_SEARCHERS = """
SELECT lower(trim(query, ' ')) AS q, count(*) AS searches, count(DISTINCT created_by) AS n
FROM track_search_results WHERE created_by IS NOT NULL AND query IS NOT NULL AND trim(query, ' ') <> '' GROUP BY 1
"""

EXACT_TERMS = """
SELECT lower(trim(query, ' ')) AS q, count(*) AS n FROM track_search_results
WHERE created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'
  AND query IS NOT NULL AND trim(query, ' ') <> '' GROUP BY 1
"""

MINUTES = """
WITH c AS (SELECT id, created_at FROM users WHERE deleted_at IS NULL
           AND created_at >= TIMESTAMP '2026-01-01' AND created_at < TIMESTAMP '2026-02-01'),
m AS (SELECT c.id, date_sub('minute', c.created_at, min(a.created_at)) AS minutes
      FROM c JOIN user_actions a ON a.user_id = c.id AND a.created_at >= c.created_at GROUP BY c.id, c.created_at)
SELECT DISTINCT e.name, m.id, m.minutes FROM m JOIN users_ecosystems ue ON ue.user_id = m.id
JOIN ecosystem e ON e.id = ue.ecosystem_id
"""


def _close(estimate: int, exact: int) -> bool:
    return estimate == exact if exact <= 10 else abs(estimate - exact) <= 0.05 * exact


def test_daily_active_users_estimates(spark, sf001):
    exact = {(r[0], r[1]): r[2] for r in duck(sf001).execute(EXACT_DAU).fetchall()}
    got = {(r.ecosystem_id, r.day): r.dau_estimate for r in jobs.approx_daily_active_users(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(_close(got[k], exact[k]) for k in exact)


def test_searchers_per_query_estimates(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001).execute(EXACT_SEARCHERS).fetchall()}
    got = {r.query: (r.searches, r.searchers_estimate) for r in jobs.approx_searchers_per_query(spark, sf001).collect()}
    assert set(got) == set(exact)
    for q, (searches, n) in exact.items():
        assert got[q][0] == searches
        assert _close(got[q][1], n)


def test_top_terms_within_error(spark, sf001):
    exact = {r[0]: r[1] for r in duck(sf001).execute(EXACT_TERMS).fetchall()}
    total = sum(exact.values())
    counts = sorted(exact.values(), reverse=True)
    kth = counts[min(99, len(counts) - 1)]
    got = {r.query: r.searches_estimate for r in jobs.approx_top_search_terms(spark, sf001).collect()}
    assert len(got) <= 100
    for q, est in got.items():
        assert abs(est - exact[q]) <= 0.001 * total
        assert exact[q] >= kth - 0.002 * total
    for q, n in exact.items():
        if n > kth + 0.002 * total:
            assert q in got


def test_first_action_quantiles_ranks(spark, sf001):
    groups: dict[str, list[int]] = {}
    for name, _, minutes in duck(sf001).execute(MINUTES).fetchall():
        groups.setdefault(name, []).append(minutes)
    got = {r.ecosystem: r for r in jobs.approx_first_action_quantiles(spark, sf001).collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        values.sort()
        n = len(values)
        row = got[name]
        assert row.users == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
