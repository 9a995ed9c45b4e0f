"""Graph reports against brute-force computations on small inputs."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from ecopulse.plans.graph import bookmark_pairs
from ecopulse.sources.tables import Tables
from tests.compare import duck


def dense_pagerank(pairs: list[tuple[int, int]], damping: float = 0.85) -> dict[str, float]:
    nodes = sorted({f"u:{u}" for u, _ in pairs} | {f"r:{r}" for _, r in pairs})
    index = {n: i for i, n in enumerate(nodes)}
    a = np.zeros((len(nodes), len(nodes)))
    for u, r in set(pairs):
        a[index[f"u:{u}"], index[f"r:{r}"]] = a[index[f"r:{r}"], index[f"u:{u}"]] = 1.0
    m = a / a.sum(axis=0, keepdims=True)
    n = len(nodes)
    rank = np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))
    return {node: rank[i] for node, i in index.items()}


def test_influence_rank_on_tables(spark, sf001):
    t = Tables.from_folder(spark, sf001)
    pairs = [(r.user_id, r.resource_id) for r in bookmark_pairs(t).collect()]
    want = dense_pagerank(pairs)
    from ecopulse.plans.graph import resource_influence_rank
    rows = resource_influence_rank(t).collect()
    expected_users = duck(sf001).execute(
        "SELECT entity_id, count(DISTINCT user_id) FROM bookmarks WHERE entity_type IN ('resource', 'resources') "
        "AND user_id IS NOT NULL AND entity_id IN (SELECT id FROM resources) GROUP BY 1").fetchall()
    assert {r.resource_id: r.bookmarkers for r in rows} == dict(expected_users)
    assert max(abs(r.rank - want[f"r:{r.resource_id}"]) for r in rows) < 1e-11


def test_communities_cover_every_bookmarking_user(spark):
    made_up = [(1, "resource", 100, datetime(2026, 1, 5)), (2, "resources", 100, datetime(2026, 1, 6)),
               (3, "resource", 200, datetime(2026, 1, 7)), (None, "resource", 100, datetime(2026, 1, 7))]
    bookmarks = spark.createDataFrame([(u, 1, k, e, ts) for u, k, e, ts in made_up],
                                      "user_id bigint, ecosystem_id bigint, entity_type string, entity_id bigint, "
                                      "created_at timestamp_ntz")
    resources = spark.createDataFrame([(100,), (200,)], "id bigint")
    from ecopulse.plans.graph import co_bookmark_communities
    rows = co_bookmark_communities(Tables({"bookmarks": bookmarks, "resources": resources})).collect()
    by_user = {r.user_id: r for r in rows}
    assert set(by_user) == {1, 2, 3}
    assert by_user[1].community_id == by_user[2].community_id != by_user[3].community_id
    assert by_user[1].community_users == 2 and by_user[1].community_resources == 1
