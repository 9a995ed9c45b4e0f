"""Connected groups, core numbers and the reports on them, against simple single-machine versions."""

from __future__ import annotations

import random
from collections import defaultdict

from ecopulse.operators.components import connected_groups, core_numbers
from ecopulse.plans.accounts import account_identity_map
from ecopulse.plans.graph import bookmark_core_groups, bookmark_pairs
from ecopulse.sources.tables import Tables
from tests.tables import bundle, ts, user


def reachable(links: dict, start) -> set:
    seen, todo = {start}, [start]
    while todo:
        for other in links[todo.pop()] - seen:
            seen.add(other)
            todo.append(other)
    return seen


def peeled(links: dict, k: int) -> dict:
    """The links between nodes that all keep at least ``k`` of them."""
    links = {node: set(others) for node, others in links.items()}
    while weak := [node for node, others in links.items() if len(others) < k]:
        for node in weak:
            for other in links.pop(node):
                links.get(other, set()).discard(node)
    return links


def core_groups(pairs: list[tuple[int, int]]) -> set[tuple]:
    links, out, k = defaultdict(set), {}, 1
    for u, r in pairs:
        links["u", u].add(("r", r))
        links["r", r].add(("u", u))
    while links := peeled(links, k):
        for kind, r in links:
            if kind == "r":
                group = reachable(links, (kind, r))
                resources = [i for side, i in group if side == "r"]
                out[r] = (r, k, min(resources), len(resources), len(group) - len(resources))
        k += 1
    return set(out.values())


def test_long_chains_stars_and_single_nodes(spark):
    chain = [(i, i + 1) for i in range(60)]
    star = [(1000, i) for i in range(1001, 1061)]
    links = spark.createDataFrame(chain + chain[:9] + [(b, a) for a, b in star] + [(5000, 5000)], "src bigint, dst bigint")
    groups = defaultdict(set)
    for r in connected_groups(links).collect():
        groups[r.group].add(r.node)
    assert sorted(map(len, groups.values())) == [61, 61]
    assert {min(g) for g in groups.values()} == {0, 1000}


def test_no_links(spark):
    links = spark.createDataFrame([], "src bigint, dst bigint")
    assert connected_groups(links).count() == core_numbers(links).count() == 0


def test_core_numbers_of_a_clique_with_a_tail(spark):
    pairs = [(a, b) for a in range(5) for b in range(5) if a != b]
    tail = [(i, i + 1) for i in range(4, 12)]
    edges = spark.createDataFrame(pairs + tail + [(b, a) for a, b in tail], "src bigint, dst bigint")
    assert {r.node: r.core for r in core_numbers(edges).collect()} == {i: 4 if i < 5 else 1 for i in range(13)}


def test_core_groups_of_random_bookmarks(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(40), rng.randrange(15)) for _ in range(170)]
    # Two made-up circles that only a single bookmark joins.
    pairs += [(100 + u, 50 + r) for u in range(4) for r in range(4)] + [(200 + u, 60 + r) for u in range(4) for r in range(4)] + [(100, 60)]
    tables = bundle(spark, bookmarks=[(u, 1, "resource", r, ts("2026-01-05")) for u, r in [*pairs, *pairs[:20], (None, 3), (1, 999)]],
                    resources=[(r, 1, "a", 1, ts("2026-01-01"), None, None) for r in range(70)])
    assert {tuple(r) for r in bookmark_core_groups(tables).collect()} == core_groups(pairs)


def test_core_groups_on_tables(spark, sf001):
    t = Tables.from_folder(spark, sf001)
    pairs = [(r.user_id, r.resource_id) for r in bookmark_pairs(t).collect()]
    assert {tuple(r) for r in bookmark_core_groups(t).collect()} == core_groups(pairs)


def test_people_through_chains_of_emails_and_browsers(spark):
    # Made-up accounts: 1 and 2 share an address, 2 and 3 a browser, 4 has a blank address like 5.
    users = [user(1, "2026-01-01", email="A@x.test "), user(2, "2026-01-01", email=" a@X.test", deleted="2026-01-03"),
             user(3, "2026-01-01"), user(4, "2026-01-01", email="  "), user(5, "2026-01-01", email=" ")]
    views = [(i, v, u, 1, "/", None, ts("2026-01-02")) for i, (v, u) in enumerate([(7, 3), (7, 2), (7, 2), (None, 4), (None, 1), (8, 5), (8, 99), (7, None)])]
    got = {tuple(r) for r in account_identity_map(bundle(spark, users=users, page_views=views)).collect()}
    assert got == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)}
