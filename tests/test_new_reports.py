"""Related search terms against a brute-force pairing, and hand-worked cases of the weekly search
quality and the resource lifecycle funnel.

All users, terms and timestamps below are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timedelta

from ecopulse.functions.periods import Period
from ecopulse.plans import content, search
from tests.tables import bundle, ts, user

JAN = Period.of("2026-01-01", "2026-01-31")
WINDOW = timedelta(minutes=10)


def _brute_pairs(searches, min_users):
    by_user = defaultdict(list)
    for _eco, uid, query, _n, at in searches:
        if uid is None or query is None or query.strip(" ") == "":
            continue
        if not (datetime(2026, 1, 1) <= at < datetime(2026, 2, 1)):
            continue
        by_user[uid].append((at, query.strip(" ").lower()))
    users = defaultdict(set)
    for uid, rows in by_user.items():
        for t1, a in rows:
            for t2, b in rows:
                if a != b and t1 < t2 <= t1 + WINDOW:
                    users[(a, b)].add(uid)
    return sorted(((a, b, len(u)) for (a, b), u in users.items() if len(u) >= min_users),
                  key=lambda r: (-r[2], r[0], r[1]))


def test_related_terms_match_brute_force(spark):
    rng = random.Random(11)
    terms = ["Solar", "solar ", "wind", "WIND", "grid", "", "   ", None, "heat pump"]
    # Instants cluster on ten-minute marks so pairs straddle bucket edges, sit exactly
    # ten minutes apart, share an instant, and repeat.
    base = datetime(2026, 1, 3, 12, 0, 0)
    searches = []
    for _ in range(600):
        uid = rng.choice([1, 2, 3, 4, 5, None])
        mark = base + timedelta(minutes=10 * rng.randint(0, 12))
        at = mark + timedelta(seconds=rng.choice([-600, -599, -1, 0, 0, 1, 300, 599, 600, 601]))
        searches.append((1, uid, rng.choice(terms), rng.choice([0, 3, None]), at))
    searches += searches[:40]
    searches.append((1, 1, "solar", 1, datetime(2025, 12, 31, 23, 55)))
    searches.append((1, 1, "wind", 1, datetime(2026, 2, 1, 0, 1)))
    t = bundle(spark, track_search_results=searches)
    for min_users in (1, 3):
        got = [tuple(r) for r in search.related_search_terms(t, JAN, min_users=min_users).collect()]
        assert got == _brute_pairs(searches, min_users)


def test_related_terms_edges(spark):
    rows = [(1, 7, "a", 1, ts("2026-01-05 10:00:00")), (1, 7, "b", 1, ts("2026-01-05 10:10:00")),
            (1, 7, "c", 1, ts("2026-01-05 10:20:00.000001")), (1, 7, "d", 1, ts("2026-01-05 10:20:00.000001"))]
    t = bundle(spark, track_search_results=rows)
    got = {(r[0], r[1]) for r in search.related_search_terms(t, JAN, min_users=1).collect()}
    # a -> b is exactly ten minutes (kept); b -> c is a microsecond over; c and d share an instant.
    assert got == {("a", "b")}


def test_weekly_search_quality(spark):
    rows = [(1, 1, "x", 0, ts("2026-01-05 00:00:00")), (1, 2, "y", 4, ts("2026-01-11 23:59:59")),
            (1, 3, "z", None, ts("2026-01-12 08:00:00")), (1, None, "z", 0, ts("2026-01-13 08:00:00")),
            (9, 1, "x", 2, ts("2026-01-06 08:00:00")), (1, 4, "x", 0, ts("2026-01-20 08:00:00"))]
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00"), user(2, "2025-01-01 00:00:00"),
                             user(3, "2025-01-01 00:00:00"),
                             user(4, "2025-01-01 00:00:00", deleted="2026-02-01 00:00:00")],
               track_search_results=rows)
    got = [tuple(r) for r in search.weekly_search_quality_by_ecosystem(t, date(2026, 1, 5), date(2026, 1, 19))
           .collect()]
    assert got == [
        (date(2026, 1, 5), "A", 2, 2, 2.0, 1, 50.0, None),
        (date(2026, 1, 5), None, 1, 1, 2.0, 0, 0.0, None),
        (date(2026, 1, 12), "A", 2, 1, 0.0, 1, 50.0, 0.0),
    ]


def test_resource_lifecycle_funnel(spark):
    res = [(1, 5, "Docs", 1, ts("2026-01-10 00:00:00"), ts("2026-01-16 23:00:00"), None),
           (2, 5, "Docs", 1, ts("2026-01-20 00:00:00"), ts("2026-01-27 00:00:00"), None),
           (3, 5, "Docs", 1, ts("2026-01-21 00:00:00"), None, ts("2026-01-22 00:00:00")),
           (4, None, None, 1, ts("2025-12-31 23:00:00"), None, None)]
    marks = [(1, 1, "resource", 1, ts("2026-01-16 23:59:59")), (1, 1, "resources", 2, ts("2026-02-18 23:00:00")),
             (1, 1, "event", 4, ts("2026-01-01 00:00:00")), (2, 1, "resource", 4, ts("2025-12-31 22:00:00"))]
    t = bundle(spark, resources=res, bookmarks=marks)
    got = [tuple(r) for r in content.resource_lifecycle_funnel(t, Period.of("2025-12-01", "2026-01-31")).collect()]
    assert got == [(date(2025, 12, 1), None, 1, 0, 0, 0, 0, 0.0, 0.0),
                   (date(2026, 1, 1), 5, 2, 2, 1, 1, 2, 100.0, 100.0)]


def test_search_to_bookmark_conversion_edges(spark):
    rows = [(1, 1, "x", 0, ts("2026-01-05 10:00:00")), (1, 2, "x", 3, ts("2026-01-05 10:50:00")),
            (1, 3, "x", 3, ts("2026-01-05 11:00:00")), (1, None, "x", 0, ts("2026-01-05 10:00:00")),
            (7, 1, "x", 2, ts("2026-01-31 23:50:00"))]
    marks = [(1, 1, "resource", 9, ts("2026-01-05 10:00:00")),      # same instant: converts
             (2, 1, "resources", 9, ts("2026-01-05 11:19:59")),     # crosses the hour: converts
             (3, 1, "resource", 9, ts("2026-01-05 11:30:00")),      # exactly 30 minutes: does not
             (None, 1, "resource", 9, ts("2026-01-05 10:01:00")),
             (1, 1, "event", 9, ts("2026-02-01 00:05:00")),
             (1, 1, "resource", 9, ts("2026-02-01 00:10:00"))]      # after the period, within the window
    t = bundle(spark, track_search_results=rows, bookmarks=marks)
    got = [tuple(r) for r in search.search_to_bookmark_conversion(t, JAN).collect()]
    assert got == [("A", 3, 3, 2, 1, 66.67), (None, 1, 1, 1, 0, 100.0)]


def test_preceding_count_matches_brute_force(spark):
    from ecopulse.operators.sessions import preceding_count

    rng = random.Random(5)
    week = timedelta(days=7)
    start = datetime(2026, 1, 1)
    rows = []
    for i in range(400):
        uid = rng.choice([1, 2, 3])
        at = start + timedelta(days=7 * rng.randint(0, 5)) + timedelta(
            seconds=rng.choice([-1, 0, 0, 1, 3600, 86400 * 3, 604799, 604800, 604801]))
        rows.append((i, uid, at))
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, sent_at timestamp_ntz")
    got = {r["id"]: r["load"] for r in preceding_count(df, df.select("user_id", "sent_at"), "user_id", "sent_at",
                                                       "sent_at", week, week, name="load").collect()}
    want = {i: sum(1 for _, v, s in rows if v == u and at - week <= s < at) for i, u, at in rows}
    assert got == want
