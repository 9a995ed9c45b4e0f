"""Visitor journeys on hand-worked rows, and the removal effect against redirecting steps one site at a time."""

from __future__ import annotations

import numpy as np
import pytest

from ecopulse.plans import journeys, notifications
from tests.tables import action, bundle, ts, user


def view(vid, visitor, at, referrer=None, path="/"):
    return (vid, visitor, None, None, path, referrer, ts(at))


def by_redirecting(steps, site):
    """Chance to get from start to signup if steps into ``site`` lead to nothing, by long iteration."""
    states = sorted({a for a, _, _ in steps})
    total = {a: sum(n for x, _, n in steps if x == a) for a in states}
    chance = dict.fromkeys(states, 0.0) | {"signup": 1.0, "lost": 0.0}
    for _ in range(3000):
        chance |= {a: sum(n / total[a] * (0.0 if b == site else chance[b]) for x, b, n in steps if x == a) for a in states}
    return chance["start"]


def test_removal_effects_match_redirecting():
    steps = [("start", "/a", 6), ("start", "/b", 4), ("/a", "/a", 3), ("/a", "/b", 2), ("/a", "signup", 2), ("/a", "lost", 3), ("/b", "/a", 1),
             ("/b", "/c", 3), ("/b", "lost", 4), ("/c", "signup", 1), ("/c", "/b", 2)]
    got = journeys.removal_effects(steps)
    whole = by_redirecting(steps, None)
    expected = {s[1:]: 1 - by_redirecting(steps, s) / whole for s in ("/a", "/b", "/c")}
    assert {s: effect for s, effect, _ in got} == pytest.approx(expected, abs=1e-9)
    assert sum(share for _, _, share in got) == pytest.approx(1)
    assert journeys.removal_effects([("start", "/a", 1), ("/a", "lost", 1)]) == [("a", None, None)]
    assert journeys.removal_effects([]) == []


def test_removal_effect_of_logged_visits(spark):
    t = bundle(spark, users=[user(1, "2026-01-05 12:00"), user(2, "2025-12-01 00:00"), user(3, "2026-01-03 00:00", deleted="2026-01-09 00:00")],
               track_visitors=[(v, u, ts("2026-01-01 00:00"), 1, 1, 1) for v, u in ((10, 1), (11, None), (12, 2), (13, 3))],
               page_views=[view(1, 10, "2026-01-01 10:00", "https://A.example:80/x"), view(1, 10, "2026-01-01 10:00", "https://A.example:80/x"),
                           view(2, 10, "2026-01-01 10:30", "https://b.example"), view(3, 10, "2026-01-02 10:00", "//b"), view(4, 10, "2026-01-06 10:00", "http://late.example"),
                           view(5, 11, "2026-01-01 10:00", "http://a.example?q"), view(6, 12, "2026-01-01 10:00", "http://old.example"),
                           view(7, 13, "2026-01-04 10:00", "http://c.example#x"), view(8, 99, "2026-01-04 10:00", "http://bot.example"), view(9, None, "2026-01-04 10:00")])
    got = {r.source: (r.visitors, r.removal_effect) for r in journeys.referrer_removal_effect(t).collect()}
    # visitor 10 comes through a.example, then directly, and signs up; 11 and 13 (account deleted) are lost
    assert got == {"a.example": (2, pytest.approx(1)), "(direct)": (1, pytest.approx(1)), "c.example": (1, pytest.approx(0))}
    assert np.isclose(sum(r.share for r in journeys.referrer_removal_effect(t).collect()), 1)
    credit = {r.source: (r.first_touch, r.last_touch, r.shared_credit) for r in journeys.signup_attribution(t).collect()}
    assert credit == {"a.example": (1, 0, 0.5), "(direct)": (0, 1, 0.5)}


def test_steps_of_a_resource_page_follow_in_order(spark):
    page = "/resources/1"
    t = bundle(spark, users=[user(i, "2026-01-03 00:00") for i in range(1, 5)],
               track_visitors=[(v, v - 10 if v < 15 else None, ts("2026-01-01 00:00"), 1, 1, 1) for v in range(11, 16)],
               user_actions=[action(1, 1, "2026-01-03 00:00"), action(2, 2, "2026-01-02 00:00"), action(3, 2, "2026-01-08 00:00")],
               page_views=[view(1, 11, "2026-01-01 00:00", path=page), view(2, 11, "2026-01-03 00:00", path="/signup"),
                           view(3, 12, "2026-01-01 00:00", path=page), view(4, 12, "2026-01-02 23:00", path="/signup"),
                           view(5, 13, "2026-01-02 00:00", path=page), view(6, 13, "2026-01-02 00:00", path="/signup"),
                           view(7, 14, "2026-01-01 00:00", path=page), view(8, 14, "2026-01-04 00:00", path="/signup"),
                           view(9, 15, "2026-01-01 00:00", path=page), view(10, None, "2026-01-01 00:00", path=page), view(11, 15, "2026-01-01 00:00", path="/resources")])
    assert [tuple(r) for r in journeys.resource_signup_paths(t).collect()] == [(page, 5, 3, 2, 1)]


def test_open_curve_counts_recent_deliveries_while_observed(spark):
    sent = [(1, "2026-03-01 00:00"), (2, "2026-03-01 00:00"), (3, "2026-03-09 22:30"), (4, "2026-03-01 00:00")]
    t = bundle(spark, notification_user=[(i, 1, "digest", i, ts(at)) for i, at in sent],
               notification_events=[(1, 1, "opened", ts("2026-03-01 00:59")), (2, 1, "opened", ts("2026-03-01 00:10")), (3, 2, "clicked", ts("2026-03-01 03:00")),
                                    (4, 4, "opened", ts("2026-02-28 00:00")), (5, 77, "opened", ts("2026-03-01 00:00"))])
    got = [(r.hour, r.at_risk, r.opened, pytest.approx(r.opened_share)) for r in notifications.notification_open_curve(t).collect()]
    assert got == [(0, 4, 1, 0.25), (3, 2, 1, 1 - 0.75 * 0.5)]


def test_reports_on_empty_tables(spark):
    t = bundle(spark)
    for report in (journeys.signup_attribution, journeys.referrer_removal_effect, journeys.resource_signup_paths, notifications.notification_open_curve):
        assert report(t).count() == 0
