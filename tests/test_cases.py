"""Hand-worked cases: expected values were derived by hand from each report's definition.

All names, emails and events below are made up for the tests.
"""

from __future__ import annotations

from datetime import date

from ecopulse.functions.periods import Period
from ecopulse.plans import acquisition, activation, content, health, notifications, retention, search
from tests.tables import action, bundle, ts, user

JAN = Period.of("2026-01-01", "2026-01-31")


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_period_edges(spark):
    t = bundle(spark, users=[user(1, "2025-12-31 23:59:59"), user(2, "2026-01-01 00:00:00"),
                             user(3, "2026-01-31 23:59:59.999999"), user(4, "2026-02-01 00:00:00")],
               users_ecosystems=[(u, 1) for u in (1, 2, 3, 4)])
    assert rows(acquisition.signups_by_ecosystem(t, JAN))[0][1] == 2


def test_duplicate_bridge_row_counts_twice(spark):
    t = bundle(spark, users=[user(1, "2026-01-05 10:00:00", verified="2026-01-05 11:00:00")],
               users_ecosystems=[(1, 1), (1, 1)])
    assert rows(acquisition.signups_by_ecosystem(t, JAN)) == [("A", 1, 2, 0, 200.0)]


def test_rounding_tie_is_exact(spark):
    users = [user(i, "2026-01-05 10:00:00", verified="2026-01-05 11:00:00" if i <= 23 else None) for i in range(1, 81)]
    t = bundle(spark, users=users, users_ecosystems=[(i, 1) for i in range(1, 81)])
    assert rows(acquisition.signups_by_ecosystem(t, JAN))[0][4] == 28.8


def test_growth_segments(spark):
    users = [user(i, "2026-01-10 10:00:00", verified="2026-01-10 11:00:00") for i in (1, 2, 3)]
    users += [user(4, "2025-01-10 10:00:00", verified="2025-01-10 11:00:00"),
              user(5, "2025-01-11 10:00:00", verified="2025-01-11 11:00:00"), user(6, "2025-01-12 10:00:00")]
    t = bundle(spark, users=users)
    assert rows(acquisition.signup_growth(t, JAN)) == [("total", 3, 3, 0.0), ("validated", 3, 2, 50.0),
                                                       ("non_validated", 0, 1, -100.0)]


def test_empty_users(spark):
    t = bundle(spark)
    assert rows(acquisition.signup_growth(t, JAN)) == [("total", 0, 0, None)]
    assert rows(activation.never_acted(t, JAN)) == [(0, None, None)]
    assert rows(activation.time_to_first_action(t, JAN)) == [(None,)]
    assert ("users", None, None) in rows(content.entity_ytd(t, date(2026, 3, 9)))


def test_several_groups(spark):
    t = bundle(spark, users=[user(i, "2026-01-05 10:00:00") for i in (1, 2, 3)],
               users_stakeholder_groups_profile=[(1, 7, "G"), (1, 8, "H"), (2, 7, "G")])
    assert rows(acquisition.signups_by_stakeholder(t, JAN)) == [("G", 2), ("H", 1)]


def test_join_fan_out(spark):
    t = bundle(spark, users=[user(1, "2026-01-05 10:00:00"), user(2, "2026-01-05 10:00:00")],
               user_actions=[action(i, 1, "2026-01-06 10:00:00") for i in (1, 2, 3)])
    assert rows(activation.never_acted(t, JAN)) == [(4, 1, 25.0)]
    assert rows(activation.never_acted_users(t, JAN)) == [(2, 1, 50.0)]


def test_first_action_tie_and_comma(spark):
    t = bundle(spark, users=[user(1, "2026-01-05 10:00:00")],
               user_actions=[action(1, 1, "2026-01-05 11:00:00", name=None),
                             action(2, 1, "2026-01-05 12:00:00", name="x,y"),
                             action(3, 1, "2026-01-05 12:00:00", name="z")])
    assert rows(activation.first_action_mix(t, JAN)) == [("x", 1)]
    assert rows(activation.first_action_after_signup(t, JAN)) == [("x,y", 1)]


def test_negative_delay(spark):
    t = bundle(spark, users=[user(1, "2026-01-05 10:00:00"), user(2, "2026-01-05 10:00:00")],
               user_actions=[action(1, 1, "2026-01-05 10:01:59"), action(2, 2, "2026-01-05 09:57:30")])
    assert rows(activation.time_to_first_action(t, JAN)) == [(-0.5,)]
    assert rows(activation.time_to_first_action_after_signup(t, JAN)) == [(1.0,)]


def test_activation_edges(spark):
    users = [user(i, "2026-01-05 10:00:00") for i in (1, 2, 3, 4)]
    acts = [action(1, 1, "2026-01-05 09:59:59"), action(2, 2, "2026-01-05 10:00:00"),
            action(3, 3, "2026-01-12 09:59:59"), action(4, 4, "2026-01-12 10:00:00")]
    t = bundle(spark, users=users, users_ecosystems=[(i, 1) for i in (1, 2, 3, 4)], user_actions=acts)
    assert rows(activation.activation_rate(t, JAN)) == [("A", 4, 2, 50.0)]


def test_retention_edges(spark):
    users = [user(i, "2026-01-10 23:00:00") for i in (1, 2, 3, 4)]
    acts = [action(1, 1, "2026-01-11 01:00:00"), action(2, 2, "2026-01-11 23:00:00"),
            action(3, 3, "2026-01-12 23:00:00"), action(4, 4, "2026-02-09 23:00:00")]
    t = bundle(spark, users=users, users_ecosystems=[(i, 1) for i in (1, 2, 3, 4)], user_actions=acts)
    assert rows(retention.cohort_retention(t, JAN)) == [("A", date(2026, 1, 10), 4, 25.0, 0.0, 25.0)]


def test_dormancy_cutoff(spark):
    users = [user(1, "2020-01-01 00:00:00"), user(2, "2020-01-01 00:00:00", last_login="2024-01-19 23:59:59"),
             user(3, "2020-01-01 00:00:00", last_login="2024-01-20 00:00:00")]
    t = bundle(spark, users=users, users_stakeholder_groups_profile=[(i, 7, "G") for i in (1, 2, 3)])
    assert rows(retention.dormant_users(t, date(2026, 1, 20))) == [("G", 1)]


def test_publishing(spark):
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00"), user(2, "2025-01-01 00:00:00",
                                                                  deleted="2025-06-01 00:00:00")],
               resources=[(1, 3, "Guides", 1, ts("2026-01-05 10:00:00"), ts("2026-03-01 10:00:00"), None),
                          (2, 3, "Guides", 1, ts("2026-01-05 10:00:00"), None, None),
                          (3, 3, "Guides", 1, ts("2026-01-05 10:00:00"), None, ts("2026-01-20 10:00:00")),
                          (4, 3, "Guides", 2, ts("2026-01-05 10:00:00"), ts("2026-01-06 10:00:00"), None)],
               resources_ecosystems=[(i, 1) for i in (1, 2, 3, 4)])
    assert rows(content.publish_rate(t, JAN)) == [("A", 2, 1, 50.0)]


def test_leap_day_window(spark):
    t = bundle(spark, users=[user(1, "2023-02-28 12:00:00")])
    assert ("users", 0, 0) in rows(content.entity_ytd(t, date(2024, 2, 28)))
    assert ("users", 0, 1) in rows(content.entity_ytd(t, date(2024, 2, 29)))


def _search(uid, query, count, when="2026-01-05 10:00:00", eco=1):
    return (eco, uid, query, count, ts(when))


def test_searchers(spark):
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00"), user(9, "2025-01-01 00:00:00",
                                                                  deleted="2025-06-01 00:00:00")],
               track_search_results=[_search(1, "a", 0), _search(None, "a", 4), _search(77, "a", None),
                                     _search(9, "a", 0)])
    assert rows(search.search_quality(t, JAN)) == [("A", 3, 2, 2.0, 1, 33.33)]
    assert rows(search.top_searches(t, JAN)) == [("a", 4, 3, 50.0)]


def test_sometimes_zero(spark):
    t = bundle(spark, track_search_results=[_search(1, " Solar ", 0), _search(1, "solar", 7), _search(1, "  ", 0),
                                            _search(1, None, 0)])
    assert rows(search.top_searches(t, JAN)) == [("solar", 2, 1, 50.0)]
    assert rows(search.zero_result_searches(t, JAN)) == [("solar", 1, 1)]
    assert rows(search.always_zero_searches(t, JAN)) == []


def test_raw_text_repeats(spark):
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00", email="wind.person@example.test")],
               track_search_results=[_search(1, "wind", 0), _search(1, "wind", 0), _search(1, "Wind", 0)])
    assert rows(search.repeated_failed_searches(t, JAN)) == [("A", "wind.person@example.test", "wind", 2)]


def test_recipients(spark):
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00"), user(2, "2025-01-01 00:00:00",
                                                                  deleted="2025-06-01 00:00:00")],
               users_ecosystems=[(1, 1), (1, 2)],
               notification_user=[(1, 5, "T", 1, ts("2026-01-05 10:00:00")), (2, 5, "T", 99, ts("2026-01-05 10:00:00")),
                                  (3, 5, "T", 2, ts("2026-01-05 10:00:00"))])
    assert sorted(rows(notifications.notification_reach(t, JAN)), key=str) == sorted(
        [(None, "T", 1, 1), ("A", "T", 1, 1), ("B", "T", 1, 1)], key=str)


def test_health_thresholds(spark):
    users = [user(i, "2026-01-05 10:00:00", verified="2026-01-05 11:00:00" if i in (1, 2, 3) else None)
             for i in range(1, 6)]
    users += [user(i, "2026-01-05 10:00:00", verified="2026-01-05 11:00:00") for i in range(6, 11)]
    acts = [action(1, 1, "2026-01-06 10:00:00"), action(2, 2, "2026-01-06 10:00:00"),
            action(3, 6, "2026-01-06 10:00:00")]
    bridge = [(i, 1) for i in range(1, 6)] + [(i, 2) for i in range(6, 11)]
    t = bundle(spark, users=users, users_ecosystems=bridge, user_actions=acts)
    assert rows(health.ecosystem_health_flags(t, JAN)) == [("B", 5, 100.0, 20.0)]


def _resource(rid, cat, name, created, author=1):
    return (rid, cat, name, author, ts(created), None, None)


def test_no_supply_and_limit_tie(spark):
    res = [_resource(1, 10, "X", "2026-01-05 10:00:00"), _resource(2, 10, "X", "2026-01-05 10:00:00"),
           _resource(3, 20, "Y", "2025-05-05 10:00:00")]
    marks = [(None, 1, "resource", 1, ts("2026-01-06 10:00:00"))] * 5 + [(None, 1, "resources", 3,
                                                                          ts("2026-01-06 10:00:00"))] * 9
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00")], resources=res,
               resources_ecosystems=[(i, 1) for i in (1, 2, 3)], bookmarks=marks)
    assert rows(health.content_demand_gap(t, JAN)) == [("A", "X", 2, 5, 2.5)]
    assert rows(health.unmet_content_demand(t, JAN)) == [("A", "Y", 0, 9, None), ("A", "X", 2, 5, 2.5)]

    res = [_resource(i, 1, "X", "2026-01-05 10:00:00") for i in range(1, 41)]
    res += [_resource(i, 2, "Z", "2026-01-05 10:00:00") for i in range(41, 81)]
    marks = [(1, 1, "resource", 1, ts("2026-01-06 10:00:00"))] * 41 + [(1, 1, "resource", 41,
                                                                        ts("2026-01-06 10:00:00"))] * 41
    t = bundle(spark, users=[user(1, "2025-01-01 00:00:00")], resources=res,
               resources_ecosystems=[(i, 1) for i in range(1, 81)], bookmarks=marks)
    assert rows(health.content_demand_gap(t, JAN, limit=1)) == [("A", "X", 40, 41, 1.03)]
