"""Error ranges of rates: how often they hold the true rate, and their rates against the plain reports."""

from __future__ import annotations

import numpy as np
import pytest

from ecopulse.plans import activation, content, error_ranges, search
from ecopulse.sources.tables import Tables
from tests.tables import bundle, ts


def test_ranges_hold_the_true_rate_about_as_often_as_stated():
    rng, held = np.random.default_rng(3), 0
    for trial in range(200):
        # searches of one person fail together, so counting searches instead of people would give too narrow ranges
        rows = rng.integers(1, 12, 300)
        hits = rng.binomial(rows, rng.beta(1, 3, 300))
        low, high = error_ranges.resampled_range(hits, rows, np.ones(300, dtype="int64"), seed=trial)
        held += low <= 25 <= high
    assert 0.90 <= held / 200 <= 0.99


def test_range_of_a_plain_share_and_in_small_steps(monkeypatch):
    figures = np.array([0, 1]), np.array([1, 1]), np.array([300, 100])
    spread = 1.96 * 100 * np.sqrt(0.25 * 0.75 / 400)
    assert error_ranges.resampled_range(*figures) == pytest.approx((25 - spread, 25 + spread), abs=0.6)
    monkeypatch.setattr(error_ranges, "CELLS_AT_ONCE", 2 * 7)
    assert error_ranges.resampled_range(*figures) == pytest.approx((25 - spread, 25 + spread), abs=0.6)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rates_equal_the_reports(spark, request, folder):
    t = Tables.from_folder(spark, request.getfixturevalue(folder))
    got = {(r.rate, r.ecosystem): r for r in error_ranges.rate_error_ranges(t).collect()}
    reports = {"activation": (activation.activation_rate, "activation_7d_pct"), "failed_search": (search.search_quality, "zero_result_pct"),
               "publishing": (content.publish_rate, "publish_rate_pct")}
    expected = {(name, r.ecosystem): r[column] for name, (report, column) in reports.items() for r in report(t).collect()}
    assert {key: r.pct for key, r in got.items()} == expected
    signups = {r.ecosystem: r.signups for r in activation.activation_rate(t).collect()}
    assert {eco: r.persons for (rate, eco), r in got.items() if rate == "activation"} == signups
    for r in got.values():
        assert (r.pct is None and r.low is None and r.high is None) or r.low <= r.high
        if r.persons >= 100:
            assert r.low <= r.pct + 0.1 and r.high >= r.pct - 0.1


def test_anonymous_searches_are_persons_of_their_own(spark):
    at = ts("2026-01-05 00:00")
    t = bundle(spark, track_search_results=[(1, None, "a", 0, at), (1, None, "a", 0, at), (1, None, "a", 3, at), (1, 5, "a", 1, at), (1, 5, "b", 0, at),
                                            (2, 6, "a", None, at), (77, None, "a", 4, at)])
    got = {r.ecosystem: (r.persons, r.pct, r.low is None) for r in error_ranges.rate_error_ranges(t).collect()}
    assert got == {"A": (4, 60.0, False), "B": (1, None, True), None: (1, 0.0, False)}
    assert error_ranges.rate_error_ranges(bundle(spark)).count() == 0
