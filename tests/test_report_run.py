"""The monthly run writes each report to its own folder, reruns replace them, and the command line drives it."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest

from ecopulse.__main__ import main
from ecopulse.functions.periods import Period
from ecopulse.plans import (
                             search)
from ecopulse.plans.report_run import  monthly_report_run, run_report
from ecopulse.sources.tables import Tables

NAMES = ["search_quality", "template_fatigue", "resource_lifecycle_funnel", "search_query_clusters", "dormant_users", "entity_ytd"]
# Functions with a period that are building blocks of reports.
BLOCKS = {"activated_cohort", "new_live_resources", "activation_features"}


def test_run_writes_each_report_and_reruns_cleanly(spark, sf0001):
    t = Tables.from_folder(spark, sf0001)
    out = tempfile.mkdtemp(prefix="ecopulse-run-")
    jan = Period.month(2026, 1)
    for _ in range(2):
        listing = {r["report"]: r for r in monthly_report_run(t, out, jan, NAMES, parallel=2).collect()}
        assert sorted(listing) == sorted(NAMES)
        for name in NAMES:
            written = spark.read.parquet(os.path.join(out, name))
            assert listing[name]["rows"] == written.count() == run_report(name, t, jan).count()


def test_command_line(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="ecopulse-cli-")
    main([sf0001, out, "--month", "2026-01", "--reports", "search_quality,dormant_users"])
    assert "search_quality" in capsys.readouterr().out
    assert spark.read.parquet(os.path.join(out, "search_quality")).count() > 0


def test_command_line_takes_any_days(spark, sf0001, capsys):
    out = tempfile.mkdtemp(prefix="ecopulse-cli-")
    main([sf0001, out, "--first-day", "2026-01-10", "--last-day", "2026-02-05", "--reports", "action_volume"])
    expected = run_report("action_volume", Tables.from_folder(spark, sf0001), Period.of("2026-01-10", "2026-02-05"))
    assert spark.read.parquet(os.path.join(out, "action_volume")).exceptAll(expected).isEmpty()
    for wrong in ([], ["--first-day", "2026-01-10"], ["--month", "2026-01", "--last-day", "2026-01-10"], ["--month", "2026"],
                  ["--first-day", "2026-02-10", "--last-day", "2026-02-05"]):
        with pytest.raises(SystemExit):
            main([sf0001, out, *wrong])
