"""Run the period reports from the command line, for instance under spark-submit.

    spark-submit --py-files ecopulse.zip -m ecopulse <tables folder> <output folder> --month 2026-01

Reads ``<tables folder>/<table>.parquet``, runs every period report for the
calendar month, or for any days with ``--first-day`` and ``--last-day``, and the
snapshots as of the last day.  Writes each to ``<output folder>/<report>/``, then
prints the written folders with their row counts.
"""

from __future__ import annotations

import argparse

from ecopulse.functions.periods import Period
from ecopulse.plans.report_run import PERIOD_REPORTS, SNAPSHOT_REPORTS, monthly_report_run
from ecopulse.session import build_session
from ecopulse.sources.tables import Tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ecopulse", description="Run the platform reports of a period.")
    parser.add_argument("tables", help="folder holding <table>.parquet for every raw table")
    parser.add_argument("output", help="folder to write one sub-folder per report into")
    parser.add_argument("--month", help="reporting month as YYYY-MM")
    parser.add_argument("--first-day", help="first day of the period as YYYY-MM-DD, instead of a month")
    parser.add_argument("--last-day", help="last day of the period, included")
    parser.add_argument("--reports", default="", help="comma-separated report names (default: all)")
    parser.add_argument("--parallel", type=int, default=4, help="reports submitted at once")
    args = parser.parse_args(argv)
    days = [args.first_day, args.last_day]
    if bool(args.month) == any(days) or any(days) != all(days):
        parser.error("give either --month or both --first-day and --last-day")
    try:
        period = Period.of(*days) if all(days) else Period.month(*(int(x) for x in args.month.split("-")))
    except (TypeError, ValueError) as wrong:
        parser.error(f"not a period: {wrong}")
    names = [n for n in args.reports.split(",") if n] or None
    unknown = sorted(set(names or []) - set(PERIOD_REPORTS) - set(SNAPSHOT_REPORTS))
    if unknown:
        parser.error(f"unknown reports: {', '.join(unknown)}")
    spark = build_session()
    t = Tables.from_folder(spark, args.tables)
    monthly_report_run(t, args.output, period, names, args.parallel).show(200, truncate=False)


if __name__ == "__main__":
    main()
