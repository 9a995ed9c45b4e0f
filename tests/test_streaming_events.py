"""Hourly search-failure alerts and delivery counts fed in several arrival batches, with a stop and restart,
end equal to their DuckDB statements over the whole table."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from ecopulse.plans import check_query
from ecopulse.sources.tables import schema_of
from ecopulse.streaming import events
from tests.compare import assert_same
from tests.conftest import data_root
from tests.tables import ts


def _landing(spark, folder: str, table: str, parts: int) -> str:
    """Cut ``table`` into ``parts`` consecutive runs of its file order (late rows and repeats kept)."""
    landing = tempfile.mkdtemp(prefix="ecopulse-landing-")
    df = spark.read.schema(schema_of(table)).parquet(os.path.join(folder, f"{table}.parquet"))
    n = df.count()
    df = df.coalesce(1).withColumn("_part", F.floor(F.monotonically_increasing_id() * parts / F.lit(n)))
    for p in range(parts):
        df.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(landing, f"part{p}"))
    return landing


def _run_in_two_stops(spark, landing: str, table: str, start) -> str:
    run = tempfile.mkdtemp(prefix="ecopulse-stream-")
    source = os.path.join(run, "source")
    os.makedirs(source)
    names = sorted(os.listdir(landing))

    def once():
        raw = (spark.readStream.schema(schema_of(table)).option("maxFilesPerTrigger", 1)
               .option("recursiveFileLookup", "true").parquet(source))
        start(raw, os.path.join(run, "out"), os.path.join(run, "checkpoint")).awaitTermination()

    for batch in (names[:2], names[2:]):
        for name in batch:
            os.rename(os.path.join(landing, name), os.path.join(source, name))
        once()
    return os.path.join(run, "out")


def test_delivery_counts_survive_restart(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = _run_in_two_stops(spark, _landing(spark, folder, "notification_user", 4), "notification_user",
                            events.start_notification_delivery_counts)
    assert_same(events.notification_delivery_counts(spark, out), folder, check_query("stream_notification_delivery_counts"))


def test_search_alerts_survive_restart(spark):
    folder = os.path.join(data_root(), "sf0.1")
    out = _run_in_two_stops(spark, _landing(spark, folder, "track_search_results", 3), "track_search_results",
                            events.start_failed_search_alerts)
    events.close_failed_search_alerts(spark, out, ts("2026-03-10"))
    got = events.failed_search_alerts(spark, out)
    assert got.count() > 0
    assert_same(got, folder, check_query("stream_failed_search_alerts"))


def test_alerts_wait_for_their_hour_and_late_failures_correct_them(spark, tmp_path):
    # Made-up searches for one term that never finds anything.
    source, out = str(tmp_path / "source"), str(tmp_path / "out")

    def arrive(times: list[str], results: int = 0) -> list[tuple]:
        rows = [(1, i % 3 or None, " Solar ", results, ts(f"2026-01-05 {at}")) for i, at in enumerate(times)]
        spark.createDataFrame(rows, schema_of("track_search_results")).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema_of("track_search_results")).parquet(source)
        events.start_failed_search_alerts(stream, out, str(tmp_path / "checkpoint"), threshold=4).awaitTermination()
        return sorted((r.query, r.hour_start.hour, r.failures, r.searchers) for r in events.failed_search_alerts(spark, out).collect())

    assert arrive(["10:00", "10:10", "10:20", "10:59:59"]) == []
    assert arrive(["11:00"], results=3) == [("solar", 10, 4, 2)]
    assert arrive(["10:30", "09:00", "11:10", "11:11", "11:12", "11:13"]) == [("solar", 10, 5, 2)]
    events.close_failed_search_alerts(spark, out, ts("2026-01-06"), threshold=4)
    assert {(r.hour_start.hour, r.failures) for r in events.failed_search_alerts(spark, out).collect()} == {(10, 5), (11, 4)}
    assert arrive(["11:20", "12:00"]) == [("solar", 10, 5, 2), ("solar", 11, 5, 2)]
