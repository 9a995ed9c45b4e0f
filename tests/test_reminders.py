"""Unopened notifications: the same list however the two logs arrive, and corrected by late openings."""

from __future__ import annotations

import pytest

from ecopulse.plans import check_query
from ecopulse.sources.tables import schema_of
from ecopulse.streaming import reminders
from tests.compare import assert_same
from tests.tables import ts

LOGS = ("notification_user", "notification_events")


class Feed:
    """Two folders of arriving files, read by a query that is started anew for every arrival."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        for log in LOGS:
            self.arrive(log, [])

    def arrive(self, log, rows):
        df = rows if hasattr(rows, "write") else self.spark.createDataFrame(rows, schema_of(log))
        df.coalesce(1).write.mode("append").parquet(f"{self.folder}/{log}")

    def read(self):
        streams = [self.spark.readStream.schema(schema_of(log)).option("maxFilesPerTrigger", 2).parquet(f"{self.folder}/{log}") for log in LOGS]
        reminders.start_unopened_notifications(*streams, f"{self.folder}/out", f"{self.folder}/checkpoint").awaitTermination()
        return self.listed()

    def listed(self):
        return sorted(row.delivery_id for row in reminders.unopened_notifications(self.spark, f"{self.folder}/out").collect())


def sent(delivery, at):
    return (delivery, 1, None, None, ts(at) if at else None)


def opened(event, delivery, at, kind="opened"):
    return (event, delivery, kind, ts(at))


def test_days_close_with_the_slower_log_and_late_openings_correct_the_list(spark, tmp_path):
    feed = Feed(spark, tmp_path)
    feed.arrive("notification_user", [sent(1, "2026-01-01 10:00"), sent(2, "2026-01-01 11:00"), sent(3, "2026-01-02 09:00"), sent(4, None),
                                      sent(5, "2026-01-05 00:00")])
    assert feed.read() == []  # no opening is stored yet, so no day has passed
    feed.arrive("notification_events", [opened(1, 1, "2026-01-02 09:59", "clicked"), opened(2, 2, "2026-01-02 11:00"), opened(3, 3, "2026-01-01 00:00")])
    assert feed.read() == [2]  # opened exactly a day later is too late
    feed.arrive("notification_events", [opened(4, 99, "2026-01-04 00:00")])
    assert feed.read() == [2, 3]  # an opening dated before sending does not count
    feed.arrive("notification_events", [opened(5, 3, "2026-01-02 09:00"), opened(6, 6, "2025-12-31 01:00")])
    feed.arrive("notification_user", [sent(6, "2025-12-31 00:00"), sent(7, "2025-12-31 00:00")])
    assert feed.read() == [2, 7]
    assert feed.read() == [2, 7]
    for _ in range(2):
        reminders.close_days(spark, f"{tmp_path}/out", now=ts("2026-01-06 00:00"))
        assert feed.listed() == [2, 5, 7]


@pytest.mark.parametrize("ahead", LOGS)
def test_list_does_not_depend_on_which_log_runs_ahead(spark, sf0001, tmp_path, ahead):
    feed = Feed(spark, tmp_path)
    behind = next(log for log in LOGS if log != ahead)
    parts = {log: spark.read.schema(schema_of(log)).parquet(f"{sf0001}/{log}.parquet").randomSplit([1.0, 1.0, 1.0], seed=7) for log in LOGS}
    for log, part in ((ahead, 0), (ahead, 1), (behind, 0), (ahead, 2), (behind, 1), (behind, 2)):
        feed.arrive(log, parts[log][part])
        if part != 1:
            feed.read()
    reminders.close_days(spark, f"{tmp_path}/out", now=ts("2026-03-10 00:00"))
    assert_same(reminders.unopened_notifications(spark, f"{tmp_path}/out"), sf0001, check_query("stream_unopened_notifications"))
