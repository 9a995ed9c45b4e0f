"""One user's very many events in one day take time in proportion to their number."""

from __future__ import annotations

import time
from datetime import timedelta

from pyspark.sql import functions as F

from ecopulse.operators.sessions import followed_within, preceding_count


def test_eighty_thousand_events_of_one_user(spark):
    events = spark.range(80_000).select(F.lit(1).alias("user_id"), F.timestamp_seconds(1_767_225_600 + F.col("id")).cast("timestamp_ntz").alias("at"))
    began = time.time()
    after = followed_within(events, events, "user_id", "at", "at", timedelta(seconds=1), timedelta(minutes=30), timedelta(days=1))
    assert after.where("NOT followed").count() == 1
    before = preceding_count(events, events, "user_id", "at", "at", timedelta(hours=1), timedelta(days=1))
    assert before.agg(F.max("preceding"), F.min("preceding")).first() == (3600, 0)
    assert time.time() - began < 60
