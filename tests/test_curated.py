"""Curated tables: split or repeated runs converge to the same table; bad files are rejected."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from ecopulse.sources import curated
from ecopulse.sources.tables import schema_of
from ecopulse.sources.versions import read_table
from tests.compare import rows_of


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="ecopulse-curated-")


def test_action_table_same_however_split(spark, sf001):
    raw = spark.read.schema(schema_of("user_actions")).parquet(os.path.join(sf001, "user_actions.parquet"))
    d = _scratch()
    a, b = raw.where(F.col("id") % 2 == 0), raw.where(F.col("id") % 2 == 1)
    a.unionByName(b.limit(100)).write.parquet(os.path.join(d, "run1"))
    raw.write.parquet(os.path.join(d, "run2"))
    split = os.path.join(d, "split")
    curated.curate_user_actions(spark, os.path.join(d, "run1"), split)
    curated.curate_user_actions(spark, os.path.join(d, "run2"), split)
    once = os.path.join(d, "once")
    curated.curate_user_actions(spark, os.path.join(d, "run2"), once)
    again = curated.curate_user_actions(spark, os.path.join(d, "run2"), once)
    assert rows_of(read_table(spark, split, again.schema)) == rows_of(again)
    assert again.count() == raw.select("id").distinct().count()


def test_raw_files_with_other_types_are_rejected(spark):
    d = _scratch()
    spark.createDataFrame([(1, "x")], "id string, user_id string").write.parquet(os.path.join(d, "bad"))
    with pytest.raises(ValueError):
        curated.curate_user_actions(spark, os.path.join(d, "bad"), os.path.join(d, "out"))


def test_dimension_merge_is_idempotent_and_keeps_rows(spark, sf001):
    d = os.path.join(_scratch(), "dim")
    users = curated.read_raw(spark, os.path.join(sf001, "users.parquet"), "users")
    first = rows_of(curated.merge_users_dimension(spark, users, d))
    second = rows_of(curated.merge_users_dimension(spark, users, d))
    assert first == second
    later = users.where(F.col("id") % 3 == 0).withColumn("email", F.lit("changed@example.test"))
    merged = curated.merge_users_dimension(spark, later, d)
    assert merged.count() == users.count()
    assert merged.where(F.col("email") == "changed@example.test").count() == later.count()


def test_daily_rollup_never_counts_a_copy_twice(spark, sf001):
    raw = os.path.join(sf001, "user_actions.parquet")
    d = _scratch()
    once = curated.update_daily_activity(spark, raw, os.path.join(d, "a1"), os.path.join(d, "r1"))
    curated.update_daily_activity(spark, raw, os.path.join(d, "a2"), os.path.join(d, "r2"))
    twice = curated.update_daily_activity(spark, raw, os.path.join(d, "a2"), os.path.join(d, "r2"))
    assert rows_of(once) == rows_of(twice)
    total = once.agg(F.sum("actions")).first()[0]
    distinct = (spark.read.parquet(raw).where(F.col("user_id").isNotNull()).select("id").distinct().count())
    assert total == distinct


@pytest.mark.parametrize("step", ["add_folder", "publish"])
def test_a_stopped_run_loses_nothing(spark, sf0001, monkeypatch, step):
    raw = spark.read.schema(schema_of("user_actions")).parquet(os.path.join(sf0001, "user_actions.parquet"))
    d = _scratch()
    first, second, table = (os.path.join(d, name) for name in ("first", "second", "table"))
    raw.where(F.col("id") % 2 == 0).write.parquet(first)
    raw.where(F.col("id") % 2 == 1).write.parquet(second)
    before = rows_of(curated.curate_user_actions(spark, first, table))

    real = getattr(curated, step)

    def stopped(*args):
        if step == "add_folder":
            real(*args)  # the data is written, its listing isn't
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(curated, step, stopped)
        with pytest.raises(KeyboardInterrupt):
            curated.curate_user_actions(spark, second, table)
    schema = raw.withColumn("day", F.to_date("created_at")).schema
    assert rows_of(read_table(spark, table, schema)) == before
    assert curated.curate_user_actions(spark, second, table).count() == raw.select("id").distinct().count()


def test_second_search_extract_adds_to_the_first(spark):
    # Made-up searches of one day, delivered in two extracts; the second is loaded twice.
    d = _scratch()
    for name, terms in (("a", ["Solar ", " "]), ("b", ["wind", "wind", None])):
        spark.createDataFrame([(1, 7, q, 0, datetime(2026, 1, 5)) for q in terms], schema_of("track_search_results")).write.parquet(
            os.path.join(d, name))
    for name in "abb":
        log = curated.curate_search_log(spark, os.path.join(d, name), os.path.join(d, "log"), os.path.join(d, "blank"))
    assert sorted(r.q for r in log.collect()) == ["solar", "wind", "wind"]
    assert read_table(spark, os.path.join(d, "blank"), schema_of("track_search_results")).count() == 2
