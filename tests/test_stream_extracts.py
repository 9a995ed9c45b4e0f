"""Stream jobs read an extract alike whether it is one file or a folder of part files."""

from __future__ import annotations

import pytest

from ecopulse import jobs


@pytest.mark.parametrize(("job", "table"), [
    (jobs.stream_deduplicated_actions, "user_actions"),
    (jobs.stream_failed_search_alerts, "track_search_results"),
    (jobs.stream_notification_delivery_counts, "notification_user"),
])
def test_parts_and_single_file_agree(spark, sf0001, tmp_path, job, table):
    spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    parts, single = job(spark, str(tmp_path)), job(spark, sf0001)
    assert parts.count() == single.count()
    assert parts.exceptAll(single).isEmpty()


def test_missing_extract_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.stream_deduplicated_actions(spark, str(tmp_path))
