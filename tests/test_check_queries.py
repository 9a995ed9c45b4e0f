"""Every report with a DuckDB check query gives the same rows as that query.

Runs on the sf0.01 tables and on the small "odd" copy that is dense in NULLs,
repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from ecopulse import jobs
from ecopulse.plans import check_queries
from tests.compare import assert_same
from tests.conftest import data_root

CHECKS = check_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CHECKS))
def test_report_matches_check_query(spark, folder, name):
    path = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, path, CHECKS[name])
