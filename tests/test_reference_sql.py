"""Every job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from tidewatch.plans import jobs, reference_sql
from tests.oracle import diff, duck

SLOW = {"absence_alerts", "profile_incremental_refresh", "activity_stream_totals", "note_stream_latest"}


@pytest.fixture(scope="module")
def con(tiny_dir):
    return duck(tiny_dir)


@pytest.mark.parametrize("name", sorted(SLOW))
def test_stateful_job_matches_reference(spark, tiny_dir, con, name):
    report = diff(getattr(jobs, name)(spark, tiny_dir), con, reference_sql.query(name))
    assert report is None, report
