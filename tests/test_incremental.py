"""Incremental dashboard: splitting files into batches, their order and re-sending change nothing."""

from __future__ import annotations

from skyframe.plans import dashboard, jobs
from tests.conftest import rows_of


def test_batches_order_and_resends_match_one_pass(spark, sf001, tmp_path):
    extract = jobs.flight_extract(spark, sf001, columns=[*dashboard.DASHBOARD_COLUMNS, "src_file"])
    files = sorted(r.src_file for r in extract.select("src_file").distinct().collect())
    assert len(files) >= 3
    expected = rows_of(dashboard.dashboard_stats(extract).collect())
    batches = [files[2:], files[:1], files[:2], files[1:2]]
    got = dashboard.incremental_dashboard(spark, extract, str(tmp_path / "state"), batches=batches)
    assert rows_of(got.collect()) == expected


def test_stop_between_batches_resumes_from_last_commit(spark, sf001, tmp_path):
    extract = jobs.flight_extract(spark, sf001, columns=[*dashboard.DASHBOARD_COLUMNS, "src_file"])
    files = sorted(r.src_file for r in extract.select("src_file").distinct().collect())
    state = str(tmp_path / "state")
    dashboard.incremental_dashboard(spark, extract, state, batches=[files[:1]])
    # A new run on the same state folder picks up where the first stopped.
    got = dashboard.incremental_dashboard(spark, extract, state, batches=[files[:2], files])
    assert rows_of(got.collect()) == rows_of(dashboard.dashboard_stats(extract).collect())
