"""Physical plans: pruned columns, pushed filters, one scan for multi-metric reports."""

from __future__ import annotations

from skyframe.plans import basics, jobs
from skyframe.plans.batch_report import batch_report


def _plan(df) -> str:
    """The executed physical plan of a small result; with adaptive execution, its final form."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def test_dashboard_reads_six_columns_in_one_scan(spark, sf001):
    plan = _plan(jobs.dashboard_stats(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "src_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_departure_filter_reaches_the_scan(spark, sf001):
    df = basics.filter_departure(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(adep_p), EqualTo(adep_p,EDDF)]" in plan


def test_batch_report_scans_once(spark, sf001):
    plan = _plan(batch_report(jobs.flight_list(spark, sf001)))
    assert plan.count("FileScan parquet") == 1 and "ReusedExchange" in plan


def test_quality_profile_is_one_aggregate(spark, sf001):
    plan = _plan(jobs.quality_assessment(spark, sf001))
    assert plan.count("FileScan parquet") == 1
