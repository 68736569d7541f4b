"""Semantics on eight hand-written dashboard rows: NULL policies, fill order, filters, dates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from skyframe.functions.cleaning import fill_unknown
from skyframe.functions.dates import parse_date_text
from skyframe.operators import counts, quality
from skyframe.plans import dashboard
from skyframe.plans.batch_report import batch_report

EDGE_ROWS = [
    ("AA1", "2023-01-05", "EDDF", "EGLL", "A320", "R1"),
    ("AA2", "2024-01-20", "EDDF", "LFPG", "A320", "R1"),
    ("UNKNOWN", "2024-02-29", "EGLL", "EDDF", "B738", "R2"),
    ("UNKNOWN", "2024-02-29", "EGLL", "EDDF", "B738", "R2"),
    (None, "2023-02-29", None, "EDDF", None, None),
    ("unknown", "not-a-date", None, None, "A320", "UNKNOWN"),
    ("", None, None, "EGLL", None, ""),
    ("AA3", "2024-12-31", "UNKNOWN", "EGLL", "E190", None),
]
SCHEMA = "flight_id string, dof string, adep_p string, ades_p string, typecode string, registration string"


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, SCHEMA)


def test_top_two_departures_keep_or_drop_null(edge):
    kept = [tuple(r) for r in counts.top_k(edge, "adep_p", 2).collect()]
    dropped = [tuple(r) for r in counts.top_k(edge, "adep_p", 2, drop_nulls=True).collect()]
    assert kept == [(None, 3), ("EDDF", 2)]
    assert dropped == [("EDDF", 2), ("EGLL", 2)]


def test_departures_from_sentinel_count_nulls_and_stored_sentinels(edge):
    assert counts.count_from(edge, "adep_p", "UNKNOWN", fill_value="UNKNOWN").first()[0] == 4
    filled = fill_unknown(edge, ["flight_id", "adep_p", "ades_p", "registration", "typecode"])
    assert filled.where(F.col("adep_p") == "UNKNOWN").count() == 4


def test_unknown_ids_before_and_after_fill(edge):
    assert dashboard.unknown_flights(edge).count() == 2
    filled = fill_unknown(edge, ["flight_id"])
    assert dashboard.unknown_flights(filled).count() == 3


def test_fill_keeps_empty_strings_and_is_idempotent(edge):
    cols = ["flight_id", "adep_p", "ades_p", "registration", "typecode"]
    once = fill_unknown(edge, cols)
    twice = fill_unknown(once, cols)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.where(F.col("flight_id") == "").count() == 1


def test_fill_refuses_missing_column(edge):
    with pytest.raises(ValueError):
        fill_unknown(edge.drop("flight_id"), ["flight_id"])


def test_null_counts_in_column_order(edge):
    got = [r.null_count for r in quality.null_counts(edge).orderBy("ordinal").collect()]
    assert got == [1, 1, 3, 1, 2, 2]


def test_selection_acts_after_top_k_per_panel(spark, edge):
    stats = dashboard.dashboard_stats(edge, k=2)
    deps = dashboard.apply_selections(stats, departures=["EGLL", "UNKNOWN"]).where("dim = 'adep_p'")
    assert [tuple(r) for r in deps.collect()] == [("adep_p", "EGLL", 2)]
    none = dashboard.apply_selections(stats, months=[]).where("dim = 'month'")
    assert none.count() == 0
    # Registrations are never filtered; other panels keep all keys by default.
    assert dashboard.apply_selections(stats, types=[]).where("dim = 'registration'").count() == 2


def test_months_of_year_pooled_and_bad_dates_dropped(edge):
    stats = dashboard.dashboard_stats(edge).where("dim = 'month'")
    assert sorted((r.key, r.flights) for r in stats.collect()) == [("1", 2), ("12", 1), ("2", 2)]


def test_filter_options_sort_months_as_numbers(spark):
    stats = spark.createDataFrame(
        [("month", "10", 1), ("month", "2", 1), ("adep_p", "b", 1), ("adep_p", "B", 1), ("adep_p", " A", 1)],
        "dim string, key string, flights long",
    )
    got = [(r.dim, r.key, r.ordinal) for r in dashboard.filter_options(stats).orderBy("dim", "ordinal").collect()]
    assert got == [("adep_p", " A", 1), ("adep_p", "B", 2), ("adep_p", "b", 3), ("month", "2", 1), ("month", "10", 2)]


def test_date_text_rules(spark):
    texts = [
        (" 2023-05-01 ", "2023-05-01"),
        ("2023-05-01T00:00:00Z", "2023-05-01"),
        ("2023-05-01 12:30:00", "2023-05-01"),
        ("2023-02-30", None),
        ("2023-04-31", None),
        ("01/05/2023", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("2023-05-01x", None),
    ]
    df = spark.createDataFrame(texts, "raw string, expected string")
    got = df.select("expected", parse_date_text("raw").cast("string").alias("got")).collect()
    assert all(r.expected == r.got for r in got)


def test_batch_report_on_edge_rows(edge):
    report = {(r.section, r.key): r.flights for r in batch_report(edge.withColumnRenamed("flight_id", "id"), airport="UNKNOWN").collect()}
    assert report[("total", "ALL")] == 8
    assert report[("adep_p", None)] == 3
    assert report[("from_airport", "UNKNOWN")] == 4


def test_empty_input_gives_zero_counts_and_null_percentages(spark):
    empty = spark.createDataFrame([], SCHEMA)
    profile = quality.null_profile(empty).collect()
    assert all(r.total_rows == 0 and r.null_count == 0 and r.null_pct is None for r in profile)
    rate = quality.missing_rate(empty, "flight_id").first()
    assert (rate.flights, rate.missing, rate.missing_pct) == (0, 0, None)
    report = {(r.section, r.key): r.flights for r in batch_report(empty).collect()}
    assert report == {("total", "ALL"): 0, ("from_airport", "EDDF"): 0}


def test_profile_counts_only_nulls_in_odd_columns(spark):
    df = spark.createDataFrame(
        [(float("nan"), 1, []), (None, None, None), (1.0, 2, ["x"])],
        "`a.b` double, total_rows int, tags array<string>",
    )
    got = {r.column_name: (r.null_count, r.total_rows) for r in quality.null_profile(df).collect()}
    assert got == {"a.b": (1, 3), "total_rows": (1, 3), "tags": (1, 3)}
