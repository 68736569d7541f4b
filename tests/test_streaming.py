"""Feed jobs: restart without loss or repeats, redeliveries, batch splits and the validation rules."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyframe.sources.tables import table_path
from skyframe.streaming import feed
from tests.conftest import assert_same, duck, rows_of


@pytest.fixture()
def landing(spark, sf0001, tmp_path):
    """The feed split into four files in arrival order, for a stream to pick up one by one."""
    rows = spark.read.parquet(table_path(sf0001, "flight_feed"))
    folder = tmp_path / "landing"
    quarters = rows.withColumn("__q", F.ntile(4).over(Window.orderBy("msg_id", "received_at")))
    paths = []
    for q in range(1, 5):
        path = str(folder / f"part-{q}")
        quarters.where(F.col("__q") == q).drop("__q").coalesce(1).write.parquet(path)
        paths.append(path)
    return rows, folder, paths


def _stage(paths, folder, upto):
    """Move the first ``upto`` parts into the landing folder itself (a stream reads its top level)."""
    import glob
    import shutil

    for i, path in enumerate(paths[:upto]):
        for f in glob.glob(f"{path}/*.parquet"):
            target = folder / f"feed-{i}.parquet"
            if not target.exists():
                shutil.copy(f, target)


def test_flight_state_survives_restart_and_matches_one_shot(spark, sf0001, landing, tmp_path):
    rows, folder, paths = landing
    state = feed.FlightState(spark, str(tmp_path / "state"))
    _stage(paths, folder, 2)
    state.run(str(folder), str(tmp_path / "cp"), max_files_per_trigger=1)
    # A stop here, then the job restarts on the same checkpoint with more files.
    _stage(paths, folder, 4)
    state2 = feed.FlightState(spark, str(tmp_path / "state"))
    state2.run(str(folder), str(tmp_path / "cp"), max_files_per_trigger=1)
    assert len(state2.log.committed()) == 4
    con = duck(sf0001)
    assert_same(state2.current_flights(), con, feed.FEED_UPSERT_FLIGHTS_SQL)
    assert_same(feed.departures_per_day(state2.changes()), con, feed.STREAM_DEPARTURES_PER_DAY_SQL)
    assert_same(feed.dashboard_counts(state2.changes()), con, feed.STREAM_DASHBOARD_COUNTS_SQL)


def test_replayed_batch_changes_nothing(spark, sf0001, tmp_path):
    rows = spark.read.parquet(table_path(sf0001, "flight_feed"))
    state = feed.FlightState(spark, str(tmp_path / "state"))
    state.apply_batch(rows, 0)
    before = rows_of(state.current_flights().collect())
    state.apply_batch(rows, 0)
    state.apply_batch(rows, 1)
    assert rows_of(state.current_flights().collect()) == before
    counts = feed.departures_per_day(state.changes())
    assert counts.agg(F.sum("flights")).first()[0] == len(before)


def test_dedup_stream_restart_adds_no_message_twice(spark, landing, tmp_path):
    rows, folder, paths = landing
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    _stage(paths, folder, 3)
    feed.dedup_messages_stream(spark, str(folder), out, cp, max_files_per_trigger=1)
    _stage(paths, folder, 4)
    got = feed.dedup_messages_stream(spark, str(folder), out, cp, max_files_per_trigger=1)
    assert got.count() == rows.select("msg_id").distinct().count()
    assert got.groupBy("msg_id").count().where("count > 1").count() == 0


def test_validation_rules_in_order(spark):
    made_up = [
        (1, "UPSERT", "abcdef", "2024-01-01 10:00:00", "2024-01-01 09:00:00", None),
        (2, "upsert", "ABCDEF", "2024-01-01 10:00:00", "2024-01-01 09:00:00", None),
        (3, "upsert", "abcdef", "2024-01-01 10:00:00", "2024-01-01 09:00:00", None),
        (4, "upsert", "abcdef", "2024-01-01 10:00:00", None, None),
        (5, "delete", "abcdef", "2024-01-01 10:00:00", None, None),
        (6, None, "abcdef", "2024-01-01 10:00:00", None, "2024-01-01"),
    ]
    df = spark.createDataFrame(made_up, "msg_id long, op string, icao24 string, first_seen string, last_seen string, dof string")
    df = df.select(
        "msg_id", "op", "icao24", F.col("first_seen").cast("timestamp_ntz").alias("first_seen"),
        F.col("last_seen").cast("timestamp_ntz").alias("last_seen"), F.col("dof").cast("date").alias("dof"),
    )
    got = {r.msg_id: r.reason for r in feed.validate_messages(df).collect()}
    assert got == {1: "bad_op", 2: "bad_icao24", 3: "ends_before_start", 4: "no_departure_date", 5: None, 6: "bad_op"}


def test_compaction_keeps_results_and_later_batches_apply(spark, sf0001, landing, tmp_path):
    rows, folder, paths = landing
    state = feed.FlightState(spark, str(tmp_path / "state"))
    _stage(paths, folder, 2)
    state.run(str(folder), str(tmp_path / "cp"), max_files_per_trigger=1)
    before = rows_of(state.current_flights().collect())
    assert state.compact() == 1
    assert rows_of(state.current_flights().collect()) == before
    _stage(paths, folder, 4)
    state.run(str(folder), str(tmp_path / "cp"), max_files_per_trigger=1)
    con = duck(sf0001)
    assert_same(state.current_flights(), con, feed.FEED_UPSERT_FLIGHTS_SQL)
    assert_same(feed.dashboard_counts(state.changes()), con, feed.STREAM_DASHBOARD_COUNTS_SQL)


def test_late_message_report_goes_on_under_a_new_checkpoint(spark, sf0001, landing, tmp_path):
    _, folder, paths = landing
    _stage(paths, folder, 2)
    feed.late_message_report_stream(spark, str(folder), str(tmp_path / "state"), str(tmp_path / "first"))
    rest = tmp_path / "rest"
    rest.mkdir()
    _stage(paths[2:], rest, 2)
    report = feed.late_message_report_stream(spark, str(rest), str(tmp_path / "state"), str(tmp_path / "second"))
    both = duck(sf0001).execute(f"SELECT sum(messages), sum(late) FROM ({feed.STREAM_LATE_MESSAGE_REPORT_SQL})").fetchone()
    got = report.agg(F.sum("messages"), F.sum("late")).first()
    # A message that was delivered again after the switch counts for each stream.
    assert both[0] <= got[0] <= 1.02 * both[0] and both[1] <= got[1] <= 1.1 * both[1] + 1
