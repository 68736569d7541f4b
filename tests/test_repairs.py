"""Edge rules of state, loops, samples and reports, on small tables with results written by hand."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from skyframe.operators import airports, graph, sketches
from skyframe.plans import jobs, stores
from skyframe.plans.batch_report import run_batch_job
from skyframe.streaming import feed
from tests.conftest import rows_of


def test_same_feed_under_a_new_checkpoint_changes_nothing(spark, sf0001, tmp_path):
    path = f"{sf0001}/flight_feed.parquet"
    state = feed.FlightState(spark, str(tmp_path / "state"))

    def results():
        changes = state.changes()
        tables = (state.current_flights(), feed.departures_per_day(changes), feed.dashboard_counts(changes), feed.hub_hourly_windows(changes))
        return [rows_of(t.collect()) for t in tables]

    state.run(path, str(tmp_path / "first"))
    before = results()
    state.run(path, str(tmp_path / "second"))
    assert results() == before
    state.compact()
    state.run(path, str(tmp_path / "third"))
    assert results() == before


def test_new_flights_after_compaction_under_a_new_checkpoint(spark, sf0001, tmp_path):
    state = feed.FlightState(spark, str(tmp_path / "state"))
    state.run(f"{sf0001}/flight_feed.parquet", str(tmp_path / "first"))
    before = state.current_flights().count()
    state.compact()
    # Messages made up for the test: flights of an aircraft that the feed doesn't have.
    made_up = spark.read.parquet(f"{sf0001}/flight_feed.parquet").where("op = 'upsert'").dropDuplicates(["icao24", "first_seen"]).limit(5)
    made_up.withColumn("icao24", F.concat(F.lit("new"), "icao24")).write.parquet(str(tmp_path / "more.parquet"))
    state.run(str(tmp_path / "more.parquet"), str(tmp_path / "second"))
    assert state.current_flights().count() == before + 5


def test_feed_reads_only_the_named_file(spark, sf0001, tmp_path):
    for name in ("feed.parquet", "feed.parquet_old", "feed.parquet2"):
        shutil.copy(f"{sf0001}/flight_feed.parquet", tmp_path / name)
    feed.feed_stream(spark, str(tmp_path / "feed.parquet")).writeStream.format("parquet").option("path", str(tmp_path / "out")).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    ).trigger(availableNow=True).start().awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == spark.read.parquet(f"{sf0001}/flight_feed.parquet").count()


def test_graph_loops_raise_at_their_bounds(spark):
    chain = spark.createDataFrame([(f"A{i:02}", f"A{i + 1:02}") for i in range(12)], "adep_p string, ades_p string")
    with pytest.raises(RuntimeError):
        graph.connected_components(chain, max_iter=3)
    with pytest.raises(RuntimeError):
        graph.hub_reachability(chain, hub="A00", max_hops=3)
    with pytest.raises(RuntimeError):
        graph.pagerank(chain, tol=0.0, max_iter=10)
    assert graph.connected_components(chain).select("component").distinct().count() == 1


def test_rollup_of_an_empty_table_has_a_total(spark):
    empty = spark.createDataFrame([], "adep_p string, dof date")
    assert [tuple(r) for r in airports.airport_month_rollup(empty).collect()] == [("all", None, None, 0)]


def test_sample_does_not_depend_on_file_splits(spark, sf001):
    path = f"{sf001}/flight_list.parquet"
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    samples = []
    try:
        for size in ("1g", "50k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            samples.append(rows_of(sketches.sample_by_month(spark.read.parquet(path), 0.02, seed=3).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert samples[0] == samples[1] and samples[0]


def test_busy_month_is_written_by_several_tasks(spark, sf001, tmp_path):
    flights = spark.read.parquet(f"{sf001}/flight_list.parquet")
    flights = flights.withColumn("dof", F.when(F.col("icao24").isNotNull(), dt.date(2024, 5, 1))).repartition(8)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100k")
    try:
        stores.partitioned_store(spark, flights, str(tmp_path / "store"))
    finally:
        spark.conf.set(size, before)
    month = stores.read_partition(spark, str(tmp_path / "store"), 2024, 5)
    assert len(month.inputFiles()) > 1 and month.count() == flights.count()


def test_jobs_run_their_steps(spark, sf0001, tmp_path, capfd, caplog):
    with caplog.at_level("INFO"):
        report, seconds = run_batch_job(spark, f"{sf0001}/flight_list.parquet", str(tmp_path / "filled"))
    assert "icao24" in caplog.text and "run time" in caplog.text and seconds > 0
    flights = spark.read.parquet(f"{sf0001}/flight_list.parquet")
    filled = spark.read.parquet(str(tmp_path / "filled"))
    assert filled.count() == flights.count() and filled.where("adep_p IS NULL").count() == 0
    assert report.where("section = 'total'").first()["flights"] == flights.count()
    capfd.readouterr()
    jobs.quality_assessment(spark, sf0001)
    jobs.dashboard_unknown_flights(spark, sf0001)
