"""Repairs and flights followed through time, on small tables with results written by hand."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyframe.operators import flight_times, repairs, traffic
from skyframe.sources.tables import read_folder, read_nanosecond_flights, write_table
from skyframe.streaming import feed
from tests.conftest import rows_counted, rows_of

LEG = "icao24 string, first_seen timestamp_ntz, last_seen timestamp_ntz, adep_p string, ades_p string"


def at(hour: int, minute: int = 0, day: int = 1) -> dt.datetime:
    return dt.datetime(2024, 7, day, hour, minute)


def test_airborne_peak_counts_flights_over_midnight_and_not_touching_ones(spark):
    legs = [
        ("a", at(22), at(1, day=2), "A", "B"),
        ("b", at(23), at(2, day=2), "A", "B"),
        ("c", at(12, day=2), at(13, day=2), "A", "B"),
        ("d", at(13, day=2), at(14, day=2), "A", "B"),
        ("d", at(13, day=2), at(14, day=2), "A", "B"),
        ("e", at(9, day=2), at(9, day=2), "A", "B"),
    ]
    rows = traffic.airborne_peaks(spark.createDataFrame(legs, LEG)).orderBy("flight_date").collect()
    assert [tuple(r) for r in rows] == [(dt.date(2024, 7, 1), 2, at(23)), (dt.date(2024, 7, 2), 2, at(0, day=2))]


def test_daily_rotation_marks_gaps(spark):
    legs = [("a", at(8), at(9), "A", "B"), ("a", at(10), at(11), "B", "C"), ("a", at(12), at(13), "D", None), ("a", at(14), at(15), None, "E")]
    row = traffic.daily_rotations(spark.createDataFrame(legs, LEG)).first()
    assert tuple(row) == ("a", dt.date(2024, 7, 1), 4, 2, "A>B>C | D>? | ?>E")


def test_fragments_join_only_without_known_airports_and_in_time(spark):
    legs = [
        ("ABC123", at(1), at(2), "A", None),
        ("abc123", at(3), at(4), "UNKNOWN", ""),
        ("abc123", at(8), at(9), None, "B"),
        ("abc123", at(14), at(15), None, "C"),
        ("zz", at(1), at(2), None, None),
    ]
    got = rows_of(traffic.join_fragments(spark.createDataFrame(legs, LEG)).collect())
    assert got == rows_of([("abc123", at(1), at(9), "A", "B", 3), ("abc123", at(14), at(15), None, "C", 1), ("zz", at(1), at(2), None, None, 1)])


def test_legs_of_one_aircraft_are_moved_once_after_repeats_are_removed(spark):
    legs = [(f"abc{a:03}", at(h), at(h, 30), None, None) for a in range(100) for h in (1, 4, 12)]
    joined = traffic.join_fragments(spark.createDataFrame(legs, LEG))
    assert sorted(r["fragments"] for r in joined.collect()) == [1] * 100 + [2] * 100
    assert rows_counted(joined, "Exchange", "shuffleRecordsWritten") <= 2 * len(legs)


def test_fragments_take_two_scans_with_shared_addresses_too(spark, tmp_path):
    legs = [(a, at(h, day=d), at(h, 30, day=d), None, None) for a in ("abc123", "000000", "zz") for d in (1, 2, 4) for h in (0, 3, 23)]
    spark.createDataFrame([*legs, *legs, (None, at(1), at(2), None, None), ("abc123", at(9), at(8), None, None)], LEG).write.parquet(f"{tmp_path}/legs")
    stored = spark.read.parquet(f"{tmp_path}/legs")
    joined = traffic.join_fragments(stored)
    flights = [(at(0), at(3, 30), 2), (at(23), at(3, 30, day=2), 3), (at(23, day=2), at(23, 30, day=2), 1), (at(0, day=4), at(3, 30, day=4), 2), (at(23, day=4), at(23, 30, day=4), 1)]
    expected = [(a, start, end, None, None, n) for a in ("abc123", "000000") for start, end, n in flights]
    expected += [(*leg, 1) for leg in legs if leg[0] == "zz"] + [(None, at(1), at(2), None, None, 1), ("abc123", at(9), at(8), None, None, 1)]
    assert rows_of(joined.collect()) == rows_of(expected)
    assert rows_counted(joined, "Scan", "numOutputRows") <= 2 * stored.count()


def test_connections_and_earliest_arrivals(spark):
    legs = [
        ("a", at(8), at(9), "A", "EDDF"),
        ("b", at(9, 45), at(11), "EDDF", "B"),
        ("c", at(13), at(14), "EDDF", "B"),
        ("d", at(13, 1), at(14), "EDDF", "B"),
        ("e", at(11), at(12), "B", "C"),
        ("f", at(10), at(10, 30), "B", "D"),
    ]
    flights = spark.createDataFrame(legs, LEG)
    assert [tuple(r) for r in traffic.hub_connections(flights).collect()] == [("A", "B", 2, 180.0)]
    reached = {r["airport"]: r["arrival"] for r in traffic.earliest_arrivals(flights, start=at(0)).collect()}
    assert reached == {"EDDF": at(0), "B": at(11), "C": at(12)}


def test_connections_are_counted_without_pairing_flights(spark):
    """A crowded hub, with layovers at both limits and a microsecond beyond them, and trips back to where they began."""
    pick, second = random.Random(5), dt.timedelta(seconds=1)
    legs = []
    for i in range(1500):
        landed, left = (at(6) + pick.choice([0, 1800, 2700, 5400]) * second + dt.timedelta(microseconds=pick.randint(-1, 1)) for _ in range(2))
        legs.append((f"a{i}", landed - pick.randint(1, 90) * 60 * second, landed, f"A{i % 7}", "EDDF"))
        legs.append((f"d{i}", left, left + pick.randint(1, 90) * 60 * second, "EDDF", f"A{i % 5}"))
    for shortest, longest in ((0, 30), (30, 45), (45, 45), (45, 30)):
        expected: dict = {}
        for (_, start, landed, origin, _), (_, left, end, _, destination) in itertools.product(legs[::2], legs[1::2]):
            if origin != destination and shortest * 60 * second <= left - landed <= longest * 60 * second:
                n, fastest = expected.get((origin, destination), (0, dt.timedelta.max))
                expected[origin, destination] = n + 1, min(fastest, end - start)
        trips = traffic.hub_connections(spark.createDataFrame(legs, LEG), min_layover=shortest, max_layover=longest)
        found = {(r["origin"], r["destination"]): (r["connections"], r["fastest_min"]) for r in trips.collect()}
        assert found == {k: (n, t // dt.timedelta(microseconds=1) / 60_000_000) for k, (n, t) in expected.items()}
        assert bool(found) == (shortest <= longest)
        assert rows_counted(trips, "Join", "numOutputRows") <= 2 * len(legs)


def test_details_come_from_the_last_flight_that_has_them(spark):
    rows = [("abcdef", 1, None), ("ABCDEF", 2, "R2"), ("abcdef", 3, "UNKNOWN"), ("abcdef", 4, "R4"), ("abcdef", 4, "R3"), ("abcdef", 5, ""), ("zz", 1, "R"), ("zz", 2, None)]
    flights = spark.createDataFrame([(a, at(1, day=d), r) for a, d, r in rows], "icao24 string, first_seen timestamp_ntz, registration string")
    filled = repairs.recover_aircraft_details(flights, ["registration"])
    expected = [("abcdef", 1, "R2"), ("ABCDEF", 2, "R2"), ("abcdef", 3, "R2"), ("abcdef", 4, "R4"), ("abcdef", 4, "R3"), ("abcdef", 5, "R3"), ("zz", 1, "R"), ("zz", 2, None)]
    assert rows_of(filled.collect()) == rows_of([(a, at(1, day=d), r) for a, d, r in expected])


def test_only_days_with_missing_details_look_at_other_days(spark):
    known = [(f"abc{a:03}", at(1, day=d), f"R{a}") for a in range(100) for d in (1, 2, 3)]
    missing = [("abc001", at(2, day=9), None), ("abc002", at(0), ""), (None, at(1), "R"), (None, at(2), None)]
    flights = spark.createDataFrame([*known, *known[:3], *missing, missing[0]], "icao24 string, first_seen timestamp_ntz, registration string")
    # As for a large table, whose days are too many to send to all tasks.
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        filled = repairs.recover_aircraft_details(flights, ["registration"])
        moved = rows_counted(filled, "Exchange", "shuffleRecordsWritten")
    finally:
        spark.conf.set(threshold, before)
    expected = [*known, *known[:3], *[("abc001", at(2, day=9), "R1")] * 2, ("abc002", at(0), "R2"), *missing[2:]]
    assert rows_of(filled.collect()) == rows_of(expected)
    # The flights once, and a summary of each day twice.
    assert moved <= 3 * len(expected) + 10


def test_dates_from_named_formats_only(spark):
    texts = ["2024-02-29T10:00", " 31/12/2023 ", "31/02/2023", "12.31.2023", None, "1/2/2023"]
    extract = spark.createDataFrame([(t,) for t in texts], "dof string")

    def dates(*formats):
        return {r["dof_raw"]: (r["dof"], r["dof_format"]) for r in repairs.repair_dates(extract, formats).collect()}

    iso, none = (dt.date(2024, 2, 29), "ISO"), (None, None)
    last_day = dt.date(2023, 12, 31)
    assert list(dates().values()) == [iso, none, none, none, none, none]
    assert list(dates("DD/MM/YYYY", "MM.DD.YYYY").values()) == [iso, (last_day, "DD/MM/YYYY"), none, (last_day, "MM.DD.YYYY"), none, none]


def test_hourly_percentiles_are_flight_times_that_occur(spark):
    legs = [("a", at(8), at(8, m), "A", "B") for m in range(1, 12)] + [("a", at(9), at(9, 30), "A", "B")]
    rows = flight_times.route_hour_profile(spark.createDataFrame(legs, LEG)).orderBy("hour").collect()
    assert [tuple(r) for r in rows] == [("A", "B", 8, 11, 2.0, 6.0, 10.0, 8.0), ("A", "B", 9, 1, 30.0, 30.0, 30.0, 0.0)]


def test_nanosecond_times_round_down(spark, tmp_path):
    times = pa.array([1_720_000_000_123_456_999, -1, None], pa.timestamp("ns"))
    pq.write_table(pa.table({"first_seen": times, "last_seen": times, "dof": times}), tmp_path / "flights.parquet")
    before = dt.datetime(1969, 12, 31, 23, 59, 59, 999999)
    day = dt.datetime(2024, 7, 3, 9, 46, 40, 123456)
    got = read_nanosecond_flights(spark, str(tmp_path / "flights.parquet"))
    assert [tuple(r) for r in got.collect()] == [(day, day, day.date()), (before, before, before.date()), (None, None, None)]


def test_overwriting_the_own_input_is_refused_under_any_name(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "in put" / "t"))
    table = spark.read.parquet(str(tmp_path / "in put" / "t"))
    for name in (f"{tmp_path}/in put/t", f"file://{tmp_path}/in put", f"{tmp_path}/in put/../in put/t/"):
        with pytest.raises(ValueError):
            write_table(table, name)
    write_table(table, f"{tmp_path}/in put/t2")
    with pytest.raises(FileNotFoundError):
        read_folder(spark, str(tmp_path / "nowhere"))
    (tmp_path / "bad.parquet").write_text("not a Parquet file, made up for the test")
    with pytest.raises(Exception) as error:
        read_folder(spark, str(tmp_path / "bad.parquet"))
    assert not isinstance(error.value, FileNotFoundError)


def test_state_compacts_by_itself(spark, sf0001, tmp_path):
    messages = spark.read.parquet(f"{sf0001}/flight_feed.parquet")
    state = feed.FlightState(spark, str(tmp_path / "state"), compact_every=2)
    for i in range(3):
        state.apply_batch(messages.where(f"msg_id % 3 = {i}"), i)
    state.compact()
    status = state.snapshot_status().orderBy("compaction").collect()
    assert [(r["compaction"], r["batches"]) for r in status] == [(1, 2), (2, 1)]
    assert status[-1]["flights"] == state.current_flights().count()
