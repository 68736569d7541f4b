"""Stores that answer without reading everything: lookups, daily summaries, footers; and small cases written by hand."""

from __future__ import annotations
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyframe.operators.activity import activity_periods
from skyframe.operators.counts import count_by, merge_counts
from skyframe.operators.repairs import date_orders
from skyframe.plans import basics, lookups
from skyframe.sources.footers import footer_counts
from skyframe.sources.tables import read_folder, table_path, write_table

FLIGHT = "icao24 string, flight_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, dof date, adep_p string, ades_p string, registration string, model string, typecode string"


def flight(address, start: datetime, minutes: float = 60, dof=..., adep="AAAA", ades="BBBB"):
    return (address, None, start, start + timedelta(minutes=minutes), start.date() if dof is ... else dof, adep, ades, None, None, None)


def rows_read(df) -> int:
    """Rows that the scans of ``df`` gave on after skipping row groups."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().apply("numOutputRows").value() for k in range(leaves.size()))


def test_lookups_skip_most_of_the_table(spark, tmp_path):
    """Half of all flights leave from one airport; each of 20,000 aircraft flies ten times, anywhere."""
    n = F.col("id")
    flights = spark.range(200_000).select(
        F.format_string("%06x", n % 20_000).alias("icao24"),
        F.lit(None).cast("string").alias("flight_id"),
        *[F.lit(datetime(2024, 1, 1)).cast("timestamp_ntz").alias(c) for c in ("first_seen", "last_seen")],
        F.when(n % 50 > 0, F.date_add(F.lit(date(2024, 1, 1)), (F.xxhash64(n) % 180 + 180).cast("int"))).alias("dof"),
        F.when(n % 2 == 0, "EDDF").when(n % 7 > 0, F.format_string("A%03d", F.pmod(F.xxhash64(n, n), F.lit(200)))).alias("adep_p"),
        *[F.lit(None).cast("string").alias(c) for c in ("ades_p", "registration", "model", "typecode")],
    )
    store = lookups.write_lookup_store(flights.repartition(8), f"{tmp_path}/store", row_group_bytes=20_000, aircraft_per_row_group=5_000)
    assert store.count() == 200_000
    for airport in ("EDDF", "A007", "UNKNOWN", "none"):
        found = lookups.airport_month(store, airport, date(2024, 12, 9))
        own = F.coalesce("adep_p", F.lit("UNKNOWN")) == airport
        wanted = flights.where(own & (F.date_format("dof", "yyyy-MM") == "2024-12")).count()
        assert found.count() == wanted and rows_read(found) <= wanted + 0.06 * 200_000
    found = lookups.aircraft_flights(store, "000abc")
    assert found.count() == 10 and rows_read(found) < 0.5 * 200_000
    assert lookups.aircraft_flights(store, "none").count() == 0


def test_footer_counts(spark, sf0001):
    path = table_path(sf0001, "flight_list")
    before = spark.conf.get("spark.sql.sources.useV1SourceList")
    found, plan = footer_counts(spark, path)
    assert "PushedAggregation: [COUNT(*), COUNT(icao24)" in plan
    assert spark.conf.get("spark.sql.sources.useV1SourceList") == before
    assert found.drop("ordinal").exceptAll(basics.null_counts(spark, sf0001).select("column_name", "total_rows", "null_count")).isEmpty()
    assert found.count() == 10


def test_activity_periods_by_hand(spark):
    at = datetime(2024, 1, 1)
    rows = [
        flight("a", at),
        flight("a", at),  # a repeated row
        flight("a", at + timedelta(days=13)),
        flight("a", at + timedelta(days=27, minutes=60)),  # exactly 14 days after the landing
        flight("b", at, 60 * 24 * 20),  # a long flight that spans another and a pause
        flight("b", at + timedelta(days=1)),
        flight("b", at + timedelta(days=33)),
        flight("c", at, -1),
    ]
    got = sorted(tuple(r) for r in activity_periods(spark.createDataFrame(rows, FLIGHT)).collect())
    hour = timedelta(hours=1)
    assert got == [
        ("a", at, at + timedelta(days=13) + hour, 2, None),
        ("a", at + timedelta(days=27) + hour, at + timedelta(days=27) + 2 * hour, 1, 14.0),
        ("b", at, at + timedelta(days=33) + hour, 3, None),
    ]


def test_date_orders_by_hand(spark):
    texts = {"day": ["25/03/2024", "04/03/2024", "2024-01-01"], "month": [" 03/25/2024 "], "open": ["04/03/2024", "31/02/2024"], "both": ["25/03/2024", "03/25/2024"], "none": [None, "31/31/2024", "1/2/2024"]}
    rows = spark.createDataFrame([(f, t) for f, ts in texts.items() for t in ts], "src_file string, dof string")
    got = {r["src_file"]: tuple(r)[1:] for r in date_orders(rows).collect()}
    assert got == {"day": (1, 0, 1, "DD/MM/YYYY"), "month": (0, 1, 0, "MM/DD/YYYY"), "open": (0, 0, 1, "open"), "both": (1, 1, 0, "mixed"), "none": (0, 0, 0, None)}


def test_counts_of_separate_tables_merge(spark):
    parts = [count_by(spark.createDataFrame([(x,) for x in names], "ades_p string"), "ades_p") for names in ("XXY", "YZ")]
    assert {r[0]: r[1] for r in merge_counts(parts, "ades_p").collect()} == {"X": 2, "Y": 2, "Z": 1}


def test_overwrites_that_would_hit_the_input(spark, tmp_path):
    one, other = f"{tmp_path}/in put/one", f"{tmp_path}/in put/other"
    for path in (one, other):
        spark.range(3).write.parquet(path)
    by_glob = read_folder(spark, one, id_column=None)
    for df, out in ((by_glob, one), (spark.read.parquet(one).union(spark.read.parquet(other)), other), (spark.read.parquet(one), f"{tmp_path}/in put")):
        with pytest.raises(ValueError, match="refusing"):
            write_table(df, out)
    write_table(by_glob, other)
    write_table(spark.read.parquet(one), f"{one}-copy")
    assert spark.read.parquet(other).count() == spark.read.parquet(f"{one}-copy").count() == 3
