"""A stored flight table in which one airport's month, or one aircraft, is found without reading most of it.

Rows are sorted by departure airport, date and aircraft over the whole table, so an
airport's month lies in few neighbouring row groups, whose footers say so.  An
aircraft's rows lie anywhere; there, Bloom filters (or the dictionaries of columns with
few values) tell which row groups don't have it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.cleaning import fill_unknown
from skyframe.sources.tables import write_table

SORT_KEYS = ("adep_p", "dof", "icao24")


def write_lookup_store(
    flights: DataFrame, uri: str, row_group_bytes: int = 32 << 20, aircraft_per_row_group: int = 200_000
) -> DataFrame:
    """Store every row of the filled table for lookups, replacing earlier output; returns the stored table.

    Smaller row groups are skipped more precisely, and have larger footers.  A row group
    with more aircraft than stated still gets right answers, but is skipped less often.
    """
    options = {
        "parquet.block.size": row_group_bytes,
        "parquet.bloom.filter.enabled#icao24": "true",
        "parquet.bloom.filter.expected.ndv#icao24": aircraft_per_row_group,
    }
    write_table(fill_unknown(flights).orderBy(*SORT_KEYS), uri, mode="overwrite", options=options)
    return flights.sparkSession.read.parquet(uri)


def airport_month(store: DataFrame, airport: str, month: date) -> DataFrame:
    """Departures from ``airport`` with a date of flight in the month of ``month``."""
    first = month.replace(day=1)
    after = date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return store.where((F.col("adep_p") == airport) & (F.col("dof") >= F.lit(first)) & (F.col("dof") < F.lit(after)))


def aircraft_flights(store: DataFrame, address: str) -> DataFrame:
    """All flights of one aircraft address, compared exactly as stored."""
    return store.where(F.col("icao24") == address)


def lookups(
    spark: SparkSession, flights: DataFrame, uri: str, airport: str = "EDDF", month: date = date(2024, 7, 1), address: str = "100000"
) -> DataFrame:
    """Store the table and answer both lookups from it; a row that both find comes twice."""
    store = write_lookup_store(flights, uri)
    found = {"airport_month": airport_month(store, airport, month), "aircraft": aircraft_flights(store, address)}
    named = [rows.select(F.lit(name).alias("lookup"), *rows.columns) for name, rows in found.items()]
    return named[0].unionByName(named[1])


FLIGHT_LOOKUPS_SQL = """
WITH filled AS (
    SELECT icao24, coalesce(flight_id, 'UNKNOWN') AS flight_id, first_seen, last_seen, dof,
           coalesce(adep_p, 'UNKNOWN') AS adep_p, coalesce(ades_p, 'UNKNOWN') AS ades_p,
           coalesce(registration, 'UNKNOWN') AS registration, coalesce(model, 'UNKNOWN') AS model,
           coalesce(typecode, 'UNKNOWN') AS typecode
    FROM flight_list
)
SELECT 'airport_month' AS lookup, * FROM filled WHERE adep_p = 'EDDF' AND dof BETWEEN DATE '2024-07-01' AND DATE '2024-07-31'
UNION ALL
SELECT 'aircraft', * FROM filled WHERE icao24 = '100000'
"""
