"""Repairs of the flight tables: one spelling per code, recovered aircraft details, dates from named formats."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.cleaning import FILL_COLUMNS, SENTINEL, is_known
from skyframe.functions.codes import ICAO24_ANY_CASE, ICAO24_LOWER, full_match
from skyframe.functions.dates import date_from_formats
from skyframe.functions.durations import epoch_micros
from skyframe.operators.sequences import time_bucket
from skyframe.sources.tables import write_table

# Texts, in upper case, that stand for a missing value besides NULL.
MISSING_TEXTS = ("", SENTINEL, "N/A")
# What an aircraft keeps over its flights.
AIRCRAFT_DETAILS = ("registration", "model", "typecode")


def ascii_upper(col: Column) -> Column:
    """a-z as A-Z; every other character stays, accented letters included."""
    return F.translate(col, string.ascii_lowercase, string.ascii_uppercase)


def ascii_lower(col: Column) -> Column:
    """A-Z as a-z; every other character stays, accented letters included."""
    return F.translate(col, string.ascii_uppercase, string.ascii_lowercase)


def clean_codes(df: DataFrame) -> DataFrame:
    """Trim all text, bring codes to one case and every missing marker to the sentinel."""
    cleaned = {"icao24": ascii_lower(F.trim("icao24"))}
    for name in FILL_COLUMNS:
        text = F.trim(name)
        missing = text.isNull() | ascii_upper(text).isin(*MISSING_TEXTS)
        cleaned[name] = F.when(missing, SENTINEL).otherwise(text if name == "model" else ascii_upper(text))
    return df.withColumns(cleaned)


def clean_and_save(spark: SparkSession, flights: DataFrame, clean_uri: str, quarantine_uri: str) -> DataFrame:
    """Write the cleaned, distinct flights and, apart from them, impossible rows as stored with a reason.

    A row is impossible when its cleaned address is not six hex digits (``bad_icao24``)
    or it lands before it takes off (``ends_before_start``).  Returns the cleaned table.
    """
    address = ascii_lower(F.trim("icao24"))
    reason = F.when(~F.coalesce(full_match(address, ICAO24_LOWER), F.lit(False)), "bad_icao24").when(
        F.col("last_seen") < F.col("first_seen"), "ends_before_start"
    )
    checked = flights.withColumn("reason", reason)
    write_table(checked.where(F.col("reason").isNotNull()), quarantine_uri)
    write_table(clean_codes(checked.where(F.col("reason").isNull()).drop("reason")).distinct(), clean_uri)
    return spark.read.parquet(clean_uri)


def recover_aircraft_details(df: DataFrame, details: Sequence[str] = AIRCRAFT_DETAILS) -> DataFrame:
    """Fill missing details from the same aircraft's latest earlier flight that has them, else its first one.

    Flights at one instant give the smallest value.  Rows whose address is not six hex
    digits neither give nor take values.  An aircraft's rows are ordered within a day;
    days are linked by one summary row each, so no task holds all rows of an address.
    """
    valid = F.coalesce(full_match("icao24", ICAO24_ANY_CASE), F.lit(False))
    at = epoch_micros("first_seen")
    rows = df.withColumns({"__key": F.lower("icao24"), "__day": time_bucket("first_seen")})
    # The least (-time, value) is the latest time's smallest value; the least (time, value) the first time's.
    latest = {d: F.when(valid & is_known(d), F.struct((-at).alias("t"), F.col(d).alias("v"))) for d in details}
    first = {d: F.when(valid & is_known(d), F.struct(at.alias("t"), F.col(d).alias("v"))) for d in details}
    complete = F.forall(F.array(*details), lambda value: is_known(value))
    days = rows.groupBy("__key", "__day").agg(
        F.bool_and(complete).alias("__complete"),
        *[F.min(latest[d])["v"].alias(f"__latest_{d}") for d in details],
        *[F.min(first[d])["v"].alias(f"__first_{d}") for d in details],
    )
    by_day = Window.partitionBy("__key").orderBy("__day")
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    ever = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    days = days.select(
        "__key", "__day", "__complete",
        *[F.last(f"__latest_{d}", ignorenulls=True).over(earlier).alias(f"__before_{d}") for d in details],
        *[F.first(f"__first_{d}", ignorenulls=True).over(ever).alias(f"__any_{d}") for d in details],
    )
    # Days on which nothing is missing need no values from other days.
    days = days.where(~F.col("__complete")).drop("__complete")
    # Moved before the window's values are worked out, which would double the rows' size on the way.
    rows = rows.repartition("__key", "__day")
    # A range frame takes in all flights of the current instant.
    today = Window.partitionBy("__key", "__day").orderBy("first_seen").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({f"__today_{d}": F.min(latest[d]).over(today)["v"] for d in details})
    found = {d: F.coalesce(f"__today_{d}", f"__before_{d}", f"__any_{d}", d) for d in details}
    filled = rows.join(days, ["__key", "__day"], "left")
    return filled.select(*[F.when(is_known(c), F.col(c)).otherwise(found[c]).alias(c) if c in found else F.col(c) for c in df.columns])


def date_orders(extract: DataFrame) -> DataFrame:
    """Per source file, whether its slashed dates put the day or the month first: src_file, day_first, month_first, either, date_order.

    A date such as 25/03/2024 settles it, 04/03/2024 doesn't.  date_order is a format for
    ``repair_dates``, 'mixed' if a file has dates of both kinds, 'open' if none settles it,
    and NULL without slashed dates.  Texts that are no date in either order don't count.
    """
    day, month = (date_from_formats("dof", [f])["format"] == f for f in ("DD/MM/YYYY", "MM/DD/YYYY"))
    day, month = F.coalesce(day, F.lit(False)), F.coalesce(month, F.lit(False))
    counts = extract.groupBy("src_file").agg(
        F.count_if(day & ~month).alias("day_first"), F.count_if(month & ~day).alias("month_first"), F.count_if(day & month).alias("either")
    )
    order = (
        F.when((F.col("day_first") > 0) & (F.col("month_first") > 0), "mixed")
        .when(F.col("day_first") > 0, "DD/MM/YYYY")
        .when(F.col("month_first") > 0, "MM/DD/YYYY")
        .when(F.col("either") > 0, "open")
    )
    return counts.withColumn("date_order", order)


DATE_ORDERS_SQL = """
WITH slashed AS (
    SELECT src_file, CASE WHEN regexp_full_match(trim(dof, ' '), '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN trim(dof, ' ') END AS d FROM flight_extract
),
tried AS (SELECT src_file, try_strptime(d, '%d/%m/%Y') IS NOT NULL AS df, try_strptime(d, '%m/%d/%Y') IS NOT NULL AS mf FROM slashed),
counted AS (
    SELECT src_file, count(*) FILTER (df AND NOT mf) AS day_first, count(*) FILTER (mf AND NOT df) AS month_first, count(*) FILTER (df AND mf) AS either
    FROM tried GROUP BY 1
)
SELECT *, CASE WHEN day_first > 0 AND month_first > 0 THEN 'mixed' WHEN day_first > 0 THEN 'DD/MM/YYYY' WHEN month_first > 0 THEN 'MM/DD/YYYY'
               WHEN either > 0 THEN 'open' END AS date_order
FROM counted
"""


def repair_dates(extract: DataFrame, formats: Sequence[str] = ("DD/MM/YYYY",)) -> DataFrame:
    """``dof`` as a date, with its text as ``dof_raw`` and the format that gave it as ``dof_format``."""
    parsed = extract.withColumns({"dof_raw": F.col("dof"), "__found": date_from_formats("dof", formats)})
    kept = [F.col("__found.date").alias("dof") if c == "dof" else F.col(c) for c in extract.columns]
    return parsed.select(*kept, "dof_raw", F.col("__found.format").alias("dof_format"))


CLEAN_FLIGHT_TABLE_SQL = """
WITH t AS (SELECT translate(trim(icao24, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS icao24,
       trim(flight_id, ' ') AS flight_id, first_seen, last_seen, dof, trim(adep_p, ' ') AS adep_p, trim(ades_p, ' ') AS ades_p,
       trim(registration, ' ') AS registration, trim(model, ' ') AS model, trim(typecode, ' ') AS typecode FROM flight_list)
SELECT DISTINCT icao24,
       CASE WHEN coalesce(upper(flight_id), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE upper(flight_id) END AS flight_id,
       first_seen, last_seen, dof,
       CASE WHEN coalesce(upper(adep_p), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE upper(adep_p) END AS adep_p,
       CASE WHEN coalesce(upper(ades_p), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE upper(ades_p) END AS ades_p,
       CASE WHEN coalesce(upper(registration), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE upper(registration) END AS registration,
       CASE WHEN coalesce(upper(model), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE model END AS model,
       CASE WHEN coalesce(upper(typecode), '') IN ('', 'UNKNOWN', 'N/A') THEN 'UNKNOWN' ELSE upper(typecode) END AS typecode
FROM t WHERE regexp_full_match(icao24, '[0-9a-f]{6}') AND NOT last_seen < first_seen
"""


def _recovered_sql(column: str) -> str:
    given = f"""(SELECT g.{column} FROM g WHERE g.k = r.k AND g.{column} NOT IN ('', 'UNKNOWN') AND g.first_seen"""
    return f"""CASE WHEN coalesce({column}, '') NOT IN ('', 'UNKNOWN') THEN {column} ELSE coalesce(
        {given} <= r.first_seen ORDER BY g.first_seen DESC, g.{column} LIMIT 1),
        {given} > r.first_seen ORDER BY g.first_seen, g.{column} LIMIT 1), {column}) END AS {column}"""


RECOVER_AIRCRAFT_DETAILS_SQL = f"""
WITH r AS (SELECT *, CASE WHEN regexp_full_match(icao24, '[0-9a-fA-F]{{6}}') THEN lower(icao24) END AS k FROM flight_list),
     g AS (SELECT * FROM r WHERE k IS NOT NULL)
SELECT icao24, flight_id, first_seen, last_seen, dof, adep_p, ades_p,
       {_recovered_sql("registration")}, {_recovered_sql("model")}, {_recovered_sql("typecode")}
FROM r
"""

REPAIR_EXTRACT_DATES_SQL = """
WITH e AS (SELECT *, trim(dof, ' ') AS t FROM flight_extract),
d AS (SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][\\s\\S]*)?')
                THEN try_strptime(substr(t, 1, 10), '%Y-%m-%d')::DATE END AS iso,
             CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(t, '%d/%m/%Y')::DATE END AS named FROM e)
SELECT flt_id, coalesce(iso, named) AS dof, adep_p, ades_p, typecode, registration, src_file, dof AS dof_raw,
       CASE WHEN iso IS NOT NULL THEN 'ISO' WHEN named IS NOT NULL THEN 'DD/MM/YYYY' END AS dof_format
FROM d
"""
