"""Building blocks of the batch job and the dashboard as stand-alone jobs over the flight tables.

Each job takes ``(spark, data_dir)``: scans, the fill, filters, single counts,
rankings, previews and date parsing, i.e. the steps the composed reports are
made of, so each can be run and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.cleaning import SENTINEL, fill_unknown as fill_sentinel
from skyframe.functions.dates import parse_date_text
from skyframe.operators import calendar, counts, quality
from skyframe.plans import dashboard
from skyframe.plans.jobs import flight_extract, flight_list
from skyframe.sources.footers import footer_counts
from skyframe.sources.tables import normalize_id_column as normalize, read_folder, read_table, table_path

# Departure airport used by the single-airport count and filter.
HOME_AIRPORT = "EDDF"
# Example selection of departure airports for the key filter.
SELECTED_AIRPORTS = ("EDDF", "UNKNOWN", "LFPG")


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "flight_list"))


def scan_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read through a ``file://`` URI with Hadoop client options, as a WebHDFS source would be read."""
    uri = "file://" + table_path(data_dir, "flight_list") if data_dir.startswith("/") else table_path(data_dir, "flight_list")
    return read_table(spark, uri, hadoop_options={"fs.file.impl.disable.cache": "true"})


def scan_parquet_glob(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_folder(spark, f"{data_dir.rstrip('/')}/flight_list*.parquet", id_column=None)


def scan_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, "flight_list"),
        columns=["flight_id", "dof", "adep_p", "ades_p", "typecode", "registration"],
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.describe_schema(spark, flight_list(spark, data_dir))


def normalize_id_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize(read_table(spark, table_path(data_dir, "flight_extract")))


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    return fill_sentinel(flight_list(spark, data_dir))


def filter_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows departing from the home airport; the filter runs before the fill so it is pushed down."""
    df = flight_list(spark, data_dir)
    cond = F.col("adep_p") == HOME_AIRPORT
    if HOME_AIRPORT == SENTINEL:
        cond = cond | F.col("adep_p").isNull()
    return fill_sentinel(df.where(cond))


def filter_unknown_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_list(spark, data_dir).where(F.col("flight_id") == SENTINEL)


def unknown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.unknown_flights(flight_list(spark, data_dir))


def unknown_flights_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = unknown_flights(spark, data_dir)
    return quality.preview(rows, 20, order_by=rows.columns)


def union_unknown_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.unknown_flights(flight_extract(spark, data_dir))


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_rows(flight_list(spark, data_dir))


def count_departures_from(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_from(flight_list(spark, data_dir), "adep_p", HOME_AIRPORT, fill_value=SENTINEL)


def count_by_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(flight_list(spark, data_dir), "adep_p")


def count_by_typecode(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(flight_list(spark, data_dir), "typecode")


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.count_by(flight_list(spark, data_dir), "registration", drop_nulls=True)


def flights_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar.flights_per_month(flight_list(spark, data_dir))


def merge_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination counts computed per source file, then merged key by key."""
    extract = flight_extract(spark, data_dir, columns=["ades_p", "src_file"])
    per_file = counts.count_by(extract.where("ades_p is not null"), ["src_file", "ades_p"]).drop("src_file")
    return counts.merge_counts([per_file], "ades_p")


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(flight_list(spark, data_dir)).select("total_rows", "column_name", "null_count")


def footer_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts from the files' footers, without reading the data."""
    counted, _plan = footer_counts(spark, table_path(data_dir, "flight_list"))
    return counted.select("total_rows", "column_name", "null_count")


def null_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_counts(spark, data_dir).withColumn(
        "null_pct", F.try_divide(F.col("null_count"), F.col("total_rows")) * 100
    )


def top10_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "adep_p", 10)


def top10_typecodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "typecode", 10)


def top20_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "adep_p", 20, drop_nulls=True)


def top20_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "ades_p", 20, drop_nulls=True)


def top20_typecodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "typecode", 20, drop_nulls=True)


def top20_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.top_k(flight_list(spark, data_dir), "registration", 20, drop_nulls=True)


def filter_selected_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return top20_departures(spark, data_dir).where(F.col("adep_p").isin(*SELECTED_AIRPORTS))


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = flight_list(spark, data_dir)
    return quality.preview(df, 5, order_by=df.columns)


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = flight_extract(spark, data_dir, columns=["dof"])
    return raw.select(F.col("dof").alias("dof_raw"), parse_date_text("dof").alias("dof"))


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return flight_list(spark, data_dir).select("dof", F.month("dof").cast("int").alias("month"))


_PARSED = (
    "CASE WHEN regexp_full_match(trim(dof), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][\\s\\S]*)?') "
    "THEN try_strptime(substr(trim(dof), 1, 10), '%Y-%m-%d')::DATE END"
)
_FILLED = """icao24, coalesce(flight_id, 'UNKNOWN') AS flight_id, first_seen, last_seen, dof,
  coalesce(adep_p, 'UNKNOWN') AS adep_p, coalesce(ades_p, 'UNKNOWN') AS ades_p,
  coalesce(registration, 'UNKNOWN') AS registration, coalesce(model, 'UNKNOWN') AS model,
  coalesce(typecode, 'UNKNOWN') AS typecode"""
_NULLS = """WITH t AS (SELECT count(*) AS total_rows,
  count(*) - count(icao24) AS n1, count(*) - count(flight_id) AS n2, count(*) - count(first_seen) AS n3,
  count(*) - count(last_seen) AS n4, count(*) - count(dof) AS n5, count(*) - count(adep_p) AS n6,
  count(*) - count(ades_p) AS n7, count(*) - count(registration) AS n8, count(*) - count(model) AS n9,
  count(*) - count(typecode) AS n10 FROM flight_list),
nc AS (SELECT total_rows, 'icao24' AS column_name, n1 AS null_count FROM t
  UNION ALL SELECT total_rows, 'flight_id', n2 FROM t UNION ALL SELECT total_rows, 'first_seen', n3 FROM t
  UNION ALL SELECT total_rows, 'last_seen', n4 FROM t UNION ALL SELECT total_rows, 'dof', n5 FROM t
  UNION ALL SELECT total_rows, 'adep_p', n6 FROM t UNION ALL SELECT total_rows, 'ades_p', n7 FROM t
  UNION ALL SELECT total_rows, 'registration', n8 FROM t UNION ALL SELECT total_rows, 'model', n9 FROM t
  UNION ALL SELECT total_rows, 'typecode', n10 FROM t)
"""

# DuckDB statements for the jobs above, over the stored tables.
BASICS_SQL = {
    "scan_parquet": "SELECT * FROM flight_list",
    "scan_uri": "SELECT * FROM flight_list",
    "scan_parquet_glob": "SELECT * FROM flight_list",
    "scan_columns": "SELECT flight_id, dof, adep_p, ades_p, typecode, registration FROM flight_list",
    "describe_schema": """SELECT CAST(ordinal AS INT) AS ordinal, column_name, data_type, true AS nullable FROM (VALUES
        (1, 'icao24', 'string'), (2, 'flight_id', 'string'), (3, 'first_seen', 'timestamp_ntz'),
        (4, 'last_seen', 'timestamp_ntz'), (5, 'dof', 'date'), (6, 'adep_p', 'string'), (7, 'ades_p', 'string'),
        (8, 'registration', 'string'), (9, 'model', 'string'), (10, 'typecode', 'string'))
        t(ordinal, column_name, data_type)""",
    "normalize_id_column": "SELECT flt_id AS flight_id, dof, adep_p, ades_p, typecode, registration, src_file FROM flight_extract",
    "fill_unknown": f"SELECT {_FILLED} FROM flight_list",
    "filter_departure": f"SELECT {_FILLED} FROM flight_list WHERE adep_p = 'EDDF'",
    "filter_unknown_id": "SELECT * FROM flight_list WHERE flight_id = 'UNKNOWN'",
    "unknown_flights": "SELECT flight_id, dof, adep_p, ades_p FROM flight_list WHERE flight_id = 'UNKNOWN'",
    "unknown_flights_preview": """SELECT flight_id, dof, adep_p, ades_p FROM flight_list WHERE flight_id = 'UNKNOWN'
        ORDER BY ALL NULLS LAST LIMIT 20""",
    "union_unknown_flights": "SELECT flt_id AS flight_id, dof, adep_p, ades_p FROM flight_extract WHERE flt_id = 'UNKNOWN'",
    "count_rows": "SELECT count(*) AS flights FROM flight_list",
    "count_departures_from": "SELECT count(*) AS flights FROM flight_list WHERE adep_p = 'EDDF'",
    "count_by_departure": "SELECT adep_p, count(*) AS flights FROM flight_list GROUP BY 1",
    "count_by_typecode": "SELECT typecode, count(*) AS flights FROM flight_list GROUP BY 1",
    "value_counts": "SELECT registration, count(*) AS flights FROM flight_list WHERE registration IS NOT NULL GROUP BY 1",
    "flights_per_month": "SELECT CAST(month(dof) AS INT) AS month, count(*) AS flights FROM flight_list WHERE dof IS NOT NULL GROUP BY 1",
    "merge_partial_counts": "SELECT ades_p, count(*) AS flights FROM flight_extract WHERE ades_p IS NOT NULL GROUP BY 1",
    "null_counts": _NULLS + "SELECT * FROM nc",
    "footer_null_counts": _NULLS + "SELECT * FROM nc",
    "null_percent": _NULLS + "SELECT *, null_count / nullif(total_rows, 0) * 100 AS null_pct FROM nc",
    "top10_departures": "SELECT adep_p, count(*) AS flights FROM flight_list GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10",
    "top10_typecodes": "SELECT typecode, count(*) AS flights FROM flight_list GROUP BY 1 ORDER BY 2 DESC, 1 NULLS LAST LIMIT 10",
    "top20_departures": "SELECT adep_p, count(*) AS flights FROM flight_list WHERE adep_p IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20",
    "top20_arrivals": "SELECT ades_p, count(*) AS flights FROM flight_list WHERE ades_p IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20",
    "top20_typecodes": "SELECT typecode, count(*) AS flights FROM flight_list WHERE typecode IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20",
    "top20_registrations": """SELECT registration, count(*) AS flights FROM flight_list WHERE registration IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20""",
    "filter_selected_keys": """SELECT * FROM (SELECT adep_p, count(*) AS flights FROM flight_list WHERE adep_p IS NOT NULL
        GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 20) WHERE adep_p IN ('EDDF', 'UNKNOWN', 'LFPG')""",
    "preview_rows": "SELECT * FROM flight_list ORDER BY ALL NULLS LAST LIMIT 5",
    "parse_date_lenient": f"SELECT dof AS dof_raw, {_PARSED} AS dof FROM flight_extract",
    "extract_month": "SELECT dof, CAST(month(dof) AS INT) AS month FROM flight_list",
}
