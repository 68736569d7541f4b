"""The dashboard's data work over its processed files.

``dashboard_stats`` is the load step: flights per month of year and the top-20
departure, destination, type and registration lists, all from **one scan** --
the five dimensions are unpivoted into (dim, key) and counted together, so Spark
aggregates partially per task and shuffles one small count table.  Filters act on
that finished table, each on its own panel, after the top-20 cut.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.cleaning import SENTINEL
from skyframe.functions.dates import parse_date_text
from skyframe.sources import fs
from skyframe.sources.tables import normalize_id_column

# Columns the dashboard reads from each processed file.
DASHBOARD_COLUMNS = ("flight_id", "dof", "adep_p", "ades_p", "typecode", "registration")
# Ranked panels, in display order.
RANKED_DIMS = ("adep_p", "ades_p", "typecode", "registration")
# Panels offered as filters.
FILTER_DIMS = ("month", "typecode", "adep_p", "ades_p")


def dimension_keys(df: DataFrame) -> DataFrame:
    """(dim, key) per row and dimension; rows without a month or value are dropped."""
    month = F.month(parse_date_text("dof")).cast("string")
    wide = df.select(month.alias("month"), *RANKED_DIMS)
    return wide.unpivot([], ["month", *RANKED_DIMS], "dim", "key").where(F.col("key").isNotNull())


def rank_dimension_counts(counts: DataFrame, k: int = 20) -> DataFrame:
    """Keep every month and the top-k keys of the other dims (count desc, key asc)."""
    w = Window.partitionBy("dim").orderBy(F.col("flights").desc(), F.col("key").asc())
    # A bare rank bound lets Spark cut each dim early (WindowGroupLimit); months need up to 12.
    ranked = counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= max(k, 12))
    return ranked.where((F.col("dim") == "month") | (F.col("__r") <= k)).drop("__r")


def dashboard_stats(df: DataFrame, k: int = 20) -> DataFrame:
    """dim, key, flights over all rows of the processed files."""
    counts = dimension_keys(df).groupBy("dim", "key").agg(F.count(F.lit(1)).alias("flights"))
    return rank_dimension_counts(counts, k)


def filter_options(stats: DataFrame) -> DataFrame:
    """dim, key, ordinal: the selectable keys of each filter, ascending (months as numbers)."""
    order = [F.when(F.col("dim") == "month", F.col("key").cast("int")), F.col("key")]
    w = Window.partitionBy("dim").orderBy(*order)
    return stats.where(F.col("dim").isin(*FILTER_DIMS)).select(
        "dim", "key", F.row_number().over(w).cast("int").alias("ordinal")
    )


def _selected(dim: str, keys: Iterable[str] | None) -> Column:
    if keys is None:
        return F.col("dim") == dim
    keys = list(keys)
    if not keys:
        return F.lit(False)
    return (F.col("dim") == dim) & F.col("key").isin(keys)


def apply_selections(
    stats: DataFrame,
    months: Sequence[str] | None = None,
    types: Sequence[str] | None = None,
    departures: Sequence[str] | None = None,
    arrivals: Sequence[str] | None = None,
) -> DataFrame:
    """Keep the rows of each panel whose key is in that panel's own selection.

    ``None`` selects all keys, ``[]`` none.  Registration rows always stay.  Counts
    are never recomputed, so a selection cannot promote the 21st key.
    """
    keep = (
        (F.col("dim") == "registration")
        | _selected("month", months)
        | _selected("typecode", types)
        | _selected("adep_p", departures)
        | _selected("ades_p", arrivals)
    )
    return stats.where(keep)


def unknown_flights(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """flight_id, dof, adep_p, ades_p of rows whose id is exactly the sentinel; dof as stored."""
    return df.where(F.col("flight_id") == F.lit(sentinel)).select("flight_id", "dof", "adep_p", "ades_p")


def unified_flight_view(flight_list: DataFrame, extract: DataFrame, keep_raw_date: bool = False) -> DataFrame:
    """source, flight_id, dof, adep_p, ades_p, typecode, registration over both tables.

    The extract's id column is brought to ``flight_id`` and its date text to a date
    (NULL where the text gives none).  ``keep_raw_date`` adds ``dof_raw``, the text
    as stored, so unparsed dates stay countable.
    """
    cols = ["flight_id", "dof", "adep_p", "ades_p", "typecode", "registration"]
    lst = flight_list.select(F.lit("list").alias("source"), *cols)
    ext = normalize_id_column(extract).select(
        F.lit("extract").alias("source"),
        "flight_id",
        parse_date_text("dof").alias("dof"),
        *cols[2:],
        *([F.col("dof").cast("string").alias("dof_raw")] if keep_raw_date else []),
    )
    if keep_raw_date:
        lst = lst.withColumn("dof_raw", F.col("dof").cast("string"))
    return lst.unionByName(ext)


def date_parse_audit(extract: DataFrame) -> DataFrame:
    """dof_raw, rows: distinct non-NULL date texts that give no date."""
    bad = extract.where(F.col("dof").isNotNull() & parse_date_text("dof").isNull())
    return bad.groupBy(F.col("dof").alias("dof_raw")).agg(F.count(F.lit(1)).alias("rows"))


class IncrementalDashboard:
    """Dashboard counts kept up to date as processed files arrive.

    The state folder holds versioned, committed snapshots:

    * ``totals/v=N`` -- full per-(dim, key) counts over every counted file (not only
      the top 20, so a key can climb into the list later);
    * ``files/v=N`` -- the source files already counted;
    * ``_commit_N`` -- written last; a version without it is ignored.

    ``add_files`` counts only rows from files not yet counted, merges them into the
    totals and commits version N+1.  Re-sending a counted file changes nothing, and
    a stop between writes leaves the last committed version in force.
    """

    def __init__(self, spark: SparkSession, state_uri: str):
        self.spark = spark
        self.state = state_uri.rstrip("/")

    def _version(self) -> int:
        done = [n for n in fs.list_names(self.spark, self.state) if n.startswith("_commit_")]
        return max((int(n.split("_")[-1]) for n in done), default=0)

    def totals(self) -> DataFrame:
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame([], "dim string, key string, flights long")
        return self.spark.read.parquet(f"{self.state}/totals/v={v}")

    def counted_files(self) -> DataFrame:
        v = self._version()
        if v == 0:
            return self.spark.createDataFrame([], "src_file string")
        return self.spark.read.parquet(f"{self.state}/files/v={v}")

    def add_files(self, rows: DataFrame) -> int:
        """Count the rows of files not yet counted; returns the committed version."""
        v = self._version()
        new_rows = rows.join(self.counted_files(), "src_file", "left_anti")
        new_counts = dimension_keys(new_rows).groupBy("dim", "key").agg(F.count(F.lit(1)).alias("flights"))
        merged = (
            self.totals()
            .unionByName(new_counts)
            .groupBy("dim", "key")
            .agg(F.sum("flights").cast("long").alias("flights"))
        )
        files = self.counted_files().unionByName(new_rows.select("src_file").distinct()).distinct()
        merged.write.mode("overwrite").parquet(f"{self.state}/totals/v={v + 1}")
        files.write.mode("overwrite").parquet(f"{self.state}/files/v={v + 1}")
        fs.touch(self.spark, f"{self.state}/_commit_{v + 1}")
        return v + 1

    def stats(self, k: int = 20) -> DataFrame:
        return rank_dimension_counts(self.totals(), k)


def incremental_dashboard(
    spark: SparkSession, extract: DataFrame, state_uri: str, batches: Sequence[Sequence[str]] | None = None, k: int = 20
) -> DataFrame:
    """Feed ``extract`` to an incremental dashboard batch by batch and return its stats.

    ``batches`` lists src_file values per batch (in arrival order); ``None`` is one
    batch with every file.  Each batch's file list is a bounded, caller-given list
    and is broadcast to select its rows.
    """
    board = IncrementalDashboard(spark, state_uri)
    if batches is None:
        board.add_files(extract)
    else:
        for files in batches:
            chosen = spark.createDataFrame([(f,) for f in files], "src_file string")
            board.add_files(extract.join(chosen, "src_file", "left_semi"))
    return board.stats(k)


_DASHBOARD_BASE = """
WITH e AS (SELECT *, CASE WHEN regexp_full_match(trim(dof), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][\\s\\S]*)?')
                     THEN try_strptime(substr(trim(dof), 1, 10), '%Y-%m-%d')::DATE END AS d FROM flight_extract),
counts AS (
  SELECT 'month' AS dim, CAST(month(d) AS VARCHAR) AS key, count(*) AS flights FROM e WHERE d IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'adep_p', adep_p, count(*) FROM e WHERE adep_p IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'ades_p', ades_p, count(*) FROM e WHERE ades_p IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'typecode', typecode, count(*) FROM e WHERE typecode IS NOT NULL GROUP BY 2
  UNION ALL SELECT 'registration', registration, count(*) FROM e WHERE registration IS NOT NULL GROUP BY 2),
stats AS (SELECT dim, key, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY dim ORDER BY flights DESC, key) AS r FROM counts)
  WHERE dim = 'month' OR r <= 20)
"""

DASHBOARD_STATS_SQL = _DASHBOARD_BASE + "SELECT * FROM stats"

DASHBOARD_FILTER_OPTIONS_SQL = _DASHBOARD_BASE + """
SELECT dim, key, CAST(row_number() OVER (PARTITION BY dim
         ORDER BY CASE WHEN dim = 'month' THEN CAST(key AS INT) END, key) AS INT) AS ordinal
FROM stats WHERE dim IN ('month', 'typecode', 'adep_p', 'ades_p')
"""

DASHBOARD_FILTERED_PANELS_SQL = _DASHBOARD_BASE + """
SELECT * FROM stats WHERE dim = 'registration' OR dim = 'ades_p'
  OR (dim = 'month' AND key IN ('1', '7')) OR (dim = 'typecode' AND key = 'UNKNOWN')
  OR (dim = 'adep_p' AND key IN ('EDDF', 'UNKNOWN'))
"""

DASHBOARD_UNKNOWN_FLIGHTS_SQL = """
SELECT flt_id AS flight_id, dof, adep_p, ades_p FROM flight_extract WHERE flt_id = 'UNKNOWN'
"""

UNIFIED_FLIGHT_VIEW_SQL = """
SELECT 'list' AS source, flight_id, dof, adep_p, ades_p, typecode, registration FROM flight_list
UNION ALL
SELECT 'extract', flt_id,
       CASE WHEN regexp_full_match(trim(dof), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][\\s\\S]*)?')
            THEN try_strptime(substr(trim(dof), 1, 10), '%Y-%m-%d')::DATE END,
       adep_p, ades_p, typecode, registration FROM flight_extract
"""

EXTRACT_DATE_PARSE_AUDIT_SQL = """
SELECT dof AS dof_raw, count(*) AS rows FROM flight_extract
WHERE dof IS NOT NULL AND (NOT regexp_full_match(trim(dof), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][\\s\\S]*)?')
      OR try_strptime(substr(trim(dof), 1, 10), '%Y-%m-%d') IS NULL)
GROUP BY 1
"""
