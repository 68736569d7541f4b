"""Data-quality profiles: schema, NULL counts, sentinel rates, integrity and format checks.

Every profile is one wide aggregate over a single scan (one partial aggregate per
task, one tiny final stage), reshaped afterwards into one row per column.  Column
names are quoted and aliased by position, so names such as ``a.b`` or
``total_rows`` cannot collide with the profile's own columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyframe.functions.cleaning import SENTINEL, is_missing
from skyframe.functions.codes import AIRPORT_CODE, ICAO24_ANY_CASE, ICAO24_LOWER, TYPECODE, full_match


def _q(name: str):
    return F.col("`" + name.replace("`", "``") + "`")


def describe_schema(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: ordinal (1-based), column_name, data_type, nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, 1)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, data_type string, nullable boolean")


def _explode_columns(agg_row: DataFrame, names: Sequence[str], fields: dict[str, str]) -> DataFrame:
    """Turn a one-row wide aggregate into one row per profiled column."""
    structs = [
        F.struct(
            F.lit(i).cast("int").alias("ordinal"),
            F.lit(name).alias("column_name"),
            *[F.col(f"{prefix}{i}").alias(out) for out, prefix in fields.items()],
        )
        for i, name in enumerate(names, 1)
    ]
    return agg_row.select("*", F.explode(F.array(*structs)).alias("p")).select("*", "p.*").drop("p")


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, in schema order: ordinal, column_name, total_rows, null_count.

    A value is NULL only when it is NULL: NaN, '' and the sentinel are values.
    """
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    aggs += [(F.count(F.lit(1)) - F.count(_q(c))).alias(f"__n{i}") for i, c in enumerate(names, 1)]
    out = _explode_columns(df.agg(*aggs), names, {"null_count": "__n"})
    return out.select("ordinal", "column_name", "total_rows", "null_count")


def null_profile(df: DataFrame) -> DataFrame:
    """The quality profile: column_name, ordinal, data_type, total_rows, null_count, null_pct.

    ``null_pct`` is unrounded and NULL when the table has no rows.
    """
    types = {i: f.dataType.simpleString() for i, f in enumerate(df.schema.fields, 1)}
    type_col = F.element_at(F.create_map(*[x for i, t in types.items() for x in (F.lit(i), F.lit(t))]), F.col("ordinal")) if types else F.lit(None).cast("string")
    return null_counts(df).select(
        "column_name",
        "ordinal",
        type_col.alias("data_type"),
        "total_rows",
        "null_count",
        (F.try_divide(F.col("null_count"), F.col("total_rows")) * 100).alias("null_pct"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """Up to ``n`` rows with every column unchanged; with ``order_by`` the choice is fixed."""
    if order_by:
        df = df.orderBy(*[_q(c).asc_nulls_last() for c in order_by])
    return df.limit(n)


def missing_rate(df: DataFrame, column: str, sentinel: str = SENTINEL) -> DataFrame:
    """One row: flights, missing (NULL or exactly the sentinel), missing_pct (NULL for no rows)."""
    return df.agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(is_missing(column, sentinel)).alias("missing"),
    ).withColumn("missing_pct", F.try_divide(F.col("missing"), F.col("flights")) * 100)


def integrity_check(df: DataFrame) -> DataFrame:
    """Counts of rows contradicting the column meanings; NULL is never a violation."""
    return df.agg(
        F.count_if(~full_match("icao24", ICAO24_ANY_CASE)).alias("bad_icao24"),
        F.count_if(F.col("last_seen") < F.col("first_seen")).alias("ends_before_start"),
        F.count_if(F.col("dof") != F.to_date("first_seen")).alias("dof_mismatch"),
    )


# Expected format of each checked code column, in output order.
CODE_FORMATS = {
    "adep_p": AIRPORT_CODE,
    "ades_p": AIRPORT_CODE,
    "typecode": TYPECODE,
    "icao24": ICAO24_LOWER,
}


def code_format_anomalies(df: DataFrame, formats: dict[str, str] = CODE_FORMATS) -> DataFrame:
    """Per code column: bad_rows and bad_values (distinct failing values); NULLs are not checked."""
    names = list(formats)
    aggs = []
    for i, (c, pattern) in enumerate(formats.items(), 1):
        bad = ~full_match(c, pattern)
        aggs.append(F.count_if(bad).alias(f"__r{i}"))
        aggs.append(F.count_distinct(F.when(bad, F.col(c))).alias(f"__v{i}"))
    out = _explode_columns(df.agg(*aggs), names, {"bad_rows": "__r", "bad_values": "__v"})
    return out.select("column_name", "bad_rows", "bad_values")


def column_cardinality(df: DataFrame) -> DataFrame:
    """Per column, in schema order: the exact number of distinct non-NULL values."""
    names = df.columns
    aggs = [F.count_distinct(_q(c)).alias(f"__d{i}") for i, c in enumerate(names, 1)]
    out = _explode_columns(df.agg(*aggs), names, {"distinct_values": "__d"})
    return out.select("column_name", "distinct_values")


def sentinel_profile(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """Per column: total_rows, NULLs, exact sentinel values, exact empty strings, missing_pct."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for i, c in enumerate(names, 1):
        text = _q(c).cast(T.StringType())
        aggs.append((F.count(F.lit(1)) - F.count(_q(c))).alias(f"__n{i}"))
        aggs.append(F.count_if(text == F.lit(sentinel)).alias(f"__u{i}"))
        aggs.append(F.count_if(text == F.lit("")).alias(f"__e{i}"))
    out = _explode_columns(
        df.agg(*aggs), names, {"null_count": "__n", "unknown_count": "__u", "empty_count": "__e"}
    )
    return out.select(
        "column_name",
        "total_rows",
        "null_count",
        "unknown_count",
        "empty_count",
        (F.try_divide(F.col("null_count") + F.col("unknown_count"), F.col("total_rows")) * 100).alias("missing_pct"),
    )


# DuckDB statements that state the same results over the stored flight tables.

QUALITY_PROFILE_SQL = """
WITH t AS (SELECT count(*) AS total_rows,
  count(*) - count(icao24) AS n1, count(*) - count(flight_id) AS n2, count(*) - count(first_seen) AS n3,
  count(*) - count(last_seen) AS n4, count(*) - count(dof) AS n5, count(*) - count(adep_p) AS n6,
  count(*) - count(ades_p) AS n7, count(*) - count(registration) AS n8, count(*) - count(model) AS n9,
  count(*) - count(typecode) AS n10 FROM flight_list)
SELECT column_name, CAST(ordinal AS INT) AS ordinal, data_type, total_rows, null_count,
       null_count / nullif(total_rows, 0) * 100 AS null_pct
FROM (
  SELECT 'icao24' AS column_name, 1 AS ordinal, 'string' AS data_type, total_rows, n1 AS null_count FROM t
  UNION ALL SELECT 'flight_id', 2, 'string', total_rows, n2 FROM t
  UNION ALL SELECT 'first_seen', 3, 'timestamp_ntz', total_rows, n3 FROM t
  UNION ALL SELECT 'last_seen', 4, 'timestamp_ntz', total_rows, n4 FROM t
  UNION ALL SELECT 'dof', 5, 'date', total_rows, n5 FROM t
  UNION ALL SELECT 'adep_p', 6, 'string', total_rows, n6 FROM t
  UNION ALL SELECT 'ades_p', 7, 'string', total_rows, n7 FROM t
  UNION ALL SELECT 'registration', 8, 'string', total_rows, n8 FROM t
  UNION ALL SELECT 'model', 9, 'string', total_rows, n9 FROM t
  UNION ALL SELECT 'typecode', 10, 'string', total_rows, n10 FROM t
)
"""

UNKNOWN_ID_RATE_SQL = """
SELECT flights, missing, missing / nullif(flights, 0) * 100 AS missing_pct
FROM (SELECT count(*) AS flights,
             count(*) FILTER (WHERE flight_id IS NULL OR flight_id = 'UNKNOWN') AS missing
      FROM flight_list)
"""

MISSING_REGISTRATIONS_SQL = """
SELECT flights, missing, missing / nullif(flights, 0) * 100 AS missing_pct
FROM (SELECT count(*) AS flights,
             count(*) FILTER (WHERE registration IS NULL OR registration = 'UNKNOWN') AS missing
      FROM flight_list)
"""

INTEGRITY_CHECK_SQL = """
SELECT count(*) FILTER (WHERE NOT regexp_full_match(icao24, '[0-9a-fA-F]{6}')) AS bad_icao24,
       count(*) FILTER (WHERE last_seen < first_seen) AS ends_before_start,
       count(*) FILTER (WHERE dof <> CAST(first_seen AS DATE)) AS dof_mismatch
FROM flight_list
"""

CODE_FORMAT_ANOMALIES_SQL = """
SELECT 'adep_p' AS column_name, count(*) FILTER (WHERE NOT regexp_full_match(adep_p, '[A-Z]{4}')) AS bad_rows,
       count(DISTINCT CASE WHEN NOT regexp_full_match(adep_p, '[A-Z]{4}') THEN adep_p END) AS bad_values FROM flight_list
UNION ALL
SELECT 'ades_p', count(*) FILTER (WHERE NOT regexp_full_match(ades_p, '[A-Z]{4}')),
       count(DISTINCT CASE WHEN NOT regexp_full_match(ades_p, '[A-Z]{4}') THEN ades_p END) FROM flight_list
UNION ALL
SELECT 'typecode', count(*) FILTER (WHERE NOT regexp_full_match(typecode, '[A-Z0-9]{4}')),
       count(DISTINCT CASE WHEN NOT regexp_full_match(typecode, '[A-Z0-9]{4}') THEN typecode END) FROM flight_list
UNION ALL
SELECT 'icao24', count(*) FILTER (WHERE NOT regexp_full_match(icao24, '[0-9a-f]{6}')),
       count(DISTINCT CASE WHEN NOT regexp_full_match(icao24, '[0-9a-f]{6}') THEN icao24 END) FROM flight_list
"""

COLUMN_CARDINALITY_SQL = """
SELECT 'icao24' AS column_name, count(DISTINCT icao24) AS distinct_values FROM flight_list
UNION ALL SELECT 'flight_id', count(DISTINCT flight_id) FROM flight_list
UNION ALL SELECT 'first_seen', count(DISTINCT first_seen) FROM flight_list
UNION ALL SELECT 'last_seen', count(DISTINCT last_seen) FROM flight_list
UNION ALL SELECT 'dof', count(DISTINCT dof) FROM flight_list
UNION ALL SELECT 'adep_p', count(DISTINCT adep_p) FROM flight_list
UNION ALL SELECT 'ades_p', count(DISTINCT ades_p) FROM flight_list
UNION ALL SELECT 'registration', count(DISTINCT registration) FROM flight_list
UNION ALL SELECT 'model', count(DISTINCT model) FROM flight_list
UNION ALL SELECT 'typecode', count(DISTINCT typecode) FROM flight_list
"""

EXTRACT_QUALITY_PROFILE_SQL = """
WITH t AS (SELECT * FROM flight_extract)
SELECT column_name, total_rows, null_count, unknown_count, empty_count,
       (null_count + unknown_count) / nullif(total_rows, 0) * 100 AS missing_pct
FROM (
  SELECT 'flt_id' AS column_name, 1 AS o, count(*) AS total_rows, count(*) - count(flt_id) AS null_count,
         count(*) FILTER (WHERE flt_id = 'UNKNOWN') AS unknown_count, count(*) FILTER (WHERE flt_id = '') AS empty_count FROM t
  UNION ALL SELECT 'dof', 2, count(*), count(*) - count(dof), count(*) FILTER (WHERE dof = 'UNKNOWN'), count(*) FILTER (WHERE dof = '') FROM t
  UNION ALL SELECT 'adep_p', 3, count(*), count(*) - count(adep_p), count(*) FILTER (WHERE adep_p = 'UNKNOWN'), count(*) FILTER (WHERE adep_p = '') FROM t
  UNION ALL SELECT 'ades_p', 4, count(*), count(*) - count(ades_p), count(*) FILTER (WHERE ades_p = 'UNKNOWN'), count(*) FILTER (WHERE ades_p = '') FROM t
  UNION ALL SELECT 'typecode', 5, count(*), count(*) - count(typecode), count(*) FILTER (WHERE typecode = 'UNKNOWN'), count(*) FILTER (WHERE typecode = '') FROM t
  UNION ALL SELECT 'registration', 6, count(*), count(*) - count(registration), count(*) FILTER (WHERE registration = 'UNKNOWN'), count(*) FILTER (WHERE registration = '') FROM t
  UNION ALL SELECT 'src_file', 7, count(*), count(*) - count(src_file), count(*) FILTER (WHERE src_file = 'UNKNOWN'), count(*) FILTER (WHERE src_file = '') FROM t
)
"""
