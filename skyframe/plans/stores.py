"""Stored flight tables: the filled table, copies between filesystems, the month-partitioned store.

Writes replace earlier output (``mode('overwrite')``) and refuse a target that
holds their own input.  The returned DataFrame is always the written table read
back, so a caller sees exactly what was stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.functions.cleaning import fill_unknown
from skyframe.operators.dedup import dedup_with_copies
from skyframe.sources.tables import write_table


def fill_and_save(spark: SparkSession, flights: DataFrame, output_uri: str) -> DataFrame:
    """Fill NULL text with the sentinel, write the whole table (replacing), read it back."""
    write_table(fill_unknown(flights), output_uri, mode="overwrite")
    return spark.read.parquet(output_uri)


def partitioned_store(
    spark: SparkSession,
    flights: DataFrame,
    output_uri: str,
    max_records_per_file: int | None = 1_000_000,
) -> DataFrame:
    """Write the filled table partitioned by dof_year and dof_month (NULL dof in its own partition).

    Rows are clustered by year and month, so each task writes few partitions, and
    adaptive execution splits a month that is larger than its advisory partition size
    over several tasks.  Readers filtering on year and month read
    only the matching folders (partition pruning).
    """
    filled = fill_unknown(flights).withColumn("dof_year", F.year("dof").cast("int")).withColumn(
        "dof_month", F.month("dof").cast("int")
    )
    clustered = filled.hint("rebalance", F.col("dof_year"), F.col("dof_month"))
    write_table(
        clustered, output_uri, mode="overwrite", partition_by=["dof_year", "dof_month"],
        max_records_per_file=max_records_per_file,
    )
    return spark.read.parquet(output_uri)


def read_partition(spark: SparkSession, store_uri: str, year: int | None, month: int | None) -> DataFrame:
    """Rows of one (year, month) partition; ``None`` selects the NULL-date partition."""
    df = spark.read.parquet(store_uri)
    y = F.col("dof_year").isNull() if year is None else F.col("dof_year") == year
    m = F.col("dof_month").isNull() if month is None else F.col("dof_month") == month
    return df.where(y & m)


def dedup_and_save(spark: SparkSession, flights: DataFrame, output_uri: str) -> DataFrame:
    """Write the de-duplicated table (without the copies column) and return rows with copies."""
    distinct = dedup_with_copies(flights)
    write_table(distinct.drop("copies"), output_uri, mode="overwrite")
    return distinct


FILL_AND_SAVE_FLIGHTS_SQL = """
SELECT icao24, coalesce(flight_id, 'UNKNOWN') AS flight_id, first_seen, last_seen, dof,
       coalesce(adep_p, 'UNKNOWN') AS adep_p, coalesce(ades_p, 'UNKNOWN') AS ades_p,
       coalesce(registration, 'UNKNOWN') AS registration, coalesce(model, 'UNKNOWN') AS model,
       coalesce(typecode, 'UNKNOWN') AS typecode
FROM flight_list
"""

PARTITIONED_FLIGHT_STORE_SQL = """
SELECT icao24, coalesce(flight_id, 'UNKNOWN') AS flight_id, first_seen, last_seen, dof,
       coalesce(adep_p, 'UNKNOWN') AS adep_p, coalesce(ades_p, 'UNKNOWN') AS ades_p,
       coalesce(registration, 'UNKNOWN') AS registration, coalesce(model, 'UNKNOWN') AS model,
       coalesce(typecode, 'UNKNOWN') AS typecode,
       CAST(year(dof) AS INT) AS dof_year, CAST(month(dof) AS INT) AS dof_month
FROM flight_list
"""

INGEST_COPY_FLIGHTS_SQL = "SELECT * FROM flight_list"
