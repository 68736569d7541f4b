"""The whole way from a flight table to the dashboard: profile, fill, save, export, count."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skyframe.plans import dashboard, stores
from skyframe.plans.quality_report import quality_report
from skyframe.sources.tables import read_folder, write_table

log = logging.getLogger(__name__)


def table_to_dashboard(spark: SparkSession, flights: DataFrame, output_uri: str) -> tuple[DataFrame, DataFrame]:
    """(panels, unknown flights) of a flight table, both read from the files written for the dashboard.

    Logs the row and NULL counts, shows up to five rows, and replaces ``filled`` (the
    whole filled table) and ``dashboard`` (six columns, the id as ``flt_id``) under ``output_uri``.
    """
    profile, preview = quality_report(flights)
    for row in profile.collect():  # one row per column
        log.info("%s: %s of %s rows NULL (%s %%)", row["column_name"], row["null_count"], row["total_rows"], row["null_pct"])
    preview.show()
    filled = stores.fill_and_save(spark, flights, f"{output_uri}/filled")
    export = filled.select(*dashboard.DASHBOARD_COLUMNS).withColumnRenamed("flight_id", "flt_id")
    write_table(export, f"{output_uri}/dashboard")
    files = read_folder(spark, f"{output_uri}/dashboard")
    return dashboard.dashboard_stats(files), dashboard.unknown_flights(files).withColumnRenamed("flight_id", "flt_id")


TABLE_TO_DASHBOARD_SQL = """
WITH f AS (SELECT CAST(month(dof) AS VARCHAR) AS month, coalesce(adep_p, 'UNKNOWN') AS adep_p, coalesce(ades_p, 'UNKNOWN') AS ades_p,
             coalesce(typecode, 'UNKNOWN') AS typecode, coalesce(registration, 'UNKNOWN') AS registration FROM flight_list),
u AS (UNPIVOT f ON month, adep_p, ades_p, typecode, registration INTO NAME dim VALUE key),
c AS (SELECT dim, key, count(*) AS flights FROM u GROUP BY 1, 2)
SELECT dim, key, flights FROM c QUALIFY dim = 'month' OR row_number() OVER (PARTITION BY dim ORDER BY flights DESC, key) <= 20
"""
