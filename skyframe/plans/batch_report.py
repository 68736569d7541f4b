"""The batch job: total flights, two top-10 rankings, and departures from one airport after the fill.

Rankings use the values before the fill, so NULL competes as a group of its own;
the airport count uses the values after it, so asking for 'UNKNOWN' counts NULLs
and stored sentinels together.  All four figures come from one scan: departure
and type are unpivoted into (section, key) and counted once, and the small count
table feeds the total, both rankings and the airport count.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.cleaning import SENTINEL, fill_unknown
from skyframe.operators.counts import n_flights
from skyframe.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def batch_report(df: DataFrame, airport: str = "EDDF", k: int = 10, sentinel: str = SENTINEL) -> DataFrame:
    """section, key, flights: ('total', 'ALL', n), top-k 'adep_p' and 'typecode', ('from_airport', P, n)."""
    counts = (
        df.select("adep_p", "typecode")
        .unpivot([], ["adep_p", "typecode"], "section", "key")
        .groupBy("section", "key")
        .agg(n_flights())
    )
    w = Window.partitionBy("section").orderBy(F.col("flights").desc(), F.col("key").asc_nulls_last())
    ranked = counts.withColumn("__r", F.row_number().over(w)).where(F.col("__r") <= k).drop("__r")
    # Both summary figures are conditional sums over the whole count table: no filter is
    # pushed below the shared aggregate, so its exchange is computed once and reused.
    is_dep = F.col("section") == "adep_p"
    matches = is_dep & (F.coalesce(F.col("key"), F.lit(sentinel)) == F.lit(airport))
    sums = counts.agg(
        F.coalesce(F.sum(F.when(is_dep, F.col("flights"))), F.lit(0)).cast("long").alias("total"),
        F.coalesce(F.sum(F.when(matches, F.col("flights"))), F.lit(0)).cast("long").alias("from_airport"),
    )
    summary = sums.select(
        F.explode(
            F.array(
                F.struct(F.lit("total").alias("section"), F.lit("ALL").alias("key"), F.col("total").alias("flights")),
                F.struct(F.lit("from_airport").alias("section"), F.lit(airport).alias("key"), F.col("from_airport").alias("flights")),
            )
        ).alias("s")
    ).select("s.*")
    return summary.unionByName(ranked)


def run_batch_job(
    spark: SparkSession,
    uri: str,
    output_uri: str | None = None,
    hadoop_options: Mapping[str, str] | None = None,
    airport: str = "EDDF",
) -> tuple[DataFrame, float]:
    """Read through a filesystem URI, log the schema, write the filled table, build the report.

    Returns the report (computed) and the run time in seconds.
    """
    start = time.time()
    flights = read_table(spark, uri, hadoop_options=hadoop_options)
    log.info("input schema:\n%s", flights._jdf.schema().treeString())
    if output_uri is not None:
        write_table(fill_unknown(flights), output_uri, mode="overwrite")
    report = batch_report(flights, airport=airport)
    # The report holds at most 2k + 2 rows, so materialising it on the driver is bounded.
    report = spark.createDataFrame(report.collect(), report.schema)
    elapsed = time.time() - start
    log.info("batch job run time: %.3f s", elapsed)
    return report, elapsed


BATCH_FLIGHT_REPORT_SQL = """
SELECT 'total' AS section, 'ALL' AS key, count(*) AS flights FROM flight_list
UNION ALL SELECT * FROM (SELECT 'adep_p', adep_p, count(*) FROM flight_list GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL SELECT * FROM (SELECT 'typecode', typecode, count(*) FROM flight_list GROUP BY 2 ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
UNION ALL SELECT 'from_airport', 'EDDF', count(*) FROM flight_list WHERE coalesce(adep_p, 'UNKNOWN') = 'EDDF'
"""
