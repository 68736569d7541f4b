"""Counts that Parquet footers already hold, without reading the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_READER = {"spark.sql.sources.useV1SourceList": "", "spark.sql.parquet.aggregatePushdown": "true"}


def footer_counts(spark: SparkSession, uri: str) -> tuple[DataFrame, str]:
    """Per column, in schema order: ordinal, column_name, total_rows and null_count; and the plan that counted them.

    Spark's second Parquet reader takes counts from the footers of all files, one small
    read each, where every column keeps its number of NULLs.  The session's reader options
    are set for this one query.
    """
    before = {key: spark.conf.get(key) for key in _READER}
    try:
        for key, value in _READER.items():
            spark.conf.set(key, value)
        table = spark.read.parquet(uri)
        names = table.columns
        quoted = ["`" + c.replace("`", "``") + "`" for c in names]
        counts = table.agg(F.count(F.lit(1)), *[F.count(c) for c in quoted])
        total, *present = counts.first()
        plan = counts._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    rows = [(i, name, total, total - n) for i, (name, n) in enumerate(zip(names, present, strict=True), 1)]
    return spark.createDataFrame(rows, "ordinal int, column_name string, total_rows long, null_count long"), plan
