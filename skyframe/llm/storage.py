"""Intermediate tables in the cluster's shared folder, ids, and running totals that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyframe.session import fresh_dir


CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write `df` to a new folder under the shared root and read it back, which cuts its lineage.

    The shuffle files behind it are removed at once, as nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path, compression=compression)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def unique_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """`docs` (doc_id, text and others) with a doc_id of its own for every row, and the way back: a table (doc_id, given_id), or None.

    Tables whose doc_id is unique come back as they are.  Where rows repeat a doc_id or
    have none, all rows get new numbers in the order of the old ones, NULL last.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if ids.where("n > 1 or doc_id is null").isEmpty():
        return docs, None
    ordered = docs.select(F.struct(*docs.columns).alias("row")).orderBy(F.col("row.doc_id").asc_nulls_last(), F.xxhash64("row.text"))
    rows = written(ordered.select(F.monotonically_increasing_id().alias("number"), "row"), "rows")
    renamed = rows.select(*[F.col("number").alias(c) if c == "doc_id" else F.col(f"row.{c}") for c in docs.columns])
    return renamed, rows.select(F.col("number").alias("doc_id"), F.col("row.doc_id").alias("given_id"))


def given_ids(found: DataFrame, ids: DataFrame | None, *columns: str) -> DataFrame:
    """`found` with the doc_ids that the documents had before ``unique_ids``, in the named columns."""
    if ids is None:
        return found
    names = found.columns
    for column in columns:
        back = ids.select(F.col("doc_id").alias(column), F.col("given_id").alias("_given"))
        found = found.join(back, column).withColumn(column, F.col("_given")).select(*names)
    return found


def running_total(df: DataFrame, groups: list[str], order: Column, tie: str, amount: Column, name: str) -> DataFrame:
    """Add `name`: the sum of `amount` over the rows before this one in its group.

    `order` is a 64-bit hash.  Its top 12 bits cut each group into 4,096 parts that
    are ordered and summed apart; a part's start comes from the parts' totals.  The
    group columns must not be NULL.
    """
    parts = df.withColumns({"_order": order, "_amount": amount}).withColumn("_part", F.shiftright("_order", 52))
    keys = [*groups, "_part"]
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        parts.groupBy(*keys)
        .agg(F.sum("_amount").alias("_total"))
        .select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_start"))
    )
    within = Window.partitionBy(*keys).orderBy("_order", tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_within", F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .join(starts, keys)
        .withColumn(name, F.col("_start") + F.col("_within"))
        .drop("_order", "_amount", "_part", "_start", "_within")
    )
