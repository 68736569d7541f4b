"""Bounded-memory summaries: distinct counts, heavy hitters and random samples.

* ``approx_distinct_per_month`` uses HyperLogLog++ (``approx_count_distinct``): a
  fixed-size register array per month, merged across tasks.
* ``route_heavy_hitters`` is a one-pass Misra-Gries summary.  Each task keeps at
  most ``capacity`` counters over its Arrow batches (``mapInPandas``); summaries
  are mergeable, so Spark adds the per-task counters by route.  Every count is an
  under-estimate by at most T / (capacity + 1), which bounds the share error.
* ``sample_by_month`` keeps every row independently with the same probability,
  which is a stratified sample with equal fractions for every month.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_month(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """year, month, aircraft_est: estimated distinct icao24 per calendar month of dof."""
    return (
        df.where(F.col("dof").isNotNull())
        .groupBy(F.year("dof").cast("int").alias("year"), F.month("dof").cast("int").alias("month"))
        .agg(F.approx_count_distinct("icao24", rsd).alias("aircraft_est"))
    )


_SUMMARY_SCHEMA = "adep_p string, ades_p string, n long, total long"


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = None
        total = 0
        for batch in batches:
            total += len(batch)
            if batch.empty:
                continue
            counts = batch.groupby(["adep_p", "ades_p"], sort=False).size().astype("int64")
            counters = counts if counters is None else counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        if counters is None:
            counters = pd.Series([], dtype="int64", index=pd.MultiIndex.from_tuples([], names=["adep_p", "ades_p"]))
        out = pd.DataFrame(
            {
                "adep_p": [k[0] for k in counters.index],
                "ades_p": [k[1] for k in counters.index],
                "n": counters.to_numpy(dtype="int64"),
                "total": pd.Series([0] * len(counters), dtype="int64"),
            }
        )
        marker = pd.DataFrame({"adep_p": [None], "ades_p": [None], "n": [0], "total": [total]})
        yield pd.concat([out, marker], ignore_index=True).astype({"n": "int64", "total": "int64"})

    return summarise


def route_heavy_hitters(df: DataFrame, phi: float = 0.25) -> DataFrame:
    """adep_p, ades_p, share_pct: routes carrying at least ``phi`` percent of flights with known ends.

    With capacity >= 1000 / phi counters per task the estimated share is at most
    0.1 * phi points below the true one, so reporting estimates >= 0.9 * phi keeps
    every route at or above phi and drops every route below 0.8 * phi.
    """
    capacity = math.ceil(1000.0 / phi)
    routes = df.where(F.col("adep_p").isNotNull() & F.col("ades_p").isNotNull()).select("adep_p", "ades_p")
    summaries = routes.mapInPandas(_misra_gries(capacity), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("adep_p", "ades_p").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    total = merged.agg(F.sum("total").alias("t"))
    est = merged.where(F.col("adep_p").isNotNull()).crossJoin(F.broadcast(total))
    share = (F.col("n") / F.col("t") * 100).alias("share_pct")
    return est.select("adep_p", "ades_p", share).where(F.col("share_pct") >= 0.9 * phi)


def sample_by_month(df: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Rows kept independently with probability ``fraction``: equal fractions in every month.

    The choice needs no per-stratum counts, so it stays one map-only pass.  It hashes the
    seed with each row's file name and place in the file, so the same seed over the same
    files gives the same rows, however the files are split.  ``df`` must come from files.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index")), F.lit(1 << 40))
    return df.where(draw < int(fraction * (1 << 40)))


APPROX_DISTINCT_EXACT_SQL = """
SELECT CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, count(DISTINCT icao24) AS aircraft_est
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1, 2
"""

ROUTE_SHARES_EXACT_SQL = """
SELECT adep_p, ades_p, count(*) / sum(count(*)) OVER () * 100 AS share_pct
FROM flight_list WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL GROUP BY 1, 2
"""
