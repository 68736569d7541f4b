"""Flight-time statistics: exact medians per group, route statistics and outliers, type quantiles.

Exact median without gathering a group in one task
--------------------------------------------------
``percentile`` keeps every distinct value of a group in one aggregation buffer,
so a route carrying a third of all flights would sit in a single task.
``exact_median`` instead

1. counts values per (group, bin) -- a partial aggregate, tiny output;
2. runs a cumulative sum over each group's bins to find the bin(s) holding the
   middle rank(s) -- at most two bins per group;
3. keeps only the rows of those bins (a join with a table of at most two rows per
   group) and ranks values inside (group, bin).

Only one bin of a hot group is ever sorted, and the result is exact: the mean of
the two middle values for an even count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.durations import minutes_between
from skyframe.operators.counts import n_flights

DURATION = "duration_min"


def values_at_ranks(df: DataFrame, keys: Sequence[str], value: str, ranks: dict[str, Column], bin_width: float = 1.0) -> DataFrame:
    """keys..., n, min, max and, for each name in ``ranks``, the value at that rank of its group.

    Ranks start at 1 and may use ``n``, the number of non-NULL values in the group.
    """
    keys = list(keys)
    rows = df.where(F.col(value).isNotNull()).select(
        *keys, F.col(value).alias("__v"), F.floor(F.col(value) / F.lit(bin_width)).alias("__bin")
    )
    hist = rows.groupBy(*keys, "__bin").agg(
        F.count(F.lit(1)).alias("__c"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi")
    )
    run = Window.partitionBy(*keys).orderBy("__bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*keys)
    hist = (
        hist.withColumn("__cum", F.sum("__c").over(run))
        .withColumn("n", F.sum("__c").over(group))
        .withColumn("min", F.min("__lo").over(group))
        .withColumn("max", F.max("__hi").over(group))
    )
    below = F.col("__cum") - F.col("__c")
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), (rank.cast("long") - below).alias("r")) for name, rank in ranks.items()])
    bins = hist.select(*keys, "__bin", "n", "min", "max", F.filter(wanted, lambda w: w["r"].between(1, F.col("__c"))).alias("__wanted"))
    cand = rows.join(bins.where(F.size("__wanted") > 0), [*keys, "__bin"])
    cand = cand.withColumn("__r", F.row_number().over(Window.partitionBy(*keys, "__bin").orderBy("__v")))
    picked = cand.withColumn("__wanted", F.filter("__wanted", lambda w: w["r"] == F.col("__r"))).where(F.size("__wanted") > 0)
    at = [F.max(F.when(F.array_contains("__wanted.name", name), F.col("__v"))).alias(name) for name in ranks]
    return picked.groupBy(*keys, "n", "min", "max").agg(*at)


def exact_median(
    df: DataFrame, keys: Sequence[str], value: str, bin_width: float = 1.0, out: str = "median", extras: bool = False
) -> DataFrame:
    """keys..., ``out``: the exact median of ``value`` per group (NULL values are ignored).

    With ``extras`` the result also has ``n``, ``min`` and ``max`` of the group, taken
    from the same histogram pass.
    """
    middle = {"__low": F.floor((F.col("n") + 1) / 2), "__high": F.floor(F.col("n") / 2) + 1}
    found = values_at_ranks(df, keys, value, middle, bin_width)
    median = ((F.col("__low") + F.col("__high")) / 2).alias(out)
    return found.select(*keys, median, *(["n", "min", "max"] if extras else []))


def with_duration(df: DataFrame) -> DataFrame:
    """Rows that land no earlier than they take off, with ``duration_min``."""
    return df.where(F.col("last_seen") >= F.col("first_seen")).withColumn(
        DURATION, minutes_between("first_seen", "last_seen")
    )


def _route_durations(df: DataFrame) -> DataFrame:
    return with_duration(df.where(F.col("adep_p").isNotNull() & F.col("ades_p").isNotNull()))


def route_duration_stats(df: DataFrame) -> DataFrame:
    """adep_p, ades_p, flights, median_min, min_min, max_min per directed route."""
    med = exact_median(_route_durations(df), ["adep_p", "ades_p"], DURATION, out="median_min", extras=True)
    return med.select(
        "adep_p",
        "ades_p",
        F.col("n").alias("flights"),
        "median_min",
        F.col("min").alias("min_min"),
        F.col("max").alias("max_min"),
    )


def route_hour_profile(df: DataFrame, percents: Sequence[int] = (10, 50, 90)) -> DataFrame:
    """adep_p, ades_p, hour, flights, pN_min..., spread_min: flight times per directed route and hour of take-off.

    pN is the least flight time that at least N percent of the group's flights do not
    exceed; the spread lies between the first and the last percentile.
    """
    rows = _route_durations(df).withColumn("hour", F.hour("first_seen"))
    names = {f"p{p}_min": F.floor((F.col("n") * p + 99) / 100) for p in percents}
    found = values_at_ranks(rows, ["adep_p", "ades_p", "hour"], DURATION, names)
    spread = F.col(f"p{percents[-1]}_min") - F.col(f"p{percents[0]}_min")
    return found.select("adep_p", "ades_p", "hour", F.col("n").alias("flights"), *names, spread.alias("spread_min"))


def duration_outliers(df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Rows whose flight time exceeds ``factor`` x or is below 1/``factor`` of their route's median."""
    rows = _route_durations(df)
    med = exact_median(rows, ["adep_p", "ades_p"], DURATION, out="route_median_min")
    joined = rows.join(med, ["adep_p", "ades_p"], "inner")
    far = (F.col(DURATION) > F.col("route_median_min") * factor) | (
        F.col(DURATION) < F.col("route_median_min") / factor
    )
    return joined.where(far).select("icao24", "first_seen", "adep_p", "ades_p", DURATION, "route_median_min")


def approx_duration_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """typecode, flights, p50_min, p90_min, p99_min from a bounded-memory quantile sketch.

    ``percentile_approx`` keeps a mergeable summary per type whose rank error is
    at most 1/``accuracy`` of the type's rows.
    """
    rows = with_duration(df.where(F.col("typecode").isNotNull()))
    q = F.percentile_approx(DURATION, [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("typecode").agg(n_flights(), q.alias("q")).select(
        "typecode",
        "flights",
        F.col("q")[0].alias("p50_min"),
        F.col("q")[1].alias("p90_min"),
        F.col("q")[2].alias("p99_min"),
    )


_DURATION_SQL = "(epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0"

ROUTE_DURATION_STATS_SQL = f"""
SELECT adep_p, ades_p, count(*) AS flights, median(d) AS median_min, min(d) AS min_min, max(d) AS max_min
FROM (SELECT adep_p, ades_p, {_DURATION_SQL} AS d FROM flight_list
      WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL AND last_seen >= first_seen)
GROUP BY 1, 2
"""

DURATION_OUTLIERS_SQL = f"""
WITH r AS (SELECT icao24, first_seen, adep_p, ades_p, {_DURATION_SQL} AS duration_min FROM flight_list
           WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL AND last_seen >= first_seen),
     m AS (SELECT adep_p, ades_p, median(duration_min) AS route_median_min FROM r GROUP BY 1, 2)
SELECT r.icao24, r.first_seen, r.adep_p, r.ades_p, r.duration_min, m.route_median_min
FROM r JOIN m USING (adep_p, ades_p)
WHERE r.duration_min > 3 * m.route_median_min OR r.duration_min < m.route_median_min / 3
"""

ROUTE_HOUR_PROFILE_SQL = f"""
SELECT *, p90_min - p10_min AS spread_min FROM (
  SELECT adep_p, ades_p, CAST(hour(first_seen) AS INT) AS hour, count(*) AS flights, quantile_disc(d, 0.1) AS p10_min,
         quantile_disc(d, 0.5) AS p50_min, quantile_disc(d, 0.9) AS p90_min
  FROM (SELECT *, {_DURATION_SQL} AS d FROM flight_list
        WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL AND last_seen >= first_seen) GROUP BY 1, 2, 3)
"""
