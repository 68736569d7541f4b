"""Airport and route traffic: busiest routes, movements, monthly rankings, rollups and pivots.

Airport values are compared exactly as stored; padded and lower-case codes are
airports of their own.  Rankings are computed on aggregated counts (one row per
airport and month, or per route), so windows never sort raw flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.operators.counts import n_flights, top_k_per_group


def _routes(df: DataFrame) -> DataFrame:
    return df.where(F.col("adep_p").isNotNull() & F.col("ades_p").isNotNull())


def top_routes(df: DataFrame, k: int = 20) -> DataFrame:
    """adep_p, ades_p, flights: the k busiest directed routes, ties by adep_p then ades_p."""
    return (
        _routes(df)
        .groupBy("adep_p", "ades_p")
        .agg(n_flights())
        .orderBy(F.col("flights").desc(), F.col("adep_p").asc(), F.col("ades_p").asc())
        .limit(k)
    )


def airport_movements(df: DataFrame) -> DataFrame:
    """airport, departures, arrivals, movements: both ends counted in one pass."""
    ends = df.select("adep_p", "ades_p").unpivot([], ["adep_p", "ades_p"], "role", "airport")
    return (
        ends.where(F.col("airport").isNotNull())
        .groupBy("airport")
        .agg(
            F.count_if(F.col("role") == "adep_p").alias("departures"),
            F.count_if(F.col("role") == "ades_p").alias("arrivals"),
        )
        .withColumn("movements", F.col("departures") + F.col("arrivals"))
    )


def route_monthly_counts(df: DataFrame) -> DataFrame:
    """adep_p, ades_p, year, month, flights per route and calendar month of dof."""
    return (
        _routes(df)
        .where(F.col("dof").isNotNull())
        .groupBy(
            "adep_p",
            "ades_p",
            F.year("dof").cast("int").alias("year"),
            F.month("dof").cast("int").alias("month"),
        )
        .agg(n_flights())
    )


def _airport_months(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("adep_p").isNotNull() & F.col("dof").isNotNull())
        .groupBy(F.year("dof").cast("int").alias("year"), F.month("dof").cast("int").alias("month"), "adep_p")
        .agg(n_flights())
    )


def top_departures_per_month(df: DataFrame, k: int = 5) -> DataFrame:
    """year, month, rank, adep_p, flights: the k busiest departure airports of each month."""
    ranked = top_k_per_group(
        _airport_months(df), ["year", "month"], [F.col("flights").desc(), F.col("adep_p").asc()], k
    )
    return ranked.select("year", "month", "rank", "adep_p", "flights")


def airport_rank_by_month(df: DataFrame) -> DataFrame:
    """year, month, adep_p, flights, rank, prev_rank (rank in the calendar month before)."""
    monthly = _airport_months(df)
    ranked = top_k_per_group(
        monthly, ["year", "month"], [F.col("flights").desc(), F.col("adep_p").asc()], k=2**31 - 1
    )
    # Shift each ranking forward one month and join it on as the previous month's rank.
    shifted = ranked.select(
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).alias("month"),
        "adep_p",
        F.col("rank").alias("prev_rank"),
    )
    return ranked.join(shifted, ["year", "month", "adep_p"], "left").select(
        "year", "month", "adep_p", "flights", "rank", "prev_rank"
    )


def airport_month_rollup(df: DataFrame) -> DataFrame:
    """level, adep_p, month, flights: per airport and month, per airport, and the grand total.

    ``rollup`` keeps a NULL airport or NULL month as a group of its own; ``grouping_id``
    tells those apart from the subtotal rows.  The total is counted apart, so that an
    empty table has one too.
    """
    rolled = (
        df.select("adep_p", F.month("dof").cast("int").alias("month"))
        .rollup("adep_p", "month")
        .agg(n_flights(), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, "airport_month").otherwise("airport")
    total = df.agg(n_flights()).select(
        F.lit("all").alias("level"), F.lit(None).cast("string").alias("adep_p"), F.lit(None).cast("int").alias("month"), "flights"
    )
    return rolled.where("gid < 3").select(level.alias("level"), "adep_p", "month", "flights").unionByName(total)


def busiest_day_per_airport(df: DataFrame) -> DataFrame:
    """adep_p, dof, flights: each airport's busiest date, ties by the earliest date.

    The choice is a ``max`` over (flights, -day) structs, an aggregate Spark combines
    partially, so a hub with many dates is reduced before the shuffle.
    """
    per_day = (
        df.where(F.col("adep_p").isNotNull() & F.col("dof").isNotNull()).groupBy("adep_p", "dof").agg(n_flights())
    )
    best = per_day.groupBy("adep_p").agg(
        F.max(F.struct(F.col("flights"), (-F.unix_date("dof")).alias("neg_day"), F.col("dof"))).alias("b")
    )
    return best.select("adep_p", F.col("b.dof").alias("dof"), F.col("b.flights").alias("flights"))


def route_pivot_months(df: DataFrame, k: int = 20) -> DataFrame:
    """adep_p, ades_p, m01..m12: month-of-year counts of the k busiest routes.

    The chosen routes (at most k rows) are broadcast to filter the scan; the
    twelve columns come from one conditional aggregate, not a pivot discovery pass.
    """
    chosen = top_routes(df, k).select("adep_p", "ades_p")
    m = F.month("dof")
    months = [F.count_if(m == i).alias(f"m{i:02d}") for i in range(1, 13)]
    return _routes(df).join(F.broadcast(chosen), ["adep_p", "ades_p"], "left_semi").groupBy("adep_p", "ades_p").agg(
        *months
    ).join(F.broadcast(chosen), ["adep_p", "ades_p"], "right").select("adep_p", "ades_p", *[
        F.coalesce(F.col(f"m{i:02d}"), F.lit(0)).cast("long").alias(f"m{i:02d}") for i in range(1, 13)
    ])


def fleet_mix_per_airport(df: DataFrame, k: int = 3) -> DataFrame:
    """adep_p, rank, typecode, flights, share_pct: each airport's k most used aircraft types."""
    counts = (
        df.where(F.col("adep_p").isNotNull() & F.col("typecode").isNotNull())
        .groupBy("adep_p", "typecode")
        .agg(n_flights())
    )
    total = F.sum("flights").over(Window.partitionBy("adep_p"))
    ranked = top_k_per_group(
        counts.withColumn("airport_rows", total), ["adep_p"], [F.col("flights").desc(), F.col("typecode").asc()], k
    )
    return ranked.select(
        "adep_p", "rank", "typecode", "flights", (F.col("flights") / F.col("airport_rows") * 100).alias("share_pct")
    )


TOP_ROUTES_SQL = """
SELECT adep_p, ades_p, count(*) AS flights FROM flight_list
WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 20
"""

AIRPORT_MOVEMENTS_SQL = """
WITH d AS (SELECT adep_p AS airport, count(*) AS n FROM flight_list WHERE adep_p IS NOT NULL GROUP BY 1),
     a AS (SELECT ades_p AS airport, count(*) AS n FROM flight_list WHERE ades_p IS NOT NULL GROUP BY 1)
SELECT coalesce(d.airport, a.airport) AS airport, coalesce(d.n, 0) AS departures, coalesce(a.n, 0) AS arrivals,
       coalesce(d.n, 0) + coalesce(a.n, 0) AS movements
FROM d FULL OUTER JOIN a ON d.airport = a.airport
"""

ROUTE_MONTHLY_COUNTS_SQL = """
SELECT adep_p, ades_p, CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, count(*) AS flights
FROM flight_list WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL AND dof IS NOT NULL GROUP BY 1, 2, 3, 4
"""

TOP5_DEPARTURES_PER_MONTH_SQL = """
SELECT year, month, rank, adep_p, flights FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY flights DESC, adep_p) AS INT) AS rank
  FROM (SELECT CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, adep_p, count(*) AS flights
        FROM flight_list WHERE adep_p IS NOT NULL AND dof IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 5
"""

AIRPORT_RANK_BY_MONTH_SQL = """
WITH m AS (SELECT CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, adep_p, count(*) AS flights
           FROM flight_list WHERE adep_p IS NOT NULL AND dof IS NOT NULL GROUP BY 1, 2, 3),
     r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY flights DESC, adep_p) AS INT) AS rank FROM m)
SELECT a.year, a.month, a.adep_p, a.flights, a.rank, b.rank AS prev_rank
FROM r a LEFT JOIN r b ON b.adep_p = a.adep_p
  AND b.year = CASE WHEN a.month = 1 THEN a.year - 1 ELSE a.year END
  AND b.month = CASE WHEN a.month = 1 THEN 12 ELSE a.month - 1 END
"""

AIRPORT_MONTH_ROLLUP_SQL = """
SELECT CASE GROUPING(adep_p, month) WHEN 0 THEN 'airport_month' WHEN 1 THEN 'airport' ELSE 'all' END AS level,
       adep_p, month, count(*) AS flights
FROM (SELECT adep_p, CAST(month(dof) AS INT) AS month FROM flight_list)
GROUP BY ROLLUP (adep_p, month)
"""

BUSIEST_DAY_PER_AIRPORT_SQL = """
SELECT adep_p, dof, flights FROM (
  SELECT adep_p, dof, count(*) AS flights,
         row_number() OVER (PARTITION BY adep_p ORDER BY count(*) DESC, dof) AS r
  FROM flight_list WHERE adep_p IS NOT NULL AND dof IS NOT NULL GROUP BY 1, 2)
WHERE r = 1
"""

ROUTE_PIVOT_MONTHS_SQL = """
WITH top AS (SELECT adep_p, ades_p FROM flight_list WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL
             GROUP BY 1, 2 ORDER BY count(*) DESC, 1, 2 LIMIT 20)
SELECT t.adep_p, t.ades_p,
  count(*) FILTER (WHERE month(f.dof) = 1) AS m01, count(*) FILTER (WHERE month(f.dof) = 2) AS m02,
  count(*) FILTER (WHERE month(f.dof) = 3) AS m03, count(*) FILTER (WHERE month(f.dof) = 4) AS m04,
  count(*) FILTER (WHERE month(f.dof) = 5) AS m05, count(*) FILTER (WHERE month(f.dof) = 6) AS m06,
  count(*) FILTER (WHERE month(f.dof) = 7) AS m07, count(*) FILTER (WHERE month(f.dof) = 8) AS m08,
  count(*) FILTER (WHERE month(f.dof) = 9) AS m09, count(*) FILTER (WHERE month(f.dof) = 10) AS m10,
  count(*) FILTER (WHERE month(f.dof) = 11) AS m11, count(*) FILTER (WHERE month(f.dof) = 12) AS m12
FROM top t JOIN flight_list f ON f.adep_p = t.adep_p AND f.ades_p = t.ades_p
GROUP BY 1, 2
"""

FLEET_MIX_PER_AIRPORT_SQL = """
SELECT adep_p, rank, typecode, flights, flights / total * 100 AS share_pct FROM (
  SELECT adep_p, typecode, count(*) AS flights, sum(count(*)) OVER (PARTITION BY adep_p) AS total,
         CAST(row_number() OVER (PARTITION BY adep_p ORDER BY count(*) DESC, typecode) AS INT) AS rank
  FROM flight_list WHERE adep_p IS NOT NULL AND typecode IS NOT NULL GROUP BY 1, 2)
WHERE rank <= 3
"""
