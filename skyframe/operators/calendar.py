"""Traffic over time: per day, month, week, hour and weekday, with moving and yearly comparisons.

Each metric is one partial+final aggregate over the scan.  Whatever follows works
on the aggregated series (one row per day or month, bounded by the calendar span,
not by the number of flights).  The moving average spreads each day's count over
the seven days it contributes to and aggregates again, so no global window sorts
the whole series in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.dates import iso_weekday, week_start
from skyframe.operators.counts import n_flights


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("dof").isNotNull())


def flights_per_day(df: DataFrame) -> DataFrame:
    """dof, flights: rows per non-NULL date of flight as stored."""
    return _dated(df).groupBy("dof").agg(n_flights())


def flights_per_year_month(df: DataFrame) -> DataFrame:
    """year, month, flights: the monthly series of the date of flight."""
    return (
        _dated(df)
        .groupBy(F.year("dof").cast("int").alias("year"), F.month("dof").cast("int").alias("month"))
        .agg(n_flights())
    )


def flights_per_month(df: DataFrame, date_col: str = "dof") -> DataFrame:
    """month, flights: month of year 1..12 with years pooled; rows without a date are dropped."""
    m = F.month(F.col(date_col)).cast("int")
    return df.where(m.isNotNull()).groupBy(m.alias("month")).agg(n_flights())


def hourly_profile(df: DataFrame) -> DataFrame:
    """hour, flights, share_pct: take-offs per hour of first_seen on the stored clock."""
    per_hour = df.groupBy(F.hour("first_seen").cast("int").alias("hour")).agg(n_flights())
    return with_share(per_hour)


def with_share(counts: DataFrame, count_col: str = "flights", out: str = "share_pct") -> DataFrame:
    """Adds each row's percentage of the column total.

    The total is a one-row aggregate of the same count table, broadcast to every
    task; both read one shared exchange, so the flights are scanned once.
    """
    total = counts.agg(F.sum(count_col).alias("__total"))
    return counts.crossJoin(F.broadcast(total)).select(
        *counts.columns, (F.col(count_col) / F.col("__total") * 100).alias(out)
    )


def weekday_profile(df: DataFrame) -> DataFrame:
    """weekday (ISO 1..7), flights, days (distinct dates), avg_per_day."""
    per_day = flights_per_day(df)
    return (
        per_day.groupBy(iso_weekday("dof").alias("weekday"))
        .agg(F.sum("flights").cast("long").alias("flights"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_per_day", F.col("flights") / F.col("days"))
    )


def moving_average_daily(df: DataFrame, days: int = 7) -> DataFrame:
    """dof, flights, avg_7d: trailing mean over ``days`` calendar days; missing days count as 0."""
    per_day = flights_per_day(df)
    spread = per_day.select(
        F.explode(F.sequence(F.col("dof"), F.date_add(F.col("dof"), days - 1))).alias("dof"),
        F.col("flights").alias("contrib"),
    )
    window_sum = spread.groupBy("dof").agg(F.sum("contrib").alias("window_flights"))
    return per_day.join(window_sum, "dof", "inner").select(
        "dof", "flights", (F.col("window_flights") / F.lit(float(days))).alias("avg_7d")
    )


def year_over_year_monthly(df: DataFrame) -> DataFrame:
    """year, month, flights, prev_year_flights, growth_pct against the same month a year earlier."""
    monthly = flights_per_year_month(df)
    prev = monthly.select(
        (F.col("year") + 1).alias("year"), "month", F.col("flights").alias("prev_year_flights")
    )
    return monthly.join(prev, ["year", "month"], "left").select(
        "year",
        "month",
        "flights",
        "prev_year_flights",
        ((F.col("flights") - F.col("prev_year_flights")) / F.col("prev_year_flights") * 100).alias("growth_pct"),
    )


def season_of(month_col) -> F.Column:
    """Meteorological season of a month number: DJF, MAM, JJA, SON."""
    m = F.col(month_col) if isinstance(month_col, str) else month_col
    return (
        F.when(m.isin(12, 1, 2), "DJF")
        .when(m.between(3, 5), "MAM")
        .when(m.between(6, 8), "JJA")
        .when(m.between(9, 11), "SON")
    )


def seasonal_pattern(df: DataFrame) -> DataFrame:
    """season, flights with years pooled."""
    return _dated(df).groupBy(season_of(F.month("dof")).alias("season")).agg(n_flights())


def peak_periods(df: DataFrame, k: int = 10) -> DataFrame:
    """period_start (Monday), flights: the k busiest Monday-to-Sunday weeks."""
    weekly = _dated(df).groupBy(week_start("dof").alias("period_start")).agg(n_flights())
    return weekly.orderBy(F.col("flights").desc(), F.col("period_start").asc()).limit(k)


def new_aircraft_per_month(df: DataFrame) -> DataFrame:
    """year, month, new_aircraft: aircraft whose earliest date of flight falls in that month."""
    first = _dated(df).groupBy("icao24").agg(F.min("dof").alias("first_dof"))
    return first.groupBy(
        F.year("first_dof").cast("int").alias("year"), F.month("first_dof").cast("int").alias("month")
    ).agg(F.count(F.lit(1)).alias("new_aircraft"))


FLIGHTS_PER_DAY_SQL = "SELECT dof, count(*) AS flights FROM flight_list WHERE dof IS NOT NULL GROUP BY 1"

FLIGHTS_PER_YEAR_MONTH_SQL = """
SELECT CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, count(*) AS flights
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1, 2
"""

FLIGHTS_PER_MONTH_SQL = """
SELECT CAST(month(dof) AS INT) AS month, count(*) AS flights FROM flight_list WHERE dof IS NOT NULL GROUP BY 1
"""

HOURLY_PROFILE_SQL = """
SELECT CAST(hour(first_seen) AS INT) AS hour, count(*) AS flights,
       count(*) / (SELECT count(*) FROM flight_list) * 100 AS share_pct
FROM flight_list GROUP BY 1
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(dof) AS INT) AS weekday, count(*) AS flights, count(DISTINCT dof) AS days,
       count(*) / count(DISTINCT dof) AS avg_per_day
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1
"""

MOVING_AVERAGE_DAILY_SQL = """
WITH d AS (SELECT dof, count(*) AS flights FROM flight_list WHERE dof IS NOT NULL GROUP BY 1)
SELECT a.dof, a.flights, sum(b.flights) / 7.0 AS avg_7d
FROM d a JOIN d b ON b.dof BETWEEN a.dof - 6 AND a.dof
GROUP BY a.dof, a.flights
"""

YEAR_OVER_YEAR_MONTHLY_SQL = """
WITH m AS (SELECT CAST(year(dof) AS INT) AS year, CAST(month(dof) AS INT) AS month, count(*) AS flights
           FROM flight_list WHERE dof IS NOT NULL GROUP BY 1, 2)
SELECT a.year, a.month, a.flights, b.flights AS prev_year_flights,
       (a.flights - b.flights) / b.flights * 100 AS growth_pct
FROM m a LEFT JOIN m b ON b.year = a.year - 1 AND b.month = a.month
"""

SEASONAL_PATTERN_SQL = """
SELECT CASE WHEN month(dof) IN (12, 1, 2) THEN 'DJF' WHEN month(dof) <= 5 THEN 'MAM'
            WHEN month(dof) <= 8 THEN 'JJA' ELSE 'SON' END AS season, count(*) AS flights
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1
"""

PEAK_PERIODS_SQL = """
SELECT CAST(date_trunc('week', dof) AS DATE) AS period_start, count(*) AS flights
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

NEW_AIRCRAFT_PER_MONTH_SQL = """
SELECT CAST(year(d) AS INT) AS year, CAST(month(d) AS INT) AS month, count(*) AS new_aircraft
FROM (SELECT icao24, min(dof) AS d FROM flight_list WHERE dof IS NOT NULL GROUP BY 1) GROUP BY 1, 2
"""
