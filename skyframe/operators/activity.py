"""When aircraft were in service, and when they stood still for weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.durations import epoch_micros

_DAY_MICROS = 86_400_000_000


def activity_periods(flights: DataFrame, idle_days: int = 14) -> DataFrame:
    """Per aircraft and period of service: period_start, period_end, flights and idle_before_days.

    Periods are separated by at least ``idle_days`` times 24 hours without a flight, not
    even a part of one.  Exact repeated rows count once; rows that land before they take
    off are left out.  idle_before_days is NULL for an aircraft's first period.

    Flights that take off in the same stretch of ``idle_days`` can't have such a pause
    between them.  So each stretch is added up first, and the search for pauses orders
    a few rows per aircraft, also for an address that a large part of all flights share.
    """
    valid = flights.where(F.col("last_seen") >= F.col("first_seen")).distinct()
    start = epoch_micros("first_seen")
    stretch = start - F.pmod(start, F.lit(idle_days * _DAY_MICROS))
    parts = valid.groupBy("icao24", stretch.alias("stretch")).agg(
        F.min("first_seen").alias("start"), F.max("last_seen").alias("end"), F.count("*").alias("flights")
    )
    order = Window.partitionBy("icao24").orderBy("stretch")
    earlier = parts.withColumn("end_before", F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    idle = F.timestamp_diff("MICROSECOND", F.col("end_before"), F.col("start")) / 1e6 / 86_400
    marked = earlier.withColumn("idle", F.when(idle >= idle_days, idle))
    period = F.count("idle").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (
        marked.withColumn("period", period)
        .groupBy("icao24", "period")
        .agg(
            F.min("start").alias("period_start"),
            F.max("end").alias("period_end"),
            F.sum("flights").alias("flights"),
            F.max("idle").alias("idle_before_days"),
        )
        .drop("period")
    )


ACTIVITY_PERIODS_SQL = """
WITH valid AS (SELECT DISTINCT * FROM flight_list WHERE last_seen >= first_seen),
ordered AS (
    SELECT *, max(last_seen) OVER (PARTITION BY icao24 ORDER BY first_seen, last_seen ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM valid
),
marked AS (SELECT *, CASE WHEN first_seen - before >= INTERVAL 336 HOURS THEN date_diff('microsecond', before, first_seen) / 1e6 / 86400 END AS idle FROM ordered),
numbered AS (
    SELECT *, count(idle) OVER (PARTITION BY icao24 ORDER BY first_seen, last_seen, idle NULLS LAST ROWS UNBOUNDED PRECEDING) AS period FROM marked
)
SELECT icao24, min(first_seen) AS period_start, max(last_seen) AS period_end, count(*) AS flights, max(idle) AS idle_before_days
FROM numbered GROUP BY icao24, period
"""
