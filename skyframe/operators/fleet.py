"""Aircraft, types, models, registrations and operators.

Choices such as "the registration on the earliest flight" or "the most frequent
model" are ``min_by``/``min`` over an ordering struct, which Spark aggregates
partially; no window has to gather one aircraft's rows in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyframe.functions.cleaning import SENTINEL
from skyframe.functions.codes import CALLSIGN_PREFIX, starts_with_match
from skyframe.functions.durations import epoch_micros, minutes_between
from skyframe.operators.calendar import with_share
from skyframe.operators.counts import n_flights


def typecode_distribution(df: DataFrame) -> DataFrame:
    """typecode, flights, share_pct of the rows that have a type."""
    counts = df.where(F.col("typecode").isNotNull()).groupBy("typecode").agg(n_flights())
    return with_share(counts)


def registration_patterns(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """registration, flights, active_days, first_dof, last_dof for known registrations."""
    known = df.where(F.col("registration").isNotNull() & (F.col("registration") != sentinel))
    return known.groupBy("registration").agg(
        n_flights(),
        F.count_distinct("dof").alias("active_days"),
        F.min("dof").alias("first_dof"),
        F.max("dof").alias("last_dof"),
    )


def model_usage(df: DataFrame) -> DataFrame:
    """model, flights, aircraft (distinct icao24 as stored)."""
    return (
        df.where(F.col("model").isNotNull())
        .groupBy("model")
        .agg(n_flights(), F.count_distinct("icao24").alias("aircraft"))
    )


def aircraft_utilization_daily(df: DataFrame) -> DataFrame:
    """icao24, dof, flights, airborne_min (sum over rows that land after take-off)."""
    minutes = minutes_between("first_seen", "last_seen")
    return (
        df.where(F.col("dof").isNotNull())
        .groupBy("icao24", "dof")
        .agg(
            n_flights(),
            F.coalesce(
                F.sum(F.when(F.col("last_seen") >= F.col("first_seen"), minutes)), F.lit(0.0)
            ).alias("airborne_min"),
        )
    )


def registration_changes(df: DataFrame, sentinel: str = SENTINEL) -> DataFrame:
    """icao24, registrations, first_registration, last_registration for re-registered aircraft.

    Ties on first_seen take the smaller registration at both ends.
    """
    reg = F.col("registration")
    known = df.where(reg.isNotNull() & (reg != sentinel) & (reg != ""))
    micros = epoch_micros("first_seen")
    return (
        known.groupBy("icao24")
        .agg(
            F.count_distinct("registration").alias("registrations"),
            F.min_by(reg, F.struct(micros, reg)).alias("first_registration"),
            F.min_by(reg, F.struct(-micros, reg)).alias("last_registration"),
        )
        .where(F.col("registrations") >= 2)
    )


def typecode_model_consistency(df: DataFrame) -> DataFrame:
    """typecode, models, top_model, top_share_pct for types recorded under several models."""
    pairs = (
        df.where(F.col("typecode").isNotNull() & F.col("model").isNotNull())
        .groupBy("typecode", "model")
        .agg(n_flights())
    )
    return (
        pairs.groupBy("typecode")
        .agg(
            F.count(F.lit(1)).alias("models"),
            F.min_by(F.struct("model", "flights"), F.struct(-F.col("flights"), F.col("model"))).alias("top"),
            F.sum("flights").alias("rows"),
        )
        .where(F.col("models") >= 2)
        .select(
            "typecode",
            "models",
            F.col("top.model").alias("top_model"),
            (F.col("top.flights") / F.col("rows") * 100).alias("top_share_pct"),
        )
    )


def operator_prefix_counts(df: DataFrame) -> DataFrame:
    """prefix, flights, aircraft: call signs grouped by their three-letter operator prefix."""
    return (
        df.where(starts_with_match("flight_id", CALLSIGN_PREFIX))
        .groupBy(F.substring("flight_id", 1, 3).alias("prefix"))
        .agg(n_flights(), F.count_distinct("icao24").alias("aircraft"))
    )


TYPECODE_DISTRIBUTION_SQL = """
SELECT typecode, count(*) AS flights,
       count(*) / (SELECT count(typecode) FROM flight_list) * 100 AS share_pct
FROM flight_list WHERE typecode IS NOT NULL GROUP BY 1
"""

REGISTRATION_PATTERNS_SQL = """
SELECT registration, count(*) AS flights, count(DISTINCT dof) AS active_days,
       min(dof) AS first_dof, max(dof) AS last_dof
FROM flight_list WHERE registration IS NOT NULL AND registration <> 'UNKNOWN' GROUP BY 1
"""

MODEL_USAGE_SQL = """
SELECT model, count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM flight_list WHERE model IS NOT NULL GROUP BY 1
"""

AIRCRAFT_UTILIZATION_DAILY_SQL = """
SELECT icao24, dof, count(*) AS flights,
       coalesce(sum(CASE WHEN last_seen >= first_seen
                    THEN (epoch_us(last_seen) - epoch_us(first_seen)) / 60000000.0 END), 0.0) AS airborne_min
FROM flight_list WHERE dof IS NOT NULL GROUP BY 1, 2
"""

REGISTRATION_CHANGES_SQL = """
SELECT icao24, count(DISTINCT registration) AS registrations,
       arg_min(registration, (first_seen, registration)) AS first_registration,
       arg_min(registration, (-epoch_us(first_seen), registration)) AS last_registration
FROM flight_list WHERE registration IS NOT NULL AND registration NOT IN ('UNKNOWN', '')
GROUP BY 1 HAVING count(DISTINCT registration) >= 2
"""

TYPECODE_MODEL_CONSISTENCY_SQL = """
WITH p AS (SELECT typecode, model, count(*) AS n FROM flight_list
           WHERE typecode IS NOT NULL AND model IS NOT NULL GROUP BY 1, 2)
SELECT typecode, count(*) AS models, arg_min(model, (-n, model)) AS top_model,
       max(n) / sum(n) * 100 AS top_share_pct
FROM p GROUP BY 1 HAVING count(*) >= 2
"""

OPERATOR_PREFIX_COUNTS_SQL = """
SELECT substr(flight_id, 1, 3) AS prefix, count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM flight_list WHERE regexp_matches(flight_id, '^[A-Z]{3}[0-9]') GROUP BY 1
"""
