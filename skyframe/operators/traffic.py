"""Flights followed through time: airspace load, daily rotations, joined fragments, connections and earliest arrivals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyframe.functions.cleaning import is_known
from skyframe.functions.codes import ICAO24_LOWER, full_match
from skyframe.functions.durations import minutes_between
from skyframe.operators.repairs import ascii_lower
from skyframe.operators.sequences import LEG_ORDER, one_aircraft, running_counts, with_neighbour
from skyframe.session import shared_root

#: Later than any time in microseconds.
NEVER = 1 << 62
#: Routes whose trips a task adds up before it passes them on.
ROUTES = 1 << 22


def airborne_peaks(df: DataFrame) -> DataFrame:
    """flight_date, peak, peak_at: the most flights in the air at once on each date with a take-off.

    Take-offs and landings become one change per instant.  Changes are summed within ten
    minutes; ten-minute totals give the count at each slot's start, daily totals the
    flights carried over midnight.
    """
    flights = df.distinct().where(F.col("last_seen") > F.col("first_seen"))
    moment = "struct<at:timestamp_ntz,change:bigint,takeoffs:bigint>"
    moments = F.array(
        F.struct("first_seen", F.lit(1), F.lit(1)).cast(moment),
        F.struct("last_seen", F.lit(-1), F.lit(0)).cast(moment),
        # Midnight, when flights may still be in the air from the day before.
        F.struct(F.to_date("first_seen").cast("timestamp_ntz"), F.lit(0), F.lit(0)).cast(moment),
    )
    changes = flights.select(F.inline(moments)).groupBy("at").agg(F.sum("change").alias("change"), F.sum("takeoffs").alias("takeoffs"))
    changes = changes.withColumn("flight_date", F.to_date("at"))
    # One row per calendar date, so the window without a partition stays small.
    before = Window.orderBy("flight_date").rowsBetween(Window.unboundedPreceding, -1)
    days = changes.groupBy("flight_date").agg(F.sum("change").alias("change"), F.sum("takeoffs").alias("takeoffs"))
    days = days.select("flight_date", "takeoffs", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("carried"))
    counted = running_counts(changes.drop("takeoffs"), "flight_date", "at", ["at"], ["change"], bucket_seconds=600)
    in_air = counted.join(days.where("takeoffs > 0"), "flight_date").select("flight_date", "at", (F.col("carried") + F.col("run_change")).alias("n"))
    top = in_air.groupBy("flight_date").agg(F.min(F.struct((-F.col("n")).alias("n"), "at")).alias("top"))
    return top.select("flight_date", (-F.col("top.n")).alias("peak"), F.col("top.at").alias("peak_at"))


def daily_rotations(df: DataFrame) -> DataFrame:
    """icao24, flight_date, legs, gaps, chain: the airports each aircraft flew in a day, such as ``A>B>C | D>?``."""
    days = df.distinct().groupBy("icao24", F.to_date("first_seen").alias("flight_date"))
    legs = days.agg(F.sort_array(F.collect_list(F.struct(*LEG_ORDER))).alias("day"))

    def steps(day):
        """Per leg whether a gap comes before it, and its part of the chain."""

        def step(leg, i):
            before = F.get(day, i - 1)["ades_p"]
            gap = (i > 0) & ~(is_known(before) & F.coalesce(before == leg["adep_p"], F.lit(False)))
            end = F.concat(F.lit(">"), F.coalesce(leg["ades_p"], F.lit("?")))
            start = F.coalesce(leg["adep_p"], F.lit("?"))
            text = F.when(gap, F.concat(F.lit(" | "), start, end)).when(i == 0, F.concat(start, end)).otherwise(end)
            return F.struct(gap.alias("gap"), text.alias("text"))

        return F.transform(day, step)

    return legs.select("icao24", "flight_date", steps(F.col("day")).alias("steps")).select(
        "icao24",
        "flight_date",
        F.size("steps").cast("long").alias("legs"),
        F.size(F.filter("steps", lambda s: s["gap"])).cast("long").alias("gaps"),
        F.array_join("steps.text", "").alias("chain"),
    )


def join_fragments(df: DataFrame, max_gap_minutes: float = 240) -> DataFrame:
    """icao24, first_seen, last_seen, adep_p, ades_p, fragments: flights put together from their recorded pieces.

    A row continues the one before it of the same aircraft when no airport is known
    between them and it starts within ``max_gap_minutes`` of that one's end.  Rows with a
    malformed address or a landing before take-off stay as they are.
    """
    rows = df.distinct().withColumn("stored", F.col("icao24")).withColumn("icao24", ascii_lower(F.col("icao24")))
    sound = F.coalesce(full_match("icao24", ICAO24_LOWER) & (F.col("last_seen") >= F.col("first_seen")), F.lit(False))

    def marked(legs: DataFrame) -> DataFrame:
        """With `starts`: 0 for a leg that continues the one before it, else 1."""
        pause = minutes_between(F.col("prev.last_seen"), F.col("first_seen"))
        continues = F.col("prev").isNotNull() & ~is_known("prev.ades_p") & ~is_known("adep_p") & pause.between(0, max_gap_minutes)
        return legs.withColumn("starts", F.when(continues, 0).otherwise(1)).drop("prev")

    def joined(numbered: DataFrame, *keys: str) -> DataFrame:
        # At equal times the piece that starts the flight comes first.
        place = F.struct("first_seen", "last_seen", (1 - F.col("starts")).alias("later"), "adep_p", "ades_p")
        flights = numbered.groupBy(*keys, "run_starts").agg(F.min(place).alias("first"), F.max(place).alias("last"), F.count(F.lit(1)).alias("fragments"))
        return flights.select("icao24", "first.first_seen", "last.last_seen", "first.adep_p", "last.ades_p", "fragments")

    # One aircraft's legs stay together from here on; legs that are equal in these columns are interchangeable.
    # Rows that join nothing go along, apart from the legs and spread by time, as a malformed address may have many.
    own = rows.where(~sound | one_aircraft("icao24")).select("icao24", *LEG_ORDER, F.when(~sound, F.struct("first_seen")).alias("single"))
    legs = Window.partitionBy("icao24", "single").orderBy(*[F.col(c).asc_nulls_first() for c in LEG_ORDER])
    before = F.when(F.col("single").isNull(), F.lag(F.struct("last_seen", "ades_p")).over(legs))
    own = marked(own.withColumn("prev", before))
    own = own.withColumn("run_starts", F.sum("starts").over(legs.rowsBetween(Window.unboundedPreceding, Window.currentRow)))

    # In shared addresses all other columns follow the legs' order, so that distinct rows have one order.
    # Their address is never NULL; saying so gives all steps below the same filter, hence one common scan.
    order = [*LEG_ORDER, "stored", *[c for c in df.columns if c not in ("icao24", *LEG_ORDER)]]
    shared = rows.where(sound & ~one_aircraft("icao24") & F.col("icao24").isNotNull())
    shared = marked(with_neighbour(shared, "icao24", order, ["last_seen", "ades_p"], "prev", whole=False))
    shared = running_counts(shared, "icao24", "first_seen", order, ["starts"])
    return joined(own, "icao24", "single").unionByName(joined(shared, "icao24"))


def _trips_by_route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trips and the shortest one per route, from rows by stretch and place: an arrival connects to all departures before it in its stretch.

    Departures are kept as one number and one earliest end per destination, so an arrival
    costs the same however many there are.
    """
    destinations: dict[str, int] = {}
    departures, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    found: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def totals() -> pa.RecordBatch:
        trips, fastest = (np.stack([pair[k] for pair in found.values()]) for k in range(2))
        start, end = np.nonzero(trips)
        names = [pa.array(list(found)).take(pa.array(start)), pa.array(list(destinations)).take(pa.array(end))]
        return pa.RecordBatch.from_arrays([*names, pa.array(trips[start, end]), pa.array(fastest[start, end])], ["origin", "destination", "trips", "fastest"])

    stretch = None
    for batch in batches:
        columns = (batch.column(c).to_numpy(zero_copy_only=False).tolist() for c in ("stretch", "arrives", "airport", "time"))
        for now, arrives, airport, time in zip(*columns, strict=True):
            if now != stretch:
                stretch = now
                departures[:], ends[:] = 0, NEVER
            if arrives:
                if airport not in found:
                    if len(found) * len(ends) >= ROUTES:
                        yield totals()
                        found.clear()
                    found[airport] = np.zeros(len(ends), np.int64), np.full(len(ends), NEVER)
                trips, fastest = found[airport]
                trips += departures
                np.minimum(fastest, ends - time, out=fastest)
                continue
            place = destinations.setdefault(airport, len(destinations))
            if place == len(ends):
                if found:
                    yield totals()
                    found.clear()
                more = max(len(ends), 64)
                departures, ends = np.pad(departures, (0, more)), np.pad(ends, (0, more), constant_values=NEVER)
            departures[place] += 1
            ends[place] = min(ends[place], time)
    if found:
        yield totals()


def hub_connections(df: DataFrame, hub: str = "EDDF", min_layover: int = 45, max_layover: int = 240) -> DataFrame:
    """origin, destination, connections, fastest_min: trips with one change of flight at ``hub``.

    Time is cut into stretches as long as the span of departures that an arrival can
    reach.  That span is then the end of one stretch and the start of the next, so running
    totals per destination, taken backwards and forwards through each stretch, count the
    connections without pairing flights.
    """
    flights = df.where(
        is_known("adep_p") & is_known("ades_p") & (F.col("adep_p") != F.col("ades_p")) & (F.col("last_seen") >= F.col("first_seen"))
    )
    flights = flights.where(((F.col("adep_p") == hub) | (F.col("ades_p") == hub)) & F.lit(min_layover <= max_layover)).distinct()
    span = max(max_layover - min_layover, 0) * 60_000_000 + 1
    arrives = F.col("ades_p") == hub
    start, end = (F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(c).cast("timestamp_ntz")) for c in ("first_seen", "last_seen"))
    moments = flights.select(
        arrives.alias("arrives"),
        F.when(arrives, F.col("adep_p")).otherwise(F.col("ades_p")).alias("airport"),
        F.when(arrives, start).otherwise(end).alias("time"),
        F.when(arrives, end + min_layover * 60_000_000).otherwise(start).alias("at"),
    )
    # An arrival reaches from its place to the end of that stretch, and on into the next one.
    opens, later = F.col("at") - F.pmod("at", F.lit(span)), F.when(F.col("arrives"), span).otherwise(0)
    backwards = F.struct((opens * 2).alias("stretch"), (-F.col("at")).alias("place"))
    forwards = F.struct(((opens + later) * 2 + 1).alias("stretch"), (F.col("at") + F.greatest(later - 1, F.lit(0))).alias("place"))
    rows = moments.select("arrives", "airport", "time", F.inline(F.array(backwards, forwards)))
    rows = rows.repartition("stretch").sortWithinPartitions("stretch", "place", "arrives")
    found = rows.mapInArrow(_trips_by_route, "origin string, destination string, trips long, fastest long")
    return found.where(F.col("origin") != F.col("destination")).groupBy("origin", "destination").agg(
        F.sum("trips").alias("connections"), (F.min("fastest") / F.lit(60_000_000.0)).alias("fastest_min")
    )


def earliest_arrivals(df: DataFrame, hub: str = "EDDF", start: dt.datetime = dt.datetime(2024, 7, 1)) -> DataFrame:
    """airport, arrival: when each airport can first be reached from ``hub`` by flights after ``start``.

    Each step lets the airports reached so far pass on their times.  A flight that lands
    no earlier than its destination's present time can't improve anything any more, so
    it is left out of all later steps: after the first steps few flights remain.
    """
    spark = df.sparkSession
    shared_root(spark)
    flights = (
        df.where(is_known("adep_p") & is_known("ades_p") & (F.col("last_seen") >= F.col("first_seen")))
        .where((F.col("first_seen") >= F.lit(start).cast("timestamp_ntz")) & (F.col("ades_p") != hub))
        .groupBy("adep_p", "ades_p", "first_seen")
        .agg(F.min("last_seen").alias("last_seen"))
    )
    reached = spark.createDataFrame([(hub, start)], "airport string, arrival timestamp_ntz")
    while True:
        ready = reached.select(F.col("airport").alias("adep_p"), F.col("arrival").alias("ready"))
        offers = flights.join(ready, "adep_p").where(F.col("first_seen") >= F.col("ready"))
        offers = offers.groupBy(F.col("ades_p").alias("airport")).agg(F.min("last_seen").alias("arrival")).checkpoint()
        if offers.isEmpty():
            return reached
        reached = reached.unionByName(offers).groupBy("airport").agg(F.min("arrival").alias("arrival")).checkpoint()
        known = reached.select(F.col("airport").alias("ades_p"), "arrival")
        open_flights = flights.join(known, "ades_p", "left").where(F.col("arrival").isNull() | (F.col("last_seen") < F.col("arrival")))
        flights = open_flights.drop("arrival").checkpoint()


AIRBORNE_PEAKS_SQL = """
WITH f AS (SELECT first_seen AS s, last_seen AS e FROM (SELECT DISTINCT * FROM flight_list) WHERE last_seen > first_seen),
p AS (SELECT CAST(s AS DATE) AS d, CAST(CAST(s AS DATE) AS TIMESTAMP) AS t FROM f UNION SELECT CAST(s AS DATE), s FROM f),
n AS (SELECT p.d, p.t, count(*) AS n FROM p JOIN f ON f.s <= p.t AND f.e > p.t GROUP BY 1, 2)
SELECT d AS flight_date, n AS peak, t AS peak_at FROM n QUALIFY row_number() OVER (PARTITION BY d ORDER BY n DESC, t) = 1
"""

DAILY_ROTATIONS_SQL = """
WITH d AS (SELECT *, CAST(first_seen AS DATE) AS flight_date FROM (SELECT DISTINCT * FROM flight_list)),
l AS (SELECT *, row_number() OVER w AS r, lag(ades_p) OVER w AS p FROM d WINDOW w AS (PARTITION BY icao24, flight_date
        ORDER BY first_seen NULLS FIRST, last_seen NULLS FIRST, adep_p NULLS FIRST, ades_p NULLS FIRST)),
g AS (SELECT *, r > 1 AND NOT coalesce(p = adep_p AND p NOT IN ('', 'UNKNOWN'), false) AS gap FROM l)
SELECT icao24, flight_date, count(*) AS legs, count(*) FILTER (WHERE gap) AS gaps,
       string_agg(CASE WHEN gap THEN ' | ' ELSE '' END || CASE WHEN gap OR r = 1 THEN coalesce(adep_p, '?') ELSE '' END
                  || '>' || coalesce(ades_p, '?'), '' ORDER BY r) AS chain
FROM g GROUP BY 1, 2
"""

JOIN_FRAGMENTS_SQL = """
WITH d AS (SELECT * REPLACE (lower(icao24) AS icao24), icao24 AS stored FROM (SELECT DISTINCT * FROM flight_list)),
v AS (SELECT *, row_number() OVER (PARTITION BY icao24 ORDER BY first_seen, last_seen, adep_p NULLS FIRST, ades_p NULLS FIRST,
        stored, flight_id, dof, registration, model, typecode) AS r
      FROM d WHERE regexp_full_match(icao24, '[0-9a-f]{6}') AND last_seen >= first_seen),
c AS (SELECT *, coalesce(coalesce(lag(ades_p) OVER w, '') IN ('', 'UNKNOWN') AND coalesce(adep_p, '') IN ('', 'UNKNOWN')
        AND first_seen >= lag(last_seen) OVER w AND first_seen <= lag(last_seen) OVER w + INTERVAL 240 MINUTE, false) AS joined
      FROM v WINDOW w AS (PARTITION BY icao24 ORDER BY r)),
n AS (SELECT *, count(*) FILTER (WHERE NOT joined) OVER (PARTITION BY icao24 ORDER BY r) AS flight FROM c)
SELECT icao24, min(first_seen) AS first_seen, max(last_seen) AS last_seen, arg_min_null(adep_p, r) AS adep_p,
       arg_max_null(ades_p, r) AS ades_p, count(*) AS fragments
FROM n GROUP BY icao24, flight
UNION ALL SELECT icao24, first_seen, last_seen, adep_p, ades_p, 1 FROM d
WHERE NOT regexp_full_match(icao24, '[0-9a-f]{6}') OR last_seen < first_seen
"""

HUB_CONNECTIONS_SQL = """
WITH f AS (SELECT DISTINCT * FROM flight_list WHERE adep_p NOT IN ('', 'UNKNOWN') AND ades_p NOT IN ('', 'UNKNOWN')
             AND adep_p <> ades_p AND last_seen >= first_seen)
SELECT a.adep_p AS origin, b.ades_p AS destination, count(*) AS connections,
       min((epoch_us(b.last_seen) - epoch_us(a.first_seen)) / 60000000.0) AS fastest_min
FROM f a JOIN f b ON a.ades_p = 'EDDF' AND b.adep_p = 'EDDF' AND a.adep_p <> b.ades_p
  AND b.first_seen >= a.last_seen + INTERVAL 45 MINUTE AND b.first_seen <= a.last_seen + INTERVAL 240 MINUTE
GROUP BY 1, 2
"""

EARLIEST_ARRIVALS_SQL = """
WITH RECURSIVE f AS (SELECT DISTINCT adep_p, ades_p, first_seen, last_seen FROM flight_list
    WHERE adep_p NOT IN ('', 'UNKNOWN') AND ades_p NOT IN ('', 'UNKNOWN') AND last_seen >= first_seen
      AND first_seen >= TIMESTAMP '2024-07-01 00:00:00'),
r(airport, arrival) AS (SELECT 'EDDF', TIMESTAMP '2024-07-01 00:00:00'
    UNION SELECT f.ades_p, f.last_seen FROM r JOIN f ON f.adep_p = r.airport AND f.first_seen >= r.arrival)
SELECT airport, min(arrival) AS arrival FROM r GROUP BY 1
"""
