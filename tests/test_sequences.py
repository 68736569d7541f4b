"""Per-aircraft sequences against brute force, with buckets small enough to split every aircraft."""

from __future__ import annotations

import itertools
import random
from datetime import datetime, timedelta

from skyframe.operators import flight_times

AIRPORTS = ["EDDF", "EGLL", "LFPG", None]


def _made_up_flights(n: int = 400, seed: int = 3):
    """Invented flights of three aircraft, with ties, zero-length and reversed rows."""
    rnd = random.Random(seed)
    base = datetime(2023, 3, 1)
    rows = []
    for _ in range(n):
        start = base + timedelta(minutes=rnd.choice([0, 30, 60]) + 90 * rnd.randrange(200))
        length = rnd.choice([0, 45, 90, 200, -10])
        rows.append(
            (rnd.choice(["a1", "a2", "zzzzzz"]), start, start + timedelta(minutes=length),
             rnd.choice(AIRPORTS), rnd.choice(AIRPORTS))
        )
    rows += rows[:20]
    return rows


SCHEMA = "icao24 string, first_seen timestamp_ntz, last_seen timestamp_ntz, adep_p string, ades_p string"


def _key(r):
    return (r[1], r[2], (r[3] is not None, r[3] or ""), (r[4] is not None, r[4] or ""))


def test_exact_median_even_odd_and_hot_group(spark):
    rnd = random.Random(5)
    values = [("hot", float(rnd.randrange(10_000)) / 7) for _ in range(2001)]
    values += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 4.5)]
    df = spark.createDataFrame(values, "k string, v double")
    got = {r.k: r.median for r in flight_times.exact_median(df, ["k"], "v", bin_width=0.5).collect()}
    hot = sorted(v for k, v in values if k == "hot")
    assert got["hot"] == hot[1000]
    assert got["even"] == 2.5
    assert got["one"] == 4.5
