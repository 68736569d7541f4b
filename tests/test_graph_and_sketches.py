"""Route network against brute force; sketches against their error bounds."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyframe.operators import flight_times, graph, sketches
from skyframe.plans import jobs
from tests.conftest import duck

# A small invented network: a cycle, a dangling airport, a self-loop and an island.
ROUTES = [("A", "B"), ("B", "C"), ("C", "A"), ("A", "C"), ("C", "D"), ("E", "E"), ("F", "G"), ("A", "B"), (None, "A")]


@pytest.fixture()
def network(spark):
    return spark.createDataFrame(ROUTES, "adep_p string, ades_p string")


def _pagerank_brute(routes):
    nodes = sorted({x for r in routes for x in r if x is not None})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b in routes:
        if a is not None and b is not None and a != b:
            m[idx[b], idx[a]] += 1
    out = m.sum(axis=0)
    r = np.full(n, 1.0 / n)
    for _ in range(10_000):
        spread = np.where(out > 0, r / np.where(out > 0, out, 1), 0)
        nxt = 0.15 / n + 0.85 * (m @ spread + r[out == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-16:
            break
        r = nxt
    return {a: r[idx[a]] for a in nodes}


def test_pagerank_matches_power_iteration(network):
    got = {r.airport: r.pagerank for r in graph.pagerank(network).collect()}
    expected = _pagerank_brute(ROUTES)
    assert got.keys() == expected.keys()
    assert all(abs(got[a] - expected[a]) <= 1e-6 * expected[a] for a in got)
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_components_and_hops(network):
    comps = {r.airport: (r.component, r.size) for r in graph.connected_components(network).collect()}
    assert comps == {"A": ("A", 4), "B": ("A", 4), "C": ("A", 4), "D": ("A", 4), "E": ("E", 1), "F": ("F", 2), "G": ("F", 2)}
    hops = {r.airport: r.hops for r in graph.hub_reachability(network, "A").collect()}
    assert hops == {"A": 0, "B": 1, "C": 1, "D": 2}
    assert [tuple(r) for r in graph.hub_reachability(network, "ZZZZ").collect()] == [("ZZZZ", 0)]


def test_heavy_hitters_guarantee(spark, sf001):
    got = {(r.adep_p, r.ades_p): r.share_pct for r in jobs.approx_route_heavy_hitters(spark, sf001).collect()}
    exact = {(a, b): s for a, b, s in duck(sf001).execute(sketches.ROUTE_SHARES_EXACT_SQL).fetchall()}
    phi = 0.25
    assert {k for k, s in exact.items() if s >= phi} <= got.keys()
    assert not {k for k, s in exact.items() if s < 0.8 * phi} & got.keys()
    assert all(abs(got[k] - exact[k]) <= 0.1 * phi for k in got)


def test_distinct_aircraft_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r.aircraft_est for r in jobs.approx_distinct_aircraft_per_month(spark, sf001).collect()}
    exact = {(y, m): n for y, m, n in duck(sf001).execute(sketches.APPROX_DISTINCT_EXACT_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in got)


def test_duration_quantiles_within_one_percent_of_rank(spark, sf001):
    df = jobs.flight_list(spark, sf001)
    got = {r.typecode: r for r in flight_times.approx_duration_quantiles(df).collect()}
    rows = flight_times.with_duration(df.where(F.col("typecode").isNotNull())).select("typecode", "duration_min")
    by_type = {}
    for r in rows.collect():
        by_type.setdefault(r.typecode, []).append(r.duration_min)
    assert got.keys() == by_type.keys()
    for t, values in by_type.items():
        values.sort()
        n = len(values)
        assert got[t].flights == n
        for q, v in ((0.5, got[t].p50_min), (0.9, got[t].p90_min), (0.99, got[t].p99_min)):
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sample_is_a_submultiset_within_bounds_and_repeatable(spark, sf001):
    df = jobs.flight_list(spark, sf001)
    a = jobs.sample_flights_by_month(spark, sf001)
    b = jobs.sample_flights_by_month(spark, sf001)
    assert a.exceptAll(df).count() == 0
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    stratum = F.coalesce(F.date_format("dof", "yyyy-MM"), F.lit("none"))
    n = {r[0]: r[1] for r in df.groupBy(stratum).count().collect()}
    k = {r[0]: r[1] for r in a.groupBy(stratum).count().collect()}
    for s, size in n.items():
        f = 0.01
        assert abs(k.get(s, 0) - size * f) <= 4 * math.sqrt(size * f * (1 - f)) + 1
