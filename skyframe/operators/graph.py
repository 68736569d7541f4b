"""The route network: PageRank, connected components and hop distances from a hub.

The graph is derived from flights by aggregation (one edge per directed route,
weighted by flights), so its size follows the number of airports and routes, not
the number of flights.  The algorithms iterate with DataFrame joins; each step is
cached and its lineage is cut every few steps with a reliable ``checkpoint()``
into the session's shared checkpoint folder, so a lost executor recomputes at
most a few steps and plans stay small.
"""

from __future__ import annotations

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyframe.session import shared_root


def airport_nodes(df: DataFrame) -> DataFrame:
    """airport: every non-NULL departure or destination value, exact as stored."""
    ends = df.select("adep_p", "ades_p").unpivot([], ["adep_p", "ades_p"], "role", "airport")
    return ends.where(F.col("airport").isNotNull()).select("airport").distinct()


def route_edges(df: DataFrame) -> DataFrame:
    """src, dst, w: directed routes with both ends known, weighted by flights."""
    return (
        df.where(F.col("adep_p").isNotNull() & F.col("ades_p").isNotNull())
        .groupBy(F.col("adep_p").alias("src"), F.col("ades_p").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )


# Largest edge table (rows) that is broadcast to every task; larger ones are shuffled.
BROADCAST_EDGE_LIMIT = 2_000_000


def _edges_for_join(edges: DataFrame, rows: int) -> DataFrame:
    """Broadcast the cached edge table when its counted size is under the limit."""
    return F.broadcast(edges) if rows <= BROADCAST_EDGE_LIMIT else edges


@contextlib.contextmanager
def _adaptive_off(spark: SparkSession):
    """Plan the small per-step joins statically; adaptive re-planning only adds latency there."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


class _Steps:
    """Cache each iterate, drop the previous one, checkpoint every ``every`` steps."""

    def __init__(self, spark: SparkSession, every: int = 3):
        shared_root(spark)
        self.every = every
        self.n = 0
        self.prev: DataFrame | None = None

    def keep(self, df: DataFrame) -> DataFrame:
        self.n += 1
        df = df.checkpoint(eager=True) if self.n % self.every == 0 else df.cache()
        if self.prev is not None:
            self.prev.unpersist()
        self.prev = df
        return df


# Name of the virtual node that collects the rank of airports without out-edges.
_SINK = "\u0000dangling"


def pagerank(
    df: DataFrame, damping: float = 0.85, tol: float = 1e-8, max_iter: int = 1000, steps_per_check: int = 10
) -> DataFrame:
    """airport, pagerank: the PageRank fixed point over flight-weighted routes.

    Self-loops are skipped; the rank of nodes without out-edges is spread evenly
    over all nodes; ranks sum to 1.

    The dangling mass is carried by a virtual node: every dangling airport sends
    its whole rank to it and it sends 1/N to every airport.  Each step then reads
    the previous ranks exactly once (one join and one aggregate), so
    ``steps_per_check`` steps chain into one job; after each chain the ranks are
    checkpointed and the largest relative change is checked against ``tol``.  The
    virtual node delays the dangling mass by one step, which leaves the fixed
    point unchanged.
    """
    spark = df.sparkSession
    nodes = airport_nodes(df).cache()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, pagerank double")
    edges = route_edges(df).where(F.col("src") != F.col("dst"))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    real = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
    to_sink = nodes.join(out_w.withColumnRenamed("src", "airport"), "airport", "left_anti").select(
        F.col("airport").alias("src"), F.lit(_SINK).alias("dst"), F.lit(1.0).alias("p")
    )
    from_sink = nodes.select(F.lit(_SINK).alias("src"), F.col("airport").alias("dst"), F.lit(1.0 / n).alias("p"))
    probs = real.unionByName(to_sink).unionByName(from_sink).cache()
    probs = _edges_for_join(probs, probs.count())
    teleport = (1.0 - damping) / n

    def step(ranks: DataFrame) -> DataFrame:
        c = (
            ranks.join(probs, ranks.airport == probs.src)
            .groupBy(F.col("dst").alias("airport"))
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        rank = F.when(F.col("airport") == _SINK, F.col("c")).otherwise(F.lit(teleport) + F.lit(damping) * F.col("c"))
        return c.select("airport", rank.alias("rank"))

    with _adaptive_off(spark):
        return _pagerank_loop(spark, nodes, probs, to_sink, step, n, tol, max_iter, steps_per_check)


def _pagerank_loop(spark, nodes, probs, to_sink, step, n, tol, max_iter, steps_per_check) -> DataFrame:
    start = nodes.select("airport", F.lit(1.0 / n).alias("rank"))
    sink0 = start.join(to_sink.select(F.col("src").alias("airport")), "airport", "left_semi").agg(
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank")
    )
    ranks = start.unionByName(sink0.select(F.lit(_SINK).alias("airport"), "rank")).checkpoint(eager=True)
    done = 0
    while done < max_iter:
        new = ranks
        for _ in range(steps_per_check):
            new = step(new)
        new = new.checkpoint(eager=True)
        done += steps_per_check
        change = (
            new.join(ranks.withColumnRenamed("rank", "old"), "airport", "full")
            .where(F.col("airport") != _SINK)
            .agg(F.max(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))) / F.col("rank")))
            .first()[0]
        )
        ranks = new
        if change is not None and change < tol:
            break
    else:
        raise RuntimeError(f"ranks still change after {done} steps; allow more or a larger tolerance")
    real_ranks = ranks.where(F.col("airport") != _SINK)
    # Mass still in transit through the virtual node at the last step is spread back
    # proportionally, so the ranks sum to one.
    total = real_ranks.agg(F.sum("rank").alias("total"))
    return real_ranks.crossJoin(F.broadcast(total)).select(
        "airport", (F.col("rank") / F.col("total")).alias("pagerank")
    )


def connected_components(df: DataFrame, max_iter: int = 1000) -> DataFrame:
    """airport, component, size: undirected components labelled by their smallest airport.

    Minimum-label propagation: each step every airport takes the smallest label
    among itself and its neighbours, and flags whether it changed, in one
    aggregate; it stops when no label changes.
    """
    spark = df.sparkSession
    nodes = airport_nodes(df)
    routes = route_edges(df).where(F.col("src") != F.col("dst")).select("src", "dst")
    links = routes.unionByName(routes.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().cache()
    links = _edges_for_join(links, links.count())
    steps = _Steps(spark)
    labels = steps.keep(nodes.select("airport", F.col("airport").alias("component")))
    for _ in range(max_iter):
        offers = labels.join(links, labels.airport == links.src).select(
            F.col("dst").alias("airport"), F.col("component").alias("label"), F.lit(None).cast("string").alias("own")
        )
        own = labels.select("airport", F.col("component").alias("label"), F.col("component").alias("own"))
        new = (
            own.unionByName(offers)
            .groupBy("airport")
            .agg(F.min("label").alias("component"), F.max("own").alias("own"))
            .select("airport", "component", (F.col("component") != F.col("own")).alias("changed"))
        )
        new = steps.keep(new)
        changed = new.where(F.col("changed")).count()
        labels = new.select("airport", "component")
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components still change after {max_iter} steps; allow more")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("airport", "component", "size")


def hub_reachability(df: DataFrame, hub: str = "EDDF", max_hops: int = 10_000) -> DataFrame:
    """airport, hops: the fewest flights from ``hub`` to each reachable airport (hub itself 0).

    Breadth-first search over distinct directed routes: each hop joins the newly
    reached airports with the routes and keeps destinations not reached before.
    """
    spark = df.sparkSession
    shared_root(spark)
    links = route_edges(df).select("src", "dst").cache()
    links = _edges_for_join(links, links.count())
    reached = spark.createDataFrame([(hub, 0)], "airport string, hops int")
    frontier = reached
    for hop in range(1, max_hops + 1):
        nxt = (
            frontier.join(links, frontier.airport == links.src)
            .select(F.col("dst").alias("airport"))
            .distinct()
            .join(reached, "airport", "left_anti")
            .select("airport", F.lit(hop).alias("hops"))
        )
        nxt = nxt.checkpoint(eager=True) if hop % 3 == 0 else nxt.cache()
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        if hop % 3 == 0:
            reached = reached.checkpoint(eager=True)
        frontier = nxt
    else:
        raise RuntimeError(f"airports remain beyond {max_hops} hops; allow more")
    return reached


AIRPORT_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (
  SELECT adep_p AS a, ades_p AS b FROM flight_list WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL
  UNION SELECT ades_p, adep_p FROM flight_list WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL),
n AS (SELECT adep_p AS airport FROM flight_list WHERE adep_p IS NOT NULL
      UNION SELECT ades_p FROM flight_list WHERE ades_p IS NOT NULL),
r(airport, reach) AS (SELECT airport, airport FROM n
      UNION SELECT r.airport, e.b FROM r JOIN e ON e.a = r.reach),
c AS (SELECT airport, min(reach) AS component FROM r GROUP BY 1)
SELECT airport, component, count(*) OVER (PARTITION BY component) AS size FROM c
"""

HUB_REACHABILITY_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT adep_p AS a, ades_p AS b FROM flight_list
                     WHERE adep_p IS NOT NULL AND ades_p IS NOT NULL),
r(airport, hops) AS (SELECT 'EDDF', 0 UNION SELECT e.b, r.hops + 1 FROM r JOIN e ON e.a = r.airport WHERE r.hops < 64)
SELECT airport, CAST(min(hops) AS INT) AS hops FROM r GROUP BY 1
"""
