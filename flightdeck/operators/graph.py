"""The route network as a graph: PageRank, connected components and hop distances.

Vertices are airport codes and edges are flown legs, aggregated per directed
pair first, so every iteration works on at most one row per route rather
than per flight. Each iteration is a join of the edges with the current
per-airport values and a grouped aggregate; its result is checkpointed to
the session's shared checkpoint folder, which cuts the growing lineage and
lets a job survive lost executors without recomputing earlier iterations.
The only values brought to the driver are per-iteration scalars (a change
count or a total), never the vertices or edges themselves.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.operators.enrich import BROADCAST_ROW_LIMIT
from flightdeck.session import reliable_checkpoint


def _checkpoint(df: DataFrame) -> DataFrame:
    return reliable_checkpoint(df)


def vertices(edges: DataFrame) -> DataFrame:
    """Every airport that appears in an edge, once."""
    return edges.select(F.col("src").alias("airport")).union(
        edges.select(F.col("dst").alias("airport"))).distinct()


def pagerank(edges: DataFrame, damping: float = 0.85, rel_tol: float = 1e-6) -> DataFrame:
    """PageRank of weighted directed edges (src, dst, legs); scores sum to 1.

    A vertex without outgoing edges spreads its score evenly over all
    vertices. Power iteration stops once the summed absolute change of all
    scores is below `rel_tol` times the smallest possible score,
    (1 - damping) / N; the remaining error of every score is then far below
    `rel_tol * 10` relative.
    """
    out_w = edges.groupBy("src").agg(F.sum("legs").alias("_w"))
    wedges = _checkpoint(edges.join(out_w, "src").select(
        "src", "dst", (F.col("legs") / F.col("_w")).alias("p")))
    nodes = vertices(edges).join(out_w.select(F.col("src").alias("airport"), F.lit(False).alias("_has_out")),
                                 "airport", "left") \
        .select("airport", F.col("_has_out").isNull().alias("sink"))
    nodes = _checkpoint(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("airport", F.lit(None).cast("double").alias("rank_score"))
    tol = rel_tol * (1.0 - damping) / n
    small = n <= BROADCAST_ROW_LIMIT
    ranks = _checkpoint(nodes.select("airport", "sink", F.lit(1.0 / n).alias("rank")))
    dangling = ranks.where("sink").agg(F.sum("rank")).first()[0] or 0.0
    change = float("inf")
    while True:
        base = (1.0 - damping) / n + damping * dangling / n
        r = ranks.select(F.col("airport").alias("src"), "rank")
        r = F.broadcast(r) if small else r
        contrib = wedges.join(r, "src").groupBy(F.col("dst").alias("airport")) \
            .agg(F.sum(F.col("p") * F.col("rank")).alias("c"))
        new = ranks.join(contrib, "airport", "left").select(
            "airport", "sink", F.col("rank").alias("old"),
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"))
        new = _checkpoint(new)
        stats = new.agg(F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
                        F.sum(F.when(F.col("sink"), F.col("rank")).otherwise(0.0)).alias("dangling")
                        ).first()
        ranks, dangling = new.drop("old"), stats["dangling"]
        # Each round shrinks the change, until nothing but rounding is left of it.
        if stats["delta"] < tol or stats["delta"] >= change:
            break
        change = stats["delta"]
    return ranks.select("airport", F.col("rank").alias("rank_score"))


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components: airport, component (its smallest code), component_size.

    Label propagation: every vertex repeatedly takes the smallest label among
    itself and its neighbours; it stops when no label changes.
    """
    links = _checkpoint(_undirected(edges))
    labels = _checkpoint(vertices(edges).select("airport", F.col("airport").alias("label")))
    small = labels.count() <= BROADCAST_ROW_LIMIT
    while True:
        current = labels.select(F.col("airport").alias("src"), "label")
        offered = links.join(F.broadcast(current) if small else current, "src") \
            .groupBy(F.col("dst").alias("airport")).agg(F.min("label").alias("offer"))
        new = labels.join(offered, "airport", "left").select(
            "airport", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"))
        new = _checkpoint(new)
        changed = new.join(labels.withColumnRenamed("label", "old"), "airport") \
            .where(F.col("label") != F.col("old")).count()
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("airport", F.col("label").alias("component"),
                                              "component_size")


def busiest_origin(edges: DataFrame) -> DataFrame:
    """One row: the airport with the most outgoing legs, ties to the smallest code."""
    return edges.groupBy(F.col("src").alias("airport")).agg(F.sum("legs").alias("legs")) \
        .orderBy(F.col("legs").desc(), F.col("airport").asc()).limit(1).select("airport")


def hops_from(edges: DataFrame, source: DataFrame | str | None = None) -> DataFrame:
    """Fewest directed legs from the source to every reachable airport (breadth-first).

    `source` is an airport code, a one-row DataFrame of `airport`, or None for
    the busiest departure airport.
    """
    if source is None:
        source = busiest_origin(edges)
    elif isinstance(source, str):
        source = edges.sparkSession.createDataFrame([(source,)], "airport string")
    links = _checkpoint(edges.select("src", "dst").distinct())
    visited = _checkpoint(source.select("airport", F.lit(0).alias("hops")))
    frontier = visited
    for step in count(1):
        reached = links.join(frontier.select(F.col("airport").alias("src")), "src") \
            .select(F.col("dst").alias("airport")).distinct() \
            .join(visited.select("airport"), "airport", "left_anti")
        frontier = _checkpoint(reached.select("airport", F.lit(step).alias("hops")))
        if frontier.isEmpty():
            break
        visited = _checkpoint(visited.union(frontier))
    return visited
