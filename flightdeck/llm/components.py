"""Connected components of a graph that is too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.session import reliable_checkpoint


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))


def component_labels(links: DataFrame) -> DataFrame:
    """node and label, the least node of its component, for links of two long columns a and b.

    In turns, every node links its larger neighbours to its least neighbour,
    then itself and its smaller neighbours to the least of them. Each
    component so becomes a star around its least node, after few rounds even
    for long chains. It goes on until nothing changes; rounds are written to the
    shared checkpoint folder.
    """
    edges = reliable_checkpoint(links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least_neighbour(large), "a")
        edges = reliable_checkpoint(small.select("a", F.col("least").alias("b")).union(
            small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())
        before = now
