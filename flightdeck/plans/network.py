"""Route-network queries: airport importance, connectivity, reach and degree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import graph as G
from flightdeck.operators.flight_stats import route_edges
from flightdeck.sources.tables import read_flights


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of airports over flown legs weighted by flight counts."""
    return G.pagerank(route_edges(read_flights(spark, data_dir)))


def airport_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports grouped into networks linked by any flown route, direction ignored."""
    return G.connected_components(route_edges(read_flights(spark, data_dir), keep_loops=True))


def hops_from_hub(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Fewest legs from the busiest departure airport (or `source`) to each reachable airport."""
    return G.hops_from(route_edges(read_flights(spark, data_dir)), source)
