"""Approximate and sampled summaries: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) and quantiles
the Greenwald-Khanna summary (`percentile_approx`): both merge partial
summaries map-side, so each carrier's sketch is built in parallel however
many rows it has. The exact median keeps one counter per distinct value,
not per row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightdeck.functions.columns import as_number, route_key, trim_spaces
from flightdeck.operators.enrich import BROADCAST_ROW_LIMIT, sized_broadcast
from flightdeck.operators.flight_stats import UNKNOWN_TAILS
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.session import reliable_checkpoint


def distinct_routes_per_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct directed routes per trimmed carrier code."""
    rows = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), route_key().alias("route")) \
        .where(F.col("carrier").isNotNull() & F.col("route").isNotNull())
    return rows.groupBy("carrier").agg(
        F.approx_count_distinct("route", rsd).cast("double").alias("routes_estimate"))


def distinct_tails_per_carrier(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated fleet size per carrier: distinct reported tail numbers, unknown ones left out."""
    rows = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), trim_spaces("TailNum").alias("tail")) \
        .where(F.col("carrier").isNotNull() & F.col("tail").isNotNull() & ~F.col("tail").isin(UNKNOWN_TAILS))
    return rows.groupBy("carrier").agg(
        F.approx_count_distinct("tail", rsd).cast("double").alias("tails_estimate"))


def arrival_delay_quantiles(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """n and approximate 50th, 90th and 99th percentile arrival delay per carrier.

    The rank error of `percentile_approx` is at most n / accuracy.
    """
    d = as_number("ArrDelay")
    rows = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), d.alias("d")) \
        .where(F.col("d").isNotNull())
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("carrier", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def arrival_delay_median(flights: DataFrame) -> DataFrame:
    """Exact lower median arrival delay per carrier: the value at position ceil(n / 2).

    Values are first counted per (carrier, value); a cumulative count over
    that much smaller table finds the median without sorting raw rows.
    """
    d = as_number("ArrDelay")
    counts = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), d.alias("d")) \
        .where(F.col("d").isNotNull()).groupBy("carrier", "d").agg(F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("carrier").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum", F.sum("c").over(w)) \
        .withColumn("n", F.sum("c").over(Window.partitionBy("carrier")))
    at = cum.where(F.col("cum") >= F.ceil(F.col("n") / 2))
    return at.groupBy("carrier").agg(F.first("n").alias("n"), F.min("d").alias("median"))


def heavy_hitter_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least `share` of all flight records with a route, with their counts.

    One scan with map-side partial counts; the counts are exact, which is
    within any tolerance asked of an estimate. The per-route counts (one row
    per route) are checkpointed, so the total and the filter read them, not
    the flights, and only the total reaches the driver.
    """
    per = flights.select(route_key().alias("route")).where(F.col("route").isNotNull()) \
        .groupBy("route").agg(F.count(F.lit(1)).alias("n"))
    per = reliable_checkpoint(per)
    total = per.agg(F.sum("n")).first()[0] or 0
    return per.where(F.col("n") >= F.lit(total * share)) \
        .select("route", F.col("n").cast("double").alias("flights_estimate"))


def stratified_sample(flights: DataFrame, per_stratum: int = 200, seed: int = 7,
                      broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Exactly min(n, per_stratum) rows per trimmed carrier, uniformly without replacement.

    Each row draws a uniform key; a stratum's sample is its rows with the
    smallest keys. To avoid sorting a large stratum, only rows whose key lies
    below a per-stratum threshold become candidates: the threshold leaves
    several standard deviations of slack, so a stratum holds about
    `per_stratum` plus slack candidates however large it is. The candidates
    are checkpointed; a stratum that still falls short (rare) is drawn again
    from all of its rows, so the result is always exact.
    """
    keyed = flights.select(trim_spaces("UniqueCarrier").alias("carrier"), *FLIGHT_COLUMNS,
                           F.rand(seed).alias("_u"))
    sizes = keyed.groupBy("carrier").agg(F.count(F.lit(1)).alias("_n"))
    slack = per_stratum + 6 * math.sqrt(per_stratum) + 20
    thresholds = sized_broadcast(sizes.select(
        "carrier", "_n", F.least(F.lit(1.0), F.lit(slack) / F.col("_n")).alias("_p")), broadcast_rows)
    joined = keyed.join(thresholds, keyed["carrier"].eqNullSafe(thresholds["carrier"])) \
        .drop(thresholds["carrier"])
    w = Window.partitionBy("carrier").orderBy("_u")
    candidates = reliable_checkpoint(joined.where(F.col("_u") < F.col("_p")))
    ranked = candidates.withColumn("_r", F.row_number().over(w)) \
        .withColumn("_got", F.count(F.lit(1)).over(Window.partitionBy("carrier")))
    short = [r["carrier"] for r in ranked.where(
        F.col("_got") < F.least(F.col("_n"), F.lit(per_stratum))).select("carrier").distinct().collect()]
    out = ranked.where(F.col("_r") <= per_stratum)
    if short:
        is_short = F.col("carrier").isin([c for c in short if c is not None])
        if None in short:
            is_short = is_short | F.col("carrier").isNull()
        redo = joined.where(is_short).withColumn("_r", F.row_number().over(w)) \
            .where(F.col("_r") <= per_stratum)
        out = out.where(~F.coalesce(is_short, F.lit(False))).select("carrier", *FLIGHT_COLUMNS) \
            .unionByName(redo.select("carrier", *FLIGHT_COLUMNS))
    return out.select("carrier", *FLIGHT_COLUMNS)
