"""Approximate and sampled per-carrier and per-route summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators import sketches as K
from flightdeck.sources.tables import read_flights


def distinct_routes_per_carrier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct directed routes per carrier code (HyperLogLog)."""
    return K.distinct_routes_per_carrier(read_flights(spark, data_dir))


def distinct_tails_per_carrier_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated fleet size per carrier code from distinct tail numbers (HyperLogLog)."""
    return K.distinct_tails_per_carrier(read_flights(spark, data_dir))


def arrival_delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile arrival delay per carrier code."""
    return K.arrival_delay_quantiles(read_flights(spark, data_dir))


def arrival_delay_median_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median arrival delay per carrier code."""
    return K.arrival_delay_median(read_flights(spark, data_dir))


def heavy_hitter_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least one percent of all records, with their counts."""
    return K.heavy_hitter_routes(read_flights(spark, data_dir))


def stratified_sample_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A uniform sample of up to 200 records per carrier code, seeded."""
    return K.stratified_sample(read_flights(spark, data_dir))


ARRIVAL_DELAY_MEDIAN_BY_CARRIER_SQL = """
SELECT trim(UniqueCarrier) AS carrier, count(*) AS n,
       quantile_disc(TRY_CAST(ArrDelay AS DOUBLE), 0.5) AS median
FROM flights WHERE TRY_CAST(ArrDelay AS DOUBLE) IS NOT NULL GROUP BY 1
"""
