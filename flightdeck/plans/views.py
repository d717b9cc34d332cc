"""Named views over the staged tables, so analysts can query them in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.functions.columns import DECIMAL_TEXT
from flightdeck.operators.enrich import enrich_flights
from flightdeck.sources.tables import read_flight_tables

# An analyst's query over the registered views: the carrier delay report,
# written as plain SQL against the enriched view.
_LATE = f"coalesce(CASE WHEN ArrDelay RLIKE r'{DECIMAL_TEXT}' THEN try_cast(ArrDelay AS DOUBLE) END >= 15, false)"
CARRIER_DELAY_OVER_VIEWS = f"""
SELECT Description AS FlightsCarrier,
       count_if({_LATE}) AS DelayTotCarrier,
       count(*) AS FlightTotCarrier,
       count_if({_LATE}) / count(*) AS RatioCarrier
FROM flights_full
GROUP BY Description
HAVING Description IS NOT NULL AND count_if({_LATE}) > 0
"""


def register_views(spark: SparkSession, data_dir: str, prefix: str = "") -> list[str]:
    """Registers flights, planes, carriers, airports and the enriched flights_full as temp views.

    Returns the view names. Views are lazy: a query reads only the columns
    and rows it needs, and enrichment runs only when flights_full is used.
    """
    t = read_flight_tables(spark, data_dir)
    views = {"flights": t.flights, "planes": t.planes, "carriers": t.carriers,
             "airports": t.airports,
             "flights_full": enrich_flights(t.flights, t.planes, t.carriers, t.airports)}
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]


def carrier_delay_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the views and runs an analyst's SQL over them."""
    register_views(spark, data_dir)
    return spark.sql(CARRIER_DELAY_OVER_VIEWS)
