"""The whole chain on delivered raw files: staging, the seven reports and the route-path export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.operators.enrich import enrich_flights
from flightdeck.operators.paths import route_paths
from flightdeck.operators.reports import all_reports
from flightdeck.plans.export import publish_reports
from flightdeck.plans.staging import stage_deliveries
from flightdeck.session import work_path
from flightdeck.sinks.files import write_csv
from flightdeck.sources.tables import read_flight_tables


def report_deliveries(spark: SparkSession, deliveries: list[str | list[str]], lookups: str, tables: str) -> DataFrame:
    """Stages each delivery of flight files, then reports on all flights under `tables` and exports their route paths.

    The reports are written as documents for the search index, with the
    legacy weekday labels, and the route paths as CSV, both into new work
    folders. Staging the files in other deliveries, in another order or again
    gives the same reports.
    """
    for files in deliveries:
        stage_deliveries(spark, files, lookups, tables)
    t = read_flight_tables(spark, tables)
    enriched = enrich_flights(t.flights, t.planes, t.carriers, t.airports)
    path = work_path(spark, "reports")
    all_reports(enriched, legacy_labels=True).write.parquet(path)
    reports = spark.read.parquet(path)
    publish_reports(reports, bulk_path=work_path(spark, "published-reports"))
    write_csv(route_paths(enriched), work_path(spark, "route-paths-csv"))
    return reports
