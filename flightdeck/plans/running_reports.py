"""The seven delay reports kept current as flight files are delivered.

What each delivery adds to the counts is stored, so a new delivery is reported
from its own lines alone. The current reports are sums over the stored counts,
which are small: a row per delivery and report key. A second table holds the
documents of the changed report rows. Each grows in single steps, so a run
that stopped at any moment is made good by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.operators.enrich import enrich_flights
from flightdeck.operators.reports import report_counts, report_label
from flightdeck.plans.reporting import ENRICHED_FLIGHTS_SQL, PUBLISHED_KEYS
from flightdeck.plans.staging import PARSED_FLIGHT_LINES_SQL
from flightdeck.session import work_path
from flightdeck.sinks.deliveries import delivery_records, not_delivered, publish_delivery, read_deliveries
from flightdeck.sinks.documents import bulk_actions, report_documents
from flightdeck.sources.lines import fields_to_columns, with_fields
from flightdeck.sources.tables import read_flight_lines, read_table

_LANDED = "landed_at"
_COUNTS = T.StructType([
    T.StructField(_LANDED, T.TimestampType()), T.StructField("report", T.StringType()),
    T.StructField("report_key", T.StringType()), T.StructField("late_flights", T.LongType()),
    T.StructField("total_flights", T.LongType())])


def _labelled(counts: DataFrame, *columns: str) -> DataFrame:
    """Report rows with the published key labels; rows without a late flight are not published."""
    return counts.where("late_flights > 0").select(
        *columns, "report", report_label(F.col("report"), F.col("report_key"), legacy_labels=True).alias("report_key"),
        "late_flights", "total_flights", (F.col("late_flights") / F.col("total_flights")).alias("ratio"))


def count_deliveries(lines: DataFrame, planes: DataFrame, carriers: DataFrame, airports: DataFrame, path: str) -> str | None:
    """Stores what the landings that the table at `path` does not know yet add to the report counts."""
    new = not_delivered(lines, path, _LANDED)
    flights = with_fields(new).where(F.col("_kind") == "data").select(_LANDED, *fields_to_columns(F.col("_fields")))
    counts = report_counts(enrich_flights(flights, planes, carriers, airports, keep=(_LANDED,)), per=(_LANDED,))
    return publish_delivery(counts.where(F.col("report_key").isNotNull()), new.select(_LANDED).distinct(), path)


def report_changes(spark: SparkSession, path: str) -> DataFrame:
    """For each landing the report rows that it changed, counted over it and all earlier ones."""
    so_far = Window.partitionBy("report", "report_key").orderBy(_LANDED)
    counts = read_deliveries(spark, path, _COUNTS)
    return _labelled(counts.withColumns({c: F.sum(c).over(so_far) for c in ("late_flights", "total_flights")}), _LANDED)


def publish_changes(spark: SparkSession, path: str, documents: str) -> str | None:
    """Writes the report rows that changed since the last call as bulk-load documents, with their current counts.

    A landing counts as published together with its documents. Each report has
    a folder of its own, and an index that loads the files in order of their
    deliveries ends with the current reports.
    """
    landed = delivery_records(spark, path)
    if landed is None:
        return None
    counts = read_deliveries(spark, path, _COUNTS)
    changed = not_delivered(counts, documents, _LANDED).select("report", "report_key").distinct()
    current = counts.join(changed, ["report", "report_key"], "left_semi").groupBy("report", "report_key") \
        .agg(F.sum("late_flights").alias("late_flights"), F.sum("total_flights").alias("total_flights"))
    actions = bulk_actions(report_documents(_labelled(current)))
    return publish_delivery(actions.select("index_name", F.concat_ws("\n", "action", "document").alias("value")),
                            not_delivered(landed.select(_LANDED), documents, _LANDED), documents, ("index_name",), "text")


def incremental_delay_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report rows that each landing changed; the landings come in two runs, of which the second repeats the first."""
    lines = read_flight_lines(spark, data_dir)
    lookups = [read_table(spark, data_dir, n) for n in ("planes", "carriers", "airports")]
    counts, documents = work_path(spark, "report-counts"), work_path(spark, "report-changes")
    middle = lines.agg(F.percentile_approx(F.unix_micros(_LANDED), 0.5)).first()[0]
    for landed in (lines.where(F.unix_micros(_LANDED) <= F.lit(middle)), lines):
        count_deliveries(landed, *lookups, counts)
        publish_changes(spark, counts, documents)
    return report_changes(spark, counts)


_CHANGES = "\nUNION ALL\n".join(
    f"""SELECT landed_at, '{name}' AS report, {label} AS report_key,
       (SELECT count(*) FILTER (WHERE TRY_CAST(e.ArrDelay AS DOUBLE) >= 15) FROM e
        WHERE {key} = tot.k AND e.landed_at <= tot.landed_at) AS late_flights,
       (SELECT count(*) FROM e WHERE {key} = tot.k AND e.landed_at <= tot.landed_at) AS total_flights
FROM (SELECT DISTINCT landed_at, {key} AS k FROM e) tot WHERE k IS NOT NULL""" for name, key, label in PUBLISHED_KEYS)

# Every changed row is counted anew over all lines landed until then.
INCREMENTAL_DELAY_REPORTS_SQL = f"""
WITH p AS ({PARSED_FLIGHT_LINES_SQL}),
flights AS (SELECT p.* EXCLUDE (file_name, line_no), landed_at FROM p JOIN flight_lines USING (file_name, line_no)),
e AS ({ENRICHED_FLIGHTS_SQL}),
r AS ({_CHANGES})
SELECT timezone('UTC', landed_at) AS landed_at, report, report_key, late_flights, total_flights,
       late_flights / total_flights AS ratio
FROM r WHERE late_flights > 0
"""
