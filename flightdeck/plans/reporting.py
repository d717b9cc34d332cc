"""The analytics job: enrichment and the seven delay reports.

Each function takes a session and the folder holding the staged tables and
returns a DataFrame; nothing is collected. The SQL constants state the same
results in plain SQL over tables named flights, planes, carriers and airports
and serve as independent checks of the DataFrame code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightdeck.functions.columns import departure_hour, is_late, route_key, route_label
from flightdeck.operators import enrich as E
from flightdeck.operators.reports import all_reports, delay_report
from flightdeck.schema import ENRICHED_COLUMNS
from flightdeck.session import work_path
from flightdeck.sources.tables import read_flight_tables, read_flights


def enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_flight_tables(spark, data_dir)
    return E.enrich_flights(t.flights, t.planes, t.carriers, t.airports)


def flights_with_planes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose aircraft is registered, with its attributes (34 columns)."""
    t = read_flight_tables(spark, data_dir)
    return E.join_planes(t.flights, t.planes)


def flights_with_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft-matched flights with their carrier name (35 columns)."""
    t = read_flight_tables(spark, data_dir)
    return E.join_carriers(E.join_planes(t.flights, t.planes), t.carriers)


def flights_with_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aircraft- and carrier-matched flights with their origin airport (40 columns)."""
    t = read_flight_tables(spark, data_dir)
    df = E.join_carriers(E.join_planes(t.flights, t.planes), t.carriers)
    return E.join_airport(df, t.airports, "origin")


def write_enriched_flights(enriched_df: DataFrame, path: str,
                           mode: str = "errorifexists") -> None:
    """Stores the 45-column enriched table as Parquet for later reports."""
    enriched_df.write.mode(mode).parquet(path)


def enriched_flights_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the enriched table to a new folder and reads it back."""
    path = work_path(spark, "enriched-flights")
    write_enriched_flights(enriched(spark, data_dir), path)
    return spark.read.parquet(path).select(*ENRICHED_COLUMNS)


def late_flight_records(spark: SparkSession, data_dir: str, threshold: float = 15) -> DataFrame:
    """Flight records whose arrival delay is at least `threshold` minutes."""
    return read_flights(spark, data_dir).where(is_late("ArrDelay", threshold))


def flight_key_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departure-hour bucket, route key and route label of every flight record."""
    return read_flights(spark, data_dir).select(
        "Origin", "Dest", "DepTime",
        departure_hour("DepTime").alias("hour"),
        route_key("Origin", "Dest").alias("route_key"),
        route_label("Origin", "Dest").alias("ruta"),
    )


def yearly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share of enriched flights per flight year."""
    return delay_report(enriched(spark, data_dir), "year")


def monthly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per calendar month, with English month names."""
    return delay_report(enriched(spark, data_dir), "month")


def carrier_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per carrier name; codes sharing a name merge."""
    return delay_report(enriched(spark, data_dir), "carrier")


def weekday_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per day of week, with correct English day names."""
    return delay_report(enriched(spark, data_dir), "dayOfWeek")


def weekday_delay_legacy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday report with the legacy labels (days 2 and 4 swapped)."""
    return delay_report(enriched(spark, data_dir), "dayOfWeek", legacy_labels=True)


def hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per two-character hour of actual departure."""
    return delay_report(enriched(spark, data_dir), "time")


def route_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per directed route."""
    return delay_report(enriched(spark, data_dir), "OriDes")


def model_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival share per aircraft model, whatever the manufacturer."""
    return delay_report(enriched(spark, data_dir), "Modelo")


def delay_reports_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven labelled reports in one long table, from one scan and one shuffle."""
    return all_reports(enriched(spark, data_dir))


def delay_reports_every_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """All seven reports unlabelled, keeping null keys and groups without late flights."""
    return all_reports(enriched(spark, data_dir), keep_all_groups=True, labelled=False)


# ---------------------------------------------------------------------------
# SQL statements of the same results, used to check the DataFrame code.

ENRICHED_FLIGHTS_SQL = """
SELECT f.*, p.manufacturer, p.model, p.aircraft_type, p.engine_type, p.year AS plane_year,
       c.Description,
       o.airport AS airporto, o.city AS cityo, o.state AS stateo, o.lat AS lato, o.long AS longo,
       d.airport AS airportd, d.city AS cityd, d.state AS stated, d.lat AS latd, d.long AS longd
FROM flights f
JOIN planes p ON trim(f.TailNum) = trim(p.tailnum)
JOIN carriers c ON trim(f.UniqueCarrier) = trim(c.Code)
JOIN airports o ON trim(f.Origin) = trim(o.iata)
JOIN airports d ON trim(f.Dest) = trim(d.iata)
"""

FLIGHTS_WITH_PLANES_SQL = """
SELECT f.*, p.manufacturer, p.model, p.aircraft_type, p.engine_type, p.year AS plane_year
FROM flights f JOIN planes p ON trim(f.TailNum) = trim(p.tailnum)
"""

FLIGHTS_WITH_CARRIERS_SQL = """
SELECT f.*, p.manufacturer, p.model, p.aircraft_type, p.engine_type, p.year AS plane_year,
       c.Description
FROM flights f
JOIN planes p ON trim(f.TailNum) = trim(p.tailnum)
JOIN carriers c ON trim(f.UniqueCarrier) = trim(c.Code)
"""

FLIGHTS_WITH_ORIGIN_SQL = """
SELECT f.*, p.manufacturer, p.model, p.aircraft_type, p.engine_type, p.year AS plane_year,
       c.Description,
       o.airport AS airporto, o.city AS cityo, o.state AS stateo, o.lat AS lato, o.long AS longo
FROM flights f
JOIN planes p ON trim(f.TailNum) = trim(p.tailnum)
JOIN carriers c ON trim(f.UniqueCarrier) = trim(c.Code)
JOIN airports o ON trim(f.Origin) = trim(o.iata)
"""

LATE_FLIGHTS_SQL = """
SELECT * FROM flights WHERE TRY_CAST(ArrDelay AS DOUBLE) >= 15
"""

FLIGHT_KEYS_SQL = """
SELECT Origin, Dest, DepTime,
       CASE WHEN length(DepTime) = 0 THEN DepTime ELSE substr(lpad(DepTime, 4, '0'), 1, 2) END AS hour,
       trim(Origin) || '-' || trim(Dest) AS route_key,
       Origin || '✈' || Dest AS ruta
FROM flights
"""

# One report as two aggregates joined on the key: the join drops null keys
# and keys without a late flight.
_REPORT_SQL = """
WITH e AS ({enriched}),
k AS (SELECT {key} AS k, ArrDelay FROM e),
tot AS (SELECT k, count(*) AS n FROM k GROUP BY k),
late AS (SELECT k, count(*) AS n FROM k WHERE TRY_CAST(ArrDelay AS DOUBLE) >= 15 GROUP BY k)
SELECT {label} AS {f0}, late.n AS {f1}, tot.n AS {f2}, late.n / tot.n AS {f3}
FROM tot JOIN late ON tot.k = late.k
"""

_MONTH_LABEL = ("CASE tot.k WHEN '1' THEN 'January' WHEN '2' THEN 'February' WHEN '3' THEN 'March' "
                "WHEN '4' THEN 'April' WHEN '5' THEN 'May' WHEN '6' THEN 'June' WHEN '7' THEN 'July' "
                "WHEN '8' THEN 'August' WHEN '9' THEN 'September' WHEN '10' THEN 'October' "
                "WHEN '11' THEN 'November' WHEN '12' THEN 'December' ELSE tot.k END")
_WEEKDAY_LABEL = ("CASE tot.k WHEN '1' THEN 'Monday' WHEN '2' THEN 'Tuesday' WHEN '3' THEN 'Wednesday' "
                  "WHEN '4' THEN 'Thursday' WHEN '5' THEN 'Friday' WHEN '6' THEN 'Saturday' "
                  "WHEN '7' THEN 'Sunday' ELSE tot.k END")
_WEEKDAY_LEGACY_LABEL = ("CASE tot.k WHEN '1' THEN 'Monday' WHEN '2' THEN 'Thursday' "
                         "WHEN '3' THEN 'Wednesday' WHEN '4' THEN 'Tuesday' WHEN '5' THEN 'Friday' "
                         "WHEN '6' THEN 'Saturday' WHEN '7' THEN 'Sunday' ELSE tot.k END")
_HOUR_KEY = "CASE WHEN length(DepTime) = 0 THEN DepTime ELSE substr(lpad(DepTime, 4, '0'), 1, 2) END"
_ROUTE_KEY = "trim(Origin) || '-' || trim(Dest)"


def _report_sql(key: str, fields: list[str], label: str = "tot.k") -> str:
    return _REPORT_SQL.format(enriched=ENRICHED_FLIGHTS_SQL, key=key, label=label,
                              f0=fields[0], f1=fields[1], f2=fields[2], f3=fields[3])


DELAY_BY_YEAR_SQL = _report_sql("Year", ["FlightsYear", "DelayTotYear", "FlightTotYear", "YearRatio"])
DELAY_BY_MONTH_SQL = _report_sql(
    "Month", ["FlightsMonth", "DelayTotMonth", "FlightTotMonth", "MonthRatio"], _MONTH_LABEL)
DELAY_BY_CARRIER_SQL = _report_sql(
    "Description", ["FlightsCarrier", "DelayTotCarrier", "FlightTotCarrier", "RatioCarrier"])
DELAY_BY_WEEKDAY_SQL = _report_sql(
    "DayOfWeek", ["FlightsDayOfWeek", "DelayTotDayOfWeek", "FlightTotDayOfWeek", "RatioDayOfWeek"],
    _WEEKDAY_LABEL)
DELAY_BY_WEEKDAY_LEGACY_SQL = _report_sql(
    "DayOfWeek", ["FlightsDayOfWeek", "DelayTotDayOfWeek", "FlightTotDayOfWeek", "RatioDayOfWeek"],
    _WEEKDAY_LEGACY_LABEL)
DELAY_BY_HOUR_SQL = _report_sql(
    _HOUR_KEY, ["Time", "DelayTotDepTime", "FlightTotDepTime", "RatioDepTime"])
DELAY_BY_ROUTE_SQL = _report_sql(
    _ROUTE_KEY, ["Flights_OriDes", "DelayTotOriDes", "FlightTotOriDes", "RatioTotOriDes"])
DELAY_BY_MODEL_SQL = _report_sql(
    "model", ["FlightsModel", "DelayTotModel", "FlightTotModel", "RatioModel"])


def _long_sql(name: str, key: str, label: str, all_groups: bool) -> str:
    if all_groups:
        return (f"SELECT '{name}' AS report, {key} AS report_key, "
                "count(*) FILTER (WHERE TRY_CAST(ArrDelay AS DOUBLE) >= 15) AS late_flights, "
                f"count(*) AS total_flights FROM e GROUP BY {key}")
    return (f"SELECT '{name}' AS report, {label} AS report_key, late.n AS late_flights, "
            f"tot.n AS total_flights FROM "
            f"(SELECT {key} AS k, count(*) AS n FROM e GROUP BY {key}) tot JOIN "
            f"(SELECT {key} AS k, count(*) AS n FROM e WHERE TRY_CAST(ArrDelay AS DOUBLE) >= 15 "
            f"GROUP BY {key}) late ON tot.k = late.k")


def _report_keys(legacy: bool) -> list[tuple[str, str, str]]:
    """Name, key and label of each report."""
    return [
        ("year", "Year", "tot.k"), ("month", "Month", _MONTH_LABEL),
        ("carrier", "Description", "tot.k"),
        ("dayOfWeek", "DayOfWeek", _WEEKDAY_LEGACY_LABEL if legacy else _WEEKDAY_LABEL),
        ("time", _HOUR_KEY, "tot.k"), ("OriDes", _ROUTE_KEY, "tot.k"), ("Modelo", "model", "tot.k"),
    ]


PUBLISHED_KEYS = _report_keys(legacy=True)


def _all_reports_sql(all_groups: bool, legacy: bool = False, where: str = "") -> str:
    union = "\nUNION ALL\n".join(_long_sql(n, k, lab, all_groups) for n, k, lab in _report_keys(legacy))
    enriched_sql = ENRICHED_FLIGHTS_SQL + (f" WHERE {where}" if where else "")
    return (f"WITH e AS ({enriched_sql}), r AS ({union})\n"
            "SELECT report, report_key, late_flights, total_flights, "
            "late_flights / total_flights AS ratio FROM r")


DELAY_ALL_REPORTS_SQL = _all_reports_sql(all_groups=False)
DELAY_REPORTS_ALL_GROUPS_SQL = _all_reports_sql(all_groups=True)
PUBLISHED_REPORTS_SQL = _all_reports_sql(all_groups=False, legacy=True)
REPORTS_FOR_YEARS_2003_2008_SQL = _all_reports_sql(
    all_groups=False,
    where="(CASE WHEN regexp_full_match(f.Year, '[+-]?[0-9]+') THEN TRY_CAST(f.Year AS INTEGER) END) "
          "BETWEEN 2003 AND 2008")
