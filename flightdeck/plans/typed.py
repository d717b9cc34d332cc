"""The typed flight table: numbers, dates and full local times instead of text."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.columns import date_of, trim_spaces
from flightdeck.plans.staging import write_flights_by_year
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.session import work_path
from flightdeck.sources.tables import read_flights

log = logging.getLogger(__name__)

TEXT_COLUMNS = ("UniqueCarrier", "TailNum", "Origin", "Dest", "CancellationCode")
# Each date or time with the columns that it needs.
MOMENTS = {
    "flight_date": ("Year", "Month", "DayofMonth"),
    "sched_dep": ("Year", "Month", "DayofMonth", "CRSDepTime"),
    "dep": ("Year", "Month", "DayofMonth", "CRSDepTime", "DepDelay"),
    "sched_arr": ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSElapsedTime", "CRSArrTime"),
    "arr": ("Year", "Month", "DayofMonth", "CRSDepTime", "CRSElapsedTime", "CRSArrTime", "ArrDelay"),
}
TYPED_FLIGHT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType() if c in TEXT_COLUMNS else T.IntegerType()) for c in FLIGHT_COLUMNS]
    + [T.StructField(c, T.DateType() if c == "flight_date" else T.TimestampNTZType()) for c in MOMENTS])
_DAY = 1440


def _present(c: str) -> Column:
    """The text of a value without spaces at both ends; null if it is missing, which NA says as well."""
    text = trim_spaces(c)
    return F.when(~text.isin("", "NA"), text)


def _whole_number(c: str) -> Column:
    return F.when(F.col(c).rlike(r"\A-?[0-9]+\z"), F.col(c).try_cast("int"))


def _clock(c: str) -> Column:
    """Minutes after midnight of an hhmm number from 0 to 2400."""
    v = F.col(c)
    return F.when(v.between(0, 2400) & (v % 100 < 60), F.floor(v / 100) * 60 + v % 100)


def _moment(minutes: Column) -> Column:
    """The local time so many minutes after the midnight that begins the flight date."""
    days = F.floor(minutes / _DAY).cast("int")
    return F.col("flight_date").cast("timestamp_ntz") \
        + F.make_dt_interval(days, F.lit(0), F.pmod(minutes, F.lit(_DAY)).cast("int"))


def typed_flights(flights: DataFrame) -> DataFrame:
    """Flight records with whole numbers, the flight date and four local times.

    Missing and unreadable values are null. A flight arrives at the moment
    nearest to its departure plus its scheduled duration at which the clock of
    its destination shows the scheduled arrival, so flights past midnight and
    across time zones land on the right day.
    """
    typed = flights.select(*[(_present(c) if c in TEXT_COLUMNS else _whole_number(c)).alias(c) for c in FLIGHT_COLUMNS])
    date = F.when(F.col("Year").between(1, 9999), date_of(F.col("Year"), F.col("Month"), F.col("DayofMonth")))
    departs = _clock("CRSDepTime")
    expected = departs + F.col("CRSElapsedTime").cast("long")
    ahead = F.pmod(_clock("CRSArrTime") - expected, F.lit(_DAY))
    # Half a day ahead is as near as half a day back; the earlier moment counts.
    arrives = expected + F.when(ahead < _DAY // 2, ahead).otherwise(ahead - _DAY)
    return typed.withColumn("flight_date", date).select(
        *FLIGHT_COLUMNS, "flight_date",
        _moment(departs).alias("sched_dep"), _moment(departs + F.col("DepDelay")).alias("dep"),
        _moment(arrives).alias("sched_arr"), _moment(arrives + F.col("ArrDelay")).alias("arr"))


@dataclass(frozen=True)
class TypingReport:
    """Where the typed table is, and how many values of each column could not be read."""

    path: str
    unreadable: dict[str, int]


def _counts(seen: Observation) -> dict[str, int]:
    try:
        return seen.get
    except Py4JJavaError:
        # Spark drops the counts together with a plan that proves to give no rows.
        return {}


def write_typed_flights(flights: DataFrame, path: str) -> TypingReport:
    """Writes the typed table partitioned by Year, and counts the values that could not be read.

    A value that is missing or NA does not count as unreadable, nor does a
    date or time that lacks a value it needs. The counts are taken during the
    write: of the texts that are there and of the values that came of them.
    """
    given, read = Observation("given_texts"), Observation("read_values")
    needs = {c: (c,) for c in FLIGHT_COLUMNS} | MOMENTS
    texts = [F.count_if(F.forall(F.array(*[_present(n) for n in names]), lambda x: x.isNotNull())).alias(c)
             for c, names in needs.items()]
    values = [F.count(c).alias(c) for c in needs]
    write_flights_by_year(typed_flights(flights.observe(given, *texts)).observe(read, *values), path)
    there, came = _counts(given), _counts(read)
    return TypingReport(path, {c: there.get(c, 0) - came.get(c, 0) for c in needs})


def read_typed_flights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TYPED_FLIGHT_SCHEMA).parquet(path).select(*TYPED_FLIGHT_SCHEMA.fieldNames())


def typed_flight_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the typed flight table, logs what could not be read and reads the table back."""
    report = write_typed_flights(read_flights(spark, data_dir), work_path(spark, "typed-flights"))
    log.info("typed flights at %s; values that could not be read: %s", report.path,
             {c: n for c, n in report.unreadable.items() if n})
    return read_typed_flights(spark, report.path)


def _typed_sql(c: str) -> str:
    if c in TEXT_COLUMNS:
        return f"CASE WHEN trim({c}) NOT IN ('', 'NA') THEN trim({c}) END AS {c}"
    return f"CASE WHEN regexp_full_match({c}, '-?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END AS {c}"


def _clock_sql(c: str) -> str:
    return f"CASE WHEN {c} BETWEEN 0 AND 2400 AND {c} % 100 < 60 THEN {c} // 100 * 60 + {c} % 100 END"


# The scheduled arrival is looked for among the days around the expected one.
TYPED_FLIGHT_TABLE_SQL = f"""
WITH t AS (SELECT {", ".join(_typed_sql(c) for c in FLIGHT_COLUMNS)} FROM flights),
d AS (SELECT row_number() OVER () AS id, *,
             CASE WHEN Month BETWEEN 1 AND 12 AND DayofMonth BETWEEN 1 AND 31 AND Year BETWEEN 1 AND 9999
                  THEN try_strptime(printf('%04d-%02d-%02d', Year, Month, DayofMonth), '%Y-%m-%d')::DATE END AS flight_date,
             {_clock_sql("CRSDepTime")} AS departs, {_clock_sql("CRSArrTime")} AS clock FROM t),
s AS (SELECT *, flight_date::TIMESTAMP + to_minutes(departs) AS sched_dep FROM d),
e AS (SELECT id, sched_dep + to_minutes(CRSElapsedTime) AS expected,
             date_trunc('day', expected) + to_minutes(clock) + to_days(unnest([-2, -1, 0, 1])) AS moment FROM s),
a AS (SELECT id, arg_min(moment, (abs(epoch(moment) - epoch(expected)), moment)) AS sched_arr
      FROM e WHERE moment IS NOT NULL GROUP BY id)
SELECT {", ".join(FLIGHT_COLUMNS)}, flight_date, sched_dep, sched_dep + to_minutes(DepDelay) AS dep,
       sched_arr, sched_arr + to_minutes(ArrDelay) AS arr
FROM s LEFT JOIN a USING (id)
"""
