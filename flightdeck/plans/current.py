"""The current record of every flight leg: a stored table into which each delivery is merged.

The table has a folder per flight month. A delivery reads only the months that
it reports on, merges its lines into them and writes those months anew, in one
step. Readers take each month from the newest delivery that wrote it, so a
merge that stopped leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.columns import as_int, trim_spaces
from flightdeck.plans.staging import PARSED_FLIGHT_LINES_SQL
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.session import work_path
from flightdeck.sinks.deliveries import (
    DELIVERY, delivery_records, not_delivered, publish_delivery, published_deliveries, read_deliveries,
)
from flightdeck.sources.lines import fields_to_columns, with_fields
from flightdeck.sources.tables import read_flight_lines

MONTH = "flight_month"
_KEY = "leg_key"
_STORED = T.StructType(
    [T.StructField(_KEY, T.StringType()), T.StructField("landed_at", T.TimestampType()),
     T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in FLIGHT_COLUMNS]
    + [T.StructField("versions", T.LongType()), T.StructField(MONTH, T.StringType())])


def leg_key(df: DataFrame) -> Column:
    """What lines of the same leg have in common; a line with a blank part is a leg of its own.

    Leading zeros of the date and spaces around the codes do not count.
    """
    dates = [F.regexp_replace(df[c], r"\A0+(?=.)", "") for c in ("Year", "Month", "DayofMonth")]
    codes = [trim_spaces(c) for c in ("UniqueCarrier", "FlightNum", "Origin", "Dest")]
    parts = [F.when(trim_spaces(c) != "", c) for c in [*dates, *codes]]
    named = F.to_json(F.array(*parts))
    own = F.to_json(F.struct("file_name", "line_no"))
    return F.when(F.array_contains(F.transform(F.array(*parts), lambda p: p.isNull()), True), own).otherwise(named)


def flight_month() -> Column:
    """Folder of a record, such as 2006-03; 'other' if its date names no month."""
    year, month = as_int("Year"), as_int("Month")
    return F.when(year.between(1900, 2199) & month.between(1, 12),
                  F.format_string("%04d-%02d", year, month)).otherwise("other")


def newest_per_leg(records: DataFrame) -> DataFrame:
    """Of each leg the record that landed last, with the number of lines that reported it."""
    order = F.struct("landed_at", "file_name", "line_no")
    kept = F.struct(*[c for c in _STORED.fieldNames() if c not in (_KEY, MONTH, "versions")])
    return records.groupBy(MONTH, _KEY).agg(F.max_by(kept, order).alias("_kept"), F.sum("versions").alias("versions")) \
        .select(_KEY, "_kept.*", "versions", MONTH)


def _newest_folders(spark: SparkSession, path: str) -> list[str]:
    """For each month of the table, the month and the last delivery that wrote it; at most one row a month is gathered."""
    records = delivery_records(spark, path)
    if records is None:
        return []
    return [r[0] for r in records.select(F.explode("months").alias("m"), DELIVERY).groupBy("m")
            .agg(F.max(DELIVERY).alias("d")).select(F.concat_ws("/", "m", "d")).collect()]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The stored current records with their keys and months."""
    schema = T.StructType([*_STORED.fields, T.StructField(DELIVERY, T.StringType())])
    return read_deliveries(spark, path, schema, (MONTH,)) \
        .where(F.concat_ws("/", MONTH, DELIVERY).isin(_newest_folders(spark, path))).drop(DELIVERY)


def merge_delivery(lines: DataFrame, path: str) -> str | None:
    """Merges the landed files that the table at `path` does not know yet, and returns the delivery's name.

    `lines` has file_name, line_no, value and landed_at. Files may come in any
    order and any number of deliveries, also again; the table is the same.
    """
    spark = lines.sparkSession
    new = not_delivered(lines, path)
    parsed = with_fields(new).where(F.col("_kind") == "data") \
        .select("landed_at", "file_name", "line_no", *fields_to_columns(F.col("_fields")))
    fresh = parsed.select(leg_key(parsed).alias(_KEY), *parsed.columns, F.lit(1).cast("long").alias("versions"),
                          flight_month().alias(MONTH))
    months = [r[0] for r in fresh.select(MONTH).distinct().collect()]
    merged = fresh
    if published_deliveries(spark, path):
        merged = fresh.unionByName(read_current(spark, path).where(F.col(MONTH).isin(months)))
    files = new.select("file_name").distinct().withColumn("months", F.array(*[F.lit(m) for m in months]).cast("array<string>"))
    return publish_delivery(newest_per_leg(merged), files, path, (MONTH,))


def current_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest record of every leg in the landed files, merged in two deliveries."""
    lines = read_flight_lines(spark, data_dir)
    path = work_path(spark, "current-records")
    middle = lines.agg(F.percentile_approx(F.unix_micros("landed_at"), 0.5)).first()[0]
    for delivery in (lines.where(F.unix_micros("landed_at") <= F.lit(middle)), lines):
        merge_delivery(delivery, path)
    return read_current(spark, path).select("file_name", "line_no", *FLIGHT_COLUMNS, "versions")


CURRENT_FLIGHT_RECORDS_SQL = f"""
WITH p AS ({PARSED_FLIGHT_LINES_SQL}),
l AS (SELECT p.*, landed_at FROM p JOIN flight_lines USING (file_name, line_no)),
k AS (SELECT *, [regexp_replace(Year, '^0+(.)', '\\1'), regexp_replace(Month, '^0+(.)', '\\1'),
                 regexp_replace(DayofMonth, '^0+(.)', '\\1'), trim(UniqueCarrier), trim(FlightNum),
                 trim(Origin), trim(Dest)] AS leg FROM l),
o AS (SELECT *, CASE WHEN len(list_filter(leg, lambda x: coalesce(trim(x), '') = '')) > 0
                     THEN [file_name, CAST(line_no AS VARCHAR)] ELSE leg END AS own FROM k),
n AS (SELECT *, count(*) OVER (PARTITION BY own) AS versions,
             row_number() OVER (PARTITION BY own ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS place FROM o)
SELECT * EXCLUDE (landed_at, leg, own, place) FROM n WHERE place = 1
"""
