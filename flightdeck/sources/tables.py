"""Readers for the staged Parquet tables.

Only the columns a job asks for are selected, so Parquet column pruning
reaches the scan and the bytes of unused columns are never read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from flightdeck.schema import FLIGHT_COLUMNS, require_columns
from flightdeck.sinks.deliveries import published_deliveries, read_deliveries

TABLE_NAMES = ("flights", "planes", "carriers", "airports", "flight_lines")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One staged table, `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def read_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged flight records with their 29 text columns, in file order."""
    path = table_path(data_dir, "flights")
    if published_deliveries(spark, path):
        return read_deliveries(spark, path, StructType([StructField(c, StringType()) for c in FLIGHT_COLUMNS]), ("Year",))
    # A table partitioned by Year would else hand that column over as a number.
    found = read_table(spark, data_dir, "flights").schema
    text = StructType([StructField(f.name, StringType()) if f.name == "Year" else f for f in found])
    df = spark.read.schema(text).parquet(path)
    require_columns(df, FLIGHT_COLUMNS, "flights")
    return df.select(*FLIGHT_COLUMNS)


@dataclass(frozen=True)
class FlightTables:
    """The fact table and its three lookups."""

    flights: DataFrame
    planes: DataFrame
    carriers: DataFrame
    airports: DataFrame


def read_flight_tables(spark: SparkSession, data_dir: str) -> FlightTables:
    return FlightTables(
        flights=read_flights(spark, data_dir),
        planes=read_table(spark, data_dir, "planes"),
        carriers=read_table(spark, data_dir, "carriers"),
        airports=read_table(spark, data_dir, "airports"),
    )


def read_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw landed lines: file_name, line_no, value, landed_at."""
    df = read_table(spark, data_dir, "flight_lines")
    require_columns(df, ["file_name", "line_no", "value", "landed_at"], "flight_lines")
    return df
