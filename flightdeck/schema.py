"""Column lists of the on-time data set and its lookups.

Every input column is a nullable string, exactly as a header CSV reader hands
it over. The lists below fix the names and their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The 29 columns of an on-time flight record, in file order.
FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "CRSDepTime",
    "ArrTime", "CRSArrTime", "UniqueCarrier", "FlightNum", "TailNum",
    "ActualElapsedTime", "CRSElapsedTime", "AirTime", "ArrDelay", "DepDelay",
    "Origin", "Dest", "Distance", "TaxiIn", "TaxiOut", "Cancelled",
    "CancellationCode", "Diverted", "CarrierDelay", "WeatherDelay", "NASDelay",
    "SecurityDelay", "LateAircraftDelay",
]

# The header line of a flight file: the 29 names joined by commas.
FLIGHT_HEADER = ",".join(FLIGHT_COLUMNS)

# Aircraft attributes carried into enriched flights; the aircraft's own
# build year is renamed so it cannot clash with the flight's Year.
PLANE_ATTRIBUTES = ["manufacturer", "model", "aircraft_type", "engine_type"]
PLANE_YEAR = "plane_year"

# Airport attributes carried into enriched flights, once per role.
AIRPORT_ATTRIBUTES = ["airport", "city", "state", "lat", "long"]
ORIGIN_SUFFIX = "o"
DEST_SUFFIX = "d"

ENRICHED_COLUMNS = (
    FLIGHT_COLUMNS
    + PLANE_ATTRIBUTES
    + [PLANE_YEAR, "Description"]
    + [c + ORIGIN_SUFFIX for c in AIRPORT_ATTRIBUTES]
    + [c + DEST_SUFFIX for c in AIRPORT_ATTRIBUTES]
)

# Flight columns kept by the route-path export, in output order.
PATH_FLIGHT_COLUMNS = [
    "Year", "Month", "DayofMonth", "DepTime", "UniqueCarrier", "FlightNum",
    "TailNum", "ArrDelay", "Origin", "Dest",
]
ROUTE_PATH_COLUMNS = (
    PATH_FLIGHT_COLUMNS
    + ["Description"]
    + AIRPORT_ATTRIBUTES
    + PLANE_ATTRIBUTES
    + ["ruta", "pathorigin", "numrecords"]
)

FLIGHT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in FLIGHT_COLUMNS])

ROUTE_PATH_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in ROUTE_PATH_COLUMNS[:-2]]
    + [T.StructField("pathorigin", T.IntegerType(), True),
       T.StructField("numrecords", T.IntegerType(), True)]
)

PARSED_LINE_COLUMNS = ["file_name", "line_no"] + FLIGHT_COLUMNS


def require_columns(df: DataFrame, columns: list[str], table: str) -> None:
    """Fail early, with the missing names, when a table lacks needed columns."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
