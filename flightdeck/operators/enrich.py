"""Star enrichment: flights joined to aircraft, carrier and both airports.

Each lookup is an inner equi-join on keys with spaces trimmed at both ends,
case-sensitive. A flight missing any lookup row is dropped; a key listed twice
in a lookup multiplies the flight, exactly as a relational inner join does.

Scale: the lookups are dimension tables (aircraft registry, carrier list,
airport list). Each is broadcast only after its row count is checked against
a bound, so the flight table is never shuffled for enrichment and a hub
airport holding a third of all flights causes no skewed partition. A lookup
above the bound falls back to a shuffled join, where adaptive execution splits
skewed partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightdeck.functions.columns import trim_spaces
from flightdeck.schema import (
    AIRPORT_ATTRIBUTES, DEST_SUFFIX, ENRICHED_COLUMNS, FLIGHT_COLUMNS,
    ORIGIN_SUFFIX, PLANE_ATTRIBUTES, PLANE_YEAR, require_columns,
)

# A lookup is broadcast to every task only when it has at most this many
# rows and its columns hold at most this many bytes; both are checked before
# each join, so the broadcast stays well below driver and executor memory.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 256 * 1024 * 1024

PLANE_KEY = "_plane_key"
CARRIER_KEY = "_carrier_key"
AIRPORT_KEY = "_airport_key"


def _row_bytes(df: DataFrame) -> Column:
    """Bytes a row's values take: string lengths in bytes, eight for any other value."""
    sizes = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType)
             else F.lit(8) for f in df.schema.fields]
    return sum(sizes, F.lit(0)).cast("long")


def each_at_most(dfs: list[DataFrame], max_rows: int,
                 max_bytes: int = BROADCAST_BYTE_LIMIT) -> list[bool]:
    """For each DataFrame, whether it holds at most `max_rows` rows and `max_bytes` bytes.

    One job counts and measures them all in parallel; only its sums are gathered.
    """
    tagged = None
    for i, df in enumerate(dfs):
        part = df.select(F.lit(i).alias("_side"), _row_bytes(df).alias("_bytes"))
        tagged = part if tagged is None else tagged.unionByName(part)
    stats = {r["_side"]: (r["n"], r["b"]) for r in tagged.groupBy("_side").agg(
        F.count(F.lit(1)).alias("n"), F.sum("_bytes").alias("b")).collect()}
    return [stats.get(i, (0, 0))[0] <= max_rows and (stats.get(i, (0, 0))[1] or 0) <= max_bytes
            for i in range(len(dfs))]


def has_at_most(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when `df` holds at most `max_rows` rows and `max_bytes` bytes of values."""
    return each_at_most([df], max_rows, max_bytes)[0]


def sized_broadcast(df: DataFrame, max_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """`df` marked for broadcast when its size is proven small, else unchanged."""
    if max_rows is not None and has_at_most(df, max_rows):
        return F.broadcast(df)
    return df


def plane_lookup(planes: DataFrame) -> DataFrame:
    """Aircraft attributes keyed by trimmed tail number; build year renamed."""
    require_columns(planes, ["tailnum", *PLANE_ATTRIBUTES, "year"], "planes")
    return planes.select(
        trim_spaces("tailnum").alias(PLANE_KEY),
        *PLANE_ATTRIBUTES,
        F.col("year").alias(PLANE_YEAR),
    ).where(F.col(PLANE_KEY).isNotNull())


def carrier_lookup(carriers: DataFrame) -> DataFrame:
    require_columns(carriers, ["Code", "Description"], "carriers")
    return carriers.select(trim_spaces("Code").alias(CARRIER_KEY), "Description") \
        .where(F.col(CARRIER_KEY).isNotNull())


def airport_lookup(airports: DataFrame, suffix: str) -> DataFrame:
    """Airport attributes keyed by trimmed code, renamed for one role."""
    require_columns(airports, ["iata", *AIRPORT_ATTRIBUTES], "airports")
    return airports.select(
        trim_spaces("iata").alias(AIRPORT_KEY + suffix),
        *[F.col(c).alias(c + suffix) for c in AIRPORT_ATTRIBUTES],
    ).where(F.col(AIRPORT_KEY + suffix).isNotNull())


def join_lookup(left: DataFrame, lookup: DataFrame, fact_key: str, lookup_key: str) -> DataFrame:
    """Inner join on the trimmed `fact_key`; the lookup's own key is dropped."""
    joined = left.join(lookup, trim_spaces(left[fact_key]) == lookup[lookup_key], "inner")
    return joined.drop(lookup_key)


def join_planes(flights: DataFrame, planes: DataFrame,
                broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Flights with their aircraft: 29 flight columns and 5 aircraft columns."""
    lookup = sized_broadcast(plane_lookup(planes), broadcast_rows)
    out = join_lookup(flights.select(*FLIGHT_COLUMNS), lookup, "TailNum", PLANE_KEY)
    return out.select(*FLIGHT_COLUMNS, *PLANE_ATTRIBUTES, PLANE_YEAR)


def join_carriers(df: DataFrame, carriers: DataFrame,
                  broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Appends the carrier name; rows whose code is not listed drop."""
    lookup = sized_broadcast(carrier_lookup(carriers), broadcast_rows)
    return join_lookup(df, lookup, "UniqueCarrier", CARRIER_KEY)


def join_airport(df: DataFrame, airports: DataFrame, role: str,
                 broadcast_rows: int | None = BROADCAST_ROW_LIMIT,
                 lookup: DataFrame | None = None) -> DataFrame:
    """Appends one airport role: role 'origin' matches Origin, 'dest' matches Dest."""
    suffix, fact_key = {"origin": (ORIGIN_SUFFIX, "Origin"), "dest": (DEST_SUFFIX, "Dest")}[role]
    if lookup is None:
        lookup = sized_broadcast(airport_lookup(airports, suffix), broadcast_rows)
    return join_lookup(df, lookup, fact_key, AIRPORT_KEY + suffix)


def enrich_flights(flights: DataFrame, planes: DataFrame, carriers: DataFrame,
                   airports: DataFrame,
                   broadcast_rows: int | None = BROADCAST_ROW_LIMIT, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 45-column enriched flight table, followed by the further flight columns named in `keep`.

    Joins run in a fixed order (aircraft, carrier, origin, destination); with
    inner joins the order does not change the rows, only the plan.
    """
    plane_l, carrier_l = plane_lookup(planes), carrier_lookup(carriers)
    origin = airport_lookup(airports, ORIGIN_SUFFIX)
    dest = airport_lookup(airports, DEST_SUFFIX)
    if broadcast_rows is not None:
        small = each_at_most([plane_l, carrier_l, origin], broadcast_rows)
        plane_l, carrier_l = (F.broadcast(x) if ok else x for x, ok in zip((plane_l, carrier_l), small))
        if small[2]:
            origin, dest = F.broadcast(origin), F.broadcast(dest)
    df = join_lookup(flights.select(*FLIGHT_COLUMNS, *keep), plane_l, "TailNum", PLANE_KEY)
    df = join_lookup(df, carrier_l, "UniqueCarrier", CARRIER_KEY)
    df = join_airport(df, airports, "origin", lookup=origin)
    df = join_airport(df, airports, "dest", lookup=dest)
    return df.select(*ENRICHED_COLUMNS, *keep)

