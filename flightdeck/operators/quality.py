"""Data-quality checks of flights and lookups.

They explain where enrichment loses or multiplies flights: keys that match
no lookup row, lookup keys listed more than once, and repeated flight rows.
Each check is one scan of the flights; lookup-side work is on the small
lookups only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import trim_spaces
from flightdeck.operators.enrich import BROADCAST_ROW_LIMIT, each_at_most, sized_broadcast
from flightdeck.schema import FLIGHT_COLUMNS
from flightdeck.session import reliable_checkpoint

# Hashes take eight bytes each, so more of them than of lookup rows can be broadcast.
REPEATED_HASHES_LIMIT = 4_000_000

# Each lookup role: (role name, flight key column, lookup name, lookup key column).
LOOKUP_ROLES = [
    ("plane", "TailNum", "planes", "tailnum"),
    ("carrier", "UniqueCarrier", "carriers", "Code"),
    ("origin", "Origin", "airports", "iata"),
    ("dest", "Dest", "airports", "iata"),
]


def _lookup_keys(lookups: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for role, _, table, key in LOOKUP_ROLES:
        parts.append(lookups[table].select(F.lit(role).alias("role"),
                                           trim_spaces(key).alias("key_value")))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.where(F.col("key_value").isNotNull()).distinct()


def enrichment_misses(flights: DataFrame, planes: DataFrame, carriers: DataFrame,
                      airports: DataFrame,
                      broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Per lookup role, the trimmed flight key values matching no lookup row and the rows they lose.

    Flight keys are first counted per (role, value) in one scan; only those
    counts meet the lookup keys, in an anti-join.
    """
    pairs = F.array(*[F.struct(F.lit(role).alias("role"), trim_spaces(col).alias("key_value"))
                      for role, col, _, _ in LOOKUP_ROLES])
    counted = flights.select(F.inline(pairs)).groupBy("role", "key_value") \
        .agg(F.count(F.lit(1)).alias("flight_rows"))
    keys = sized_broadcast(_lookup_keys({"planes": planes, "carriers": carriers,
                                         "airports": airports}), broadcast_rows)
    cond = (counted["role"] == keys["role"]) & (counted["key_value"] == keys["key_value"])
    return counted.join(keys, cond, "left_anti")


def _multiplicity(lookup: DataFrame, key: str, name: str) -> DataFrame:
    return lookup.select(trim_spaces(key).alias(name)).where(F.col(name).isNotNull()) \
        .groupBy(name).agg(F.count(F.lit(1)).alias(name + "_n"))


def enrichment_loss(flights: DataFrame, planes: DataFrame, carriers: DataFrame,
                    airports: DataFrame,
                    broadcast_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Rows before enrichment and after each lookup join, in join order.

    A flight matching p aircraft rows, c carrier rows, o origin rows and d
    destination rows yields p, p*c, p*c*o and p*c*o*d rows after the four
    joins. Multiplying per-key row counts gives every stage from one scan,
    without materialising the joined rows.
    """
    mp = _multiplicity(planes, "tailnum", "_p")
    mc = _multiplicity(carriers, "Code", "_c")
    ma = _multiplicity(airports, "iata", "_a")
    mo = ma.select(F.col("_a").alias("_o"), F.col("_a_n").alias("_o_n"))
    md = ma.select(F.col("_a").alias("_d"), F.col("_a_n").alias("_d_n"))
    if broadcast_rows is not None:
        small = each_at_most([mp, mc, ma], broadcast_rows)
        mp, mc = (F.broadcast(x) if ok else x for x, ok in zip((mp, mc), small))
        if small[2]:
            mo, md = F.broadcast(mo), F.broadcast(md)
    f = flights.select(trim_spaces("TailNum").alias("tp"), trim_spaces("UniqueCarrier").alias("tc"),
                       trim_spaces("Origin").alias("to"), trim_spaces("Dest").alias("td"))
    f = f.join(mp, f["tp"] == mp["_p"], "left").join(mc, f["tc"] == mc["_c"], "left") \
        .join(mo, f["to"] == mo["_o"], "left").join(md, f["td"] == md["_d"], "left")
    zero = F.lit(0).cast("long")
    p = F.coalesce("_p_n", zero)
    c = p * F.coalesce("_c_n", zero)
    o = c * F.coalesce("_o_n", zero)
    d = o * F.coalesce("_d_n", zero)
    totals = f.agg(F.count(F.lit(1)).alias("n0"), F.sum(p).alias("n1"), F.sum(c).alias("n2"),
                   F.sum(o).alias("n3"), F.sum(d).alias("n4"))
    stages = F.array(*[
        F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("step"),
                 F.coalesce(F.col(f"n{i}"), zero).alias("rows_after"))
        for i, name in enumerate(["flights", "planes", "carriers", "origin", "dest"])
    ])
    return totals.select(F.inline(stages))


def duplicate_flight_records(flights: DataFrame, broadcast_rows: int | None = REPEATED_HASHES_LIMIT) -> DataFrame:
    """Flight records occurring two or more times, identical in all 29 columns.

    A record whose hash comes once has no copy. So the hashes are counted first,
    and only records whose hash comes again are shuffled and compared whole.
    """
    record = F.xxhash64(*FLIGHT_COLUMNS)
    repeated = reliable_checkpoint(flights.groupBy(record.alias("_hash")).agg(F.count(F.lit(1)).alias("_n"))
                                   .where("_n >= 2").select("_hash"))
    return flights.withColumn("_record", record) \
        .join(sized_broadcast(repeated, broadcast_rows), F.col("_record") == F.col("_hash"), "left_semi") \
        .groupBy(*FLIGHT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def lookup_duplicate_keys(lookups: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Trimmed lookup keys held by two or more rows, with how many distinct rows hold them.

    `lookups` maps a lookup name to its table and key column. Exact row
    copies are first collapsed with their counts, so both figures come from
    one aggregate over the distinct rows.
    """
    out = None
    for name, (df, key) in lookups.items():
        rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = rows.groupBy(trim_spaces(key).alias("key_value")).agg(
            F.sum("_n").alias("key_rows"), F.count(F.lit(1)).alias("distinct_rows"))
        part = per_key.where(F.col("key_rows") >= 2).select(
            F.lit(name).alias("lookup"), "key_value", "key_rows", "distinct_rows")
        out = part if out is None else out.unionByName(part)
    return out
