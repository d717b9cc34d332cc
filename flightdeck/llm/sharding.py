"""Consistent sharding with a lookup table that the shards fill in turns.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming the first slot of its order
that is still free, until no slot is left. So all shards own nearly the same
number of slots, and adding or removing a shard moves few others. The table's
size is a parameter and does not depend on the data: it is broadcast, and each
row finds its shard with one lookup of its key's slot.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.sources.tables import read_table

SHARDS = 64
TABLE_SIZE = 65_537


def _is_prime(n: int) -> bool:
    return n > 1 and all(n % d for d in range(2, int(n ** 0.5) + 1))


def slot_owners(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index of the shard that claimed it."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards need distinct names, and at least one")
    if not _is_prime(table_size) or table_size < len(shards):
        raise ValueError("the table size must be a prime number, not below the number of shards")
    place = [zlib.crc32(f"start {s}".encode()) % table_size for s in shards]
    step = [zlib.crc32(f"step {s}".encode()) % (table_size - 1) + 1 for s in shards]
    owners = [-1] * table_size
    free = table_size
    while free:
        for shard in range(min(len(shards), free)):
            while owners[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % table_size
            owners[place[shard]] = shard
            free -= 1
    return owners


def assign_shards(df: DataFrame, key: str, shards: list[str] | int = SHARDS,
                  table_size: int = TABLE_SIZE) -> DataFrame:
    """`df` with the columns slot (int) and shard (string), which replace any of these names, even the key.

    Equal keys go to the same shard; null is a key like any other. Every row
    stays, repeated ones too, and an empty table stays empty.
    """
    names = [f"shard-{i:04d}" for i in range(shards)] if isinstance(shards, int) else list(shards)
    owners = ",".join(map(str, slot_owners(names, table_size)))
    labels = F.array(*[F.lit(n) for n in names])
    table = df.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "_owner")) \
        .select("slot", F.get(labels, F.col("_owner").cast("int")).alias("shard"))
    kept = [df[c] for c in df.columns if c not in ("slot", "shard")]
    slot = F.pmod(F.xxhash64(df[key]), F.lit(table_size)).cast("int")
    placed = df.select(*kept, slot.alias("slot"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document by its id: doc_id, slot, shard."""
    return assign_shards(read_table(spark, sf_dir, "documents").select("doc_id"), "doc_id")
