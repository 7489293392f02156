"""Placement of rows on shards through a permutation-filled lookup table."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime far above the number of shards keeps their shares within a percent.
SLOTS = 65537


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard, by its place in the list, that owns each slot.

    Every shard ranks all slots by a permutation drawn from its name.  Shards
    take turns claiming the free slot they rank highest, so each gets the same
    number of slots, give or take one.  When a shard joins or leaves, few slots
    change hands among the others.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shard names must be distinct, at least one and no more than the slots")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at, skip = [], []
    for name in shards:
        digest = hashlib.blake2b(name.encode(), digest_size=16).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        skip.append(int.from_bytes(digest[8:], "big") % (slots - 1) + 1)
    owner, claimed = [-1] * slots, 0
    while True:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owner[at[shard]] = shard
            claimed += 1
            if claimed == slots:
                return owner


def _slot_table(spark: SparkSession, shards: list[str], slots: int) -> DataFrame:
    owners = ",".join(map(str, lookup_table(shards, slots)))
    names = F.array(*map(F.lit, shards))
    return (spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner"))
            .select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard")))


def place(rows: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Add a ``shard`` column; an existing one of that name is replaced.

    All other columns stay as they are, whatever their names.  Equal keys share a shard.  Rows whose key is null are spread by the hash
    of all their columns.  The table has ``slots`` rows whatever the data, so it
    is broadcast and no row is shuffled.
    """
    hashed = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]))
    kept = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != "shard"])
    return (rows.select(kept.alias("row"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
            .join(F.broadcast(_slot_table(rows.sparkSession, shards, slots)), "slot").select("row.*", "shard"))
