"""Consistent sharding by a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the next free slot it likes best, until
the table is full: all shards get the same number of slots, give or take one,
and adding or removing a shard moves few slots besides its own. A row's key is
hashed to a slot, so placing it is one look-up in a small broadcast table.

The table has ``slots`` entries whatever the size of the data, and is filled
before the job starts. A null key hashes like any value and keeps one fixed
slot; equal keys share a shard; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` must be a prime above the number of shards."""
    if not 0 < len(set(shards)) == len(shards) < slots <= SLOTS or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("shard names must differ, and slots be a prime above their number and at most 65537")
    owner, filled = [-1] * slots, 0
    draws = [int.from_bytes(hashlib.sha256(name.encode()).digest(), "big") for name in shards]
    place = [draw % slots for draw in draws]
    step = [draw // slots % (slots - 1) + 1 for draw in draws]
    while filled < slots:
        for shard in range(min(len(shards), slots - filled)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + step[shard]) % slots
            owner[place[shard]] = shard
            filled += 1
    return owner


def place(df: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with columns slot and shard (an index into ``shards``); columns of these names are replaced."""
    packed = b"".join(owner.to_bytes(2, "big") for owner in fill_table(shards, slots))
    entry = F.substring(F.lit(bytearray(packed)), F.col("slot") * 2 + 1, F.lit(2))
    table = df.sparkSession.range(slots).select(F.col("id").cast("int").alias("slot")).withColumn("shard", F.conv(F.hex(entry), 16, 10).cast("int"))
    return df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).join(F.broadcast(table), "slot", "left")


def write_shards(placed: DataFrame, path: str, files_per_shard: int = 1) -> None:
    """Write placed rows as one folder of ``files_per_shard`` Parquet files for each shard."""
    spread = F.pmod(F.xxhash64("slot"), F.lit(files_per_shard))
    placed.repartition("shard", spread).write.partitionBy("shard").parquet(path)
