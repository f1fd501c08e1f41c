"""Place documents in shards through a permutation-filled lookup table.

Each shard has its own order of preference over a prime number of slots; the shards take
turns, each claiming its next free slot, until all are taken. Shards get equal shares of
the slots to within one, and when a shard is added or removed most slots keep theirs. The
table has a fixed size whatever the data, so it is broadcast and a row is placed by one
hash and one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 65_537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The index of the shard that owns each slot; ``slots`` is a prime above ``len(shards)``."""
    if not shards or len(set(shards)) < len(shards) or slots <= len(shards):
        raise ValueError("shards must be distinct names, at least one and fewer than slots")
    if any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owners, left = [-1] * slots, slots
    while left:
        for shard in range(min(len(shards), left)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owners[at[shard]] = shard
            left -= 1
    return owners


def place_in_shards(rows: DataFrame, shards: list[str], key: Column | str = "doc_id",
                    slots: int = SLOTS) -> DataFrame:
    """``rows`` with two more columns, ``slot`` and ``shard``, by a hash of ``key``.

    Equal keys share a shard. Null keys count as one key more, repeated rows keep each their
    place, and an empty table stays empty. To split a key that holds a large share of all
    rows, pass a struct of it and another column. Columns of the input with the names
    ``slot`` or ``shard`` are replaced.
    """
    owners = F.posexplode(F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ","))
    names = F.array(*map(F.lit, shards))
    table = rows.sparkSession.range(1).select(owners.alias("slot", "owner")).select(
        F.col("slot").cast("long").alias("slot"), F.get(names, F.col("owner").cast("int")).alias("shard"))
    keyed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots))).drop("shard")
    return keyed.join(F.broadcast(table), "slot").select(
        *(c for c in rows.columns if c not in ("slot", "shard")), "slot", "shard")


def write_shards(rows: DataFrame, path: str, shards: list[str], key: Column | str = "doc_id") -> None:
    """Write ``rows`` as Parquet with one folder per shard; large shards get several files."""
    placed = place_in_shards(rows, shards, key)
    placed.hint("rebalance", "shard").drop("slot").write.partitionBy("shard").parquet(path)
