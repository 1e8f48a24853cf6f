"""Consistent sharding through a lookup table that the shards fill in turns.

Each shard prefers the slots of a prime-sized table in its own order, and the shards take turns
claiming the first free slot in that order (Eisenbud et al., 2016). Their shares therefore differ
by at most one slot, and adding or removing a shard moves few of the other shards' slots.

The table depends on the shard names alone. Rows are placed by built-in functions: a hash of the
key, and a broadcast join on the slot.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537

# Bounds the broadcast, and leaves a hundred slots each for ten thousand shards.
MAX_TABLE_SIZE = 1 << 20


def make_shard_names(count: int) -> list[str]:
    """Shard names that stay the same when ``count`` changes."""
    return [f"shard-{number:05d}" for number in range(count)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot, whatever the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or not all(
        size % d for d in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(f"the table size must be a prime below {MAX_TABLE_SIZE:,}")
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"give between 1 and {size:,} distinct shard names")
    claimed: dict[int, str] = {}
    turns = cycle([(shard, _slot_permutation(shard, size)) for shard in sorted(shards)])
    for shard, wishes in islice(turns, size):
        claimed[next(slot for slot in wishes if slot not in claimed)] = shard
    return [claimed[slot] for slot in range(size)]


def assign_shards(
    rows: DataFrame, keys: Sequence[str], shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, without a shuffle.

    Rows with equal ``keys`` share a shard, and null is a key like any other.
    """
    names = sorted(shards)
    numbers = {name: str(number) for number, name in enumerate(names)}
    owners = F.split(
        F.lit(",".join(numbers[name] for name in build_lookup_table(names, size))), ","
    )
    slots = rows.sparkSession.range(0, 1, 1, 1).select(
        F.posexplode(owners).alias("slot", "owner")
    )
    table = slots.select(
        "slot", F.get(F.lit(names), F.col("owner").cast("int")).alias("shard")
    )
    slotted = rows.withColumn("slot", F.pmod(F.xxhash64(*keys), size).cast("int")).drop(
        "shard"
    )
    return slotted.join(F.broadcast(table), "slot", "left").select(
        slotted["*"], "shard"
    )


def write(placed: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write placed rows as Parquet, a folder per shard. A large shard is written by many tasks."""
    writer = placed.hint("rebalance", "shard").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("shard").parquet(path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Every slot once: any stride visits the whole of a table whose size is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    first = int.from_bytes(digest[:8], "big") % size
    stride = int.from_bytes(digest[8:16], "big") % (size - 1) + 1
    return ((first + turn * stride) % size for turn in range(size))
