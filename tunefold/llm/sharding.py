"""Shard placement by a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table of prime size.  The
shards take turns, each claiming its most preferred free slot, until the table is full.
Slots are spread evenly, and when a shard joins or leaves only few slots change hands.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime number of slots; at most a hundredth as many shards keeps shares within about a hundredth.
SLOTS = 65_537


def lookup_table(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The shard index that owns each slot.

    ``slots`` must be prime, so that every step size visits all slots.  The order in
    which shards are listed does not matter; names must be distinct.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("needs between one and as many shards as slots, all with distinct names")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    turn = sorted(range(len(shards)), key=lambda i: shards[i])
    digests = [hashlib.sha256(shards[i].encode()).digest() for i in turn]
    place = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    free = slots
    while free:
        for k, shard in enumerate(turn):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + step[k]) % slots
            owner[place[k]] = shard
            free -= 1
            if not free:
                break
    return np.array(owner, dtype=np.int32)


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = SLOTS,
                  spread_nulls_by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, by the hash of its key.

    The lookup table is broadcast; its size is fixed by ``slots``, whatever the input.
    Equal keys share a shard.  Rows with a null key are placed by the columns of
    ``spread_nulls_by``, so that many of them do not fill one shard; without such columns
    they all share one.  Input columns named ``slot`` or ``shard`` are replaced.
    """
    spark: SparkSession = rows.sparkSession
    owner = lookup_table(shards, slots)
    table = spark.createDataFrame([(i, shards[s]) for i, s in enumerate(owner.tolist())], "slot int, shard string")
    hashed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key)))
    hashed = hashed.otherwise(F.xxhash64(*[F.col(c) for c in spread_nulls_by] or [F.lit(0)]))
    placed = rows.drop(*{"slot", "shard"} - {key}).withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c != "slot"], "slot", "shard")


def write_shards(placed: DataFrame, folder: str) -> None:
    """Write one subfolder per shard; a large shard gets several files rather than one large task."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
