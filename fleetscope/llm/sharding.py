"""Sharding by weighted rendezvous hashing.

Every record scores every shard with a hash of its key and the shard's name and goes to
the best one. A record's place depends on nothing else, so adding a shard moves only the
records that the new one wins, and removing one moves only its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets of the hash order, within which rows are numbered: enough for 10**12 rows a shard.
SLOT_BUCKETS = 1 << 16


def rendezvous(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each key. A shard's expected share is its part of all weights.

    The score is -weight / ln(u) for a uniform u in (0, 1) from the hash of key and shard;
    equal scores go to the higher shard. A null key is a key like any other.
    """
    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key.isNull(), key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.ln(uniform)).alias("score"), F.lit(shard).alias("shard"))

    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    return F.array_max(F.array(*[score(s, w) for s, w in enumerate(weights)]))["shard"]


def assign_shards(records: DataFrame, key: str, weights: Sequence[float], shard: str = "shard",
                  slot: str = "slot") -> DataFrame:
    """Add each record's shard and its slot there, gapless from 0 in the order of the key's hash.

    Slots come from counts per (shard, hash bucket) and a numbering within each bucket, so no task
    sorts a whole shard. Rows with equal keys follow each other in any order. Columns of the
    input named like the two added ones are replaced; all others stay, whatever their length. An empty table gives an empty one.
    """
    free = max(map(len, records.columns)) * "_"  # longer than any column's name
    order, bucket, before = f"{free}_order", f"{free}_bucket", f"{free}_before"
    placed = records.withColumns({shard: rendezvous(F.col(key), weights), order: F.xxhash64(F.lit("slot"), key)})
    placed = placed.withColumn(bucket, F.pmod(F.shiftrightunsigned(order, 48), F.lit(SLOT_BUCKETS)))
    counts = placed.groupBy(shard, bucket).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(shard).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, bucket, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(shard, bucket).orderBy(order, key)
    return (placed.join(starts, [shard, bucket])
            .withColumn(slot, F.col(before) + F.row_number().over(within) - 1)
            .drop(order, bucket, before))
