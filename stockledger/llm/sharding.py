"""Sharding by fixed virtual slots.

Every record hashes into one of a few thousand slots, for good. Only a small map says
which shard holds which slot. The map is built from the bytes each slot holds, is stored
by version, and is edited, not rebuilt, when shards are added or drift apart: only the
slots that change shard move. A record repeated so often that its copies would overfill a
slot is the exception: its copies are spread over all slots.

The map has one row for each slot, a fixed number, whatever the table's size.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 8192


@dataclass(frozen=True)
class Slot:
    """One slot: its bytes and rows, and the shard that holds it."""

    slot: int
    bytes: int
    rows: int
    shard: int = -1


def slotted(records: DataFrame, keys: list[str], slots: int = SLOTS, copied: Sequence[int] = ()) -> DataFrame:
    """``records`` with ``virtual_slot``, from a hash of ``keys``. Records whose hash is in
    ``copied`` also go by their place in the table, so that their copies part; store the
    result before it is read twice."""
    key = F.xxhash64(*keys)
    slot = F.pmod(key, F.lit(slots))
    if copied:
        apart = F.pmod(F.xxhash64(key, F.monotonically_increasing_id()), F.lit(slots))
        slot = F.when(key.isin(*copied), apart).otherwise(slot)
    return records.withColumn("virtual_slot", slot.cast("int"))


def heavy_copies(records: DataFrame, keys: list[str], slots: list[Slot], shards: int, most: float = 0.02) -> list[int]:
    """The hashes of repeated records (with virtual_slot and ``size``) whose copies together
    take over ``most`` of a shard's share of all bytes. There are at most ``shards / most``.
    Only slots that are as full are searched."""
    limit = most * sum(s.bytes for s in slots) / shards
    full = [s.slot for s in slots if s.rows > 1 and s.bytes > limit]
    if not full:
        return []
    sums = records.where(F.col("virtual_slot").isin(*full)).groupBy(F.xxhash64(*keys).alias("key")).agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    return [r.key for r in sums.where((F.col("rows") > 1) & (F.col("bytes") > limit)).collect()]


def measure(records: DataFrame, slots: int = SLOTS) -> list[Slot]:
    """The bytes (column ``size``) and rows of every slot; empty slots count too."""
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    found = {r.virtual_slot: Slot(r.virtual_slot, r.bytes, r.rows) for r in sums.collect()}
    return [found.get(n, Slot(n, 0, 0)) for n in range(slots)]


def assign(slots: list[Slot], shards: int) -> list[Slot]:
    """A first map: the largest slots first, each to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for slot in sorted(slots, key=lambda s: (-s.bytes, s.slot)):
        held, shard = heapq.heappop(heap)
        placed.append(replace(slot, shard=shard))
        heapq.heappush(heap, (held + slot.bytes, shard))
    return sorted(placed, key=lambda s: s.slot)


def rebalance(slots: list[Slot], shards: int, tolerance: float = 0.01) -> list[Slot]:
    """An edited map over ``shards`` shards: slots move one at a time from the fullest shard
    to the emptiest while that brings them closer and they are over ``tolerance`` apart."""
    held = [0] * shards
    own: list[list[Slot]] = [[] for _ in range(shards)]
    homeless = [s for s in slots if not 0 <= s.shard < shards]
    for slot in slots:
        if 0 <= slot.shard < shards:
            held[slot.shard] += slot.bytes
            own[slot.shard].append(slot)
    for slot in sorted(homeless, key=lambda s: (-s.bytes, s.slot)):
        to = held.index(min(held))
        held[to] += slot.bytes
        own[to].append(replace(slot, shard=to))
    mean = sum(held) / shards
    while True:
        most, least = held.index(max(held)), held.index(min(held))
        gap = held[most] - held[least]
        fits = [s for s in own[most] if 0 < s.bytes < gap]
        if gap <= tolerance * mean or not fits:
            return sorted((s for part in own for s in part), key=lambda s: s.slot)
        moved = min(fits, key=lambda s: (abs(gap / 2 - s.bytes), s.slot))
        own[most].remove(moved)
        own[least].append(replace(moved, shard=least))
        held[most] -= moved.bytes
        held[least] += moved.bytes


def map_table(spark: SparkSession, slots: list[Slot], version: int) -> DataFrame:
    """The map as a table: version, slot, shard, and the slot's bytes and rows."""
    return spark.createDataFrame(
        [(version, s.slot, s.shard, s.bytes, s.rows) for s in slots],
        "version int, slot int, shard int, bytes long, rows long",
    )


def store(spark: SparkSession, slots: list[Slot], version: int, path: str) -> None:
    """Write one version of the map under ``path``; an existing version is an error."""
    map_table(spark, slots, version).coalesce(1).write.parquet(f"{path.rstrip('/')}/v{version:06d}")


def load(spark: SparkSession, version: int, path: str) -> list[Slot]:
    rows = spark.read.parquet(f"{path.rstrip('/')}/v{version:06d}").orderBy("slot").collect()
    return [Slot(r.slot, r.bytes, r.rows, r.shard) for r in rows]


def place(records: DataFrame, slots: list[Slot], order: list[str]) -> DataFrame:
    """``records`` (with virtual_slot) with ``shard`` and ``slot``, their place in the shard:
    gapless from 0, by virtual slot and then by ``order``. Rows that are equal in
    ``order`` are interchangeable."""
    filled: dict[int, int] = {}
    starts = []
    for s in slots:
        starts.append((s.slot, s.shard, filled.get(s.shard, 0)))
        filled[s.shard] = filled.get(s.shard, 0) + s.rows
    where = records.sparkSession.createDataFrame(starts, "virtual_slot int, shard int, _start long")
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order))
    ranked = records.withColumn("_within", within)
    return (
        ranked.join(F.broadcast(where), "virtual_slot")
        .withColumn("slot", (F.col("_start") + F.col("_within") - 1).cast("long"))
        .drop("_start", "_within")
    )
