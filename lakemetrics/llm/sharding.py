"""Sharding through fixed virtual slots.

A record's slot is a hash, so it never changes.  What changes is a small table
that maps slots to shards: it is planned from the bytes in each slot, stored with
a version, and edited when shards are added or fill unevenly."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes long, first_place long"


def virtual_slot(*keys: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame) -> DataFrame:
    """Bytes and rows in each virtual slot that has any; needs virtual_slot and size."""
    return records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))


def _as_map(sizes: DataFrame, version: int, held: dict[int, int]) -> DataFrame:
    """The map as a table; first_place is where a slot's rows begin in its shard."""
    rows, filled = [], {}
    for r in sorted(sizes.collect(), key=lambda r: r["virtual_slot"]):
        shard = held[r["virtual_slot"]]
        rows.append((version, r["virtual_slot"], shard, r["bytes"], filled.get(shard, 0)))
        filled[shard] = filled.get(shard, 0) + r["rows"]
    return sizes.sparkSession.createDataFrame(rows, MAP_SCHEMA)


def plan_map(sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of a slot map: the largest slot first, each to the emptiest shard.

    ``sizes`` has one row per slot, so the driver sees a few thousand rows however
    many records there are."""
    load = [(0, s) for s in range(shards)]
    held = {}
    for r in sorted(sizes.collect(), key=lambda r: (-r["bytes"], r["virtual_slot"])):
        total, shard = heapq.heappop(load)
        held[r["virtual_slot"]] = shard
        heapq.heappush(load, (total + r["bytes"], shard))
    return _as_map(sizes, 1, held)


def rebalance(slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of a map, for new sizes or more shards.

    Slots leave the fullest shard for the emptiest one as long as that narrows the
    gap between the two; all others stay where they are.  If shards were added, only
    these receive slots."""
    old = {r["virtual_slot"]: r for r in slot_map.collect()}
    size = {r["virtual_slot"]: r["bytes"] for r in sizes.collect()}
    on = {s: {} for s in range(shards)}
    load = dict.fromkeys(on, 0)
    receivers = sorted(set(on) - {r["shard"] for r in old.values()}) or list(on)
    for slot in sorted(size, key=lambda s: (-size[s], s)):
        shard = old[slot]["shard"] if slot in old else min(load, key=lambda s: (load[s], s))
        on[shard][slot] = size[slot]
        load[shard] += size[slot]
    while True:
        full, free = max(load, key=lambda s: (load[s], -s)), min(receivers, key=lambda s: (load[s], s))
        gap = load[full] - load[free]
        movable = [s for s, b in on[full].items() if 0 < b < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(gap / 2 - on[full][s]), s))
        on[free][slot] = on[full].pop(slot)
        load[full] -= size[slot]
        load[free] += size[slot]
    version = max((r["version"] for r in old.values()), default=0) + 1
    return _as_map(sizes, version, {slot: shard for shard, slots in on.items() for slot in slots})


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add a version to the stored maps; earlier versions stay readable."""
    slot_map.write.mode("append").partitionBy("version").parquet(folder)


def load_map(spark, folder: str, version: int | None = None) -> DataFrame:
    """A stored version, the latest by default."""
    maps = spark.read.schema(MAP_SCHEMA).parquet(folder)
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    return maps.where(F.col("version").eqNullSafe(F.lit(version)))


def place(records: DataFrame, slot_map: DataFrame, *order: str) -> DataFrame:
    """``records`` (with virtual_slot) plus shard and slot, the row's place in its
    shard: 0, 1, 2 and so on without gaps.  Rows are numbered within virtual slots, so a
    shard is never sorted as a whole."""
    at = Window.partitionBy("virtual_slot").orderBy(*order)
    return (
        records.join(F.broadcast(slot_map.select("virtual_slot", "shard", "first_place")), "virtual_slot")
        .withColumn("slot", F.col("first_place") + F.row_number().over(at) - 1)
        .drop("first_place")
    )
