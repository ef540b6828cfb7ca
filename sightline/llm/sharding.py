"""Shards of near-equal bytes through a fixed set of virtual slots."""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sightline.llm.storage import read_table, stored

#: Every record is hashed into one of these slots for good; only whole slots change shards.
SLOTS = 8192

MAP_SCHEMA = "version int, slot int, shard int, bytes bigint, first bigint"


def text_bytes(text: str = "text") -> Column:
    """Size of a record: the bytes of its text (none if null) and a line end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


def virtual_slot(slots: int) -> Column:
    """The slot of a record. Copies of a text under different ids go to different slots, and so do
    different texts under one id, so neither can fill a slot."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def rebalance(sizes: Mapping[int, int], shards: int, current: Mapping[int, int] | None = None) -> dict[int, int]:
    """An edited slot-to-shard map whose shards are near-equal in bytes.

    Starts from ``current`` (slots without a shard are placed first, the largest first, each in
    the emptiest shard), then moves slots from the fullest to the emptiest shard as long as a move
    narrows the gap. Slots that need not move stay where they are.
    """
    placed = {slot: shard for slot, shard in (current or {}).items() if slot in sizes and shard < shards}
    loads = [0] * shards
    for slot, shard in placed.items():
        loads[shard] += sizes[slot]
    free = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(free)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        load, shard = heapq.heappop(free)
        placed[slot] = shard
        heapq.heappush(free, (load + sizes[slot], shard))
    held: list[set[int]] = [set() for _ in range(shards)]
    loads = [0] * shards
    for slot, shard in placed.items():
        held[shard].add(slot)
        loads[shard] += sizes[slot]
    while True:
        full, bare = max(range(shards), key=loads.__getitem__), min(range(shards), key=loads.__getitem__)
        gap = loads[full] - loads[bare]
        movable = [slot for slot in held[full] if 0 < sizes[slot] < gap]
        if not movable:
            return placed
        slot = min(movable, key=lambda s: (abs(gap - 2 * sizes[s]), s))
        held[full].remove(slot)
        held[bare].add(slot)
        placed[slot] = bare
        loads[full] -= sizes[slot]
        loads[bare] += sizes[slot]


def slot_map(docs: DataFrame, shards: int = 16, slots: int = SLOTS, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot-to-shard map: ``version, slot, shard, bytes, first``.

    Every slot has a shard, also one without records yet, so the map can place records that come later.
    ``first`` is the position of the slot's first record in its shard. One row per slot reaches the
    driver. ``previous`` is the map in force, if there is one: its slots move only as far as needed.
    """
    spark = docs.sparkSession
    totals = docs.select(virtual_slot(slots).alias("slot"), text_bytes().alias("size")).groupBy("slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("records")
    ).collect()
    old = previous.collect() if previous is not None else []
    held = {r["slot"]: (r["bytes"], r["records"]) for r in totals}
    held = {slot: held.get(slot, (0, 0)) for slot in range(slots)}
    placed = rebalance({slot: size for slot, (size, _) in held.items()}, shards, {r["slot"]: r["shard"] for r in old})
    rows, used = [], [0] * shards
    version = max((r["version"] for r in old), default=0) + 1
    for slot, (size, records) in held.items():
        rows.append((version, slot, placed[slot], size, used[placed[slot]]))
        used[placed[slot]] += records
    return spark.createDataFrame(rows, MAP_SCHEMA)


def assign_shards(docs: DataFrame, placed: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, position`` for every record, by a slot map.

    If the map was made of these records, ``position`` counts the shard's records from 0 without gaps, slot after slot. Records are
    numbered within their slot, so no task sorts a whole shard. Null texts count as
    empty (size 1, checksum 0); null ids are records like others; repeated rows are placed one after the other.
    Other columns are ignored, and an empty table gives no rows.
    """
    records = docs.select(
        F.col("doc_id").cast("bigint"), text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), virtual_slot(slots).alias("slot"),
    )
    order = Window.partitionBy("slot").orderBy("doc_id", "text_crc32", "size")
    return (
        records.withColumn("rank", F.row_number().over(order))
        .join(F.broadcast(placed.select("slot", "shard", "first")), "slot")  # at most one row per slot
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("rank") - 1).alias("position"))
    )


def with_shards(docs: DataFrame, placed: DataFrame, slots: int = SLOTS) -> DataFrame:
    """``docs`` with the ``shard`` of each row (replacing a column of that name), without a shuffle."""
    rows = docs.drop("shard").select(virtual_slot(slots).alias("slot"), F.struct("*").alias("_row"))
    return rows.join(F.broadcast(placed.select("slot", "shard")), "slot").select("_row.*", "shard")


def document_shards(
    spark: SparkSession, sf_dir: str, shards: int = 16, previous: DataFrame | None = None
) -> DataFrame:
    """All documents in shards of near-equal bytes, each at its position in the shard.

    With the map of an earlier run as ``previous``, records stay where they were as far as balance allows."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    placed = stored(slot_map(docs, shards, previous=previous), "slot-map")
    return assign_shards(docs, placed).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
