"""Sharding over fixed virtual slots.

Rows hash into a fixed number of slots; a small versioned map says which shard
holds each slot.  Rebalancing edits the map by the bytes measured per slot, so
only the rows of edited slots ever move.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
#: Bytes that a row takes besides its text.
ROW_BYTES = 16


@dataclass(frozen=True)
class SlotMap:
    """``shards[s]`` is the shard of slot s; each edit raises the version."""

    version: int
    shards: tuple[int, ...]


def even_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """The first version: slots dealt to the shards in turn."""
    return SlotMap(1, tuple(slot % shards for slot in range(slots)))


def rebalanced(slot_map: SlotMap, slot_bytes: Mapping[int, int], shards: int) -> SlotMap:
    """Edit the map until no move or exchange of slots brings the fullest and the emptiest shard closer.

    ``shards`` may exceed the number in use, which fills the added ones.
    """
    held: list[dict[int, int]] = [{} for _ in range(shards)]
    for slot, shard in enumerate(slot_map.shards):
        if slot_bytes.get(slot):
            held[shard][slot] = slot_bytes[slot]
    total = [sum(x.values()) for x in held]
    moved: dict[int, int] = {}
    while True:
        full = max(range(shards), key=total.__getitem__)
        empty = min(range(shards), key=total.__getitem__)
        gap = total[full] - total[empty]
        options = [(w, slot, None) for slot, w in held[full].items() if 0 < w < gap]
        options += [(w - v, slot, back) for slot, w in held[full].items()
                    for back, v in held[empty].items() if 0 < w - v < gap]
        if not options:
            break
        step, slot, back = min(options, key=lambda x: (abs(2 * x[0] - gap), x[1], x[2] or 0))
        held[empty][slot] = held[full].pop(slot)
        moved[slot] = empty
        if back is not None:
            held[full][back] = held[empty].pop(back)
            moved[back] = full
        total[full] -= step
        total[empty] += step
    return SlotMap(slot_map.version + 1,
                   tuple(moved.get(slot, shard) for slot, shard in enumerate(slot_map.shards)))


def write_map(spark: SparkSession, slot_map: SlotMap, folder: str) -> None:
    """Store one version of the map under ``folder``; earlier versions stay readable."""
    listed = F.split(F.lit(",".join(map(str, slot_map.shards))), ",").cast("array<int>")
    (spark.range(1).select(F.posexplode(listed).alias("slot", "shard"))
     .write.parquet(f"{folder}/version={slot_map.version}"))


def read_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """The stored map as rows of (slot, shard)."""
    return spark.read.schema("slot int, shard int").parquet(f"{folder}/version={version}")


def slot_of(key: Column, otherwise: Column, slots: int = SLOTS) -> Column:
    """The slot of a key; rows without a key go by ``otherwise``."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), otherwise.cast("string"))),
                  F.lit(slots)).cast("int")


def sharded(docs: DataFrame, shards: int, map_folder: str, id_col: str = "doc_id",
            text_col: str = "text", slots: int = SLOTS) -> DataFrame:
    """Place every row in a shard so that the shards' bytes are near equal.

    Returns the id, size (UTF-8 bytes of the text plus 16), text_crc32,
    virtual_slot, shard, and position: the row's number in its shard, gapless
    from 0.  A NULL text has no bytes, and no checksum; rows with a NULL id are
    spread by their checksum.  Repeated rows are placed alike and numbered each.
    Both versions of the slot map are stored under ``map_folder``.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text_col).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of(F.col("id"), F.col("text_crc32"), slots))

    # One row per slot, however many documents there are.
    measured = rows.groupBy("virtual_slot").agg(F.sum("size").alias("size"),
                                                F.count("*").alias("rows")).collect()
    first = even_map(shards, slots)
    edited = rebalanced(first, {r.virtual_slot: r.size for r in measured}, shards)
    for slot_map in (first, edited):
        write_map(spark, slot_map, map_folder)

    counts = dict.fromkeys(range(slots), 0) | {r.virtual_slot: r.rows for r in measured}
    next_free = [0] * shards
    begins = []
    for slot, shard in enumerate(edited.shards):
        begins.append(next_free[shard])
        next_free[shard] += counts[slot]
    places = read_map(spark, map_folder, edited.version).withColumn(
        "begins", F.element_at(F.split(F.lit(",".join(map(str, begins))), ",").cast("array<long>"),
                               F.col("slot") + 1))
    in_slot = Window.partitionBy("virtual_slot").orderBy("id", "text_crc32", "size")
    return (rows.withColumn("number", F.row_number().over(in_slot) - 1)
            .join(F.broadcast(places), F.col("virtual_slot") == F.col("slot"))
            .select(F.col("id").alias(id_col), "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("begins") + F.col("number")).alias("position")))
