"""Even shards through fixed virtual slots.

Records hash into a fixed number of virtual slots. A small versioned table maps
slots to shards. Rebalancing edits that table: overfull shards give up slots,
and the emptiest shards take them, so most records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadwatch.llm.store import stored
from roadwatch.session import new_work_dir

VIRTUAL_SLOTS = 8192
RECORD_OVERHEAD = 16


def sized_records(df: DataFrame, key: str, text: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """(key, size, text_crc32, virtual_slot) of each row.

    Size is the text's UTF-8 length plus a fixed overhead; a null text counts
    as empty. The slot comes from the key and the text's checksum, so rows
    without a key spread as well.
    """
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    sized = df.select(
        F.col(f"`{key}`").alias("key"),
        (F.octet_length(body).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(body).alias("text_crc32"),
    )
    return sized.withColumn("virtual_slot", F.pmod(F.xxhash64("key", "text_crc32"), F.lit(slots)).cast("int"))


def rebalanced(shard_of: list[int], weights: list[int], shards: int) -> list[int]:
    """An edited slot-to-shard list whose shards weigh nearly the same.

    Shards above the mean give up slots, lightest first, until they are not;
    those slots go, heaviest first, to whichever shard is lightest. Slots on a
    shard number that no longer exists are dealt out too. The lists hold one
    entry per virtual slot, whose number is fixed.
    """
    out, loads, loose = list(shard_of), [0] * shards, []
    for slot, shard in enumerate(out):
        if shard < shards:
            loads[shard] += weights[slot]
        else:
            loose.append(slot)
    mean = sum(weights) / shards
    for slot in sorted(range(len(out)), key=lambda s: (weights[s], s)):
        shard = out[slot]
        if shard < shards and weights[slot] and loads[shard] > mean:
            loads[shard] -= weights[slot]
            loose.append(slot)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(loose, key=lambda s: (-weights[s], s)):
        load, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (load + weights[slot], shard))
    return out


def slot_map(spark: SparkSession, shard_of: list[int], version: int) -> DataFrame:
    """(version, virtual_slot, shard): one version of the map as a table."""
    listed = F.from_json(F.lit(str(shard_of)), "array<int>")
    return spark.range(1).select(F.lit(version).alias("version"), F.posexplode(listed).alias("virtual_slot", "shard"))


def write_slot_map(spark: SparkSession, path: str, shard_of: list[int], version: int) -> None:
    """Add a version to the stored map; earlier versions stay readable."""
    slot_map(spark, shard_of, version).coalesce(1).write.mode("append").parquet(path)


def read_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The given version of the stored map, or the latest."""
    stored_map = spark.read.parquet(path)
    if version is None:
        version = stored_map.agg(F.max("version")).first()[0]
    return stored_map.where(F.col("version") == version)


def sharded(df: DataFrame, key: str, text: str, shards: int, map_path: str, slots: int = VIRTUAL_SLOTS) -> DataFrame:
    """Every row's shard and its position there, with shards of nearly equal bytes.

    Returns (key, size, text_crc32, virtual_slot, shard, position). Positions
    count from 0 without gaps in each shard. Version 1 of the map deals slots
    out in turn; version 2 is balanced for this table's bytes. Repeated rows
    each get a position of their own. An empty table gives no rows.
    """
    spark = df.sparkSession
    records = stored(sized_records(df, key, text, slots), "sized-records")
    per_slot = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    per_slot = stored(per_slot, "slot-bytes")
    weights = [0] * slots
    for row in per_slot.collect():  # at most one row per virtual slot
        weights[row["virtual_slot"]] = row["bytes"]
    first = [slot % shards for slot in range(slots)]
    write_slot_map(spark, map_path, first, 1)
    write_slot_map(spark, map_path, rebalanced(first, weights, shards), 2)
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_slot.join(read_slot_map(spark, map_path), "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")
    )
    within = Window.partitionBy("virtual_slot").orderBy("key", "text_crc32", "size")
    numbered = records.withColumn("place", F.row_number().over(within) - 1)
    return numbered.join(F.broadcast(placed), "virtual_slot").select(
        "key", "size", "text_crc32", "virtual_slot", "shard", (F.col("offset") + F.col("place")).alias("position")
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents dealt into 40 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return sharded(docs, "doc_id", "text", 40, new_work_dir(spark, "slot-map")).select(
        F.col("key").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
