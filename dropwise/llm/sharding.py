"""Balanced shards: a consistent-hash ring with virtual nodes whose shards take no more than their share."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RING_BITS = 32


def ring_nodes(spark: SparkSession, shards: int, virtual_nodes: int, slices: int) -> list[tuple[int, int]]:
    """(slice where the node's arc ends, shard) of every virtual node, clockwise. A shard's nodes don't depend on the others."""
    nodes = spark.range(shards * virtual_nodes).select(
        F.pmod(F.xxhash64(F.lit("node"), F.col("id") % virtual_nodes, F.floor(F.col("id") / virtual_nodes)), F.lit(slices)),
        F.floor(F.col("id") / virtual_nodes).cast("int"),
    )
    return sorted((int(at), int(shard)) for at, shard in nodes.collect())


def fill_ring(counts: dict[int, int], nodes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Deal each slice's rows to shards: (slice, first rank, end rank, shard, slot of the first rank).

    Every shard may hold its even share, counts being one apart at most. Rows first ask the node that ends their
    arc; those that find its shard full go on clockwise, from node to node, until one has room.
    """
    total = sum(counts.values())
    order = list(dict.fromkeys(shard for _, shard in nodes))
    room = {shard: total // shards + (k < total % shards) for k, shard in enumerate(order)}
    filled = dict.fromkeys(order, 0)
    waiting: list[deque] = [deque() for _ in nodes]
    at = 0
    for piece in sorted(counts):
        while at < len(nodes) and nodes[at][0] < piece:
            at += 1
        waiting[at % len(nodes)].append((piece, 0, counts[piece]))
    dealt = []
    while any(waiting):
        moved: list[deque] = [deque() for _ in nodes]
        for k, (_, shard) in enumerate(nodes):
            for piece, low, high in waiting[k]:
                taken = min(high - low, room[shard] - filled[shard])
                if taken:
                    dealt.append((piece, low, low + taken, shard, filled[shard]))
                    filled[shard] += taken
                if low + taken < high:
                    moved[(k + 1) % len(nodes)].append((piece, low + taken, high))
        waiting = moved
    return dealt


def shard_documents(docs: DataFrame, shards: int = 8, virtual_nodes: int = 64, slices: int = 1 << 14) -> DataFrame:
    """Put every document into one of `shards` shards, whose row counts are one apart at most.

    A document's place on the ring is a hash of doc_id. The ring has `slices` equal slices; only their row counts
    (at most `slices` numbers, whatever the input) reach the driver, which decides how far full shards let rows pass.
    Ranks within a slice then give each row its shard and a gapless slot. Only ids, sizes and checksums are
    shuffled, never texts. When a shard is added, rows move to it and, where shards were full, to ring neighbours.

    A null doc_id has its own fixed place; a null text has no bytes; repeated rows are placed one by one; an empty
    table gives an empty result. Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law, shard, slot and
    grown_shard (null: balanced shards depend on all rows).
    """
    spark = docs.sparkSession
    place = F.pmod(F.shiftrightunsigned(F.xxhash64(F.lit("row"), "doc_id"), 64 - RING_BITS), F.lit(slices)).cast("int")
    counts = {r["slice"]: r["count"] for r in docs.groupBy(place.alias("slice")).count().collect()}
    dealt = fill_ring(counts, ring_nodes(spark, shards, virtual_nodes, slices), shards)
    plan = spark.createDataFrame(dealt, "slice int, low long, high long, shard int, first_slot long")
    text = F.coalesce(F.col("text"), F.lit(""))
    ranked = docs.select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), place.alias("slice")
    ).withColumn("rank", F.row_number().over(Window.partitionBy("slice").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "text_crc32")) - 1)
    # The plan has at most slices + shards * virtual_nodes * (passes) rows, a bound set by the parameters.
    placed = ranked.join(F.broadcast(plan), "slice").where("rank >= low AND rank < high")
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("first_slot") + F.col("rank") - F.col("low")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
