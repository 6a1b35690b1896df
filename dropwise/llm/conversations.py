"""The trie of conversation prefixes: what many conversations share, and what storing it once would save.

Conversations are cut into shards of neighbouring ids. A shard keeps vertical bitmaps: for each (position, turn) the set of
its conversations with that turn there, as one bit for each conversation. Walking the trie depth-first, a node's set
intersected with the postings of the next position gives its children. Shards return node rows, not conversations; rows of
one prefix are added up over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.plans.storage import store_table

#: A shard ends with the conversation that brings it to this many conversations or turns.
SHARD_CONVERSATIONS = 4096
SHARD_TURNS = 65_536

ROOT = b"\0" * 16
_NODES = ["shard", "place", "size", "node", "parent", "depth", "words", "first", "members", "ends"]
_NODE_TYPES = "shard long, place long, size long, node binary, parent binary, depth long, words long, first long, members long, ends string"


def _shard_nodes(shard: list[tuple[int, list[tuple[int, int, int]]]]) -> list[tuple]:
    """All trie nodes of the conversations of one shard, in depth-first order. `shard` holds (id, turns) by rising id."""
    postings: dict[tuple, int] = {}  # (position, turn) -> bitmap of conversations
    enders: dict[int, int] = {}  # length -> bitmap of conversations
    for i, (_, turns) in enumerate(shard):
        bit = 1 << i
        enders[len(turns)] = enders.get(len(turns), 0) | bit
        for posting in enumerate(turns):
            postings[posting] = postings.get(posting, 0) | bit

    def ids(bits: int) -> Iterator[int]:
        while bits:
            low = bits & -bits
            yield low.bit_length() - 1
            bits ^= low

    nodes, above = [], []  # `above` holds the place of each node's parent
    todo = [((1 << len(shard)) - 1, ROOT, b"", 0, 0, -1)]
    while todo:
        members, node, parent, depth, words, parent_place = todo.pop()
        place = len(nodes)
        ending = members & enders.get(depth, 0)
        first = shard[(members & -members).bit_length() - 1][0]
        ends = ",".join(str(shard[i][0]) for i in ids(ending)) if ending else None
        nodes.append([shard[0][0], place, 1, node, parent, depth, words, first, members.bit_count(), ends])
        above.append(parent_place)
        left = members & ~ending
        while left:
            turn = shard[(left & -left).bit_length() - 1][1][depth]
            child = members & postings[depth, turn]
            left &= ~child
            name = hashlib.blake2b(node + b"%d %d" % turn[:2], digest_size=16).digest()
            todo.append((child, name, node, depth + 1, turn[2], place))
    for place in range(len(nodes) - 1, 0, -1):
        nodes[above[place]][2] += nodes[place][2]
    return nodes


def _all_shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut one partition, sorted by conversation and turn, into shards, and return their nodes."""
    rows = (row for f in frames for row in zip(*(f[c].tolist() for c in ("conv_id", "h1", "h2", "words"))))
    shard, turns = [], 0
    for conv_id, some in groupby(rows, key=lambda r: r[0]):
        shard.append((conv_id, [row[1:] for row in some if row[3] >= 0]))
        turns += len(shard[-1][1])
        if len(shard) == SHARD_CONVERSATIONS or turns >= SHARD_TURNS:
            yield pd.DataFrame(_shard_nodes(shard), columns=_NODES)
            shard, turns = [], 0
    if shard:
        yield pd.DataFrame(_shard_nodes(shard), columns=_NODES)


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """Sums over each node's subtree within one shard: in depth-first order, a subtree is a run of `size` rows."""
    nodes = nodes.sort_values("place")
    until = nodes["place"] + nodes["size"]
    sums = {}
    for c in ("leaves", "tokens"):
        total = nodes[c].cumsum().to_numpy()
        sums[c] = total[until - 1] - total + nodes[c].to_numpy()
    return pd.DataFrame({"node": nodes["node"], **sums})


def _hash_ends(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's list of ends, whose parts come sorted by node and shard."""
    rows = (row for f in frames for row in zip(f["node"].tolist(), f["ends"].tolist()))
    out = []
    for node, parts in groupby(rows, key=lambda r: r[0]):
        digest = hashlib.sha256(next(parts)[1].encode())
        for _, ends in parts:
            digest.update(b"," + ends.encode())
        out.append((node, digest.hexdigest()))
        if len(out) == 10_000:
            yield pd.DataFrame(out, columns=["node", "ends_sha256"])
            out = []
    yield pd.DataFrame(out, columns=["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns of the conversations in `turns` (conv_id, turn, role, text).

    Turns are ordered by `turn`, null first, equal ones in an arbitrary but fixed order. A null role or text counts as empty;
    repeated rows are turns of their own; rows without a conv_id are ignored. `conversations` (conv_id) may name further
    conversations, which have no turns. Without any conversation there is no node.

    Returns, per node: conv_id (the smallest of its conversations), depth, parent_conv_id (the parent's conv_id, null for the
    root), n_convs, n_children, n_leaves (childless nodes in its subtree), saved_tokens (words of the last turn times the
    conversations beyond the first, summed over its subtree) and ends_sha256 (hash of the comma-joined ids of the
    conversations that end there, in rising order). A shard holds each turn as three numbers, in one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    words = F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")
    rows = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("h1"), F.xxhash64(F.lit(1), role, text).alias("h2"), words.alias("words"))
    if conversations is not None:
        none = F.lit(0).cast("long")
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast("long").alias("turn"), none.alias("h1"), none.alias("h2"), (none - 1).alias("words")))
    rows = rows.where("conv_id IS NOT NULL").repartitionByRange("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "h1", "h2")
    shards = store_table(rows.mapInPandas(_all_shards, _NODE_TYPES), "trie_shards")

    nodes = shards.groupBy("node", "parent", "depth", "words").agg(F.sum("members").alias("n_convs"), F.min("first").alias("conv_id"))
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = store_table(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "trie_nodes")

    # The shard with a node's smallest conversation also holds all nodes above it, so it can add the node's figures to theirs.
    owned = nodes.select(
        "node", F.col("conv_id").alias("first"), (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("tokens")
    )
    own = shards.select("shard", "place", "size", "node", "first").join(owned, ["node", "first"], "left").fillna(0, ["leaves", "tokens"])
    sums = own.groupBy("shard").applyInPandas(_subtree_sums, "node binary, leaves long, tokens long")
    sums = sums.groupBy("node").agg(F.sum("leaves").alias("n_leaves"), F.sum("tokens").alias("saved_tokens"))

    ends = shards.where("ends IS NOT NULL").select("node", "shard", "ends").repartition("node").sortWithinPartitions("node", "shard")
    ends = ends.select("node", "ends").mapInPandas(_hash_ends, "node binary, ends_sha256 string")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(sums, "node").join(ends, "node", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    )
