"""Connected components of a graph of any size, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.plans.storage import store_table


def _mark(edges: DataFrame) -> tuple:
    """Count and checksum of an edge set, to see whether a contraction changed it."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of the links `edges` (columns a and b, of one sortable type).

    Returns node and component, the smallest node that it can reach. Each pass links a node's neighbours to the
    smallest of them, first the larger ones and then the smaller ones; a component turns into a star after a few
    passes. A hub's links are never gathered: the smallest neighbour is a grouped minimum, joined back to the links.
    Every pass is stored in the shared folder, so a lost executor costs one pass. Null ends and loops are ignored.
    """
    links = edges.select("a", "b").where("a <> b")
    links = store_table(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "component_links")
    mark = _mark(links)
    while mark[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("m").alias("b")).unionByName(joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct()
        links = store_table(small, "component_links")
        if (now := _mark(links)) == mark:
            break
        mark = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
