"""Remove documents from a table by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.plans.storage import store_table

#: Ids take about 16 bytes each, so a broadcast stays under 64 MB.
BROADCAST_IDS = 4_000_000


def sized(side: DataFrame) -> DataFrame:
    """A stored table of ids to join with: marked for broadcast if it has at most BROADCAST_IDS rows."""
    return F.broadcast(side) if side.count() <= BROADCAST_IDS else side


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `rejected`. A null doc_id is never removed.

    The ids are stored and counted first. Up to BROADCAST_IDS of them go to all tasks, so that texts stay where they
    are; beyond that, both sides are shuffled.
    """
    ids = store_table(rejected.select("doc_id").where("doc_id IS NOT NULL").distinct(), "rejected_documents")
    return docs.join(sized(ids), "doc_id", "left_anti").select(docs.columns)
