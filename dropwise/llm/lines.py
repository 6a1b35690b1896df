"""Drop lines that many documents share, keeping each in one document.

Lines are compared as 128-bit hashes of their key: the line without white space at its ends, A-Z lower-cased. All
(hash, document, position) rows are range-partitioned and sorted, newest document first, so that a task sees every line's
documents in a row, and decides about them while reading on. What comes back are compressed bitmaps of the lines to keep.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from dropwise.plans.storage import store_table

#: Lines shorter than this stay wherever they are, such as closing brackets and "Read more".
LEAST_CHARS = 20
#: Documents that have to hold a line before it is dropped.
LEAST_DOCS = 3

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ROWS = ["h1", "h2", "doc_id", "mark", "position"]
_COLUMNS = [*_ROWS, "state", "documents"]
_VERDICTS = "h1 long, h2 long, doc_id long, mark long, position int, state string, documents long"


def _line_rows(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row for each line with a key of at least `least_chars` code points; `mark` tells apart texts with one doc_id."""
    lines = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"), F.posexplode(F.split("text", "\n", -1)).alias("position", "line")
    )
    trimmed = lines.where(F.length("line") >= least_chars).withColumn("line", F.btrim("line", F.lit(_SPACE)))
    keys = trimmed.where(F.length("line") >= least_chars).withColumn("key", F.translate("line", _UPPER, _UPPER.lower()))
    return keys.select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "mark", "position")


def first_occurrences(frames: Iterator[pd.DataFrame], least_docs: int) -> Iterator[pd.DataFrame]:
    """Decide about the lines of one partition, which come sorted by key, then largest document first.

    Lines of a key's first document stay. Those of later ones are dropped (state `drop`) once `least_docs` documents have
    been seen; until then they are held. The partition's first and last key may go on in its neighbours: their undecided
    lines come back as `open`, with one `edge` row that holds their largest document and the number of documents here.
    """
    key, opening, largest, doc, rank, held = None, True, None, None, 0, []
    for frame in frames:
        out = []
        for h1, h2, row_doc, mark, position in zip(*(frame[c].tolist() for c in _ROWS)):
            row = (h1, h2, row_doc, mark, position)
            if (h1, h2) != key:
                if key and opening:
                    out.append((*key, largest, 0, -1, "edge", rank))
                    opening = False
                key, largest, doc, rank, held = (h1, h2), row_doc, row_doc, 1, []
            elif row_doc != doc:
                doc, rank = row_doc, rank + 1
                if rank == least_docs:
                    out += [(*r, "drop", 0) for r in held]
                    held = []
            if opening:
                out.append((*row, "open", 0))
            elif rank >= least_docs:
                out.append((*row, "drop", 0))
            elif rank > 1:
                held.append(row)
        yield pd.DataFrame(out, columns=_COLUMNS)
    if key:
        yield pd.DataFrame([*((*r, "open", 0) for r in held), (*key, largest, 0, -1, "edge", rank)], columns=_COLUMNS)


@F.pandas_udf(BinaryType())
def _keep_bitmap(dropped: pd.Series) -> pd.Series:
    """Compressed bitmap with a 1 for each line to keep, up to the last dropped line and on to the end of that byte."""

    def pack(positions: np.ndarray) -> bytes:
        keep = np.ones((positions.max() // 8 + 1) * 8, dtype=np.uint8)
        keep[positions] = 0
        return zlib.compress(np.packbits(keep).tobytes())

    return dropped.map(pack)


@F.pandas_udf(StringType())
def _kept_lines(text: pd.Series, keep: pd.Series) -> pd.Series:
    def join(text: str | None, keep: bytes | None) -> str | None:
        if keep is None:
            return None
        lines = text.split("\n")
        flags = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8))[: len(lines)].tolist()
        return "\n".join([*compress(lines, flags), *lines[len(flags) :]])

    return pd.Series([join(t, k) for t, k in zip(text, keep)], dtype=object)


def repeated_line_bitmaps(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """Which lines to drop from `docs` (doc_id, text) so that every line shared by `least_docs` documents stays in one.

    A line stays, as often as it occurs there, in the largest doc_id that holds it. Returns a row for each text that loses
    lines: doc_id, mark (a hash of the text), n_dropped, and keep, a compressed bitmap with a bit for each line up to the last
    dropped one. Null and empty texts, and rows without a doc_id, lose nothing and don't count. Rows with one doc_id count as
    one document. A line in very many documents is spread over several sorted partitions; what these have to tell each other
    is at most two rows each.
    """
    order = ["h1", "h2", F.desc("doc_id")]
    rows = _line_rows(docs, least_chars).repartitionByRange(*order).sortWithinPartitions(*order)
    judged = store_table(rows.mapInPandas(partial(first_occurrences, least_docs=least_docs), _VERDICTS), "line_verdicts")
    edges = judged.where("state = 'edge'").groupBy("h1", "h2").agg(F.sum("documents").alias("found"), F.max("doc_id").alias("largest"))
    edges = F.broadcast(edges.where(F.col("found") >= least_docs))  # at most two keys for each partition
    opened = judged.where("state = 'open'").join(edges, ["h1", "h2"]).where("doc_id < largest")
    dropped = judged.where("state = 'drop'").select("doc_id", "mark", "position").unionByName(opened.select("doc_id", "mark", "position"))
    texts = dropped.groupBy("doc_id", "mark").agg(F.collect_set("position").alias("dropped"))
    return texts.select("doc_id", "mark", F.size("dropped").cast("long").alias("n_dropped"), _keep_bitmap("dropped").alias("keep"))


def drop_repeated_lines(docs: DataFrame, least_docs: int = LEAST_DOCS, least_chars: int = LEAST_CHARS) -> DataFrame:
    """`docs` (doc_id, text) without repeated lines: doc_id, text, n_lines (before dropping) and n_dropped, for every row.

    See `repeated_line_bitmaps`. The lines that stay are joined by line feeds again. A null text counts as one empty line.
    """
    bitmaps = repeated_line_bitmaps(docs, least_docs, least_chars)
    text = F.coalesce("text", F.lit(""))
    joined = docs.select("doc_id", "text", F.xxhash64("text").alias("mark")).join(bitmaps, ["doc_id", "mark"], "left")
    line_feeds = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    return joined.select(
        "doc_id",
        F.coalesce(_kept_lines(F.when(F.col("keep").isNotNull(), F.col("text")), "keep"), text).alias("text"),
        (line_feeds + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
