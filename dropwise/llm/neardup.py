"""N-gram Jaccard join: documents that share most of their word shingles, found by MinHash with Bayesian pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.functions.joins import look_up
from dropwise.llm.components import connected_components
from dropwise.llm.filtering import sized
from dropwise.llm.words import folded, mix, shingle_set, word_hashes
from dropwise.plans.storage import store_table

WIDTH = 5
BANDS, ROWS = 40, 5
HASHES = BANDS * ROWS
STEP = 25
TILE = 256
#: Share of equal MinHash values that makes two documents one family. Links reach 0.8, and what they link to a pivot 0.6 or more.
FAMILY = 0.45
_FACTORS = np.random.RandomState(3).randint(0, 1 << 31, size=(2, HASHES, 1), dtype=np.int64).astype(np.uint32) | np.uint32(1)
_SALTS = mix(np.arange(1, BANDS + 1, dtype=np.uint64))

SKETCH = "doc_id long, size long, first long, second long, signature binary, buckets array<long>"


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of shingles. At 0.8 similarity, one of the 40 bands of 5 agrees but for 1 pair in 8 million."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(out, (short[at : at + 1024] * _FACTORS[0] + _FACTORS[1]).min(axis=1), out=out)
    return out


def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        ids, texts = batch["doc_id"].tolist(), batch["text"].tolist()
        for at in range(0, len(ids), 500):
            rows = []
            hashes, starts = word_hashes(map(folded, texts[at : at + 500]))
            for k, doc_id in enumerate(ids[at : at + 500]):
                s = shingle_set(hashes[starts[k] : starts[k + 1]], WIDTH)
                if not len(s):
                    rows.append((doc_id, 0, 0, 0, b"", []))
                    continue
                sig = signature(s)
                bands = np.zeros(BANDS, dtype=np.uint64)
                for r in range(ROWS):
                    bands = mix(bands * np.uint64(31) + sig[r::ROWS] + _SALTS)
                first, second = (int(x) for x in np.array([s.sum(), mix(s).sum()], dtype=np.uint64).view(np.int64))
                rows.append((doc_id, len(s), first, second, sig.tobytes(), bands.view(np.int64)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SKETCH.split(", ")])


def least_matches(threshold: float, tolerance: float) -> np.ndarray:
    """For every number of compared hashes, the matches below which a pair reaches the threshold with a chance under `tolerance`.

    The chance is the tail of the posterior of the similarity, from a uniform prior.
    """
    grid = (np.arange(2000) + 0.5) / 2000
    least = np.zeros(HASHES + 1, dtype=np.int64)
    for n in range(STEP, HASHES + 1, STEP):
        m = np.arange(n + 1)[:, None]
        log = m * np.log(grid) + (n - m) * np.log1p(-grid)
        p = np.exp(log - log.max(axis=1, keepdims=True))
        chance = p[:, grid >= threshold].sum(axis=1) / p.sum(axis=1)
        least[n] = int((chance < tolerance).sum())
    return least


def still_possible(a: np.ndarray, b: np.ndarray, least: np.ndarray) -> np.ndarray:
    """Which pairs of rows survive when their hashes are compared step by step."""
    alive, matches = np.arange(len(a)), np.zeros(len(a), dtype=np.int64)
    for n in range(STEP, HASHES + 1, STEP):
        matches = matches + (a[alive, n - STEP : n] == b[alive, n - STEP : n]).sum(axis=1)
        stay = matches >= least[n]
        alive, matches = alive[stay], matches[stay]
    return alive


def _signatures(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), dtype=np.uint32).reshape(-1, HASHES)


def shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of `a` with every set of `b`."""
    values = np.concatenate([*a, *b])
    owner = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    several = count[column] > 1
    owner, column = owner[several], (np.cumsum(count > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        x, y = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(a) + len(b), 4096), dtype=np.float32)
        has[owner[x:y], column[x:y] - low] = 1
        out += has[: len(a)] @ has[len(a) :].T
    return out


def compare_tiles(ids: np.ndarray, texts: list[str], tile: np.ndarray, i: int, j: int, threshold: float, least: np.ndarray) -> list[tuple[int, int, int]]:
    """(document, smallest document that links join it to here, number of its links) from the pairs of tile i with tile j."""
    hashes, starts = word_hashes(map(folded, texts))
    sets = [shingle_set(hashes[x:y], WIDTH) for x, y in zip(starts, starts[1:])]
    sizes, signatures = np.array([len(s) for s in sets]), np.stack([signature(s) for s in sets])
    one, two = np.flatnonzero(tile == i), np.flatnonzero(tile == j)
    x, y = (g.ravel() for g in np.meshgrid(one, two, indexing="ij"))
    pick = np.flatnonzero((np.minimum(sizes[x], sizes[y]) >= threshold * np.maximum(sizes[x], sizes[y])) & ((x < y) | (i != j)))
    alive = [pick[k : k + 8192][still_possible(signatures[x[pick[k : k + 8192]]], signatures[y[pick[k : k + 8192]]], least)] for k in range(0, len(pick), 8192)]
    alive = np.concatenate(alive) if alive else pick
    if not len(alive):
        return []
    both = shared_shingles([sets[k] for k in one], [sets[k] for k in two]).ravel()[alive]
    x, y = x[alive], y[alive]
    linked = both >= threshold * (sizes[x] + sizes[y] - both)
    x, y = x[linked], y[linked]
    root = ids.copy()
    while True:  # all links of a tile at once, until every member has the smallest id that it can reach
        low = np.minimum(root[x], root[y])
        before = root.copy()
        np.minimum.at(root, x, low)
        np.minimum.at(root, y, low)
        if (root == before).all():
            break
    degree = np.bincount(np.concatenate((x, y)), minlength=len(ids))
    return [(int(ids[k]), int(root[k]), int(degree[k])) for k in np.flatnonzero(degree)]


def _families(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """doc_id and family of documents that may have links. Linked documents share a family.

    The most central document of a bucket, which has the most company in its own buckets, is the bucket's pivot.
    All others are compared to it by their MinHash values, and join its family if about half of these agree.
    """
    per_bucket = entries.groupBy("bucket").agg(F.count("*").alias("n"))
    shared = store_table(entries.join(per_bucket.where("n > 1"), "bucket"), "jaccard_buckets")
    central = shared.groupBy("doc_id").agg(F.sum("n").alias("company"))
    ranked = shared.select("bucket", "doc_id").join(central, "doc_id")
    pivots = ranked.groupBy("bucket").agg(F.max(F.struct("company", F.xxhash64("doc_id"), "doc_id")).alias("pivot")).select("bucket", "pivot.doc_id")
    pairs = store_table(shared.select("bucket", F.col("doc_id").alias("a")).join(pivots.withColumnRenamed("doc_id", "b"), "bucket").where("a <> b").select("a", "b").distinct(), "jaccard_pivots")
    used = store_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "jaccard_used")
    signed = store_table(sketches.select("doc_id", "signature").join(sized(used), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "jaccard_signatures")

    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                agree = (_signatures(batch["sa"]) == _signatures(batch["sb"])).mean(axis=1)
                yield batch.loc[agree >= FAMILY, ["a", "b"]]

    side = lambda c, s: signed.select(F.col("doc_id").alias(c), F.col("signature").alias(s))
    close = pairs.join(side("a", "sa"), "a").join(side("b", "sb"), "b").mapInPandas(alike, "a long, b long")
    return connected_components(close).select(F.col("node").alias("doc_id"), F.col("component").alias("family"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-6) -> DataFrame:
    """Join documents whose sets of five-word shingles have a Jaccard similarity of at least `threshold`.

    Documents with equal sets stand for one another, so copies are never paired. MinHash bands bring the others into
    families (see `_families`), whose members are dealt to tiles of about 256. For each pair of a family's tiles, one task
    compares the members' MinHash values step by step, drops a pair once the posterior chance that it reaches the
    threshold falls below `tolerance`, and checks the others on their whole texts. It returns a row for each member,
    never its pairs. Classes are the connected components of the links.

    doc_id has to be an integer. Null and empty texts, and rows with a null doc_id, are classes of their own; texts
    under five words are one shingle; repeated rows fall into one class. Returns doc_id, class_id (the smallest
    doc_id of the class) and n_links: the number of other shingle sets that the document's set is linked to.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = store_table(texts.mapInPandas(sketch, SKETCH), "jaccard_sketches")
    same = ["size", "first", "second"]
    firsts = sketches.where("size > 0 AND doc_id IS NOT NULL").groupBy(*same).agg(F.min("doc_id").alias("copy_of"))
    # A set that very many documents share would meet in one task, so those are looked up apart.
    shingles = F.struct(*same).alias("shingles")
    known = look_up(sketches.select("doc_id", shingles), firsts.select(shingles, "copy_of"), "shingles")
    members = store_table(known.select("doc_id", F.coalesce("copy_of", "doc_id").alias("copy_of")), "jaccard_copies")
    copies = store_table(members.where("doc_id <> copy_of").select("doc_id").distinct(), "jaccard_later_copies")
    entries = sketches.where("size > 0 AND doc_id IS NOT NULL").select("doc_id", "buckets").join(sized(copies), "doc_id", "left_anti")
    families = store_table(_families(entries.select("doc_id", F.explode("buckets").alias("bucket")), sketches), "jaccard_families")

    tiles = F.ceil(F.col("n") / TILE).cast("int")
    placed = families.join(families.groupBy("family").agg(F.count("*").alias("n")), "family").withColumn("tiles", tiles)
    placed = store_table(placed.select("doc_id", "family", "tiles", F.pmod(F.xxhash64("doc_id"), F.col("tiles")).cast("int").alias("tile")), "jaccard_tiles")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda k: F.struct(F.least(k, "tile").alias("i"), F.greatest(k, "tile").alias("j")))
    # Small families share tasks; each pair of a large one's tiles has its own.
    cells = max(1, placed.count() // TILE)
    cell = F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(cells))).otherwise(F.xxhash64("family", "p.i", "p.j"))
    rows = texts.where("text IS NOT NULL").join(sized(placed), "doc_id").withColumn("p", F.explode(pairs))
    rows = rows.select(cell.alias("cell"), "family", "p.i", "p.j", "tile", "doc_id", "text")
    least = least_matches(threshold, tolerance)

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates(["family", "i", "j", "doc_id"]).sort_values(["family", "i", "j"], kind="stable")
        key = cell[["family", "i", "j"]].to_numpy()
        cuts = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1).tolist(), len(key)]
        ids, tile, texts = cell["doc_id"].to_numpy(), cell["tile"].to_numpy(), cell["text"].tolist()
        found = [r for a, b in zip(cuts, cuts[1:]) for r in compare_tiles(ids[a:b], texts[a:b], tile[a:b], key[a][1], key[a][2], threshold, least)]
        return pd.DataFrame(found, columns=["doc_id", "root", "n_links"])

    links = store_table(rows.groupBy("cell").applyInPandas(compare, "doc_id long, root long, n_links long"), "jaccard_links")
    classes = connected_components(links.select(F.col("doc_id").alias("a"), F.col("root").alias("b")))
    classes = classes.select(F.col("node").alias("copy_of"), F.col("component").alias("class_id"))
    degrees = links.groupBy(F.col("doc_id").alias("copy_of")).agg(F.sum("n_links").alias("n_links"))
    return members.join(classes, "copy_of", "left").join(degrees, "copy_of", "left").select(
        "doc_id", F.coalesce("class_id", "copy_of").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
