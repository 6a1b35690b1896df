"""Quality classifier: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model's units are characters, its n-grams lie within words. A text's probability is then the product of its words'
probabilities, and a block of documents needs each distinct n-gram only once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.plans.storage import store_table

ORDER = 4
PAD = "\x02"
BLOCK_ROWS = 4096
BROADCAST_IDS = 4_000_000
#: Standard deviation of a character's log-probability in ordinary text.
CHARACTER_DEVIATION = 2.0
#: Trusted documents outside the model that a language needs for a limit of its own from them.
LEAST_HELD_OUT = 8


def ngrams(word: str, order: int = ORDER) -> list[str]:
    """The n-gram that ends at each character of the word and at its end."""
    padded = PAD * (order - 1) + word + " "
    return [padded[k : k + order] for k in range(len(word) + 1)]


def in_blocks(docs: DataFrame) -> DataFrame:
    """Add `block`: neighbouring rows of a stored table share one, whichever way a scan is split. Stores tables that aren't."""
    try:
        meta = docs.metadataColumn("_metadata")
        return docs.withColumn("block", F.xxhash64(meta["file_path"], F.floor(meta["row_index"] / BLOCK_ROWS)))
    except AnalysisException:
        return in_blocks(store_table(docs, "perplexity_documents"))


def _count_block(block: int, words: set[str], trusted: Counter) -> pd.DataFrame:
    counts = dict.fromkeys((g for w in words for g in ngrams(w)), 0)
    for w, n in trusted.items():
        for g in ngrams(w):
            counts[g] += n
    return pd.DataFrame({"block": block, "gram": list(counts), "n": np.fromiter(counts.values(), np.int64, len(counts))})


def count_ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The n-grams of every block of texts (block, text, trusted), with their number in trusted texts."""
    at, words, trusted = None, set(), Counter()
    for batch in batches:
        for block, text, trust in zip(batch["block"].tolist(), batch["text"].tolist(), batch["trusted"].tolist(), strict=True):
            if block != at:
                if words:
                    yield _count_block(at, words, trusted)
                at, words, trusted = block, set(), Counter()
            found = (text or "").split()
            words.update(found)
            if trust:
                trusted.update(found)
    if words:
        yield _count_block(at, words, trusted)


def kneser_ney(grams: DataFrame, order: int = ORDER) -> DataFrame:
    """log_p of every n-gram of `grams` (gram, n), n being its count in trusted text and 0 for those it lacks.

    Lower orders count the distinct characters before an n-gram (at a word's start: its occurrences). Each order has
    discounts for counts of 1, 2 and more, from its own counts of counts, and gives what they free to the order below.
    """
    seen = grams.where("n > 0")
    n_characters = grams.select(F.right("gram", F.lit(1))).distinct().count()
    lower = None
    for k in range(1, order + 1):
        part = F.right("gram", F.lit(k)).alias("g")
        if k == order:
            counts = seen.select(part, F.col("n").alias("a"))
        else:
            before = F.countDistinct(F.substring("gram", order - k, 1))
            counts = seen.groupBy(part).agg(F.when(F.col("g").startswith(PAD), F.sum("n")).otherwise(before).alias("a"))
        r = counts.agg(*[F.count(F.when(F.col("a") == i, 1)).alias(f"n{i}") for i in range(1, 5)]).first()
        y = r["n1"] / max(1, r["n1"] + 2 * r["n2"])
        d = [min(i, max(0.1 * i, i - (i + 1) * y * r[f"n{i + 1}"] / max(1, r[f"n{i}"]))) for i in (1, 2, 3)]
        less = F.when(F.col("a") == 1, d[0]).when(F.col("a") == 2, d[1]).otherwise(d[2])
        context = counts.groupBy(F.left("g", F.lit(k - 1)).alias("h")).agg(F.sum("a").alias("total"), F.sum(less).alias("freed"))
        asked = grams.select(part).distinct().withColumns({"h": F.left("g", F.lit(k - 1)), "s": F.right("g", F.lit(k - 1))})
        joined = asked.join(counts, "g", "left").join(context, "h", "left")
        joined = joined.join(lower, "s") if lower is not None else joined.withColumn("p", F.lit(1.0 / max(1, n_characters)))
        own = (F.coalesce(F.col("a") - less, F.lit(0.0)) + F.col("freed") * F.col("p")) / F.col("total")
        lower = joined.select(F.col("g").alias("s"), F.when(F.col("total") > 0, own).otherwise(F.col("p")).alias("p"))
        if k == order - 1:
            lower = store_table(lower, "perplexity_lower_orders")
    return lower.select(F.col("s").alias("gram"), F.log("p").alias("log_p"))


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the neighbouring rows of each block into one, as texts are shuffled once."""
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    for batch in batches:
        blocks = batch.column("block").to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.slice(a, b - a))
                yield pa.RecordBatch.from_pydict({"block": [int(blocks[a])], "packed": [sink.getvalue().to_pybytes()]}, pa.schema([("block", pa.int64()), ("packed", pa.binary())]))


def score_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """doc_id, lang, n_chars and log-perplexity of all documents under a model of those whose doc_id is in `trusted`."""
    docs = in_blocks(docs.select("doc_id", "lang", "text"))
    ids = store_table(trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("trusted", F.lit(True)), "perplexity_trusted")
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids  # else a plain join
    flagged = docs.select("doc_id", "block", "text").join(ids, "doc_id", "left").select("block", "text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
    grams = store_table(flagged.mapInPandas(count_ngrams, "block long, gram string, n long"), "perplexity_ngrams")
    model = kneser_ney(store_table(grams.groupBy("gram").agg(F.sum("n").alias("n")), "perplexity_counts"))
    answers = grams.select("block", "gram").join(store_table(model, "perplexity_model"), "gram").select("block", "gram", F.col("log_p").cast("float").alias("log_p"))
    packed = docs.select("block", "doc_id", "lang", "text").mapInArrow(pack, "block long, packed binary")

    def score(blobs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        known = dict(zip(answers["gram"].tolist(), answers["log_p"].tolist(), strict=True))
        words: dict[str, float] = {}
        parts = []
        for blob in blobs["packed"]:
            table = pa.ipc.open_stream(blob).read_all()
            chars, total = [], []
            for text in table.column("text").to_pylist():
                found = (text or "").split()
                for w in set(found).difference(words):
                    words[w] = sum(map(known.__getitem__, ngrams(w)))
                total.append(sum(map(words.__getitem__, found)))
                chars.append(sum(map(len, found)) + len(found))
            n = np.array(chars, dtype=np.int64)
            perplexity = np.where(n > 0, -np.array(total) / np.maximum(n, 1), np.nan)
            parts.append(table.select(["doc_id", "lang"]).to_pandas(integer_object_nulls=True).assign(n_chars=n, log_perplexity=perplexity))
        return pd.concat(parts) if parts else pd.DataFrame(columns=["doc_id", "lang", "n_chars", "log_perplexity"])

    schema = T.StructType([docs.schema["doc_id"], docs.schema["lang"], T.StructField("n_chars", T.LongType()), T.StructField("log_perplexity", T.DoubleType())])
    return packed.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(score, schema)


def judge_perplexity(docs: DataFrame, trusted: DataFrame, factor: float = 4.0) -> DataFrame:
    """Keep documents whose perplexity under trusted text is usual for their language.

    `trusted` names trusted documents by doc_id. One half of them trains the model, the other half sets the limits, so
    other documents can't move them: a language's limit lies `factor` times the spread of the middle half of its
    log-perplexities above that half. Languages with fewer than LEAST_HELD_OUT documents in the second half take all
    of their documents instead. Short texts get room for chance: three standard errors of a mean whose terms deviate by
    CHARACTER_DEVIATION.

    Texts without words have a null perplexity and aren't kept; null languages form a group of their own; repeated rows
    are judged one by one; without trusted documents all n-grams are equally likely. Returns doc_id, lang, n_chars,
    perplexity, threshold and kept.
    """
    trains = F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0
    scored = store_table(score_documents(docs, trusted.where(trains)), "perplexity_scores").withColumn("log_perplexity", F.nanvl("log_perplexity", F.lit(None)))
    held_out = store_table(trusted.where(~trains).select("doc_id").distinct().withColumn("held_out", F.lit(True)), "perplexity_held_out")
    held_out = F.broadcast(held_out) if held_out.count() <= BROADCAST_IDS else held_out
    usual = F.when(F.col("held_out"), F.col("log_perplexity"))
    quartiles = [F.percentile_approx(c, [0.25, 0.75], 10_000) for c in (usual, F.col("log_perplexity"))]
    q = F.when(F.count(usual) >= LEAST_HELD_OUT, quartiles[0]).otherwise(quartiles[1])
    limit = scored.join(held_out, "doc_id", "left").groupBy(F.col("lang").alias("of")).agg(q.alias("q")).select("of", (F.col("q")[1] + factor * F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.01))).alias("limit"))
    own = F.col("limit") + 3 * CHARACTER_DEVIATION / F.sqrt(F.greatest("n_chars", F.lit(1)))
    return scored.join(limit, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", "n_chars", F.exp("log_perplexity").alias("perplexity"), F.exp(own).alias("threshold"),
        F.coalesce(F.col("log_perplexity") <= own, F.lit(False)).alias("kept"),
    )
