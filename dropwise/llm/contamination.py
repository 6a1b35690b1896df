"""Benchmark decontamination: find benchmark passages in documents, verbatim or rephrased, by latent semantic retrieval."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.llm.words import folded_words
from dropwise.plans.storage import store_table

ITEMS_AT_ONCE = 20_000
#: Words of a document that are searched at once; more if an item is longer.
CHUNK_WORDS = 320


def lcs_length(a: list, b: list) -> int:
    """Length of the longest common subsequence, with one big integer as the row of the table."""
    places: dict = {}
    for k, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for y in b:
        hit = row & places.get(y, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def answer_words(text: str) -> list[bytes]:
    """The words of a passage's last sentence, which is what a reader of the item is asked for."""
    sentences = [w for s in re.split(r"[.!?\n]+", text) if (w := folded_words(s))]
    return sentences[-1] if sentences else []


def document_frequencies(docs: DataFrame, terms: dict[bytes, int]) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, n = np.zeros(len(terms), dtype=np.int64), 0
        own = terms.keys()
        for batch in batches:
            for text in batch["text"]:
                found[[terms[w] for w in own & set(folded_words(text))]] += 1
            n += len(batch)
        at = np.flatnonzero(found)
        yield pd.DataFrame({"term": np.append(at, -1), "n": np.append(found[at], n)})

    rows = docs.select("text").mapInPandas(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r["term"]: r["n"] for r in rows}
    return np.array([counts.get(k, 0) for k in range(len(terms))]), counts.get(-1, 0)


def randomised_svd(spark: SparkSession, passages: DataFrame, n_terms: int, rank: int, passes: int = 2, seed: int = 1) -> np.ndarray:
    """An orthonormal basis (n_terms x rank) of the strongest directions of sparse rows (terms array<int>, weights array<double>).

    A random basis is multiplied by the transposed rows times the rows, summed over all tasks, and made orthogonal again.
    """
    rank = min(rank, n_terms)
    basis = np.linalg.qr(np.random.RandomState(seed).randn(n_terms, rank))[0]
    for _ in range(passes):
        shared = spark.sparkContext.broadcast(basis)

        def multiply(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            out: dict[int, np.ndarray] = {}
            for batch in batches:
                for terms, weights in zip(batch["terms"], batch["weights"], strict=True):
                    row = weights @ shared.value[terms]
                    for t, w in zip(terms.tolist(), weights.tolist(), strict=True):
                        out[t] = out.get(t, 0) + w * row
            if out:  # with more tasks than items, some have none
                yield pd.DataFrame({"term": list(out), "part": list(out.values())})

        parts = passages.mapInPandas(multiply, "term int, part array<double>")
        sums = parts.groupBy("term").agg(*[F.sum(F.col("part")[k]).alias(f"c{k}") for k in range(rank)]).toPandas().sort_values("term")
        product = np.zeros((n_terms, rank))
        product[sums["term"].to_numpy()] = sums.drop(columns="term").to_numpy()
        basis = np.linalg.qr(product)[0]
        shared.unpersist()
    return basis


def promising_stretches(length: int, place: np.ndarray, times: np.ndarray, least_words: float) -> Iterator[tuple[int, int, int]]:
    """(start of a window, start and end of its stretch) for the parts of a text that may hold an item of `length` words.

    `place` has each text word's index into the item's distinct words, which occur `times` there; their number stands for
    any other word. Windows are as long as the item and start at every quarter of it; stretches reach a quarter further on
    both sides. Those that share fewer than `least_words` words with the item, repeats counted as often as both have them,
    can't match.
    """
    width = max(8, length)
    step = width // 4
    starts = np.arange(0, max(1, len(place) - width // 2), step)
    lows, highs = np.maximum(0, starts - step), np.minimum(len(place), starts + width + step)
    shared = np.concatenate(([0], np.cumsum(place < len(times))))
    for k in np.flatnonzero(shared[highs] - shared[lows] >= least_words).tolist():
        counts = np.bincount(place[lows[k] : highs[k]], minlength=len(times) + 1)[:-1]
        if np.minimum(counts, times).sum() >= least_words:
            yield int(starts[k]), int(lows[k]), int(highs[k])


def _search(docs: DataFrame, items: list, rank: int, least_cosine: float, least_common: float, least_with_answer: float) -> DataFrame:
    spark = docs.sparkSession
    words = [folded_words(r["text"]) for r in items]
    answers = [answer_words(r["text"]) for r in items]
    terms = {w: k for k, w in enumerate(sorted(set().union(*words)))}
    seen, n_docs = document_frequencies(docs, terms)
    weight = np.log((1 + n_docs) / (1 + seen)) + 0.1
    sparse = [np.unique([terms[w] for w in ws], return_counts=True) for ws in words]
    rows = [(t.tolist(), (n * weight[t]).tolist()) for t, n in sparse]
    passages = spark.createDataFrame(rows, "terms array<int>, weights array<double>")
    basis = randomised_svd(spark, passages, len(terms), min(rank, len(items)))
    latent = np.stack([np.array(w) @ basis[t] for t, w in rows])
    latent /= np.linalg.norm(latent, axis=1, keepdims=True) + 1e-12
    # For each term, the items that have it and how often: `holders` and `times` from first[term] to first[term + 1].
    listed = np.concatenate([t for t, _ in sparse])
    order = np.argsort(listed, kind="stable")
    holders, times = np.repeat(np.arange(len(items)), [len(t) for t, _ in sparse])[order], np.concatenate([n for _, n in sparse])[order]
    first = np.searchsorted(listed[order], np.arange(len(terms) + 1))
    directions = np.vstack([weight[:, None] * basis, np.zeros(basis.shape[1])])  # the last row is for words that no item has
    needed = min(least_common, least_with_answer) * np.array([len(w) for w in words]) - 1e-9
    shared = spark.sparkContext.broadcast((terms, directions, latent, first, holders, times, sparse, needed, words, answers, [r["item_id"] for r in items]))

    longest = max(map(len, words))
    stride = max(CHUNK_WORDS, longest)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        terms, directions, latent, first, holders, times, rows, needed, words, answers, ids = shared.value
        places = np.empty(len(directions), dtype=np.int64)

        def possible_items(at: np.ndarray) -> list[int]:
            """Items that share enough words with a chunk for a match, each word counted as often as both have it."""
            known, counts = np.unique(at[at >= 0], return_counts=True)
            sizes = first[known + 1] - first[known]
            entries = np.repeat(first[known] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            shares = np.minimum(times[entries], np.repeat(counts, sizes))
            return np.flatnonzero(np.bincount(holders[entries], shares, len(words)) >= needed).tolist()

        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                own = folded_words(text)
                at = np.fromiter((terms.get(w, -1) for w in own), np.int64, len(own))
                best: dict[int, tuple] = {}  # item -> common, cosine, has_answer, start
                # Chunks overlap by twice the longest item, so every passage lies within one.
                for start in range(0, len(own), stride):
                    chunk, chunk_at = own[start : start + stride + 2 * longest], at[start : start + stride + 2 * longest]
                    for item in possible_items(chunk_at):
                        item_terms, item_times = rows[item]
                        places[chunk_at] = len(item_terms)
                        places[item_terms] = np.arange(len(item_terms))
                        stretches = list(promising_stretches(len(words[item]), places[chunk_at], item_times, needed[item]))
                        if not stretches or item in best and best[item][0] == 1:
                            continue
                        joined, passage = b" " + b" ".join(chunk) + b" ", b" " + b" ".join(words[item]) + b" "
                        verbatim = joined.find(passage)
                        if verbatim >= 0:
                            best[item] = (1.0, 1.0, True, start + joined.count(b" ", 0, verbatim))
                            continue
                        for begin, a, b in stretches:
                            vector = directions[chunk_at[begin : begin + max(8, len(words[item]))]].sum(axis=0)
                            cosine = float(vector @ latent[item] / (np.linalg.norm(vector) + 1e-12))
                            if cosine < least_cosine:
                                continue
                            common = lcs_length(words[item], chunk[a:b]) / len(words[item])
                            answered = lcs_length(answers[item], chunk[a:b]) == len(answers[item])
                            if common >= (least_with_answer if answered else least_common) and common > best.get(item, (0,))[0]:
                                best[item] = (common, cosine, answered, start + a)
                    if start + stride + 2 * longest >= len(own):
                        break
                out += [(doc_id, ids[item], cosine, common, answered, start) for item, (common, cosine, answered, start) in best.items()]
            yield pd.DataFrame(out, columns=["doc_id", "item_id", "cosine", "common", "has_answer", "start_word"])

    fields = T._parse_datatype_string("cosine double, common double, has_answer boolean, start_word long").fields
    schema = T.StructType([docs.schema["doc_id"], T.StructField("item_id", T.LongType()), *fields])
    return docs.select("doc_id", "text").mapInPandas(find, schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, rank: int = 128, least_cosine: float = 0.5, least_common: float = 0.7, least_with_answer: float = 0.5) -> DataFrame:
    """Documents that hold a benchmark passage: doc_id, item_id, cosine, common, has_answer, start_word.

    Benchmark passages get TF-IDF weights, with document frequencies from all documents, and a randomised SVD gives
    their latent space. Documents are read in overlapping windows as long as the item. Windows within `least_cosine` of
    it there are aligned with it: `least_common` of the item's words in order are a match, or `least_with_answer` of them
    if its last sentence is there in full. Of several matches with an item, the closest is returned. Verbatim passages match
    without that search. Items are only passed over where a stretch of the document has too few of their words for a match.

    The benchmark is taken in blocks of ITEMS_AT_ONCE items, so what tasks receive has a fixed bound. Items and texts
    that are null or have no words match nothing; an item_id has to be an integer; repeated rows are searched one by one.
    """
    items = store_table(benchmark.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL"), "benchmark_items")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        rows = [r for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect() if folded_words(r["text"])]
        if rows:
            part = _search(docs, rows, rank, least_cosine, least_common, least_with_answer)
            found = part if found is None else found.unionByName(part)
    if found is None:
        found = docs.where("false").select("doc_id", F.expr("0L AS item_id"), F.expr("0D AS cosine"), F.expr("0D AS common"), F.lit(False).alias("has_answer"), F.expr("0L AS start_word"))
    return found
