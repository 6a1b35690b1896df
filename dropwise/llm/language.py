"""Language identification by a small convolutional network over the bytes of a text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)


@dataclass
class ByteNetwork:
    """Filters over the last axis of `taps` (offset, byte, filter); wide ones use all offsets, narrow ones the first."""

    taps: np.ndarray
    bias: np.ndarray
    dense: np.ndarray
    dense_bias: np.ndarray
    languages: list[str]

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per window (rows of WINDOW bytes) and filter: the largest response and where it is."""
        reach = len(self.taps) - 1
        flat = np.concatenate((data.ravel(), np.zeros(reach, dtype=np.uint8)))
        n = data.size
        response = self.taps[0].take(flat[:n], axis=0)
        for k in range(1, reach + 1):
            response += self.taps[k].take(flat[k : k + n], axis=0)
        response = response.reshape(len(data), WINDOW, -1)
        return response.max(axis=1) + self.bias, response

    def probabilities(self, data: np.ndarray) -> np.ndarray:
        out = []
        for at in range(0, len(data), 64):
            top, _ = self.pooled(data[at : at + 64])
            out.append(softmax(np.maximum(top, 0) @ self.dense + self.dense_bias))
        return np.concatenate(out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut whole texts into windows; also each window's text and its number of text bytes. Zeros part the texts."""
    reach = max(WIDTHS) - 1
    counts = np.array([-(-(len(t) + reach) // WINDOW) for t in texts])
    data = np.frombuffer(b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist(), strict=True)), dtype=np.uint8)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    filled = np.clip(np.array([len(t) for t in texts])[owner] - place * WINDOW, 1, WINDOW)
    return data.reshape(-1, WINDOW), owner, filled


def train_network(texts: list[bytes], labels: list[str], filters: int = 12, steps: int = 500, batch: int = 64, rate: float = 0.01, seed: int = 5) -> ByteNetwork:
    """Fit the filters and the output layer to windows of labelled text, by Adam on the cross entropy."""
    rng = np.random.RandomState(seed)
    languages = sorted(set(labels))
    total = filters * len(WIDTHS)
    mask = np.zeros((max(WIDTHS), 1, total), dtype=np.float32)
    for w, width in enumerate(WIDTHS):
        mask[:width, :, w * filters : (w + 1) * filters] = 1
    taps = (rng.randn(max(WIDTHS), 256, total) * 0.1).astype(np.float32) * mask
    net = ByteNetwork(taps, np.zeros(total, np.float32), (rng.randn(total, len(languages)) * 0.1).astype(np.float32), np.zeros(len(languages), np.float32), languages)
    data = np.stack([np.frombuffer(t[:WINDOW].ljust(WINDOW, b"\0"), dtype=np.uint8) for t in texts])
    wanted = np.array([languages.index(x) for x in labels])
    weights = [net.taps, net.bias, net.dense, net.dense_bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        pick = rng.randint(0, len(data), batch)
        x = data[pick]
        top, response = net.pooled(x)
        hidden = np.maximum(top, 0)
        error = softmax(hidden @ net.dense + net.dense_bias)
        error[np.arange(batch), wanted[pick]] -= 1
        error /= batch
        back = (error @ net.dense.T) * (top > 0)
        where = response.argmax(axis=1)
        d_taps = np.zeros_like(net.taps)
        padded = np.concatenate((x, np.zeros((batch, len(taps)), np.uint8)), axis=1)
        for k in range(len(taps)):
            np.add.at(d_taps[k], (np.take_along_axis(padded, where + k, axis=1), np.arange(total)[None, :]), back)
        for i, g in enumerate((d_taps * mask, back.sum(axis=0), hidden.T @ error, error.sum(axis=0))):
            first[i] += 0.1 * (g - first[i])
            second[i] += 0.01 * (g * g - second[i])
            weights[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return net


def training_windows(docs: DataFrame, per_language: int, seed: int) -> tuple[list[bytes], list[str]]:
    """At most `per_language` documents of each language, chosen by a hash of doc_id, with four passages of each."""
    known = docs.where("lang IS NOT NULL AND length(text) > 0")
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30))
    sizes = known.groupBy("lang").count()
    near = known.select("doc_id", "lang", "text", draw.alias("draw")).join(F.broadcast(sizes), "lang").where(F.col("draw") * F.col("count") <= F.lit((1 << 30) * 2 * per_language))
    ranked = near.withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("draw", "doc_id"))).where(F.col("k") <= per_language)
    starts = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda k: F.substr("text", (F.pmod(F.xxhash64("draw", k), F.greatest(F.length("text") - WINDOW // 2, F.lit(1))) + 1).cast("int"), F.lit(WINDOW)))
    rows = ranked.select("lang", F.explode(starts).alias("passage")).orderBy("lang", F.xxhash64("passage")).collect()
    return [r["passage"].encode("utf-8", "replace") for r in rows], [r["lang"] for r in rows]


def identify_languages(docs: DataFrame, held_out: str = "crc32(cast(doc_id AS string)) % 4 = 2", per_language: int = 600, seed: int = 11) -> DataFrame:
    """Predict the language of every whole text with a byte network trained on the other part of the labelled texts.

    Documents for which the condition `held_out` holds are never learned from. At most `per_language` documents of
    each language are used for training, on the driver; all texts are then read in windows of 256 bytes, whose
    probabilities are averaged by length. Predictions see the text alone.

    Null texts and texts without a letter are `und` with score 0, as is everything if no text has a language. Null
    languages are not learned from; repeated rows are predicted one by one. Returns doc_id, held_out, lang_pred, score.
    """
    is_held = F.coalesce(F.expr(held_out), F.lit(False))
    texts, labels = training_windows(docs.where(~is_held), per_language, seed)
    net = train_network(texts, labels) if texts else None

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang_pred": "und", "score": 0.0}, index=texts.index)
            rows = np.flatnonzero(texts.notna().to_numpy()) if net else []
            group, size = [], 0
            for i, row in enumerate(rows):
                group.append(row)
                size += len(texts.iat[row])
                if size > 1 << 22 or i == len(rows) - 1:
                    data, owner, filled = byte_windows([texts.iat[r].encode("utf-8", "replace") for r in group])
                    chance = net.probabilities(data) * filled[:, None]
                    each = np.stack([np.bincount(owner, c, len(group)) for c in chance.T], axis=1) / np.bincount(owner, filled, len(group))[:, None]
                    out.iloc[group, 0] = np.array(net.languages, dtype=object)[each.argmax(axis=1)]
                    out.iloc[group, 1] = np.clip(each.max(axis=1), 0, 1)
                    group, size = [], 0
            yield out

    letters = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    guess = F.pandas_udf(predict, "lang_pred string, score double")(letters)
    return docs.select("doc_id", is_held.alias("held_out"), guess.alias("g")).select("doc_id", "held_out", "g.*")
