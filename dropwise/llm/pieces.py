"""SentencePiece vocabularies: the model's own piece ids for texts of any length, and back.

The model merges neighbouring pieces by rank. What it arrives at is the only path through the text on which any two
neighbouring pieces are what it makes of the two together. So a giant text can be cut into chunks: for each, a matrix says
which pieces over its left cut (rows) go on to which pieces over its right cut (columns), 0 for yes and minus infinity for
no. Max-plus products of the matrices, which are associative, give the piece over every cut, and then every chunk is encoded by
itself.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dropwise.plans.storage import store_table

MODEL_FILE = "piece_bpe_32k.model"
CHUNK = 1 << 15
#: Pairs of pieces whose merging a worker remembers.
KNOWN_PAIRS = 300_000
#: Chunks that a task turns into ids at once.
CHUNKS_AT_ONCE = 32
SPACE = "▁"
#: Spaces go with the word behind them and a line break stands alone. `Vocabulary` checks that no piece spans two of these.
SEGMENT = re.compile(r"\n| *[^ \n]+| +")
_OUT = float("-inf")


class Vocabulary:
    """Pieces of a SentencePiece model file that merges by rank. Characters that no piece has are written as bytes."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor
        from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec, TrainerSpec

        with open(model_file, "rb") as f:
            model = ModelProto.FromString(f.read())
        if model.trainer_spec.model_type != TrainerSpec.BPE:
            raise ValueError("this vocabulary doesn't merge by rank")
        kinds = ModelProto.SentencePiece
        self.texts: list[bytes] = []
        self.pieces: dict[str, int] = {}
        self.bytes = [0] * 256
        for i, piece in enumerate(model.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece.piece[1:-1], 16)]))
            elif piece.type in (kinds.NORMAL, kinds.USER_DEFINED):
                text = piece.piece.replace(SPACE, " ")
                self.texts.append(text.encode())
                self.pieces[text] = i
            else:
                self.texts.append(b"")
        #: The model as it is, but for the space that it puts first: `encode` gets texts that have it.
        model.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=True))
        self.model = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.longest = max(map(len, self.pieces))
        texts = list(self.pieces)
        #: Pieces that merging arrives at; the others never appear.
        self.used = {t for t, ids in zip(texts, self.model.encode(texts, num_threads=1), strict=True) if ids == [self.pieces[t]]}
        self.beginnings = {p[:k] for p in self.pieces for k in range(1, len(p) + 1)}
        if any(len(SEGMENT.findall(p)) > 1 for p in self.pieces):
            raise ValueError("a piece of this vocabulary spans two words")
        self.neighbours: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> list[int]:
        """The model's piece ids of a text that begins with the space it would put first.

        Characters that mean something else to the model are written as bytes.
        """
        if SPACE not in text and "\0" not in text:
            return self.model.encode(text)
        out = []
        for part in re.split(f"([{SPACE}\0])", text):
            out += [self.bytes[x] for x in part.encode()] if part in (SPACE, "\0") else self.model.encode(part)
        return out

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """As `encode`, for many texts. The model reads whole texts in one call, as calls for single words cost more than merging."""
        marked = [SPACE in t or "\0" in t for t in texts]
        found = self.model.encode_as_numpy(["" if m else t for t, m in zip(texts, marked)], num_threads=1)
        return [np.array(self.encode(t), dtype=np.int32) if m else ids for t, m, ids in zip(texts, marked, found, strict=True)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")

    def ends(self, text: str, start: int) -> Iterator[int]:
        """Where pieces that start there may end; a character without a piece stands for its bytes."""
        if text[start] not in self.pieces:
            yield start + 1
        end = start + 1
        while end <= len(text) and text[start:end] in self.beginnings:
            if text[start:end] in self.used:
                yield end
            end += 1

    def over_cut(self, text: str, cut: int) -> list[tuple[int, int]]:
        """Pieces (start, end) that hold the character before a cut; at the start of a text, an empty one."""
        starts = range(max(0, cut - self.longest), cut)
        return [(a, b) for a in starts for b in self.ends(text, a) if b >= cut] if cut else [(0, 0)]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the model leaves two pieces apart when they are neighbours."""
        if left not in self.pieces or right not in self.pieces:
            return True
        found = self.neighbours.get((left, right))
        if found is None:
            if len(self.neighbours) > KNOWN_PAIRS:
                self.neighbours.clear()
            found = self.neighbours[left, right] = self.model.encode(left + right) == [self.pieces[left], self.pieces[right]]
        return found

    def walk(self, text: str, sources: list[tuple[int, int]], until: int) -> dict[tuple[int, int], int]:
        """Pieces that hold the character before `until`, each with a bitmap of the source pieces that lead to it."""
        ending: dict[int, dict[int, int]] = {}  # end -> start of a piece -> sources
        for k, (a, b) in enumerate(sources):
            ending.setdefault(b, {})[a] = 1 << k
        for at in range(min(ending), until):
            before = ending.pop(at, None)
            for end in self.ends(text, at) if before else ():
                piece, led = text[at:end], 0
                for a, some in before.items():
                    if self.may_follow(text[a:at], piece):
                        led |= some
                if led:
                    ending.setdefault(end, {})[at] = led
        return {(a, b): some for b, pieces in ending.items() for a, some in pieces.items()}

    def transfer(self, text: str, low: int, high: int) -> tuple[np.ndarray, list[int]]:
        """Which pieces over the cut at `low` lead to which over the cut at `high`, and how far the latter reach beyond it.

        `text` also holds the characters around the chunk, as far as a piece can reach.
        """
        sources, targets = self.over_cut(text, low), self.over_cut(text, high)
        words = [low + m.start() for m in SEGMENT.finditer(text[low:high]) if m.start()]
        if words:  # what lies between the first and the last word's start leads on in any case
            led = [some for (_, b), some in self.walk(text, sources, words[0]).items() if b == words[0]]
            into = np.array([any(some >> k & 1 for some in led) for k in range(len(sources))])
            onward = self.walk(text, [(words[-1], words[-1])], high)
            feasible = into[:, None] & np.array([t in onward for t in targets])
        else:
            onward = self.walk(text, sources, high)
            feasible = np.array([[bool(onward.get(t, 0) >> k & 1) for t in targets] for k in range(len(sources))])
        return np.where(feasible, 0.0, _OUT), [b - high for _, b in targets]


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Max-plus products of two stacks of matrices."""
    return (a[..., :, :, None] + b[..., None, :, :]).max(axis=-2)


def cut_states(matrices: np.ndarray) -> list[int]:
    """The best state at every cut, from state 0 at the text's start to its end: a scan by doubling, then one walk back."""
    before = matrices.copy()
    step = 1
    while step < len(before):
        before[step:] = product(before[:-step], before[step:])
        step *= 2
    states = [int(before[-1][0].argmax())]
    for k in range(len(matrices) - 1, 0, -1):
        states.append(int((before[k - 1][0] + matrices[k][:, states[-1]]).argmax()))
    return [0, *states[::-1]]


def chunk_edges(matrices: list[np.ndarray], reaches: list[list[int]]) -> list[int]:
    """How far the piece over each cut reaches beyond it, from the chunks' `transfer` results in order."""
    size = max(max(m.shape) for m in matrices)
    padded = np.stack([np.pad(m, [(0, size - n) for n in m.shape], constant_values=_OUT) for m in matrices])
    return [0, *(reach[state] for reach, state in zip(reaches, cut_states(padded)[1:], strict=True))]


def encode_documents(docs: DataFrame, model_file: str | None = None, chunk: int = CHUNK) -> DataFrame:
    """Encode every whole text as the piece ids that a SentencePiece model gives it.

    `model_file` defaults to a file of the folder that the environment variable TOKENIZER_DIR names. The driver reads it
    and broadcasts its pieces, a few MB: a worker process keeps one copy while its tasks use it. Texts
    longer than `chunk` characters are cut and take part in the scan, which gives them the same ids as in one piece. A space
    is put before the text, as the model does. Unlike the model, this writes the character "▁" as bytes, to tell it from a space.

    A null text has null ids; an empty one has none; repeated rows are encoded one by one. Returns doc_id, n_pieces,
    ids and same_text: whether the ids decode to the text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)))
    reach = vocabulary.value.longest
    if chunk < reach:
        raise ValueError(f"chunks need at least {reach} characters")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = vocabulary.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = [" " + t if t else "" for t in part["text"]]
                found = own.encode_all(texts)
                same = [own.decode(i.tolist()) == t for t, i in zip(texts, found)]
                ids = [None if t is None else i for t, i in zip(part["text"], found)]
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "n_pieces": list(map(len, found)), "ids": ids, "same_text": same})

    result = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_pieces long, ids array<int>, same_text boolean").fields])
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    short = docs.where(~is_long).select("doc_id", "text").mapInPandas(encode, result)

    whole = F.concat(F.lit(" "), F.col("text"))
    cuts = F.sequence(F.lit(0), F.ceil((F.length("text") + 1) / chunk).cast("int") - 1)

    def part(k: Column) -> Column:
        """A chunk with what pieces may reach on both sides: `low` is where it begins, `high` where it ends."""
        low, left = F.when(k == 0, 0).otherwise(reach), F.length("text") + 1 - k * chunk
        text = F.substr(whole, k * chunk - low + 1, low + chunk + reach)
        return F.struct(k.alias("k"), text.alias("part"), low.alias("low"), (low + F.least(left, F.lit(chunk))).alias("high"))

    pieces = F.transform(cuts, part)
    rows = docs.where(is_long).select("doc_id", F.monotonically_increasing_id().alias("row"), pieces.alias("parts"))
    chunks = store_table(rows.select("doc_id", "row", F.explode("parts").alias("p")).select("doc_id", "row", "p.*"), "piece_chunks")

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = vocabulary.value
        for b in batches:
            made = [own.transfer(*chunk) for chunk in zip(b["part"], b["low"], b["high"])]
            yield pd.DataFrame({"row": b["row"], "k": b["k"], "matrix": [m.tobytes() for m, _ in made], "reaches": [r for _, r in made]})

    def scan(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("k")
        reaches = [list(r) for r in group["reaches"]]
        edges = chunk_edges([np.frombuffer(m).reshape(-1, len(r)) for m, r in zip(group["matrix"], reaches)], reaches)
        return pd.DataFrame({"row": group["row"], "k": group["k"], "enter": edges[:-1], "leave": edges[1:]})

    moves = chunks.drop("doc_id").mapInPandas(matrices, "row long, k int, matrix binary, reaches array<int>")
    states = moves.groupBy("row").applyInPandas(scan, "row long, k int, enter int, leave int")

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = vocabulary.value
        for batch in batches:
            for at in range(0, len(batch), CHUNKS_AT_ONCE):
                b = batch.iloc[at : at + CHUNKS_AT_ONCE]
                edges = zip(*(b[c] for c in ("part", "low", "high", "enter", "leave")), strict=True)
                texts = [t[low + i : high + j] for t, low, high, i, j in edges]
                ids = own.encode_all(texts)
                same = [own.decode(i.tolist()) == t for t, i in zip(texts, ids)]
                yield b[["doc_id", "row", "k"]].assign(ids=ids, same=same)

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("row long, k int, ids array<int>, same boolean").fields])
    done = chunks.join(states, ["row", "k"]).select("doc_id", "row", "k", "part", "low", "high", "enter", "leave").mapInPandas(finish, schema)
    long = done.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.sort_array(F.collect_list(F.struct("k", "ids"))).alias("all"), F.min("same").alias("same_text"))
    long = long.select("doc_id", F.flatten("all.ids").alias("ids"), "same_text")
    return short.unionByName(long.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "same_text"))


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and text of encoded documents (doc_id, ids), without the space that encoding put first. Null ids: null text."""
    vocabulary = Vocabulary(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else vocabulary.decode(list(i))[1:] for i in ids], dtype=object)

    return encoded.select("doc_id", F.pandas_udf(decode, "string")("ids").alias("text"))
