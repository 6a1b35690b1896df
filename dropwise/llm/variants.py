"""Group spelling variants: words of a corpus that differ by one inserted, deleted or replaced code point.

The vocabulary is a minimised acceptor. It is composed with a transducer that makes exactly one edit, and with itself again;
what the composition accepts are the near pairs. Two words one edit apart share the half before or the half behind the
edit. So the composition falls into partitions by the state that the shared half leads to from the initial state (of the
acceptor, or of that of the reversed words), and every partition needs the words of one state only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dropwise.plans.storage import store_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Shorter words have so many neighbours by chance that an edit says nothing.
LEAST_CHARS = 5
#: Rarer words are left out of the vocabulary.
LEAST_COUNT = 3
#: A near word is a word's form if it is at least this many times as frequent.
DOMINANCE = 2
#: Words of the vocabulary for each task that compares them.
WORDS_PER_TASK = 20_000


def count_words(docs: DataFrame, least_chars: int = LEAST_CHARS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Runs of Latin letters in `docs` (text), A-Z lower-cased, that are long and frequent enough: word and n."""
    runs = docs.select(F.explode(F.split(F.translate("text", _UPPER, _UPPER.lower()), "[^a-zÀ-ÿ]+")).alias("word"))
    return runs.where(F.length("word") >= least_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


class Acceptor:
    """Minimised acceptors of sets of strings that share their states: equal right languages are one state.

    A state is a dict from a letter to the next state; the empty dict is the accepting end of every string. Strings of one
    set have the same length, so no state is both an end and a way on.
    """

    def __init__(self) -> None:
        self.end: dict = {}
        self.states: dict[tuple, dict] = {}
        self.shared: dict[tuple[int, int], list[str]] = {}

    def state(self, arcs: dict) -> dict:
        return self.states.setdefault(tuple((letter, id(state)) for letter, state in arcs.items()), arcs)

    def add(self, words: list[str], at: int = 0) -> dict | None:
        """The initial state of an acceptor of sorted, distinct words, from their letter `at` on; none without words."""
        if not words:
            return None
        first, last = words[0], words[-1]
        if first == last:
            branch, state = len(first), self.end
        else:
            branch = next(i for i in range(at, len(first)) if first[i] != last[i])
            state = self.state({c: self.add(list(some), branch + 1) for c, some in groupby(words, key=lambda w: w[branch])})
        for letter in reversed(first[at:branch]):
            state = self.state({letter: state})
        return state

    def common(self, p: dict, q: dict) -> list[str]:
        """Strings that lead from both states to the end."""
        key = (id(p), id(q)) if id(p) < id(q) else (id(q), id(p))
        found = self.shared.get(key)
        if found is None:
            read = []
            while len(p) == len(q) == 1:  # no branch: read on without a call for every letter
                ((letter, p),) = p.items()
                if letter not in q:
                    break
                read.append(letter)
                q = q[letter]
            else:
                if p is self.end or q is self.end:
                    rests = [""] if p is q else []
                else:
                    rests = [c + rest for c in p if c in q for rest in self.common(p[c], q[c])]
                start = "".join(read)
                found = [start + rest for rest in rests]
            found = self.shared[key] = found or []
        return found


def one_edit_pairs(same: list[str], longer: list[str]) -> Iterator[tuple[str, str]]:
    """Pairs that one edit turns into each other: two words of `same`, or one of `same` and one of `longer`.

    The words of `same` have one length, those of `longer` are one letter longer; both lists are sorted and distinct. This
    walks the composition of the acceptor, a transducer with one edit, and the acceptor again. Before the edit both sides
    read the same letters; after it they are left with the strings that both states accept. A letter is inserted only
    behind its equals, so every pair comes once.
    """
    acceptor = Acceptor()
    todo = [("", acceptor.add(same), acceptor.add(longer))]
    while todo:
        read, p, q = todo.pop()
        if p is None:
            continue
        arcs = list(p.items())
        for i, (c, after_c) in enumerate(arcs):
            for d, after_d in arcs[:i]:
                for rest in acceptor.common(after_c, after_d):
                    yield read + c + rest, read + d + rest
            todo.append((read + c, after_c, q.get(c) if q else None))
        for d, after_d in q.items() if q else ():
            for rest in acceptor.common(p, after_d):
                if not rest.startswith(d):
                    yield read + rest, read + d + rest


def _halves(words: DataFrame) -> DataFrame:
    """Each word under the halves that it may share with a word of its length or longer, and with a shorter one.

    Words of `size` and `size` + 1 letters meet by their first or last size / 2 letters, whichever the edit leaves alone.
    """
    sizes = words.withColumn("size", F.explode(F.array(F.length("word"), F.length("word") - 1)))
    half = F.floor(F.col("size") / 2).cast("int")
    both = F.array(
        F.struct(F.lit(True).alias("front"), F.left("word", half).alias("half")),
        F.struct(F.lit(False).alias("front"), F.right("word", half).alias("half")),
    )
    return sizes.withColumn("key", F.explode(both)).select("size", "key.front", "key.half", "word", "n")


def _near_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word and shared half: the number of near words, and the most frequent one (the smallest of equals)."""
    rows = (row for f in frames for row in zip(f["size"].tolist(), f["front"].tolist(), f["half"].tolist(), f["word"].tolist(), f["n"].tolist()))
    out: list[tuple] = []
    for (size, front, half), group in groupby(rows, key=lambda r: r[:3]):
        counts = {row[3]: row[4] for row in group}
        if len(counts) < 2:
            continue
        cut = len(half)
        rests = sorted(w[cut:] if front else w[: len(w) - cut] for w in counts)
        near: dict[str, tuple[int, int, str]] = {}
        for pair in one_edit_pairs([r for r in rests if len(r) == size - cut], [r for r in rests if len(r) > size - cut]):
            a, b = (half + r for r in pair) if front else (r + half for r in pair)
            if not front and a[:cut] == b[:cut]:
                continue  # they share their first half as well, and meet there
            for word, other in ((a, b), (b, a)):
                found, least, best = near.get(word, (0, 0, ""))
                near[word] = (found + 1, *min((least, best), (-counts[other], other)))
        out += [(word, found, -least, best) for word, (found, least, best) in near.items()]
        if len(out) >= 10_000:
            yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near"])
            out = []
    yield pd.DataFrame(out, columns=["word", "n_near", "near_n", "near"])


def _roots(forms: DataFrame) -> DataFrame:
    """Follow word -> form to the end for every word that has a form.

    Every pass doubles the steps taken. A form is at least twice as frequent as its word, so a few passes do.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        stepped = store_table(roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root"), "onward"), "variant_roots")
        roots = stepped.select("word", "root")
        if stepped.where("onward IS NOT NULL").isEmpty():
            return roots


def group_variants(words: DataFrame) -> DataFrame:
    """The more frequent spelling of every word of a vocabulary (word, n; every word once).

    Returns word, n, n_near (words one edit away), form (the most frequent of them, the smallest of equals, if it is DOMINANCE
    times as frequent as the word), form_n, and root: the last word that forms lead to, the word itself if it has no form.
    Words that are null are ignored; an empty vocabulary gives an empty result.
    """
    words = store_table(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "vocabulary")
    tasks = 1 + words.count() // WORDS_PER_TASK
    key = ["size", "front", "half"]
    found = _halves(words).repartition(tasks, *key).sortWithinPartitions(*key)
    found = found.mapInPandas(_near_words, "word string, n_near long, near_n long, near string")
    best = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    near = best.select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n"))
    joined = words.join(near, "word", "left")
    has_form = F.col("form_n") >= DOMINANCE * F.col("n")
    forms = store_table(
        joined.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("form")).alias("form"), F.when(has_form, F.col("form_n")).alias("form_n")
        ),
        "variant_forms",
    )
    roots = _roots(forms.where("form IS NOT NULL"))
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """`group_variants` of the words in `docs` (text). Null texts have no words."""
    return group_variants(count_words(docs))
