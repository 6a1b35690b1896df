"""Spelling variants, the prefix trie and line removal against brute-force versions. All texts and turns are made up here."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from dropwise.llm import conversations
from dropwise.llm.conversations import prefix_trie
from dropwise.llm.lines import drop_repeated_lines, first_occurrences
from dropwise.llm.variants import one_edit_pairs, spelling_variants

SPACE = " \t\n\x0b\x0c\r"


def edits(word, letters):
    """All words one edit away, by trying every edit."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters} - {word}


def slow_variants(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", t.translate(lower)) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= 3}
    letters = set("".join(counts))
    near = {w: edits(w, letters) & counts.keys() - {w} for w in counts}
    best = {w: min(v, key=lambda x: (-counts[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_one_edit_pairs_come_once():
    rng = random.Random(3)
    for alphabet in ("ab", "abcdé"):
        words = {n: sorted({"".join(rng.choice(alphabet) for _ in range(n)) for _ in range(40)}) for n in (4, 5)}
        pairs = list(one_edit_pairs(words[4], words[5]))
        expected = {frozenset((w, v)) for w in words[4] for v in edits(w, alphabet) & {*words[4], *words[5]} - {w}}
        assert len(pairs) == len(expected) and {frozenset(p) for p in pairs} == expected
    assert list(one_edit_pairs([], ["a"])) == [] and list(one_edit_pairs(["a"], [])) == []


def test_spelling_variants_match_brute_force(spark):
    rng = random.Random(5)
    stems = ["".join(rng.choice("abeÉéÿ") for _ in range(rng.randrange(4, 9))) for _ in range(60)]
    texts = [" ".join(rng.choice(stems)[rng.randrange(2) :] + "a" * rng.randrange(2) for _ in range(200)) + "." for _ in range(30)]
    long = "ab" * 200
    texts += [None, "", "12 34", "x×÷yz ÀÈ", *[f"{long} {long}c {long[1:]}"] * 3, "Colour COLOUR colour color-Color;color colours"] * 2
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n int")
    got = [tuple(r) for r in spelling_variants(docs).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got)) and set(got) == slow_variants(texts)
    assert spelling_variants(docs.limit(0)).count() == 0


def test_giant_words_are_compared(spark):
    giant = "ab" * 30_000
    docs = spark.createDataFrame([(f"{giant} {giant}c {giant[1:]}",)] * 3, "text string")
    assert {len(r.word): r.n_near for r in spelling_variants(docs).collect()} == {59_999: 1, 60_000: 2, 60_001: 1}


def slow_trie(convs):
    members, ends, words = defaultdict(list), defaultdict(list), {}
    for c in sorted(convs):
        turns = [(r or "", t or "") for r, t in convs[c]]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            words[tuple(turns[:d])] = len(re.findall(r"[^\x20\x09-\x0D]+", turns[d - 1][1])) if d else 0
        ends[tuple(turns)].append(c)
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, some in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(some) - 1) * words[node]
    return sorted(
        (some[0], len(node), members[node[:-1]][0] if node else -1, len(some), children[node], leaves[node], saved[node], hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest())
        for node, some in members.items()
    )


@pytest.mark.parametrize("shard", [3, 4096])
def test_prefix_trie_matches_brute_force(spark, monkeypatch, shard):
    monkeypatch.setattr(conversations, "SHARD_CONVERSATIONS", shard)
    rng = random.Random(6)
    turns = [("user", "Hi there"), ("user", "hello you"), ("assistant", ""), (None, "what is it"), ("user", None), ("", "a b c")]
    convs = {c: [rng.choice(turns[: 2 + d]) for d in range(rng.randrange(6))] for c in rng.sample(range(-5, 400), 120)}
    convs[500] = [turns[0]] * 300
    rows = [(c, None if i == 0 else i, r, t, "x") for c, some in convs.items() for i, (r, t) in enumerate(some)] + [(None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node string").repartition(7)
    ids = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    got = sorted(tuple(-1 if v is None else v for v in r) for r in prefix_trie(table, ids).collect())
    assert got == slow_trie(convs)
    assert len(prefix_trie(table).where("depth = 0 AND n_convs = " + str(sum(map(bool, convs.values())))).collect()) == 1
    assert prefix_trie(table.limit(0)).count() == 0


def slow_lines(docs, least_chars=20):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

    def key(line):
        return line.strip(SPACE).translate(lower)

    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            if i is not None and len(key(line)) >= least_chars:
                holders[key(line)].add(i)
    out = []
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if i is None or len(holders[key(x)]) < 3 or i == max(holders[key(x)])]
        out.append((i, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(8)
    lines = [f"Line number {i} is long enough" for i in range(12)] + ["short", "", "  \t", "é" * 20, "ÀÉ" + "x" * 17, "In every document, more or less"]
    docs = []
    for i in range(90):
        own = [rng.choice(["", " ", "\r"]) + rng.choice([str.upper, str])(rng.choice(lines)) + rng.choice(["", "\x0b", " "]) for _ in range(rng.randrange(9))]
        docs.append((i * 3, "\n".join([*own, lines[-1], lines[-1]])))
    return docs + [(None, lines[-1]), (500, None), (501, ""), (502, "\n\n"), docs[4], docs[4], (docs[5][0], "another text\n" + lines[-1])]


@pytest.mark.parametrize("parts", [1, 8])
def test_repeated_lines_match_brute_force(spark, lined, parts):
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in lined], "doc_id long, text string, n_dropped int, mark string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        assert sorted((tuple(r) for r in drop_repeated_lines(table).collect()), key=str) == slow_lines(lined)
        assert drop_repeated_lines(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_lines_after_the_last_repeated_one_stay(spark):
    shared = "A line that several documents share"
    docs = [(i, "\n".join(["first"] * before + [shared] + [f"own {i}", "", "end"] * 4)) for i, before in enumerate([0, 3, 6, 7, 8, 15])]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    assert sorted((tuple(r) for r in drop_repeated_lines(table).collect()), key=str) == slow_lines(docs)


def test_a_line_may_span_batches_and_partitions():
    """However the sorted rows are cut, the verdicts name the same lines."""
    rng = random.Random(9)
    rows = sorted({(k, k, -rng.randrange(8), 0, p) for k in (1, 2, 2, 3, 4) for p in range(12)})
    rows = [(a, b, -d, m, p) for a, b, d, m, p in rows]
    docs = defaultdict(set)
    for k, _, d, _, _ in rows:
        docs[k].add(d)
    expected = {(k, d, p) for k, _, d, _, p in rows if len(docs[k]) >= 3 and d < max(docs[k])}
    boundaries = [i for i in range(1, len(rows)) if rows[i][:3] != rows[i - 1][:3]]  # a document's rows of one line stay together
    for _ in range(60):
        cuts = sorted(rng.sample(boundaries, rng.randrange(5)))
        out = []
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            step = rng.randrange(1, 9)
            frames = [pd.DataFrame(rows[i : min(i + step, b)], columns=["h1", "h2", "doc_id", "mark", "position"]) for i in range(a, b, step)]
            out += [r for f in first_occurrences(iter(frames), 3) for r in f.itertuples(index=False)]
        found, largest = Counter(), defaultdict(int)
        for r in out:
            if r.state == "edge":
                found[r.h1] += r.documents
                largest[r.h1] = max(largest[r.h1], r.doc_id)
        opened = [r for r in out if r.state == "open" and found[r.h1] >= 3 and r.doc_id < largest[r.h1]]
        dropped = [(r.h1, r.doc_id, r.position) for r in [*opened, *(r for r in out if r.state == "drop")]]
        assert len(dropped) == len(set(dropped)) and set(dropped) == expected
