"""Operators over documents, against brute-force versions, round trips and held-out labels. All texts are made up here."""

import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dropwise.llm.contamination import answer_words, find_contamination, lcs_length
from dropwise.llm.language import identify_languages
from dropwise.llm.licenses import TEMPLATES, align, find_licenses, increasing
from dropwise.llm.neardup import near_duplicates
from dropwise.llm.perplexity import judge_perplexity, kneser_ney, ngrams
from dropwise.llm.pieces import MODEL_FILE, Vocabulary, chunk_edges, decode_documents, encode_documents
from dropwise.llm.rules import judge_quality
from dropwise.llm.sharding import shard_documents
from dropwise.llm.words import folded_words, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, block string"
ENGLISH = "the of and to in that is was for with river house morning people water light under story winter garden".split()
GERMAN = "der die und das nicht mit wir haus morgen leute wasser licht unter geschichte winter garten straße schön über auch".split()


def sentence(rng, words, n):
    return " ".join(rng.choice(words) + str(rng.randrange(50)) * (rng.random() < 0.3) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    out = []
    for i in range(120):
        lang, words = (("en", ENGLISH), ("de", GERMAN))[i % 2]
        out.append((i, sentence(rng, words, rng.randrange(30, 90)), lang, f"s{i % 3}", 0, "x", "y"))
    odd = [None, "", " \n\t", "a", "Zwölf Boxkämpfer " * 3, "123 456 !!", "é" * 70_000, out[1][1], out[1][1], "▁▁ x  y\r\n\n z "]
    out += [(200 + k, t, None if k % 2 else "en", None, None, None, None) for k, t in enumerate(odd)]
    return out + [out[3], (None, "no id here at all", "en", "s1", 1, "", "")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_word_hashes_depend_on_words_alone():
    texts = [b"a bb  ccc", b"", b"\n", b"bb a", b"x" * 3_000_000 + b" a"]
    hashes, starts = word_hashes(texts)
    parts = [hashes[a:b].tolist() for a, b in zip(starts, starts[1:])]
    assert [len(p) for p in parts] == [3, 0, 0, 2, 2]
    assert parts[3] == parts[0][1::-1] and parts[4][1] == parts[0][0] and len(set(hashes.tolist())) == 4


def test_shards_are_even_and_gapless(docs, rows, empty):
    got = shard_documents(docs, shards=7).toPandas()
    counts = got.groupby("shard").slot.agg(["count", "min", "max", "nunique"])
    assert len(got) == len(rows) and counts["count"].max() - counts["count"].min() <= 1
    assert (counts["min"] == 0).all() and (counts["max"] + 1 == counts["count"]).all() and (counts["nunique"] == counts["count"]).all()
    assert set(got.law) == {"rows"} and got.grown_shard.isna().all()
    texts = Counter((len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    assert Counter(zip(got["size"], got.text_crc32)) == texts
    assert shard_documents(empty).count() == 0


def test_a_new_shard_moves_few_rows(spark):
    many = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    a, b = (shard_documents(many, shards=n).select("doc_id", F.col("shard").alias(f"s{n}")) for n in (8, 9))
    assert a.join(b, "doc_id").where("s8 <> s9").count() < 0.25 * 20_000  # 1/9 has to move; an even deal anew would move 8/9


def slow_counts(text):
    words = [w for w in text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
    spans = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    twice = {s for s, n in Counter(spans).items() if n > 1}
    covered = {k + j for k, s in enumerate(spans) if s in twice for j in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\r")]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_limits(spark, docs, rows, empty):
    extra = [(900, "# | a\n" * 9 + "b " * 30, "en", "s0", 0, "", ""), (901, " ".join(f"{w}***" for w in ENGLISH * 2), "en", "s0", 0, "", "")]
    got = judge_quality(docs.unionByName(spark.createDataFrame(extra, SCHEMA))).toPandas()
    assert len(got) == len(rows) + 2
    texts = {r[0]: r[1] or "" for r in rows + extra}
    for r in got.dropna(subset=["doc_id"]).itertuples():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_counts(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
    kept = dict(zip(got.doc_id, got.kept))
    assert not kept[900] and not kept[901] and not kept[200] and sum(kept[i] for i in range(120)) >= 115
    assert judge_quality(empty).count() == 0


def test_limits_follow_the_source(spark):
    """Tables are usual in one source and odd in the other, and so are long words."""
    rng = random.Random(14)
    prose = lambda n: " ".join(f"{rng.choice(ENGLISH)}{rng.randrange(99)}" for _ in range(n))
    table = lambda n: " ".join(f"{rng.choice(ENGLISH)}{rng.randrange(99)}" + " |" * (rng.random() < 0.5) for _ in range(n))
    terms = lambda n: " ".join(rng.choice(ENGLISH) * rng.randrange(1, 4) + str(rng.randrange(99)) for _ in range(n))
    texts = [(prose(100), "prose") for _ in range(300)] + [(rng.choice([table, terms])(100), "manuals") for _ in range(300)]
    texts += [(make(100), source) for source in ("prose", "manuals") for make in (table, terms)]
    rows = [(i, t, "en", source) for i, (t, source) in enumerate(texts)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert [kept[i] for i in range(600, 604)] == [False, False, True, True]
    assert sum(kept[i] for i in range(600)) >= 590


def test_languages_are_learned_from_the_other_part(docs, rows, empty):
    got = identify_languages(docs, per_language=60).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    lang = {r[0]: r[2] for r in rows if r[0] is not None and r[0] < 120}
    held = got[got.held_out & got.doc_id.isin(lang)]
    assert len(held) > 10 and (held.lang_pred == held.doc_id.map(lang)).mean() > 0.95
    assert all(r.held_out == (zlib.crc32(str(int(r.doc_id)).encode()) % 4 == 2) for r in got.dropna(subset=["doc_id"]).itertuples())
    assert set(got[got.doc_id.isin([200, 201, 202, 205])].lang_pred) == {"und"}
    assert identify_languages(empty).count() == 0


def test_kneser_ney_probabilities_sum_to_one(spark):
    words = Counter("banana bandana ananas band bad nab dab banana".split())
    counts = Counter(g for w, n in words.items() for g in ngrams(w) * n)
    letters = sorted({g[-1] for g in counts})
    asked = {h[:-1] + c for h in counts for c in letters}
    p = {r["gram"]: np.exp(r["log_p"]) for r in kneser_ney(spark.createDataFrame([(g, counts.get(g, 0)) for g in asked], "gram string, n long")).collect()}
    for context in {g[:-1] for g in counts}:
        assert sum(p[context + c] for c in letters) == pytest.approx(1)
    assert p["\x02\x02\x02b"] > p["\x02\x02\x02d"] > p["\x02\x02\x02s"] > 0


def test_perplexity_separates_noise(spark, docs, rows, empty):
    rng = random.Random(8)
    noise = [(1000 + k, " ".join("".join(rng.choices("qxzj#%&7", k=8)) for _ in range(40)), "en", "s", 0, "", "") for k in range(5)]
    trusted = spark.range(0, 120, 3).select(F.col("id").alias("doc_id"))
    got = judge_perplexity(docs.unionByName(spark.createDataFrame(noise, SCHEMA)), trusted).toPandas()
    assert len(got) == len(rows) + 5
    kept = dict(zip(got.doc_id, got.kept))
    assert not any(kept[1000 + k] for k in range(5)) and sum(kept[i] for i in range(120)) >= 118
    assert not kept[200] and not kept[201] and not kept[202]
    assert judge_perplexity(empty, trusted).count() == 0


def test_much_noise_does_not_move_the_perplexity_limit(spark, docs):
    rng = random.Random(12)
    noise = [(1000 + k, " ".join("".join(rng.choices("qxzj#%&7", k=8)) for _ in range(40)), "en", "s", 0, "", "") for k in range(80)]
    trusted = spark.range(0, 120).select(F.col("id").alias("doc_id"))
    got = judge_perplexity(docs.unionByName(spark.createDataFrame(noise, SCHEMA)), trusted).where("kept").toPandas()
    assert not (got.doc_id >= 1000).any() and got.doc_id.between(0, 119).sum() >= 118


def test_near_duplicates_match_all_pairs(spark, docs, rows, empty):
    rng = random.Random(6)
    base = sentence(rng, ENGLISH, 200).split()
    near = []
    for k in range(60):
        w = list(base)
        for _ in range(k % 8):
            w[rng.randrange(len(w))] = f"n{rng.randrange(10**6)}"
        near.append((2000 + k, " ".join(w), "en", "s", 0, "", ""))
    everything = rows + near
    got = near_duplicates(spark.createDataFrame(everything, SCHEMA)).toPandas()
    assert len(got) == len(everything)
    sets = {}
    for r in everything:
        if r[0] is not None:
            w = "".join(c if c.isalnum() or ord(c) > 126 or c.isspace() else " " for c in (r[1] or "").lower()).split()
            sets[r[0]] = {tuple(w[k : k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        moved = False
        for i in sets:
            for j in sets:
                both = len(sets[i] & sets[j])
                if both and both >= 0.8 * len(sets[i] | sets[j]) and root[i] > root[j]:
                    root[i], moved = root[j], True
        if not moved:
            break
    assert {r.doc_id: r.class_id for r in got.dropna(subset=["doc_id"]).itertuples()} == root
    assert near_duplicates(empty).count() == 0


def test_contamination_finds_verbatim_and_rephrased_passages(spark, docs, empty):
    rng = random.Random(9)
    items = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(40)) + f". The answer is u{k} v{k}.") for k in range(30)]
    bench = spark.createDataFrame([*items, (98, None), (99, "!!")], "item_id long, text string")
    filler = lambda n: sentence(rng, ENGLISH, n)
    words = items[7][1].split()
    rephrased = " ".join("so " + w if k % 4 == 0 else w for k, w in enumerate(words) if k % 7 != 3 or k > 38)
    planted = [(3000, f"{filler(300)} {items[3][1]} {filler(50)}"), (3001, items[4][1].upper()), (3002, f"{filler(20)} {rephrased} {filler(70)}"), (3003, f"{filler(90)} {' '.join(items[5][1].split()[:12])} {filler(90)}")]
    rows = spark.createDataFrame([(i, t, "en", "s", 0, "", "") for i, t in planted], SCHEMA)
    got = find_contamination(docs.unionByName(rows), bench).toPandas()
    assert set(zip(got.doc_id, got.item_id)) == {(3000, 3), (3001, 4), (3002, 7)}
    assert find_contamination(empty, bench).count() == 0 and find_contamination(docs, bench.where("false")).count() == 0


def test_contamination_does_not_depend_on_the_number_of_documents(spark, monkeypatch):
    rng = random.Random(10)
    items = [(k, " ".join(f"w{rng.randrange(400)}" for _ in range(33))) for k in range(20)]
    filler = " ".join(rng.choices(ENGLISH, k=200))
    rows = spark.createDataFrame([(k, f"{filler} {text} {filler}") for k, text in items], "doc_id long, text string")
    for n_docs in (20, 10**7):
        monkeypatch.setattr("dropwise.llm.contamination.document_frequencies", lambda docs, terms, n=n_docs: (np.full(len(terms), n // 20), n))
        got = find_contamination(rows, spark.createDataFrame(items, "item_id long, text string")).collect()
        assert {(r["doc_id"], r["item_id"], r["start_word"]) for r in got} == {(k, k, 200) for k, _ in items}


def test_rephrased_passages_are_found_wherever_brute_force_finds_them(spark):
    rng = random.Random(12)
    pool = [f"w{k}" for k in range(300)] + ENGLISH * 4
    items = [(k, " ".join(rng.choices(pool, k=rng.randrange(20, 60))) + f". So it is u{k} v{k}.") for k in range(40)]
    texts = []
    for k, text in items * 3:
        words = [rng.choice(pool) if rng.random() < rng.choice([0.05, 0.15, 0.3]) else w for w in text.split() if rng.random() > 0.1]
        part = text.split()[: len(text.split()) // 3]  # a partial passage in front must not hide the full one
        texts.append(" ".join([*rng.choices(pool, k=rng.randrange(400)), *part, *rng.choices(pool, k=60), *words, *rng.choices(pool, k=rng.randrange(300))]))
    found = find_contamination(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got, expected = {(r["doc_id"], r["item_id"]) for r in found.collect()}, set()
    split = [(k, folded_words(text), answer_words(text)) for k, text in items]
    for i, own in enumerate(map(folded_words, texts)):
        for k, words, answer in split:
            for a in range(0, max(1, len(own) - len(words) // 2), 2):
                window = own[a : a + len(words) + 4]
                common = lcs_length(words, window) / len(words)
                if common >= 0.7 or common >= 0.5 and lcs_length(answer, window) == len(answer):
                    expected.add((i, k))
                    break
    assert len(expected) > 60 and len(got & expected) >= 0.9 * len(expected)
    assert all(k == i % 40 for i, k in got)


@pytest.mark.parametrize("n", [1, 3])
def test_benchmarks_may_have_fewer_items_than_tasks(spark, docs, n):
    items = spark.createDataFrame([(k, f"what is it that {k} people saw by the river") for k in range(n)], "item_id long, text string").repartition(16)
    copy = spark.createDataFrame([(7000, "what is it that 0 people saw by the river", "en", "s", 0, "", "")], SCHEMA)
    assert [tuple(r)[:2] for r in find_contamination(docs.unionByName(copy), items).where("doc_id = 7000 AND common = 1").collect()] == [(7000, 0)]


def test_common_subsequence_length():
    rng = random.Random(2)
    for _ in range(50):
        a, b = (rng.choices("abcd", k=rng.randrange(12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert lcs_length(a, b) == table[-1][-1]


def test_patience_alignment():
    assert [([5, 1, 4, 2, 3])[i] for i in increasing([5, 1, 4, 2, 3])] == [1, 2, 3]
    rng = random.Random(3)
    for _ in range(50):
        a, b = (rng.choices("abcdefghij", k=rng.randrange(15)) for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs) and all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_license_notices(spark, docs, empty):
    texts = ["x y. Released under the MIT License. z " * 3, "licensed under the apache license version 2.0", "Licensed under CC BY-NC 4.0.", "All rights have been reserved.", "a license to the version of the work under"]
    rows = spark.createDataFrame([(k, t, "en", "s", 0, "", "") for k, t in enumerate(texts)], SCHEMA)
    got = Counter((r["doc_id"], r["license"]) for r in find_licenses(rows).collect())
    assert got == {(0, "MIT"): 3, (1, "Apache-2.0"): 1, (2, "CC-BY-NC-4.0"): 1}
    assert find_licenses(docs).count() == 0 and find_licenses(empty).count() == 0


def test_neighbouring_notices_and_edited_headers_are_found(spark):
    rng = random.Random(15)
    notices = [(name, text) for name, text in TEMPLATES if name != "BSD"]
    rows, expected = [], Counter()
    for i in range(400):
        chosen = rng.sample(notices, rng.randrange(1, 5))
        texts = []
        for name, text in chosen:
            words = text.split()
            if len(words) > 30:  # a slightly edited copy
                words.insert(rng.randrange(5, len(words) - 5), "hereby")
            texts.append(" ".join(words))
            expected[i, name] += 1
        rows.append((i, sentence(rng, ENGLISH, rng.randrange(30)) + "\n" + rng.choice([" ", "\n", " river "]).join(texts)))
    got = Counter((r["doc_id"], r["license"]) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == expected, ((expected - got).most_common(5), (got - expected).most_common(5))


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))


def made_up_texts(n):
    """Short texts of few letters, whose merges depend on each other, with runs of spaces, signs and letters outside the vocabulary."""
    rng = random.Random(5)
    alphabets = ["aab", "there in", "ab  \n", "erinstonhe", "=-", "de🦆 ß\t漢字", "the then there thing 1999,"]
    return ["".join(rng.choices(rng.choice(alphabets), k=rng.randrange(1, 300))) for _ in range(n)] + ["a" * 500, " " * 300, "\n" * 99]


def test_ids_are_those_of_the_model(vocabulary):
    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    for text in made_up_texts(300):
        assert vocabulary.encode(" " + text) == model.encode(text)


def test_many_texts_get_the_ids_of_single_ones(vocabulary):
    texts = ["", *made_up_texts(50), " a▁b \0", "▁", *(" " + t for t in made_up_texts(50))]
    assert [ids.tolist() for ids in vocabulary.encode_all(texts)] == [vocabulary.encode(t) for t in texts]
    assert vocabulary.encode_all([]) == []


def test_rare_words_cost_no_more_than_merging(vocabulary):
    rng = random.Random(6)
    texts = [" ".join("".join(rng.choices("etaoin", k=6)) for _ in range(400)) for _ in range(300)]

    def seconds(encode):
        start = time.process_time()
        encode()
        return time.process_time() - start

    merging = min(seconds(lambda: [vocabulary.model.encode(" " + t) for t in texts]) for _ in range(3))
    assert min(seconds(lambda: vocabulary.encode_all([" " + t for t in texts])) for _ in range(3)) < 1.5 * merging


def test_chunks_get_the_ids_of_the_whole_text(vocabulary):
    reach = vocabulary.longest
    for text in made_up_texts(200):
        for size in (reach, 41):
            cuts = [*range(0, len(text), size), len(text)]
            parts = [(text[max(0, a - reach) : b + reach], min(a, reach), min(a, reach) + b - a) for a, b in zip(cuts, cuts[1:])]
            matrices, reaches = zip(*(vocabulary.transfer(*part) for part in parts))
            edges = chunk_edges(matrices, reaches)
            ids = [i for (t, low, high), i, j in zip(parts, edges, edges[1:]) for i in vocabulary.encode(t[low + i : high + j])]
            assert ids == vocabulary.encode(text)


def test_encoding_round_trip(docs, rows, empty, vocabulary):
    encoded = encode_documents(docs, chunk=1000)
    got = encoded.toPandas()
    assert len(got) == len(rows) and got.same_text.all()
    text = Counter((r[0], r[1]) for r in rows)
    assert Counter((r["doc_id"], r["text"]) for r in decode_documents(encoded).collect()) == text
    by_id = {r[0]: r[1] for r in rows}
    for r in got.dropna(subset=["doc_id", "ids"]).itertuples():
        if by_id[r.doc_id]:
            assert list(r.ids) == vocabulary.encode(" " + by_id[r.doc_id])
    assert encode_documents(empty).count() == 0


def test_checksums_of_equal_words_agree_between_processes():
    hashes, _ = word_hashes([b"stable"])
    assert hashlib.sha1(hashes.tobytes()).hexdigest() == hashlib.sha1(word_hashes([b" stable "])[0].tobytes()).hexdigest()
