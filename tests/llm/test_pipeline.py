"""Every stage of the corpus pipeline on odd rows, and all of them in a row. All texts are made up here."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dropwise.llm.pieces import decode_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, class_id string"
WORDS = "the of and to in that is was for with river house morning people water light under story winter garden they walked along old road".split()
PASSAGE = "what did the keeper of the tower by the bay see when winter storms broke three lamps on one night in march. a green whale."


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents, labels and a benchmark, and the doc_ids of a few odd documents."""
    rng = random.Random(20)
    docs = [(i, prose(rng, rng.randrange(60, 120)), "en", f"s{i % 2}", 0, "x", "y") for i in range(200)]
    odd = {
        "copy": docs[7][1],
        "near copy": docs[8][1] + " Then they slept.",
        "passage": f"{prose(rng, 40)} {PASSAGE} {prose(rng, 40)}",
        "junk": " ".join("".join(rng.choices("qxzvkj", k=9)) for _ in range(80)),
        "repeats": "the river was old and they walked along it " * 30,
        "null": None,
        "empty": "",
        "long": " \n".join(prose(rng, 50) for _ in range(800)),
    }
    ids = {name: 1000 + k for k, name in enumerate(odd)}
    docs += [(ids[name], text, "en" if name != "long" else None, "s0", None, None, None) for name, text in odd.items()]
    docs += [docs[9], docs[9], (None, docs[10][1] + " no id", "en", "s1", 0, "", "")]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(docs, SCHEMA).repartition(6).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(150)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, ids


GOES = {"quality_classifier": {"junk", "null", "empty"}, "quality_rules": {"repeats", "null", "empty"}, "near_duplicates": {"copy", "near copy"}, "decontamination": {"passage"}}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_drop_what_they_should_alone(spark, corpus, name, stage):
    folder, ids = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    got = stage(spark, docs, folder)
    assert got.columns == docs.columns
    left = [r["doc_id"] for r in got.select("doc_id").collect()]
    assert not {ids[k] for k in GOES[name]} & set(left)
    assert {ids["long"], None} <= set(left) and sum(i in left for i in range(200)) >= 195
    assert left.count(9) == (1 if name == "near_duplicates" else 3)
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_all_stages_in_a_row(spark, corpus):
    folder, ids = corpus
    encoded = corpus_pipeline.run(spark, folder)
    got = {r["doc_id"]: r["text"] for r in decode_documents(encoded).collect()}
    assert not {ids[k] for some in GOES.values() for k in some} & got.keys() and ids["long"] in got
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert len(got) == encoded.count() >= 190 and all(texts[i] == text for i, text in got.items())
