"""From raw documents to training data: clean, deduplicate, decontaminate and encode a corpus.

Each stage takes (spark, docs, folder) and returns the documents that it keeps, with their columns; the last returns
their piece ids. Every stage's result is stored before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.contamination import find_contamination
from dropwise.llm.filtering import without
from dropwise.llm.neardup import near_duplicates
from dropwise.llm.perplexity import judge_perplexity
from dropwise.llm.pieces import encode_documents
from dropwise.llm.queries import trusted_documents
from dropwise.llm.rules import judge_quality
from dropwise.plans.storage import store_table

#: Rows that Spark hands to a Python worker at once. Of whole texts, its usual 10,000 would fill an executor's memory.
TEXTS_AT_ONCE = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """Have the session send at most TEXTS_AT_ONCE rows at a time. It keeps that setting, as the result is computed later."""

    @wraps(stage)
    def with_setting(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)
        return stage(spark, docs, folder)

    return with_setting


@in_small_batches
def keep_fluent(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is unlike trusted text."""
    return without(docs, judge_perplexity(docs, trusted_documents(spark, folder)).where("NOT kept"))


@in_small_batches
def keep_well_formed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are odd for their language and source."""
    return without(docs, judge_quality(docs).where("NOT kept"))


@in_small_batches
def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every class of near copies; of rows with one doc_id, keep one."""
    classes = store_table(near_duplicates(docs), "document_classes")
    if not classes.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        docs = docs.where("doc_id IS NULL").unionByName(docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]))
    return without(docs, classes.where(F.col("doc_id") != F.col("class_id")))


@in_small_batches
def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return without(docs, find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the remaining documents into piece ids."""
    return encode_documents(docs)


STAGES = [
    ("quality_classifier", keep_fluent),
    ("quality_rules", keep_well_formed),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table below `folder`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, folder), f"corpus_{name}")
    return docs
