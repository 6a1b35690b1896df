"""The operators of this package over a folder of tables (documents, pages, labels, benchmark), with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.contamination import find_contamination
from dropwise.llm.language import identify_languages
from dropwise.llm.licenses import find_licenses
from dropwise.llm.lines import drop_repeated_lines
from dropwise.llm.neardup import near_duplicates
from dropwise.llm.perplexity import judge_perplexity
from dropwise.llm.pieces import encode_documents
from dropwise.llm.rules import judge_quality
from dropwise.llm.sharding import shard_documents
from dropwise.llm.urls import judge_urls
from dropwise.llm.warc import archive_pages


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that people have labelled as good."""
    return _table(spark, folder, "labels").where("quality = 1 AND coalesce(toxic, 0) = 0").select("doc_id")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by host and path rules, aliases included."""
    return judge_urls(_table(spark, folder, "pages"))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return identify_languages(_table(spark, folder, "documents"))


def archive_records(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and list the records that reading them finds."""
    return archive_pages(_table(spark, folder, "pages"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep documents that read like the trusted ones."""
    return judge_perplexity(_table(spark, folder, "documents"), trusted_documents(spark, folder))


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into eight shards of equal row counts."""
    return shard_documents(_table(spark, folder, "documents"))


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of a SentencePiece vocabulary."""
    return encode_documents(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicates(_table(spark, folder, "documents"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether it is kept."""
    return judge_quality(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark."""
    return find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(_table(spark, folder, "documents"))


def repeated_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from every document because others hold them too, and a hash of what stays."""
    kept = drop_repeated_lines(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
