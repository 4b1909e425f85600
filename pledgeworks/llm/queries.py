"""The operators over a data folder's tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import bpe, decontamination, neighbours, pii, products, quality, ranking, sharding, simhash, urls
from .tables import read_table


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and component of every document, to keep one of each set of near copies."""
    return simhash.duplicate_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return quality.quality_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shards of nearly equal bytes."""
    return sharding.shard_report(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address may be crawled, by rule or by its looks."""
    return urls.url_report(read_table(spark, data_dir, "pages"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.span_report(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, with digests of its encoding and of the text decoded from it."""
    return bpe.encoding_report(read_table(spark, data_dir, "documents"), vocabulary_path())


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_report(read_table(spark, data_dir, "embeddings"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return decontamination.leak_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def item_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranking.ranking_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def largest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest inner products of every hundredth vector with all others."""
    return products.product_report(read_table(spark, data_dir, "embeddings"))
