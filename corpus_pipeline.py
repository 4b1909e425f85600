"""From raw documents to token ids: the stages of a training corpus, each written and read again.

Poor documents go, then all but one of each set of near copies, then those that repeat
benchmark passages. Personal data is masked in the rest, and the texts are encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgeworks.llm import bpe, decontamination, pii, quality, simhash
from pledgeworks.llm.queries import vocabulary_path
from pledgeworks.llm.tables import read_table, saved


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.drop_poor(docs, read_table(spark, data_dir, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each set of near copies, the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no benchmark passage."""
    return decontamination.drop_leaking(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return pii.mask_spans(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, as little-endian unsigned 32-bit integers."""
    return bpe.encode(docs, vocabulary_path()).select(
        F.col("id").alias("doc_id"), (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_first_copies),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("byte-pair encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of all documents that the stages keep."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
