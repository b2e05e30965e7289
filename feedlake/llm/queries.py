"""Each operator over its whole table, by table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import bpe, language_model, near_duplicates, nearest, packing, quality, repeats, sharding, simhash


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, 40 shards of near equal bytes."""
    return sharding.shard_documents(_documents(spark, data_dir), 40)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and decoded text."""
    return bpe.token_digests(_documents(spark, data_dir))


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sequence and offset of every document's token pieces, 4096 tokens a sequence."""
    return packing.pack_documents(_documents(spark, data_dir), 4096)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates.near_duplicate_groups(_documents(spark, data_dir))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings that repeat in the corpus."""
    return repeats.repeat_digests(_documents(spark, data_dir))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document's text under a language model of the corpus."""
    return language_model.score_documents(_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    return nearest.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 50 == 0)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of those that differ in few bits."""
    return simhash.simhash_groups(_documents(spark, data_dir))
