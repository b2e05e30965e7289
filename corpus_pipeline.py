"""A training corpus from raw documents: filter, deduplicate, cut repeats, pack.

Each stage takes ``(spark, docs, data_dir)``. All but the last return rows with the
columns of ``documents``; the last returns the packed token pieces.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm import near_duplicates, packing, quality, repeats
from feedlake.session import staged


def _small_batches(spark: SparkSession) -> None:
    """Hand texts to Python a thousand at a time.

    Workers are used again by later stages and keep the memory of their largest batch, so
    with Spark's 10,000 rows a batch the stages' needs would add up."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    _small_batches(spark)
    return quality.keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first row of each group of near duplicates.

    Rows are told apart by their place in the stored table, so exactly one stays of rows that repeat an id or have none."""
    _small_batches(spark)
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    groups = near_duplicates.near_duplicate_groups(rows.select(F.col("_row").alias("doc_id"), "text"))
    return rows.join(groups.where("doc_id = class_id").select(F.col("doc_id").alias("_row")), "_row", "left_semi").select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long strings that repeat across documents; a document of which nothing remains goes."""
    _small_batches(spark)
    return repeats.without_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token pieces of all documents into sequences."""
    _small_batches(spark)
    return packing.pack_documents(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("repeats", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each result written and read again."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus-{name}")
    return docs
