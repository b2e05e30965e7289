"""The raw Bronze log: landed envelopes appended once per key.

The Bronze key is (endpoint, item id with null read as '', batch). The first
row per key wins (earliest landed_at, then lowest line_no); the same item in
a later batch is a new row. Bronze is partitioned by batch, so the
idempotency anti-join only touches the partitions of the batches offered.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from feedlake.session import staged
from feedlake.sources import store
from feedlake.sources.landing import bronze_key, first_copies
from feedlake.sources.tables import I, S, TS, _schema

BRONZE = _schema(("endpoint", S), ("source_item_id", S), ("batch_id", S), ("payload", S), ("ingested_at", TS))
REJECTED = _schema(
    ("batch_id", S), ("line_no", I), ("endpoint", S), ("source_item_id", S), ("reason", S), ("landed_at", TS)
)

BRONZE_COLUMNS = ["endpoint", "source_item_id", "batch_id", "payload", "ingested_at"]


def bronze_candidates(landing: DataFrame) -> DataFrame:
    """One Bronze row per key among envelopes with an endpoint and a payload."""
    return first_copies(landing).select(
        "endpoint", "source_item_id", "batch_id", "payload", F.col("landed_at").alias("ingested_at")
    )


def rejected_envelopes(landing: DataFrame) -> DataFrame:
    """Landed rows Bronze refuses: no endpoint, or no payload."""
    reason = F.when(F.col("endpoint").isNull(), "no_endpoint").when(F.col("payload").isNull(), "no_payload")
    return landing.select("batch_id", "line_no", "endpoint", "source_item_id", reason.alias("reason"), "landed_at").where(
        F.col("reason").isNotNull()
    )


def new_bronze_rows(existing: DataFrame, landing: DataFrame) -> DataFrame:
    """Bronze rows of ``landing`` whose key is not in ``existing`` yet."""
    keyed = bronze_candidates(landing).withColumn("item_key", bronze_key())
    seen = existing.select("endpoint", bronze_key().alias("item_key"), "batch_id")
    return keyed.join(seen, ["endpoint", "item_key", "batch_id"], "left_anti").select(*BRONZE_COLUMNS)


@dataclass
class BronzeAppend:
    offered: int
    inserted: int
    rejected: int


def append_bronze(landing: DataFrame, path: str, rejects_path: str | None = None) -> BronzeAppend:
    """Append ``landing`` to the Bronze table at ``path``; rerunning adds nothing.

    Counts come from Observations on the written plans, so reporting rows
    offered and inserted costs no extra pass."""
    spark = landing.sparkSession
    if landing.isEmpty():
        return BronzeAppend(0, 0, 0)
    batches = staged(landing.select("batch_id").distinct(), "bronze-batches")  # small, so the scan reads their partitions only
    existing = store.read_partitioned(spark, path, BRONZE).join(batches, "batch_id", "left_semi")
    offered = Observation("offered")
    observed = landing.observe(offered, F.count(F.lit(1)).alias("rows"))
    inserted = Observation("inserted")
    rows = new_bronze_rows(existing, observed).observe(inserted, F.count(F.lit(1)).alias("rows"))
    # Written first as they come: Spark drops the counts if no row is left to deal out to batches.
    store.append_partitioned(staged(rows, "bronze-rows"), path, "batch_id")
    n_rejected = 0
    if rejects_path is not None:
        rejected = Observation("rejected")
        key = ["batch_id", "line_no", "landed_at"]
        listed = store.read_partitioned(spark, rejects_path, REJECTED).select(key)
        rejected_envelopes(landing).join(listed, key, "left_anti").observe(rejected, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
            rejects_path
        )
        n_rejected = rejected.get.get("rows", 0)
    return BronzeAppend(offered.get.get("rows", 0), inserted.get.get("rows", 0), n_rejected)


def read_bronze(spark, path: str) -> DataFrame:
    return store.read_partitioned(spark, path, BRONZE).select(*BRONZE_COLUMNS)
