"""Applying landed batches to the warehouse, set-based.

A load applies batches in order of their earliest landed_at, and every
Silver and Gold write is last-writer-wins per key. So applying N pending
batches one by one equals one pass that keeps, per key, the row of the
latest batch (then the higher line): the catch-up is a single grouped
aggregate over all pending batches, not N rewrites of the state. Replayed
batches collapse in the batch-file view, so loading a batch twice changes
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.operators import extract, gold, silver
from feedlake.sources.landing import batch_file, batch_times, bronze_key, first_copies
from feedlake.sources.tables import DEVTO, HN


@dataclass(frozen=True)
class SourceSpec:
    """What differs between the two feeds."""

    name: str
    key: str
    normalize: object
    detail_pattern: str
    fact_rows: object
    job: str


HN_SPEC = SourceSpec(HN, "source_item_id", silver.normalize_items, r"^item/", gold.hn_fact_rows, "hn_hourly_load")
DEVTO_SPEC = SourceSpec(DEVTO, "source_item_id", silver.normalize_articles, silver.DETAIL_PATTERN, gold.devto_fact_rows, "devto_daily_load")


def batch_checks(landing: DataFrame, spec: SourceSpec, min_details: int = 500) -> DataFrame:
    """(batch_id, batch_at, passed, failure) per landed batch."""
    if spec.name == HN:
        checks = extract.check_story_extract(landing).select(
            "batch_id", "passed", F.when(~F.col("passed"), F.lit("extract check failed")).alias("failure")
        )
    else:
        checks = extract.check_article_extract(landing, min_details).select(
            "batch_id", "passed", F.concat(F.lit("extract check failed: "), F.col("failure")).alias("failure")
        )
    return batch_times(landing).join(checks, "batch_id")


def silver_candidates(landing: DataFrame, spec: SourceSpec) -> DataFrame:
    """Normalised detail rows of every batch, one per Bronze key, with the
    batch's time."""
    copies = first_copies(landing).join(batch_times(landing), "batch_id")
    return spec.normalize(copies)


def loadable_batches(
    landing: DataFrame, spec: SourceSpec, min_details: int = 500, as_of=None, candidates: DataFrame | None = None
) -> DataFrame:
    """Batches that pass their check (and, for Dev.to, yield an article);
    with ``as_of``, only those landed by then."""
    candidates = silver_candidates(landing, spec) if candidates is None else candidates
    checks = batch_checks(landing, spec, min_details)
    if as_of is not None:
        checks = checks.where(F.col("batch_at") <= F.lit(as_of))
    if spec.name == DEVTO:
        produced = candidates.where(F.col(spec.key).isNotNull()).select("batch_id").distinct()
        checks = checks.join(produced.withColumn("has_rows", F.lit(True)), "batch_id", "left").withColumn(
            "failure",
            F.when(F.col("passed") & F.col("has_rows").isNull(), F.lit("no article normalized")).otherwise(F.col("failure")),
        ).withColumn("passed", F.col("passed") & F.col("has_rows").isNotNull()).drop("has_rows")
    return checks


def silver_updates(candidates: DataFrame, spec: SourceSpec, batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(updates, rejects): one row per key from the latest applied batch, and
    the keyless rows set aside. ``candidates`` is ``silver_candidates``."""
    applied = batches.where("passed").select("batch_id")
    rows = candidates.join(applied, "batch_id", "left_semi")
    rejects = rows.where(F.col(spec.key).isNull())
    latest = silver.latest_per_key(rows.where(F.col(spec.key).isNotNull()), spec.key, ["batch_at", "line_no"])
    return latest, rejects


def user_updates(landing: DataFrame, batches: DataFrame) -> DataFrame:
    applied = batches.where("passed").select("batch_id")
    copies = first_copies(landing).join(batch_times(landing), "batch_id").join(applied, "batch_id", "left_semi")
    users = silver.normalize_users(copies).where(F.col("username").isNotNull())
    latest = silver.latest_per_key(users, "username", ["batch_at", "line_no"])
    return latest.select(*silver.USER_COLUMNS, "batch_id", F.col("batch_at").alias("processed_at"))


def fact_updates(candidates: DataFrame, spec: SourceSpec, batches: DataFrame) -> DataFrame:
    """Fact rows of every applied batch, with the batch time. Of an item that a batch holds twice the higher line counts."""
    applied = batches.where("passed").select("batch_id")
    rows = candidates.join(applied, "batch_id", "left_semi").where(F.col(spec.key).isNotNull())
    last = rows.groupBy("batch_id", spec.key).agg(F.max("line_no").alias("line_no"))
    rows = rows.join(last, ["batch_id", spec.key, "line_no"], "left_semi")
    rows = rows.withColumn("processed_at", F.col("batch_at"))
    return spec.fact_rows(rows, ("batch_id", "batch_at", "line_no"))


def batch_report(landing: DataFrame, spec: SourceSpec, batches: DataFrame, candidates: DataFrame | None = None) -> DataFrame:
    """Per landed batch: envelopes (replays included), Bronze rows, Silver
    rows (detail envelopes with object bodies and an id, one per key), valid
    rows, and whether the batch was loaded."""
    envelopes = landing.groupBy("batch_id").agg(F.count(F.lit(1)).alias("envelopes"))
    bronze = (
        landing.where(F.col("endpoint").isNotNull() & F.col("payload").isNotNull())
        .groupBy("batch_id")
        .agg(F.count_distinct(F.col("endpoint"), bronze_key()).alias("bronze_rows"))
    )
    candidates = silver_candidates(landing, spec) if candidates is None else candidates
    normalized = candidates.where(F.col(spec.key).isNotNull())
    per_key = normalized.groupBy("batch_id", spec.key).agg(F.max(F.struct("line_no", "is_valid")).alias("r"))
    silver_counts = per_key.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.col("r.is_valid")).alias("valid_rows")
    )
    return (
        envelopes.join(bronze, "batch_id", "left")
        .join(silver_counts, "batch_id", "left")
        .join(batches.select("batch_id", "batch_at", "passed", "failure"), "batch_id", "left")
        .select(
            F.lit(spec.name).alias("source"),
            "batch_id",
            "envelopes",
            F.coalesce("bronze_rows", F.lit(0)).cast("long").alias("bronze_rows"),
            F.coalesce("silver_rows", F.lit(0)).cast("long").alias("silver_rows"),
            F.coalesce("valid_rows", F.lit(0)).cast("long").alias("valid_rows"),
            F.when(F.coalesce("passed", F.lit(False)), "success").otherwise("failed").alias("status"),
            "batch_at",
            "failure",
        )
    )
