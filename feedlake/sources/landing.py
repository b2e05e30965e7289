"""Landed API responses ("envelopes") and the views of them the loads use.

A landed row is ``(batch_id, line_no, endpoint, source_item_id, payload,
landed_at)``. A batch can be landed twice (a replay, with a later
``landed_at``), and one batch file can hold the same envelope on two lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ["batch_id", "line_no", "endpoint", "source_item_id", "payload", "landed_at"]


def bronze_key(sid: Column | None = None) -> Column:
    """The item id part of the Bronze key: null reads as empty text."""
    return F.coalesce(F.col("source_item_id") if sid is None else sid, F.lit(""))


def batch_file(landing: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the earliest landed copy, so a replayed
    batch adds nothing. Columns that ``landing`` was selected without are
    neither read nor shuffled."""
    held = [c for c in ("landed_at", "endpoint", "source_item_id", "payload") if c in landing.columns]
    first = F.min(F.struct(*held)).alias("r")
    return landing.groupBy("batch_id", "line_no").agg(first).select(
        "batch_id", "line_no", *[f"r.{c}" for c in ("endpoint", "source_item_id", "payload", "landed_at") if c in held]
    )


def batch_file_rows(landing: DataFrame, wanted: Column) -> DataFrame:
    """The rows of ``batch_file`` whose endpoint meets ``wanted``. All others
    are shuffled without their payloads: they only matter as earlier copies."""
    return batch_file(landing.withColumn("payload", F.when(wanted, F.col("payload")))).where(wanted)


def batch_times(landing: DataFrame) -> DataFrame:
    """(batch_id, batch_at): each batch's earliest landed_at, which orders the batches."""
    return landing.groupBy("batch_id").agg(F.min("landed_at").alias("batch_at"))


def first_copies(landing: DataFrame) -> DataFrame:
    """The Bronze view: per (endpoint, item id or '', batch) among rows with an
    endpoint and a payload, the earliest landed_at, then lowest line_no."""
    first = F.min(F.struct("landed_at", "line_no", "source_item_id", "payload")).alias("r")
    return (
        landing.where(F.col("endpoint").isNotNull() & F.col("payload").isNotNull())
        .groupBy("batch_id", "endpoint", bronze_key().alias("item_key"))
        .agg(first)
        .select("batch_id", "r.line_no", "endpoint", "r.source_item_id", "r.payload", "r.landed_at")
    )
