"""The hourly metric snapshot log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_current(snapshots: DataFrame) -> DataFrame:
    """One current snapshot per (site, story, hour): the latest capture, then
    the higher snapshot_key. Replayed copies collapse. A max over a struct is
    a partial hash aggregate, so a story with many captures is folded on the
    map side rather than sorted in one task."""
    latest = F.max(F.struct("captured_at", "snapshot_key", "score", "comments_count")).alias("r")
    return snapshots.groupBy("source_name", "source_item_id", "snapshot_at").agg(latest).select(
        "source_name", "source_item_id", "snapshot_at", "r.score", "r.comments_count", "r.captured_at", "r.snapshot_key"
    )


def comment_count_gaps(articles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Articles whose stated comment count differs from a snapshot captured
    after they were last loaded: how many do, since when, and the gap to the latest."""
    later = snapshot_current(snapshots.where("source_name = 'Dev.to'")).select(
        "source_item_id", "snapshot_at", "captured_at", F.col("comments_count").alias("counted")
    )
    stated = articles.select("source_item_id", F.col("comments_count").alias("stated"), "processed_at")
    differs = F.col("counted") != F.col("stated")
    found = later.join(stated, "source_item_id").where("captured_at > processed_at").groupBy("source_item_id", "stated").agg(
        F.count(F.lit(1)).alias("later_snapshots"), F.count_if(differs).alias("disagreeing"),
        F.max_by("counted", "snapshot_at").alias("latest"), F.min(F.when(differs, F.col("snapshot_at"))).alias("first_disagreed_at"),
    )
    return found.where("disagreeing > 0").select(
        "source_item_id", "stated", "later_snapshots", "disagreeing", "latest", (F.col("stated") - F.col("latest")).alias("gap"), "first_disagreed_at"
    )
