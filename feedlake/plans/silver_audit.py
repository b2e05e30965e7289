"""Audits of the Silver state: rule violations, current snapshots, threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators.silver import constraint_violations
from feedlake.operators.snapshots import comment_count_gaps, snapshot_current as current_snapshots
from feedlake.operators.threads import thread_descendants
from feedlake.session import prepare
from feedlake.sources.tables import read_table


def silver_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return constraint_violations(
        read_table(spark, data_dir, "hn_content"), read_table(spark, data_dir, "devto_article"),
        read_table(spark, data_dir, "story_snapshot"),
    )


def snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_snapshots(read_table(prepare(spark), data_dir, "story_snapshot"))


def hn_thread_descendants(spark: SparkSession, data_dir: str) -> DataFrame:
    return thread_descendants(read_table(prepare(spark), data_dir, "hn_content"))


def devto_thread_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return comment_count_gaps(read_table(spark, data_dir, "devto_article"), read_table(spark, data_dir, "story_snapshot"))
