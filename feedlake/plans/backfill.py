"""Backfills of the daily report over a span of dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators.analytics import valid_stories
from feedlake.operators.backfill import heavy_domains, report_summaries
from feedlake.plans import DEFAULT_REPORT_TZ
from feedlake.session import prepare, run_dir
from feedlake.sources import store
from feedlake.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "hn_content")


def daily_report_backfill(
    spark: SparkSession, data_dir: str, start: str = "2026-02-02", end: str = "2026-04-01",
    report_tz: str = DEFAULT_REPORT_TZ, warehouse: str | None = None,
) -> DataFrame:
    """The report summary of every date in the span, computed in one pass and
    written so that each listed date is replaced and others are untouched."""
    first, last = date.fromisoformat(start), date.fromisoformat(end)
    summaries = report_summaries(_items(spark, data_dir), first, last, report_tz)
    folder = warehouse or f"{run_dir(spark, 'report-backfill')}/report"
    dates = [first.fromordinal(o) for o in range(first.toordinal(), last.toordinal() + 1)]
    store.replace_partitions(summaries, f"{folder}/summary_metrics", "report_date", dates)
    from feedlake.plans.report import read_report_table

    return read_report_table(spark, folder, "summary_metrics").where(
        F.col("report_date").between(F.lit(first), F.lit(last))
    ).select("report_date", "story_count", "avg_score", "avg_comments", "unique_authors", "unique_domains")


def daily_unique_counts_approx(
    spark: SparkSession, data_dir: str, start: str = "2026-02-02", end: str = "2026-04-01", report_tz: str = DEFAULT_REPORT_TZ
) -> DataFrame:
    """Distinct authors and domains per report date over the span.

    The nested report windows let one aggregation per author and per domain
    serve every date, so the counts are exact at the cost of an estimate."""
    summaries = report_summaries(_items(spark, data_dir), date.fromisoformat(start), date.fromisoformat(end), report_tz)
    return summaries.select(
        "report_date",
        F.col("story_count").cast("long"),
        F.col("unique_authors").cast("long").alias("approx_unique_authors"),
        F.col("unique_domains").cast("long").alias("approx_unique_domains"),
    )


def domain_share_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """All-time heavy-hitter domains of valid stories (over ``share`` of them)."""
    return heavy_domains(valid_stories(_items(spark, data_dir)), share)
