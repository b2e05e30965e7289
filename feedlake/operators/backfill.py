"""Many report dates in one pass, and all-time heavy-hitter domains.

The report window of a date D is every story posted at or after
``as_of(D) - 24h`` with no upper bound, so the windows of consecutive dates
are nested suffixes of time. A story therefore counts for every date up to
its *last* date D*(posted_at), and an author or domain counts for every date
up to D* of its newest story. Counting per last date and taking suffix sums
gives exact counts and exact distinct counts for all dates from one
aggregation per key, however long the backfill; the per-date frames are
bounded by the number of dates asked for.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.functions.numeric import ratio_2dp
from feedlake.functions.urls import analytics_domain


def _report_as_of(d: date, tz: str) -> datetime:
    """The report time of date ``d``: local midnight in ``tz``, in UTC."""
    local = datetime.combine(d, time(0), tzinfo=ZoneInfo(tz))
    return local.astimezone(ZoneInfo("UTC"))


def report_dates(spark: SparkSession, start: date, end: date, tz: str, hours: int = 24) -> DataFrame:
    """(report_date, as_of, window_start) for each date from start to end."""
    rows = []
    d = start
    while d <= end:
        a = _report_as_of(d, tz)
        rows.append((d, a, a - timedelta(hours=hours)))
        d += timedelta(days=1)
    return spark.createDataFrame(rows, "report_date date, as_of timestamp, window_start timestamp")


def _last_date(ts: Column, tz: str, hours: int) -> Column:
    """D*(ts): the latest date whose window start is at or before ``ts``.
    With a 24-hour window that is the local date of ``ts`` plus one day,
    or the local date itself across a daylight-saving shift."""
    candidate = F.date_add(F.to_date(F.from_utc_timestamp(ts, tz)), 1)
    start_of = F.to_utc_timestamp(candidate.cast("timestamp"), tz) - F.make_dt_interval(hours=F.lit(hours))
    return F.when(start_of <= ts, candidate).otherwise(F.date_sub(candidate, 1))


def report_summaries(items: DataFrame, start: date, end: date, tz: str, hours: int = 24) -> DataFrame:
    """report_summary_metrics for every date from ``start`` to ``end``."""
    spark = items.sparkSession
    dates = report_dates(spark, start, end, tz, hours)
    first_start = _report_as_of(start, tz) - timedelta(hours=hours)
    stories = items.where((F.col("content_type") == "story") & (F.col("posted_at") >= F.lit(first_start)))

    def bucket(ts: Column) -> Column:
        return F.least(_last_date(ts, tz, hours), F.lit(end))

    per_story = stories.groupBy(bucket(F.col("posted_at")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.coalesce("score", F.lit(0))).alias("score_sum"),
        F.sum(F.coalesce("comments_count", F.lit(0))).alias("comments_sum"),
    )
    authors = (
        stories.where(F.col("author_username").isNotNull())
        .groupBy("author_username")
        .agg(F.max("posted_at").alias("last"))
        .groupBy(bucket(F.col("last")).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("authors"))
    )
    domain = analytics_domain(F.col("url"))
    domains = (
        stories.where(F.col("url").isNotNull() & (domain != ""))
        .groupBy(domain.alias("domain"))
        .agg(F.max("posted_at").alias("last"))
        .groupBy(bucket(F.col("last")).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("domains"))
    )
    per_date = (
        dates.join(per_story, "report_date", "left")
        .join(authors, "report_date", "left")
        .join(domains, "report_date", "left")
        .fillna(0, ["n", "score_sum", "comments_sum", "authors", "domains"])
    )
    later = Window.orderBy(F.desc("report_date")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    suffix = per_date.select(
        "report_date",
        *[F.sum(c).over(later).alias(c) for c in ["n", "score_sum", "comments_sum", "authors", "domains"]],
    )
    return suffix.select(
        "report_date",
        F.col("n").cast("int").alias("story_count"),
        ratio_2dp(F.col("score_sum"), F.col("n"), "decimal(10,2)").alias("avg_score"),
        ratio_2dp(F.col("comments_sum"), F.col("n"), "decimal(10,2)").alias("avg_comments"),
        F.col("authors").cast("int").alias("unique_authors"),
        F.col("domains").cast("int").alias("unique_domains"),
    ).orderBy("report_date")


def heavy_domains(stories: DataFrame, share: float = 0.01) -> DataFrame:
    """(domain, approx_share_count) of every domain holding more than
    ``share`` of the stories with a domain.

    Counts are exact: they are combined before the shuffle, so a domain that
    holds many rows costs one row a task."""
    domain = analytics_domain(F.col("url"))
    counts = stories.where(F.col("url").isNotNull() & (domain != "")).groupBy(domain.alias("domain")).agg(
        F.count(F.lit(1)).alias("approx_share_count")
    )
    total = counts.agg(F.sum("approx_share_count")).first()[0] or 0
    return counts.where(F.col("approx_share_count") > share * total)
