"""Analytics jobs over the Silver state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlake.operators import analytics as A
from feedlake.operators import history
from feedlake.plans import DEFAULT_AS_OF
from feedlake.session import prepare
from feedlake.sources.tables import read_table


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "hn_content")


def _articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, "devto_article")


def top_stories(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hours: int = 24, n: int = 20) -> DataFrame:
    return A.top_stories(_items(spark, data_dir), as_of, hours, n)


def top_stories_history(
    spark: SparkSession, data_dir: str, first="2026-02-02 00:00:00", last="2026-04-01 00:00:00", hours: int = 24, n: int = 20
) -> DataFrame:
    """The list of top HN stories at every hour, and since when each story has been on it."""
    return history.top_stories_history(_items(spark, data_dir), read_table(spark, data_dir, "story_snapshot"), first, last, hours, n)


def trending_domains(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 7, n: int = 20) -> DataFrame:
    return A.trending_domains(_items(spark, data_dir), as_of, days, n)


def viral_velocity(spark: SparkSession, data_dir: str, window_hours: int = 2, n: int = 10) -> DataFrame:
    items = _items(spark, data_dir)
    return A.viral_velocity(items, read_table(spark, data_dir, "story_snapshot"), window_hours, n)


def tag_popularity(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, n: int = 10) -> DataFrame:
    return A.tag_popularity(_articles(spark, data_dir), as_of, days, n)


def tag_week_series(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, n: int = 10) -> DataFrame:
    return A.tag_week_series(tag_popularity(spark, data_dir, as_of, days, n))


def author_leaderboard(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    return A.author_leaderboard(_items(spark, data_dir), _articles(spark, data_dir), n)


def activity_heatmap(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return A.activity_heatmap(_items(spark, data_dir), _articles(spark, data_dir), as_of, days)


def heatmap_matrix(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    return A.heatmap_matrix(_items(spark, data_dir), _articles(spark, data_dir), as_of, days)


def topic_overlap(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, n: int = 100) -> DataFrame:
    return A.topic_overlap(_items(spark, data_dir), _articles(spark, data_dir), as_of, days, n)


def volume_anomalies(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, sigmas: int = 2) -> DataFrame:
    return A.volume_anomalies(_items(spark, data_dir), _articles(spark, data_dir), as_of, days, sigmas)


# Analytics queries that can be run and exported by name.
ANALYTICS = {
    "top_stories": top_stories,
    "trending_domains": trending_domains,
    "viral_velocity": viral_velocity,
    "tag_popularity": tag_popularity,
    "author_leaderboard": author_leaderboard,
    "activity_heatmap": activity_heatmap,
    "topic_overlap": topic_overlap,
    "volume_anomalies": volume_anomalies,
}
