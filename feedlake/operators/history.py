"""The list of top stories at every past hour, replayed from the snapshot log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.time import as_datetime
from feedlake.operators.analytics import valid_stories
from feedlake.operators.snapshots import snapshot_current
from feedlake.sources.tables import HN

HOUR = timedelta(hours=1)

TOP_STORIES_HISTORY_SQL = """
WITH hours AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-02-02 00:00:00+00', TIMESTAMPTZ '2026-04-01 00:00:00+00', INTERVAL 1 HOUR)) AS listed_at
), latest AS (
  SELECT * FROM story_snapshot WHERE source_name = 'HackerNews'
  QUALIFY row_number() OVER (PARTITION BY source_item_id, snapshot_at ORDER BY captured_at DESC, snapshot_key DESC) = 1
), known AS (
  SELECT listed_at, source_item_id, title, s.score, s.comments_count
  FROM hours JOIN hn_content i ON i.posted_at BETWEEN listed_at - INTERVAL 24 HOUR AND listed_at JOIN latest s USING (source_item_id)
  WHERE content_type = 'story' AND is_valid AND s.snapshot_at <= listed_at
  QUALIFY row_number() OVER (PARTITION BY listed_at, source_item_id ORDER BY s.snapshot_at DESC) = 1
), listed AS (
  SELECT *, row_number() OVER (PARTITION BY listed_at ORDER BY score DESC, comments_count DESC, source_item_id) AS rank
  FROM known QUALIFY rank <= 20
)
SELECT a.listed_at, a.rank, a.source_item_id, a.title, a.score, a.comments_count,
  (SELECT min(b.listed_at) FROM listed b WHERE b.source_item_id = a.source_item_id AND b.listed_at <= a.listed_at
   AND (SELECT count(*) FROM listed c WHERE c.source_item_id = a.source_item_id AND c.listed_at BETWEEN b.listed_at AND a.listed_at)
     = date_diff('hour', b.listed_at, a.listed_at) + 1) AS on_list_since
FROM listed a
"""


def top_stories_history(items: DataFrame, snapshots: DataFrame, first, last, hours: int = 24, n: int = 20) -> DataFrame:
    """The ``n`` top stories of the preceding ``hours`` at each whole hour from ``first`` to ``last``.

    A story has the values of its latest snapshot so far; without one it isn't listed. ``on_list_since``
    is the first of the unbroken hours in which it has been on the list. Each story is followed only through
    the hours in which it may be listed, and each hour's list is cut to ``n`` before rows are shuffled."""
    posted, age = F.col("posted_at"), timedelta(hours=hours)
    first_hour = F.greatest(F.date_trunc("hour", posted - timedelta(microseconds=1)) + HOUR, F.lit(as_datetime(first)))
    last_hour = F.least(F.date_trunc("hour", posted + age), F.lit(as_datetime(last)))
    stories = valid_stories(items).select("source_item_id", "title", first_hour.alias("from"), last_hour.alias("until")).where("from <= until")
    listable = stories.select("source_item_id", F.explode(F.sequence("from", "until", F.lit(HOUR))).alias("at"), F.lit(None).alias("seen"))
    seen = snapshot_current(snapshots.where(F.col("source_name") == HN)).join(stories.select("source_item_id", "until"), "source_item_id")
    seen = seen.where("snapshot_at <= until").select("source_item_id", F.col("snapshot_at").alias("at"), F.struct("score", "comments_count").alias("seen"))

    # A snapshot of the same moment comes before the hour that it counts for.
    so_far = Window.partitionBy("source_item_id").orderBy("at", "is_hour")
    known = seen.withColumn("is_hour", F.lit(False)).unionByName(listable.withColumn("is_hour", F.lit(True)))
    known = known.withColumn("seen", F.last("seen", ignorenulls=True).over(so_far)).where("is_hour and seen is not null")
    known = known.select(F.col("at").alias("listed_at"), "source_item_id", "seen.score", "seen.comments_count")

    place = Window.partitionBy("listed_at").orderBy(F.desc("score"), F.desc("comments_count"), "source_item_id")
    listed = known.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n)
    # Within an unbroken run, the hour less the number of hours listed so far stays the same.
    number = F.row_number().over(Window.partitionBy("source_item_id").orderBy("listed_at"))
    listed = listed.withColumn("run", F.unix_timestamp("listed_at") - number * 3600)
    since = F.min("listed_at").over(Window.partitionBy("source_item_id", "run"))
    return listed.withColumn("on_list_since", since).join(stories.select("source_item_id", "title"), "source_item_id").select(
        "listed_at", "rank", "source_item_id", "title", "score", "comments_count", "on_list_since"
    )
