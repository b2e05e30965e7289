"""The analytics questions over the Silver state.

All read valid rows only, and on the HN side only stories. Time windows have
an inclusive lower bound and no upper bound. Engagement is score plus twice
the comments, with reactions standing in for score on Dev.to. Top-k results
sort on their measures and break ties on the natural key, so they are
deterministic; ``orderBy().limit(n)`` plans as a distributed top-k
(TakeOrderedAndProject), so only n rows per partition reach the final merge.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.numeric import ratio_2dp, round_2dp
from feedlake.functions.time import MICROS_PER_HOUR, as_datetime, hours_between_2dp
from feedlake.functions.urls import analytics_domain
from feedlake.operators.snapshots import snapshot_current
from feedlake.sources.tables import DEVTO, HN

# Words dropped from titles before counting keywords, as the topic report
# defines them.
STOP_WORDS = (
    "a an and are as at be by for from has have how in is it its new of on or that the this to was what "
    "when with you your using use into over under after before about more less not can will"
).split()

DAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

WEEK_COLUMNS = [
    "current_week_reactions",
    "previous_week_reactions",
    "two_weeks_ago_reactions",
    "three_weeks_ago_reactions",
    "four_weeks_ago_reactions",
]


def valid_stories(items: DataFrame) -> DataFrame:
    return items.where((F.col("content_type") == "story") & F.col("is_valid"))


def valid_articles(articles: DataFrame) -> DataFrame:
    return articles.where(F.col("is_valid"))


def with_rank(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of an already-limited result 1..n in ``order``."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_stories(items: DataFrame, as_of, hours: int = 24, n: int = 20) -> DataFrame:
    """Top valid stories posted since ``as_of - hours`` by score, then comments."""
    as_of = as_datetime(as_of)
    order = [F.desc_nulls_last("score"), F.desc_nulls_last("comments_count"), F.asc("source_item_id")]
    top = valid_stories(items).where(F.col("posted_at") >= F.lit(as_of - timedelta(hours=hours))).orderBy(*order).limit(n)
    return with_rank(top, order).select(
        "rank",
        "source_item_id",
        "title",
        F.col("author_username").alias("author"),
        "score",
        "comments_count",
        hours_between_2dp(F.lit(as_of), F.col("posted_at")).alias("hours_since_posted"),
    )


def domain_counts(stories: DataFrame) -> DataFrame:
    """(domain, share_count, total_score, score_rows) of stories with a URL, by
    the analytics domain rule; empty domains dropped. Partial aggregation
    folds a hot domain on the map side."""
    return (
        stories.where(F.col("url").isNotNull() & (F.col("url") != ""))
        .select(analytics_domain(F.col("url")).alias("domain"), "score")
        .where(F.col("domain") != "")
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("share_count"),
            F.coalesce(F.sum("score"), F.lit(0)).cast("long").alias("total_score"),
            F.count("score").alias("score_rows"),
        )
    )


def trending_domains(items: DataFrame, as_of, days: int = 7, n: int = 20) -> DataFrame:
    """Most shared domains of valid stories posted in the last ``days``."""
    as_of = as_datetime(as_of)
    recent = valid_stories(items).where(F.col("posted_at") >= F.lit(as_of - timedelta(days=days)))
    order = [F.desc("share_count"), F.desc("total_score"), F.asc("domain")]
    top = domain_counts(recent).orderBy(*order).limit(n)
    return with_rank(top, order).select(
        "rank",
        "domain",
        "share_count",
        "total_score",
        ratio_2dp(F.col("total_score"), F.col("score_rows")).alias("avg_score"),
    )


def viral_velocity(items: DataFrame, snapshots: DataFrame, window_hours: int = 2, n: int = 10) -> DataFrame:
    """Stories whose score grew fastest across the snapshots taken in
    [posted_at, posted_at + window_hours). Of the snapshot log only those
    are reduced to one for each story and hour."""
    stories = valid_stories(items).where(F.col("title").isNotNull() & F.col("posted_at").isNotNull()).select(
        "source_item_id", "title", F.col("author_username").alias("author"), "posted_at"
    )
    in_window = (F.col("snapshot_at") >= F.col("posted_at")) & (
        F.col("snapshot_at") < F.col("posted_at") + F.make_dt_interval(hours=F.lit(window_hours))
    )
    posted = stories.select(F.col("source_item_id").alias("story"), "posted_at")
    early = snapshots.where(F.col("source_name") == HN).join(posted, (F.col("source_item_id") == F.col("story")) & in_window, "left_semi")
    snaps = snapshot_current(early).select("source_item_id", "snapshot_at", "score")
    joined = stories.join(snaps, "source_item_id").where(in_window)
    per_story = (
        joined.groupBy("source_item_id", "title", "author")
        .agg(
            F.count(F.lit(1)).alias("snapshot_count"),
            F.min_by("score", "snapshot_at").alias("first_score"),
            F.max_by("score", "snapshot_at").alias("latest_score"),
            F.min("snapshot_at").alias("first_snapshot_at"),
            F.max("snapshot_at").alias("latest_snapshot_at"),
        )
        .where(F.col("first_snapshot_at") < F.col("latest_snapshot_at"))
        .withColumn("score_growth", (F.col("latest_score") - F.col("first_score")).cast("int"))
        .withColumn(
            "score_growth_per_hour",
            ratio_2dp(
                F.col("score_growth").cast("long") * F.lit(MICROS_PER_HOUR),
                F.unix_micros("latest_snapshot_at") - F.unix_micros("first_snapshot_at"),
            ),
        )
    )
    order = [F.desc("score_growth_per_hour"), F.desc("score_growth"), F.asc("source_item_id")]
    return with_rank(per_story.orderBy(*order).limit(n), order).select(
        "rank", "source_item_id", "title", "author", "snapshot_count", "first_score", "latest_score",
        "score_growth", "score_growth_per_hour", "first_snapshot_at", "latest_snapshot_at",
    )


def tag_week_totals(articles: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per normalised tag: reactions over ``days`` and in each of the five
    latest Monday-based weeks, in one conditional aggregate."""
    as_of = as_datetime(as_of)
    current_week = F.date_trunc("week", F.lit(as_of))
    rows = (
        valid_articles(articles)
        .where(F.col("published_at") >= F.lit(as_of - timedelta(days=days)))
        .select(
            F.explode("tags").alias("tag"),
            F.col("reactions_count").cast("long").alias("reactions"),
            (F.datediff(current_week, F.date_trunc("week", "published_at")) / 7).cast("int").alias("weeks_ago"),
        )
        .where(F.col("tag").isNotNull())
        .select(F.lower(F.trim("tag")).alias("tag_name"), "reactions", "weeks_ago")
    )
    sums = [F.coalesce(F.sum("reactions"), F.lit(0)).alias("total_reactions_30d")] + [
        F.coalesce(F.sum(F.when(F.col("weeks_ago") == i, F.col("reactions"))), F.lit(0)).alias(name)
        for i, name in enumerate(WEEK_COLUMNS)
    ]
    return rows.groupBy("tag_name").agg(*sums)


def tag_popularity(articles: DataFrame, as_of, days: int = 30, n: int = 10) -> DataFrame:
    """Top tags by reactions over ``days``, split into the five latest weeks."""
    order = [F.desc("total_reactions_30d"), F.asc("tag_name")]
    top = tag_week_totals(articles, as_of, days).orderBy(*order).limit(n)
    return with_rank(top, order).select("rank", "tag_name", "total_reactions_30d", *WEEK_COLUMNS)


def tag_week_series(tag_popularity_df: DataFrame) -> DataFrame:
    """One row per tag and week, oldest week first (week_index 0..4)."""
    labels = ["four_weeks_ago", "three_weeks_ago", "two_weeks_ago", "previous_week", "current_week"]
    cells = F.array(
        *[
            F.struct(F.lit(i).alias("week_index"), F.lit(label).alias("week_label"), F.col(f"{label}_reactions").alias("reactions"))
            for i, label in enumerate(labels)
        ]
    )
    return tag_popularity_df.select("tag_name", F.inline(cells)).select(
        "tag_name", F.col("week_index").cast("int"), "week_label", F.coalesce("reactions", F.lit(0)).cast("long").alias("reactions")
    )


def posts_of_both_sites(items: DataFrame, articles: DataFrame, since=None) -> DataFrame:
    """(site, author, ts, points, comments, title) of valid stories and valid
    articles, optionally posted at or after ``since``."""
    hn = valid_stories(items).select(
        F.lit(HN).alias("site"), F.col("author_username").alias("author"), F.col("posted_at").alias("ts"),
        F.col("score").cast("long").alias("points"), F.col("comments_count").cast("long").alias("comments"), "title",
    )
    dev = valid_articles(articles).select(
        F.lit(DEVTO).alias("site"), F.col("author_username").alias("author"), F.col("published_at").alias("ts"),
        F.col("reactions_count").cast("long").alias("points"), F.col("comments_count").cast("long").alias("comments"), "title",
    )
    if since is not None:
        hn = hn.where(F.col("ts") >= F.lit(since))
        dev = dev.where(F.col("ts") >= F.lit(since))
    return hn.unionByName(dev)


def author_leaderboard(items: DataFrame, articles: DataFrame, n: int = 20) -> DataFrame:
    """All-time leaderboard; the same name on both sites is one author."""
    posts = posts_of_both_sites(items, articles).where(F.col("author").isNotNull())
    per_author = posts.groupBy("author").agg(
        F.count(F.lit(1)).alias("total_posts"),
        F.coalesce(F.sum("points"), F.lit(0)).alias("total_score_or_reactions"),
        F.coalesce(F.sum("comments"), F.lit(0)).alias("total_comments"),
        F.count_if(F.col("site") == HN).alias("hackernews_posts"),
        F.count_if(F.col("site") == DEVTO).alias("devto_posts"),
    )
    per_author = per_author.withColumn(
        "engagement_score", F.col("total_score_or_reactions") + 2 * F.col("total_comments")
    ).withColumn(
        "platforms",
        F.when((F.col("hackernews_posts") > 0) & (F.col("devto_posts") > 0), F.lit(f"{DEVTO}, {HN}"))
        .when(F.col("devto_posts") > 0, F.lit(DEVTO))
        .otherwise(F.lit(HN)),
    )
    order = [F.desc("engagement_score"), F.desc("total_posts"), F.asc("author")]
    return with_rank(per_author.orderBy(*order).limit(n), order).select(
        "rank", "author", "total_posts", "total_score_or_reactions", "total_comments", "engagement_score",
        "hackernews_posts", "devto_posts", "platforms",
    )


def _weekday_hour_posts(items: DataFrame, articles: DataFrame, as_of, days: int) -> DataFrame:
    as_of = as_datetime(as_of)
    return posts_of_both_sites(items, articles, as_of - timedelta(days=days)).select(
        "site",
        (F.dayofweek("ts") - 1).alias("day_of_week_number"),
        F.hour("ts").alias("hour_utc"),
        (F.col("points") + 2 * F.col("comments")).alias("engagement"),
    )


def day_name(dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow + 1)


def activity_heatmap(items: DataFrame, articles: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Posts and engagement per UTC weekday (Sunday 0) and hour, cells with posts only."""
    cells = _weekday_hour_posts(items, articles, as_of, days).groupBy("day_of_week_number", "hour_utc").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.coalesce(F.sum("engagement"), F.lit(0)).alias("total_engagement"),
        F.count("engagement").alias("engaged"),
        F.count_if(F.col("site") == HN).alias("hackernews_posts"),
        F.count_if(F.col("site") == DEVTO).alias("devto_posts"),
    )
    return cells.select(
        F.col("day_of_week_number").cast("int"),
        day_name(F.col("day_of_week_number")).alias("day_of_week_name"),
        F.col("hour_utc").cast("int"),
        "post_count",
        "total_engagement",
        ratio_2dp(F.col("total_engagement"), F.col("engaged")).alias("avg_engagement"),
        "hackernews_posts",
        "devto_posts",
    ).orderBy("day_of_week_number", "hour_utc")


def heatmap_matrix(items: DataFrame, articles: DataFrame, as_of, days: int = 30) -> DataFrame:
    """The heatmap's post counts as a dense 7 x 24 grid with zeros."""
    hours = list(range(24))
    counts = (
        _weekday_hour_posts(items, articles, as_of, days)
        .groupBy("day_of_week_number")
        .pivot("hour_utc", hours)
        .agg(F.count(F.lit(1)))
    )
    days_df = counts.sparkSession.range(7).select(F.col("id").cast("int").alias("day_of_week_number"))
    grid = days_df.join(counts, "day_of_week_number", "left")
    return grid.select(
        "day_of_week_number",
        day_name(F.col("day_of_week_number")).alias("day_of_week_name"),
        *[F.coalesce(F.col(str(h)), F.lit(0)).cast("long").alias(f"h{h:02d}") for h in hours],
    ).orderBy("day_of_week_number")


def title_keywords(title: Column) -> Column:
    """Keywords of a title: runs of ASCII letters and digits, lower-cased, at
    least 3 characters, stop words dropped; repeats kept."""
    words = F.split(F.lower(F.regexp_replace(title, r"[^A-Za-z0-9]+", " ")), " ")
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(words, lambda w: (F.length(w) >= 3) & ~F.array_contains(stop, w))


def topic_overlap(items: DataFrame, articles: DataFrame, as_of, days: int = 30, n: int = 100) -> DataFrame:
    """Title keywords used on both sites in the same Monday-based week."""
    as_of = as_datetime(as_of)
    words = posts_of_both_sites(items, articles, as_of - timedelta(days=days)).select(
        "site",
        F.to_date(F.date_trunc("week", "ts")).alias("week_start"),
        F.explode(title_keywords(F.col("title"))).alias("keyword"),
    )
    counts = (
        words.groupBy("week_start", "keyword")
        .agg(
            F.count_if(F.col("site") == HN).alias("hackernews_mentions"),
            F.count_if(F.col("site") == DEVTO).alias("devto_mentions"),
        )
        .where((F.col("hackernews_mentions") > 0) & (F.col("devto_mentions") > 0))
        .withColumn("combined_mentions", F.col("hackernews_mentions") + F.col("devto_mentions"))
    )
    return counts.orderBy(F.desc("week_start"), F.desc("combined_mentions"), F.asc("keyword")).limit(n)


def volume_anomalies(items: DataFrame, articles: DataFrame, as_of, days: int = 30, sigmas: int = 2) -> DataFrame:
    """Days whose combined post count lies more than ``sigmas`` sample
    deviations above the mean; mean and deviation are rounded first."""
    as_of = as_datetime(as_of)
    start = as_of.replace(hour=0, minute=0, second=0, microsecond=0) - timedelta(days=days)
    daily = (
        posts_of_both_sites(items, articles, start)
        .groupBy(F.to_date("ts").alias("post_date"))
        .agg(F.count(F.lit(1)).alias("story_count"))
    )
    everything = Window.partitionBy()
    by_day = Window.orderBy("post_date")
    stats = (
        daily.withColumn("n_days", F.count(F.lit(1)).over(everything))
        .withColumn("total", F.sum("story_count").over(everything))
        .withColumn("sd_raw", F.stddev_samp("story_count").over(everything))
        .withColumn("previous_day_story_count", F.lag("story_count").over(by_day))
    )
    stats = stats.withColumn("mean_story_count_30d", ratio_2dp(F.col("total"), F.col("n_days"))).withColumn(
        "stddev_story_count_30d", round_2dp(F.col("sd_raw"))
    )
    mean_cents = (F.col("mean_story_count_30d") * 100).cast("long")
    sd_cents = (F.col("stddev_story_count_30d") * 100).cast("long")
    out = stats.select(
        "post_date",
        "story_count",
        "previous_day_story_count",
        (F.col("story_count") - F.coalesce("previous_day_story_count", F.lit(0))).alias("day_over_day_change"),
        "mean_story_count_30d",
        "stddev_story_count_30d",
        F.when(sd_cents != 0, ratio_2dp(F.col("story_count") * 100 - mean_cents, sd_cents)).alias("z_score"),
    )
    threshold = F.col("mean_story_count_30d") + F.lit(sigmas) * F.col("stddev_story_count_30d")
    return out.where(F.col("stddev_story_count_30d").isNotNull() & (F.col("story_count") > threshold)).orderBy(
        F.desc("z_score"), F.desc("post_date")
    )
