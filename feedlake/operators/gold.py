"""Gold: a star schema of story facts with author, domain, tag, date, hour
and source dimensions, a story-tag bridge and hourly metric snapshots.

Surrogate keys are derived from natural keys (the first 60 bits of an MD5 of
the delimited key), so they are stable across reloads and rebuilds, need no
sequence, and facts can be keyed without first reading the dimensions.
Dimensions grow with the data (authors, domains, tags), so none of them is
broadcast; only the calendar and the two-row source table are.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.urls import devto_gold_domain, hn_gold_domain
from feedlake.sources.tables import DEVTO, HN

SOURCES = [(1, HN), (2, DEVTO)]
CALENDAR_START = date(2020, 1, 1)
CALENDAR_END = date(2035, 12, 31)

FACT_COLUMNS = [
    "source_item_id", "author", "domain", "date_key", "hour_key", "score", "comments_count", "reactions_count", "reading_time",
]


def surrogate_key(*cols: Column) -> Column:
    """A stable 60-bit key from natural key parts."""
    return F.conv(F.substring(F.md5(F.concat_ws("\u001f", *cols)), 1, 15), 16, 10).cast("long")


def date_key(ts: Column) -> Column:
    return F.date_format(ts, "yyyyMMdd").cast("int")


def hn_fact_rows(items: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid HN stories with a title and a time, as fact rows with natural
    values (author 'unknown' when missing, domain by the HN Gold rule)."""
    rows = items.where(
        (F.col("content_type") == "story") & F.col("is_valid") & F.col("title").isNotNull() & F.col("posted_at").isNotNull()
    )
    return rows.select(
        F.lit(HN).alias("source_name"),
        "source_item_id",
        F.coalesce("author_username", F.lit("unknown")).alias("author"),
        hn_gold_domain(F.col("url")).alias("domain"),
        F.col("posted_at").alias("posted_at"),
        date_key(F.col("posted_at")).alias("date_key"),
        F.hour("posted_at").cast("smallint").alias("hour_key"),
        "score",
        "comments_count",
        F.lit(0).alias("reactions_count"),
        F.lit(None).cast("int").alias("reading_time"),
        F.col("posted_at").alias("first_seen_at"),
        *extra,
    )


def devto_fact_rows(articles: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid Dev.to articles as fact rows (score 0, domain by the Dev.to rule)."""
    rows = articles.where(F.col("is_valid") & F.col("author_username").isNotNull() & F.col("url").isNotNull())
    return rows.select(
        F.lit(DEVTO).alias("source_name"),
        "source_item_id",
        F.col("author_username").alias("author"),
        devto_gold_domain(F.col("url")).alias("domain"),
        F.col("published_at").alias("posted_at"),
        date_key(F.col("published_at")).alias("date_key"),
        F.hour("published_at").cast("smallint").alias("hour_key"),
        F.lit(0).alias("score"),
        "comments_count",
        "reactions_count",
        "reading_time",
        F.col("processed_at").alias("first_seen_at"),
        *extra,
    )


def fact_rows(items: DataFrame, articles: DataFrame) -> DataFrame:
    return hn_fact_rows(items).unionByName(devto_fact_rows(articles))


def dim_author(facts: DataFrame) -> DataFrame:
    """One current row per (username, source) with the earliest first_seen_at.
    HN authors are first seen when they post, Dev.to authors when loaded."""
    per_author = facts.groupBy(F.col("author").alias("username"), F.col("source_name").alias("source")).agg(
        F.min("first_seen_at").alias("first_seen_at")
    )
    return per_author.select(
        surrogate_key(F.col("username"), F.col("source")).alias("author_key"),
        "username",
        "source",
        "first_seen_at",
        F.col("first_seen_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_domain(facts: DataFrame) -> DataFrame:
    return facts.select("domain").distinct().select(surrogate_key(F.col("domain")).alias("domain_key"), "domain")


def article_tags(articles: DataFrame) -> DataFrame:
    """(source_item_id, tag_name): distinct tags of valid articles, as written."""
    return (
        articles.where(F.col("is_valid"))
        .select("source_item_id", F.explode("tags").alias("tag_name"))
        .where(F.col("tag_name").isNotNull())
        .distinct()
    )


def dim_tag(articles: DataFrame) -> DataFrame:
    return article_tags(articles).select("tag_name").distinct().select(
        surrogate_key(F.col("tag_name")).alias("tag_key"), "tag_name"
    )


def source_key(source_name: Column) -> Column:
    return F.when(source_name == HN, F.lit(1)).when(source_name == DEVTO, F.lit(2)).cast("smallint")


def story_key(source_name: Column, source_item_id: Column) -> Column:
    return surrogate_key(source_key(source_name).cast("string"), source_item_id)


def fact_story(facts: DataFrame) -> DataFrame:
    """Fact rows keyed by their dimensions."""
    return facts.select(
        story_key(F.col("source_name"), F.col("source_item_id")).alias("story_key"),
        "source_item_id",
        source_key(F.col("source_name")).alias("source_key"),
        surrogate_key(F.col("author"), F.col("source_name")).alias("author_key"),
        surrogate_key(F.col("domain")).alias("domain_key"),
        "date_key",
        "hour_key",
        "score",
        "comments_count",
        "reactions_count",
        "reading_time",
    )


def bridge_story_tag(articles: DataFrame) -> DataFrame:
    tags = article_tags(articles)
    return tags.select(
        story_key(F.lit(DEVTO), F.col("source_item_id")).alias("story_key"),
        surrogate_key(F.col("tag_name")).alias("tag_key"),
    )


def dim_date(
    spark: SparkSession, facts: DataFrame | None = None, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """One row per calendar day: yyyyMMdd key, parts, ISO weekday (Monday 1).

    Holds every day from ``start`` to ``end`` and any other day on which one
    of ``facts`` falls."""
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("d"))
    if facts is not None:
        used = facts.where(F.col("date_key").isNotNull()).select(day_of(F.col("date_key")).alias("d"))
        days = days.union(used.where(~F.col("d").between(F.lit(start), F.lit(end))).distinct())
    return days.select(
        date_key(F.col("d")).alias("date_key"),
        F.col("d").alias("full_date"),
        F.year("d").cast("smallint").alias("year"),
        F.quarter("d").cast("smallint").alias("quarter"),
        F.month("d").cast("smallint").alias("month"),
        F.dayofmonth("d").cast("smallint").alias("day"),
        (F.weekday("d") + 1).cast("smallint").alias("weekday"),
        (F.weekday("d") >= 5).alias("is_weekend"),
    )


def day_of(key: Column) -> Column:
    """The date of a yyyyMMdd key."""
    return F.make_date(F.floor(key / 10000).cast("int"), F.floor(key / 100).cast("int") % 100, key.cast("int") % 100)


def dim_time(spark: SparkSession) -> DataFrame:
    """24 hours with their part of day."""
    h = F.col("id")
    return spark.range(24).select(
        h.cast("smallint").alias("hour_key"),
        h.cast("smallint").alias("hour"),
        F.when(h.between(5, 11), "morning").when(h.between(12, 16), "afternoon").when(h.between(17, 20), "evening")
        .otherwise("night")
        .alias("time_of_day"),
    )


def dim_source(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(SOURCES, "source_key smallint, source_name string")


def insert_missing(existing: DataFrame, new: DataFrame, key: list[str]) -> DataFrame:
    """Insert-if-absent merge: rows of ``new`` whose key is not in ``existing``."""
    return existing.unionByName(new.join(existing.select(*key), key, "left_anti"))


def snapshot_rows(facts: DataFrame, snapshot_at: Column) -> DataFrame:
    """(source_name, source_item_id, snapshot_at, score, comments_count) of
    loaded facts, stamped with the hour they were captured in."""
    return facts.select(
        "source_name", "source_item_id", F.date_trunc("hour", snapshot_at).alias("snapshot_at"), "score", "comments_count"
    )


def resolve_facts(spark: SparkSession, facts: DataFrame, authors: DataFrame, domains: DataFrame) -> DataFrame:
    """Facts with keys replaced by natural values; a fact whose author or
    domain does not resolve drops out, as an inner join does. The date follows
    from its key. The source table has a fixed size and is broadcast; authors and
    domains grow with the data and are joined by shuffle (AQE may still
    broadcast them when they turn out small at run time)."""
    sources = F.broadcast(dim_source(spark))
    return (
        facts.join(sources, "source_key")
        .join(authors.select("author_key", F.col("username").alias("author")), "author_key")
        .join(domains, "domain_key")
        .select(
            "source_name", "source_item_id", "author", "domain", day_of(F.col("date_key")).alias("post_date"),
            F.col("hour_key").cast("int").alias("post_hour"),
            "score", "comments_count", "reactions_count", "reading_time",
        )
    )
