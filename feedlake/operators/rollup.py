"""Daily totals of posts by author, domain and hour, kept current by signed changes.

A post counts once in each dimension. When it is revised, its counted version
is taken out of the totals and the new one is put in, so nothing else has
to be read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.urls import analytics_domain
from feedlake.sources.tables import DEVTO, HN

KEY = ["source_name", "dimension", "member", "post_date"]
SUMS = ["post_count", "total_score_or_reactions", "total_comments"]


def _post(source: str, posted: str, domain: Column, score: str) -> list[Column]:
    return [
        post_key(source), F.lit(source).alias("source_name"), F.col("author_username").alias("author"), domain.alias("domain"),
        F.hour(posted).cast("string").alias("hour"), F.to_date(posted).alias("post_date"),
        F.coalesce(score, F.lit(0)).cast("long").alias("score"), F.coalesce("comments_count", F.lit(0)).cast("long").alias("comments"),
    ]


def post_key(source: str) -> Column:
    """The key of an item of ``source`` among the posts of all sites."""
    return F.concat(F.lit(f"{source}/"), "source_item_id").alias("post_key")


def hn_posts(items: DataFrame) -> DataFrame:
    """What totals need of each valid HN story. A missing author, domain or time stays null."""
    domain = analytics_domain(F.col("url"))
    return items.where((F.col("content_type") == "story") & F.col("is_valid")).select(
        *_post(HN, "posted_at", F.when(domain != "", domain), "score")
    )


def devto_posts(articles: DataFrame) -> DataFrame:
    """The same of each valid Dev.to article. Articles have no domain, as all are on one site."""
    return articles.where("is_valid").select(*_post(DEVTO, "published_at", F.lit(None).cast("string"), "reactions_count"))


def daily_totals(posts: DataFrame, sign: Column | None = None) -> DataFrame:
    """Totals per source, dimension, member and date; with ``sign``, of posts put in (1) and taken out (-1).

    A post without an author, a domain or a time is left out of that dimension; null is a date of its own."""
    sign = F.lit(1) if sign is None else sign
    members = F.create_map(*(part for name in ("author", "domain", "hour") for part in (F.lit(name), F.col(name))))
    rows = posts.select(
        "source_name", "post_date", sign.cast("long").alias("post_count"), (sign * F.col("score")).alias("total_score_or_reactions"),
        (sign * F.col("comments")).alias("total_comments"), F.explode(members).alias("dimension", "member"),
    )
    return rows.where("member is not null").groupBy(*KEY).agg(*(F.sum(name).alias(name) for name in SUMS))


def revisions(counted: DataFrame, newest: DataFrame) -> DataFrame:
    """The posts to take out (``sign`` -1) and to put in (1) so that ``newest`` stands in the place of ``counted``.
    Posts that are equal in both are in neither."""
    out, put = counted.exceptAll(newest), newest.exceptAll(counted)
    return out.withColumn("sign", F.lit(-1)).unionByName(put.withColumn("sign", F.lit(1)))


def applied(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of ``totals`` that ``changes`` touch, as they are afterwards.

    Both have a ``total_key`` and a ``run``. A total that has taken in its change of the same run stays as it is,
    so changes may be applied again after a run that broke off. A total without posts is kept, with a count of 0, for the same reason."""
    before = totals.select("total_key", F.struct("run", *SUMS).alias("before"))
    is_done = F.coalesce(F.col("before.run") == F.col("run"), F.lit(False))
    sums = [
        F.when(is_done, F.col(f"before.{name}")).otherwise(F.col(name) + F.coalesce(f"before.{name}", F.lit(0))).alias(name) for name in SUMS
    ]
    return changes.join(before, "total_key", "left").select("total_key", *KEY, *sums, "run")


def differences(stored: DataFrame, recounted: DataFrame) -> DataFrame:
    """The totals that differ between both tables; ``found_in`` tells which of them a row is from."""
    only_stored = stored.exceptAll(recounted).withColumn("found_in", F.lit("stored"))
    return only_stored.unionByName(recounted.exceptAll(stored).withColumn("found_in", F.lit("recount")))
