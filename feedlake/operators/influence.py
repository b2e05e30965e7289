"""How influential authors are, by who replies to them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import shared_dir

#: The share of its influence that an author passes on to those it replied to.
PASSED = 0.85
#: Greatest relative change of any author in the last round. All later rounds together add at most about six times as much.
CHANGE = 1e-4


def replies(items: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``: how often one author replied to another.

    Replies to oneself, to items that aren't there, and those with an unknown author on either side don't count."""
    comments = items.where("content_type = 'comment' and author_username is not null and parent_item_id is not null")
    comments = comments.select(F.col("author_username").alias("source"), "parent_item_id")
    parents = items.where("author_username is not null").select(
        F.col("source_item_id").alias("parent_item_id"), F.col("author_username").alias("target")
    )
    met = comments.join(parents, "parent_item_id").where("source != target")
    return met.groupBy("source", "target").agg(F.count(F.lit(1)).alias("n"))


def author_influence(items: DataFrame, passed: float = PASSED, change: float = CHANGE) -> DataFrame:
    """Every author's ``replies_received``, ``repliers`` and ``influence``; all influences sum to 1.

    In each round every author hands most of its influence to the authors it
    replied to, in proportion to its replies, or to all alike if it replied to
    nobody. Rounds end when no author's influence changes by more than ``change``.
    The links stay partitioned by the replying author, so a round moves one row an author
    and one a target of each partition.
    """
    shared_dir(items.sparkSession)
    links = replies(items).checkpoint()
    sent = links.groupBy("source").agg(F.sum("n").alias("sent"))
    shares = links.join(sent, "source").select("source", "target", (F.col("n") / F.col("sent")).alias("share"))
    shares = shares.repartition("source").checkpoint()

    received = links.groupBy(F.col("target").alias("author")).agg(F.sum("n").alias("replies_received"), F.count(F.lit(1)).alias("repliers"))
    authors = items.where("author_username is not null").select(F.col("author_username").alias("author")).distinct()
    authors = authors.join(sent.select(F.col("source").alias("author"), F.lit(False).alias("silent")), "author", "left")
    authors = authors.join(received, "author", "left").fillna({"silent": True, "replies_received": 0, "repliers": 0})
    authors = authors.repartition("author").checkpoint()
    count = authors.count()
    state = authors.withColumn("influence", F.lit(1.0 / max(count, 1)))
    silent = authors.where("silent").count() / max(count, 1)
    greatest = 1.0 if count else 0.0
    while greatest > change:
        given = shares.join(state.select(F.col("author").alias("source"), "influence"), "source")
        given = given.groupBy(F.col("target").alias("author")).agg(F.sum(F.col("influence") * F.col("share")).alias("given"))
        kept = (1 - passed + passed * silent) / count
        after = F.lit(kept) + passed * F.coalesce("given", F.lit(0.0))
        state = state.withColumnRenamed("influence", "before").join(given, "author", "left").withColumn("influence", after).drop("given").checkpoint()
        silent, greatest = state.agg(
            F.coalesce(F.sum(F.when(F.col("silent"), F.col("influence"))), F.lit(0.0)),
            F.max(F.abs(F.col("influence") - F.col("before")) / F.col("influence")),
        ).first()
        state = state.drop("before")
    return state.select("author", "replies_received", "repliers", "influence")
