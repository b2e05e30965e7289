"""Comment threads of the Silver HN table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.session import shared_dir


def thread_descendants(items: DataFrame) -> DataFrame:
    """Per story: comments reached through parent links, the deepest level,
    and the gap to the story's stated comment count.

    Breadth-first from the stories down: level k+1 is the comments whose
    parent is in level k. Every comment has one parent row, so it is reached
    at most once, and a cycle (which contains no story) is never entered. Each
    level is one join of the comment edges with the frontier, checkpointed to
    the shared folder; a story with a huge thread only makes its frontier
    rows heavy, which adaptive skew handling splits.
    """
    spark = items.sparkSession
    shared_dir(spark)
    stories = items.where(F.col("content_type") == "story").select("source_item_id", F.col("comments_count").alias("stated"))
    edges = (
        items.where((F.col("content_type") == "comment") & F.col("parent_item_id").isNotNull())
        .select(F.col("source_item_id").alias("child"), F.col("parent_item_id").alias("parent"))
        .checkpoint()
    )
    frontier = stories.select(F.col("source_item_id").alias("node"), F.col("source_item_id").alias("root"))
    reached = None
    depth = 1
    while True:
        level = (
            edges.join(frontier, edges["parent"] == frontier["node"])
            .select(F.col("child").alias("node"), "root", F.lit(depth).alias("depth"))
            .checkpoint()
        )
        if level.isEmpty():
            break
        per_root = level.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.max("depth").alias("d"))
        reached = per_root if reached is None else reached.unionByName(per_root)
        frontier = level.select("node", "root")
        depth += 1
    if reached is None:
        totals = spark.createDataFrame([], "root string, reached long, max_depth int")
    else:
        totals = reached.groupBy("root").agg(F.sum("n").alias("reached"), F.max("d").cast("int").alias("max_depth"))
    return stories.join(totals, stories["source_item_id"] == totals["root"], "left").select(
        "source_item_id",
        "stated",
        F.coalesce("reached", F.lit(0)).cast("long").alias("reached"),
        F.coalesce("max_depth", F.lit(0)).cast("int").alias("max_depth"),
        (F.col("stated") - F.coalesce("reached", F.lit(0))).cast("long").alias("gap"),
    )
