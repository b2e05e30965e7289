"""Set logic over landed responses: what each batch asked for and got.

The HTTP crawler that produced the envelopes is not rebuilt; these
operators recompute its decisions from the landed table, per batch, so a
batch can be validated, replayed or audited at any scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions.json import field_type, integer_elements, is_present, parse, parse_whole, shape, string_field
from feedlake.session import shared_dir
from feedlake.sources.landing import batch_file, batch_file_rows, bronze_key

HN_FEEDS = ["topstories.json", "beststories.json"]

# The eight Dev.to tag lists, in the order they are fetched.
DEVTO_TAGS = ["python", "javascript", "ai", "machinelearning", "dataengineering", "webdev", "devops", "react"]

TOP_LIST_PREFIX = "articles?per_page=50&top="
TAG_LIST_PREFIX = "articles?tag="
LATEST_PREFIX = "articles/latest"
DETAIL_PATTERN = r"^articles/\d+$"


def _first_per_endpoint(file: DataFrame) -> DataFrame:
    """Per (batch, endpoint) the lowest line of the batch file."""
    first = F.min(F.struct("line_no", "payload")).alias("r")
    return file.groupBy("batch_id", "endpoint").agg(first).select("batch_id", "endpoint", "r.line_no", "r.payload")


def _positions(ids: DataFrame, id_col: str, order_col: str) -> DataFrame:
    """0-based consecutive positions of first appearance within each batch.

    ``ids`` already holds one row per (batch, id), so each window holds one
    batch's distinct ids, which the feed and list sizes bound."""
    w = Window.partitionBy("batch_id").orderBy(order_col, id_col)
    return ids.select("batch_id", (F.row_number().over(w) - 1).cast("int").alias("position"), id_col)


def feed_item_ids(landing: DataFrame, max_per_feed: int | None = None) -> DataFrame:
    """(batch_id, position, item_id): the integer entries of the top and best
    feeds, cut to ``max_per_feed`` first, deduplicated in first-seen order."""
    feeds = _first_per_endpoint(batch_file_rows(landing, F.col("endpoint").isin(HN_FEEDS)))
    entries = F.try_variant_get(parse_whole(F.col("payload")), "$", "array<variant>")
    if max_per_feed is not None:
        entries = F.slice(entries, 1, max_per_feed)
    exploded = feeds.select(
        "batch_id",
        F.when(F.col("endpoint") == HN_FEEDS[0], 0).otherwise(1).alias("feed_rank"),
        F.posexplode(entries).alias("pos", "e"),
    )
    ids = exploded.where(F.schema_of_variant("e").isin("BIGINT", "BOOLEAN")).select(
        "batch_id", "feed_rank", "pos", F.try_variant_get("e", "$", "bigint").alias("item_id")
    ).where(F.col("item_id").isNotNull())
    firsts = ids.groupBy("batch_id", "item_id").agg(F.min(F.struct("feed_rank", "pos")).alias("first"))
    return _positions(firsts, "item_id", "first")


def item_endpoint(item_id) -> "F.Column":
    return F.concat(F.lit("item/"), F.col(item_id).cast("string"), F.lit(".json"))


def item_bodies(landing: DataFrame) -> DataFrame:
    """(batch_id, endpoint, line_no, payload, is_object, kids) of each batch's
    first item envelope per endpoint; kids are the integer ``kids`` of object
    bodies."""
    bodies = _first_per_endpoint(batch_file_rows(landing, F.col("endpoint").startswith("item/")))
    is_object = shape(F.col("payload")) == "object"
    return bodies.select(
        "batch_id", "endpoint", "line_no", "payload",
        is_object.alias("is_object"),
        F.when(is_object, integer_elements(parse(F.col("payload")), "$.kids")).otherwise(F.array().cast("array<bigint>")).alias("kids"),
    )


def comment_closure(landing: DataFrame) -> DataFrame:
    """(batch_id, item_id, depth, has_body): every id reachable from the feed
    items through ``kids``, emitted once at the level it is first reached.

    A breadth-first frontier loop: each level is one distributed join of the
    frontier with the item bodies, minus ids already emitted. Levels are
    checkpointed to the shared folder so lineage stays short, and the loop
    ends when a level is empty, so cycles terminate. Seeds are not marked
    visited, so a seed that is also a child is emitted.
    """
    spark = landing.sparkSession
    shared_dir(spark)
    bodies = item_bodies(landing).select("batch_id", "endpoint", "is_object", "kids").checkpoint()
    frontier = feed_item_ids(landing).select("batch_id", "item_id")
    visited = None
    levels = []
    depth = 1
    while True:
        children = (
            frontier.withColumn("endpoint", item_endpoint("item_id"))
            .join(bodies, ["batch_id", "endpoint"])
            .where(F.col("is_object"))
            .select("batch_id", F.explode("kids").alias("item_id"))
            .distinct()
        )
        if visited is not None:
            children = children.join(visited, ["batch_id", "item_id"], "left_anti")
        children = children.withColumn("depth", F.lit(depth)).checkpoint()
        if children.isEmpty():
            break
        levels.append(children)
        visited = children.select("batch_id", "item_id") if visited is None else visited.unionByName(
            children.select("batch_id", "item_id")
        )
        frontier = children.select("batch_id", "item_id")
        depth += 1
    if not levels:
        return spark.createDataFrame([], "batch_id string, item_id bigint, depth int, has_body boolean")
    emitted = levels[0]
    for level in levels[1:]:
        emitted = emitted.unionByName(level)
    return (
        emitted.withColumn("endpoint", item_endpoint("item_id"))
        .join(bodies.select("batch_id", "endpoint", "is_object"), ["batch_id", "endpoint"], "left")
        .select("batch_id", "item_id", F.col("depth").cast("int"), F.coalesce("is_object", F.lit(False)).alias("has_body"))
    )


def referenced_users(landing: DataFrame) -> DataFrame:
    """(batch_id, username, endpoint, position): distinct non-empty string
    ``by`` values of item bodies, ranked in code-point order per batch."""
    names = (
        landing.where(F.col("endpoint").startswith("item/"))
        .select("batch_id", string_field(parse_whole(F.col("payload")), "$.by").alias("username"))
        .where(F.col("username").isNotNull() & (F.col("username") != ""))
        .distinct()
    )
    w = Window.partitionBy("batch_id").orderBy("username")
    return names.select(
        "batch_id",
        "username",
        F.concat(F.lit("user/"), F.col("username"), F.lit(".json")).alias("endpoint"),
        (F.row_number().over(w) - 1).cast("int").alias("position"),
    )


def list_rank(endpoint) -> "F.Column":
    """Fetch order of a Dev.to list: top list, the tag lists in order, then
    latest pages by page number."""
    tag = F.regexp_extract(endpoint, r"^articles\?tag=([^&]*)", 1)
    tag_pos = F.array_position(F.array(*[F.lit(t) for t in DEVTO_TAGS]), tag)
    page = F.regexp_extract(endpoint, r"[?&]page=(\d+)", 1)
    return (
        F.when(endpoint.startswith(TOP_LIST_PREFIX), F.lit(0))
        .when(endpoint.startswith(TAG_LIST_PREFIX), F.when(tag_pos > 0, tag_pos).otherwise(F.lit(len(DEVTO_TAGS) + 1)))
        .when(endpoint.startswith(LATEST_PREFIX), 100 + F.coalesce(F.try_to_number(page, F.lit("9999999999")), F.lit(0)))
    ).cast("long")


def listed_article_ids(landing: DataFrame) -> DataFrame:
    """(batch_id, position, article_id): distinct integer ids of the objects
    in the list responses, in first-seen order."""
    rank = list_rank(F.col("endpoint"))
    lists = batch_file_rows(landing, rank.isNotNull()).select("batch_id", "line_no", "payload", rank.alias("list_rank"))
    entries = F.try_variant_get(parse_whole(F.col("payload")), "$", "array<variant>")
    exploded = lists.select("batch_id", "list_rank", "line_no", F.posexplode(entries).alias("pos", "e"))
    ids = exploded.where(field_type(F.col("e"), "$.id").isin("BIGINT", "BOOLEAN")).select(
        "batch_id", "list_rank", "line_no", "pos", F.try_variant_get("e", "$.id", "bigint").alias("article_id")
    ).where(F.col("article_id").isNotNull())
    firsts = ids.groupBy("batch_id", "article_id").agg(F.min(F.struct("list_rank", "line_no", "pos")).alias("first"))
    return _positions(firsts, "article_id", "first")


def resolve_items(landing: DataFrame) -> DataFrame:
    """(batch_id, item_id, found, payload, is_object): every feed id with its
    detail envelope, kept when the body is missing or null."""
    bodies = item_bodies(landing).select("batch_id", "endpoint", "payload", "is_object", F.lit(True).alias("found"))
    return (
        feed_item_ids(landing)
        .withColumn("endpoint", item_endpoint("item_id"))
        .join(bodies, ["batch_id", "endpoint"], "left")
        .select(
            "batch_id", "item_id",
            F.coalesce("found", F.lit(False)).alias("found"),
            "payload",
            F.coalesce("is_object", F.lit(False)).alias("is_object"),
        )
    )


def resolve_articles(landing: DataFrame) -> DataFrame:
    """(batch_id, article_id, status): 'found' when the batch holds an object
    detail body for a listed id, else 'gone' (skipped by the load)."""
    details = _first_per_endpoint(batch_file_rows(landing, F.col("endpoint").rlike(DETAIL_PATTERN))).select(
        "batch_id", "endpoint", (shape(F.col("payload")) == "object").alias("is_object")
    )
    return (
        listed_article_ids(landing)
        .withColumn("endpoint", F.concat(F.lit("articles/"), F.col("article_id").cast("string")))
        .join(details, ["batch_id", "endpoint"], "left")
        .select(
            "batch_id", "article_id",
            F.when(F.coalesce("is_object", F.lit(False)), "found").otherwise("gone").alias("status"),
        )
    )


def check_story_extract(landing: DataFrame) -> DataFrame:
    """Per HN batch: feed, item and response counts; passes with both feeds
    and at least one item response."""
    counts = batch_file(landing.select("batch_id", "line_no", "landed_at", "endpoint")).groupBy("batch_id").agg(
        F.count_if(F.col("endpoint").isin(HN_FEEDS)).alias("feed_count"),
        F.count_if(F.col("endpoint").startswith("item/")).alias("item_count"),
        F.count(F.lit(1)).alias("response_count"),
    )
    return counts.withColumn("passed", (F.col("feed_count") >= 2) & (F.col("item_count") >= 1))


def check_article_extract(landing: DataFrame, min_details: int = 500) -> DataFrame:
    """Per Dev.to batch: envelope counts and the first failed rule, in order
    malformed, top, tags, latest, details."""
    ep = F.col("endpoint")
    flagged = landing.withColumn("payload", F.when(F.col("payload").isNotNull(), F.lit("")))
    counts = batch_file(flagged).groupBy("batch_id").agg(
        F.count_if(ep.isNull() | F.col("payload").isNull()).alias("malformed"),
        F.count_if(ep.startswith(TOP_LIST_PREFIX + "7")).alias("top"),
        F.count_if(ep.startswith(TAG_LIST_PREFIX)).alias("tags"),
        F.count_if(ep.startswith(LATEST_PREFIX)).alias("latest"),
        F.count_if(ep.startswith("articles/") & F.col("source_item_id").isNotNull()).alias("details"),
    )
    failure = (
        F.when(F.col("malformed") > 0, "malformed")
        .when(F.col("top") != 1, "top")
        .when(F.col("tags") != len(DEVTO_TAGS), "tags")
        .when(F.col("latest") < 5, "latest")
        .when(F.col("details") < min_details, "details")
    )
    return counts.withColumn("failure", failure).withColumn("passed", F.col("failure").isNull())


def envelope_shapes(landing: DataFrame, source_name: str) -> DataFrame:
    """Every landed row with the JSON type of its body and a malformed flag."""
    return landing.select(
        F.lit(source_name).alias("source"), "batch_id", "line_no", "landed_at", "endpoint", "source_item_id",
        shape(F.col("payload")).alias("shape"),
        (F.col("endpoint").isNull() | F.col("payload").isNull()).alias("malformed"),
    )


def quarantine(landing: DataFrame, source_name: str, detail_pattern: str, check_unknown: bool) -> DataFrame:
    """Rows of the batch files that cannot enter Silver, with the first reason
    that applies.

    Duplicates are found by a grouped minimum joined back rather than a window,
    so a heavily repeated envelope is folded before the shuffle."""
    file = batch_file(landing).withColumn("item_key", bronze_key())
    firsts = file.where(F.col("endpoint").isNotNull()).groupBy("batch_id", "endpoint", "item_key").agg(
        F.min("line_no").alias("first_line")
    )
    rows = file.join(firsts, ["batch_id", "endpoint", "item_key"], "left")
    ep = F.col("endpoint")
    body = shape(F.col("payload"))
    detail = ep.rlike(detail_pattern)
    reason = (
        F.when(ep.isNull(), "no_endpoint")
        .when(F.col("payload").isNull(), "no_payload")
        .when(body == "invalid", "bad_json")
        .when(F.col("line_no") > F.col("first_line"), "duplicate")
        .when(detail & (body == "null"), "null_body")
        .when(detail & (body == "object") & ~is_present(parse(F.col("payload")), "$.id"), "no_id")
    )
    if check_unknown:
        reason = reason.when(ep.startswith("articles/") & ~ep.startswith(LATEST_PREFIX) & ~detail, "unknown_endpoint")
    return rows.select(F.lit(source_name).alias("source"), "batch_id", "line_no", "endpoint", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )
