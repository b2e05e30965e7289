"""Silver: typed, validated rows from Bronze envelopes, and keyed merges.

Normalisation is one ``select`` per source over the parsed payload. Bad rows
are kept and flagged: ``validation_errors`` lists the failed rules in a fixed
order and ``is_valid`` is true when it is empty. Only rows without a key are
set aside, in a reject table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.json import (
    field_type, is_present, lenient_int, lenient_long, parse, shape, string_field, text_of,
)
from feedlake.functions.text import clean_text, is_blank, py_strip
from feedlake.functions.time import epoch_to_ts, iso_to_ts
from feedlake.functions.urls import hn_permalink

ITEM_COLUMNS = [
    "source_item_id", "content_type", "parent_item_id", "author_username", "title", "text", "url",
    "posted_at", "score", "comments_count", "is_valid", "validation_errors",
]
USER_COLUMNS = ["username", "about", "karma", "account_created_at", "is_valid", "validation_errors"]
ARTICLE_COLUMNS = [
    "source_item_id", "author_username", "title", "description", "url", "published_at", "comments_count",
    "reactions_count", "reading_time", "tags", "is_valid", "validation_errors",
]
DETAIL_PATTERN = r"^articles/\d+$"


def _errors(*rules: tuple[Column, str]) -> Column:
    """The codes of the rules that fail, in the order given."""
    return F.array_compact(F.array(*[F.when(failed, F.lit(code)) for failed, code in rules]))


def _epoch_field(v: Column, path: str) -> tuple[Column, Column]:
    """(timestamp, invalid) of an epoch-seconds field. Absent or JSON null is
    no error; anything that is not a whole number of seconds in the calendar
    range is invalid."""
    ts = epoch_to_ts(lenient_long(v, path))
    invalid = is_present(v, path) & ts.isNull()
    return ts, invalid


def normalize_items(copies: DataFrame) -> DataFrame:
    """HN ``item/`` envelopes with object bodies as Silver content rows.

    ``copies`` carries batch_id, line_no, endpoint and payload; extra columns
    pass through."""
    v = parse(F.col("payload"))
    rows = copies.where(F.col("endpoint").startswith("item/") & (shape(F.col("payload")) == "object"))
    rows = rows.drop(*[c for c in ITEM_COLUMNS if c in rows.columns])
    content_type = F.coalesce(clean_text(string_field(v, "$.type")), F.lit("story"))
    item_id = text_of(v, "$.id")
    posted_at, time_invalid = _epoch_field(v, "$.time")
    url = clean_text(string_field(v, "$.url"))
    title = clean_text(string_field(v, "$.title"))
    typed = rows.select(
        "*",
        item_id.alias("source_item_id"),
        content_type.alias("content_type"),
        text_of(v, "$.parent").alias("parent_item_id"),
        clean_text(string_field(v, "$.by")).alias("author_username"),
        title.alias("title"),
        clean_text(string_field(v, "$.text")).alias("text"),
        url.alias("url_raw"),
        posted_at.alias("posted_at"),
        F.coalesce(lenient_int(v, "$.score"), F.lit(0)).alias("score"),
        F.coalesce(lenient_int(v, "$.descendants"), F.lit(0)).alias("comments_count"),
        time_invalid.alias("time_invalid"),
    )
    is_story = F.col("content_type") == "story"
    typed = typed.withColumn(
        "url",
        F.when(is_story & F.col("url_raw").isNull() & F.col("source_item_id").isNotNull(), hn_permalink(F.col("source_item_id"))).otherwise(
            F.col("url_raw")
        ),
    ).withColumn(
        "validation_errors",
        _errors(
            (F.col("time_invalid"), "time:invalid"),
            (F.col("source_item_id").isNull(), "id:missing"),
            (is_story & F.col("title").isNull(), "title:missing"),
        ),
    )
    keep = [c for c in rows.columns if c != "payload"]
    return typed.withColumn("is_valid", F.size("validation_errors") == 0).select(*keep, *ITEM_COLUMNS)


def normalize_users(copies: DataFrame) -> DataFrame:
    """HN ``user/`` envelopes with object bodies as Silver user profile rows."""
    v = parse(F.col("payload"))
    rows = copies.where(F.col("endpoint").startswith("user/") & (shape(F.col("payload")) == "object"))
    rows = rows.drop(*[c for c in USER_COLUMNS if c in rows.columns])
    created, created_invalid = _epoch_field(v, "$.created")
    username = clean_text(string_field(v, "$.id"))
    typed = rows.select(
        "*",
        username.alias("username"),
        clean_text(string_field(v, "$.about")).alias("about"),
        F.coalesce(lenient_int(v, "$.karma"), F.lit(0)).alias("karma"),
        created.alias("account_created_at"),
        _errors((username.isNull(), "id:missing"), (created_invalid, "created:invalid")).alias("validation_errors"),
    )
    keep = [c for c in rows.columns if c != "payload"]
    return typed.withColumn("is_valid", F.size("validation_errors") == 0).select(*keep, *USER_COLUMNS)


def _python_falsy(v: Column, path: str) -> Column:
    """The field is missing or falsy in Python's sense: null, '', 0, false,
    an empty array or an empty object."""
    t = field_type(v, path)
    text = text_of(v, path)
    numeric = t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")
    return t.isNull() | F.coalesce(
        (t == "VOID")
        | ((t == "STRING") & (text == ""))
        | ((t == "BOOLEAN") & (text == "false"))
        | (numeric & (F.try_variant_get(v, path, "double") == 0))
        | (t.startswith("ARRAY") & (F.size(F.try_variant_get(v, path, "array<variant>")) == 0))
        | (t.startswith("OBJECT") & (text == "{}")),
        F.lit(False),
    )


def _non_blank_string(v: Column, path: str) -> Column:
    s = string_field(v, path)
    return F.when(~is_blank(s), s)


def _count(v: Column, path: str) -> Column:
    """Python int() of a count; missing, unparseable or negative gives 0."""
    return F.greatest(F.coalesce(lenient_int(v, path), F.lit(0)), F.lit(0))


def normalize_articles(copies: DataFrame) -> DataFrame:
    """Dev.to ``articles/<digits>`` envelopes with object bodies as Silver
    article rows. Title, URL and author are checked but not stripped."""
    v = parse(F.col("payload"))
    rows = copies.where(F.col("endpoint").rlike(DETAIL_PATTERN) & (shape(F.col("payload")) == "object"))
    rows = rows.drop(*[c for c in ARTICLE_COLUMNS if c in rows.columns])

    use_timestamp = ~_python_falsy(v, "$.published_timestamp")
    time_text = F.when(use_timestamp, text_of(v, "$.published_timestamp")).otherwise(text_of(v, "$.published_at"))
    published_at = iso_to_ts(F.replace(time_text, F.lit("Z"), F.lit("+00:00")))
    time_invalid = time_text.isNotNull() & published_at.isNull()

    tag_path = F.when(~_python_falsy(v, "$.tag_list"), F.lit("tag_list")).when(~_python_falsy(v, "$.tags"), F.lit("tags"))
    tag_type = F.when(tag_path == "tag_list", field_type(v, "$.tag_list")).when(tag_path == "tags", field_type(v, "$.tags"))
    tag_string = F.when(tag_path == "tag_list", string_field(v, "$.tag_list")).otherwise(string_field(v, "$.tags"))
    tag_array = F.when(tag_path == "tag_list", F.try_variant_get(v, "$.tag_list", "array<string>")).otherwise(
        F.try_variant_get(v, "$.tags", "array<string>")
    )
    split_tags = F.filter(F.transform(F.split(tag_string, ","), lambda t: py_strip(t)), lambda t: t != "")
    tags = (
        F.when(tag_path.isNull(), F.array().cast("array<string>"))
        .when(tag_type == "STRING", split_tags)
        .when(tag_type.startswith("ARRAY"), tag_array)
        .otherwise(F.array().cast("array<string>"))
    )
    tags_invalid = tag_path.isNotNull() & (tag_type != "STRING") & ~tag_type.startswith("ARRAY")

    typed = rows.select(
        "*",
        text_of(v, "$.id").alias("source_item_id"),
        _non_blank_string(v, "$.user.username").alias("author_username"),
        _non_blank_string(v, "$.title").alias("title"),
        text_of(v, "$.description").alias("description"),
        _non_blank_string(v, "$.url").alias("url"),
        published_at.alias("published_at"),
        _count(v, "$.comments_count").alias("comments_count"),
        _count(v, "$.public_reactions_count").alias("reactions_count"),
        _count(v, "$.reading_time_minutes").alias("reading_time"),
        tags.alias("tags"),
        time_invalid.alias("time_invalid"),
        tags_invalid.alias("tags_invalid"),
    )
    typed = typed.withColumn(
        "validation_errors",
        _errors(
            (F.col("source_item_id").isNull(), "id:null"),
            (F.col("title").isNull(), "title:null_or_invalid"),
            (F.col("url").isNull(), "url:null_or_invalid"),
            (F.col("author_username").isNull(), "user.username:null_or_invalid"),
            (F.col("time_invalid"), "published_at:invalid_type"),
            (F.col("published_at").isNull(), "published_at:null"),
            (F.col("tags_invalid"), "tags:invalid_type"),
        ),
    )
    keep = [c for c in rows.columns if c != "payload"]
    return typed.withColumn("is_valid", F.size("validation_errors") == 0).select(*keep, *ARTICLE_COLUMNS)


def latest_per_key(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per ``key``: the one that sorts last on ``order``.

    A max over a struct led by the ordering columns combines before the shuffle,
    so rows of a key repeated many times never meet in one task."""
    others = [c for c in rows.columns if c != key and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])).alias("r")
    return rows.groupBy(key).agg(best).select(key, *[F.col(f"r.{c}").alias(c) for c in order + others]).select(*rows.columns)


def upsert(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Last write wins on every column: rows of ``updates`` replace the rows of
    ``current`` with the same key; other rows stay; nothing is deleted.
    ``updates`` holds one row per key."""
    return current.join(updates.select(key), key, "left_anti").unionByName(updates.select(*current.columns))


def not_older(current: DataFrame, updates: DataFrame, key: str, at: str) -> DataFrame:
    """The ``updates`` whose time ``at`` is not before that of the current row with their key."""
    held = current.select(F.col(key), F.col(at).alias("_held"))
    return updates.join(held, key, "left").where(F.col("_held").isNull() | (F.col(at) >= F.col("_held"))).drop("_held")


def constraint_violations(items: DataFrame, articles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(table_name, rule, row_id) for every row that breaks a declared rule.

    Parquet enforces no constraints, so the warehouse's not-null,
    allowed-value, range, uniqueness and reference rules are checked here.
    All rules on single rows of a table are checked in one pass. The keys of a
    table are counted once, for its uniqueness rule and for references to it."""

    def broken(df: DataFrame, table: str, id_col: str, rules: dict[str, Column]) -> DataFrame:
        failed = F.array_compact(F.array(*[F.when(breaks, F.lit(rule)) for rule, breaks in rules.items()]))
        return df.select(F.lit(table).alias("table_name"), F.explode(failed).alias("rule"), F.col(id_col).cast("string").alias("row_id"))

    def keys(df: DataFrame, source: str) -> DataFrame:
        return df.groupBy("source_item_id").agg(F.count(F.lit(1)).alias("n")).withColumn("source_name", F.lit(source))

    flag_mismatch = F.col("is_valid") != (F.coalesce(F.size("validation_errors"), F.lit(0)) == 0)
    negative = (F.col("comments_count") < 0) | (F.col("reactions_count") < 0) | (F.col("reading_time") < 0)
    known_type = F.coalesce(F.col("content_type").isin("story", "comment", "job"), F.lit(False))
    item_keys, article_keys = keys(items, "HackerNews"), keys(articles, "Dev.to")
    orphans = items.where(F.col("content_type") == "comment").join(
        item_keys.select(F.col("source_item_id").alias("parent_item_id")), "parent_item_id", "left_anti"
    )
    checked = snapshots.join(item_keys.unionByName(article_keys), ["source_name", "source_item_id"], "left")
    parts = [
        broken(items, "hn_content", "source_item_id", {"content_type_allowed": ~known_type, "valid_flag": flag_mismatch}),
        broken(orphans, "hn_content", "source_item_id", {"parent_exists": F.lit(True)}),
        broken(item_keys, "hn_content", "source_item_id", {"key_unique": F.col("n") > 1}),
        broken(articles, "devto_article", "source_item_id", {"valid_flag": flag_mismatch, "counts_nonnegative": negative}),
        broken(article_keys, "devto_article", "source_item_id", {"key_unique": F.col("n") > 1}),
        broken(checked, "story_snapshot", "snapshot_key", {
            "snapshot_item_exists": F.col("source_name").isNotNull() & F.col("n").isNull(),
            "snapshot_hour": F.date_trunc("hour", "snapshot_at") != F.col("snapshot_at"),
        }),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()
