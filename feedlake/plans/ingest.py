"""Jobs over the landed envelopes: extraction audits, Bronze, Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import bronze, extract, silver
from feedlake.session import prepare, run_dir
from feedlake.sources import store
from feedlake.sources.landing import batch_times, first_copies
from feedlake.sources.tables import DEVTO, DEVTO_ARTICLE, HN, HN_CONTENT, HN_USER_PROFILE, read_table


def _landing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


def hn_feed_item_ids(spark: SparkSession, data_dir: str, max_per_feed: int | None = None) -> DataFrame:
    return extract.feed_item_ids(_landing(spark, data_dir, "hn_landing"), max_per_feed)


def hn_comment_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.comment_closure(_landing(spark, data_dir, "hn_landing"))


def hn_referenced_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.referenced_users(_landing(spark, data_dir, "hn_landing"))


def devto_listed_article_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.listed_article_ids(_landing(spark, data_dir, "devto_landing"))


def hn_resolve_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.resolve_items(_landing(spark, data_dir, "hn_landing"))


def devto_resolve_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.resolve_articles(_landing(spark, data_dir, "devto_landing"))


def hn_extract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract.check_story_extract(_landing(spark, data_dir, "hn_landing"))


def devto_extract_check(spark: SparkSession, data_dir: str, min_details: int = 500) -> DataFrame:
    return extract.check_article_extract(_landing(spark, data_dir, "devto_landing"), min_details)


def landing_envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    hn = extract.envelope_shapes(_landing(spark, data_dir, "hn_landing"), HN)
    dev = extract.envelope_shapes(_landing(spark, data_dir, "devto_landing"), DEVTO)
    return hn.unionByName(dev)


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    hn = extract.quarantine(_landing(spark, data_dir, "hn_landing"), HN, r"^item/", check_unknown=False)
    dev = extract.quarantine(_landing(spark, data_dir, "devto_landing"), DEVTO, extract.DETAIL_PATTERN, check_unknown=True)
    return hn.unionByName(dev)


def _bronze_append(spark: SparkSession, data_dir: str, name: str, bronze_path: str | None, rejects: bool) -> DataFrame:
    landing = _landing(spark, data_dir, name)
    folder = run_dir(spark, f"{name}-bronze")
    path = bronze_path or f"{folder}/bronze"
    counts = bronze.append_bronze(landing, path, f"{folder}/rejected" if rejects else None)
    report = spark.createDataFrame([(counts.offered, counts.inserted, counts.rejected)], "offered long, inserted long, rejected long")
    report.withColumn("appended_at", F.current_timestamp()).write.mode("append").parquet(f"{path}-appends")
    return bronze.read_bronze(spark, path)


def hn_bronze_append(spark: SparkSession, data_dir: str, bronze_path: str | None = None) -> DataFrame:
    """Append every landed HN envelope to Bronze (a fresh table unless
    ``bronze_path`` names one) and return the Bronze table. The table beside it, ``<bronze_path>-appends``,
    gets a row with the numbers of rows offered, inserted and rejected."""
    return _bronze_append(spark, data_dir, "hn_landing", bronze_path, rejects=True)


def devto_bronze_append(spark: SparkSession, data_dir: str, bronze_path: str | None = None) -> DataFrame:
    return _bronze_append(spark, data_dir, "devto_landing", bronze_path, rejects=True)


def hn_item_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = silver.normalize_items(first_copies(_landing(spark, data_dir, "hn_landing")))
    return rows.select("batch_id", *silver.ITEM_COLUMNS)


def hn_user_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = silver.normalize_users(first_copies(_landing(spark, data_dir, "hn_landing")))
    return rows.select("batch_id", *silver.USER_COLUMNS)


def devto_article_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = silver.normalize_articles(first_copies(_landing(spark, data_dir, "devto_landing")))
    return rows.select("batch_id", *silver.ARTICLE_COLUMNS)


def ordered_batches(landing: DataFrame, checks: DataFrame | None) -> DataFrame:
    """(batch_id, batch_at) of the batches to apply; with ``checks``, only
    those that passed."""
    times = batch_times(landing)
    if checks is None:
        return times
    return times.join(checks.where("passed").select("batch_id"), "batch_id", "left_semi")


def keyed_updates(normalized: DataFrame, key: str, reject_path: str | None) -> DataFrame:
    """Drop rows without a key (writing them aside) and keep one row per key:
    the latest batch, then the higher line."""
    if reject_path is not None:
        normalized.where(F.col(key).isNull()).write.mode("append").parquet(reject_path)
    keyed = normalized.where(F.col(key).isNotNull())
    return silver.latest_per_key(keyed, key, ["batch_at", "line_no"])


def hn_user_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver user profiles from every batch that passes its extract check,
    the latest batch winning per user name."""
    landing = _landing(spark, data_dir, "hn_landing")
    batches = ordered_batches(landing, extract.check_story_extract(landing))
    copies = first_copies(landing).join(batches, "batch_id")
    folder = run_dir(spark, "hn-users")
    users = keyed_updates(silver.normalize_users(copies), "username", f"{folder}/rejected")
    rows = users.select(*silver.USER_COLUMNS, "batch_id", F.col("batch_at").alias("processed_at"))
    store.write_build(rows, f"{folder}/hn_user_profile")
    return store.read_current(spark, f"{folder}/hn_user_profile", HN_USER_PROFILE)


def _latest_batch(batches: DataFrame) -> DataFrame:
    return batches.orderBy(F.desc("batch_at"), F.desc("batch_id")).limit(1)


def hn_content_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest passing HN batch into the Silver item table and
    write the result as a new table version."""
    landing = _landing(spark, data_dir, "hn_landing")
    latest = _latest_batch(ordered_batches(landing, extract.check_story_extract(landing)))
    copies = first_copies(landing).join(latest, "batch_id")
    folder = run_dir(spark, "hn-content")
    updates = keyed_updates(silver.normalize_items(copies), "source_item_id", f"{folder}/rejected")
    updates = updates.select(*silver.ITEM_COLUMNS, "batch_id", F.col("batch_at").alias("processed_at"))
    merged = silver.upsert(read_table(spark, data_dir, "hn_content"), updates, "source_item_id")
    store.write_build(merged, f"{folder}/hn_content")
    return store.read_current(spark, f"{folder}/hn_content", HN_CONTENT)


def devto_article_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the newest Dev.to batch, whatever its extract check, into the
    Silver article table and write the result as a new table version."""
    landing = _landing(spark, data_dir, "devto_landing")
    latest = _latest_batch(ordered_batches(landing, None))
    copies = first_copies(landing).join(latest, "batch_id")
    folder = run_dir(spark, "devto-article")
    updates = keyed_updates(silver.normalize_articles(copies), "source_item_id", f"{folder}/rejected")
    updates = updates.select(*silver.ARTICLE_COLUMNS, "batch_id", F.col("batch_at").alias("processed_at"))
    merged = silver.upsert(read_table(spark, data_dir, "devto_article"), updates, "source_item_id")
    store.write_build(merged, f"{folder}/devto_article")
    return store.read_current(spark, f"{folder}/devto_article", DEVTO_ARTICLE)
