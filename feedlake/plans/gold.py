"""Gold jobs: dimensions, facts, bridge and snapshots from the Silver state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.time import as_datetime
from feedlake.operators import gold
from feedlake.plans import DEFAULT_AS_OF
from feedlake.session import prepare, run_dir
from feedlake.sources import store
from feedlake.sources.tables import read_table

SNAPSHOT = T.StructType([
    T.StructField("source_name", T.StringType()), T.StructField("source_item_id", T.StringType()),
    T.StructField("snapshot_at", T.TimestampType()), T.StructField("score", T.IntegerType()),
    T.StructField("comments_count", T.IntegerType()), T.StructField("snapshot_date", T.DateType()),
])


def _silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "hn_content"), read_table(spark, data_dir, "devto_article")


def dim_author_build(spark: SparkSession, data_dir: str) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    authors = gold.dim_author(gold.fact_rows(items, articles))
    path = f"{run_dir(spark, 'dim-author')}/dim_author"
    store.write_build(authors, path)
    existing = store.read_current(spark, path, authors.schema)
    merged = gold.insert_missing(existing, authors, ["username", "source"])
    return merged.select("author_key", "username", "source", "first_seen_at", "is_current", "valid_to")


def dim_domain_build(spark: SparkSession, data_dir: str) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    return gold.dim_domain(gold.fact_rows(items, articles))


def dim_tag_build(spark: SparkSession, data_dir: str) -> DataFrame:
    _, articles = _silver(spark, data_dir)
    return gold.dim_tag(articles)


def _stored_facts(facts: DataFrame, folder: str) -> DataFrame:
    """Merge ``facts`` and their authors and domains into the tables under ``folder``, and return the stored
    facts with their keys resolved. A fact that is loaded again keeps its key."""
    spark = facts.sparkSession
    tables = {"dim_author": gold.dim_author(facts), "dim_domain": gold.dim_domain(facts), "fact_story": gold.fact_story(facts)}
    for (name, rows), key in zip(tables.items(), ("author_key", "domain_key", "story_key")):
        store.merge(rows, f"{folder}/{name}", key)
    authors, domains, stored = (store.read_current(spark, f"{folder}/{name}", rows.schema) for name, rows in tables.items())
    resolved = gold.resolve_facts(spark, stored, authors, domains)
    keys = {"date_key": gold.date_key(F.col("post_date")), "hour_key": F.col("post_hour").cast("smallint")}
    return resolved.withColumns(keys).select(*gold.FACT_COLUMNS)


def fact_story_hn(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    items, _ = _silver(spark, data_dir)
    return _stored_facts(gold.hn_fact_rows(items), folder or run_dir(spark, "facts"))


def fact_story_devto(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    _, articles = _silver(spark, data_dir)
    return _stored_facts(gold.devto_fact_rows(articles), folder or run_dir(spark, "facts"))


def bridge_story_tag_build(spark: SparkSession, data_dir: str) -> DataFrame:
    _, articles = _silver(spark, data_dir)
    return gold.article_tags(articles)


def capture_snapshots(facts: DataFrame, path: str, as_of) -> None:
    """Merge one snapshot per loaded fact into the snapshot table at ``path``,
    partitioned by snapshot date: a rerun in the same hour replaces that
    hour's row for the story."""
    spark = facts.sparkSession
    as_of = as_datetime(as_of)
    new = gold.snapshot_rows(facts, F.lit(as_of)).withColumn("snapshot_date", F.to_date("snapshot_at"))
    day = as_of.date()
    current = store.read_current(spark, path, SNAPSHOT, "snapshot_date").where(F.col("snapshot_date") == F.lit(day))
    kept = current.join(new.select("source_name", "source_item_id", "snapshot_at"), ["source_name", "source_item_id", "snapshot_at"], "left_anti")
    store.replace_partitions(kept.unionByName(new), path, "snapshot_date", [day])


def story_snapshot_capture(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    path = f"{run_dir(spark, 'snapshots')}/fact_story_snapshot"
    capture_snapshots(gold.fact_rows(items, articles), path, as_of)
    return store.read_current(spark, path, SNAPSHOT, "snapshot_date").drop("snapshot_date")


def write_gold(items: DataFrame, articles: DataFrame, folder: str) -> dict[str, str]:
    """Write every Gold table for the given Silver rows; returns their paths."""
    spark = items.sparkSession
    facts = gold.fact_rows(items, articles)
    tables = {
        "dim_date": gold.dim_date(spark, facts),
        "dim_time": gold.dim_time(spark),
        "dim_source": gold.dim_source(spark),
        "dim_author": gold.dim_author(facts),
        "dim_domain": gold.dim_domain(facts),
        "dim_tag": gold.dim_tag(articles),
        "fact_story": gold.fact_story(facts),
        "bridge_story_tag": gold.bridge_story_tag(articles),
    }
    paths = {}
    for name, df in tables.items():
        paths[name] = f"{folder}/{name}"
        store.write_build(df, paths[name])
    return paths


def gold_full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every Gold table from the whole Silver state, then return the
    facts with their keys resolved through the written dimensions."""
    items, articles = _silver(spark, data_dir)
    folder = run_dir(spark, "gold")
    paths = write_gold(items, articles, folder)

    def read(name: str, like: DataFrame) -> DataFrame:
        return store.read_current(spark, paths[name], like.schema)

    facts = gold.fact_rows(items, articles)
    return gold.resolve_facts(
        spark,
        read("fact_story", gold.fact_story(facts)),
        read("dim_author", gold.dim_author(facts)),
        read("dim_domain", gold.dim_domain(facts)),
    )


def dim_date_calendar(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the date and hour dimensions for all story facts and return both
    as one table; the columns of the other dimension are null."""
    items, articles = _silver(spark, data_dir)
    folder = folder or run_dir(spark, "calendar")
    dates, hours = gold.dim_date(spark, gold.fact_rows(items, articles)), gold.dim_time(spark)
    store.write_build(dates, f"{folder}/dim_date")
    store.write_build(hours, f"{folder}/dim_time")
    dates = store.read_current(spark, f"{folder}/dim_date", dates.schema).drop("full_date").withColumnRenamed("date_key", "member_key")
    hours = store.read_current(spark, f"{folder}/dim_time", hours.schema).withColumnRenamed("hour_key", "member_key")
    both = dates.withColumn("dimension", F.lit("date")).unionByName(hours.withColumn("dimension", F.lit("time")), allowMissingColumns=True)
    return both.select(
        "dimension", F.col("member_key").cast("int"), "year", "quarter", "month", "day", "weekday", "is_weekend", "hour", "time_of_day"
    )
