"""The job that keeps daily totals in step with the Silver tables.

The folder ``rollup`` of a warehouse holds the totals, the posts as they are
counted in them, the changes of the last run and the batches taken in so far.
A run first writes its changes and then applies them. If it breaks off, the next
run applies them again, which changes nothing twice.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators import rollup
from feedlake.plans.loads import RUN_LOG, devto_daily_load, hn_hourly_load
from feedlake.session import prepare, run_dir, staged
from feedlake.sources import store
from feedlake.sources.tables import DEVTO, DEVTO_ARTICLE, HN, HN_CONTENT, read_table


def _schema(**types: str) -> T.StructType:
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


_POST = dict(
    post_key="string", source_name="string", author="string", domain="string", hour="string", post_date="date", score="long", comments="long"
)
POST = _schema(**_POST)
CHANGE = _schema(**_POST, sign="integer", run="long")
TOTAL = _schema(
    total_key="string", source_name="string", dimension="string", member="string", post_date="date",
    post_count="long", total_score_or_reactions="long", total_comments="long", run="long",
)
BATCH = _schema(source="string", batch_id="string", envelopes="long")


def apply_changes(spark: SparkSession, folder: str) -> None:
    """Bring totals and counted posts in line with the changes written last. Doing so again has no effect."""
    changes = store.read_current(spark, f"{folder}/changes", CHANGE)
    if changes.isEmpty():
        return
    sums = rollup.daily_totals(changes, F.col("sign")).where(" or ".join(f"{name} != 0" for name in rollup.SUMS))
    run = changes.select("run").first()[0]
    key = F.to_json(F.struct(*rollup.KEY))
    sums = staged(sums.withColumns({"total_key": key, "run": F.lit(run)}), "rollup-sums")
    held = store.read_touched(spark, f"{folder}/totals", TOTAL, sums, "total_key")
    store.merge(staged(rollup.applied(held, sums), "rollup-totals"), f"{folder}/totals", "total_key")
    store.merge(changes.where("sign = 1").select(POST.fieldNames()), f"{folder}/posts", "post_key", gone=changes.where("sign = -1"))


def revise(counted: DataFrame, newest: DataFrame, folder: str) -> None:
    """Let the posts ``newest`` take the place of the posts ``counted`` in the totals under ``folder``."""
    changes = rollup.revisions(counted, newest).withColumn("run", F.lit(time.time_ns()))
    store.write_build(changes.select(CHANGE.fieldNames()), f"{folder}/changes")
    apply_changes(newest.sparkSession, folder)


def update_rollup(spark: SparkSession, warehouse: str, items: DataFrame, articles: DataFrame) -> None:
    """Take the batches that were loaded since the last run into the totals.

    The first run counts all posts. ``items`` and ``articles`` are the Silver state of a warehouse that has none yet."""
    folder = f"{warehouse}/rollup"
    is_first = store.is_new(spark, f"{folder}/batches")
    apply_changes(spark, folder)
    log = store.read_current(spark, f"{warehouse}/pipeline_run", RUN_LOG).where("status = 'success'").select(BATCH.fieldNames())
    known = store.read_current(spark, f"{folder}/batches", BATCH)
    # A batch that has grown has another number of envelopes and is due again.
    due = staged(log.join(known, BATCH.fieldNames(), "left_anti"), "rollup-batches")
    newest, revised = [], []
    for source, slug, state, schema, posts in (
        (HN, "hn", items, HN_CONTENT, rollup.hn_posts), (DEVTO, "devto", articles, DEVTO_ARTICLE, rollup.devto_posts)
    ):
        path = f"{warehouse}/silver/{slug}"
        rows = state if store.is_new(spark, path) else store.read_current(spark, path, schema)
        if not is_first:
            rows = rows.join(due.where(F.col("source") == source).select("batch_id"), "batch_id", "left_semi")
        newest.append(posts(rows))
        revised.append(rows.select(rollup.post_key(source)))
    keys = staged(revised[0].union(revised[1]), "revised-posts")
    counted = store.read_touched(spark, f"{folder}/posts", POST, keys, "post_key")
    if not is_first:
        counted = counted.join(keys, "post_key", "left_semi")
    revise(counted, newest[0].unionByName(newest[1]), folder)
    store.write_build(staged(known.join(due, ["source", "batch_id"], "left_anti").select(BATCH.fieldNames()).union(due), "batches"), f"{folder}/batches")


def current_totals(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored totals of all members and dates that have posts."""
    totals = store.read_current(spark, f"{warehouse}/rollup/totals", TOTAL)
    return totals.where("post_count > 0").select(*rollup.KEY, *rollup.SUMS)


def check_rollup(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count all posts of the Silver tables anew, and store and return the totals that differ."""
    items = store.read_current(spark, f"{warehouse}/silver/hn", HN_CONTENT)
    articles = store.read_current(spark, f"{warehouse}/silver/devto", DEVTO_ARTICLE)
    recounted = rollup.daily_totals(rollup.hn_posts(items).unionByName(rollup.devto_posts(articles)))
    found = rollup.differences(current_totals(spark, warehouse), recounted)
    path = f"{warehouse}/rollup/differences"
    store.write_build(found, path)
    return store.read_current(spark, path, found.schema)


def analytics_rollup(spark: SparkSession, data_dir: str, warehouse: str | None = None, min_details: int = 500) -> DataFrame:
    """Load what landed for both sites and return the daily totals by author, domain and hour.

    Totals are brought up to date before and after the load, so posts that it
    revises are taken out and put in again. They are then compared with a full recount; the
    table ``rollup/differences`` of the warehouse lists what differs."""
    prepare(spark)
    folder = warehouse or run_dir(spark, "rollup")
    state = read_table(spark, data_dir, "hn_content"), read_table(spark, data_dir, "devto_article")
    update_rollup(spark, folder, *state)
    hn_hourly_load(spark, data_dir, folder)
    devto_daily_load(spark, data_dir, folder, min_details=min_details)
    update_rollup(spark, folder, *state)
    check_rollup(spark, folder)
    return current_totals(spark, folder)
