"""Load jobs: landed batches through extract check, Bronze, Silver and Gold.

The warehouse folder holds, per source, the Bronze log, the Silver table,
rejected envelopes and rows, the Gold tables and the run log. Every table
is written as a new build beside the old one (see ``sources.store``), so a
failed run never damages what readers see. One run at a time may write a
warehouse: of two at once, the later build would hide the earlier one's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.functions.time import as_datetime
from feedlake.operators import bronze, gold, silver
from feedlake.operators.loads import (
    DEVTO_SPEC, HN_SPEC, SourceSpec, batch_report, fact_updates, loadable_batches, silver_candidates, silver_updates,
    user_updates,
)
from feedlake.plans.gold import SNAPSHOT
from feedlake.session import prepare, run_dir, shared_dir, staged
from feedlake.sources import store
from feedlake.sources.batch_files import first_arrivals, landed_rows, parsed_files, whole_batches
from feedlake.sources.landing import batch_times
from feedlake.sources.tables import DEVTO_ARTICLE, HN_CONTENT, HN_USER_PROFILE, LANDING, read_table

RUN_LOG = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("batch_id", T.StringType()),
    T.StructField("envelopes", T.LongType()), T.StructField("bronze_rows", T.LongType()),
    T.StructField("silver_rows", T.LongType()), T.StructField("valid_rows", T.LongType()),
    T.StructField("status", T.StringType()), T.StructField("batch_at", T.TimestampType()),
    T.StructField("failure", T.StringType()), T.StructField("dag_id", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("started_at", T.TimestampType()),
    T.StructField("records_processed", T.LongType()), T.StructField("error_message", T.StringType()),
])


def _slug(spec: SourceSpec) -> str:
    return "hn" if spec is HN_SPEC else "devto"


def _current_or(spark: SparkSession, path: str, schema: T.StructType, fallback: DataFrame | None) -> DataFrame:
    if fallback is not None and store.is_new(spark, path):
        return fallback
    return store.read_current(spark, path, schema)


def log_runs(report: DataFrame, path: str) -> None:
    """Store run-log rows, replacing those of the same source and batch."""
    log = _current_or(report.sparkSession, path, RUN_LOG, report.sparkSession.createDataFrame([], RUN_LOG))
    kept = log.join(report.select("source", "batch_id"), ["source", "batch_id"], "left_anti")
    store.write_build(kept.unionByName(report.select(*RUN_LOG.fieldNames())), path)


def unfinished(landing: DataFrame, path: str, loaded: DataFrame) -> DataFrame:
    """Keep the landed rows under ``path`` and return all rows, of this and of
    earlier runs, of the batches that have to be loaded.

    Those are batches that no run has loaded, or that have grown since, so a
    batch may arrive in any number of parts. Loaded batches of the same hours
    come along, as the latest one gives an hour's snapshots. A row
    equal to a kept one in every column is taken for the same row, offered again.
    """
    spark = landing.sparkSession
    columns = LANDING.fieldNames()
    offered = staged(landing.select("batch_id").distinct(), "offered-batches")
    kept = store.read_partitioned(spark, path, LANDING).select(columns)
    new = landing.select(columns).exceptAll(kept.join(offered, "batch_id", "left_semi"))
    store.append_partitioned(new, path, "batch_id")

    kept = store.read_partitioned(spark, path, LANDING).select(columns)
    found = kept.join(offered, "batch_id", "left_semi").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n"), F.date_trunc("hour", F.min("landed_at")).alias("hour")
    )
    due = staged(found.join(loaded.select("batch_id", "envelopes"), "batch_id", "left").where("envelopes is null or envelopes != n"), "due-batches")
    # The load reads these rows several times; kept rows have at least one file a batch.
    return staged(kept.join(with_same_hour(due, loaded), "batch_id", "left_semi").select(columns), "rows-to-load")


def with_same_hour(due: DataFrame, loaded: DataFrame) -> DataFrame:
    """The ``batch_id`` of all ``due`` batches and of loaded ones of the same hours."""
    neighbours = loaded.withColumn("hour", F.date_trunc("hour", "batch_at")).join(due.select("hour"), "hour", "left_semi")
    return staged(due.select("batch_id").union(neighbours.select("batch_id")).distinct(), "batches-to-load")


def apply_batches(
    landing: DataFrame, state: DataFrame, spec: SourceSpec, warehouse: str, min_details: int = 500, as_of=None
) -> DataFrame:
    """Apply every loadable batch of ``landing`` that isn't loaded yet to the
    warehouse and return the run-log rows of these batches. ``state`` is the Silver table to
    start from when the warehouse has none yet."""
    spark = landing.sparkSession
    shared_dir(spark)
    slug = _slug(spec)
    log = _current_or(spark, f"{warehouse}/pipeline_run", RUN_LOG, spark.createDataFrame([], RUN_LOG))
    loaded = staged(log.where((F.col("source") == spec.name) & (F.col("status") == "success")), "loaded-batches")
    landing = unfinished(landing, f"{warehouse}/landed/{slug}", loaded)
    if landing.isEmpty() and not store.is_new(spark, f"{warehouse}/silver/{slug}"):
        return log.limit(0)
    return load_batches(landing, state, spec, warehouse, loaded, min_details, as_of)


def load_batches(
    landing: DataFrame, state: DataFrame, spec: SourceSpec, warehouse: str, loaded: DataFrame, min_details: int = 500, as_of=None
) -> DataFrame:
    """Apply the batches of ``landing``, which holds all their rows, and return their run-log rows.
    ``loaded`` are the run-log rows of batches loaded before."""
    spark = landing.sparkSession
    slug = _slug(spec)
    log_path = f"{warehouse}/pipeline_run"
    silver_path = f"{warehouse}/silver/{slug}"
    # Parse and normalise every payload once; the checkpoint in the shared
    # folder serves the checks, Silver, Gold and the run log.
    candidates = silver_candidates(landing, spec).drop("payload").checkpoint()
    batches = loadable_batches(
        landing, spec, min_details, None if as_of is None else as_datetime(as_of), candidates
    ).checkpoint()
    applied = batches.where("passed").select("batch_id")

    bronze.append_bronze(
        landing.join(applied, "batch_id", "left_semi"), f"{warehouse}/bronze/{slug}", f"{warehouse}/rejected_envelopes/{slug}"
    )

    updates, rejects = silver_updates(candidates, spec, batches)
    rejects_path = f"{warehouse}/rejected_rows/{slug}"
    listed = store.read_partitioned(spark, rejects_path, rejects.schema).select("batch_id", "line_no")
    rejects.join(listed, ["batch_id", "line_no"], "left_anti").write.mode("append").parquet(rejects_path)
    columns = silver.ITEM_COLUMNS if spec is HN_SPEC else silver.ARTICLE_COLUMNS
    schema = HN_CONTENT if spec is HN_SPEC else DEVTO_ARTICLE
    rows = updates.select(*columns, "batch_id", F.col("batch_at").alias("processed_at"))
    rows = rows.checkpoint()
    current = state if store.is_new(spark, silver_path) else store.read_touched(spark, silver_path, schema, rows, spec.key)
    # Any batch replaces a row of the first state; among loaded batches the newest counts.
    held = current.join(loaded.select("batch_id"), "batch_id", "left_semi")
    rows = silver.not_older(held, rows, spec.key, "processed_at").checkpoint()
    store.merge(rows, silver_path, spec.key, state)

    if spec is HN_SPEC:
        users_path = f"{warehouse}/silver/hn_user_profile"
        users = user_updates(landing, batches).checkpoint()
        held = store.read_touched(spark, users_path, HN_USER_PROFILE, users, "username")
        store.merge(silver.not_older(held, users, "username", "processed_at").checkpoint(), users_path, "username")

    update_gold(fact_updates(candidates, spec, batches).checkpoint(), spec, warehouse, updates, rows)

    report = batch_report(landing, spec, batches, candidates).select(
        "*",
        F.lit(spec.job).alias("dag_id"),
        F.col("batch_id").alias("run_id"),
        F.col("batch_at").alias("started_at"),
        F.col("silver_rows").alias("records_processed"),
        F.col("failure").alias("error_message"),
    )
    log_runs(report, log_path)
    return report


def insert_missing(new: DataFrame, path: str, key: str) -> None:
    """Add the rows of ``new`` whose ``key`` the table at ``path`` doesn't have."""
    new = new.checkpoint()
    known = store.read_touched(new.sparkSession, path, new.schema, new, key)
    store.merge(new.join(known.select(key), key, "left_anti"), path, key)


def merge_facts(seen: DataFrame, facts: DataFrame, folder: str, gone: DataFrame | None = None) -> None:
    """Put ``facts`` into the fact table under ``folder`` and the authors and domains of all ``seen`` ones into their
    dimensions. Facts whose ``story_key`` is in ``gone`` and that aren't put in anew are taken out."""
    insert_missing(gold.dim_author(seen), f"{folder}/dim_author", "author_key")
    insert_missing(gold.dim_domain(seen), f"{folder}/dim_domain", "domain_key")
    store.merge(gold.fact_story(facts), f"{folder}/fact_story", "story_key", gone=gone)


def update_gold(facts: DataFrame, spec: SourceSpec, warehouse: str, updates: DataFrame, fresh: DataFrame) -> None:
    """Merge the loaded batches' facts into Gold: dimensions insert-if-absent,
    facts for the ``fresh`` Silver rows, which no newer batch has written, one snapshot per story
    and capture hour, and (Dev.to) the story-tag bridge. A fresh row that doesn't
    qualify takes its item's fact away."""
    spark = facts.sparkSession
    g = f"{warehouse}/gold"

    gone = fresh.select(gold.story_key(F.lit(spec.name), F.col(spec.key)).alias("story_key"))
    merge_facts(facts, spec.fact_rows(fresh), g, gone)

    per_hour = (
        facts.select(
            "source_name", "source_item_id", F.date_trunc("hour", "batch_at").alias("snapshot_at"),
            "score", "comments_count", "batch_at", "line_no",
        )
        .withColumn("k", F.concat_ws("|", "source_name", "source_item_id", F.col("snapshot_at").cast("string")))
    )
    snaps = silver.latest_per_key(per_hour, "k", ["batch_at", "line_no"]).select(
        "source_name", "source_item_id", "snapshot_at", "score", "comments_count", F.to_date("snapshot_at").alias("snapshot_date")
    )
    # The capture dates of the applied batches: one value per day, so a
    # small list naming the partitions to replace.
    days = [r[0] for r in snaps.select("snapshot_date").distinct().collect()]
    if days:
        snap_path = f"{g}/fact_story_snapshot"
        prior = store.read_current(spark, snap_path, SNAPSHOT, "snapshot_date").where(F.col("snapshot_date").isin(days))
        kept = prior.join(snaps.select("source_name", "source_item_id", "snapshot_at"), ["source_name", "source_item_id", "snapshot_at"], "left_anti")
        store.replace_partitions(kept.unionByName(snaps), snap_path, "snapshot_date", days)

    if spec is DEVTO_SPEC:
        valid = updates.where("is_valid")
        insert_missing(gold.dim_tag(valid), f"{g}/dim_tag", "tag_key")
        tags = gold.bridge_story_tag(valid).checkpoint()
        known = store.read_touched(spark, f"{g}/bridge_story_tag", tags.schema, tags, "story_key")
        known = known.join(tags.select("story_key"), "story_key", "left_semi")
        store.merge(known.union(tags).distinct(), f"{g}/bridge_story_tag", "story_key")


def _load(spark: SparkSession, data_dir: str, spec: SourceSpec, landing_name: str, state_name: str,
          warehouse: str | None, min_details: int, as_of) -> DataFrame:
    prepare(spark)
    landing = read_table(spark, data_dir, landing_name)
    state = read_table(spark, data_dir, state_name)
    folder = warehouse or run_dir(spark, f"{_slug(spec)}-load")
    apply_batches(landing, state, spec, folder, min_details, as_of)
    schema = HN_CONTENT if spec is HN_SPEC else DEVTO_ARTICLE
    return store.read_current(spark, f"{folder}/silver/{_slug(spec)}", schema)


def hn_hourly_load(spark: SparkSession, data_dir: str, warehouse: str | None = None, as_of=None) -> DataFrame:
    """Load every landed HN batch (landed by ``as_of`` when given) and return
    the Silver item table after the last one."""
    return _load(spark, data_dir, HN_SPEC, "hn_landing", "hn_content", warehouse, 0, as_of)


def devto_daily_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, as_of=None, min_details: int = 500
) -> DataFrame:
    """Load every landed Dev.to batch that passes its check with
    ``min_details`` and return the Silver article table after the last one."""
    return _load(spark, data_dir, DEVTO_SPEC, "devto_landing", "devto_article", warehouse, min_details, as_of)


def _tables(folder: str) -> list[str]:
    """The tables with replaceable builds of a warehouse."""
    gold_names = ["dim_author", "dim_domain", "dim_tag", "bridge_story_tag", "fact_story", "fact_story_snapshot"]
    return ["pipeline_run", *(f"silver/{n}" for n in ("hn", "devto", "hn_user_profile")), *(f"gold/{n}" for n in gold_names)]


def superseded_build_cleanup(
    spark: SparkSession, data_dir: str, first_until="2026-04-02 00:00:00", min_details: int = 500
) -> DataFrame:
    """Load both sites into a new warehouse, HN first until ``first_until`` and then the rest, and remove
    the builds that this run wrote and replaced.

    Returns, per table, the folders removed and the rows and folders that are left."""
    folder = run_dir(spark, "cleanup")
    hn_hourly_load(spark, data_dir, folder, as_of=first_until)
    hn_hourly_load(spark, data_dir, folder)
    devto_daily_load(spark, data_dir, folder, min_details=min_details)
    rows = []
    for name in _tables(folder):
        removed = store.remove_superseded(spark, f"{folder}/{name}")
        left = spark.read.schema("build long").parquet(f"{folder}/{name}")
        rows.append((name, removed, left.select("build").distinct().count(), left.count()))
    return spark.createDataFrame(rows, "table_name string, folders_removed int, builds_left long, rows_left long")


def silver_bucket_merge(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the newest batch of each site into its Silver table, which is cut into buckets by item id.

    Returns, per bucket, its rows, those that the batch brought, and whether the bucket was written anew."""
    prepare(spark)
    folder = folder or run_dir(spark, "bucket-merge")
    reports = []
    for spec, landing_name, state_name in ((HN_SPEC, "hn_landing", "hn_content"), (DEVTO_SPEC, "devto_landing", "devto_article")):
        state, landing = read_table(spark, data_dir, state_name), read_table(spark, data_dir, landing_name)
        path = f"{folder}/{state_name}"
        if store.is_new(spark, path):
            store.merge(state, path, spec.key)
        newest = landing.join(batch_times(landing).orderBy(F.desc("batch_at"), F.desc("batch_id")).limit(1).select("batch_id"), "batch_id", "left_semi")
        candidates = silver_candidates(newest, spec).where(F.col(spec.key).isNotNull())
        rows = silver.latest_per_key(candidates, spec.key, ["batch_at", "line_no"]).withColumn("processed_at", F.col("batch_at"))
        written = store.merge(rows.select(state.columns).checkpoint(), path, spec.key)
        table = store.read_current(spark, path, store.with_bucket(state.schema))
        brought = F.col("batch_id").isin([r[0] for r in newest.select("batch_id").distinct().collect()])
        reports.append(table.groupBy(F.lit(spec.name).alias("source_name"), store.BUCKET).agg(
            F.count(F.lit(1)).alias("rows"), F.count_if(brought).alias("rows_merged"), F.first(F.col(store.BUCKET).isin(written)).alias("written_anew")
        ))
    return reports[0].unionByName(reports[1])


def batch_file_load(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, min_details: int = 500
) -> DataFrame:
    """Load the JSON batch files of both sites and return their Silver state.

    Readable parts are kept, so a batch may arrive over any number of runs. It
    is loaded once all its parts are there; until then the run log
    lists it as incomplete. Files that can't be read are listed aside."""
    prepare(spark)
    folder = warehouse or run_dir(spark, "file-load")
    files = staged(parsed_files(read_table(spark, data_dir, "landing_file")), "parsed-files")
    store.merge(files.where("envelopes is null").drop("envelopes"), f"{folder}/unreadable_files", "file_id")

    parts_path, log_path = f"{folder}/file_parts", f"{folder}/pipeline_run"
    kept = store.read_touched(spark, parts_path, files.schema, files, "batch_id").join(files.select("batch_id"), "batch_id", "left_semi")
    parts = staged(first_arrivals(kept.unionByName(files.where("envelopes is not null"))), "readable-parts")
    log = staged(_current_or(spark, log_path, RUN_LOG, spark.createDataFrame([], RUN_LOG)), "run-log")
    whole = whole_batches(parts).withColumn("is_whole", F.lit(True))
    new = parts.join(kept.select("file_id"), "file_id", "left_anti").select("source_name", "batch_id").distinct().withColumn("is_new", F.lit(True))
    state = log.select(F.col("source").alias("source_name"), "batch_id", "status")
    batches = files.groupBy("source_name", "batch_id").agg(F.min("extracted_at").alias("batch_at"))
    for known in (whole, new, state):
        batches = batches.join(known, ["source_name", "batch_id"], "left")
    # A finished batch is left alone unless an earlier copy of one of its parts has turned up.
    done = F.coalesce(F.col("status").isin("success", "failed"), F.lit(False))
    batches = staged(batches.where(~done | (F.col("is_whole") & F.col("is_new"))), "open-batches")

    # Until they are loaded, whole batches count as incomplete too, so that a run that breaks off is made up for.
    waiting = batches.select(F.col("source_name").alias("source"), "batch_id", "batch_at", F.lit("incomplete").alias("status"))
    unset = {f.name: F.lit(None).cast(f.dataType) for f in RUN_LOG.fields if f.name not in waiting.columns}
    log_runs(waiting.withColumns(unset), log_path)
    store.merge(parts, parts_path, "batch_id")

    states = []
    for spec, name, schema, details in ((HN_SPEC, "hn_content", HN_CONTENT, 0), (DEVTO_SPEC, "devto_article", DEVTO_ARTICLE, min_details)):
        own = F.col("source_name") == spec.name
        due = batches.where(own & F.col("is_whole")).select("batch_id", F.date_trunc("hour", "batch_at").alias("hour"))
        loaded = log.where((F.col("source") == spec.name) & (F.col("status") == "success")).join(due, "batch_id", "left_anti")
        silver_path = f"{folder}/silver/{_slug(spec)}"
        if store.is_new(spark, silver_path) or not due.isEmpty():
            ids = with_same_hour(due, loaded)
            ready = store.read_touched(spark, parts_path, parts.schema, ids, "batch_id").where(own).join(ids, "batch_id", "left_semi")
            rows = staged(landed_rows(ready), "landed-files").select(LANDING.fieldNames())
            load_batches(rows, read_table(spark, data_dir, name), spec, folder, loaded, details)
        states.append(store.read_current(spark, silver_path, schema).withColumn("source_name", F.lit(spec.name)))
    items, articles = states
    items = items.withColumn("reactions_count", F.lit(0))
    articles = articles.withColumnRenamed("published_at", "posted_at").withColumn("score", F.lit(0))
    columns = ["source_name", "source_item_id", "batch_id", "author_username", "title", "posted_at", "score", "comments_count", "reactions_count", "is_valid"]
    return items.select(columns).unionByName(articles.select(columns))
