"""Streaming ingestion: landed envelopes to Bronze, or through every layer.

The landing table is read with Structured Streaming's file source, and each
micro-batch is applied with ``foreachBatch``. The sinks are idempotent (an
anti-join on the Bronze key, last-writer-wins upserts with deterministic
values), so a micro-batch replayed after a failure, or a batch landed twice,
changes nothing, and the checkpoint lets a restart resume where it stopped.
No watermark is used: a late or revised record must still overwrite its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.operators import bronze, gold
from feedlake.operators.loads import DEVTO_SPEC, HN_SPEC
from feedlake.plans.gold import SNAPSHOT
from feedlake.plans.loads import RUN_LOG, apply_batches, merge_facts
from feedlake.session import prepare, run_dir
from feedlake.sources import store
from feedlake.sources.tables import HN_CONTENT, LANDING, read_table


def landing_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the landed rows of ``<data_dir>/<name>.parquet``: one file, or
    a folder into which new files may land."""
    reader = spark.readStream.schema(LANDING)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern the path may also name a single file, which a stream can't take otherwise.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parque[t]")


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_to_bronze(spark: SparkSession, data_dir: str, name: str, folder: str, with_rejects: bool,
                     files_per_trigger: int | None = None) -> DataFrame:
    prepare(spark)
    path = f"{folder}/bronze"
    rejects = f"{folder}/rejected" if with_rejects else None

    def handle(batch: DataFrame, epoch_id: int) -> None:
        bronze.append_bronze(batch, path, rejects)

    _run(landing_stream(spark, data_dir, name, files_per_trigger), handle, f"{folder}/_checkpoint")
    return bronze.read_bronze(spark, path)


def hn_stream_bronze(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Stream HN landed envelopes into Bronze; rerunning with the same
    ``folder`` resumes from its checkpoint."""
    return stream_to_bronze(spark, data_dir, "hn_landing", folder or run_dir(spark, "hn-stream"), with_rejects=True)


def devto_stream_bronze(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    return stream_to_bronze(spark, data_dir, "devto_landing", folder or run_dir(spark, "devto-stream"), with_rejects=True)


def landing_stream_ingest(
    spark: SparkSession, data_dir: str, warehouse: str | None = None, as_of=None, min_details: int = 500
) -> DataFrame:
    """Stream both landing tables through every layer and return the run log:
    per source and batch, what each layer received and whether it loaded."""
    prepare(spark)
    folder = warehouse or run_dir(spark, "ingest")
    for spec, landing_name, state_name in [(HN_SPEC, "hn_landing", "hn_content"), (DEVTO_SPEC, "devto_landing", "devto_article")]:
        state = read_table(spark, data_dir, state_name)
        threshold = 0 if spec is HN_SPEC else min_details

        def handle(batch: DataFrame, epoch_id: int, spec=spec, state=state, threshold=threshold) -> None:
            apply_batches(batch, state, spec, folder, threshold, as_of)

        _run(landing_stream(spark, data_dir, landing_name), handle, f"{folder}/_checkpoints/{landing_name}")
    log = store.read_current(spark, f"{folder}/pipeline_run", RUN_LOG)
    return log.select("source", "batch_id", "envelopes", "bronze_rows", "silver_rows", "valid_rows", "status")


def hn_stream_gold(
    spark: SparkSession, data_dir: str, folder: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Carry HN story facts and their hourly snapshots forward from a stream of landed batches.

    Facts start from the Silver state. The latest batch of an item decides its fact,
    in whatever order and pieces batches arrive: landed rows are kept, a batch counts once
    it passes its check, and a grown batch is worked out again. Rerunning with the same ``folder``
    resumes from its checkpoint. ``fact_differences`` under it lists where the facts
    differ from a full rebuild, which they shouldn't."""
    prepare(spark)
    folder = folder or run_dir(spark, "gold-stream")
    items = read_table(spark, data_dir, "hn_content")
    if store.is_new(spark, f"{folder}/gold/fact_story"):
        merge_facts(gold.hn_fact_rows(items), gold.hn_fact_rows(items), f"{folder}/gold")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        apply_batches(batch, items, HN_SPEC, folder)

    _run(landing_stream(spark, data_dir, "hn_landing", files_per_trigger), handle, f"{folder}/_checkpoint")
    store.write_build(fact_differences(spark, folder), f"{folder}/fact_differences")
    return facts_with_snapshots(spark, folder)


def _facts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    none = gold.hn_fact_rows(spark.createDataFrame([], HN_CONTENT))
    like = {"fact_story": gold.fact_story(none), "dim_author": gold.dim_author(none), "dim_domain": gold.dim_domain(none)}
    return tuple(store.read_current(spark, f"{folder}/gold/{name}", df.schema) for name, df in like.items())


def fact_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Facts that only the stored table or only a rebuild from the Silver items has; ``stored`` says which."""
    stored = _facts(spark, folder)[0]
    rebuilt = gold.fact_story(gold.hn_fact_rows(store.read_current(spark, f"{folder}/silver/hn", HN_CONTENT)))
    return stored.exceptAll(rebuilt).withColumn("stored", F.lit(True)).union(rebuilt.exceptAll(stored).withColumn("stored", F.lit(False)))


def facts_with_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """The stored facts by their natural values, with how many hours have a snapshot and the latest of them."""
    snapshots = store.read_current(spark, f"{folder}/gold/fact_story_snapshot", SNAPSHOT, "snapshot_date")
    hours = snapshots.groupBy("source_name", "source_item_id").agg(
        F.count(F.lit(1)).alias("snapshot_count"), F.max("snapshot_at").alias("last_snapshot_at")
    )
    facts = gold.resolve_facts(spark, *_facts(spark, folder)).join(hours, ["source_name", "source_item_id"], "left")
    return facts.drop("source_name").withColumn("snapshot_count", F.coalesce("snapshot_count", F.lit(0)))
