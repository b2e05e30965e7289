"""The job that forecasts scores of new stories."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import as_datetime
from feedlake.operators import forecast
from feedlake.session import prepare, run_dir, staged
from feedlake.sources import store
from feedlake.sources.tables import read_tables


def story_score_forecast(
    spark: SparkSession, data_dir: str, window_hours: int = 2, train_until="2026-03-18 00:00:00", folder: str | None = None
) -> DataFrame:
    """Learn from stories posted before ``train_until`` and forecast all later ones.

    ``folder`` then holds the ``model``, which ``PipelineModel.load`` reads for new
    stories, and the ``errors`` of the forecasts and of the learning stories' median."""
    prepare(spark)
    folder = folder or run_dir(spark, "score-forecast")
    stories = staged(forecast.early_stories(*read_tables(spark, data_dir, "hn_content", "story_snapshot"), window_hours), "early-stories")
    until = F.lit(as_datetime(train_until))
    known, new = stories.where(F.col("posted_at") < until), stories.where(F.col("posted_at") >= until)
    if known.isEmpty():
        return new.select("source_item_id", "early_score", "score", F.greatest("early_score", F.lit(0)).cast("double").alias("predicted_score"))
    forecast.train(known).write().save(f"{folder}/model")
    forecasts = forecast.forecast(new, PipelineModel.load(f"{folder}/model"))
    store.write_build(forecast.errors(forecasts, known.agg(F.median("score")).first()[0]), f"{folder}/errors")
    return forecasts.select("source_item_id", "early_score", "score", "predicted_score")
