"""A story's final score, forecast from its first hours."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.snapshots import snapshot_current

FEATURES = ["early", "comments", "growth", "hours", "early_by_hours", "weekend", "links_out", "title_words"]


def _log(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)).cast("double"))


def early_stories(items: DataFrame, snapshots: DataFrame, window_hours: int = 2) -> DataFrame:
    """Valid stories with a snapshot in their first ``window_hours``: ``early_score`` and what is known of them by then.

    ``score`` is the final score to learn from; no feature depends on it or on later snapshots."""
    stories = items.where("content_type = 'story' and is_valid and title is not null and posted_at is not null").select(
        "source_item_id", "posted_at", "score", "title", "url"
    )
    taken = snapshot_current(snapshots.where("source_name = 'HackerNews'")).select(
        "source_item_id", "snapshot_at", F.col("score").alias("seen"), F.col("comments_count").alias("said")
    )
    within = (F.col("snapshot_at") >= F.col("posted_at")) & (
        F.col("snapshot_at") < F.col("posted_at") + F.make_interval(hours=F.lit(window_hours))
    )
    early = taken.join(stories.select("source_item_id", "posted_at"), "source_item_id").where(within).groupBy("source_item_id").agg(
        F.max(F.struct("snapshot_at", "seen", "said")).alias("last"), F.min(F.struct("snapshot_at", "seen")).alias("first")
    )
    hours = (F.unix_micros("last.snapshot_at") - F.unix_micros("posted_at")) / 3.6e9
    return stories.join(early, "source_item_id").select(
        "source_item_id", "posted_at", F.col("last.seen").alias("early_score"), "score", _log(F.col("last.seen")).alias("early"),
        _log(F.col("last.said")).alias("comments"), (_log(F.col("last.seen")) - _log(F.col("first.seen"))).alias("growth"),
        hours.alias("hours"), (hours * _log(F.col("last.seen"))).alias("early_by_hours"),
        (F.weekday("posted_at") >= 5).cast("double").alias("weekend"), F.col("url").isNotNull().cast("double").alias("links_out"),
        F.size(F.split("title", " ")).cast("double").alias("title_words"),
    )


def train(stories: DataFrame) -> PipelineModel:
    """Fit the logarithm of the final score, with a loss that single viral stories don't dominate."""
    rows = stories.withColumn("target", _log(F.col("score")))
    regression = LinearRegression(featuresCol="features", labelCol="target", loss="huber", maxIter=100)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(rows)


def forecast(stories: DataFrame, model: PipelineModel) -> DataFrame:
    """``stories`` with their ``predicted_score``, never below zero."""
    expected = F.greatest(F.expm1(F.least("prediction", F.lit(20.0))), F.lit(0.0))
    return model.transform(stories).withColumn("predicted_score", expected)


def errors(forecasts: DataFrame, median: float) -> DataFrame:
    """One row: the mean error of the forecasts in logarithms, and that of forecasting ``median`` for every story."""
    actual = _log(F.col("score"))
    return forecasts.agg(
        F.count(F.lit(1)).alias("stories"), F.avg(F.abs(_log(F.col("predicted_score")) - actual)).alias("error"),
        F.avg(F.abs(_log(F.lit(median)) - actual)).alias("baseline_error"),
    )
