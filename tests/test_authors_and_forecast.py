"""Author history, influence and score forecasts on rows made up for these tests."""

import random
from datetime import timedelta

import numpy as np
from pyspark.ml import PipelineModel

from feedlake.operators import forecast, influence
from feedlake.plans.forecast import story_score_forecast
from feedlake.sources.tables import STORY_SNAPSHOT

from helpers import items, ts


def user_batch(name, hour, **fields):
    at = f"2026-04-01 {hour:02}:00:00"
    feeds = [(name, i, f"{f}stories.json", None, [1], at) for i, f in enumerate(("top", "best"))]
    user = {"id": "Ann", "karma": 1, "created": 1700000000, **fields}
    return [*feeds, (name, 2, "item/1.json", "1", {"id": 1, "title": "t"}, at), (name, 3, "user/Ann.json", "Ann", user, at),
            (name, 4, "user/x.json", "x", {"karma": 3}, at)]


def test_influence_equals_the_dense_solution(spark):
    r = random.Random(7)
    names = [f"u{i}" for i in range(30)]
    rows = [dict(source_item_id=str(i), author_username=r.choice([*names[:12], None])) for i in range(40)]
    rows += [dict(source_item_id=str(40 + i), content_type="comment", author_username=r.choice(names[5:]), parent_item_id=str(r.randrange(60))) for i in range(160)]
    got = {x.author: x for x in influence.author_influence(items(spark, rows)).collect()}

    author = {x["source_item_id"]: x["author_username"] for x in rows}
    known = sorted({a for a in author.values() if a})
    counts = np.zeros((len(known), len(known)))
    for x in rows:
        source, target = x["author_username"], author.get(x.get("parent_item_id"))
        if source and target and source != target:
            counts[known.index(target), known.index(source)] += 1
    sent = counts.sum(0)
    passing = np.where(sent > 0, counts / np.maximum(sent, 1), 1 / len(known))
    exact = np.linalg.solve(np.eye(len(known)) - 0.85 * passing, np.full(len(known), 0.15 / len(known)))
    assert set(got) == set(known)
    for i, name in enumerate(known):
        assert abs(got[name].influence / exact[i] - 1) < 1e-3
        assert (got[name].replies_received, got[name].repliers) == (counts[i].sum(), (counts[i] > 0).sum())
    assert influence.author_influence(items(spark, [])).count() == 0


def test_forecast_beats_the_median_and_sees_nothing_late(spark, tmp_path):
    r = random.Random(1)
    stories, snapshots = [], []
    for i in range(300):
        at, early = ts("2026-03-01 00:30:00") + timedelta(hours=3 * i), int(r.expovariate(0.1))
        stories.append(dict(source_item_id=str(i), posted_at=at, score=int(early * r.uniform(2, 3))))
        snapshots += [(2 * i, "HackerNews", str(i), ts("2026-03-01 01:00:00") + timedelta(hours=3 * i), early, 1, at)]
        snapshots += [(2 * i + 1, "HackerNews", str(i), ts("2026-03-01 03:00:00") + timedelta(hours=3 * i), r.randrange(9999), 1, at)]
    items(spark, stories).write.parquet(str(tmp_path / "hn_content.parquet"))
    spark.createDataFrame(snapshots, STORY_SNAPSHOT).write.parquet(str(tmp_path / "story_snapshot.parquet"))
    got = story_score_forecast(spark, str(tmp_path), folder=str(tmp_path / "out")).collect()
    assert len(got) == sum(s["posted_at"] >= ts("2026-03-18 00:00:00") for s in stories)
    assert all(x.predicted_score >= 0 for x in got)
    errors = spark.read.parquet(str(tmp_path / "out" / "errors")).first()
    assert errors.error <= 0.8 * errors.baseline_error
    model = PipelineModel.load(str(tmp_path / "out" / "model"))
    early = forecast.early_stories(items(spark, [{**s, "score": 0} for s in stories]), spark.createDataFrame(snapshots[::2], STORY_SNAPSHOT))
    again = {x.source_item_id: x.predicted_score for x in forecast.forecast(early, model).collect()}
    assert all(abs(again[x.source_item_id] - x.predicted_score) < 1e-9 for x in got)
