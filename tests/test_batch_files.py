"""Batch files made up for these tests: split, late, repeated and broken ones."""

import json

from feedlake.operators.snapshots import comment_count_gaps
from feedlake.plans.loads import batch_file_load
from feedlake.sources.batch_files import landed_rows, readable_parts, whole_batches
from feedlake.sources.tables import LANDING_FILE, STORY_SNAPSHOT

from helpers import articles, ts

T0, T1, T2 = (ts(f"2026-04-01 0{h}:00:00") for h in range(3))


def test_parts_are_joined_in_order_and_broken_files_do_not_count(spark):
    a, b = {"endpoint": "x", "source_item_id": "1", "payload": None}, {"endpoint": "y", "source_item_id": None}
    rows = [
        ("f1", "HackerNews", "b1", T0, 2, 2, "lines", json.dumps(a) + "\n \n" + json.dumps(b), T0),
        ("f2", "HackerNews", "b1", T0, 1, 2, "array", json.dumps([b, a])[:-9], T0),
        ("f3", "HackerNews", "b1", T0, 1, 2, "array", json.dumps([{"endpoint": "z", "payload": {"k": 1}}]), T1),
        ("f4", "HackerNews", "b1", T0, 1, 2, "array", "[]", T2),
        ("f5", "HackerNews", "b2", T0, 1, 2, "array", "[]", T0),
    ]
    parts = readable_parts(spark.createDataFrame(rows, LANDING_FILE))
    whole = whole_batches(parts)
    assert [r.batch_id for r in whole.collect()] == ["b1"]
    found = landed_rows(parts.join(whole, ["source_name", "batch_id"], "left_semi")).orderBy("line_no").collect()
    assert [(r.line_no, r.endpoint, r.source_item_id, r.payload) for r in found] == [
        (0, "z", None, '{"k":1}'), (1, "x", "1", "null"), (2, "y", None, None),
    ]


def test_gap_to_later_snapshots(spark):
    rows = articles(spark, [dict(source_item_id=i, comments_count=5, processed_at=T0) for i in ("1", "2")])
    snaps = [(1, "Dev.to", "1", T1, 0, 7, T1), (2, "Dev.to", "1", T2, 0, 5, T2), (3, "Dev.to", "2", T1, 0, 5, T1), (1, "Dev.to", "1", T1, 0, 7, T1)]
    found = comment_count_gaps(rows, spark.createDataFrame(snaps, STORY_SNAPSHOT)).collect()
    assert [(r.source_item_id, r.later_snapshots, r.disagreeing, r.latest, r.gap) for r in found] == [("1", 2, 1, 5, 0)]


def test_batch_files_load_into_both_states(spark, data_root):
    folder = f"{data_root}/sf0.001"
    loaded = batch_file_load(spark, folder, min_details=1)
    assert loaded.groupBy("source_name", "source_item_id").count().where("count > 1").isEmpty()
    batches = {r.batch_id for r in spark.read.parquet(f"{folder}/landing_file.parquet").select("batch_id").distinct().collect()}
    sources = {r.source_name for r in loaded.where(loaded.batch_id.isin(list(batches))).select("source_name").distinct().collect()}
    assert "HackerNews" in sources
