"""Batch files, streams and cleanup over several runs, on batches made up for these tests."""

import json
import random

import pytest

from feedlake.operators.loads import HN_SPEC
from feedlake.plans import loads
from feedlake.plans.loads import apply_batches, batch_file_load
from feedlake.sources import store
from feedlake.sources.tables import DEVTO_ARTICLE, HN_CONTENT, LANDING_FILE
from feedlake.streaming.jobs import hn_stream_gold

from helpers import items, landing, ts


def envelopes(title):
    """Two feeds in the first part, the item in the second."""
    feeds = [{"endpoint": f"{f}stories.json", "source_item_id": None, "payload": [1]} for f in ("top", "best")]
    item = {"endpoint": "item/1.json", "source_item_id": "1", "payload": {"id": 1, "type": "story", "title": title, "time": 1774900000, "score": 3}}
    return [feeds, [item]]


def file_row(name, batch, hour, part, body, at):
    return (name, "HackerNews", batch, ts(f"2026-04-01 0{hour}:00:00"), part, 2, "array", body if isinstance(body, str) else json.dumps(body), ts(f"2026-04-02 0{at}:00:00"))


def test_files_of_a_batch_may_come_over_several_runs(spark, tmp_path):
    old, late, new = envelopes("older"), envelopes("late"), envelopes("newest")
    files = {
        "a1": file_row("a1", "a", 2, 1, old[0], 0), "a2": file_row("a2", "a", 2, 2, old[1], 0),
        "broken": file_row("broken", "a", 2, 2, json.dumps(old[1]) + "]", 0),
        "again": file_row("again", "a", 2, 1, old[0], 3),
        "b1": file_row("b1", "b", 1, 1, late[0], 1), "b2": file_row("b2", "b", 1, 2, late[1], 1),
        "c1": file_row("c1", "c", 3, 1, new[0], 2), "c2": file_row("c2", "c", 3, 2, new[1], 5),
    }

    def run(name, *runs):
        warehouse = str(tmp_path / name)
        for i, names in enumerate(runs):
            data = str(tmp_path / f"{name}-{i}")
            spark.createDataFrame([files[n] for n in names], LANDING_FILE).write.parquet(f"{data}/landing_file.parquet")
            items(spark, [dict(source_item_id="1", title="first")]).write.parquet(f"{data}/hn_content.parquet")
            spark.createDataFrame([], DEVTO_ARTICLE).write.parquet(f"{data}/devto_article.parquet")
            found = batch_file_load(spark, data, warehouse)
        log = store.read_current(spark, f"{warehouse}/pipeline_run", loads.RUN_LOG)
        bad = store.read_current(spark, f"{warehouse}/unreadable_files", spark.createDataFrame([], "file_id string").schema)
        return found.first().title, sorted((r.batch_id, r.status) for r in log.collect()), [r.file_id for r in bad.collect()]

    loaded = [("a", "success"), ("b", "success"), ("c", "success")]
    assert run("parts", ["a1", "a2", "broken", "c1"], ["again", "b1", "b2"]) == ("older", [*loaded[:2], ("c", "incomplete")], ["broken"])
    assert run("all", ["a1", "a2", "broken"], ["again", "c1"], ["b1", "b2", "c2"]) == ("newest", loaded, ["broken"])


def batch(name, at, story):
    """A batch with two feeds and story 1."""
    feeds = [(name, i, f"{f}stories.json", None, [1], at) for i, f in enumerate(("top", "best"))]
    return [*feeds, (name, 2, "item/1.json", "1", {"id": 1, "type": "story", "time": 1774900000, **story}, at)]


def test_streamed_facts_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    batches = [
        batch("b1", "2026-04-01 01:10:00", dict(title="a", score=1)), batch("b2", "2026-04-01 01:40:00", dict(title="b", score=2)),
        batch("b3", "2026-04-01 03:00:00", dict(title="c", score=3, by="ann")),
    ]
    no_title = batch("b4", "2026-04-01 04:00:00", dict(score=9))  # the story no longer qualifies
    start = items(spark, [dict(source_item_id=i, posted_at="2026-03-01 05:00:00", score=7) for i in ("1", "2")])

    def stream(name, order):
        data, folder = str(tmp_path / name), str(tmp_path / f"{name}-gold")
        start.write.parquet(f"{data}/hn_content.parquet")
        for group in order:  # each group lands before another run of the stream
            for rows in group:
                landing(spark, rows).coalesce(1).write.mode("append").parquet(f"{data}/hn_landing.parquet")
            found = hn_stream_gold(spark, data, folder, files_per_trigger=2)
        wrong = spark.read.parquet(f"{folder}/fact_differences").count()
        return wrong, sorted((r.source_item_id, r.author, r.score, r.snapshot_count, str(r.last_snapshot_at)) for r in found.collect())

    random.Random(4).shuffle(batches)
    assert stream("once", [batches]) == (0, [("1", "ann", 3, 2, "2026-04-01 03:00:00"), ("2", "a", 7, 0, "None")])
    assert stream("gone", [[no_title], [batches[0]]]) == (0, [("2", "a", 7, 0, "None")])


def test_a_merge_writes_only_the_bucket_it_touches(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(1000).selectExpr("cast(id as string) as k", "id as v")
    assert len(store.merge(rows, path, "k")) == store.BUCKETS
    assert len(store.merge(spark.createDataFrame([("5", -1)], rows.schema), path, "k")) == 1
    assert len(list((tmp_path / "t").glob("bucket=*/build=*"))) == store.BUCKETS + 1
    table = store.read_current(spark, path, rows.schema)
    assert table.count() == 1000 and table.where("k = '5'").first().v == -1
    store.merge(rows.limit(0), path, "k", gone=rows.where("v = 7").select("k"))
    assert store.read_current(spark, path, rows.schema).count() == 999
    held = store.read_touched(spark, path, rows.schema, rows.where("v = 8"), "k")
    assert 0 < held.count() < 999


@pytest.mark.parametrize("keyed", [True, False])
def test_cleanup_removes_what_this_process_wrote_and_replaced(spark, tmp_path, keyed):
    path = str(tmp_path / "t")
    rows = spark.range(100).selectExpr("cast(id as string) as k", "id as v")
    for _ in range(3):
        store.merge(rows, path, "k") if keyed else store.write_build(rows, path)
    foreign = tmp_path / "t" / "build=1"  # written by someone else
    foreign.mkdir()
    assert store.remove_superseded(spark, path) == (2 * store.BUCKETS if keyed else 2)
    assert store.remove_superseded(spark, path) == 0 and foreign.exists()
    assert store.read_current(spark, path, rows.schema).count() == 100


def test_a_fact_goes_when_its_story_no_longer_qualifies(spark, tmp_path):
    warehouse = str(tmp_path / "wh")
    rows = batch("b1", "2026-04-01 01:00:00", dict(title="a")) + batch("b2", "2026-04-01 02:00:00", dict(title=" "))
    apply_batches(landing(spark, rows), spark.createDataFrame([], HN_CONTENT), HN_SPEC, warehouse)
    facts = spark.createDataFrame([], "source_item_id string").schema
    assert store.read_current(spark, f"{warehouse}/gold/fact_story", facts).count() == 0
    assert not store.read_current(spark, f"{warehouse}/silver/hn", HN_CONTENT).first().is_valid
