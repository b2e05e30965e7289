from pyspark.sql import functions as F

from feedlake.operators.analytics import viral_velocity
from feedlake.operators.extract import check_article_extract, check_story_extract, feed_item_ids
from feedlake.plans import quality

from helpers import articles, items, landing, ts


def test_rerun_replaces_results_status_and_alerts(spark, tmp_path):
    runs = spark.createDataFrame([], "dag_id string, run_id string, state string, run_after timestamp, logical_date timestamp")
    registry = spark.createDataFrame([], "dag_id string, schedule string")
    rows = items(spark, [dict(source_item_id="1", posted_at="2026-03-30 10:00:00")])
    gates, _ = quality.daily_gates(rows, articles(spark, []), registry, runs, ["2026-03-31 00:00:00"])
    results = quality.check_results(rows, articles(spark, []), ["2026-03-31 00:00:00"])
    for _ in range(2):
        quality.record_gates(gates, results, str(tmp_path))
    assert quality.stored_results(spark, str(tmp_path)).count() == 6
    alerts = quality.store.read_current(
        spark, f"{tmp_path}/quality_alerts", quality._schema("severity string, subject string, message string, status_date date"), "status_date"
    )
    assert [r.severity for r in alerts.collect()] == ["CRITICAL"]


def test_backfill_stores_one_result_a_day_check_and_source(spark, tmp_path, data_root):
    for _ in range(2):
        got = quality.quality_check_backfill(spark, f"{data_root}/sf0.001", "2026-03-01", "2026-03-03", str(tmp_path))
    assert got.count() == 18 and got.select("check_date", "check_name", "source_name").distinct().count() == 18


def test_extract_check_reads_no_payload(spark, tmp_path):
    at, later = "2026-03-01 00:00:00", "2026-03-01 05:00:00"
    landing(spark, [
        ("b", 1, "topstories.json", None, [3, 4], at), ("b", 2, "beststories.json", None, [4, 5], at), ("b", 3, "item/3.json", "3", {"id": 3}, at),
        ("b", 1, "topstories.json", None, [9], later), ("b", 3, "beststories.json", None, [8], later), ("b", 4, None, None, None, at),
    ]).write.parquet(f"{tmp_path}/landing")
    rows = spark.read.parquet(f"{tmp_path}/landing")
    checked = check_story_extract(rows)
    assert tuple(checked.first()) == ("b", 2, 1, 4, True)
    assert "payload" not in checked._jdf.queryExecution().executedPlan().toString()
    assert [r.item_id for r in feed_item_ids(rows).orderBy("position").collect()] == [3, 4, 5]
    assert check_article_extract(rows).first().failure == "malformed"


def test_velocity_takes_the_latest_capture_of_an_hour(spark):
    stories = items(spark, [dict(source_item_id="1", posted_at="2026-03-01 10:00:00"), dict(source_item_id="2", posted_at="2026-03-01 10:00:00")])
    log = [(1, "1", 10, 1, 1), (2, "1", 11, 7, 1), (3, "1", 11, 9, 2), (4, "1", 12, 99, 1), (5, "2", 10, 1, 1), (6, "2", 10, 5, 2)]
    snaps = spark.createDataFrame(
        [(k, "HackerNews", i, ts(f"2026-03-01 {h}:00:00"), s, 0, ts(f"2026-03-02 0{c}:00:00")) for k, i, h, s, c in log],
        "snapshot_key long, source_name string, source_item_id string, snapshot_at timestamp, score int, comments_count int, captured_at timestamp",
    )
    got = viral_velocity(stories, snaps).collect()
    assert [(r.source_item_id, r.snapshot_count, r.first_score, r.latest_score) for r in got] == [("1", 2, 1, 9)]
