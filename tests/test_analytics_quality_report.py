from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from feedlake.operators import analytics as A
from feedlake.operators import quality as Q
from feedlake.operators.ranking import global_rank
from feedlake.operators.snapshots import snapshot_current
from feedlake.sources.tables import STORY_SNAPSHOT

from helpers import articles, items, ts

AS_OF = "2026-04-01 00:00:00"


def test_viral_velocity_example(spark):
    stories = items(spark, [dict(source_item_id="1", posted_at="2026-03-01 10:30:00")])
    snaps = spark.createDataFrame(
        [(i, "HackerNews", "1", ts(f"2026-03-01 {h}:00:00"), s, 0, ts(f"2026-03-01 {h}:05:00"))
         for i, (h, s) in enumerate([(10, 1), (11, 5), (12, 12), (13, 40)])],
        STORY_SNAPSHOT,
    )
    r = A.viral_velocity(stories, snapshot_current(snaps)).first()
    assert (r.snapshot_count, r.first_score, r.latest_score, r.score_growth, r.score_growth_per_hour) == (2, 5, 12, 7, Decimal("7.00"))


def test_topic_keywords_count_repeats(spark):
    df = items(spark, [dict(source_item_id="1", title="Rust's new C++ rust", posted_at="2026-03-30 10:00:00")])
    dev = articles(spark, [dict(source_item_id="9", title="rust", published_at="2026-03-30 11:00:00")])
    got = [(r.keyword, r.hackernews_mentions, r.devto_mentions) for r in A.topic_overlap(df, dev, AS_OF).collect()]
    assert got == [("rust", 2, 1)]


def test_volume_anomalies_need_spread(spark):
    one_day = items(spark, [dict(source_item_id=str(i), posted_at="2026-03-20 10:00:00") for i in range(5)])
    assert A.volume_anomalies(one_day, articles(spark, []), AS_OF).count() == 0
    flat = items(spark, [dict(source_item_id=f"{d}-{i}", posted_at=f"2026-03-{d} 10:00:00") for d in (10, 11, 12) for i in range(3)])
    assert A.volume_anomalies(flat, articles(spark, []), AS_OF).count() == 0


def test_heatmap_matrix_is_dense(spark):
    df = items(spark, [dict(source_item_id="1", posted_at="2026-03-29 05:00:00")])
    rows = A.heatmap_matrix(df, articles(spark, []), AS_OF).collect()
    assert len(rows) == 7 and sum(sum(r[f"h{h:02d}"] for h in range(24)) for r in rows) == 1
    assert rows[0].day_of_week_name == "Sun" and rows[0].h05 == 1


def _grid_checks(spark, hn_rows, which, as_of=AS_OF, **kw):
    grid = Q.check_grid(spark, [as_of], ["HackerNews"])
    return which(Q.source_rows(items(spark, hn_rows), articles(spark, [])), grid, **kw).first()


def test_freshness_boundary(spark):
    r = _grid_checks(spark, [dict(source_item_id="1", posted_at="2026-03-31 22:00:00")], Q.freshness)
    assert r.passed and r.observed_value == 2.0
    empty = _grid_checks(spark, [], Q.freshness)
    assert not empty.passed and empty.observed_value is None


def test_row_count_anomaly_example(spark):
    def day(d, n):
        return [dict(source_item_id=f"{d}-{i}", posted_at=f"2026-03-{d:02d} 10:00:00") for i in range(n)]

    history = day(26, 10) + day(28, 30)
    assert _grid_checks(spark, history + day(31, 10), Q.row_count_anomaly, as_of="2026-03-31 12:00:00").passed
    assert not _grid_checks(spark, history + day(31, 9), Q.row_count_anomaly, as_of="2026-03-31 12:00:00").passed


def test_null_rate_counts_rows_once(spark):
    r = _grid_checks(spark, [dict(source_item_id="1", title=None, url=None)], Q.null_rate)
    assert r.observed_value == 1.0 and not r.passed
    counts = {r.column_name: r.null_count for r in Q.null_counts(items(spark, [dict(source_item_id="1", title=None, url=None)]), "t").collect()}
    assert counts["title"] == 1 and counts["url"] == 1 and counts["score"] == 0


def test_gate_message(spark):
    statuses = spark.createDataFrame([(0, "failed", "success")], "run int, hackernews_status string, devto_status string")
    results = spark.createDataFrame(
        [(0, "Dev.to", "null_rate_check", False), (0, "Dev.to", "freshness_check", False), (0, "HackerNews", "freshness_check", False)],
        "run int, source_name string, check_name string, passed boolean",
    )
    g = Q.gate(statuses, Q.healthy_results(results, statuses)).first()
    assert g.quality_status == "failed" and g.alert_required
    assert g.message == (
        "HackerNews upstream DAG failed, is missing, or has not completed successfully. "
        "Failed quality checks: Dev.to freshness_check, Dev.to null_rate_check."
    )


def test_run_status_latest_run(spark):
    registry = spark.createDataFrame([("a",), ("b",), ("c",)], "dag_id string").withColumn("schedule", F.lit(None).cast("string"))
    runs = spark.createDataFrame(
        [("a", "r1", "SUCCESS", ts("2026-03-01 00:00:00"), None), ("a", "r2", "Running", None, ts("2026-03-02 00:00:00")),
         ("b", "r3", None, ts("2026-03-01 00:00:00"), None), ("x", "r4", "success", ts("2026-03-01 00:00:00"), None)],
        "dag_id string, run_id string, state string, run_after timestamp, logical_date timestamp",
    )
    got = {r.dag_id: (r.status, r.latest_run_id) for r in Q.latest_runs(registry, runs, None).collect()}
    assert got == {"a": ("success", "r1"), "b": ("missing", None), "c": ("missing", None), "x": ("not_configured", None)}
    on = {r.dag_id: r.status for r in Q.latest_runs(registry, runs, [date(2026, 3, 2)]).collect()}
    assert on["a"] == "running" and on["b"] == "missing"


def test_global_rank_matches_row_number(spark):
    df = spark.range(5000).select((F.col("id") % 97).alias("a"), F.col("id").alias("b"))
    ranked = global_rank(df, [F.desc("a"), F.asc("b")], partitions=7)
    want = sorted(((r.a, r.b) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    got = [(r.a, r.b) for r in ranked.orderBy("rank").collect()]
    assert got == want and ranked.agg(F.min("rank"), F.max("rank")).first() == (1, 5000)
