import duckdb

from feedlake.operators.history import TOP_STORIES_HISTORY_SQL, top_stories_history
from feedlake.plans import analytics, gold
from feedlake.sources.tables import STORY_SNAPSHOT

from helpers import items, ts


def test_a_story_that_returns_to_the_list_starts_anew(spark):
    stories = items(spark, [dict(source_item_id=i, posted_at="2026-03-01 00:00:00") for i in ("1", "2", "3")])
    seen = [("1", 0, 5), ("2", 1, 9), ("2", 2, 1), ("1", 2, 5)]  # 3 has no snapshot
    snapshots = spark.createDataFrame(
        [(k, "HackerNews", i, ts(f"2026-03-01 0{h}:00:00"), score, 0, ts("2026-03-02 00:00:00")) for k, (i, h, score) in enumerate(seen)], STORY_SNAPSHOT
    )
    got = top_stories_history(stories, snapshots, "2026-03-01 00:00:00", "2026-03-05 00:00:00", hours=3, n=1)
    rows = sorted((r.listed_at.hour, r.source_item_id, r.score, r.on_list_since.hour) for r in got.collect())
    assert rows == [(0, "1", 5, 0), (1, "2", 9, 1), (2, "1", 5, 2), (3, "1", 5, 2)]


def test_history_matches_sql(spark, sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("hn_content", "story_snapshot"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf001}/{name}.parquet'")
    want = con.execute(f"SELECT epoch(listed_at), rank, source_item_id, title, score, comments_count, epoch(on_list_since) FROM ({TOP_STORIES_HISTORY_SQL})").fetchall()
    got = analytics.top_stories_history(spark, sf001).selectExpr(
        "double(listed_at)", "rank", "source_item_id", "title", "score", "comments_count", "double(on_list_since)"
    )
    assert len(want) > 1000 and sorted(map(tuple, got.collect())) == sorted(want)


def test_story_facts_keep_their_rows_on_a_reload(spark, sf001, tmp_path):
    for job in (gold.fact_story_hn, gold.fact_story_devto):
        folder = str(tmp_path / job.__name__)
        first = sorted(map(str, job(spark, sf001, folder).collect()))
        assert first and sorted(map(str, job(spark, sf001, folder).collect())) == first
