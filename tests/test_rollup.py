import pytest
from pyspark.sql import functions as F

from feedlake.operators import rollup
from feedlake.plans import rollup as job
from feedlake.sources import store

from helpers import articles, items, ts

AT = "2026-03-01 10:30:00"


def totals(df):
    return {(r.source_name, r.dimension, r.member, str(r.post_date)): tuple(r[n] for n in rollup.SUMS) for r in df.collect()}


def log(spark, warehouse, *batches):
    """The run log of a warehouse that has loaded ``batches`` of (source, batch_id, envelopes)."""
    rows = [(s, b, n, 0, 0, 0, "success", ts(AT), None, None, None, None, None, None) for s, b, n in batches]
    store.write_build(spark.createDataFrame(rows, job.RUN_LOG), f"{warehouse}/pipeline_run")


def test_revised_posts_move_between_totals(spark, tmp_path):
    wh = str(tmp_path)
    first = items(spark, [
        dict(source_item_id="1", author_username="ann", posted_at=AT, score=5, comments_count=1, url="https://www.One.test/x"),
        dict(source_item_id="2", author_username="ann", posted_at=AT, score=7, url=None),
        dict(source_item_id="3", author_username=None, posted_at=None, score=1, url="https://"),
        dict(source_item_id="4", content_type="comment", posted_at=AT),
        dict(source_item_id="5", author_username="bob", posted_at=AT, is_valid=False),
    ])
    posts = articles(spark, [dict(source_item_id="1", author_username="ann", published_at=AT, reactions_count=4, comments_count=2)])
    job.update_rollup(spark, wh, first, posts)
    assert totals(job.current_totals(spark, wh)) == {
        ("HackerNews", "author", "ann", "2026-03-01"): (2, 12, 1), ("HackerNews", "domain", "one.test", "2026-03-01"): (1, 5, 1),
        ("HackerNews", "hour", "10", "2026-03-01"): (2, 12, 1),
        ("Dev.to", "author", "ann", "2026-03-01"): (1, 4, 2), ("Dev.to", "hour", "10", "2026-03-01"): (1, 4, 2),
    }

    # Story 1 changes its author and score, 2 becomes invalid, 3 gets an author but still has no date, 5 becomes valid.
    store.merge(first, f"{wh}/silver/hn", "source_item_id")
    store.merge(posts, f"{wh}/silver/devto", "source_item_id")
    revised = items(spark, [
        dict(source_item_id="1", author_username="eve", posted_at=AT, score=9, comments_count=1, url="https://one.test", batch_id="new"),
        dict(source_item_id="2", author_username="ann", posted_at=AT, is_valid=False, batch_id="new"),
        dict(source_item_id="3", author_username="eve", posted_at=None, score=1, url=None, batch_id="new"),
        dict(source_item_id="5", author_username="bob", posted_at="2026-03-02 00:00:00", url=None, batch_id="new"),
    ])
    store.merge(revised, f"{wh}/silver/hn", "source_item_id")
    log(spark, wh, ("HackerNews", "new", 4))
    expected = {
        ("HackerNews", "author", "eve", "2026-03-01"): (1, 9, 1), ("HackerNews", "domain", "one.test", "2026-03-01"): (1, 9, 1),
        ("HackerNews", "hour", "10", "2026-03-01"): (1, 9, 1), ("HackerNews", "author", "eve", "None"): (1, 1, 0),
        ("HackerNews", "author", "bob", "2026-03-02"): (1, 0, 0), ("HackerNews", "hour", "0", "2026-03-02"): (1, 0, 0),
        ("Dev.to", "author", "ann", "2026-03-01"): (1, 4, 2), ("Dev.to", "hour", "10", "2026-03-01"): (1, 4, 2),
    }
    for _ in range(2):  # a second run has nothing to do
        job.update_rollup(spark, wh, first, posts)
        assert totals(job.current_totals(spark, wh)) == expected
        assert job.check_rollup(spark, wh).isEmpty()

    # A batch that has grown is taken in again.
    store.merge(revised.where("source_item_id = '1'").withColumn("score", F.lit(10)), f"{wh}/silver/hn", "source_item_id")
    assert {r.found_in for r in job.check_rollup(spark, wh).collect()} == {"stored", "recount"}
    log(spark, wh, ("HackerNews", "new", 5))
    job.update_rollup(spark, wh, first, posts)
    assert job.check_rollup(spark, wh).isEmpty()


@pytest.mark.parametrize("breaks_at", ["totals", "posts"])
def test_a_run_that_breaks_off_is_made_up_for(spark, tmp_path, monkeypatch, breaks_at):
    wh = str(tmp_path)
    state = items(spark, [dict(source_item_id=str(i), posted_at=AT, score=i) for i in range(5)])
    none = articles(spark, [])
    merge = store.merge

    def broken(rows, path, *args, **kwargs):
        if path.endswith(breaks_at):
            raise RuntimeError("lost")
        return merge(rows, path, *args, **kwargs)

    monkeypatch.setattr(store, "merge", broken)
    with pytest.raises(RuntimeError):
        job.update_rollup(spark, wh, state, none)
    monkeypatch.setattr(store, "merge", merge)
    job.update_rollup(spark, wh, state, none)
    assert totals(job.current_totals(spark, wh))["HackerNews", "author", "a", "2026-03-01"] == (5, 10, 0)


def test_only_touched_buckets_are_written(spark, tmp_path):
    wh = str(tmp_path)
    state = items(spark, [dict(source_item_id=str(i), author_username=f"a{i}", url=f"https://{i}.test", posted_at=AT) for i in range(60)])
    job.update_rollup(spark, wh, state, articles(spark, []))
    post = store.read_current(spark, f"{wh}/rollup/posts", job.POST).where("author = 'a7'")
    job.revise(post, post.withColumn("author", F.lit("b")).withColumn("hour", F.lit(None).cast("string")), f"{wh}/rollup")
    builds = spark.read.schema("bucket int, build long").parquet(f"{wh}/rollup/posts").groupBy("build").agg(F.count_distinct("bucket").alias("n"))
    assert [r.n for r in builds.orderBy("build").collect()][1:] == [1]
    authors = {m for (_, d, m, _) in totals(job.current_totals(spark, wh)) if d == "author"}
    assert "b" in authors and "a7" not in authors and len(authors) == 60
