from datetime import date

from pyspark.sql import functions as F

from feedlake.operators.loads import HN_SPEC
from feedlake.plans.gold import SNAPSHOT
from feedlake.plans.loads import apply_batches
from feedlake.sources import store

from helpers import items, landing, ts

T0 = "2026-04-01 00:00:00"


def test_replacing_a_date_leaves_other_dates(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.createDataFrame([(1, date(2026, 1, 1)), (2, date(2026, 1, 2))], "v int, d date")
    store.replace_partitions(df, path, "d", [date(2026, 1, 1), date(2026, 1, 2)])
    store.replace_partitions(df.limit(0), path, "d", [date(2026, 1, 1)])
    got = [(r.v, r.d) for r in store.read_current(spark, path, df.schema, "d").collect()]
    assert got == [(2, date(2026, 1, 2))]


def test_builds_replace_the_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    store.write_build(spark.createDataFrame([(1,), (2,)], "v int"), path)
    store.write_build(spark.createDataFrame([(3,)], "v int"), path)
    assert [r.v for r in store.read_current(spark, path, spark.createDataFrame([], "v int").schema).collect()] == [3]


def test_load_is_idempotent_and_latest_batch_wins(spark, tmp_path):
    rows = [
        ("b1", 0, "topstories.json", None, [1], T0),
        ("b1", 1, "beststories.json", None, [1], T0),
        ("b1", 2, "item/1.json", "1", {"id": 1, "type": "story", "title": "old", "time": 1774900000, "score": 1}, T0),
        ("b2", 0, "topstories.json", None, [1], "2026-04-01 01:00:00"),
        ("b2", 1, "beststories.json", None, [1], "2026-04-01 01:00:00"),
        ("b2", 2, "item/1.json", "1", {"id": 1, "type": "story", "title": "new", "time": 1774900000, "score": 9}, "2026-04-01 01:00:00"),
        ("b2", 3, "item/2.json", "2", {"type": "story", "title": "no id"}, "2026-04-01 01:00:00"),
        # b1 landed again later: a replay
        ("b1", 2, "item/1.json", "1", {"id": 1, "type": "story", "title": "old", "time": 1774900000, "score": 1}, "2026-04-02 00:00:00"),
    ]
    df = landing(spark, rows)
    state = items(spark, [dict(source_item_id="0", title="kept", posted_at="2026-03-01 00:00:00")])
    wh = str(tmp_path / "wh")
    apply_batches(df, state, HN_SPEC, wh)
    schema = state.schema
    first = sorted((r.source_item_id, r.title, r.score, r.batch_id) for r in store.read_current(spark, f"{wh}/silver/hn", schema).collect())
    apply_batches(df, state, HN_SPEC, wh)
    second = sorted((r.source_item_id, r.title, r.score, r.batch_id) for r in store.read_current(spark, f"{wh}/silver/hn", schema).collect())
    assert first == second == [("0", "kept", 0, "b"), ("1", "new", 9, "b2")]
    assert spark.read.parquet(f"{wh}/rejected_rows/hn").count() == 1
    facts = store.read_current(spark, f"{wh}/gold/fact_story", spark.read.parquet(f"{wh}/gold/fact_story").drop("build").schema)
    assert facts.count() == 1 and facts.first().score == 9
    log = spark.read.parquet(f"{wh}/pipeline_run")
    assert log.where(F.col("status") == "success").select("batch_id").distinct().count() == 2


def test_late_replay_in_another_run_changes_nothing(spark, tmp_path):
    def batch(name, title, at):
        item = {"id": 1, "type": "story", "title": title, "time": 1774900000, "score": len(title)}
        return [(name, 0, "topstories.json", None, [1], at), (name, 1, "beststories.json", None, [1], at),
                (name, 2, "item/1.json", "1", item, at), (name, 3, "item/2.json", "2", {"type": "story"}, at)]

    state, wh = items(spark, []), str(tmp_path / "wh")
    runs = [batch("b1", "old", T0), batch("b2", "newer", "2026-04-01 01:00:00"), batch("b1", "old", "2026-04-02 00:00:00")]
    for rows in runs:
        apply_batches(landing(spark, rows), state, HN_SPEC, wh)
    row = store.read_current(spark, f"{wh}/silver/hn", state.schema).first()
    assert (row.title, row.batch_id) == ("newer", "b2")
    facts = f"{wh}/gold/fact_story"
    assert [r.score for r in store.read_current(spark, facts, spark.read.parquet(facts).drop("build").schema).collect()] == [5]
    assert spark.read.parquet(f"{wh}/rejected_rows/hn").groupBy("batch_id").count().where("count > 1").isEmpty()


def test_reading_a_table_lists_its_latest_build_only(spark, tmp_path):
    path = str(tmp_path / "t")
    for v in (1, 2):
        store.write_build(spark.createDataFrame([(v,)], "v int"), path)
    current = store.read_current(spark, path, spark.createDataFrame([], "v int").schema)
    assert "PartitionFilters: [isnotnull(build" in current._jdf.queryExecution().toString()
    assert len(current.inputFiles()) >= 1 and [r.v for r in current.collect()] == [2]


def test_any_order_and_split_of_landed_rows_gives_the_same_warehouse(spark, tmp_path):
    def batch(name, title, at):
        item = {"id": 1, "type": "story", "title": title, "time": 1774900000, "score": len(title)}
        return [(name, 0, "topstories.json", None, [1], at), (name, 1, "beststories.json", None, [1], at),
                (name, 2, "item/1.json", "1", item, at), (name, 3, "item/2.json", "2", {"type": "story"}, at),
                (name, 4, None, None, None, at)]

    old, new = batch("b1", "old", T0), batch("b2", "newer", "2026-04-01 00:30:00")
    state = items(spark, [dict(source_item_id="1", title="first", processed_at=ts("2026-04-05 00:00:00"))])

    def load(name, *runs):
        wh = str(tmp_path / name)
        for rows in runs:
            apply_batches(landing(spark, rows), state, HN_SPEC, wh)
        found = [store.read_current(spark, f"{wh}/silver/hn", state.schema)]
        for table in ("gold/fact_story", "pipeline_run"):
            found.append(store.read_current(spark, f"{wh}/{table}", spark.read.parquet(f"{wh}/{table}").drop("build").schema))
        found.append(store.read_current(spark, f"{wh}/gold/fact_story_snapshot", SNAPSHOT, "snapshot_date"))
        found += [spark.read.parquet(f"{wh}/{t}/hn").select("batch_id", "line_no") for t in ("rejected_rows", "rejected_envelopes")]
        return [sorted(map(str, t.collect())) for t in found]

    once = load("once", old + new)
    assert "newer" in once[0][0] and [len(t) for t in once] == [1, 1, 2, 1, 2, 2]
    assert load("split", new + old[2:], old[:2]) == once


def test_loading_the_same_rows_again_writes_no_table(spark, tmp_path):
    rows = [("b1", 0, "topstories.json", None, [1], T0), ("b1", 1, "beststories.json", None, [1], T0),
            ("b1", 2, "item/1.json", "1", {"id": 1, "title": "t", "time": 1774900000}, T0)]
    state, wh = items(spark, []), str(tmp_path / "wh")
    builds = []
    for _ in range(2):
        apply_batches(landing(spark, rows), state, HN_SPEC, wh)
        builds.append(spark.read.parquet(f"{wh}/silver/hn/_log").count())
    assert builds == [1, 1]


def test_a_batch_is_written_by_one_task(spark, tmp_path):
    rows = spark.range(0, 400, 1, 8).selectExpr("id", "concat('b', id % 5) as batch_id")
    store.append_partitioned(rows, str(tmp_path / "t"), "batch_id")
    assert [len(list((tmp_path / f"t/batch_id=b{i}").glob("*.parquet"))) for i in range(5)] == [1] * 5
    assert spark.read.parquet(str(tmp_path / "t")).count() == 400


def test_large_buckets_are_written_by_several_tasks(spark, tmp_path):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "10k")
    try:
        rows = spark.range(0, 40000, 1, 8).selectExpr("cast(id as string) as k", "sha2(cast(id as string), 256) as v")
        store.merge(rows, str(tmp_path / "t"), "k")
    finally:
        spark.conf.unset(size)
    assert all(len(list(bucket.rglob("*.parquet"))) > 1 for bucket in (tmp_path / "t").glob("bucket=*"))
    assert store.read_current(spark, str(tmp_path / "t"), rows.schema).exceptAll(rows).count() == 0
