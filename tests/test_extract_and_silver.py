from pyspark.sql import functions as F

from feedlake.plans import ingest
from feedlake.operators import bronze, extract, silver
from feedlake.sources.landing import first_copies

from helpers import landing

T0 = "2026-04-01 00:00:00"


def test_comment_closure_ends_on_cycles_and_emits_seed_children(spark):
    # 1 -> 2 -> 3 -> 2, seed 1 (a cycle back up the thread)
    rows = [
        ("b", 0, "topstories.json", None, [1], T0),
        ("b", 1, "beststories.json", None, [], T0),
        ("b", 2, "item/1.json", "1", {"id": 1, "kids": [2]}, T0),
        ("b", 3, "item/2.json", "2", {"id": 2, "kids": [3]}, T0),
        ("b", 4, "item/3.json", "3", {"id": 3, "kids": [2]}, T0),
    ]
    got = {(r.item_id, r.depth, r.has_body) for r in extract.comment_closure(landing(spark, rows)).collect()}
    assert got == {(2, 1, True), (3, 2, True)}


def test_feed_ids_keep_integers_in_first_seen_order(spark):
    rows = [
        ("b", 0, "topstories.json", None, [5, "7", 1.5, None, True, 5, 9], T0),
        ("b", 1, "beststories.json", None, [9, 11], T0),
    ]
    got = [(r.position, r.item_id) for r in extract.feed_item_ids(landing(spark, rows)).orderBy("position").collect()]
    assert got == [(0, 5), (1, 1), (2, 9), (3, 11)]
    cut = [r.item_id for r in extract.feed_item_ids(landing(spark, rows), max_per_feed=2).orderBy("position").collect()]
    assert cut == [5, 9, 11]


def test_bronze_key_reads_null_as_empty_and_first_row_wins(spark):
    rows = [
        ("b", 1, "topstories.json", None, [1], "2026-04-01 00:00:01"),
        ("b", 0, "topstories.json", "", [2], "2026-04-01 00:00:01"),
        ("b", 2, None, None, [3], T0),
        ("b", 3, "item/1.json", "1", None, T0),
    ]
    out = bronze.bronze_candidates(landing(spark, rows)).collect()
    assert len(out) == 1 and out[0].payload == "[2]"
    assert bronze.rejected_envelopes(landing(spark, rows)).count() == 2


def test_bronze_append_twice_adds_nothing(spark, tmp_path):
    rows = [("b", 0, "item/1.json", "1", {"id": 1}, T0), ("b", 1, "item/1.json", "1", {"id": 1}, T0)]
    df = landing(spark, rows)
    first = bronze.append_bronze(df, str(tmp_path / "bronze"))
    second = bronze.append_bronze(df, str(tmp_path / "bronze"))
    assert (first.offered, first.inserted, second.inserted) == (2, 1, 0)
    assert bronze.read_bronze(spark, str(tmp_path / "bronze")).count() == 1


def _items(spark, payloads):
    rows = [("b", i, f"item/{i}.json", str(i), p, T0) for i, p in enumerate(payloads)]
    return {r.line_no: r for r in silver.normalize_items(first_copies(landing(spark, rows))).collect()}


def test_item_normalisation_rules(spark):
    out = _items(spark, [{"id": 7, "title": " x "}, {"id": 8, "title": 5, "time": "soon", "score": -3}, {"title": "t", "time": "1700000000"}])
    a = out[0]
    assert (a.title, a.url, a.posted_at, a.is_valid) == ("x", "https://news.ycombinator.com/item?id=7", None, True)
    b = out[1]
    assert b.validation_errors == ["time:invalid", "title:missing"] and b.score == -3
    c = out[2]
    assert c.validation_errors == ["id:missing"] and str(c.posted_at) == "2023-11-14 22:13:20" and c.url is None


def _articles(spark, payloads):
    rows = [("b", i, f"articles/{i}", str(i), p, T0) for i, p in enumerate(payloads)]
    return {r.line_no: r for r in silver.normalize_articles(first_copies(landing(spark, rows))).collect()}


def test_article_normalisation_rules(spark):
    base = {"id": 1, "title": "T", "url": "u", "user": {"username": "n"}, "published_at": "2024-01-02"}
    out = _articles(spark, [
        {**base, "published_at": "junk"},
        {**base, "tag_list": "a, ,b"},
        {**base, "tag_list": [], "tags": ["c"]},
        {**base, "tag_list": 5},
        {**base, "public_reactions_count": -3},
        {**base, "public_reactions_count": "5.9"},
        {**base, "public_reactions_count": 5.9},
        {"title": " ", "user": "x"},
        {**base, "published_timestamp": "", "published_at": "2024-01-03T00:00:00Z"},
    ])
    assert out[0].validation_errors == ["published_at:invalid_type", "published_at:null"]
    assert out[1].tags == ["a", "b"]
    assert out[2].tags == ["c"]
    assert out[3].tags == [] and out[3].validation_errors == ["tags:invalid_type"]
    assert [out[i].reactions_count for i in (4, 5, 6)] == [0, 0, 5]
    assert out[7].validation_errors == [
        "id:null", "title:null_or_invalid", "url:null_or_invalid", "user.username:null_or_invalid", "published_at:null",
    ]
    assert str(out[8].published_at) == "2024-01-03 00:00:00"
    assert out[1].title == "T" and out[1].is_valid


def test_upsert_last_write_wins_and_keeps_others(spark):
    cur = spark.createDataFrame([("1", "old", True), ("2", "keep", True)], "k string, v string, ok boolean")
    upd = spark.createDataFrame([("1", None, False), ("3", "new", True)], "k string, v string, ok boolean")
    got = {r.k: (r.v, r.ok) for r in silver.upsert(cur, upd, "k").collect()}
    assert got == {"1": (None, False), "2": ("keep", True), "3": ("new", True)}


def test_quarantine_reasons(spark):
    rows = [
        ("b", 0, None, None, {"id": 1}, T0),
        ("b", 1, "articles/1", "1", None, T0),
        ("b", 2, "articles/2", "2", "{bad", T0),
        ("b", 3, "articles/3", "3", {"id": 3}, T0),
        ("b", 4, "articles/3", "3", {"id": 3}, T0),
        ("b", 5, "articles/4", "4", "null", T0),
        ("b", 6, "articles/5", "5", {"title": "x"}, T0),
        ("b", 7, "articles/abc", None, {"id": 6}, T0),
    ]
    got = {r.line_no: r.reason for r in extract.quarantine(landing(spark, rows), "Dev.to", r"^articles/\d+$", True).collect()}
    assert got == {0: "no_endpoint", 1: "no_payload", 2: "bad_json", 4: "duplicate", 5: "null_body", 6: "no_id", 7: "unknown_endpoint"}


def test_bronze_appends_report_their_rows(spark, sf001, tmp_path):
    path = str(tmp_path / "bronze")
    stored = [ingest.devto_bronze_append(spark, sf001, path).count() for _ in range(2)]
    reports = spark.read.parquet(f"{path}-appends").orderBy("appended_at").collect()
    assert [r.inserted for r in reports] == [stored[0], 0] and stored[0] == stored[1]
    assert reports[0].offered == reports[1].offered >= stored[0] > 0
