"""What batches refer to and hold, user profiles, and the small Gold tables, on hand-made rows."""

from helpers import articles, landing

from feedlake.operators import extract, gold, silver
from feedlake.sources.landing import first_copies

T0 = "2026-04-01 00:00:00"


def test_referenced_users_are_ranked_by_code_point_in_each_batch(spark):
    authors = ["b", "B", "é", "a b", "b", "", None, 5]
    rows = [("x", i, f"item/{i}.json", str(i), {"id": i, "by": by}, T0) for i, by in enumerate(authors)]
    rows += [("y", 0, "item/1.json", "1", {"id": 1, "by": "b"}, T0), ("y", 1, "user/c.json", None, {"id": "c", "by": "c"}, T0), ("y", 2, "item/2.json", "2", '{"by":"d"} x', T0)]
    got = {(r.batch_id, r.position): (r.username, r.endpoint) for r in extract.referenced_users(landing(spark, rows)).collect()}
    assert got == {
        ("x", 0): ("B", "user/B.json"), ("x", 1): ("a b", "user/a b.json"), ("x", 2): ("b", "user/b.json"), ("x", 3): ("é", "user/é.json"),
        ("y", 0): ("b", "user/b.json"),
    }


def test_feed_items_without_a_body_are_kept(spark):
    rows = [
        ("b", 0, "topstories.json", None, [1, 2, 3], T0), ("b", 1, "beststories.json", None, [4], T0),
        ("b", 2, "item/1.json", "1", {"id": 1}, T0), ("b", 3, "item/2.json", "2", "null", T0), ("b", 4, "item/4.json", "4", [1], T0),
        ("c", 0, "item/3.json", "3", {"id": 3}, T0),  # another batch's body doesn't count
    ]
    got = {r.item_id: (r.found, r.is_object) for r in extract.resolve_items(landing(spark, rows)).collect()}
    assert got == {1: (True, True), 2: (True, False), 3: (False, False), 4: (True, False)}


def test_listed_articles_are_found_only_with_an_object_body(spark):
    rows = [
        ("b", 0, "articles/latest?page=1", None, [{"id": 7}, {"id": 8}, {"id": 9}, {"id": "10"}], T0),
        ("b", 1, "articles/7", "7", {"id": 7}, T0), ("b", 2, "articles/8", "8", "null", T0),
    ]
    got = {r.article_id: r.status for r in extract.resolve_articles(landing(spark, rows)).collect()}
    assert got == {7: "found", 8: "gone", 9: "gone"}


def test_user_profiles_are_typed_and_flagged(spark):
    bodies = [
        {"id": "ann", "karma": 12, "about": " writes ", "created": 1700000000}, {"id": "bo"},
        {"karma": 3}, {"id": "cy", "created": "soon"}, [1],
    ]
    rows = [("b", i, f"user/{i}.json", None, body, T0) for i, body in enumerate(bodies)]
    found = {r.line_no: r for r in silver.normalize_users(first_copies(landing(spark, rows))).collect()}
    assert sorted(found) == [0, 1, 2, 3]
    assert (found[0].username, found[0].karma, found[0].about, found[0].is_valid) == ("ann", 12, "writes", True)
    assert found[0].account_created_at.timestamp() == 1700000000
    assert (found[1].karma, found[1].about, found[1].is_valid) == (0, None, True)
    assert found[2].validation_errors == ["id:missing"] and found[3].validation_errors == ["created:invalid"]


def test_tags_and_their_links_to_stories(spark):
    posts = articles(spark, [
        dict(source_item_id="1", tags=["spark", "Spark", "spark", None]), dict(source_item_id="2", tags=["spark"]),
        dict(source_item_id="3", tags=["hidden"], is_valid=False), dict(source_item_id="4", tags=None), dict(source_item_id="5"),
    ])
    tags = {r.tag_key: r.tag_name for r in gold.dim_tag(posts).collect()}
    assert sorted(tags.values()) == ["Spark", "spark"]
    links = gold.bridge_story_tag(posts).collect()
    assert len({r.story_key for r in links}) == 2 and sorted(tags[r.tag_key] for r in links) == ["Spark", "spark", "spark"]


def test_hours_of_the_day(spark):
    parts = {r.hour_key: r.time_of_day for r in gold.dim_time(spark).collect()}
    assert [parts[h] for h in (0, 4, 5, 11, 12, 16, 17, 20, 21, 23)] == (
        ["night"] * 2 + ["morning"] * 2 + ["afternoon"] * 2 + ["evening"] * 2 + ["night"] * 2
    ) and len(parts) == 24
