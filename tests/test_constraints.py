"""Rules of the Silver tables, one broken at a time."""

from feedlake.operators.silver import constraint_violations
from feedlake.sources.tables import STORY_SNAPSHOT

from helpers import articles, items, ts


def test_every_rule_names_exactly_the_rows_that_break_it(spark):
    content = items(spark, [
        dict(source_item_id="1"),
        dict(source_item_id="2", content_type="poll"),
        dict(source_item_id="3", content_type=None, validation_errors=["title:missing"]),
        dict(source_item_id="4", content_type="comment", parent_item_id="1"),
        dict(source_item_id="5", content_type="comment", parent_item_id="99"),
        dict(source_item_id="6", content_type="comment"),
        dict(source_item_id="7", is_valid=False, validation_errors=["title:missing"]),
        dict(source_item_id="8", is_valid=False, validation_errors=None),
        dict(source_item_id="9"), dict(source_item_id="9"),
    ])
    posts = articles(spark, [
        dict(source_item_id="1", reading_time=-1, comments_count=-1), dict(source_item_id="2", reactions_count=None),
        dict(source_item_id="3", is_valid=False), dict(source_item_id="3"),
    ])
    hour = ts("2026-01-01 05:00:00")
    snapshots = spark.createDataFrame([
        (1, "HackerNews", "1", hour, 1, 1, hour),
        (2, "HackerNews", "3", ts("2026-01-01 05:00:01"), 1, 1, hour),
        (3, "Dev.to", "4", hour, 1, 1, hour),  # an id of the other site only
        (4, "Elsewhere", "1", ts("2026-01-01 05:30:00"), 1, 1, hour),
        (5, "HackerNews", "9", hour, 1, 1, hour),  # its item is there twice
        (6, "Dev.to", None, hour, 1, 1, hour),
        (7, None, "1", None, 1, 1, hour),
    ], STORY_SNAPSHOT)
    found = constraint_violations(content, posts, snapshots).collect()
    assert sorted(tuple(r) for r in found) == [
        ("devto_article", "counts_nonnegative", "1"),
        ("devto_article", "key_unique", "3"),
        ("devto_article", "valid_flag", "3"),
        ("hn_content", "content_type_allowed", "2"),
        ("hn_content", "content_type_allowed", "3"),
        ("hn_content", "key_unique", "9"),
        ("hn_content", "parent_exists", "5"),
        ("hn_content", "parent_exists", "6"),
        ("hn_content", "valid_flag", "3"),
        ("hn_content", "valid_flag", "8"),
        ("story_snapshot", "snapshot_hour", "2"),
        ("story_snapshot", "snapshot_hour", "4"),
        ("story_snapshot", "snapshot_item_exists", "3"),
        ("story_snapshot", "snapshot_item_exists", "4"),
        ("story_snapshot", "snapshot_item_exists", "6"),
    ]


def test_tables_without_rows_break_no_rule(spark):
    assert constraint_violations(items(spark, []), articles(spark, []), spark.createDataFrame([], STORY_SNAPSHOT)).isEmpty()
