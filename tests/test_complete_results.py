"""Results that must hold every row, however many or old they are."""

from feedlake.functions.time import iso_to_ts
from feedlake.operators import gold
from feedlake.operators.backfill import heavy_domains
from feedlake.operators.extract import listed_article_ids
from feedlake.operators.quality import table_profile
from pyspark.sql import functions as F

from helpers import articles, items, landing


def test_every_heavy_domain_is_found(spark):
    stories = spark.range(300).select(F.concat(F.lit("https://site"), "id", F.lit(".test/a")).alias("url"))
    assert heavy_domains(stories, share=0.002).count() == 300


def test_old_story_keeps_its_fact_and_date(spark):
    old = items(spark, [dict(source_item_id="1", posted_at="2012-05-06 07:00:00")])
    facts = gold.fact_rows(old, articles(spark, []))
    resolved = gold.resolve_facts(spark, gold.fact_story(facts), gold.dim_author(facts), gold.dim_domain(facts)).collect()
    assert [str(r.post_date) for r in resolved] == ["2012-05-06"]
    assert gold.dim_date(spark, facts).where("date_key = 20120506").count() == 1


def test_latest_pages_rank_by_page_number(spark):
    page = "articles/latest?per_page=100&page="
    rows = [("b", 0, page + "2", None, [{"id": 20}], "2026-04-01 00:00:00"), ("b", 1, page + "1", None, [{"id": 10}], "2026-04-01 00:00:00")]
    assert [r.article_id for r in listed_article_ids(landing(spark, rows)).orderBy("position").collect()] == [10, 20]


def test_profile_has_a_row_for_a_source_without_rows(spark):
    profile = table_profile(items(spark, [dict(source_item_id="1", posted_at="2026-03-31 00:00:00")]), articles(spark, []), "2026-04-01 00:00:00")
    assert {r.source_name: r.row_count for r in profile.collect()} == {"HackerNews": 1, "Dev.to": 0}


def test_an_offset_needs_a_time(spark):
    df = spark.createDataFrame([("2024-01-02Z",), ("2024-01-02",), ("2024-01-02T03:00Z",)], "t string")
    assert [r[0] and r[0].day for r in df.select(iso_to_ts(F.col("t"))).collect()] == [None, 2, 2]
