"""Daily report jobs: sections, snapshot tables, readiness, digest, export."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import _parse_datatype_string

from feedlake.functions.time import as_datetime
from feedlake.operators import report as R
from feedlake.plans import DEFAULT_AS_OF, DEFAULT_REPORT_TZ
from feedlake.session import prepare, run_dir
from feedlake.sources import store
from feedlake.sources.tables import read_table

TABLE_SCHEMAS = {
    "top_stories": "source_item_id string, title string, author string, score int, comments_count int, url string, "
    "posted_at timestamp, rank int, report_date date",
    "trending_domains": "domain string, share_count int, total_score int, rank int, report_date date",
    "top_devto_articles": "article_id string, title string, tags string, reactions int, comments int, url string, "
    "published_at timestamp, rank int, report_date date",
    "summary_metrics": "story_count int, avg_score decimal(10,2), avg_comments decimal(10,2), unique_authors int, "
    "unique_domains int, report_date date",
}


def _silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "hn_content"), read_table(spark, data_dir, "devto_article")


def report_top_stories(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    items, _ = _silver(spark, data_dir)
    return R.top_stories(items, as_of, report_tz)


def report_trending_domains(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ, n: int = 20
) -> DataFrame:
    items, _ = _silver(spark, data_dir)
    return R.trending_domains(items, as_of, report_tz, n)


def report_top_articles(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ, n: int = 20
) -> DataFrame:
    _, articles = _silver(spark, data_dir)
    return R.top_articles(articles, as_of, report_tz, n)


def report_summary_metrics(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    items, _ = _silver(spark, data_dir)
    return R.summary_metrics(items, as_of, report_tz)


def sections(items: DataFrame, articles: DataFrame, as_of, tz: str) -> dict[str, DataFrame]:
    return {
        "top_stories": R.top_stories(items, as_of, tz),
        "trending_domains": R.trending_domains(items, as_of, tz),
        "top_devto_articles": R.top_articles(articles, as_of, tz),
        "summary_metrics": R.summary_metrics(items, as_of, tz),
    }


def build_daily_report(items: DataFrame, articles: DataFrame, as_of, tz: str, folder: str) -> DataFrame:
    """Replace the report date of ``as_of`` in the four report tables under
    ``folder`` and return (section, report_date, row_count).

    Each table is partitioned by report_date and the date's rows are replaced
    as a whole, so an empty section empties that date. The summary is written
    last and serves as the marker that the date is complete. The inputs'
    columns may have any of the names the report accepts."""
    from zoneinfo import ZoneInfo

    spark = items.sparkSession
    day = as_datetime(as_of).astimezone(ZoneInfo(tz)).date()
    items, articles = R.conform_columns(items, R.STORY_INPUT), R.conform_columns(articles, R.ARTICLE_INPUT)
    counts = []
    for name, df in sections(items, articles, as_of, tz).items():
        obs = Observation(name)
        columns = [f.split(" ")[0] for f in TABLE_SCHEMAS[name].split(", ")]
        rows = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
        store.replace_partitions(rows, f"{folder}/{name}", "report_date", [day])
        counts.append((name, day, int(obs.get.get("rows", 0))))
    return spark.createDataFrame(counts, "section string, report_date date, row_count long")


def read_report_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return store.read_current(spark, f"{folder}/{name}", _parse_datatype_string(TABLE_SCHEMAS[name]), "report_date")


def daily_report_build(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ, warehouse: str | None = None
) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    folder = warehouse or f"{run_dir(spark, 'report')}/report"
    return build_daily_report(items, articles, as_of, report_tz, folder)


def stored_section_counts(spark: SparkSession, folder: str) -> DataFrame:
    parts = [
        read_report_table(spark, folder, name).groupBy("report_date").agg(F.count(F.lit(1)).alias("row_count"))
        .select("report_date", F.lit(name).alias("section"), "row_count")
        for name in TABLE_SCHEMAS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SNAPSHOT_RUNS = ["2026-03-30 18:00:00", "2026-03-31 18:00:00", "2026-03-31 18:00:00"]


def report_snapshot(spark: SparkSession, data_dir: str, report_tz: str = DEFAULT_REPORT_TZ, warehouse: str | None = None) -> DataFrame:
    """Build the report three times (two dates, the second twice) into fresh
    tables and return the stored rows per date and section."""
    items, articles = _silver(spark, data_dir)
    folder = warehouse or f"{run_dir(spark, 'report')}/report"
    for as_of in SNAPSHOT_RUNS:
        build_daily_report(items, articles, as_of, report_tz, folder)
    return stored_section_counts(spark, folder)


def report_readiness(
    spark: SparkSession, data_dir: str, start: str = "2026-03-29", end: str = "2026-04-02", report_tz: str = DEFAULT_REPORT_TZ
) -> DataFrame:
    """Per date, whether a daily status row and a report summary row exist."""
    from feedlake.plans.quality import daily_status_upsert

    statuses = daily_status_upsert(spark, data_dir, report_tz).select("status_date").distinct()
    folder = f"{run_dir(spark, 'report')}/report"
    report_snapshot(spark, data_dir, report_tz, folder)
    summaries = read_report_table(spark, folder, "summary_metrics").select("report_date").distinct()
    return readiness(spark, statuses, summaries, date.fromisoformat(start), date.fromisoformat(end))


def readiness(spark: SparkSession, statuses: DataFrame, summaries: DataFrame, start: date, end: date) -> DataFrame:
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("report_date"))
    has_status = statuses.select(F.col("status_date").alias("report_date"), F.lit(True).alias("has_status"))
    has_summary = summaries.select("report_date", F.lit(True).alias("has_summary"))
    out = days.join(has_status, "report_date", "left").join(has_summary, "report_date", "left")
    return out.select(
        "report_date",
        F.coalesce("has_status", F.lit(False)).alias("has_status"),
        F.coalesce("has_summary", F.lit(False)).alias("has_summary"),
        (F.coalesce("has_status", F.lit(False)) & F.coalesce("has_summary", F.lit(False))).alias("ready"),
    )


def report_digest(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    items, _ = _silver(spark, data_dir)
    return R.digest(R.top_stories(items, as_of, report_tz), R.summary_metrics(items, as_of, report_tz))


def report_sheets(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    s = sections(items, articles, as_of, report_tz)
    return R.sheets(s["top_stories"], s["trending_domains"], s["top_devto_articles"], s["summary_metrics"])


def daily_report_delivery(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    """Build the report date, check it is ready (status and summary stored),
    and return what would be sent: the digest text and the four sheets, each
    row flagged with the date's readiness."""
    from feedlake.plans.quality import quality_gate_daily

    folder = run_dir(spark, "delivery")
    status = quality_gate_daily(spark, data_dir, as_of, report_tz, warehouse=folder)
    tables = {name: read_report_table(spark, f"{folder}/report", name) for name in TABLE_SCHEMAS}
    summaries = tables["summary_metrics"].select("report_date").distinct()
    day = as_datetime(as_of).date()
    ready = readiness(spark, status.select("status_date"), summaries, day - timedelta(days=1), day + timedelta(days=1))
    digest = R.digest(tables["top_stories"], tables["summary_metrics"]).select(
        "report_date", F.lit("digest").alias("sheet"), F.lit(0).alias("position"), F.col("message").alias("row")
    )
    sheets = R.sheets(tables["top_stories"], tables["trending_domains"], tables["top_devto_articles"], tables["summary_metrics"])
    return digest.unionByName(sheets).join(ready.select("report_date", "ready"), "report_date")


def analytics_export(
    spark: SparkSession, data_dir: str, name: str = "top_stories", path: str | None = None, **params
) -> DataFrame:
    """Run an analytics query by name and write its whole result as CSV with a
    header; returns (column_name, position, row_count).

    Every analytics result is bounded by its own parameters (a top-k, a 7 x 24
    grid, one row per day), so it is written as a single ordered file."""
    from feedlake.plans.analytics import ANALYTICS

    if name not in ANALYTICS:
        raise ValueError(f"unknown analytics query {name!r}; choose from {sorted(ANALYTICS)}")
    result = ANALYTICS[name](spark, data_dir, **params)
    target = path or f"{run_dir(spark, 'export')}/{name}"
    obs = Observation("export")
    result.coalesce(1).observe(obs, F.count(F.lit(1)).alias("rows")).write.option("header", True).option(
        "escape", '"'
    ).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).option("nullValue", "").csv(target)
    n = int(obs.get.get("rows", 0))
    return spark.createDataFrame(
        [(c, i, n) for i, c in enumerate(result.columns)], "column_name string, position int, row_count long"
    )
