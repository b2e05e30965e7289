"""Quality jobs: checks, run status, the daily gate and its audit tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import as_datetime, local_date
from feedlake.operators import quality as Q
from feedlake.operators.silver import latest_per_key
from feedlake.plans import DEFAULT_AS_OF, DEFAULT_REPORT_TZ
from feedlake.session import prepare, run_dir, staged
from feedlake.sources import store
from feedlake.sources.tables import DEVTO, HN, read_table


def _silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "hn_content"), read_table(spark, data_dir, "devto_article")


def _runs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, data_dir, "dag_registry"), read_table(spark, data_dir, "dag_runs")


def _one_check(spark, data_dir, as_of, which) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    grid = Q.check_grid(spark, [as_of])
    return which(Q.source_rows(items, articles), grid).select(*Q.RESULT_COLUMNS)


def freshness_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, max_hours: float = 2) -> DataFrame:
    return _one_check(spark, data_dir, as_of, lambda r, g: Q.freshness(r, g, max_hours))


def row_count_anomaly_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, ratio: float = 0.5) -> DataFrame:
    return _one_check(spark, data_dir, as_of, lambda r, g: Q.row_count_anomaly(r, g, ratio))


def null_rate_check(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _one_check(spark, data_dir, as_of, Q.null_rate)


def table_profile(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    return Q.table_profile(items, articles, as_of)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    return Q.null_counts(items, "hn_content").unionByName(Q.null_counts(articles, "devto_article"))


def run_status(spark: SparkSession, data_dir: str, on_date: str | date | None = None) -> DataFrame:
    registry, runs = _runs(spark, data_dir)
    dates = None if on_date is None else [date.fromisoformat(str(on_date))]
    return Q.latest_runs(registry, runs, dates).select("dag_id", "status", "latest_run_id", "state")


def check_results(items: DataFrame, articles: DataFrame, as_ofs: list, max_hours: float = 2, ratio: float = 0.5) -> DataFrame:
    """Every check for both sources at every time in ``as_ofs``."""
    grid = Q.check_grid(items.sparkSession, as_ofs)
    return Q.all_checks(items, articles, grid, max_hours, ratio)


def upsert_results(results: DataFrame) -> DataFrame:
    """One stored result per (date, check, source): the latest run wins."""
    keyed = results.withColumn("result_key", F.concat_ws("|", F.col("check_date").cast("string"), "check_name", "source_name"))
    latest = latest_per_key(keyed, "result_key", ["as_of"])
    return latest.select(
        "check_date", "check_name", "source_name", "passed", "observed_value", "expected_value", "details",
        F.col("as_of").alias("checked_at"),
    )


def quality_result_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    as_ofs = ["2026-03-31 00:00:00", "2026-03-31 12:00:00", "2026-04-01 00:00:00"]
    return upsert_results(check_results(items, articles, as_ofs))


def quality_gate(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, hackernews_status: str = "success", devto_status: str = "success"
) -> DataFrame:
    """The gate for given source statuses; checks run for healthy sources only."""
    items, articles = _silver(spark, data_dir)
    statuses = spark.createDataFrame(
        [(0, hackernews_status, devto_status)], "run int, hackernews_status string, devto_status string"
    )
    results = check_results(items, articles, [as_of]).withColumn("run", F.lit(0))
    verdict = Q.gate(statuses, Q.healthy_results(results, statuses))
    return verdict.select("hackernews_status", "devto_status", "quality_status", "alert_required", "message", "failed_checks")


def daily_gates(
    items: DataFrame, articles: DataFrame, registry: DataFrame, runs: DataFrame, as_ofs: list, tz: str = DEFAULT_REPORT_TZ
) -> tuple[DataFrame, DataFrame]:
    """(gates, results) for every check time in ``as_ofs``: the sources'
    statuses come from their load jobs' latest runs on the status date (the
    local date in ``tz``); the checks of healthy sources are kept."""
    spark = items.sparkSession
    times = spark.createDataFrame([(as_datetime(a),) for a in as_ofs], "as_of timestamp").withColumn(
        "status_date", local_date(F.col("as_of"), tz)
    ).withColumn("run", F.col("as_of"))
    status = Q.latest_runs(registry, runs, Q.status_dates(as_ofs, tz))
    def job(source: str, alias: str) -> DataFrame:
        return status.where(F.col("dag_id") == Q.SOURCE_JOBS[source]).select(
            F.col("on_date").alias("status_date"), F.col("status").alias(alias)
        )

    statuses = (
        times.join(job(HN, "hn"), "status_date", "left")
        .join(job(DEVTO, "dev"), "status_date", "left")
        .select(
            "run", "as_of", "status_date",
            F.coalesce(F.col("hn"), F.lit("missing")).alias("hackernews_status"),
            F.coalesce(F.col("dev"), F.lit("missing")).alias("devto_status"),
        )
    )
    results = check_results(items, articles, as_ofs).withColumn("run", F.col("as_of"))
    healthy = Q.healthy_results(results, statuses)
    return Q.gate(statuses, healthy), healthy


GATE_COLUMNS = ["status_date", "hackernews_status", "devto_status", "quality_status", "alert_required", "message"]


def quality_gate_daily(
    spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, report_tz: str = DEFAULT_REPORT_TZ, warehouse: str | None = None
) -> DataFrame:
    """The daily gate; stores its check results, daily status and alert, and
    builds the daily report whatever the verdict."""
    from feedlake.plans.report import build_daily_report

    items, articles = _silver(spark, data_dir)
    registry, runs = _runs(spark, data_dir)
    gates, results = daily_gates(items, articles, registry, runs, [as_of], report_tz)
    folder = warehouse or run_dir(spark, "quality")
    record_gates(gates, results, folder)
    build_daily_report(items, articles, as_of, report_tz, f"{folder}/report")
    return store.read_current(spark, f"{folder}/daily_pipeline_status", _schema(STATUS_SCHEMA), "status_date").select(
        "status_date", "hackernews_status", "devto_status", "quality_status",
        (F.col("quality_status") == "failed").alias("alert_required"), "message",
    )


STATUS_SCHEMA = "status_date date, hackernews_status string, devto_status string, quality_status string, message string, checked_at timestamp"
RESULT_SCHEMA = (
    "check_date date, check_name string, source_name string, passed boolean, observed_value double, "
    "expected_value string, details string, checked_at timestamp"
)


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string

    return _parse_datatype_string(ddl)


def record_gates(gates: DataFrame, results: DataFrame, folder: str) -> None:
    """Upsert the check results per (date, check, source), and the daily status
    and the alerts per date, so that a rerun adds nothing."""
    spark = gates.sparkSession
    # One date per gate run: a small list naming the partitions to replace.
    dates = [r[0] for r in gates.select("status_date").distinct().collect()]
    stored = store.read_current(spark, f"{folder}/daily_pipeline_status", _schema(STATUS_SCHEMA), "status_date")
    new = upsert_status(gates)
    keep = stored.join(new.select("status_date"), "status_date", "left_anti").where(F.col("status_date").isin(dates))
    store.replace_partitions(keep.unionByName(new), f"{folder}/daily_pipeline_status", "status_date", dates)
    store_results(upsert_results(results), folder)
    store.replace_partitions(Q.alerts(gates), f"{folder}/quality_alerts", "status_date", dates)


def store_results(checked: DataFrame, folder: str) -> None:
    """Replace the stored result of each (date, check, source) in ``checked``."""
    spark = checked.sparkSession
    # One value per day of the checks.
    check_dates = [r[0] for r in checked.select("check_date").distinct().collect()]
    prior = stored_results(spark, folder).where(F.col("check_date").isin(check_dates))
    merged = prior.join(checked.select("check_date", "check_name", "source_name"), ["check_date", "check_name", "source_name"], "left_anti")
    store.replace_partitions(
        merged.unionByName(checked).repartition("check_date"), f"{folder}/data_quality_result", "check_date", check_dates
    )


def stored_results(spark: SparkSession, folder: str) -> DataFrame:
    return store.read_current(spark, f"{folder}/data_quality_result", _schema(RESULT_SCHEMA), "check_date")


def upsert_status(gates: DataFrame) -> DataFrame:
    """One status row per date: the latest run for that date wins."""
    keyed = gates.withColumn("k", F.col("status_date").cast("string"))
    latest = latest_per_key(
        keyed.select("k", "as_of", "status_date", "hackernews_status", "devto_status", "quality_status", "message"), "k", ["as_of"]
    )
    return latest.select(
        "status_date", "hackernews_status", "devto_status", "quality_status", "message", F.col("as_of").alias("checked_at")
    )


def daily_status_upsert(spark: SparkSession, data_dir: str, report_tz: str = DEFAULT_REPORT_TZ) -> DataFrame:
    items, articles = _silver(spark, data_dir)
    registry, runs = _runs(spark, data_dir)
    as_ofs = ["2026-03-30 00:00:00", "2026-03-31 00:00:00", "2026-03-31 06:00:00", "2026-04-01 00:00:00"]
    gates, _ = daily_gates(items, articles, registry, runs, as_ofs, report_tz)
    return upsert_status(gates)


def _days(start: date, end: date, at: str) -> list[str]:
    out, d = [], start
    while d <= end:
        out.append(f"{d.isoformat()} {at}")
        d += timedelta(days=1)
    return out


def quality_alerts(
    spark: SparkSession, data_dir: str, start: str = "2026-02-02", end: str = "2026-04-02", report_tz: str = DEFAULT_REPORT_TZ
) -> DataFrame:
    """Alert rows of the daily gate at midnight UTC of every day in the span."""
    items, articles = _silver(spark, data_dir)
    registry, runs = _runs(spark, data_dir)
    as_ofs = _days(date.fromisoformat(start), date.fromisoformat(end), "00:00:00")
    gates, _ = daily_gates(items, articles, registry, runs, as_ofs, report_tz)
    return Q.alerts(gates)


def quality_check_backfill(
    spark: SparkSession, data_dir: str, start: str = "2026-02-02", end: str = "2026-04-01", warehouse: str | None = None
) -> DataFrame:
    """The three checks for both sources at 23:00 UTC of every day in the span,
    stored like the daily gate's results: a rerun replaces them."""
    items, articles = _silver(spark, data_dir)
    as_ofs = _days(date.fromisoformat(start), date.fromisoformat(end), "23:00:00")
    folder = warehouse or run_dir(spark, "quality")
    store_results(staged(upsert_results(check_results(items, articles, as_ofs)), "quality-results"), folder)
    days = [as_datetime(a).date() for a in as_ofs]
    return stored_results(spark, folder).where(F.col("check_date").isin(days)).select("check_date", *Q.RESULT_COLUMNS)
