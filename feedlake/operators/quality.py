"""Data-quality checks, run status and the daily gate.

Every check is evaluated for a *grid* of (source, as_of) rows in one pass
over the data, so a single run and a two-month backfill are the same plan:
the data is aggregated once per source (and day), then joined to the grid,
which the caller's parameter list bounds. The checks read all Silver rows,
valid or not; on the HN side, stories only.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.functions.time import as_datetime, hours_between, local_date
from feedlake.sources.tables import DEVTO, HN

FRESHNESS = "freshness_check"
ROW_COUNT = "row_count_anomaly_check"
NULL_RATE = "null_rate_check"
CHECK_ORDER = [FRESHNESS, ROW_COUNT, NULL_RATE]
SOURCE_ORDER = [HN, DEVTO]

# Jobs whose latest run decides whether a source loaded today.
SOURCE_JOBS = {HN: "hn_hourly_load", DEVTO: "devto_daily_load"}

RUNNING_STATES = ["running", "queued", "scheduled"]

ANY_DATE = date(1900, 1, 1)

RESULT_COLUMNS = ["check_name", "source_name", "passed", "observed_value", "expected_value"]


def check_grid(spark: SparkSession, as_ofs: list, sources: list[str] = SOURCE_ORDER) -> DataFrame:
    """(source_name, as_of, check_date) for every source and check time."""
    rows = [(s, as_datetime(a)) for a in as_ofs for s in sources]
    grid = spark.createDataFrame(rows, "source_name string, as_of timestamp")
    return grid.withColumn("check_date", F.to_date("as_of"))


def source_rows(items: DataFrame, articles: DataFrame) -> DataFrame:
    """(source_name, ts, title, url, measure): HN story rows and all Dev.to rows."""
    hn = items.where(F.col("content_type") == "story").select(
        F.lit(HN).alias("source_name"), F.col("posted_at").alias("ts"), "title", "url", F.col("score").alias("measure")
    )
    dev = articles.select(
        F.lit(DEVTO).alias("source_name"), F.col("published_at").alias("ts"), "title", "url",
        F.col("reactions_count").alias("measure"),
    )
    return hn.unionByName(dev)


def freshness(rows: DataFrame, grid: DataFrame, max_hours: float = 2) -> DataFrame:
    """Age in hours of the newest timestamp; passes at ``max_hours`` or less
    (a future timestamp passes; no rows fails with a null age)."""
    newest = rows.groupBy("source_name").agg(F.max("ts").alias("latest"))
    joined = grid.join(newest, "source_name", "left")
    age = hours_between(F.col("as_of"), F.col("latest"))
    return joined.select(
        "source_name", "as_of", "check_date",
        F.lit(FRESHNESS).alias("check_name"),
        (age.isNotNull() & (age <= F.lit(float(max_hours)))).alias("passed"),
        age.alias("observed_value"),
        F.lit(f"most recent story age <= {max_hours:g} hours").alias("expected_value"),
        F.to_json(F.struct(F.col("latest").cast("string").alias("latest_timestamp"), F.lit(max_hours).alias("max_age_hours"))).alias("details"),
    )


def row_count_anomaly(rows: DataFrame, grid: DataFrame, ratio: float = 0.5) -> DataFrame:
    """Today's row count against ``ratio`` times the mean daily count of the
    seven days before; days without rows are left out of the mean, and with
    no history the check passes when today has rows.

    Each grid row is expanded to its eight dates and equi-joined to the daily
    counts, which are one small aggregate per source and day."""
    daily = rows.where(F.col("ts").isNotNull()).groupBy("source_name", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    expanded = grid.select(
        "source_name", "as_of", "check_date",
        F.explode(F.sequence(F.date_sub("check_date", 7), F.col("check_date"))).alias("day"),
    )
    per_run = (
        expanded.join(daily, ["source_name", "day"], "left")
        .groupBy("source_name", "as_of", "check_date")
        .agg(
            F.coalesce(F.sum(F.when(F.col("day") == F.col("check_date"), F.col("n"))), F.lit(0)).alias("today"),
            F.avg(F.when(F.col("day") < F.col("check_date"), F.col("n"))).alias("avg_prev"),
        )
    )
    passed = F.when(F.col("avg_prev").isNull(), F.col("today") > 0).otherwise(
        F.col("today") >= F.lit(ratio) * F.col("avg_prev")
    )
    return per_run.select(
        "source_name", "as_of", "check_date",
        F.lit(ROW_COUNT).alias("check_name"),
        passed.alias("passed"),
        F.col("today").cast("double").alias("observed_value"),
        F.lit(f"today row count >= {ratio * 100:g}% of previous 7-day average").alias("expected_value"),
        F.to_json(F.struct(F.col("today").alias("today_count"), F.col("avg_prev").alias("previous_7_day_average"))).alias("details"),
    )


def null_rate(rows: DataFrame, grid: DataFrame) -> DataFrame:
    """Rows missing any required column (title, url, score or reactions);
    passes only at zero. A row missing two columns counts once."""
    missing = rows.groupBy("source_name").agg(
        F.count_if(F.col("title").isNull() | F.col("url").isNull() | F.col("measure").isNull()).alias("missing")
    )
    joined = grid.join(missing, "source_name", "left").withColumn("missing", F.coalesce("missing", F.lit(0)))
    return joined.select(
        "source_name", "as_of", "check_date",
        F.lit(NULL_RATE).alias("check_name"),
        (F.col("missing") == 0).alias("passed"),
        F.col("missing").cast("double").alias("observed_value"),
        F.lit("title, url, and score must have 0 nulls").alias("expected_value"),
        F.to_json(F.struct(F.col("missing").alias("rows_with_nulls"))).alias("details"),
    )


def all_checks(items: DataFrame, articles: DataFrame, grid: DataFrame, max_hours: float = 2, ratio: float = 0.5) -> DataFrame:
    rows = source_rows(items, articles)
    return freshness(rows, grid, max_hours).unionByName(row_count_anomaly(rows, grid, ratio)).unionByName(null_rate(rows, grid))


def table_profile(items: DataFrame, articles: DataFrame, as_of) -> DataFrame:
    """Per source: row count, newest time, today's count and the mean daily
    count of the seven days before (days with rows only; 0.0 when none)."""
    as_of = as_datetime(as_of)
    today = as_of.date()
    rows = source_rows(items, articles)
    daily = rows.groupBy("source_name", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    per_source = daily.groupBy("source_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("day") == F.lit(today), F.col("n"))), F.lit(0)).alias("today_count"),
        F.coalesce(
            F.avg(F.when(F.col("day").between(F.lit(today - timedelta(days=7)), F.lit(today - timedelta(days=1))), F.col("n"))),
            F.lit(0.0),
        ).alias("avg_7d"),
    )
    latest = rows.groupBy("source_name").agg(F.max("ts").alias("latest_at"))
    sources = items.sparkSession.createDataFrame([(HN,), (DEVTO,)], "source_name string")
    profile = sources.join(per_source, "source_name", "left").join(latest, "source_name", "left")
    return profile.fillna(0, ["row_count", "today_count", "avg_7d"]).select(
        "source_name", F.col("row_count").cast("long"), "latest_at", F.col("today_count").cast("long"), F.col("avg_7d").cast("double")
    )


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for every column, in one pass."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns])
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(cells))


def latest_runs(registry: DataFrame, runs: DataFrame, dates: list | None) -> DataFrame:
    """(on_date, dag_id, status, latest_run_id, state) for every job named in
    the registry or the run log; with ``dates``, one row per job and date
    considering only runs on that UTC date (by run_after or logical_date).

    The latest run is by run_after, then logical_date, both descending with
    nulls last, then run_id: a max over a struct, folded map-side."""
    order = F.struct(
        F.col("run_after").isNotNull(), F.col("run_after"), F.col("logical_date").isNotNull(), F.col("logical_date"),
        F.col("run_id"), F.col("state"),
    )
    if dates is None:
        # One undated lookup; a fixed placeholder date keeps the join keys non-null.
        anyday = F.lit(ANY_DATE)
        on = runs.select(anyday.alias("on_date"), "dag_id", order.alias("o"))
        jobs = registry.select(anyday.alias("on_date"), "dag_id").unionByName(runs.select(anyday.alias("on_date"), "dag_id"))
    else:
        run_dates = F.array_distinct(F.array_compact(F.array(F.to_date("run_after"), F.to_date("logical_date"))))
        wanted = F.array(*[F.lit(d) for d in dates])
        on = runs.select(F.explode(F.array_intersect(run_dates, wanted)).alias("on_date"), "dag_id", order.alias("o"))
        every = F.explode(wanted).alias("on_date")
        jobs = registry.select(every, "dag_id").unionByName(runs.select(every, "dag_id"))
    latest = on.groupBy("on_date", "dag_id").agg(F.max("o").alias("o"))
    registered = registry.select("dag_id", F.lit(True).alias("registered")).distinct()
    out = (
        jobs.distinct()
        .join(registered, "dag_id", "left")
        .join(latest, ["on_date", "dag_id"], "left")
    )
    state = F.col("o.state")
    lowered = F.lower(state)
    status = (
        F.when(F.col("registered").isNull(), "not_configured")
        .when(F.col("o").isNull() | state.isNull(), "missing")
        .when(lowered == "success", "success")
        .when(lowered.isin(RUNNING_STATES), "running")
        .otherwise("failed")
    )
    known = F.col("registered").isNotNull() & F.col("o").isNotNull() & state.isNotNull()
    return out.select(
        F.when(F.col("on_date") != F.lit(ANY_DATE), F.col("on_date")).alias("on_date"),
        "dag_id",
        status.alias("status"),
        F.when(known, F.col("o.run_id")).alias("latest_run_id"),
        F.when(F.col("registered").isNotNull(), state).alias("state"),
    )


def _check_rank(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(c) for c in CHECK_ORDER]), name)


def _source_rank(name: Column) -> Column:
    return F.array_position(F.array(*[F.lit(s) for s in SOURCE_ORDER]), name)


def gate(statuses: DataFrame, results: DataFrame) -> DataFrame:
    """The gate verdict per run.

    ``statuses`` has (run, hackernews_status, devto_status); ``results`` has
    (run, source_name, check_name, passed) for the checks that ran. A source
    that is not 'success' or a failed check fails the gate. The failed checks
    are kept in order, HN first, then freshness, row count, null rate; one
    run has at most six, so the collected list is bounded."""
    failed = (
        results.where(~F.col("passed"))
        .groupBy("run")
        .agg(
            F.array_sort(
                F.collect_list(
                    F.struct(
                        _source_rank(F.col("source_name")).alias("s"),
                        _check_rank(F.col("check_name")).alias("c"),
                        F.concat_ws(" ", "source_name", "check_name").alias("label"),
                    )
                )
            ).alias("f")
        )
        .select("run", F.transform("f", lambda x: x["label"]).alias("failed_checks"))
    )
    joined = statuses.join(failed, "run", "left").withColumn(
        "failed_checks", F.coalesce("failed_checks", F.array().cast("array<string>"))
    )
    hn_ok = F.col("hackernews_status") == "success"
    dev_ok = F.col("devto_status") == "success"
    sources_part = (
        F.when(~hn_ok & ~dev_ok, F.lit(f"Both {HN} and {DEVTO} upstream DAGs failed, are missing, or have not completed successfully."))
        .when(~hn_ok, F.lit(f"{HN} upstream DAG failed, is missing, or has not completed successfully."))
        .when(~dev_ok, F.lit(f"{DEVTO} upstream DAG failed, is missing, or has not completed successfully."))
    )
    checks_part = F.when(
        F.size("failed_checks") > 0,
        F.concat(F.lit("Failed quality checks: "), F.array_join("failed_checks", ", "), F.lit(".")),
    )
    failed_gate = ~hn_ok | ~dev_ok | (F.size("failed_checks") > 0)
    message = F.when(failed_gate, F.concat_ws(" ", sources_part, checks_part)).otherwise(
        F.lit("Daily quality checks completed successfully.")
    )
    return joined.select(
        "*",
        F.when(failed_gate, "failed").otherwise("success").alias("quality_status"),
        failed_gate.alias("alert_required"),
        message.alias("message"),
    )


def healthy_results(results: DataFrame, statuses: DataFrame) -> DataFrame:
    """Check results of the sources whose status is 'success' in that run."""
    healthy = statuses.select(
        "run",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("hackernews_status") == "success", F.lit(HN)),
                    F.when(F.col("devto_status") == "success", F.lit(DEVTO)),
                )
            )
        ).alias("source_name"),
    )
    return results.join(healthy, ["run", "source_name"], "left_semi")


def alerts(gates: DataFrame) -> DataFrame:
    """Alert rows for the runs that require one: CRITICAL when both sources
    failed, a WARNING naming one failed source, else a WARNING about checks."""
    hn_bad = F.col("hackernews_status") != "success"
    dev_bad = F.col("devto_status") != "success"
    severity = F.when(hn_bad & dev_bad, "CRITICAL").otherwise("WARNING")
    subject = (
        F.when(hn_bad & dev_bad, F.lit("[CRITICAL] Both source ingestion DAGs failed"))
        .when(hn_bad, F.lit(f"[WARNING] {HN} ingestion DAG failed"))
        .when(dev_bad, F.lit(f"[WARNING] {DEVTO} ingestion DAG failed"))
        .otherwise(F.lit("[WARNING] Data quality check failed"))
    )
    return gates.where("alert_required").select("status_date", severity.alias("severity"), subject.alias("subject"), "message")


def status_dates(as_ofs: list, tz: str) -> list:
    """The local dates (in ``tz``) of the check times, for run-status lookup."""
    from zoneinfo import ZoneInfo

    return sorted({as_datetime(a).astimezone(ZoneInfo(tz)).date() for a in as_ofs})


def local_status_date(as_of: Column, tz: str) -> Column:
    return local_date(as_of, tz)
