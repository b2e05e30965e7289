"""Run a feedlake job by name.

    python -m feedlake hn_hourly_load --data-dir /data/in --param warehouse=/shared/wh --param as_of="2026-04-01 00:00:00"
    python -m feedlake quality_gate_daily --data-dir /data/in --param as_of="2026-04-01 00:00:00" --show 5
    python -m feedlake analytics_export --data-dir /data/in --param name=top_stories --param path=/out/top

Parameters are passed as keyword arguments to the job; integers and floats
are converted, everything else stays text. The job's result is written as
Parquet with ``--output`` or printed with ``--show``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedlake.plans import analytics, backfill, gold, ingest, loads, quality, report, silver_audit
from feedlake.streaming import jobs as streaming

# Jobs runnable from the command line, by name.
JOBS = {
    **analytics.ANALYTICS,
    "heatmap_matrix": analytics.heatmap_matrix,
    "tag_week_series": analytics.tag_week_series,
    "hn_hourly_load": loads.hn_hourly_load,
    "devto_daily_load": loads.devto_daily_load,
    "landing_stream_ingest": streaming.landing_stream_ingest,
    "hn_stream_bronze": streaming.hn_stream_bronze,
    "devto_stream_bronze": streaming.devto_stream_bronze,
    "hn_bronze_append": ingest.hn_bronze_append,
    "devto_bronze_append": ingest.devto_bronze_append,
    "hn_content_upsert": ingest.hn_content_upsert,
    "devto_article_upsert": ingest.devto_article_upsert,
    "hn_user_upsert": ingest.hn_user_upsert,
    "landing_quarantine": ingest.landing_quarantine,
    "gold_full_rebuild": gold.gold_full_rebuild,
    "story_snapshot_capture": gold.story_snapshot_capture,
    "run_status": quality.run_status,
    "quality_gate": quality.quality_gate,
    "quality_gate_daily": quality.quality_gate_daily,
    "quality_alerts": quality.quality_alerts,
    "quality_check_backfill": quality.quality_check_backfill,
    "daily_report_build": report.daily_report_build,
    "daily_report_delivery": report.daily_report_delivery,
    "analytics_export": report.analytics_export,
    "daily_report_backfill": backfill.daily_report_backfill,
    "silver_constraint_violations": silver_audit.silver_constraint_violations,
}


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="feedlake", description="Run a feedlake job by name.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--data-dir", required=True, help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"feedlake-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
