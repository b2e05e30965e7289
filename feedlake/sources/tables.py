"""Declared schemas of the warehouse tables and their readers.

Nothing is inferred: every table is read with the schema below, so a
drifted file fails at the scan rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, B, TS, D = T.StringType(), T.IntegerType(), T.LongType(), T.BooleanType(), T.TimestampType(), T.DateType()
STRINGS = T.ArrayType(S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING = _schema(
    ("batch_id", S), ("line_no", I), ("endpoint", S), ("source_item_id", S), ("payload", S), ("landed_at", TS)
)

HN_CONTENT = _schema(
    ("source_item_id", S), ("content_type", S), ("parent_item_id", S), ("author_username", S),
    ("title", S), ("text", S), ("url", S), ("posted_at", TS), ("score", I), ("comments_count", I),
    ("is_valid", B), ("validation_errors", STRINGS), ("batch_id", S), ("processed_at", TS),
)

DEVTO_ARTICLE = _schema(
    ("source_item_id", S), ("author_username", S), ("title", S), ("description", S), ("url", S),
    ("published_at", TS), ("comments_count", I), ("reactions_count", I), ("reading_time", I),
    ("tags", STRINGS), ("is_valid", B), ("validation_errors", STRINGS), ("batch_id", S), ("processed_at", TS),
)

HN_USER_PROFILE = _schema(
    ("username", S), ("about", S), ("karma", I), ("account_created_at", TS),
    ("is_valid", B), ("validation_errors", STRINGS), ("batch_id", S), ("processed_at", TS),
)

STORY_SNAPSHOT = _schema(
    ("snapshot_key", L), ("source_name", S), ("source_item_id", S), ("snapshot_at", TS),
    ("score", I), ("comments_count", I), ("captured_at", TS),
)

LANDING_FILE = _schema(
    ("file_id", S), ("source_name", S), ("batch_id", S), ("extracted_at", TS), ("part_no", I), ("part_count", I),
    ("format", S), ("body", S), ("arrived_at", TS),
)

DAG_REGISTRY = _schema(("dag_id", S), ("schedule", S), ("is_paused", B), ("registered_at", TS))

DAG_RUNS = _schema(("dag_id", S), ("run_id", S), ("state", S), ("run_after", TS), ("logical_date", TS))

SCHEMAS = {
    "hn_landing": LANDING,
    "devto_landing": LANDING,
    "landing_file": LANDING_FILE,
    "hn_content": HN_CONTENT,
    "devto_article": DEVTO_ARTICLE,
    "story_snapshot": STORY_SNAPSHOT,
    "dag_registry": DAG_REGISTRY,
    "dag_runs": DAG_RUNS,
}

HN = "HackerNews"
DEVTO = "Dev.to"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, ``<data_dir>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
