"""Append-only Parquet tables with replaceable builds.

Parquet has no MERGE or DELETE, and a path must never be overwritten while a
job reads it. So a write never replaces files: it adds a new *build* folder,
``<table>/[<part>=<value>/]build=<n>/``, and then records ``(value, n)`` in
the table's small commit log ``<table>/_log``. Readers keep, per partition
value, the latest committed build, by a filter on folder names, so older builds are never
read. A build that fails before its commit isn't read either.

``merge`` keeps keyed tables cut into buckets by a hash of the key and writes
only the buckets that the new rows fall into. ``remove_superseded`` frees the
space of older builds.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOG_SCHEMA = "part string, build long"
BUCKET = "bucket"
#: Rows that a bucket of a new table holds at most on average, and the least number of buckets.
BUCKET_ROWS = 2_000_000
BUCKETS = 8
_EVERY = "every of "

#: The builds that this process has written, as (table, build).
_written: set[tuple[str, int]] = set()


def _new_build(path: str) -> int:
    build = time.time_ns()
    _written.add((path, build))
    return build


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{path}/_log")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LOG_SCHEMA)


def is_new(spark: SparkSession, path: str) -> bool:
    """Whether no build of the table has been committed yet."""
    return _log(spark, path).isEmpty()


def _commit(spark: SparkSession, path: str, parts: list[str | None], build: int) -> None:
    spark.createDataFrame([(p, build) for p in parts], _LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path}/_log"
    )


def _latest(spark: SparkSession, path: str) -> tuple[dict[str | None, int], int]:
    """The latest build of each partition value, and the number of buckets (0 for a table without)."""
    rows = {r.part: r.build for r in _log(spark, path).groupBy("part").agg(F.max("build").alias("build")).collect()}
    whole = {int(part.removeprefix(_EVERY)): part for part in rows if part and part.startswith(_EVERY)}
    if not whole:
        return rows, 0
    (count, part), = whole.items()
    first = rows.pop(part)
    return {str(b): max(first, rows.get(str(b), 0)) for b in range(count)}, count


def write_build(df: DataFrame, path: str) -> int:
    """Write ``df`` as the table's new full content."""
    build = _new_build(path)
    df.write.mode("append").parquet(f"{path}/build={build}")
    _commit(df.sparkSession, path, [None], build)
    return build


def replace_partitions(df: DataFrame, path: str, part_col: str, values: list) -> int:
    """Replace the rows of the listed partition values with ``df``'s rows.

    A listed value for which ``df`` has no rows becomes empty; values not
    listed keep their rows.
    """
    build = _write_partitions(df, path, part_col)
    _commit(df.sparkSession, path, [None if v is None else str(v) for v in values], build)
    return build


def _together(df: DataFrame, part_col: str) -> DataFrame:
    """``df`` with the rows of a partition value in one task, or in several if they are many.

    Otherwise every task would write a file for every value."""
    return df.hint("rebalance", F.col(part_col))


def _write_partitions(df: DataFrame, path: str, part_col: str) -> int:
    build = _new_build(path)
    df.withColumn("build", F.lit(build)).write.mode("append").partitionBy(part_col, "build").parquet(path)
    return build


def read_current(spark: SparkSession, path: str, schema: T.StructType, part_col: str | None = None) -> DataFrame:
    """The committed content of a table written by the functions above."""
    latest, buckets = _latest(spark, path)
    if part_col is None and not buckets:
        full = T.StructType(schema.fields + [T.StructField("build", T.LongType())])
        data = _read_or_empty(spark, path, full)
        return data.where(F.col("build") == F.lit(latest.get(None)).cast("long")).select(*schema.fieldNames())
    part_col = part_col or BUCKET
    part_type = schema[part_col].dataType if part_col in schema.fieldNames() else T.IntegerType()
    full = T.StructType(
        [f for f in schema.fields if f.name != part_col]
        + [T.StructField(part_col, part_type), T.StructField("build", T.LongType())]
    )
    # One name per partition value; as it only uses folder names, the filter is applied before any file is opened.
    current = [f"{'' if part is None else part}/{build}" for part, build in latest.items()]
    held = F.concat(F.coalesce(F.col(part_col).cast("string"), F.lit("")), F.lit("/"), F.col("build").cast("string"))
    return _read_or_empty(spark, path, full).where(held.isin(current)).select(*schema.fieldNames())


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def with_bucket(schema: T.StructType) -> T.StructType:
    """``schema`` and the column that tells a row's bucket."""
    return schema if BUCKET in schema.fieldNames() else T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])


def _touched(keys: DataFrame, key: str, buckets: int) -> list[int]:
    return [r[0] for r in keys.select(_bucket(key, buckets)).distinct().collect()]


def read_touched(spark: SparkSession, path: str, schema: T.StructType, keys: DataFrame, key: str) -> DataFrame:
    """The rows of the buckets of a merged table that hold any of ``keys``."""
    _, buckets = _latest(spark, path)
    rows = read_current(spark, path, with_bucket(schema))
    return rows.where(F.col(BUCKET).isin(_touched(keys, key, buckets) if buckets else [])).select(*schema.fieldNames())


def merge(rows: DataFrame, path: str, key: str, start: DataFrame | None = None, gone: DataFrame | None = None) -> list[int]:
    """Put ``rows`` in the place of those with the same ``key``, and take out the keys of ``gone``.

    A table that is new starts with the rows of ``start``. Only buckets with one of the keys are written
    anew; their numbers are returned. ``rows`` may have several rows of a key, and they all stay."""
    spark = rows.sparkSession
    changed = rows.select(key) if gone is None else rows.select(key).union(gone.select(key))
    _, buckets = _latest(spark, path)
    if buckets:
        touched = _touched(changed, key, buckets)
        if not touched:
            return []
        current = read_touched(spark, path, rows.schema, changed, key)
    else:
        current = rows.limit(0) if start is None else start.select(*rows.columns)
        buckets = max(BUCKETS, -(-current.count() // BUCKET_ROWS))
        touched = []
    merged = current.join(changed.distinct(), key, "left_anti").select(*rows.columns).unionByName(rows)
    merged = _together(merged.withColumn(BUCKET, _bucket(key, buckets)), BUCKET)
    if touched:
        replace_partitions(merged, path, BUCKET, touched)
        return touched
    _commit(spark, path, [f"{_EVERY}{buckets}"], _write_partitions(merged, path, BUCKET))
    return list(range(buckets))


def remove_superseded(spark: SparkSession, path: str) -> int:
    """Remove the table's builds that this process has written and that a later one has replaced.

    Returns the number of folders removed. Nothing may be reading the table's earlier content."""
    latest, buckets = _latest(spark, path)
    removed = 0
    for build in [b for table, b in _written if table == path]:
        folders = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        files = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for pattern in (f"{path}/build={build}", f"{path}/*=*/build={build}"):
            for found in files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)) or []:
                folder = found.getPath()
                above = folder.getParent().getName()
                part = above.split("=", 1)[1] if "*" in pattern else None
                if part == "__HIVE_DEFAULT_PARTITION__":
                    part = None
                if latest.get(part, build) > build:
                    files.delete(folder, True)
                    removed += 1
    return removed


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_partitioned(df: DataFrame, path: str, part_col: str) -> None:
    """Append rows to a log table partitioned by ``part_col`` (the Bronze layout)."""
    _together(df, part_col).write.mode("append").partitionBy(part_col).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return _read_or_empty(spark, path, schema)
