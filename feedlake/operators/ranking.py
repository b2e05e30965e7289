"""Consecutive ranks over a whole table without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Instead the rows are range-partitioned and sorted on the ranking keys; each
row's rank is the number of rows in earlier partitions (a prefix sum over
one count per partition, which is tiny and broadcast) plus its position in
its own partition, read from ``monotonically_increasing_id``, whose low 33
bits count rows within a partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import shared_dir


def global_rank(
    df: DataFrame, order: list[Column], name: str = "rank", partitions: int | None = None, kind: str = "int"
) -> DataFrame:
    """``df`` with ``name`` = 1.. of type ``kind`` in ``order``, which must be a total order."""
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    counts = sorted_rows.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, ["_off"])
    ranked = sorted_rows.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast(kind)).drop("_pid", "_pos", "_off")
