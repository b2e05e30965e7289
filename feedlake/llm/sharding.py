"""Contiguous shards of nearly equal size that never split a group.

Rows that must stay together (equal texts) fall into the same one of ``CELLS``
cells by the hash of their key. The cells, in hash order, are the atomic groups
of a minimax partition: a binary search finds the smallest capacity for which
filling shards greedily, one cell after another, needs no more shards than
asked for, and the cuts are placed within that capacity as evenly as possible.
A cell larger than an even share of what is left gets a shard of its own first.

The number of cells is fixed, so the plan made on the driver never grows with
the data. Slots come from a range-partitioned ranking, so a group that holds a
third of all rows is still numbered by many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.operators.ranking import global_rank
from feedlake.session import staged

CELLS = 1 << 16


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous runs hold all sizes."""
    total = np.cumsum(sizes)

    def fits(capacity: int) -> bool:
        done = at = 0
        for _ in range(shards):
            at = int(np.searchsorted(total, done + capacity, "right"))
            if at == len(total):
                return True
            done = int(total[at - 1]) if at else 0
        return False

    low, high = max(int(sizes.max()), -(-int(total[-1]) // shards)), int(total[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if fits(middle) else (middle + 1, high)
    return low


def contiguous_shards(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each atomic group, in order, with the largest shard as small as possible."""
    if not len(sizes) or not sizes.sum():
        return np.zeros(len(sizes), np.int32)
    total, capacity = np.cumsum(sizes), smallest_capacity(sizes, shards)
    first = [0] * (shards + 1)  # where shard k may start at the earliest for the rest to fit
    end = len(sizes)
    for k in range(shards - 1, 0, -1):
        end = first[k] = int(np.searchsorted(total, (total[end - 1] if end else 0) - capacity, "left")) + 1 if end and total[end - 1] > capacity else 0
    out, at, done = np.zeros(len(sizes), np.int32), 0, 0
    for k in range(shards):
        latest = int(np.searchsorted(total, done + capacity, "right"))
        aim = done + (int(total[-1]) - done) / (shards - k)
        cut = int(np.searchsorted(total, aim, "left"))
        if cut < len(total) and total[cut] - aim <= aim - (total[cut - 1] if cut else 0):
            cut += 1
        cut = len(sizes) if k == shards - 1 else min(max(cut, first[k + 1], at), latest)
        out[at:cut] = k
        at, done = cut, int(total[cut - 1]) if cut else 0
    return out


def plan_cells(sizes: dict[int, int], shards: int) -> dict[int, int]:
    """The shard of each cell. Cells above an even share of the rest stand alone."""
    left, alone = sum(sizes.values()), {}
    for cell in sorted(sizes, key=lambda c: (-sizes[c], c)):
        rest = shards - len(alone)
        if rest < 2 or sizes[cell] * rest <= left:
            break
        alone[cell] = len(alone)
        left -= sizes[cell]
    others = sorted(sizes.keys() - alone.keys())
    cut = contiguous_shards(np.array([sizes[c] for c in others], np.int64), shards - len(alone))
    return alone | {c: len(alone) + int(s) for c, s in zip(others, cut, strict=True)}


def assign_shards(rows: DataFrame, group: Column, size: Column, order: list[str], shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... in each shard).

    Rows with an equal ``group`` share a shard; a null group is a group as well.
    ``size`` is a row's weight. ``order`` names columns that tell rows of a group
    apart; rows equal in all of them get their slots in any order. Fewer groups than shards leave some shards empty,
    and an empty table gives an empty result.
    """
    spark = rows.sparkSession
    cells = staged(
        rows.withColumn("_key", F.xxhash64(group))
        .withColumn("_cell", F.pmod("_key", F.lit(CELLS)).cast("int"))
        .withColumn("_size", size.cast("long")),
        "shards",
    )
    sizes = {r["_cell"]: r["s"] for r in cells.groupBy("_cell").agg(F.sum("_size").alias("s")).collect()}
    plan = spark.createDataFrame(list(plan_cells(sizes, shards).items()), "_cell int, shard int")
    placed = cells.join(F.broadcast(plan), "_cell")
    ranked = global_rank(placed, [F.col(c) for c in ("shard", "_key", *order)], "_rank", kind="long")
    starts = ranked.groupBy("shard").agg(F.min("_rank").alias("_start"))
    return (
        ranked.join(F.broadcast(starts), "shard")
        .withColumn("slot", F.col("_rank") - F.col("_start"))
        .drop("_key", "_cell", "_size", "_rank", "_start")
    )


def shard_documents(documents: DataFrame, shards: int = 40, row_overhead: int = 16) -> DataFrame:
    """Spread documents over shards of near equal bytes, equal texts together.

    A document's size is the UTF-8 length of its text (null: 0) plus ``row_overhead``.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + row_overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("_text"),
    )
    placed = assign_shards(rows, F.col("_text"), F.col("size"), ["doc_id"], shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
