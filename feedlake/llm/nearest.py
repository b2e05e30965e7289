"""Approximate nearest neighbours by multiprobe p-stable hashing.

Vectors are scaled to length 1 and hashed into ``TABLES`` tables. A table's key is
made of ``HASHES`` random projections, each cut into intervals of ``WIDTH``.
A query doesn't only look into its own bucket: given its projections, the
probability that a neighbour with a cosine of ``EXPECTED`` falls into a bucket is
known, and the ``PROBES`` likeliest buckets of each table are visited. The
candidates of all tables are merged and ranked by their exact cosine. A query that
meets fewer vectors than it wants is compared with all vectors, block by block.

Equal vectors are folded into one before hashing, with the smallest ids kept that any
answer can need. Index rows and probes of a bucket meet in one task,
which streams over the index rows in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake.session import staged

TABLES, HASHES, PROBES = 12, 8, 14
WIDTH = 2.0
EXPECTED = 0.42
#: Queries that one task compares with its block of all vectors.
SCANNED = 1 << 14


class Hashing:
    """The tables' random projections for vectors of one length."""

    def __init__(self, size: int, seed: int = 0) -> None:
        random = np.random.default_rng(seed)
        self.directions = random.normal(size=(TABLES, size, HASHES))
        self.shifts = random.random((TABLES, HASHES)) * WIDTH
        points = np.linspace(-9, 9, 18001)
        self.normal = points, np.array([0.5 * (1 + math.erf(x / math.sqrt(2))) for x in points])

    @staticmethod
    def _keys(cells: np.ndarray) -> np.ndarray:
        """One number for each row of interval numbers."""
        out = np.zeros(cells.shape[:-1], np.int64)
        for k in range(cells.shape[-1]):
            out = out * 128 + (cells[..., k] + 64)
        return out

    def buckets(self, units: np.ndarray) -> np.ndarray:
        """Each vector's bucket in each table."""
        cells = [np.floor((units @ d + s) / WIDTH).astype(np.int64) for d, s in zip(self.directions, self.shifts, strict=True)]
        return np.stack([self._keys(c) for c in cells], 1)

    def probes(self, units: np.ndarray) -> np.ndarray:
        """The buckets to visit for each vector in each table, likeliest first."""
        spread = math.sqrt(1 - EXPECTED**2)
        cdf = lambda x: np.interp(x / spread, *self.normal)
        choices = np.stack(np.meshgrid(*[np.arange(3)] * HASHES, indexing="ij"), -1).reshape(-1, HASHES)
        found = []
        for directions, shifts in zip(self.directions, self.shifts, strict=True):
            centre = EXPECTED * (units @ directions)
            cells = np.floor((centre + shifts) / WIDTH).astype(np.int64)[:, :, None] + np.arange(-1, 2)
            low = cells * WIDTH - shifts[:, None] - centre[:, :, None]
            chance = np.log(np.maximum(cdf(low + WIDTH) - cdf(low), 1e-12))
            total = sum(chance[:, k, choices[:, k]] for k in range(HASHES))
            best = np.argsort(-total, 1, kind="stable")[:, :PROBES]
            picked = np.stack([np.take_along_axis(cells[:, k], choices[best, k], 1) for k in range(HASHES)], -1)
            found.append(self._keys(picked))
        return np.stack(found, 1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten().to_numpy(zero_copy_only=False), float).reshape(-1, size)


def _units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1))[:, None]


def _search(size: int, wanted: int):
    """Best index rows for the probes of each bucket; rows come sorted by bucket, probes first."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, queries, asked = None, np.zeros((0, size)), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            ids, vectors = batch.column(3).to_numpy(), _matrix(batch.column(4), size)
            cuts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
            out = []
            for a, b in zip(cuts, np.append(cuts[1:], len(keys)), strict=True):
                here = tuple(keys[a, :2])
                if here != bucket:
                    bucket, queries, asked = here, np.zeros((0, size)), np.zeros(0, np.int64)
                if keys[a, 2] == 0:
                    queries, asked = np.concatenate([queries, vectors[a:b]]), np.concatenate([asked, ids[a:b]])
                    continue
                for at in range(0, len(asked), 4096):
                    some = queries[at : at + 4096]
                    near = _units(some) @ _units(vectors[a:b]).T
                    top = np.argpartition(-near, wanted, 1)[:, :wanted] if b - a > wanted else np.tile(np.arange(b - a), (len(some), 1))
                    one, other = np.repeat(some, top.shape[1], 0), vectors[a:b][top.ravel()]
                    cosine = (one * other).sum(1) / (np.sqrt((one * one).sum(1)) * np.sqrt((other * other).sum(1)))
                    out.append((np.repeat(asked[at : at + 4096], top.shape[1]), ids[a:b][top.ravel()], cosine))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], ["query", "found", "score"])

    return search, "query long, found long, score double"


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 5) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's nearest other vectors.

    ``vectors`` has ``vec_id`` and ``embedding``. Nearness is the cosine in double
    precision, ties go to the smaller id. Vectors that are null or zero, hold a
    null or non-finite number, or are not of the most common length take no part.
    An empty table gives an empty result; repeated ids count once for each different vector.
    """
    spark = vectors.sparkSession
    number = lambda x: x.cast("double")
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(number(x)) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.where(F.col("embedding").isNotNull() & fine).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"), is_query.alias("is_query"))
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = common["size"] if common else 1
    rows = rows.where(F.size("embedding") == size)

    # Equal vectors: a class with its smallest ids, gathered in two steps as one may hold most rows.
    smallest = lambda ids: F.slice(F.array_sort(F.array_distinct(ids)), 1, neighbours + 1)
    part = F.pmod(F.xxhash64("vec_id"), F.lit(256))
    classes = staged(
        rows.groupBy("embedding", part.alias("part")).agg(smallest(F.collect_list("vec_id")).alias("ids"), F.max("is_query").alias("asked"))
        .groupBy("embedding").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"), F.max("asked").alias("asked"))
        .withColumn("class", F.col("ids")[0]),
        "vectors",
    )
    hashing = spark.sparkContext.broadcast(Hashing(size))

    def keys(asked: bool):
        @F.arrow_udf("array<array<long>>")
        def make(column: pa.Array) -> pa.Array:
            units = _units(_matrix(column, size))
            found = hashing.value.probes(units) if asked else hashing.value.buckets(units)[:, :, None]
            return pa.array(found.tolist(), pa.list_(pa.list_(pa.int64())))

        return make("embedding")

    def placed(df: DataFrame, asked: bool) -> DataFrame:
        tables = df.select("class", "embedding", F.posexplode(keys(asked)).alias("table", "buckets"))
        return tables.select(F.col("table").cast("long"), F.explode("buckets").alias("bucket"), F.lit(0 if asked else 1).cast("long").alias("kind"), "class", "embedding")

    search, schema = _search(size, neighbours + 1)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    meeting = placed(classes.where("asked"), True).union(placed(classes, False)).repartition(partitions, "table", "bucket")
    searched = lambda df: df.sortWithinPartitions("table", "bucket", "kind").mapInArrow(search, schema).where("query != found")
    itself = classes.where("asked").select(F.col("class").alias("query"), F.col("class").alias("found"), F.lit(1.0).alias("score"))
    first = Window.partitionBy("query").orderBy(F.desc("score"), "found")

    def nearest_classes(found: DataFrame) -> DataFrame:
        best = found.groupBy("query", "found").agg(F.max("score").alias("score")).union(itself)
        return best.withColumn("n", F.row_number().over(first)).where(F.col("n") <= neighbours + 1)

    near = staged(nearest_classes(searched(meeting)), "nearest")
    sizes = classes.select(F.col("class").alias("found"), F.size("ids").alias("ids"))
    met = near.join(sizes, "found").groupBy(F.col("query").alias("class")).agg(F.sum("ids").alias("met"))
    lacking = staged(met.where(F.col("met") <= neighbours).select("class").join(classes, "class").select("class", "embedding"), "lacking")
    count = lacking.count()
    if count:
        # Every group of these queries meets every block of all vectors.
        groups = -(-count // SCANNED)
        spread = lambda n: F.pmod(F.xxhash64("class"), F.lit(n)).cast("long")
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        row = lambda kind: (F.lit(kind).cast("long").alias("kind"), "class", "embedding")
        asking = lacking.select(spread(groups).alias("table"), each(partitions).alias("bucket"), *row(0))
        every = classes.select(each(groups).alias("table"), spread(partitions).alias("bucket"), *row(1))
        scanned = searched(asking.union(every).repartition(partitions, "table", "bucket"))
        near = near.join(lacking.select(F.col("class").alias("query")), "query", "left_anti").select("query", "found", "score", "n").union(
            nearest_classes(scanned).join(lacking.select(F.col("class").alias("query")), "query", "left_semi")
        )

    order = lambda *by: Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    members = classes.select(F.col("class").alias("found"), F.explode("ids").alias("vec_id"))
    answers = near.join(members, "found").withColumn("n", F.row_number().over(order("query"))).where(F.col("n") <= neighbours + 1)
    answers = answers.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("near"))
    asked = rows.where("is_query").join(classes.select("embedding", F.col("class").alias("query")), "embedding").select(F.col("vec_id").alias("query_id"), "query")
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, neighbours)
    return (
        asked.join(answers, "query").select("query_id", F.posexplode(others).alias("at", "x"))
        .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "x.vec_id", "x.score")
    )
