"""Groups of documents whose SimHash fingerprints differ in few bits.

A fingerprint has a bit for each bit of a shingle's hash, set if more than half
of the text's shingles set it. Two fingerprints are linked if at most ``DISTANCE``
bits differ, and linked fingerprints form a group.

Links are found on a grid. Each half of a fingerprint is cut into segments of two
bits, and the counts of set bits make it a point. The Manhattan distance of two
points is never more than the number of differing bits, and of two linked
fingerprints one half differs in at most two. So their points in that half are at
most two steps apart, and some grid cell is at most one step from both. Every
fingerprint is entered in the cells within one step, and those that meet in a
cell are compared bit by bit.

A cell with more than ``CROWD`` fingerprints, as a large family of edited copies
makes, isn't compared pair by pair. Its members are entered under all values
within two bits. Two fingerprints are linked exactly if they share such a
value, so a chain through its holders links them all, in linear work.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from feedlake.llm.near_duplicates import connected
from feedlake.session import staged

WORDS = 4
SEED = 42
DISTANCE = 4
CROWD = 2048
LINKS = 1 << 20
BLOCK = 1 << 16


def fingerprint(text: str | None) -> int:
    """The 64-bit fingerprint of a text; 0 without words. A text of fewer than four words is one shingle."""
    words = (text or "").encode().lower().split()  # of bytes, so only A-Z change and only ASCII white space splits
    counts, total = np.zeros(64, np.int64), max(len(words) - WORDS + 1, min(len(words), 1))
    for at in range(0, total, BLOCK):
        part = words[at : at + BLOCK + WORDS - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(WORDS)), strict=False)) if len(words) >= WORDS else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.uint64)[0])


@F.arrow_udf(T.LongType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array(np.array([fingerprint(t.as_py()) for t in texts], np.uint64).view(np.int64))


def cells(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The grid cells within one step of both halves of each fingerprint, and the index of its fingerprint for each."""
    found, owners = [], []
    every = np.arange(len(prints))
    for half in (0, 1):
        bits = prints >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)
        point = bits - (bits >> np.uint64(1) & np.uint64(0x55555555))  # each pair of bits now holds its count
        point |= np.uint64(half << 32)
        found.append(point)
        owners.append(every)
        for segment in range(16):
            step = np.uint64(1 << 2 * segment)
            count = point >> np.uint64(2 * segment) & np.uint64(3)
            for able, moved in ((count < 2, point + step), (count > 0, point - step)):
                found.append(moved[able])
                owners.append(every[able])
    return np.concatenate(found), np.concatenate(owners)


def spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same values: each value with the least one it is linked to."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    low, high = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[low], label[high])
        after = label.copy()
        for side in (low, high):
            np.minimum.at(after, side, least)
            np.minimum.at(after, label[side], least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return nodes[moved], nodes[label[moved]]


def near_in_cells(cell: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each cell, given in the order of cells."""
    a, b, held = [prints[:0]], [prints[:0]], 0
    first, apart = np.arange(len(cell)), 1
    while True:
        first = first[first + apart < len(cell)]
        first = first[cell[first] == cell[first + apart]]
        if not len(first):
            return spanning(np.concatenate(a), np.concatenate(b))
        near = first[np.bitwise_count(prints[first] ^ prints[first + apart]) <= distance]
        a.append(prints[near])
        b.append(prints[near + apart])
        held += len(near)
        if held > LINKS:
            least = spanning(np.concatenate(a), np.concatenate(b))
            a, b, held = [least[0]], [least[1]], 0
        apart += 1


def compare_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` from rows ``cell``, ``print`` in the order of cells; a crowded cell gives its members and no ``b``."""

    def rows(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        b = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), b], ["a", "b"])

    crowded, cell, prints = None, np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        cell = np.concatenate([cell, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        if crowded is not None:
            more = int(np.searchsorted(cell, crowded, "right"))
            yield rows(prints[:more], None)
            cell, prints = cell[more:], prints[more:]
        if not len(cell):
            continue
        starts = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
        sizes = np.diff(np.append(starts, len(cell)))
        sizes_of_rows = np.repeat(sizes, sizes)
        done = np.arange(len(cell)) < starts[-1]  # the last cell may go on in the next batch
        if (sizes_of_rows > CROWD).any():
            yield rows(prints[sizes_of_rows > CROWD], None)
        crowded = cell[-1] if sizes[-1] > CROWD else None
        ready = done & (sizes_of_rows <= CROWD)
        yield rows(*near_in_cells(cell[ready], prints[ready]))
        kept = ~done & (sizes_of_rows <= CROWD)
        cell, prints = cell[kept], prints[kept]
    yield rows(*near_in_cells(cell, prints))


def _crowd_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all near fingerprints, from the values within two bits of each."""
    bits = [0, *(1 << i for i in range(64)), *(1 << i | 1 << j for i, j in combinations(range(64), 2))]
    masks = np.array(bits, np.uint64)

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            for at in range(0, len(found), 256):
                part = found[at : at + 256]
                values = (part[:, None] ^ masks).ravel().view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.repeat(part, len(masks)).view(np.int64))], ["value", "a"])

    holders = prints.mapInArrow(around, "value long, a long")
    before = F.lag("a").over(Window.partitionBy("value").orderBy("a"))
    return holders.select("a", before.alias("b")).where("b is not null").distinct()


def linked(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the same fingerprints as all links do. ``prints`` has distinct values ``print``."""

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy().view(np.uint64)
            cell, owner = cells(found)
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(found[owner].view(np.int64))], ["cell", "print"])

    entered = prints.select("print").mapInArrow(enter, "cell long, print long")
    links = staged(entered.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare_cells, "a long, b long"), "cell-links")
    crowd = staged(links.where("b is null").select("a").distinct(), "crowded")
    links = links.where("b is not null").distinct()
    return links if crowd.isEmpty() else links.union(_crowd_links(crowd))


def simhash_groups(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the least id of the document's group.

    Null and empty texts have fingerprint 0 and are linked like any others.
    Repeated rows each stay and share a group. A row without an id gets the group
    of its text; a group without any id has none. Other columns are left out.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _fingerprints("text").alias("print"))
    rows = staged(rows, "fingerprints")
    prints = staged(rows.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected(linked(prints)).select(F.col("doc_id").alias("print"), "group")
    prints = prints.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    least = prints.groupBy("group").agg(F.min("first").alias("component_id"))
    members = staged(prints.select("print", "group").join(least, "group").select("print", "component_id"), "fingerprint-groups")
    return rows.join(members, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
