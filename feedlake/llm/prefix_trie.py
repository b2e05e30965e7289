"""The trie of conversations that begin with the same turns, with totals for every node.

The trie is built by halving, as in a van Emde Boas layout. Sequences are cut at
half of the greatest depth. What stands above the cut names the prefix that the
part below hangs from, and both parts are cut again in the same way, all at
once, until every part is one turn deep. So a trie of depth n takes log n steps.

Totals are grafted upward in the reverse order. Tries of one level are put
together in pairs, then pairs of pairs: the totals of each lower trie's top go
to all nodes above it in the upper trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.session import staged


def sequences(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, the digests ``turns`` of its turns in order, and the ``sizes`` of their texts in bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    # A turn without a number comes first; turns with the same number are put in the order of their digests.
    row = F.struct(
        F.col("turn").isNotNull().alias("placed"), F.col("turn").alias("turn"),
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
        F.octet_length(text).cast("long").alias("size"),
    )
    found = turns.select(F.col("conv_id").cast("long").alias("conv_id"), row.alias("row"))
    if ids is not None:
        found = found.unionByName(ids.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    rows = found.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", F.col("rows.digest").alias("turns"), F.col("rows.size").alias("sizes"))


def named_prefixes(rows: DataFrame, deepest: int) -> DataFrame:
    """``rows`` with ``names``, one for each prefix of its ``turns``, the empty one first.

    Equal prefixes have equal names, in any row. No row has more than ``deepest`` turns."""
    rows = rows.withColumn("names", F.transform(F.sequence(F.lit(0), F.size("turns")), lambda _: F.lit("")))
    half = 1 << max(deepest, 1).bit_length() - 1
    while half:
        rows = _cut(rows, half)
        half //= 2
    return rows


def _cut(rows: DataFrame, half: int) -> DataFrame:
    """Cut all parts of ``2 * half`` turns in the middle: names below a cut take in what stands above it."""
    whole = F.floor((F.size("turns") + half) / (2 * half)).cast("int")  # upper halves that reach the cut

    def digest(part: Column) -> Column:
        return F.md5(F.array_join(F.slice("turns", part * (2 * half) + 1, half), ""))

    def hang(name: Column, depth: Column) -> Column:
        above = F.get("upper", F.floor(depth / (2 * half)).cast("int"))
        return F.when(depth.bitwiseAND(F.lit(half)) != 0, F.md5(F.concat(name, above))).otherwise(name)

    rows = rows.withColumn("upper", F.transform(F.slice(F.sequence(F.lit(0), F.size("turns")), F.lit(1), whole), digest))
    return rows.withColumn("names", F.transform("names", hang)).drop("upper")


def grafted(nodes: DataFrame, paths: DataFrame, deepest: int, totals: list[str]) -> DataFrame:
    """``name`` and the ``totals`` columns of ``nodes``, each summed over the node's subtree.

    ``paths`` has the ``names`` on the way to the node for the conversation ``conv_id`` that stands for it."""
    nodes = nodes.select("name", "conv_id", "depth", *totals)
    height = 1
    while height <= deepest:
        tops = nodes.where(F.col("depth") % (2 * height) == height)
        above = F.explode(F.slice("names", F.col("depth") - height + 1, F.lit(height))).alias("name")
        passed = tops.join(paths.select("conv_id", "names"), "conv_id").select(above, *totals)
        passed = passed.groupBy("name").agg(*(F.sum(c).alias(f"more_{c}") for c in totals))
        sums = [(F.col(c) + F.coalesce(f"more_{c}", F.lit(0))).alias(c) for c in totals]
        nodes = staged(nodes.join(passed, "name", "left").select("name", "conv_id", "depth", *sums), "trie-totals")
        height *= 2
    return nodes.select("name", *totals)


def id_digests(ends: DataFrame) -> DataFrame:
    """``name`` and ``ends_sha256``: the SHA-256 of its ascending ``conv_id``, joined by commas.

    The ids of a name pass through its task in order and are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, ids = batch.column(0), batch.column(1).to_numpy()
            codes = names.dictionary_encode().indices.to_numpy()
            starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else []
            done = []
            for start, end in zip(starts, [*starts[1:], len(codes)], strict=True):
                name = names[int(start)].as_py()
                said = ",".join(map(str, ids[start:end].tolist()))
                if name == current:
                    state.update(f",{said}".encode())
                    continue
                if state:
                    done.append((current, state.hexdigest()))
                current, state = name, hashlib.sha256(said.encode())
            yield pa.RecordBatch.from_pylist([dict(name=n, ends_sha256=d) for n, d in done], kind)
        if state:
            yield pa.RecordBatch.from_pylist([dict(name=current, ends_sha256=state.hexdigest())], kind)

    kind = pa.schema([("name", pa.string()), ("ends_sha256", pa.string())])
    ordered = ends.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return ordered.mapInArrow(digest, "name string, ends_sha256 string")


def prefix_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ids`` may name
    conversations without turns. A node is named by its smallest member. A null role or
    text is empty, turns without a number come first, and repeated rows are further turns. Rows without
    a ``conv_id`` belong to no conversation. Without conversations there is no node.

    ``saved_tokens`` sums over the subtree the bytes of text that the members after a
    node's first one need not repeat; ``ends_sha256`` is a digest of the members that end there.
    """
    rows = staged(sequences(turns, ids), "turn-digests")
    deepest = rows.agg(F.max(F.size("turns"))).first()[0] or 0
    paths = staged(named_prefixes(rows, deepest).select("conv_id", "names", "sizes"), "trie-paths")

    steps = paths.select("conv_id", "names", "sizes", F.posexplode("names").alias("depth", "name"))
    steps = steps.select(
        "conv_id", "depth", "name", F.when(F.col("depth") > 0, F.get("names", F.col("depth") - 1)).alias("parent"),
        F.when(F.col("depth") > 0, F.get("sizes", F.col("depth") - 1)).otherwise(0).alias("size"),
    )
    nodes = steps.groupBy("name").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.min("size").alias("size"), F.count(F.lit(1)).alias("n_convs"),
    )
    nodes = staged(nodes, "trie-nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("name")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = staged(nodes.withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("size"),
    }), "trie-leaves")

    totals = grafted(nodes, paths, deepest, ["n_leaves", "saved_tokens"])
    ends = id_digests(paths.select("conv_id", F.element_at("names", -1).alias("name")))
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    whole = nodes.drop("n_leaves", "saved_tokens").join(totals, "name").join(ends, "name", "left").join(parents, "parent", "left")
    return whole.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
    )
