"""Near-duplicate groups by consistent weighted sampling.

A document is a weighted set of shingles of five words: the weight is the
shingle's count times its inverse document frequency, so what few documents share counts most.
Every shingle is counted. Documents are dealt into blocks; each block hands its
distinct shingles to the tasks that count them and gets their frequencies back,
so no table of all shingles is ever in one place.

Improved consistent weighted sampling draws ``BANDS * ROWS`` samples from each
set, such that two sets agree in one with the probability of their weighted
Jaccard similarity. Documents that agree in a whole band, or in two neighbouring
ones, are candidates. In each such bucket all members are compared with one
only, the member that shares the most buckets with others (the original in a
group of edited copies), so a bucket of any size makes as many pairs as it has
members. Pairs are verified by their exact weighted Jaccard similarity, and
linked documents form a group. In buckets that still hold several groups, all
members are then compared with each other, so no similar pair that shares a
bucket is missed. Large buckets are cut into blocks, and each task compares two of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import by_bytes, mixed, word_hashes
from feedlake.session import staged

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 4
#: Bytes of text whose shingles are handed over together, and whose number of shingles is counted at once.
BLOCK_BYTES, PART_BYTES = 1 << 22, 1 << 22
DRAWS = 1 << 16
#: Shingles of a block of documents that are compared with each other. Each document counts as ``LEAST`` more.
COMPARED, LEAST = 1 << 17, 128


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: the text's number, the 52-bit hash and the count, in that order.

    A text of fewer than five words has one shingle, an empty text none.
    """
    hashes, first = word_hashes(texts)
    count = np.diff(first)
    sizes = np.where(count >= WORDS, count - WORDS + 1, np.minimum(count, 1))
    doc = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[:-1][doc]
    end = first[1:][doc]
    out = np.zeros(len(doc), np.uint64)
    for k in range(WORDS):
        inside = at + k < end
        out[inside] = mixed(out[inside] * np.uint64(31) + hashes[at[inside] + k])
    # Texts come in slices of fewer than 4096, so number and hash fit one sortable value.
    found, counts = np.unique(doc.astype(np.uint64) << np.uint64(52) | out >> np.uint64(12), return_counts=True)
    return (found >> np.uint64(52)).astype(np.int64), found & np.uint64((1 << 52) - 1), counts


def _slices(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, column):
        for at in range(0, batch.num_rows, 4095):
            yield batch.slice(at, 4095)


def block_shingles(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of some texts, ascending, each one's number of texts, and where each text's shingles stand among them."""
    batch = pa.record_batch([texts.combine_chunks()], ["text"])
    found = np.concatenate([shingles(part.column(0))[1] for part in _slices([batch], 0)])
    distinct, at, counts = np.unique(found, return_inverse=True, return_counts=True)
    return distinct, at, counts


def packed(ascending: np.ndarray) -> bytes:
    """Ascending numbers as their steps, byte by byte of all steps, which compresses to about half."""
    return np.diff(ascending, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel(), dtype=np.uint64)


def document_frequencies(blocks: DataFrame, parts: int) -> DataFrame:
    """In how many documents of all blocks the shingles of each ``block`` occur.

    The shingles are counted in ``parts`` ranges of their hashes. Rows are ``block``, ``part`` and ``n``, the packed
    32-bit counts of the block's distinct shingles in that range, ascending by hash."""
    bounds = np.array([(i << 52) // parts for i in range(parts + 1)], np.uint64)

    def split(table: pa.Table) -> pa.Table:
        found, _, counts = block_shingles(table["text"])
        cut = np.searchsorted(found, bounds)
        filled = np.flatnonzero(np.diff(cut))
        ranges = [slice(cut[i], cut[i + 1]) for i in filled]
        return pa.table({
            "block": pa.array(np.full(len(filled), table["block"][0].as_py())), "part": pa.array(filled),
            "s": pa.array([packed(found[r]) for r in ranges], pa.binary()),
            "n": pa.array([counts[r].astype(np.uint32).tobytes() for r in ranges], pa.binary()),
        })

    def count(table: pa.Table) -> pa.Table:
        found = [unpacked(s.as_py()) for s in table["s"]]
        own = np.concatenate([np.frombuffer(n.as_py(), np.uint32) for n in table["n"]])
        slot = np.unique(np.concatenate(found), return_inverse=True)[1]
        total = np.bincount(slot, own).astype(np.uint32)[slot]
        each = np.split(total, np.cumsum([len(f) for f in found])[:-1])
        return pa.table({"block": table["block"], "part": table["part"], "n": pa.array([n.tobytes() for n in each], pa.binary())})

    ranges = blocks.groupBy("block").applyInArrow(split, "block long, part long, s binary, n binary")
    return ranges.groupBy("part").applyInArrow(count, "block long, part long, n binary")


def weights_of(counts: np.ndarray, n: np.ndarray, total: int) -> np.ndarray:
    """TF-IDF weights of shingles that occur ``counts`` times in a text and in ``n`` of ``total`` documents.

    The inverse document frequency is the usual smoothed one, 1 + ln((1 + total) / (1 + n)), as a share of that of
    a shingle in one document only. So it never vanishes, and the only copies in a small table still resemble each other."""
    rarity = (1 + np.log((1 + total) / (1.0 + n))) / (1 + np.log((1 + total) / 2))
    return (counts * rarity).astype(np.float32)


@lru_cache(1)
def _draws() -> tuple[np.ndarray, ...]:
    """Draws from the two distributions of the sampling, from which every shingle picks its own by its hash."""
    random = np.random.default_rng(11)
    return random.gamma(2, 1, DRAWS).astype(np.float32), np.log(random.gamma(2, 1, DRAWS)).astype(np.float32)


def samples(doc: np.ndarray, found: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """Each text's least sampling values, which agree where two texts draw the same shingle at the same level."""
    r_of, log_c_of = _draws()
    seeds = mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full((n, BANDS * ROWS), np.inf, np.float32)
    for at in range(0, len(doc), 1 << 12):
        part = slice(at, at + (1 << 12))
        bits = found[part][:, None] * seeds
        bits ^= bits >> np.uint64(32)
        bits *= np.uint64(0xD6E8FEB86659FD93)
        bits ^= bits >> np.uint64(32)
        r, log_c = r_of[bits & np.uint64(DRAWS - 1)], log_c_of[bits >> np.uint64(16) & np.uint64(DRAWS - 1)]
        beta = (bits >> np.uint64(32)).astype(np.float32) * np.float32(2**-32)
        values = log_c + r * (beta - 1)  # at weight 1
        other = np.flatnonzero(weights[part] != 1)
        if len(other):
            level = np.floor(np.log(weights[part][other])[:, None] / r[other] + beta[other])
            values[other] = log_c[other] - r[other] * (level - beta[other] + 1)
        owners, first = np.unique(doc[part], return_index=True)
        out[owners] = np.minimum(out[owners], np.minimum.reduceat(values, first))
    return out


def _candidates(documents: DataFrame) -> tuple[DataFrame, int]:
    """Rows ``doc_id``, ``copy`` (digest of the text), ``bands`` and ``n``, and the number of documents.

    ``n`` holds the document frequencies of the text's shingles as packed 32-bit numbers."""
    total, size = documents.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()

    def sign(texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        every = np.concatenate([np.zeros(0, np.uint32), *(np.frombuffer(n.as_py(), np.uint32) for n in frequencies.sort_by("part")["n"])])
        every, at = every[block_shingles(texts["text"])[1]], 0
        rows = []
        for part in _slices(texts.combine_chunks().to_batches(), texts.column_names.index("text")):
            doc, found, counts = shingles(part["text"])
            n, at = every[at : at + len(found)], at + len(found)
            signature = samples(doc, found, weights_of(counts, n, total), part.num_rows)
            bits = np.ascontiguousarray(signature).view(np.uint32).astype(np.uint64).reshape(-1, BANDS, ROWS)
            keys = np.zeros(bits.shape[:2], np.uint64)
            for k in range(ROWS):
                keys = mixed(keys * np.uint64(31) + bits[:, :, k])
            keys = np.hstack([keys, mixed(keys ^ np.roll(keys, 1, 1) * np.uint64(3))])
            keys = mixed(keys + np.arange(2 * BANDS, dtype=np.uint64)).astype(np.int64)
            filled = np.isfinite(signature[:, 0])
            bands = pa.ListArray.from_arrays(np.arange(part.num_rows + 1, dtype=np.int32) * 2 * BANDS, keys.ravel())
            bands = bands.take(pa.array(np.where(filled, np.arange(part.num_rows), -1), mask=~filled))
            cut = np.searchsorted(doc, np.arange(part.num_rows + 1))
            of_text = pa.array([n[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:], strict=True)], pa.binary())
            rows.append(pa.record_batch([part["doc_id"], part["copy"], bands, of_text], ["doc_id", "copy", "bands", "n"]))
        return pa.Table.from_batches(rows)

    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    blocks = documents.select(block, "doc_id", _copy(), "text")
    frequencies = document_frequencies(blocks, size // PART_BYTES + 1)
    both = blocks.groupBy("block").cogroup(frequencies.groupBy("block"))
    return both.applyInArrow(sign, "doc_id long, copy string, bands array<long>, n binary"), total


def _copy() -> Column:
    return F.md5(F.col("text").cast("binary")).alias("copy")


def _profiles(ids: DataFrame, documents: DataFrame, signed: DataFrame, total: int) -> DataFrame:
    """``doc_id`` and the packed shingles ``s`` and weights ``w`` of the documents with the given ids."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches, 1):
            doc, found, counts = shingles(part.column(1))
            weights = weights_of(counts, np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32), total)
            cut = np.searchsorted(doc, np.arange(part.num_rows + 1))
            packed = [[x[i:j].tobytes() for i, j in zip(cut[:-1], cut[1:], strict=True)] for x in (found, weights)]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(p, pa.binary()) for p in packed)], ["doc_id", "s", "w"])

    ids = ids.distinct()
    known = signed.join(ids, "doc_id", "left_semi").select("doc_id", "copy", "n").dropDuplicates(["doc_id", "copy"])
    chosen = documents.join(ids, "doc_id", "left_semi").select("doc_id", _copy(), "text").join(known, ["doc_id", "copy"])
    return staged(chosen.select("doc_id", "text", "n").mapInArrow(profile, "doc_id long, s binary, w binary"), "profiles")


def _similar(pairs: DataFrame, profiles_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """The pairs ``a``, ``b`` of documents whose weighted Jaccard similarity reaches ``similarity``."""

    @F.arrow_udf("double")
    def jaccard(s1: pa.Array, w1: pa.Array, s2: pa.Array, w2: pa.Array) -> pa.Array:
        out = []
        for a, u, b, v in zip(s1, w1, s2, w2, strict=True):
            a, b = (np.frombuffer(x.as_py(), np.uint64) for x in (a, b))
            u, v = (np.frombuffer(x.as_py(), np.float32).astype(float) for x in (u, v))
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            shared = np.minimum(u[i], v[j]).sum()
            out.append(shared / max(u.sum() + v.sum() - shared, 1e-9))
        return pa.array(out, pa.float64())

    profiles = profiles_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    sides = [profiles.toDF(x, f"s_{x}", f"w_{x}") for x in ("a", "b")]
    both = pairs.join(sides[0], "a").join(sides[1], "b")
    return both.where(jaccard("s_a", "w_a", "s_b", "w_b") >= similarity).select("a", "b")


def shared_weights(found: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """For each two of some documents, the smaller weights of their common shingles, summed."""
    n = len(found)
    doc = np.repeat(np.arange(n), [len(f) for f in found])
    shingle, weight = np.concatenate(found), np.concatenate(weights).astype(float)
    order = np.lexsort((weight, shingle))
    doc, shingle, weight = doc[order], shingle[order], weight[order]
    # Each different weight of a shingle is a level above the next smaller one. Two documents share the levels they both reach.
    start = np.concatenate([[True], shingle[1:] != shingle[:-1]])
    rises = start | np.concatenate([[True], weight[1:] != weight[:-1]])
    level = np.cumsum(rises) - 1
    lowest = level[start][np.cumsum(start) - 1]
    height = weight[rises] - np.where(start, 0, np.roll(weight, 1))[rises]
    reached = level - lowest + 1
    doc = np.repeat(doc, reached)
    level = np.arange(len(doc)) - np.repeat(np.cumsum(reached) - reached, reached) + np.repeat(lowest, reached)
    met = np.bincount(level, minlength=len(height)) > 1
    doc, level, height = doc[met[level]], (np.cumsum(met) - 1)[level[met[level]]], height[met]
    order = np.argsort(level, kind="stable")
    doc, level = doc[order], level[order]
    total = np.zeros((n, n))
    for low in range(0, len(height), 2048):
        a, b = np.searchsorted(level, [low, low + 2048])
        reach = np.zeros((n, min(2048, len(height) - low)))
        reach[doc[a:b], level[a:b] - low] = 1
        total += reach * height[low : low + 2048] @ reach.T
    return total


def _similar_in_buckets(members: DataFrame, profiles_of: Callable[[DataFrame], DataFrame], similarity: float) -> DataFrame:
    """Similar pairs ``a``, ``b`` that link the groups of each bucket, from a comparison of all its members."""

    def compare(table: pa.Table) -> pa.Table:
        doc, group = table["doc"].to_numpy(), table["group"].to_numpy()
        a = b = np.zeros(0, np.int64)
        if (group != group[0]).any():
            found, weights = ([np.frombuffer(x, kind) for x in table[name].to_pylist()] for name, kind in (("s", np.uint64), ("w", np.float32)))
            whole = np.array([w.sum(dtype=float) for w in weights])
            shared = shared_weights(found, weights)
            near = shared >= similarity * np.maximum(whole[:, None] + whole - shared, 1e-9)
            a, b = np.nonzero(near & (group[:, None] < group))
            # One link is enough for two groups.
            once = np.unique(np.stack([group[a], group[b]]), axis=1, return_index=True)[1]
            a, b = doc[a[once]], doc[b[once]]
        return pa.table([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    profiles = profiles_of(members.select(F.col("doc").alias("doc_id"))).withColumnRenamed("doc_id", "doc")
    sizes = profiles.select("doc", (F.octet_length("s") / 8 + LEAST).alias("size"))
    blocks = members.join(sizes, "doc").groupBy("bucket").agg(F.ceil(F.sum("size") / COMPARED).alias("blocks"))
    own = F.pmod(F.xxhash64("doc"), "blocks").alias("own")
    dealt = members.join(blocks, "bucket").select("bucket", "doc", "group", own, F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
    dealt = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc", "group")
    return dealt.join(profiles, "doc").groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long")


def connected(pairs: DataFrame) -> DataFrame:
    """``doc_id`` and ``group``, the least id it is linked to through any number of pairs ``a``, ``b``.

    Each round ties every node to the least one in its neighbourhood, which
    at least halves the distances, until each group is a star.
    """
    edges = staged(pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        rest = least.where("m < a").select("a", F.col("m").alias("b"))
        stars = larger.union(rest).where("a != b").distinct()
        # Then every node hands its other smaller neighbours to the least of them.
        least = stars.groupBy("a").agg(F.min("b").alias("m"))
        passed = stars.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(passed.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("group"))
        before = state


def _middles(members: DataFrame) -> DataFrame:
    """``bucket``, ``b`` and ``other``: the best connected member of each bucket's smallest group, and that group."""
    least = F.min(F.struct((-F.col("shared")).alias("shared"), "doc")).alias("m")
    groups = members.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("n"), least)
    middle = groups.groupBy("bucket").agg(F.min(F.struct("n", "m", "group")).alias("s"))
    return middle.select("bucket", F.col("s.m.doc").alias("b"), F.col("s.group").alias("other"))


def near_duplicate_groups(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``, the least id of its group of near duplicates, for every document.

    Equal texts are one group, and so are all empty or null ones. ``doc_id``
    must be unique for a row to be told apart; repeated rows fall into one group.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    candidates, total = _candidates(documents)
    signed = staged(candidates, "signatures")
    profiles_of = partial(_profiles, documents=documents, signed=signed, total=total)
    firsts = signed.groupBy("copy").agg(F.min("doc_id").alias("first"), F.first("bands").alias("bands"))

    members = firsts.select(F.col("first").alias("doc"), F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = staged(members.join(sizes, "bucket"), "buckets")
    shared = members.groupBy("doc").agg(F.sum("n").alias("shared"))
    members = staged(members.join(shared, "doc").select("bucket", "doc", "shared", F.col("doc").alias("group")), "members")
    met = members.join(_middles(members), "bucket").where("doc != b")
    links = staged(_similar(staged(met.select(F.col("doc").alias("a"), "b").distinct(), "pairs"), profiles_of, similarity), "similar")
    groups = connected(links)

    # A middle has met all others, so its bucket can do without it. Of buckets with the same members one is enough.
    rest = met.select("bucket", "doc").join(groups.withColumnRenamed("doc_id", "doc"), "doc", "left")
    rest = staged(rest.withColumn("group", F.coalesce("group", "doc")), "rest")
    several = rest.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("doc")).alias("one"), F.bit_xor(F.xxhash64("doc", F.lit(1))).alias("two"),
    ).where("low < high")
    several = several.groupBy("n", "one", "two").agg(F.min("bucket").alias("bucket"))
    open_members = staged(rest.join(several.select("bucket"), "bucket", "left_semi"), "open-members")
    if not open_members.isEmpty():
        groups = connected(links.union(_similar_in_buckets(open_members, profiles_of, similarity)).union(groups))

    groups = groups.withColumnRenamed("doc_id", "first")
    classes = firsts.select("copy", "first").join(groups, "first", "left").select("copy", F.coalesce("group", "first").alias("class_id"))
    return signed.select("doc_id", "copy").join(staged(classes, "classes"), "copy").select("doc_id", "class_id")
