"""Removal of long repeated byte strings with a run-length compressed index.

A byte is removed if it is covered by a string of ``LENGTH`` bytes that also
starts anywhere else in the corpus. Such strings are found in three steps:

1. Every window of ``LENGTH`` bytes is assigned to its anchor, the ``GRAM``-byte
   string in it with the least hash. Equal windows have equal anchors, so only
   segments (runs of windows with one anchor) whose anchor occurs twice can hold
   a repeat. Equal segments are folded into one with a count; a folded segment
   is repeated in full.
2. Where different segments share an anchor, they are indexed together: suffixes are
   sorted, the Burrows-Wheeler transform is cut into runs of equal letters, and
   the match lengths with the neighbouring suffixes are kept for the ends of
   runs only. Streaming over the text gives all others, as a match that starts
   one byte later inside a run is one byte shorter.
3. The repeated windows of each segment are handed back to the documents that
   hold it, and their bytes are cut out.

The first two steps work on fixed-size tasks of many small segments. Copies of
a text, however many, are counted and never compared with each other. A passage
that stands in ever new surroundings gives one anchor more different segments
than a task can index. The windows of such an anchor are counted by their hashes
instead, which any number of tasks can share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import BASE, BLOCK, by_bytes, mixed, powers, span_hashes, text_bytes
from feedlake.session import staged

LENGTH = 200
GRAM = 40
#: Bytes of segments that are indexed together; at most twice as many. Ranks and places below 2^21 sort as single numbers.
INDEXED = 1 << 19
FIRST = 4
CODES = np.arange(1, 257, dtype=np.uint64)


def least_in_windows(values: np.ndarray, size: int) -> np.ndarray:
    """The minimum of every ``size`` neighbouring values."""
    count = len(values) - size + 1
    padded = np.full(-(-len(values) // size) * size, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, size)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(after[:count], before[size - 1 : size - 1 + count])


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of window starts with one anchor: first, end (exclusive), anchor hash and content hash."""
    found = []
    for low in range(0, max(0, len(data) - LENGTH + 1), BLOCK):
        part = data[low : low + BLOCK + LENGTH - 1]
        size = 1 << (len(part).bit_length())
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(CODES[part] * powers(BASE, size)[: len(part)], out=sums[1:])
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * powers(pow(BASE, -1, 1 << 64), size)[: len(part) - GRAM + 1])
        place = np.uint64((1 << 23) - 1)  # of equal hashes the first counts
        anchor = (least_in_windows(grams & ~place | np.arange(len(grams), dtype=np.uint64), LENGTH - GRAM + 1) & place).astype(np.int64)
        crossing = np.zeros(len(anchor) + 1, np.int64)  # windows that reach over a text's end
        ends = offsets[(offsets > low) & (offsets < low + len(part))] - low
        np.add.at(crossing, np.minimum(np.maximum(ends - LENGTH + 1, 0), len(anchor)), 1)
        np.add.at(crossing, np.minimum(ends, len(anchor)), -1)
        anchor[np.cumsum(crossing)[:-1] > 0] = -1
        first = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(first[1:], len(anchor))
        inside = anchor[first] >= 0
        first, end = first[inside], end[inside]
        found.append((first + low, end + low, grams[anchor[first]]))
    if not found:
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    first, end, keys = (np.concatenate(x) for x in zip(*found, strict=True))
    return first, end, keys, span_hashes(data, first, end + LENGTH - 1, CODES)


class RunLengthIndex:
    """Longest matches of every suffix of a text with another one, from samples at the ends of runs.

    ``text`` holds codes up to 511, and 0 at the end of each of its parts. Matches end with a part.
    """

    def __init__(self, text: np.ndarray) -> None:
        n, self.text = len(text), text
        letters = np.zeros(n, np.int64)
        near_end = np.zeros(n, np.int64)  # no two ends are equal: the number of an end within the first letters
        ends = np.flatnonzero(text == 0)
        inside = np.ones(n, bool)
        for k in range(FIRST):
            letter = np.roll(text, -k) * inside
            letters = letters << 9 | letter
            inside &= letter > 0
            near_end[ends - k] = np.arange(1, len(ends) + 1)
        self.levels, step = [], FIRST
        order, ranks = self._ranks(self._ranks(letters)[1], near_end)
        while True:
            self.levels.append((step, ranks))
            if ranks[order[-1]] == n - 1:
                break
            order, ranks = self._ranks(ranks, np.roll(ranks, -step))
            step *= 2
        before = text[order - 1]
        change = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1  # ends differ from each other
        self.runs = len(change) + 1
        # Suffixes at the start of a run with the one above, at the end of a run with the one below.
        above, below = order[change - 1], order[change]
        # A match only shrinks while streaming, so one that starts below LENGTH counts as none.
        step, ranks = max((level for level in self.levels if level[0] <= LENGTH), key=lambda level: level[0])
        long = np.flatnonzero(ranks[above] == ranks[below])
        shift = LENGTH - step
        long = long[ranks[(above[long] + shift) % n] == ranks[(below[long] + shift) % n]]
        lengths = np.zeros(len(change), np.int64)
        lengths[long] = self._common(above[long], below[long])
        self.matches = np.maximum(self._stream(below, lengths, order[:1]), self._stream(above, lengths, order[-1:]))

    @staticmethod
    def _ranks(first: np.ndarray, second: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The places in order of their numbers, and each place's rank; equal numbers have equal ranks."""
        n, bits = len(first), 21
        if n >> bits:
            keys = first if second is None else first << 32 | second
            order = np.argsort(keys)
            keys = keys[order]
        else:  # sorting plain numbers is several times faster than sorting places
            keys = np.sort((first if second is None else first << bits | second) << bits | np.arange(n))
            order = keys & (1 << bits) - 1
            keys >>= bits
        ranks = np.empty(n, np.int64)
        ranks[order] = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])])
        return order, ranks

    def _common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Common extensions of pairs of places, by halving steps over the ranks of equal strings."""
        n, total = len(self.text), np.zeros(len(one), np.int64)
        for step, ranks in [self.levels[-1], *self.levels[::-1]]:
            total += step * (ranks[(one + total) % n] == ranks[(other + total) % n])
        same = np.ones(len(one), bool)
        for _ in range(self.levels[0][0] - 1):
            same &= self.text[(one + total) % n] == self.text[(other + total) % n]
            total += same
        return total

    def _stream(self, places: np.ndarray, lengths: np.ndarray, alone: np.ndarray) -> np.ndarray:
        n = len(self.text)
        value, sampled = np.zeros(n, np.int64), np.zeros(n, bool)
        value[places], sampled[places] = lengths, True
        sampled[alone] = True  # the first and last suffix have a neighbour on one side only
        last = np.maximum.accumulate(np.where(sampled, np.arange(n), -1))
        return np.where(last >= 0, value[last] - (np.arange(n) - last), 0)


def repeated_starts(parts: list[bytes]) -> list[np.ndarray]:
    """For each of some different strings, where in them a window starts that occurs elsewhere in them."""
    joined = np.frombuffer(b"\0".join(parts) + b"\0", np.uint8).astype(np.int64) + 1
    ends = np.cumsum([len(p) + 1 for p in parts])
    joined[ends - 1] = 0
    matches = RunLengthIndex(joined).matches
    return [np.flatnonzero(matches[e - 1 - len(p) : e - LENGTH] >= LENGTH) for p, e in zip(parts, ends, strict=True)]


def runs_of(starts: np.ndarray) -> list[tuple[int, int]]:
    """Ascending numbers as runs: first and end (exclusive)."""
    if not len(starts):
        return []
    breaks = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + 1).tolist(), strict=True))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, 2):
        data, offsets = text_bytes(batch.column(2))
        first, end, keys, contents = segments(data, offsets)
        doc = np.searchsorted(offsets, first, "right") - 1
        columns = [batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc))]
        columns += [pa.array((x - offsets[doc]).astype(np.int32)) for x in (first, end)]
        columns += [pa.array(x.astype(np.int64)) for x in (keys, contents)]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "first", "end", "anchor", "content"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted segments of each text."""
    for batch in by_bytes(batches, 0):
        rows = []
        for text, wanted in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
            rows += [(w["anchor"], w["content"], text[w["first"] : w["end"] + LENGTH - 1]) for w in wanted]
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor", "content", "bytes"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The content hash of every window of the wanted segments of each text, and its place in the segment."""
    for batch in by_bytes(batches, 0):
        for text, wanted in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            data = np.frombuffer(text.cast(pa.binary()).as_py(), np.uint8)
            wanted.sort(key=lambda w: w["first"])
            first, counts = np.array([w["first"] for w in wanted]), np.array([w["end"] - w["first"] for w in wanted])
            segment = np.repeat(np.arange(len(wanted)), counts)
            place = np.arange(len(segment)) - (np.cumsum(counts) - counts)[segment]
            names = [np.array([w[name] for w in wanted], np.int64) for name in ("anchor", "content")]
            for at in range(0, len(segment), BLOCK):
                of, places = segment[at : at + BLOCK], place[at : at + BLOCK]
                start = first[of] + places
                columns = [pa.array(x[of]) for x in names] + [pa.array(places.astype(np.int32))]
                columns.append(pa.array(span_hashes(data, start, start + LENGTH, CODES).view(np.int64)))
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "place", "window"])


def _counted(windows: DataFrame) -> DataFrame:
    """The runs of windows of each segment that occur more than once in all ``windows``."""
    twice = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    places = F.col("places")
    firsts = F.filter(places, lambda p, i: (i == 0) | (F.get(places, i - 1) != p - 1))
    lasts = F.filter(places, lambda p, i: (i == F.size(places) - 1) | (F.get(places, i + 1) != p + 1))
    runs = F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), (b + 1).alias("end")))
    found = windows.join(twice, "window").groupBy("anchor", "content").agg(F.array_sort(F.collect_set("place")).alias("places"))
    return found.select("anchor", "content", runs.alias("runs"))


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of segments that come sorted by anchor."""
    kind = pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))

    def flush(rows):
        marks = [runs_of(s) for s in repeated_starts([r[2] for r in rows])]
        runs = pa.array([[{"first": a, "end": b} for a, b in m] for m in marks], kind)
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), runs], ["anchor", "content", "runs"])

    rows, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size >= INDEXED and row[0] != rows[-1][0]:
                yield flush(rows)
                rows, size = [], 0
            rows.append(row)
            size += len(row[2])
    if rows:
        yield flush(rows)


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in by_bytes(batches, 1):
        kept, removed, spans = [], [], []
        for text, runs in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
            out, at, count = [], 0, 0
            for run in sorted((r["first"], r["end"] + LENGTH - 1) for r in runs or []):
                if run[0] > at or not count:
                    out.append(text[at : run[0]])
                    count += 1
                at = max(at, run[1])
            out.append(text[at:])
            kept.append(b"".join(out))
            removed.append(len(text) - len(kept[-1]))
            spans.append(count)
        columns = [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame, indexed_bytes: int = INDEXED) -> DataFrame:
    """``doc_id``, the remaining bytes ``kept``, ``n_removed`` and ``n_spans`` of every document.

    Works on UTF-8 bytes, so a cut may fall inside a character. A null or empty
    text, and any text shorter than ``LENGTH`` bytes, is kept whole. Repeated rows
    are copies like any others. Anchors with more than ``indexed_bytes`` of different
    segments are not indexed, but their windows counted; the result is the same.
    """
    text = F.coalesce("text", F.lit(""))
    documents = documents.select(F.col("doc_id").cast("long"), F.hash(text).alias("text_hash"), text.alias("text"))
    spark = documents.sparkSession
    schema = "doc_id long, text_hash int, first int, end int, anchor long, content long"
    scanned = documents.mapInArrow(_scan, schema)  # hashed twice: that costs less than keeping all segments
    # Written first, so that the joins with it can split the rows of an anchor that is everywhere.
    twice = staged(scanned.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"), "anchors")
    shared = staged(scanned.join(twice, "anchor"), "shared-segments")

    place = F.struct("doc_id", "text_hash", "first", "end")
    folded = staged(shared.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at")), "folded-segments")
    size = F.sum((F.col("at.end") - F.col("at.first") + LENGTH - 1).cast("long"))
    mixed_anchors = folded.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds"), size.alias("size")).where("kinds > 1")

    def wanted(anchors: DataFrame) -> DataFrame:
        chosen = folded.join(anchors.select("anchor"), "anchor").select("anchor", "content", "at.*")
        return chosen.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("anchor", "content", "first", "end")).alias("wanted"))

    def texts(segments_of: DataFrame) -> DataFrame:
        return documents.join(segments_of, ["doc_id", "text_hash"]).select("text", "wanted")

    # Written first: mostly there are none, and Spark then sees that no document needs to be shuffled.
    crowded = staged(wanted(mixed_anchors.where(F.col("size") > indexed_bytes)), "crowded-segments")
    windows = staged(texts(crowded).mapInArrow(_windows, "anchor long, content long, place int, window long"), "windows")
    parts = texts(wanted(mixed_anchors.where(F.col("size") <= indexed_bytes))).mapInArrow(_cut, "anchor long, content long, bytes binary")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    indexed = parts.repartition(tasks, "anchor").sortWithinPartitions("anchor").mapInArrow(_index, "anchor long, content long, runs array<struct<first: int, end: int>>")

    single = indexed.where(F.size("runs") > 0).select("anchor", "content", "runs").union(_counted(windows))
    found = folded.join(single, ["anchor", "content"], "left").where("n > 1 or runs is not null").select(
        "anchor", "content", F.when(F.col("n") == 1, F.col("runs")).alias("runs")
    )
    found = staged(found, "repeated-segments")
    whole = F.array(F.struct(F.col("first").cast("int").alias("first"), F.col("end").cast("int").alias("end")))
    moved = F.transform("runs", lambda r: F.struct((r["first"] + F.col("first")).cast("int").alias("first"), (r["end"] + F.col("first")).cast("int").alias("end")))
    ranges = (
        shared.join(found, ["anchor", "content"]).select("doc_id", "text_hash", F.coalesce(moved, whole).alias("runs"))
        .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    )
    cut = documents.join(ranges, ["doc_id", "text_hash"], "left").select("doc_id", "text", "runs")
    return cut.mapInArrow(_remove, "doc_id long, kept binary, n_removed long, n_spans long")


def repeat_digests(documents: DataFrame) -> DataFrame:
    """What :func:`remove_repeats` leaves of every document, as counts and a digest."""
    return remove_repeats(documents).select(
        "doc_id", (F.octet_length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated strings cut from ``text`` and ``n_chars`` counted anew.

    Half characters at a cut are dropped. A document whose text is emptied by cuts is left out.
    """

    @F.arrow_udf("string")
    def readable(kept: pa.Array) -> pa.Array:
        return pa.array([None if b is None else b.decode("utf-8", "ignore") for b in kept.to_pylist()], pa.string())

    kept = remove_repeats(documents).where("n_removed > 0").dropDuplicates(["doc_id"]).select("doc_id", readable("kept").alias("_kept"))
    cut = documents.join(kept, "doc_id", "left").where("_kept is null or trim(_kept) != ''")
    cut = cut.withColumn("text", F.coalesce("_kept", "text"))
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(documents.columns)
