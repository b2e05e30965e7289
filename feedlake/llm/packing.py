"""Packing documents into as few fixed-length token sequences as possible.

Pieces of equal length are interchangeable, so the packing problem is solved on
the number of pieces of each length: a table of at most ``capacity`` counts,
however large the corpus. Two steps solve it:

* Dominance reduction (Martello and Toth): if some piece together with at most
  one other fills a sequence at least as well as any other set that contains it,
  that sequence is fixed for good and the instance shrinks.
* Best fit, longest pieces first, on what remains.

The solution is a list of runs: so many pieces of one length go to consecutive
sequences at one offset. A distributed ranking by length then tells each piece
its place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm import bpe
from feedlake.operators.ranking import global_rank
from feedlake.session import staged


class Plan:
    """Runs of pieces: ``count`` pieces of ``size`` at ``offset`` in sequences from ``sequence`` on."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.capacity, self.left = capacity, {s: n for s, n in counts.items() if n}
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0
        self.fixed = self._reduce()
        self._best_fit()

    def _open(self, count: int) -> int:
        first, self.sequences = self.sequences, self.sequences + count
        return first

    def _take(self, size: int, count: int) -> None:
        self.left[size] -= count
        if not self.left[size]:
            del self.left[size]

    def _reduce(self) -> int:
        """Fix dominating sets until none is found; return the number of sequences fixed."""
        sizes, changed = sorted(self.left), True
        while changed:
            changed = False
            for size in sizes[::-1]:
                while size in self.left and (found := self._dominating(size, sizes)):
                    partner, count = found
                    first = self._open(count)
                    self.runs.append((size, count, first, 0))
                    self._take(size, count)
                    if partner:
                        self.runs.append((partner, count, first, size))
                        self._take(partner, count)
                    changed = True
                    sizes = [s for s in sizes if s in self.left]
        return self.sequences

    def _dominating(self, size: int, sizes: list[int]) -> tuple[int, int] | None:
        """The partner (0: none) that makes the best possible sequence with a piece of ``size``, and how often."""
        room = self.capacity - size
        spare = lambda s: self.left.get(s, 0) - (s == size)
        smallest: list[int] = []
        for s in sizes:
            smallest += [s] * min(3 - len(smallest), max(0, spare(s)))
            if len(smallest) == 3:
                break
        if not smallest or smallest[0] > room:
            return 0, self.left[size]
        at = bisect_left(sizes, room + 1) - 1
        while at >= 0 and spare(sizes[at]) <= 0:
            at -= 1
        partner = sizes[at]
        best = partner == room or len(smallest) < 2 or smallest[0] + smallest[1] > room
        if not best and (len(smallest) < 3 or sum(smallest) > room):  # only pairs could do better
            best = partner >= self._best_pair(room, sizes, spare)
        if not best:
            return None
        # In bulk only where it stays true: a full sequence, or no third piece fits.
        both = self.left[size] // 2 if partner == size else min(self.left[size], self.left[partner])
        return partner, both if partner == room else 1

    def _best_pair(self, room: int, sizes: list[int], spare) -> int:
        low, high, best = 0, len(sizes) - 1, 0
        while low <= high:
            total = sizes[low] + sizes[high]
            if total > room or spare(sizes[high]) <= 0:
                high -= 1
            elif spare(sizes[low]) <= 0 or low == high and spare(sizes[low]) < 2:
                low += 1
            else:
                best = max(best, total)
                low += 1
        return best

    def _best_fit(self) -> None:
        rooms: list[int] = []  # free room of open sequences, ascending
        open_: dict[int, list[tuple[int, int]]] = {}  # by free room: first sequence and count

        def put(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in open_:
                    insort(rooms, room)
                    open_[room] = []
                open_[room].append((first, count))

        for size in sorted(self.left, reverse=True):
            count = self.left[size]
            while count:
                at = bisect_left(rooms, size)
                if at < len(rooms):
                    room = rooms[at]
                    first, bins = open_[room].pop()
                    if not open_[room]:
                        del open_[room], rooms[at]
                else:
                    room = self.capacity
                    bins = -(-count // (room // size))
                    first = self._open(bins)
                each = room // size
                full = min(bins, count // each)
                for i in range(each if full else 0):
                    self.runs.append((size, full, first, self.capacity - room + i * size))
                put(room - each * size, first, full)
                count -= full * each
                if count and full < bins:  # the last pieces of this length share one sequence
                    for i in range(count):
                        self.runs.append((size, 1, first + full, self.capacity - room + i * size))
                    put(room - count * size, first + full, 1)
                    count, full = 0, full + 1
                put(room, first + full, bins - full)
        self.left = {}


def token_pieces(documents: DataFrame, capacity: int = 4096, end_id: int = 1, path: str | None = None) -> DataFrame:
    """The token pieces of each document: its ids and ``end_id``, cut only if longer than ``capacity``.

    A null or empty text is the end id alone.
    """
    path = path or bpe.default_path()
    end = np.uint32(end_id).tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = bpe.load(path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py()) + end
                for n, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, n, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return documents.selectExpr("cast(doc_id as long)", "text").mapInArrow(cut, schema)


def pack(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there.

    ``length`` must lie between 1 and ``capacity``; ``doc_id`` and ``piece`` only
    order pieces of equal length, so repeated rows are packed like any others.
    An empty table stays empty.
    """
    pieces = staged(pieces, "pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    runs = np.array(sorted(Plan(counts, capacity).runs), np.int64).reshape(-1, 4)
    starts = np.cumsum(runs[:, 1]) - runs[:, 1]
    shared = pieces.sparkSession.sparkContext.broadcast((starts, runs[:, 2], runs[:, 3]))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(ranks: pa.Array) -> pa.Array:
        starts, sequences, offsets = shared.value
        at = ranks.to_numpy(zero_copy_only=False) - 1
        run = np.searchsorted(starts, at, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequences[run] + at - starts[run]), pa.array(offsets[run])], ["sequence_id", "offset"])

    ranked = global_rank(pieces, [F.col(c) for c in ("length", "doc_id", "piece")], "_rank", kind="long")
    return ranked.withColumn("_place", place("_rank")).select(*pieces.columns, "_place.*")


def pack_documents(documents: DataFrame, capacity: int = 4096, path: str | None = None) -> DataFrame:
    """Encode whole documents and pack all their pieces."""
    return pack(token_pieces(documents, capacity, path=path), capacity)
