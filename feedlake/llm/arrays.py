"""Numpy views of Arrow text columns and hashes of their words.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return; the letters A to Z count as a to z. None of these
bytes is part of a longer UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.arange(256, dtype=np.uint64) + np.uint64(1)
LOWER[65:91] += np.uint64(32)
BASE = 0x9E3779B97F4A7C15
#: Bytes of text that are worked on at once. Worker processes keep the memory of their largest step, so it is small.
BLOCK = 1 << 18


def by_bytes(batches: Iterable[pa.RecordBatch], column: int, limit: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + limit, "right")))
            yield batch.slice(at, end - at)
            at = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text starts and the last one ends; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(4)
def powers(base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, modulo 2^64; ``size`` is a power of two."""
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = LOWER) -> np.ndarray:
    """64-bit hashes of byte spans with ascending starts and ends, from prefix sums of a polynomial."""
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = int(starts[at])
        end = max(at + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = int(ends[end - 1])
        size = 1 << max(16, (high - low).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * powers(BASE, size)[: high - low], out=sums[1:])
        a, b = starts[at:end] - low, ends[at:end] - low
        out[at:end] = mixed((sums[b] - sums[a]) * powers(pow(BASE, -1, 1 << 64), size)[a] + (b - a).astype(np.uint64))
        at = end
    return out


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the index of each text's first word (and their number)."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(SPACE[data], out=inside[1:-1])
    first = inside[1:-1] & ~inside[:-2]
    last = inside[1:-1] & ~inside[2:]
    filled = offsets[1:] > offsets[:-1]
    edge = offsets[:-1][filled]
    first[edge] = inside[1:-1][edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[1:-1][edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a text column, and the index of each text's first word (and their number)."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    return span_hashes(data, starts, ends), first
