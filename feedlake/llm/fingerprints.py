"""Document fingerprints from prefix polynomial hashes.

Modular prefix arrays over a text's code points answer whether any two spans
are equal in constant time, and find the longest common extension of two places
by binary search. Two primes near 2^31 make a false match of one pair of spans
about 2^-62 likely. The arrays take some 40 bytes a character while one text is
worked on.

A fingerprint samples the hashes of all spans of ``SPAN`` characters: the hash
space is cut into ``PARTS`` equal parts, and 16 bits of the smallest hash in
each are kept. The share of parts in which two fingerprints agree estimates how
many of their spans two texts share, wherever these stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMES = (2147483647, 2147483629)
BASES = (1000003, 998244353)
SPAN = 24
PARTS = 64
EMPTY = "----"
MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(4)
def _powers(modulus: int, base: int, size: int) -> np.ndarray:
    """``base`` to the powers 0 to ``size`` - 1, ``size`` being a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        out = np.concatenate([out, out * np.uint64(pow(base, len(out), modulus)) % np.uint64(modulus)])
    return out


class PrefixHashes:
    """Prefix arrays of one text, for span equality and common extensions."""

    def __init__(self, text: str) -> None:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.length = len(codes)
        room = 1 << max(16, self.length.bit_length())
        self.prefix, self.back = [], []
        for modulus, base in zip(PRIMES, BASES, strict=True):
            p = np.uint64(modulus)
            sums = np.zeros(self.length + 1, np.uint64)
            np.cumsum(codes * _powers(modulus, base, room)[: self.length] % p, out=sums[1:])
            self.prefix.append(sums % p)
            self.back.append(_powers(modulus, pow(base, -1, modulus), room))

    def spans(self, starts: np.ndarray | slice, size: int) -> np.ndarray:
        """62-bit hashes of the spans of ``size`` characters from ``starts`` on; equal spans have equal hashes."""
        if isinstance(starts, slice):
            starts, ends = slice(0, self.length - size + 1), slice(size, self.length + 1)
        else:
            ends = starts + size
        out = np.uint64(0)
        for prefix, back, modulus in zip(self.prefix, self.back, PRIMES, strict=True):
            p = np.uint64(modulus)
            out = out << np.uint64(31) | (prefix[ends] + p - prefix[starts]) * back[starts] % p
        return out

    def equal(self, start: int, other: PrefixHashes, other_start: int, size: int) -> bool:
        """Whether two spans, of one text or of two, are equal."""
        if start + size > self.length or other_start + size > other.length:
            return False
        return bool(self.spans(np.array([start]), size)[0] == other.spans(np.array([other_start]), size)[0])

    def common_extension(self, start: int, other: PrefixHashes, other_start: int) -> int:
        """How many characters from the two places on are equal."""
        low, high = 0, min(self.length - start, other.length - other_start)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.equal(start, other, other_start, middle) else (low, middle - 1)
        return low

    def fingerprint(self) -> str:
        """The fingerprint; a text shorter than ``SPAN`` counts as one span, an empty text has no spans."""
        if not self.length:
            return EMPTY * PARTS
        hashes = self.spans(slice(None), min(SPAN, self.length)) * MIX
        hashes ^= hashes >> np.uint64(29)
        hashes *= MIX
        hashes.sort()
        bits = np.uint64(64 - (PARTS - 1).bit_length())
        parts = np.arange(PARTS, dtype=np.uint64)
        first = np.searchsorted(hashes, parts << bits)
        least = hashes[np.minimum(first, len(hashes) - 1)]
        found = (first < len(hashes)) & (least >> bits == parts)
        return "".join(f"{int(h) & 0xFFFF:04x}" if ok else EMPTY for h, ok in zip(least, found, strict=True))


def likeness(one: str, other: str) -> float:
    """The share of parts, filled in either fingerprint, that agree; 1 for two empty texts."""
    pairs = [(one[i : i + 4], other[i : i + 4]) for i in range(0, 4 * PARTS, 4)]
    filled = [a == b for a, b in pairs if (a, b) != (EMPTY, EMPTY)]
    return sum(filled) / len(filled) if filled else 1.0


def likeness_of(one: Column | str, other: Column | str) -> Column:
    """:func:`likeness` of two fingerprint columns; null where either is null."""

    @F.arrow_udf("double")
    def compare(ones: pa.Array, others: pa.Array) -> pa.Array:
        both = zip(ones.to_pylist(), others.to_pylist(), strict=True)
        return pa.array([None if a is None or b is None else likeness(a, b) for a, b in both], pa.float64())

    return compare(one, other)


def fingerprint_of(text: Column | str) -> Column:
    """The fingerprint of a text column; a null text counts as empty."""

    @F.arrow_udf("string")
    def make(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([PrefixHashes(t.as_py() or "").fingerprint() for t in batch], pa.string())

    return make(text)


def compare_versions(text: Column | str, edited: Column | str) -> Column:
    """Both fingerprints of a text and its edited version, their likeness, and the unchanged characters at the start.

    Gives a struct of ``fingerprint``, ``edited_fingerprint``, ``likeness`` and ``same_start``.
    Null texts count as empty.
    """

    @F.arrow_udf("struct<fingerprint: string, edited_fingerprint: string, likeness: double, same_start: long>")
    def make(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, versions in batches:
            rows = []
            for a, b in zip(texts, versions, strict=True):
                one, other = PrefixHashes(a.as_py() or ""), PrefixHashes(b.as_py() or "")
                prints = one.fingerprint(), other.fingerprint()
                rows.append((*prints, likeness(*prints), one.common_extension(0, other, 0)))
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            kinds = [pa.string(), pa.string(), pa.float64(), pa.int64()]
            names = ["fingerprint", "edited_fingerprint", "likeness", "same_start"]
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return make(text, edited)
