"""Byte-pair encoding by backtracking over longest matches, and table decoding.

An Aho-Corasick automaton finds the longest token that starts at each place of
a word. Tokens are then taken greedily; two neighbours may stand together only
if merging would have left them apart, which a memoised pair table answers.
Where no token fits, the last one is given back and a shorter one tried, and
the place is marked so that it is never tried again. The result equals merging
pairs by rank, in time linear in the word.

Works on tokenizer files whose text is composed (NFC), lower-cased and split
into words that carry an end mark. Null texts are encoded as empty ones; an
empty text has no ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

END_MARK = "</w>"
#: Added to a word's last byte, so that a marked end is a single character for the automaton.
LAST = 256
#: Encoded pieces that one Python process remembers, besides as many older ones.
REMEMBERED = 400_000
#: Longer pieces are rare and would take too much memory, so they are encoded each time.
REMEMBERED_LETTERS = 64
#: ASCII separators that str.split treats as space but the tokenizer's pattern does not.
SEPARATORS = regex.compile("[\x1c-\x1f]")
WHITE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def byte_symbols() -> list[str]:
    """The visible character for each byte: itself if printable, else the next one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of one tokenizer file."""

    def __init__(self, spec: dict) -> None:
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern).findall
        self.byte_of = {c: chr(b) for b, c in enumerate(byte_symbols())}
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.added = added
        self.added_split = regex.compile("(" + "|".join(map(regex.escape, added)) + ")").split

        # Tokens are numbered by the time at which merging makes them, single symbols first.
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        made = {a + b for a, b in pairs}
        single = [t for t in vocab if t not in made]
        number = {t: n for n, t in enumerate(single)}
        self.first_merge = len(single)
        self.left, self.right = [-1] * len(single), [-1] * len(single)
        self.joined: dict[tuple[int, int], int] = {}
        for a, b in pairs:
            n = number.setdefault(a + b, len(number))
            if n == len(self.left):
                self.left.append(number[a])
                self.right.append(number[b])
            self.joined[number[a], number[b]] = n
        self.ids = [np.uint32(vocab[t]).tobytes() for t in number]
        keys = [self._key(t) for t in number]
        self.size = [len(k) for k in keys]
        place = {k: n for n, k in enumerate(keys)}
        self.shorter = [next((place[k[:i]] for i in range(len(k) - 1, 0, -1) if k[:i] in place), -1) for k in keys]
        self.automaton = ahocorasick.Automaton()
        for k, n in place.items():
            self.automaton.add_word(k, n)
        self.automaton.make_automaton()
        self.fitting = _Remembered(self._fitting)
        self.pieces = _Remembered(self._encode_piece)

        # Offset table for decoding: each token's text and the blank after it lie end to end.
        texts = {i: t for t, i in vocab.items()} | {i: t for t, i in added.items()}
        parts = [(texts.get(i, "") + " ").encode() for i in range(max(texts) + 1)]
        self.blob = np.frombuffer(b"".join(parts), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def _key(self, token: str) -> str:
        marked = token.endswith(END_MARK) and token != END_MARK
        key = "".join(self.byte_of[c] for c in (token[: -len(END_MARK)] if marked else token))
        return key[:-1] + chr(ord(key[-1]) + LAST) if marked else key

    def stable(self, left: int, right: int) -> bool:
        """Whether merging leaves the two tokens apart when they stand side by side.

        Undoes the later merge of the two again and again. If the symbols at the
        border could have merged before that, the pair can't occur.
        """
        a, b, before = left, right, len(self.left)
        while True:
            if self.joined.get((a, b), before) < before:
                return False
            if max(a, b) < self.first_merge:
                return True
            if a > b:
                before, a = a, self.right[a]
            else:  # of equal merges the left one comes first
                before, b = b + 1, self.left[b]

    def _fitting(self, pair: tuple[int, int]) -> int:
        """The longest beginning of the second token that may follow the first (-1: the word's start), or -1."""
        left, token = pair
        while left >= 0 and token >= 0 and not self.stable(left, token):
            token = self.shorter[token]
        return token

    def _encode_word(self, word: str) -> bytes:
        key = word.encode().decode("latin-1")
        key = key[:-1] + chr(ord(key[-1]) + LAST)
        size, fitting = self.size, self.fitting
        longest = [-1] * len(key)  # found as needed: most places never start a token
        found = [-1]
        dead: set[int] = set()
        at = 0
        while at < len(key):
            if longest[at] < 0:
                start = at
                for end, token in self.automaton.iter_long(key, at):
                    if longest[start] >= 0:
                        break
                    longest[start] = token
                    start = end + 1
            token = fitting[found[-1], longest[at]]
            while token < 0 or at + size[token] in dead:
                if token < 0:
                    dead.add(at)
                    token = found.pop()
                    at -= size[token]
                token = fitting[found[-1], self.shorter[token]]
            found.append(token)
            at += size[token]
        return b"".join([self.ids[t] for t in found[1:]])

    def _encode_piece(self, piece: str) -> bytes:
        words = self.words(piece)
        return self._encode_word(words[0]) if len(words) == 1 else b"".join([self.pieces[w] for w in words])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        out: list[bytes] = []
        for n, part in enumerate(self.added_split(text) if any(mark in text for mark in self.added) else [text]):
            if n % 2:
                out.append(np.uint32(self.added[part]).tobytes())
            else:
                # Letter by letter, so a final capital sigma has no form of its own.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                out += map(self.pieces.__getitem__, WHITE.split(part) if SEPARATORS.search(part) else part.split())
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The UTF-8 text of the tokens, separated by blanks."""
        numbers = np.frombuffer(ids, np.uint32)
        out = []
        for i in range(0, len(numbers), 1 << 18):
            part = numbers[i : i + (1 << 18)]
            start = self.offsets[part]
            size = self.offsets[part + 1] - start
            shift = start - np.cumsum(size) + size
            out.append(self.blob[np.repeat(shift, size) + np.arange(size.sum())].tobytes())
        return b"".join(out)[:-1]


class _Remembered(dict):
    """Results of a function. When there are too many, those not used since the last such time are forgotten."""

    def __init__(self, function) -> None:
        self.function = function
        self.older: dict = {}

    def __missing__(self, key):
        out = self.older.pop(key, None)
        if out is None:
            out = self.function(key)
        if len(key) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED:
                self.older = self.copy()
                self.clear()
            self[key] = out
        return out


@lru_cache(2)
def load(path: str) -> WordBpe:
    """The tokenizer of a file that every machine has, once per Python process."""
    with open(path, encoding="utf-8") as f:
        return WordBpe(json.load(f))


def default_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_column(df: DataFrame, text: str = "text", path: str | None = None, name: str = "token_ids") -> DataFrame:
    """``df`` with the ids of ``text`` in the binary column ``name`` (little-endian, 32 bits each)."""
    return _mapped(df, name, "binary", text, path, WordBpe.encode)


def decode_column(df: DataFrame, ids: str = "token_ids", path: str | None = None, name: str = "decoded") -> DataFrame:
    """``df`` with the text of the ids in ``ids``, as UTF-8 bytes in the binary column ``name``."""
    return _mapped(df, name, "binary", ids, path, WordBpe.decode)


def _mapped(df: DataFrame, name: str, kind: str, source: str, path: str | None, function) -> DataFrame:
    from pyspark.sql import functions as F

    path = path or default_path()

    @F.arrow_udf(kind)
    def run(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = load(path)
        for v in values:
            yield pa.array([function(bpe, x.as_py()) if x.is_valid else b"" for x in v], pa.binary())

    return df.withColumn(name, run(F.col(source)))


def token_digests(documents: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the text decoded from them."""
    path = path or default_path()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(path)
        for batch in batches:
            counts, ids_hex, text_hex = [], [], []
            for text in batch.column(1):
                ids = bpe.encode(text.as_py())
                counts.append(len(ids) // 4)
                ids_hex.append(hashlib.sha256(ids).hexdigest())
                text_hex.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hex), pa.array(text_hex)],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return documents.selectExpr("cast(doc_id as long)", "text").mapInArrow(digest, schema)
