"""Rendering chats for training, with a loss mask aligned to token offsets.

A conversation becomes one string: each turn is ``<|turn|>role<|text|>text<|end|>``.
The three marks are special tokens of the encoder, so no token reaches across a
mark. Marks and other templates' control strings inside a role or text are
broken up by a backslash after their first character, and backslashes are
doubled, so a text can't forge a turn and every text can be read back.

The string is encoded once with character offsets. The spans of the assistant's
texts are known from rendering and lie in order, so the tokens they cover are
found by binary search.

A conversation is one row of the result and so must fit a task's memory; the
number of conversations doesn't matter.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

TURN, TEXT, END = MARKS = ("<|turn|>", "<|text|>", "<|end|>")
#: What could pass for control text: anything in <| |>, and the marks of instruction templates.
CONTROL = re.compile(r"[<\[](?=\||/?s>|/?INST\]|</?SYS>|/?SYS>)")
TRAINED = "assistant"

SCHEMA = "conv_id long, formatted string, token_ids array<int>, token_starts array<int>, token_ends array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """``text`` without control strings; :func:`unescape` gives it back."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The formatted conversation, and the starts and ends of the texts to learn from."""
    parts, at, starts, ends = [], 0, [], []
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == TRAINED and body:
            starts.append(at + len(head))
            ends.append(at + len(head) + len(body))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), np.array(starts, np.int64), np.array(ends, np.int64)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = []
    for turn in formatted.split(END)[:-1]:
        role, text = turn.removeprefix(TURN).split(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def mask_tokens(token_starts: np.ndarray, token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which tokens overlap one of the sorted spans; empty tokens never do."""
    if not len(starts):
        return np.zeros(len(token_starts), bool)
    span = np.searchsorted(ends, token_starts, "right")  # the first span that ends after the token starts
    return (span < len(ends)) & (starts[np.minimum(span, len(ends) - 1)] < token_ends) & (token_ends > token_starts)


@lru_cache(2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    out = Tokenizer.from_file(path)
    out.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in MARKS])
    return out


def format_conversations(turns: DataFrame, path: str | None = None) -> DataFrame:
    """One row per conversation: its formatted text, token ids and offsets, and loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by
    ``turn`` (null first), those of one number by role and text; repeated rows are
    repeated turns. A null role or text counts as empty. Other columns are ignored.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.bool_())]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column(1).to_pylist()]
                rows = []
                encoded = tokenizer.encode_batch([r[0] for r in rendered], add_special_tokens=False)
                for conv_id, (text, starts, ends), e in zip(part.column(0).to_pylist(), rendered, encoded, strict=True):
                    spans = np.array(e.offsets, np.int32).reshape(-1, 2)
                    rows.append((conv_id, text, e.ids, spans[:, 0], spans[:, 1], mask_tokens(spans[:, 0], spans[:, 1], starts, ends)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(make, SCHEMA)


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> str:
    """The characters under the mask, once each though several tokens may share one, with escapes undone."""
    covered = np.zeros(len(formatted) + 1, np.int32)
    np.add.at(covered, starts[mask], 1)
    np.add.at(covered, ends[mask], -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(covered) > 0, [0]])))
    return "".join(unescape(formatted[a:b]) for a, b in edges.reshape(-1, 2))
