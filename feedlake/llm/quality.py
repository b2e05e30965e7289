"""Quality classifier: a factorisation machine over hashed words and structure.

A document's features are its distinct words, hashed into ``WORDS`` slots and
weighted by their damped counts, and statistics of its structure and metadata,
each cut into ``BINS`` bins. Every feature has a weight and a vector of ``RANK``
numbers; the dot product of two features' vectors is the weight of the pair. By
the identity ``2 * sum of pairs = (sum)^2 - sum of squares`` a score takes time
linear in the number of features.

The model is fitted on at most ``SAMPLE`` labelled rows, picked by a hash of
their id, and then scores every document in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import by_bytes, text_bytes, span_hashes, words

WORDS = 1 << 15
BINS = 16
RANK = 8
SAMPLE = 12_000
THRESHOLD = 0.3
STATISTICS = 12  # structure statistics, in the order of _structure


@dataclass
class Model:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def score(self, rows: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Probabilities of label 1. Row i has the features ``rows[i]`` to ``rows[i + 1]``, at least one."""
        return 1 / (1 + np.exp(-self.raw(rows, features, values)[0]))

    def raw(self, rows, features, values):
        taken = self.vectors[features] * values[:, None]
        sums = np.add.reduceat(taken, rows[:-1])
        linear = np.add.reduceat(self.weights[features] * values, rows[:-1])
        squares = np.add.reduceat((taken * taken).sum(1), rows[:-1])
        return self.bias + linear + ((sums * sums).sum(1) - squares) / 2, sums


def _structure(data, offsets, starts, ends, first, doc_of_word, distinct, top, equal_next) -> np.ndarray:
    """Statistics of each text between 0 and 1."""
    size = np.maximum(np.diff(offsets), 1)
    count = np.maximum(np.diff(first), 1)
    share = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets]) / size
    lengths = np.bincount(doc_of_word, ends - starts, len(size)) / count
    digit = (data >= 48) & (data <= 57)
    upper = (data >= 65) & (data <= 90)
    letter = upper | (data >= 97) & (data <= 122) | (data >= 128)
    space = (data == 32) | (data == 10)
    stop = (data == 46) | (data == 44)
    return np.stack([
        np.log2(count + 1) / 18, np.log2(size + 1) / 24, distinct / count, top / count, equal_next / count, lengths / 24,
        share(digit) * 4, share(upper) * 4, 1 - share(letter | space), share(stop) * 8, share(data == 10) * 20, share(space) * 2,
    ], 1)


def features(texts: pa.Array, metadata: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row bounds, features and values of a text column, with a column of ``metadata`` for each further number."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    n = len(texts)
    doc = np.repeat(np.arange(n), np.diff(first))
    key = doc.astype(np.uint64) << np.uint64(40) | hashes >> np.uint64(24)
    found, counts = np.unique(key, return_counts=True)
    owner = (found >> np.uint64(40)).astype(np.int64)
    top = np.zeros(n)
    np.maximum.at(top, owner, counts)
    repeated = np.zeros(len(hashes), bool)
    repeated[1:] = (hashes[1:] == hashes[:-1]) & (doc[1:] == doc[:-1])
    stats = _structure(data, offsets, starts, ends, first, doc, np.bincount(owner, minlength=n), top, np.bincount(doc, repeated, n))
    stats = np.hstack([stats, np.log2(np.maximum(metadata, 0) + 1) / 24])
    bins = np.clip(stats * BINS, 0, BINS - 1).astype(np.int64) + np.arange(stats.shape[1]) * BINS + WORDS

    values = np.log1p(counts)
    norm = np.sqrt(np.bincount(owner, values * values, n))
    rows = np.concatenate([owner, np.repeat(np.arange(n), bins.shape[1])])
    order = np.argsort(rows, kind="stable")
    all_features = np.concatenate([(found & np.uint64(WORDS - 1)).astype(np.int64), bins.ravel()])[order]
    all_values = np.concatenate([values / norm[owner], np.full(bins.size, 1.0)])[order].astype(np.float32)
    return np.searchsorted(rows[order], np.arange(n + 1)), all_features.astype(np.int32), all_values


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, size: int, epochs: int = 6, rate: float = 0.05) -> Model:
    """Fit by adaptive gradient steps on batches of 64 rows; without rows every score is one half."""
    random = np.random.default_rng(7)
    model = Model(0.0, np.zeros(size, np.float32), random.normal(0, 0.02, (size, RANK)).astype(np.float32))
    if not rows:
        return model
    share = np.clip(labels.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen_w, seen_v = np.full(size, 1e-2, np.float32), np.full((size, RANK), 1e-2, np.float32)
    for _ in range(epochs):
        order = random.permutation(len(rows))
        for at in range(0, len(rows), 64):
            batch = order[at : at + 64]
            f = np.concatenate([rows[i][0] for i in batch])
            x = np.concatenate([rows[i][1] for i in batch])
            sizes = np.array([len(rows[i][0]) for i in batch])
            raw, sums = model.raw(np.concatenate([[0], np.cumsum(sizes)]), f, x)
            error = np.repeat((1 / (1 + np.exp(-raw)) - labels[batch]).astype(np.float32), sizes)
            used, slot = np.unique(f, return_inverse=True)
            gx = error * x
            gw = np.bincount(slot, gx, len(used)).astype(np.float32)
            pair = gx[:, None] * (np.repeat(sums, sizes, 0) - model.vectors[f] * x[:, None])
            gv = np.stack([np.bincount(slot, pair[:, k], len(used)) for k in range(RANK)], 1).astype(np.float32)
            gw += 1e-4 * model.weights[used]
            gv += 1e-3 * model.vectors[used]
            seen_w[used] += gw * gw
            seen_v[used] += gv * gv
            model.weights[used] -= rate * gw / np.sqrt(seen_w[used])
            model.vectors[used] -= rate / 2 * gv / np.sqrt(seen_v[used])
            model.bias -= rate / 10 * float(error[np.cumsum(sizes) - 1].mean())
    return model


def _metadata(batch: pa.RecordBatch, at: int) -> np.ndarray:
    columns = [np.nan_to_num(batch.column(i).to_numpy(zero_copy_only=False).astype(float)) for i in range(at, batch.num_columns)]
    return np.stack(columns, 1) if columns else np.zeros((batch.num_rows, 0))


def train(
    documents: DataFrame, labels: DataFrame, label: str, metadata: tuple[str, ...] = (), sample: int = SAMPLE
) -> Model:
    """Fit a model to the ``label`` (0 or 1; nulls are left out) of at most ``sample`` rows of ``labels``.

    Both tables have ``doc_id``. The picked labels are few enough to be sent to the documents.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("_label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    numbers = [F.char_length("text").cast("double").alias("_chars"), *(F.col(c).cast("double") for c in metadata)]
    picked = documents.join(F.broadcast(known), "doc_id").select("doc_id", "_label", "text", *numbers)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, 2):
            bounds, f, x = features(batch.column(2), _metadata(batch, 3))
            parts = list(zip(bounds[:-1], bounds[1:], strict=True))
            packed = [[a[i:j].tobytes() for i, j in parts] for a in (f.astype(np.uint16), x)]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array(p, pa.binary()) for p in packed)], ["label", "f", "x"])

    got = picked.mapInArrow(rows, "label double, f binary, x binary").toArrow()
    data = [(np.frombuffer(f, np.uint16).astype(np.int32), np.frombuffer(x, np.float32)) for f, x in zip(got["f"].to_pylist(), got["x"].to_pylist(), strict=True)]
    return fit(data, got["label"].to_numpy(), WORDS + BINS * (STATISTICS + 1 + len(metadata)))


def score(documents: DataFrame, model: Model, metadata: tuple[str, ...] = (), name: str = "score") -> DataFrame:
    """``documents`` with the probability of label 1; null and empty texts are scored by their structure."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        model = shared.value
        for columns in batches:
            batch = pa.RecordBatch.from_arrays(list(columns), [str(i) for i in range(len(columns))])
            parts = [model.score(*features(b.column(0), _metadata(b, 1))) for b in by_bytes([batch], 0)]
            yield pa.array(np.concatenate(parts).astype(float) if parts else np.zeros(0))

    return documents.withColumn(name, scores("text", F.char_length("text").cast("double"), *(F.col(c).cast("double") for c in metadata)))


def learned_rows(doc_id: Column | str, parts: int = 5) -> Column:
    """Whether a row may be learned from: all but one part of the ids, by the CRC of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts != 0


def _model(documents: DataFrame, labels: DataFrame) -> Model:
    return train(documents, labels.where(learned_rows("doc_id")), "quality")


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every document's quality, learned from the labels outside the held-out fifth."""
    return score(documents.select(F.col("doc_id").cast("long"), "text"), _model(documents, labels)).select(
        "doc_id", (~learned_rows("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier accepts."""
    return score(documents, _model(documents, labels), name="_score").where(F.col("_score") >= THRESHOLD).drop("_score")
