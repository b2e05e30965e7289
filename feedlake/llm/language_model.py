"""A hierarchical Pitman-Yor language model, learned and applied in parallel.

A word's probability depends on the word before it. Contexts form a tree of
Chinese restaurants: ``CONTEXTS`` classes of previous words, grouped by the
last two letters into their parents, above which one restaurant holds all
words. A customer who opens a table in a restaurant sends one to its parent, so
contexts share what they have not seen themselves.

The vocabulary is cut by hash into parts of about ``PART`` tokens. The
probability of a word is that of its part in the context times that of the word
within the part, so each part is a hierarchy of its own and is sampled by Gibbs
in one task: every sweep takes the customers of a dish out and seats them anew
given all others. The predictive probabilities of the last sweeps are averaged.

Documents travel as packed arrays: for each block of texts and part of the
vocabulary one row with the distinct pairs of context and word, their counts,
and the documents of their tokens. Part and block then give partial scores for
each document, which are summed by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import LOWER, by_bytes, mixed, span_hashes, text_bytes, words
from feedlake.session import staged

PART = 2_000_000
BLOCK = 1 << 22  # bytes of text whose tokens are packed together
FINE, COARSE = 12, 6  # bits of a context's and its parent's number
CONTEXTS = 1 << FINE
END = np.uint64(1)
BURN_IN, SAMPLES = 2, 3
STRENGTH = 1.0


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each token's hash, context and text number; every text ends with an end token."""
    data, offsets = text_bytes(texts)
    starts, ends, first = words(data, offsets)
    hashes = span_hashes(data, starts, ends)
    last = LOWER[data[ends - 1]] if len(ends) else np.zeros(0, np.uint64)
    second = np.where(ends - starts > 1, LOWER[data[ends - 2]], 0).astype(np.uint64) if len(ends) else last
    group = mixed(last * np.uint64(512) + second) >> np.uint64(64 - COARSE)
    own = group << np.uint64(FINE - COARSE) | hashes >> np.uint64(64 - FINE + COARSE)

    count = np.diff(first)
    doc = np.repeat(np.arange(len(texts)), count + 1)
    stop = np.cumsum(count + 1) - 1
    is_word = np.ones(len(doc), bool)
    is_word[stop] = False
    token = np.full(len(doc), END)
    token[is_word] = hashes
    context = np.zeros(len(doc), np.uint64)  # of a text's first token: 0
    after = np.flatnonzero(is_word) + 1
    context[after] = own
    return token, context.astype(np.int64), doc


def _seat(customers: np.ndarray, pull: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each dish after its customers came one by one, from the 8th on in growing groups.

    ``pull`` is the weight of a new table for the dish; a table's customers weigh their number less ``discount``.
    """
    tables = np.minimum(customers, 1).astype(float)
    waiting, seated = np.flatnonzero(customers > 1), 1
    while len(waiting):
        step = max(1, seated // 8)
        new = pull[waiting] / (pull[waiting] + seated - discount * tables[waiting])
        if step == 1:
            tables[waiting] += random.random(len(waiting)) < new
        else:
            tables[waiting] += random.binomial(np.minimum(step, customers[waiting] - seated).astype(np.int64), new)
        seated += step
        waiting = waiting[customers[waiting] > seated]
    return tables


class _Level:
    """All restaurants of one level; a dish in a restaurant is a row."""

    def __init__(self, restaurant: np.ndarray, parent_row: np.ndarray, count: int) -> None:
        self.restaurant, self.parent_row, self.count = restaurant, parent_row, count
        self.customers = self.tables = np.zeros(len(restaurant))
        self.discount = 0.5

    def seat(self, customers: np.ndarray, parent: np.ndarray, random: np.random.Generator) -> None:
        self.customers = customers
        once, twice = (customers == 1).sum(), (customers == 2).sum()
        self.discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.95)
        pull = (STRENGTH + self.discount * self._sum(self.tables)) * parent
        self.tables = _seat(customers, pull, self.discount, random)

    def _sum(self, rows: np.ndarray) -> np.ndarray:
        return np.bincount(self.restaurant, rows, self.count)[self.restaurant]

    def predict(self, parent: np.ndarray) -> np.ndarray:
        fresh = STRENGTH + self.discount * self._sum(self.tables)
        return (self.customers - self.discount * self.tables + fresh * parent) / (STRENGTH + self._sum(self.customers))


def fit_part(word: np.ndarray, context: np.ndarray, counts: np.ndarray, seed: int) -> np.ndarray:
    """Averaged probabilities of distinct pairs of word and context, given ``counts`` of them to learn from.

    Words without counts share the probability of one unknown word.
    """
    random = np.random.default_rng(seed)
    n_words = int(word.max()) + 1
    middle, to_middle = np.unique(word << COARSE | context >> FINE - COARSE, return_inverse=True)
    low = _Level(context, to_middle, CONTEXTS)
    mid = _Level(middle & (1 << COARSE) - 1, middle >> COARSE, 1 << COARSE)
    top = _Level(np.zeros(n_words, np.int64), np.zeros(n_words, np.int64), 1)
    known = np.bincount(word, counts, n_words) > 0
    base = np.full(n_words, 1 / (known.sum() + 1))

    def predictions():
        p_top = top.predict(base)
        p_mid = mid.predict(p_top[mid.parent_row])
        return p_top, p_mid, low.predict(p_mid[low.parent_row])

    low.tables = np.minimum(counts, 1).astype(float)
    low.customers = counts.astype(float)
    mid.customers = np.bincount(to_middle, low.tables, len(middle))
    mid.tables = np.minimum(mid.customers, 1)
    top.customers = np.bincount(mid.parent_row, mid.tables, n_words)
    top.tables = np.minimum(top.customers, 1)
    total = np.zeros(len(word))
    for sweep in range(BURN_IN + SAMPLES):
        p_top, p_mid, _ = predictions()
        low.seat(low.customers, p_mid[low.parent_row], random)
        mid.seat(np.bincount(to_middle, low.tables, len(middle)), p_top[mid.parent_row], random)
        top.seat(np.bincount(mid.parent_row, mid.tables, n_words), base, random)
        if sweep >= BURN_IN:
            total += predictions()[2]
    return total / SAMPLES


def _pack(parts: int):
    """Rows of packed pairs for each block of texts and part of the vocabulary."""
    names = ["part", "block", "n_docs", "doc_ids", "n_tokens", "words", "pairs", "contexts", "counts", "learned", "docs"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in by_bytes(batches, 2, BLOCK):
            for at in range(0, batch.num_rows, 1 << 16):
                piece = batch.slice(at, 1 << 16)
                token, context, doc = tokens(piece.column(2))
                learn = piece.column(1).to_numpy(zero_copy_only=False)[doc]
                word, slot = np.unique(token, return_inverse=True)
                key = slot << FINE | context
                order = np.argsort(key, kind="stable")
                key = key[order]
                start = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                counts = np.diff(np.append(start, len(key)))
                learned = np.add.reduceat(learn[order].astype(np.int64), start)
                of_word = key[start] >> FINE
                pairs = np.bincount(of_word, minlength=len(word))
                limits = np.searchsorted((word >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32), np.arange(parts + 1))
                pair_limits = np.searchsorted(of_word, limits)
                token_limits = np.append(start, len(key))[pair_limits]
                rows = []
                for p in range(parts):
                    w, q, t = (slice(x[p], x[p + 1]) for x in (limits, pair_limits, token_limits))
                    head = (np.array(piece.column(0).to_pylist(), np.int64).tobytes(), np.bincount(doc, minlength=piece.num_rows).astype(np.uint32).tobytes()) if p == 0 else (None, None)
                    rows.append((p, block, piece.num_rows, *head, word[w].tobytes(), pairs[w].astype(np.uint16).tobytes(), (key[start[q]] & CONTEXTS - 1).astype(np.uint16).tobytes(),
                                 counts[q].astype(np.uint32).tobytes(), learned[q].astype(np.uint32).tobytes(), doc[order[t]].astype(np.uint16).tobytes()))
                block += 1
                kinds = [pa.int32(), pa.int64(), pa.int32(), *[pa.binary()] * 8]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return pack, "part int, block long, n_docs int, " + ", ".join(f"{n} binary" for n in names[3:])


def _score_part(totals, parts: int):
    """Partial sums for the documents of each block, from one part of the vocabulary."""

    def score(table: pa.Table) -> pa.Table:
        read = lambda name, kind: [np.frombuffer(x, kind) for x in table[name].to_pylist()]
        word_lists, pair_lists = read("words", np.uint64), read("pairs", np.uint16)
        word, slot = np.unique(np.concatenate(word_lists), return_inverse=True)
        contexts = np.concatenate(read("contexts", np.uint16)).astype(np.int64)
        learned = np.concatenate(read("learned", np.uint32)).astype(np.int64)
        owner = np.repeat(slot, np.concatenate(pair_lists))
        pairs, pair = np.unique(owner << FINE | contexts, return_inverse=True)
        counts = np.bincount(pair, learned, len(pairs))
        of_word, context = pairs >> FINE, pairs & CONTEXTS - 1
        number = table["part"][0].as_py()
        log_p = np.zeros(len(pairs))
        if len(pairs):
            here = np.bincount(context, counts, CONTEXTS)
            every = totals.value
            prior = (here.sum() + 1) / (every.sum() + parts)
            in_part = (here + STRENGTH * prior) / (every + STRENGTH)
            log_p = np.log10(fit_part(of_word, context, counts, number) * in_part[context])
        seen = np.bincount(of_word, counts, len(word))
        log_count = np.log10(seen + 0.1)

        out, at = [], 0
        for docs, repeat, n in zip(read("docs", np.uint16), read("counts", np.uint32), table["n_docs"].to_pylist(), strict=True):
            rows = slice(at, at + len(repeat))
            at += len(repeat)
            present = np.flatnonzero(np.bincount(docs, minlength=n))  # the more parts there are, the fewer documents are in one
            spread = lambda values: np.bincount(docs, np.repeat(values, repeat), n)[present]
            out.append((present.astype(np.uint16).tobytes(), spread(log_p[pair[rows]]).astype(np.float32).tobytes(),
                        spread(log_count[owner[rows]]).tobytes(), spread(seen[owner[rows]] > 0).astype(np.uint32).tobytes()))
        distinct = [int((seen > 0).sum())] + [0] * (len(out) - 1)
        sums = [pa.array(c, pa.binary()) for c in zip(*out, strict=True)]
        return pa.table([table["block"], table["doc_ids"], table["n_tokens"], *sums, pa.array(distinct, pa.int64())],
                        ["block", "doc_ids", "n_tokens", "docs", "score", "log_counts", "n_known", "n_distinct"])

    return score, "block long, doc_ids binary, n_tokens binary, docs binary, score binary, log_counts binary, n_known binary, n_distinct long"


def _add_up(table: pa.Table) -> pa.Table:
    """A block's documents with their sums over all parts."""
    read = lambda name, kind: np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist() if x is not None])
    doc_ids, docs = read("doc_ids", np.int64), read("docs", np.uint16)
    total = lambda name, kind: np.bincount(docs, read(name, kind), len(doc_ids))
    columns = [doc_ids, read("n_tokens", np.uint32).astype(np.int64), total("n_known", np.uint32).astype(np.int64), total("score", np.float32), total("log_counts", float)]
    return pa.table([pa.array(c) for c in columns], ["doc_id", "n_tokens", "n_known", "score", "log_counts"])


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """The log10 probability of every document's text, learned from the rows where ``learn`` holds.

    Gives ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in learning),
    ``train_tokens``, ``base_score`` (a smoothed count of single words) and
    ``score``. A null text is empty and has the end token only. Repeated
    rows are scored one by one. With nothing to learn from, all words are unknown.
    """
    spark = documents.sparkSession
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(learn, F.lit(False)).alias("learn"), "text")

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXTS)
        for batch in by_bytes(batches, 0):
            total += np.bincount(tokens(batch.column(0))[1], minlength=CONTEXTS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CONTEXTS)), pa.array(total)], ["context", "n"])

    found = rows.where("learn").select("text").mapInArrow(contexts, "context long, n double").groupBy("context").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(CONTEXTS)
    totals[found["context"].to_numpy()] = found["n"].to_numpy()
    train_tokens = int(totals.sum())
    parts = max(1, -(-train_tokens // PART))

    pack, packed_schema = _pack(parts)
    score, part_schema = _score_part(spark.sparkContext.broadcast(totals), parts)
    scored = staged(rows.mapInArrow(pack, packed_schema).groupBy("part").applyInArrow(score, part_schema), "partial-scores")
    distinct = scored.agg(F.sum("n_distinct")).first()[0] or 0
    unit = float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    summed = scored.groupBy("block").applyInArrow(_add_up, "doc_id long, n_tokens long, n_known long, score double, log_counts double")
    return summed.select(
        "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * unit).alias("base_score"), "score",
    )


def held_out(doc_id: Column | str, parts: int = 10) -> Column:
    """Whether a document is kept for testing: one part of the ids, by the CRC of the id's digits."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0


def score_documents(documents: DataFrame) -> DataFrame:
    """Score all documents, learning from all but the held-out tenth."""
    return score_texts(documents, ~held_out("doc_id")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
