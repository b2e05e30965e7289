"""Operators on small tables that the tests build, odd rows included."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from feedlake.llm import bpe, chat, language_model, near_duplicates, nearest, packing, quality, repeats, sharding

WORDS = "the of on tion reather antish lonely ingest ber shon edat outh witha".split()


def prose(seed, words=120):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Prose, an exact copy, an edited copy, null, empty and very short texts, a long one, and columns with clashing names."""
    edited = prose(1).split()
    edited[60] = "changed"
    texts = [prose(i) for i in range(12)] + [prose(1), " ".join(edited), None, "", "", "a", "word " * 30000]
    rows = [(i, t, "en", None, len(t or ""), i, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, length long, shard string")


def test_near_duplicates(documents):
    groups = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(documents).collect()}
    assert len(groups) == 19
    assert groups[12] == groups[13] == 1 and groups[15] == groups[16] == groups[14] == 14
    assert len(set(groups.values())) == 15


@pytest.mark.parametrize("parts", [1, 7])
def test_every_shingle_is_counted_in_all_documents(spark, parts):
    texts = [f"{prose(0, 30)} {prose(1 + i // 2, 20)}" for i in range(9)] + ["", "a", "a"]
    rows = spark.createDataFrame([(i % 4, t) for i, t in enumerate(texts)], "block long, text string")
    counted = near_duplicates.document_frequencies(rows, parts).orderBy("part").collect()
    every = Counter(s for t in texts for s in near_duplicates.shingles(pa.array([t]))[1].tolist())
    for block in range(4):
        own = sorted({s for t in texts[block::4] for s in near_duplicates.shingles(pa.array([t]))[1].tolist()})
        assert np.frombuffer(b"".join(r.n for r in counted if r.block == block), np.uint32).tolist() == [every[s] for s in own]


def test_repeats(documents):
    got = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    assert len(got) == 19
    assert bytes(got[12].kept) == b"" and got[12].n_spans == 1
    assert b"changed" in bytes(got[13].kept) and got[13].n_removed > 0
    assert got[14].n_removed == got[17].n_removed == got[5].n_removed == 0
    assert got[18].n_removed == 150000
    kept = repeats.without_repeats(documents)
    assert kept.columns == documents.columns and kept.where("doc_id = 5").first().text == prose(5)


def repeated_bytes(texts):
    """Which bytes of each text stand in a window that also starts elsewhere, by comparing all windows."""
    length = repeats.LENGTH
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    marks = []
    for t in texts:
        mark = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                mark[i : i + length] = True
        marks.append(mark)
    return marks


@pytest.mark.parametrize("indexed_bytes", [repeats.INDEXED, 2000, 0])
def test_repeats_in_ever_new_surroundings(spark, indexed_bytes):
    passage = prose(100, 40)
    texts = [prose(i, 20 + i) + " é " * (i % 3) + passage[i % 4 :] + prose(200 + i, 30) for i in range(30)]
    texts += [prose(3, 60), "ab" * 300, "ab" * 150 + passage[:250], passage[50:249], None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in repeats.remove_repeats(table, indexed_bytes).collect()}
    whole = [(t or "").encode() for t in texts]
    for i, (text, mark) in enumerate(zip(whole, repeated_bytes(whole), strict=True)):
        assert bytes(got[i].kept) == np.frombuffer(text, np.uint8)[~mark].tobytes()
        assert got[i].n_removed == mark.sum() and got[i].n_spans == (np.diff(mark.astype(int), prepend=0) == 1).sum()


def test_packing_and_shards(documents):
    pieces = packing.pack_documents(documents).collect()
    fill = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert fill.get(p.sequence_id, 0) == p.offset
        fill[p.sequence_id] = p.offset + p.length
    assert max(fill.values()) <= 4096 and len({p.doc_id for p in pieces}) == 19
    rows = sharding.shard_documents(documents, 4).collect()
    assert len({r["shard"] for r in rows if r.doc_id in (14, 15, 16)}) == 1
    for s in range(4):
        slots = sorted(r.slot for r in rows if r["shard"] == s)
        assert slots == list(range(len(slots)))


def test_tokens_round_trip(documents):
    encoded = bpe.decode_column(bpe.encode_column(documents))
    row = encoded.where("doc_id = 17").first()
    assert len(row.token_ids) == 4 and bytes(row.decoded) == b"a</w>"
    assert encoded.where("length(token_ids) = 0").count() == 3


def test_language_model_beats_single_words(spark):
    rows = spark.createDataFrame([(i, "un deux trois quatre " * 20 if i % 2 else "one two three four " * 20) for i in range(60)] + [(60, None)], "doc_id long, text string")
    held = F.col("doc_id") >= 50
    got = {r.doc_id: r for r in language_model.score_texts(rows, ~held).collect()}
    assert len(got) == 61 and got[60].n_tokens == 1 and got[0].train_tokens == 50 * 81
    assert all(got[i].score > got[i].base_score for i in range(50, 60))


def test_quality_on_held_out_rows(spark):
    texts = [prose(i) if i % 3 else f"{WORDS[i % 13]} " * 100 for i in range(240)]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(240, None), (241, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    rows = quality.score_documents(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 240]
    assert len(rows) == 242 and all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.95 * len(held)


def test_nearest_finds_most_neighbours_and_skips_bad_vectors(spark):
    r = random.Random(7)
    vectors = [[r.gauss(0, 1) for _ in range(16)] for _ in range(400)]
    vectors[1] = vectors[2] = vectors[0]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [1.0])]
    df = spark.createDataFrame(list(enumerate(vectors)) + odd, "vec_id long, embedding array<float>")
    got = {}
    for row in nearest.nearest(df, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        got.setdefault(row.query_id, []).append(row.vec_id)
    assert got[0][:2] == [1, 2] and set(got) == set(range(0, 400, 50))
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5
    hits = sum(len(set(found) & set(sorted((i for i in range(400) if i != q), key=lambda i: -cos(vectors[q], vectors[i]))[:5])) for q, found in got.items())
    assert hits >= 0.9 * 5 * len(got)


def test_nearest_gives_all_wanted_rows_far_from_other_vectors(spark):
    """A small table gives all other vectors, and a query opposite to one tight cluster its best five."""
    r = random.Random(8)
    few = [[r.gauss(0, 1) for _ in range(16)] for _ in range(4)]
    cluster = [[-1.0] * 16] + [[1 + r.gauss(0, 0.01) for _ in range(16)] for _ in range(300)]
    cos = lambda a, b: sum(x * y for x, y in zip(a, b)) / (sum(x * x for x in a) * sum(x * x for x in b)) ** 0.5
    for vectors, queries in ((few, range(4)), (cluster, [0])):
        df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        rows = nearest.nearest(df, F.col("vec_id").isin(list(queries))).orderBy("query_id", "rank").collect()
        for q in queries:
            true = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: -cos(vectors[q], vectors[i]))[:5]
            assert [x.rank for x in rows if x.query_id == q] == list(range(1, len(true) + 1))
            assert [x.vec_id for x in rows if x.query_id == q] == true


def test_chat_mask_covers_the_assistants_texts(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "héllo 😀."), (1, 0, "user", None), (1, 2, None, "x"), (2, None, "assistant", "")], "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.format_conversations(turns).collect()}
    import numpy as np

    masked = {k: chat.masked_text(r.formatted, np.array(r.token_starts), np.array(r.token_ends), np.array(r.loss_mask, bool)) for k, r in rows.items()}
    assert masked == {1: "héllo 😀.", 2: ""}


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        near_duplicates.near_duplicate_groups(none), repeats.remove_repeats(none), packing.pack_documents(none), sharding.shard_documents(none),
        bpe.token_digests(none), language_model.score_documents(none), quality.score_documents(none, labels),
        nearest.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
    ):
        assert result.count() == 0


def test_next_comparison_starts_from_the_smallest_group(spark):
    rows = [(7, 1, 9, 1), (7, 2, 9, 1), (7, 3, 2, 3), (7, 4, 5, 4), (8, 5, 1, 5), (8, 6, 1, 6)]
    members = spark.createDataFrame(rows, "bucket long, doc long, shared long, group long")
    assert {tuple(r) for r in near_duplicates._middles(members).collect()} == {(7, 4, 4), (8, 5, 5)}


@pytest.mark.parametrize("compared", [near_duplicates.COMPARED, 4000])
def test_near_duplicates_among_many_texts_with_one_long_passage(spark, monkeypatch, compared):
    """Sixty pairs of near copies share most of their text with all others, so buckets hold many groups."""
    monkeypatch.setattr(near_duplicates, "COMPARED", compared)
    texts = [f"{prose(0, 400)} {prose(100 + i // 2, 25)} {prose(200 + i, 8)}" for i in range(120)]
    texts += [str(i) for i in range(13000)]  # the passage is then in less than one of a hundred texts
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = near_duplicates.near_duplicate_groups(rows, 0.9).where("doc_id < 120").collect()
    assert {r.doc_id: r.class_id for r in groups} == {i: i - i % 2 for i in range(120)}


def test_shared_weights_equal_a_count_by_pairs():
    r = random.Random(3)
    sets = [{r.randrange(40): r.choice([0.3, 1, 2, 5]) for _ in range(20)} for _ in range(12)]
    found = [np.array(sorted(s), np.uint64) for s in sets]
    got = near_duplicates.shared_weights(found, [np.array([s[k] for k in sorted(s)], np.float32) for s in sets])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            assert i == j or abs(got[i, j] - sum(min(a[k], b[k]) for k in a.keys() & b.keys())) < 1e-5
