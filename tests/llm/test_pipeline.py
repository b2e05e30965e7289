"""Stages of the corpus pipeline on made-up rows with repeated and missing ids."""

import random

import corpus_pipeline

WORDS = "the of on tion reather antish lonely ingest ber shon edat outh witha".split()


def prose(seed, words=150):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(WORDS) for _ in range(words))


def stored(spark, path, rows):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(path)
    return spark.read.parquet(path)


def test_one_row_of_each_group_outlives_deduplication(spark, tmp_path):
    edited = prose(1).replace(" ", "  ", 3).split()
    edited[75] = "changed"
    texts = [(1, prose(1)), (1, prose(1)), (2, " ".join(edited)), (None, prose(3)), (None, prose(3)), (None, prose(4)), (5, prose(5)), (5, prose(6)), (6, None), (7, ""), (8, "one")]
    docs = stored(spark, str(tmp_path / "docs"), [(i, t, "en", None, len(t or "")) for i, t in texts])
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted((r.doc_id or 0, (r.text or "")[:40]) for r in kept.collect())
    assert [i for i, t in found if t and t != "one"] in ([0, 0, 1, 5, 5], [0, 0, 2, 5, 5])
    assert sum(not t for _, t in found) == 1 and (8, "one") in found

    rest = corpus_pipeline.cut_repeats(spark, stored(spark, str(tmp_path / "kept"), kept.collect()), "").collect()
    assert sum(len(r.text or "") > 500 for r in rest) == 5  # no document is taken for its own copy
