"""SimHash groups, spelling variants and the conversation trie against brute force, on made-up rows."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedlake.llm import prefix_trie, simhash, spelling

CLASHING = "doc_id long, text string, print long, cell string, component_id string"


def components(nodes, links):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def plain_fingerprint(text):
    words = (text or "").translate({i: i + 32 for i in range(65, 91)}).replace("\x0b", " ").replace("\x0c", " ")
    words = [w for part in words.split(" ") for w in part.split("\n") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > len(hashes))


def near_prints(random_state, families, size):
    """Fingerprints in families whose members differ in a few bits from their first."""
    found = []
    for _ in range(families):
        first = random_state.getrandbits(64)
        found += [first] + [first ^ sum(1 << i for i in random_state.sample(range(64), random_state.randint(1, 6))) for _ in range(size)]
    return sorted(set(found))


def test_simhash_of_odd_texts(spark):
    r = random.Random(5)
    base = [r.choice("ab cd ef Gh éa ij".split()) + str(r.randrange(9)) for _ in range(400)]
    changed = base[:200] + ["other"] + base[201:]
    texts = [" ".join(base), " ".join(base).upper().replace("É", "é"), " ".join(changed), None, "", " \n", "one", "One\x0b", "a b c d", "w " * 70000, "w w w w"]
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts)] + [(0, texts[0], 1, "x", "y"), (None, "one", 1, "x", "y")]
    got = simhash.simhash_groups(spark.createDataFrame(rows, CLASHING)).collect()
    assert len(got) == len(rows)
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    expected = components(prints, links)
    for row in got:
        if row.doc_id is not None:
            assert (row.fingerprint, row.component_id) == (f"{prints[row.doc_id]:016x}", expected[row.doc_id])
        else:
            assert row.component_id == expected[6]
    assert simhash.simhash_groups(spark.createDataFrame([], CLASHING)).count() == 0


@pytest.mark.parametrize("crowd", [2048, 3])
def test_no_link_between_fingerprints_is_lost(spark, monkeypatch, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = near_prints(random.Random(1), 40, 12)
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    if crowd == 3:  # in this process, so that the smaller limit holds
        cell, owner = simhash.cells(np.array(prints, np.uint64))
        order = np.lexsort((cell,))
        batches = [spark_batch(cell[part], np.array(prints, np.uint64)[owner[part]]) for part in np.array_split(order, 50)]
        rows = [r for b in simhash.compare_cells(iter(batches)) for r in b.to_pylist()]
        crowded = {r["a"] for r in rows if r["b"] is None}
        assert crowded
        more = simhash._crowd_links(spark.createDataFrame([(p,) for p in crowded], "a long")).collect()
        links = [(r["a"], r["b"]) for r in rows if r["b"] is not None] + [(r.a, r.b) for r in more]
    else:
        links = [(r.a, r.b) for r in simhash.linked(spark.createDataFrame([(p,) for p in signed], "print long")).collect()]
    unsigned = dict(zip(signed, prints, strict=True))
    all_links = [(a, b) for a, b in combinations(signed, 2) if (unsigned[a] ^ unsigned[b]).bit_count() <= 4]
    assert components(signed, links) == components(signed, all_links)


def spark_batch(cell, prints):
    import pyarrow as pa

    return pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(prints.view(np.int64))], ["cell", "print"])


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants(spark):
    r = random.Random(3)
    words = Counter()
    for _ in range(60):
        word = "".join(r.choice("abé") for _ in range(r.choice([7, 8, 9, 39, 40, 41, 300])))
        words[word] += r.choice([2, 40, 500])
        for _ in range(r.randrange(4)):
            at = r.randrange(len(word))
            word = word[:at] + r.choice(["", "a", "ü", word[at] * 2]) + word[at + r.randrange(2) :]
            words[word] += r.choice([1, 2, 3, 30])
    words["aaaaaaaa"] += 2
    words["aaaaaaa"] += 20
    words["short"] += 50
    rows = [(w, 1) for w, n in words.items() for _ in range(n)] + [(None, 1)]
    got = {x.word: x for x in spelling.variant_groups(spark.createDataFrame(rows, "word string, n int")).collect()}
    counted = {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}
    assert set(got) == set(counted)
    near = defaultdict(list)
    for a, b in combinations(counted, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for w, n in counted.items():
        best = min(near[w], key=lambda x: (-counted[x], x), default=None)
        forms[w] = best if best and counted[best] >= 10 * n else None
    for w, n in counted.items():
        root = w
        while forms[root]:
            root = forms[root]
        x = got[w]
        assert (x.n, x.n_near, x.form, x.root, x.form_n) == (n, len(near[w]), forms[w], root, counted.get(forms[w]))
    assert any(forms.values()) and any(got[w].root != forms[w] for w in forms if forms[w])


def test_words_of_odd_texts(spark):
    texts = [(1, "Abcdefg, ABCDEFGÉ x2 abcdefgh9abcdefg_éàèùâêîô"), (2, None), (3, ""), (None, "letters")]
    got = spelling.word_runs(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert sorted(r.word for r in got) == sorted(["abcdefg", "abcdefgÉ", "abcdefgh", "abcdefg", "éàèùâêîô", "letters"])
    assert spelling.variant_groups(spark.createDataFrame([], "word string")).count() == 0


def plain_trie(talks):
    nodes = defaultdict(list)
    for c, said in talks.items():
        for d in range(len(said) + 1):
            nodes[tuple(said[:d])].append(c)
    children = defaultdict(list)
    for node in nodes:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = set()
    for node, members in nodes.items():
        subtree = list(below(node))
        ends = ",".join(map(str, sorted(c for c in members if len(talks[c]) == len(node))))
        saved = sum((len(nodes[x]) - 1) * len(x[-1][1].encode()) for x in subtree if x)
        out.add((min(members), len(node), min(nodes[node[:-1]]) if node else None, len(members), len(children[node]),
                 sum(not children[x] for x in subtree), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_of_conversations(spark):
    """Made-up turns: shared beginnings, nulls, repeated rows, a conversation without turns and a long one."""
    r = random.Random(2)
    rows = [(c, t, r.choice(["user", None]), r.choice(["é", "hello", None, ""])) for c in range(80) for t in range(r.choice([1, 2, 3, 5, 8, 9]))]
    rows += [(200, t, "user", "hello") for t in range(150)] + [(201, t, "user", "hello") for t in range(149)]
    rows += [(90, None, "user", "first"), (90, 0, "user", "then"), (91, 3, "user", "first"), (91, 7, "user", "then"), (91, 7, "user", "then"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*row, "x", 1) for row in r.sample(rows, len(rows))], "conv_id long, turn int, role string, text string, name string, depth int")
    talks = defaultdict(list, {300: []})
    for c, _, role, text in sorted((x for x in rows if x[0] is not None), key=lambda x: (x[0], x[1] is not None, x[1] or 0)):
        talks[c].append((role or "", text or ""))
    got = prefix_trie.prefix_trie(turns, spark.createDataFrame([(300,), (1,), (None,)], "conv_id long")).collect()
    assert len(got) == len(set(got)) and {tuple(x) for x in got} == plain_trie(talks)
    assert prefix_trie.prefix_trie(turns.limit(0)).count() == 0


def test_ids_are_hashed_across_batches(spark):
    ends = spark.range(30000).select(F.when(F.col("id") < 29000, "a").otherwise("b").alias("name"), (F.col("id") * 7).alias("conv_id"))
    got = {r.name: r.ends_sha256 for r in prefix_trie.id_digests(ends).collect()}
    assert got["a"] == hashlib.sha256(",".join(str(i * 7) for i in range(29000)).encode()).hexdigest() and len(got) == 2
