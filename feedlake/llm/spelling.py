"""Spelling variants: words one edit away from a much more frequent word.

Neighbours are found by walking all words down a trie of all words, one letter a
step. A state is a word, the position it has reached in it, a node and the
number of edits so far. Each step joins all states of a level with the trie's
edges of that level. A state without an edit may go on along any edge: its own letter's, another
letter's (a replaced letter) or one that is not in the word (an inserted letter). A state
with an edit must follow its word, and where both end it has found a neighbour. A deleted
letter is an insertion seen from the other word.

The upper levels, where nodes have the most edges, are never searched. An edit in the
first half of a word lies in the second half of the reversed word. So words are
entered in both directions, at the node of their first half. An edge also tells, by
a few bits, how words go on below it, so most states that lead nowhere are never made.

A step a letter would be many steps for very long words. Those of ``LONG`` letters or
more are compared by hashes of what remains of them without each one of their letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm.arrays import BASE, mixed, powers
from feedlake.session import staged

LETTERS = 7
TIMES = 2
SHARE = 10
LONG = 40
# A to Z, a to z and À to ÿ. Java looks letters that are listed one by one up in a table, which is faster than comparing ranges.
LISTED = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("À"), ord("ÿ") + 1)]))
RUNS = f"[{LISTED}]{{{LETTERS},}}"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
END = "."


def word_runs(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` of every run of seven letters or more, with A to Z in lower case."""
    return documents.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(RUNS), F.lit(0))).alias("word")).withColumn(
        "word", F.translate("word", UPPER, LOWER)
    )


def count_words(runs: DataFrame) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of seven letters or more that occur twice or more."""
    counts = runs.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.char_length("word") >= LETTERS) & (F.col("n") >= TIMES))


def _node(side: Column | str, prefix: Column) -> Column:
    return F.xxhash64(side, prefix)


def _bit(rest: Column) -> Column:
    """A mask with one of 64 bits for the rest of a word. Different ones may share it, so it can only rule words out."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(rest).bitwiseAND(F.lit(63)).cast("int"))


def _rest(word: Column | str, position: Column) -> Column:
    return F.substring(word, position + 1, F.char_length(word))


def trie_edges(words: DataFrame) -> DataFrame:
    """The edges of the trie of ``word``, spelled in direction ``side``, from half of each word's depth on.

    ``depth`` and ``node`` say where an edge starts, ``letter`` and ``child`` where it leads, and ``rests`` how words may go on from there."""
    size = F.char_length("word")
    depths = F.explode(F.sequence(F.floor((size - 1) / 2).cast("int"), size)).alias("depth")
    at = words.select("side", F.concat("word", F.lit(END)).alias("word"), depths)
    depth = F.col("depth")
    edges = at.select(
        depth, _node("side", F.substring("word", F.lit(1), depth)).alias("node"), F.substring("word", depth + 1, F.lit(1)).alias("letter"),
        _node("side", F.substring("word", F.lit(1), depth + 1)).alias("child"), _bit(_rest("word", depth + 1)).alias("rest"),
    )
    return edges.groupBy("depth", "node", "letter", "child").agg(F.bit_or("rest").alias("rests"))


def _steps(states: DataFrame, edges: DataFrame) -> DataFrame:
    """The states one level down. ``near`` is the word with its edit, null before the edit; both end with ``END``."""
    word, position = F.col("word"), F.col("position")
    spelled = F.coalesce("near", "word")
    states = states.select(
        "side", "word", "near", "node", "position", F.substring(spelled, position + 1, F.lit(1)).alias("here"),
        _bit(_rest(spelled, position)).alias("from_here"), _bit(_rest(spelled, position + 1)).alias("from_next"),
    )
    below = [F.col("child").alias("node"), (position + 1).alias("position")]
    goes_on = F.col("rests").bitwiseAND(F.col("from_next")) != 0

    # With its edit behind it, a state follows its own letters.
    bound = states.where("near is not null").withColumnRenamed("here", "letter").join(edges, ["node", "letter"]).where(goes_on)

    same = F.col("letter") == F.col("here")
    inserted = ~same & (F.col("rests").bitwiseAND(F.col("from_here")) != 0)
    replaced = ~same & (F.col("here") != END) & goes_on
    free = states.where("near is null").join(edges.where(F.col("letter") != END), "node").where(same | inserted | replaced)
    start = F.concat(F.substring(word, F.lit(1), position), "letter")
    moves = F.array(
        F.when(same, F.lit("")),
        F.when(inserted, F.concat(start, _rest(word, position))),
        F.when(replaced, F.concat(start, _rest(word, position + 1))),
    )
    free = free.select("side", "word", F.explode(F.array_compact(moves)).alias("near"), *below)
    free = free.withColumn("near", F.when(F.col("near") != "", F.col("near")))
    return bound.select("side", "word", "near", *below).unionByName(free)


def short_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` of words with one edit between them, both ways round, from a walk down their trie."""
    sides = words.select("word", F.lit(0).alias("side")).union(words.select(F.reverse("word"), F.lit(1)))
    # Sorted by level, so that each step reads only its own level's pages of the files.
    edges = staged(trie_edges(sides).sortWithinPartitions("depth"), "trie-edges")
    size = F.char_length("word")
    half = F.floor(size / 2).cast("int")
    half = F.when(F.col("side") == 0, half).otherwise(size - half)
    entered = staged(sides.select(
        "side", F.concat("word", F.lit(END)).alias("word"), F.lit(None).cast("string").alias("near"),
        _node("side", F.substring("word", F.lit(1), half)).alias("node"), half.alias("position"),
    ).sortWithinPartitions("position"), "trie-entries")
    least, most = edges.agg(F.min("depth"), F.max("depth")).first()
    ended = F.col("position") == F.char_length("near")
    level, found = entered.limit(0), level_pairs(entered.limit(0))
    for depth in range(least or 0, (most or -1) + 1):
        level = level.unionByName(entered.where(F.col("position") == depth))
        states = staged(_steps(level, edges.where(F.col("depth") == depth)), "trie-states")
        found = found.union(level_pairs(states.where(ended)))
        level = states.where(~F.coalesce(ended, F.lit(False)))
    # A replaced letter is found once from each word, an inserted one only from the shorter word, and twice if it repeats its neighbour.
    longer = found.where(F.char_length("word") < F.char_length("near")).distinct()
    return found.where(F.char_length("word") == F.char_length("near")).union(longer).union(longer.select("near", "word"))


def level_pairs(states: DataFrame) -> DataFrame:
    """``word`` and ``near`` of the given states, without ``END`` and spelled forward."""

    def spelled(name: str) -> Column:
        word = F.substring(name, F.lit(1), F.char_length(name) - 1)
        return F.when(F.col("side") == 1, F.reverse(word)).otherwise(word).alias(name)

    return states.select(spelled("word"), spelled("near"))


def long_neighbours(words: DataFrame) -> DataFrame:
    """The same pairs for long words: two that agree without one letter each, or where one lacks a letter of the other."""

    def remains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inverse = np.uint64(pow(BASE, -1, 1 << 64))
        for batch in batches:
            for word in batch.column(0):
                letters = np.frombuffer(word.as_py().encode("latin-1"), np.uint8).astype(np.uint64) + np.uint64(1)
                n = len(letters)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * powers(BASE, 1 << n.bit_length())[:n], dtype=np.uint64)])
                without = mixed(sums[:-1] + (sums[-1] - sums[1:]) * inverse)
                replaced = mixed(without + np.arange(1, n + 1, dtype=np.uint64) * np.uint64(BASE))
                keys = np.unique(np.concatenate([without, replaced, mixed(sums[-1:])])).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.repeat(word, len(keys))], ["key", "word"])

    hashed = words.select("word").mapInArrow(remains, "key long, word string").select("key", F.xxhash64("word").alias("id"))
    pairs = hashed.toDF("key", "a").join(hashed.toDF("key", "b"), "key").where("a != b").select("a", "b").distinct()
    ids = words.select(F.xxhash64("word").alias("id"), "word")
    pairs = pairs.join(ids.toDF("a", "word"), "a").join(ids.toDF("b", "near"), "b")
    return pairs.where(F.levenshtein("word", "near", 1) == 1).select("word", "near")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word that its ``form``, that form's form and so on lead to."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        if step.where("further is not null").isEmpty():
            return step.select("word", "root")
        roots = step.select("word", "root")


def variant_groups(runs: DataFrame) -> DataFrame:
    """The ``form`` that each ``word`` of ``runs`` is a variant of, the ``root`` of its forms, and how often both occur.

    The form of a word is the most frequent word one edit away, if that is at least
    ten times as frequent; of equally frequent ones the first in code-point order.
    Words of fewer than seven letters or of one occurrence are left out, null ones too. Repeated rows count again.
    Null and empty texts have no words; without words there are no rows.
    """
    words = staged(count_words(runs), "words")
    size = F.char_length("word")
    far = F.greatest(F.char_length("word"), F.char_length("near")) > LONG
    pairs = short_neighbours(words.where(size <= LONG)).union(long_neighbours(words.where(size >= LONG)).where(far))
    pairs = staged(pairs.join(words.toDF("near", "near_n"), "near"), "neighbours")
    counts = pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"))
    forms = pairs.join(words, "word").where(F.col("near_n") >= SHARE * F.col("n"))
    forms = forms.groupBy("word").agg(F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    known = staged(words.join(counts, "word", "left").join(forms, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.n")).alias("form_n"),
    ), "forms")
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
