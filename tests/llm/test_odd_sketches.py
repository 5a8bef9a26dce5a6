"""Near duplicates by common shingles, held against all pairs of plain Python sets."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from assay.llm import odd_sketches


def shingles(text: str | None, width: int) -> frozenset:
    text = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return frozenset(tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))) if words else frozenset()


def expected(rows: list[tuple], width: int, percent: int) -> list[tuple]:
    """(doc_id, set size, smallest id reachable) of each row, from every pair of rows."""
    sets = [shingles(text, width) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(rows[i][0], len(sets[i]), least[group[i]] if sets[i] else rows[i][0]) for i in range(len(rows))]


def edited(words: list[str], changes: int, rng: random.Random) -> str:
    """``words`` with some of them replaced by new ones; made up for the test."""
    out = list(words)
    for i in rng.sample(range(len(out)), changes):
        out[i] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(out)


def near_copies(seed: int) -> list[tuple]:
    """Groups of copies on both sides of the threshold, chains, and odd rows."""
    rng, rows = random.Random(seed), []
    for size in (3, 12, 40, 120, 400):
        for _ in range(6):
            words = [f"w{rng.randrange(3000)}" for _ in range(size)]
            rows += [edited(words, round(size * rng.uniform(0, 0.12)), rng) for _ in range(rng.randrange(1, 12))]
    chain = [f"c{i}" for i in range(300)]
    for _ in range(12):
        rows.append(" ".join(chain))
        chain = edited(chain, 9, rng).split()
    rows += [None, "", " \t\n", "one", "ONE", "one", "Été x", "été x", "a b", "A\tb", "a b a b a b", "x" * 100_000]
    ids = [i if i % 50 else None for i in rng.sample(range(10 ** 9), len(rows))]
    return list(zip(ids, rows)) + [(ids[1], rows[1])] * 3


def test_groups_equal_those_of_all_pairs(spark):
    rows = near_copies(1)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"n": F.lit(1), "row": F.lit("clash"), "cluster": F.lit(None).cast("int")})
    for width in (2, 5):
        found = [tuple(r) for r in odd_sketches.similar_documents(docs, width, 80).collect()]
        assert sorted(found, key=str) == sorted(expected(rows, width, 80), key=str)


def test_small_blocks_and_buckets_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BUCKET_ROWS", 3)
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", 300)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(100)]
    rows = [(i, edited(words, rng.randrange(9), rng)) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in odd_sketches.similar_documents(docs, 2, 80).collect()) == expected(rows, 2, 80)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert odd_sketches.similar_documents(docs).count() == 0
    docs = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert sorted(tuple(r) for r in odd_sketches.similar_documents(docs).collect()) == [(1, 0, 1), (2, 0, 2)]


def test_sketches_tell_similar_sets_from_others():
    rng = np.random.default_rng(3)
    limit = odd_sketches.sketch_limit(0.8)
    for similarity, near in ((0.8, True), (0.9, True), (0.2, False)):
        for _ in range(200):
            both = rng.integers(0, 1 << 63, 1000, np.uint64)
            common = round(2 * 1000 * similarity / (1 + similarity))
            other = np.concatenate([both[:common], rng.integers(0, 1 << 63, 1000 - common, np.uint64)])
            marks = [np.frombuffer(odd_sketches.odd_sketch(odd_sketches.min_hashes(s)), np.uint64) for s in (both, other)]
            assert (np.bitwise_count(marks[0] ^ marks[1]).sum() <= limit) == near


def test_leaders_connect_all_within_the_limit():
    rng = np.random.default_rng(4)
    marks = rng.integers(0, 1 << 63, (30, 8), np.uint64)[rng.integers(0, 30, 900)]
    for _ in range(40):
        marks[np.arange(900), rng.integers(0, 8, 900)] ^= np.uint64(1) << rng.integers(0, 64, 900, np.uint64)
    buckets = np.sort(rng.integers(0, 5, 900))
    a, b, leaders = odd_sketches.lead_buckets(np.arange(900), buckets, marks, 60)
    root = np.arange(900)
    for x, y in zip(a, b):
        root[root == root[x]] = root[y]
    for i in range(900):
        near = (np.bitwise_count(marks ^ marks[i]).sum(axis=1) <= 60) & (buckets == buckets[i])
        assert (root[near] == root[i]).all()
    assert (buckets[a] == buckets[b]).all() and set(buckets[leaders]) == set(range(5))


def test_shingles_do_not_depend_on_the_batch():
    texts = ["b a b a", None, "a", "", "a b  C", "a b c d e"]
    alone = [next(odd_sketches.shingle_sets(pa.array([t], pa.string()), 2)).tolist() for t in texts]
    assert [s.tolist() for s in odd_sketches.shingle_sets(pa.array(texts), 2)] == alone
    assert [len(s) for s in alone] == [2, 0, 1, 0, 2, 4]
