"""Mixing, sharding, search, components and models, held against plain Python or held-out labels."""

from __future__ import annotations

import heapq
import math
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from assay.llm import components, mixing, quality, sharding, topk_search, toxicity
from assay.llm.gru import WINDOW, Network
from assay.llm.numbering import number_rows
from tests.conftest import data_dir


def mixed_documents(spark):
    rng = random.Random(1)
    rows = [(i, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(40))), rng.choice(["b", "b", "b", "a", "é", "Z", None]), 1) for i in range(900)]
    return spark.createDataFrame(rows + rows[:3] + [(None, None, None, 1), (None, "x  y", "b", 1)], "doc_id long, text string, source string, size int")


def test_mix_meets_its_targets(spark):
    docs = mixed_documents(spark)
    found = mixing.mix_sources(docs, (5, 2, 1), 1.5).select("text", "source", "_mix.*").collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or ""))
        assert r["size"] == size and 0 <= r["copies"] <= 2
        sizes[r["source"]] += size
        taken[r["source"]] += size * r["copies"]
        targets[r["source"]] = r["target"]
    assert len(found) == docs.count() and all(r["source_size"] == sizes[r["source"]] for r in found)
    assert math.isclose(sum(targets.values()), 1.5 * sum(sizes.values()))
    order = ["Z", "a", "b", "é", None]
    weights = dict(zip(order, (5, 2, 1, 5, 2)))
    free = [s for s in order if targets[s] < 2 * sizes[s] - 1e-6]
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in order)
    assert free and len({round(targets[s] / weights[s], 6) for s in free}) == 1
    assert all(abs(taken[s] - targets[s]) <= 40 for s in order)
    again = mixing.mix_sources(docs.repartition(5), (5, 2, 1), 1.5)
    assert Counter(map(str, again.select("doc_id", "_mix").collect())) == Counter(map(str, mixing.mix_sources(docs, (5, 2, 1), 1.5).select("doc_id", "_mix").collect()))


def plain_mix(rows: list, weights: tuple, share: float) -> Counter:
    """(doc_id, copies) of the mix, from each source's rows in the order of their keys."""
    sizes = Counter()
    for r in rows:
        sizes[r["source"]] += r["size"]
    out = Counter()
    for source, target in mixing.source_targets(sizes, weights, share * sum(sizes.values())).items():
        mine = sorted((r for r in rows if r["source"] == source), key=lambda r: r["key"])
        epochs = int(target // sizes[source]) if sizes[source] else 0
        left = target - epochs * sizes[source]
        for r in mine:
            taken = left > 0 and 2 * left >= r["size"]
            out[r["doc_id"], epochs + taken] += 1
            left = left - r["size"] if taken else 0
    return out


def test_mix_takes_the_smallest_keys(spark):
    rng = random.Random(8)
    rows = [(i, "|a" * rng.randrange(40, 90) + " x" * rng.randrange(1, 3), "tables") for i in range(2000)]
    rows += [(5000 + i, "plain words " * rng.randrange(1, 30), "prose") for i in range(120)] + [(9000, "one document alone", "single")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("_mix", F.lit("clash"))
    found = mixing.mix_sources(docs, (5, 2, 1), 0.7)
    text = F.col("text")
    words = mixing.word_count(text)
    draw = (F.shiftrightunsigned(F.xxhash64("doc_id", "source", "text"), 11) + 0.5) / float(1 << 53)
    keys = docs.select("doc_id", "source", words.alias("size"), (-F.log(draw) / mixing.clean_share(text, words)).alias("key")).collect()
    assert max(r["key"] for r in keys) > 40
    assert Counter(tuple(r) for r in found.select("doc_id", "_mix.copies").collect()) == plain_mix(keys, (5, 2, 1), 0.7)


def test_repeated_rows_are_taken_up_to_the_target(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 300 + [(2, "d", "s")], "doc_id long, text string, source string")
    for share in (0.5, 1.25):
        taken = mixing.mix_sources(docs, (1,), share).select(F.sum(F.col("_mix.size") * F.col("_mix.copies"))).first()[0]
        assert abs(taken - share * 901) <= 3


def test_better_documents_are_drawn_more_often(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two").alias("text"), F.lit("s").alias("source"), (F.col("id") % 2).alias("good"))
    drawn = mixing.mix_sources(docs, (1,), 0.3, quality=F.col("good") * 4 + 1.0).where("_mix.copies = 1")
    good, poor = drawn.where("good = 1").count(), drawn.where("good = 0").count()
    assert good + poor == 1200 and good > 2.5 * poor


def test_documents_without_an_id_are_drawn_apart(spark):
    docs = spark.range(2000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"), F.lit("s").alias("source"))
    assert mixing.mix_sources(docs, (1,), 0.5).where("_mix.copies = 1").count() == 1000


def test_mix_of_nothing(spark):
    docs = mixed_documents(spark)
    assert mixing.mix_sources(docs.where("false"), (5, 2, 1), 1.5).count() == 0
    empty = mixing.mix_sources(docs.where("text IS NULL"), (5, 2, 1), 1.5).select("_mix.*").collect()
    assert [r["size"] for r in empty] == [0]


def test_schedule_is_that_of_one_group_at_a_time():
    rng = random.Random(3)
    for _ in range(200):
        shards = rng.choice([1, 3, 7, 40])
        classes = [(s, n, s * n) for s in rng.sample(range(1, 3000), rng.randint(1, 30)) for n in [rng.choice([1, 2, 5, 50, 500])]]
        loads, mine = [0.0] * shards, [0.0] * shards
        for size, groups, _ in sorted(classes, reverse=True):
            for _ in range(groups):
                heapq.heappush(loads, heapq.heappop(loads) + size) if heapq.heapify(loads) is None else None
        for size, ends in sharding.schedule(classes, shards):
            mine = [load + size * (end - before) for load, end, before in zip(mine, ends, [0, *ends])]
        assert np.allclose(sorted(loads), sorted(mine))


def test_schedule_of_any_number_of_groups_beside_a_giant():
    start = time.perf_counter()
    ends = dict(sharding.schedule([(10 ** 15, 1, 10 ** 15), (100, 3 * 10 ** 9, 3 * 10 ** 11)], 4))
    assert time.perf_counter() - start < 1 and ends[100] == [0, 10 ** 9, 2 * 10 ** 9, 3 * 10 ** 9]


def test_shards_are_near_equal_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = [" ".join("wörd" for _ in range(rng.randrange(1, 200))) + str(i % 700) for i in range(1500)] + [None, "", "copy"] + ["copy"] * 60
    found = sharding.assign_shards(spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, "x")], "doc_id long, text string"), 8).collect()
    assert len(found) == len(texts) + 1
    loads, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        text = "x" if r["doc_id"] is None else texts[r["doc_id"]] or ""
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[text].add(r["shard"])
    assert set(loads) == set(range(8)) and max(loads.values()) < 1.01 * min(loads.values())
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(spark.createDataFrame([], "doc_id long, text string"), 8).count() == 0


def test_rows_are_numbered_without_gaps(spark):
    rows = spark.range(23_000).select("id", F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 5).cast("string")).alias("kind"))
    found = number_rows(rows, "kind", [F.col("id")], "n").groupBy("kind").agg(F.count("*").alias("c"), F.countDistinct("n").alias("d"), F.min("n"), F.max("n")).collect()
    assert all(r["c"] == r["d"] == r["max(n)"] + 1 and r["min(n)"] == 0 for r in found)


def test_components_equal_a_plain_search(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(0, 60)] + [(1000, 1000 + i) for i in range(50)] + [(rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)] + [(7, 7), (-5, 3)]
    root = {n: n for pair in links for n in pair}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(root[a], root[b])
            changed |= root[a] != root[b]
            root[a] = root[b] = least
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r["node"] for r in found})
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["root"] for r in found} == {n: root[n] for n in linked}


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(topk_search, "BLOCK_BYTES", 7 * 6 * 8)
    monkeypatch.setattr(topk_search, "ASKED_AT_ONCE", 3)
    monkeypatch.setattr(topk_search, "STEP", 5)
    rng = random.Random(6)
    rows = [(i, [rng.choice([-1.0, -0.3, 0.0, 0.25, 0.2, 1.5]) for _ in range(6)]) for i in range(160)]
    rows += [(200, None), (201, [0.1, None, 0.1, 0.1, 0.1, 0.1]), (202, [math.nan] * 6), (203, [math.inf] * 6), (None, [9.0] * 6), (204, [1.0, 2.0]), (205, [])]
    # Repeated rows, queries among them, count once.
    rows += rows[:160:4] * 2
    vectors = topk_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding", 256)
    whole = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in rows[:160]}
    assert {r["id"]: r["vector"] for r in vectors.where("id < 200").collect()} == whole
    found = defaultdict(list)
    for r in topk_search.search(vectors, vectors.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["rank"], r["id"], r["score"]))
    for q in range(0, 160, 10):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        assert found[q] == [(k, i, -s) for k, (s, i) in enumerate(scores, 1)]
    assert set(found) == set(range(0, 160, 10))


def test_bound_ends_the_search_early_and_large_numbers_stay_exact():
    rng = np.random.default_rng(7)
    for scale in (1, 1 << 24):
        rows = rng.integers(-100, 100, (3000, 2)) * scale + rng.integers(0, 3, (3000, 2))
        asked = rows[:20]
        query, found, score = topk_search.search_block(np.arange(3000), rows, np.arange(20), asked, 3)
        products = asked @ rows.T
        for q in range(20):
            order = sorted((-int(products[q, i]), i) for i in range(3000) if i != q)[:3]
            assert [(-int(s), int(i)) for i, s in zip(found[query == q], score[query == q])] == order


def test_quality_model_orders_grades():
    rng = random.Random(8)

    def text(grade):
        return " ".join(rng.choice(["the", "and", "tion", "ing"]) + (rng.choice(["!!", "%%", "##"]) if rng.random() < (0.6, 0.2, 0.0)[grade] else "") for _ in range(80))

    grades = np.array([i % 3 for i in range(600)])
    texts = pa.array([text(g) for g in grades])
    model = quality.fit_ordinal(quality.text_features(texts[:400]), grades[:400], 3)
    tails = model.tails(texts[400:])
    assert (np.diff(model.thresholds) > 0).all() and (tails[:, 0] >= tails[:, 1]).all()
    assert ((tails >= 0.5).sum(axis=1) == grades[400:]).mean() > 0.95
    assert model.tails(pa.array([None, "", "ab"])).shape == (3, 2)
    assert (quality.fit_ordinal(np.zeros((0, quality.FEATURES), np.float32), grades[:0], 3).tails(texts[:5]) > 0.5).all()


def test_quality_filter_keeps_sound_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    seen = F.crc32(F.col("doc_id").cast("string")) % 4 > 0
    grade = quality.quality_grade(F.col("quality"), F.col("toxic")).alias("grade")
    model = quality.fit_quality(docs, labels.where(seen).select("doc_id", grade))
    kept = quality.keep_graded(docs.join(labels.where(~seen), "doc_id"), model)
    assert kept.columns[0] == "doc_id"
    n = labels.where(~seen).groupBy("quality").count().rdd.collectAsMap()
    k = kept.groupBy("quality").count().rdd.collectAsMap()
    assert k[1] > 0.98 * n[1] and k.get(0, 0) < 0.1 * n[0]


def test_toxicity_on_held_out_documents(spark):
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    held = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit_toxicity(docs, labels.where(~held))
    found = toxicity.score_toxicity(docs.join(labels.where(held), "doc_id", "left_semi"), model).join(labels, "doc_id").toPandas()
    toxic, clean = found[found.toxic == 1].score.to_numpy(), found[found.toxic == 0].score.to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.93
    assert (toxic >= 0.5).mean() > 0.85 and (clean >= 0.5).mean() < 0.05
    odd = toxicity.score_toxicity(spark.createDataFrame([(1, None), (2, ""), (None, "...")], "doc_id long, text string"), model).toPandas().score
    assert odd.nunique() == 1 and odd.between(0, 0.5).all()


def test_network_gradients():
    words = pa.array(["idiot", "the", "a", "stupidly", "é"])
    network = Network.fresh(words[:3])
    network.values = {k: v.astype(np.float64) for k, v in network.values.items()}
    x, source = network.inputs(words)
    rng = np.random.default_rng(0)
    windows = rng.integers(0, 5, (3, WINDOW))
    windows[1, 20:] = windows[2] = -1
    pull = rng.standard_normal(3)
    _, kept = network.forward(x, windows, keep=True)
    for name, gradient in network.backward(x, source, windows, kept, pull).items():
        value, at = network.values[name], np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        old, ends = value[at], []
        for step in (1e-3, -1e-3):
            value[at] = old + step
            ends.append(network.forward(network.combine(*source), windows)[0] @ pull)
        value[at] = old
        assert math.isclose((ends[0] - ends[1]) / 2e-3, gradient[at], rel_tol=1e-3, abs_tol=1e-5), name


def test_models_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (None, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int, toxic int")
    assert quality.keep_graded(docs, quality.fit_quality(docs, none)).count() == 2
    assert (toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, none)).toPandas().score < 0.5).all()
