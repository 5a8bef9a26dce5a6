"""Items that people with common choices also chose, by the share of common people (Jaccard)."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from assay.session import stage_table

# Pairs of items, repeated by person, that a task counts at once: about 300 MB.
BLOCK_PAIRS = 1 << 22
# Neighbours looked up at once.
LOOKUPS = 1 << 18


def best_unknown(block: pa.Table, k: int) -> pa.Table:
    """For each person of a block the ``k`` best items they lack, judged by their items of this block.

    A row has ``person``, all their ``items`` with each item's ``people``, and those of them that are
    ``own`` to the block. Everybody who has an own item is in the block, so its similarities are whole.
    """
    items, own = block.column("items").combine_chunks(), block.column("own").combine_chunks()
    sizes, own_sizes = (x.value_lengths().to_numpy().astype(np.int64) for x in (items, own))
    names, item = np.unique(items.flatten().to_numpy(), return_inverse=True)
    people = np.zeros(len(names), np.int64)
    people[item] = block.column("people").combine_chunks().flatten().to_numpy()
    width, first = len(names), np.cumsum(sizes) - sizes
    person = np.repeat(np.arange(len(sizes)), own_sizes)
    mine = np.searchsorted(names, own.flatten().to_numpy())

    met = sizes[person]
    at = np.arange(met.sum()) + np.repeat(first[person] - (np.cumsum(met) - met), met)
    pairs, both = np.unique(np.repeat(mine, met) * width + item[at], return_counts=True)
    a, b = np.divmod(pairs, width)
    a, b, both = (x[a != b] for x in (a, b, both))
    score = both / (people[a] + people[b] - both)
    order = np.lexsort((-score, a))
    a, b, score = a[order], b[order], score[order]

    # Each person walks along the neighbours of each own item, best first, past the items they have.
    known = np.sort(np.repeat(np.arange(len(sizes)), sizes) * width + item)
    place, end = np.searchsorted(a, mine), np.searchsorted(a, mine, "right")
    found, left, wanted = [], np.flatnonzero(place < end), np.full(len(mine), k)
    while len(left):
        step = max(1, LOOKUPS // len(left))
        ahead = place[left, None] + np.arange(min(step, int((end[left] - place[left]).max())))
        inside = ahead < end[left, None]
        ahead = np.where(inside, ahead, 0)
        asked = person[left, None] * width + b[ahead]
        new = inside & (known[np.minimum(np.searchsorted(known, asked), len(known) - 1)] != asked)
        count = np.cumsum(new, axis=1)
        row, column = np.nonzero(new & (count <= wanted[left, None]))
        found.append((left[row], ahead[row, column]))
        wanted[left] -= count[:, -1]
        place[left] += ahead.shape[1]
        left = left[(wanted[left] > 0) & (place[left] < end[left])]

    entry, near = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (zip(*found) if found else ((), ())))
    who, score, a, b = person[entry], score[near], a[near], b[near]
    order = np.lexsort((a, -score, b, who))
    who, score, a, b = (x[order] for x in (who, score, a, b))
    once = np.append(True, (who[1:] != who[:-1]) | (b[1:] != b[:-1]))[:len(who)]
    who, score, a, b = (x[once] for x in (who, score, a, b))
    order = np.lexsort((b, -score, who))
    who, score, a, b = (x[order] for x in (who, score, a, b))
    best = np.arange(len(who)) - np.searchsorted(who, who) < k
    return pa.table({"person": block.column("person").take(pa.array(who[best])), "item": names[b[best]], "score": score[best], "because": names[a[best]]})


def by_frequent_items(chosen: DataFrame, items: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """Items that people lack and that resemble one of their frequent items.

    Of an item's neighbours, best first, a person with n items needs the first n + k - 1 at most.
    """
    mine = chosen.join(F.broadcast(items.where("block IS NULL").select("item", F.col("people").alias("of_a"))), "item").withColumnRenamed("item", "a")
    both = mine.join(chosen, "person").where("a != item").groupBy("a", "of_a", "item").agg(F.count("*").alias("both"))
    scored = both.join(items, "item").select("a", "item", (F.col("both") / (F.col("of_a") + F.col("people") - F.col("both"))).alias("score"))
    similar = stage_table(scored.withColumn("place", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("score"), "item"))), "frequent-items")
    places = mine.join(sizes, "person").select("person", "a", F.explode(F.sequence(F.lit(1), (F.col("n") + k - 1).cast("int"))).alias("place"))
    return places.join(similar.hint("merge"), ["a", "place"]).join(chosen, ["person", "item"], "left_anti").select("person", "item", "score", F.col("a").alias("because"))


def recommend(chosen: DataFrame, k: int) -> DataFrame:
    """The ``k`` items most similar to any item of each person, among those they lack.

    ``chosen`` has distinct ``person`` and ``item`` (long) and should be cheap to read. Returns
    ``person``, ``position`` from 1, ``item``, ``score`` and ``because``, the person's item that it
    resembles. Ties go to the smaller item.

    Items are dealt into blocks. A person's items are sent once to each block that holds one of
    them, and pairs of items are counted there, so they are never stored. Items of so many people that
    they would fill a block alone are counted by sums over all tasks.
    """
    sizes = stage_table(chosen.groupBy("person").agg(F.count("*").alias("n")), "choice-counts")
    facts = stage_table(chosen.join(sizes, "person", "left").groupBy("item").agg(F.count("*").alias("people"), F.sum("n").alias("pairs")), "chosen-items")
    held = facts.agg(F.sum("pairs").alias("pairs"), F.count_if(F.col("pairs") > BLOCK_PAIRS).alias("frequent")).first()
    blocks = math.ceil((held["pairs"] or 1) / BLOCK_PAIRS)
    items = facts.select("item", "people", F.when(~(F.col("pairs") > BLOCK_PAIRS), F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")).alias("block"))
    baskets = stage_table(chosen.where("person IS NOT NULL").join(items, "item").groupBy("person").agg(
        F.collect_list(F.struct("item", "people", "block")).alias("all")), "baskets")
    spread = baskets.select("person", "all", F.explode(F.array_compact(F.array_distinct("all.block"))).alias("block")).select(
        "block", "person", F.col("all.item").alias("items"), F.col("all.people").alias("people"),
        F.filter("all", lambda x: x["block"] == F.col("block"))["item"].alias("own"))
    kind = chosen.schema["person"].dataType.simpleString()
    # Named, so that Spark doesn't merge tasks: a block is small until its pairs are counted.
    found = spread.repartition(blocks, "block").groupBy("block").applyInArrow(lambda block: best_unknown(block.drop_columns("block"), k), f"person {kind}, item long, score double, because long")
    if held["frequent"]:
        found = found.unionByName(by_frequent_items(chosen.where("person IS NOT NULL"), items, sizes, k))
    best = found.repartition("person").groupBy("person", "item").agg(F.min(F.struct((-F.col("score")).alias("score"), "because")).alias("best"))
    place = F.row_number().over(Window.partitionBy("person").orderBy("best.score", "item"))
    return best.withColumn("position", place).where(F.col("position") <= k).select(
        "person", "position", "item", (-F.col("best.score")).alias("score"), "best.because")
