"""Dealing documents into shards of equal bytes, with copies kept together.

Longest-processing-time scheduling: groups of equal texts, largest first, each go to the shard
with the least bytes so far. Groups of nearly one size are interchangeable, so the schedule is
made from the number of groups per size class, which stays small for any number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.numbering import number_rows
from assay.llm.storage import materialize
from assay.sources import read_raw

# Leading bits of a group's size that name its class: classes span under 0.4 % of their size and
# there are at most 64 * 256 of them.
CLASS_BITS = 9
ROW_BYTES = 16


def size_class(size: Column) -> Column:
    """``size`` with all but its leading bits cleared."""
    spare = F.greatest(F.length(F.bin(size)) - CLASS_BITS, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", size, spare), spare)


def schedule(classes: list[tuple[int, int, int]], shards: int) -> list[tuple[int, list[int]]]:
    """Groups per shard for each size class.

    ``classes`` holds (class, groups, bytes). Returns, for each class, how many of its groups
    the shards up to and including each one get. The result is that of sending the groups one
    by one to the least-loaded shard, in a time that does not depend on their number.
    """
    loads, out = [(0.0, s) for s in range(shards)], []
    for name, groups, size in sorted(classes, reverse=True):
        mean, counts, below = size / groups, [0] * shards, 0.0
        # The level that the least-loaded shards reach if the groups are poured over them.
        ranked = sorted(load for load, _ in loads)
        for k, load in enumerate(ranked, 1):
            below += load
            level = (below + size) / k
            if k == shards or level <= ranked[k]:
                break
        for load, s in loads:
            counts[s] = max(0, int((level - load) // mean))
        loads = [(load + counts[s] * mean, s) for load, s in loads]
        heapq.heapify(loads)
        # Whole groups leave less than one per shard.
        for _ in range(groups - sum(counts)):
            load, s = loads[0]
            counts[s] += 1
            heapq.heapreplace(loads, (load + mean, s))
        ends, end = [], 0
        for n in counts:
            end += n
            ends.append(end)
        out.append((name, ends))
    return out


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of every document (``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (bytes of the text and ``ROW_BYTES`` for the row),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard). Equal
    texts share a shard; a null text counts as an empty one. The shards' bytes are near equal
    unless one group of copies is larger than a shard's share, which then has a shard of its own.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.octet_length(text) + F.lit(ROW_BYTES)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("copies")), "shard-rows")
    groups = materialize(rows.groupBy("copies").agg(F.sum("size").alias("bytes")).withColumn("class", size_class(F.col("bytes"))), "shard-groups")
    classes = groups.groupBy("class").agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes")).collect()
    plan = docs.sparkSession.createDataFrame(schedule([tuple(r) for r in classes], shards), "class long, ends array<long>")
    # The plan has a row per size class: a few megabytes at most.
    placed = (number_rows(groups.select("copies", "class"), "class", [F.col("copies")], "place").join(F.broadcast(plan), "class")
              .select("copies", F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard")))
    dealt = materialize(rows.join(placed, "copies").drop("copies"), "shard-documents")
    return number_rows(dealt, "shard", [F.col("doc_id"), F.col("text_crc32")], "slot")


def run_assign_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    dealt = assign_shards(read_raw(spark, data_dir, "documents"), 40)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
