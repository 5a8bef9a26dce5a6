"""What each text filter removes in every order of applying them, and its fair share of the removals.

The filters applied so far form a subset; the subsets form a lattice whose edges each apply one
more filter. What an edge removes does not depend on the order before it. So the documents are
counted once per combination of failed filters, and all orders are read from the edges.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assay.llm.storage import materialize
from assay.sources import read_raw

WORD = r"[^\x20\x09-\x0D]+"
COUNTS = ("documents", "good", "toxic")


def path_weights(filters: int) -> dict[tuple[int, int], int]:
    """For each edge (subset, filter) of the lattice, how many orders run along it.

    Subsets are bit masks. Orders reaching a subset are counted forwards from the empty one,
    orders leaving it backwards from the full one.
    """
    full = (1 << filters) - 1
    reaching, leaving = {0: 1}, {full: 1}
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return {(state, f): reaching[state] * leaving[state | 1 << f]
            for state in range(full) for f in range(filters) if not state >> f & 1}


def count_failures(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Documents, good ones and toxic ones per ``part`` and ``mask`` of failed filters.

    ``rows`` has ``part``, a boolean column per filter, true if the document fails it, and
    ``good`` and ``toxic`` (0 or 1).
    """
    mask = sum((F.when(F.col(name), 1 << i).otherwise(0) for i, name in enumerate(filters)), F.lit(0))
    return rows.groupBy("part", mask.cast("int").alias("mask")).agg(
        F.count("*").alias("documents"), F.sum("good").cast("long").alias("good"), F.sum("toxic").cast("long").alias("toxic"))


def audit_orders(rows: DataFrame, filters: Sequence[str]) -> DataFrame:
    """One row per part, order of the filters and step, with what the step does in that order.

    ``filters`` are single-letter columns of ``rows`` (see ``count_failures``). Returns ``part``,
    ``filter_order`` (the letters in order), ``step`` (from 1; its filter is that letter) and the
    counts ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    removed earlier), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (good and toxic ones removed) and ``shapley`` (removed by its filter, summed
    over all orders). There are as many rows per part for any number of documents.
    """
    spark, letters = rows.sparkSession, range(len(filters))
    edges = [F.struct(F.lit(state).alias("state"), F.lit(f).alias("filter"), F.lit(weight).cast("long").alias("weight"))
             for (state, f), weight in path_weights(len(filters)).items()]
    steps = [("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), f)
             for order in permutations(letters) for k, f in enumerate(order)]
    step = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")

    counted = materialize(count_failures(rows, filters), "filter-failures")
    at_edge = F.col("mask").bitwiseAND(F.col("state"))
    fails = F.call_function("shiftright", F.col("mask"), F.col("filter")).bitwiseAND(F.lit(1)) == 1
    removed = fails & (at_edge == 0)
    bit = F.call_function("shiftleft", F.lit(1), F.col("filter"))

    def total(condition: Column, name: str) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    # A part has a row per combination of failures at most, and each of them meets every edge.
    along = (counted.select("*", F.explode(F.array(*edges)).alias("e")).select("part", "mask", *COUNTS, "e.*").groupBy("part", "state", "filter", "weight").agg(
        total((at_edge == 0) & ~fails, "documents").alias("kept"), total(removed, "documents").alias("removed"),
        total(fails & (at_edge != 0), "documents").alias("redundant"), total(F.col("mask") == bit, "documents").alias("unique_fails"),
        total(removed, "good").alias("good_lost"), total(removed, "toxic").alias("toxic_lost")))
    along = materialize(along, "filter-edges")
    shares = along.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("weight")).alias("shapley"))
    return (along.drop("weight").join(shares, ["part", "filter"]).join(F.broadcast(step), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"))


def text_failures(text: Column) -> Mapping[str, Column]:
    """Conditions A to D on a text: too short, repetitive, shouting, or with markup characters."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` (the source), failures ``A`` to ``E``, ``good`` and ``toxic`` of each document.

    E holds if the text is identical to that of a smaller ``doc_id``, anywhere in the table. A
    document without an id counts as the largest; of repeated rows with the smallest id none
    fails. A null text is empty, and a null source an empty one. ``labels`` (``doc_id``,
    ``quality``, ``toxic``) may cover some documents only.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    marks = text_failures(F.col("whole"))
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    rows = materialize(docs.select(order.alias("id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), text.alias("whole"))
                       .select("id", "part", F.unhex(F.sha2("whole", 256)).alias("copies"), *[c.alias(n) for n, c in marks.items()]), "failures")
    firsts = materialize(rows.groupBy("copies").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-texts")
    known = labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return (rows.join(firsts, "copies", "left").join(known, "id", "left")
            .select("part", *marks, F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E"),
                    F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic")))


def run_audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five common text filters on all documents, per source and in all 120 orders."""
    rows = document_failures(read_raw(spark, data_dir, "documents"), read_raw(spark, data_dir, "labels"))
    return audit_orders(rows, "ABCDE")
