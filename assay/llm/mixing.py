"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.storage import materialize
from assay.operators.selection import select_places
from assay.sources import read_raw

WORD = r"[^\x20\x09-\x0D]+"
MARK = r"[!|%$#&*{}<>=]+"
MAX_EPOCHS = 2.0
# With more sources than this, their plan is joined by a shuffle instead of being broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def clean_share(text: Column, words: Column) -> Column:
    """A document's quality weight, in (0, 1]: lower the more runs of markup and symbols per word."""
    marks = F.coalesce(F.regexp_count(text, F.lit(MARK)), F.lit(0))
    return F.greatest(F.lit(0.01), words / F.greatest(words + marks, F.lit(1)))


def source_targets(sizes: dict, weights: Sequence[float], total: float, cap: float = MAX_EPOCHS) -> dict:
    """Words to take from each source.

    Sources in code point order, null last, have ``weights`` in turn and share ``total`` by
    them. None gets more than ``cap`` times its size; what it can't take goes to the others by
    weight, until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, free, left = {}, set(names), min(total, cap * sum(sizes.values()))
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > cap * sizes[s]}
        if not full:
            return targets | {s: weight[s] * unit for s in free}
        targets |= {s: cap * sizes[s] for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def plan_mix(sized: DataFrame, weights: Sequence[float], share: float) -> tuple[DataFrame, bool]:
    """Per source: its size, target, complete epochs, and the key up to which it is taken once more.

    ``sized`` has ``source``, ``size`` and ``key``. ``tied`` rows share the last key, and
    ``taken`` of them are taken. Also tells whether that splits any rows. The last key is found
    by sums over ranges of keys, so no task sees a whole source, however large one is.
    """
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, share * sum(sizes.values()))
    epochs = {s: math.floor(targets[s] / size) if size else 0 for s, size in sizes.items()}
    rest = {s: targets[s] - epochs[s] * size for s, size in sizes.items()}
    ends = select_places(sized, "source", "key", "size", {s: r for s, r in rest.items() if r > 0})
    rows, splits = [], False
    for source, size in sizes.items():
        key, tied, taken = (math.inf if rest[source] > 0 else -1.0), 0, 0
        if source in ends:
            end = ends[source]
            # The document in which the budget ends is taken if that comes nearer to it.
            key, tied = end.value, end.rows
            taken = min(tied, math.floor((rest[source] - end.before) * tied / end.weight + 0.5))
            splits |= 0 < taken < tied
        rows.append((source, size, float(targets[source]), epochs[source], key, tied, taken))
    plan = sized.sparkSession.createDataFrame(
        rows, "mix_source string, source_size long, target double, epochs int, last_key double, tied long, taken long")
    return (F.broadcast(plan) if len(rows) <= BROADCAST_SOURCES else plan), splits


def mix_sources(docs: DataFrame, weights: Sequence[float], share: float, quality: Column | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``) with how often the mix takes each document.

    Adds a struct ``_mix`` with ``size`` (words), ``source_size``, ``target`` (words wanted of
    the source) and ``copies``. The mix takes ``share`` times all words. A source's complete
    epochs come first; the rest is a weighted sample without replacement: each document draws an
    exponential key divided by its quality weight, and the smallest keys are taken up to the
    budget. Draws depend on the document's id, source and text alone, so reruns agree and documents
    without an id are drawn apart. Rows that are equal in all three draw alike; where the budget
    ends among them, as many are taken as it allows. Null texts have no words. ``quality``
    defaults to ``clean_share``. A column named ``_mix`` is replaced.
    """
    text, source = F.col("text").cast("string"), F.col("source").cast("string")
    size = word_count(text)
    weight = clean_share(text, size) if quality is None else quality
    draw = (F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), source, text), 11) + 0.5) / float(1 << 53)
    columns = [size.alias("size"), (-F.log(draw) / weight).alias("key")]
    plan, splits = plan_mix(materialize(docs.select(source.alias("source"), *columns), "mix-keys"), weights, share)
    drawn = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "_mix"]).alias("doc"), source.alias("source"), *columns)
             .join(plan, F.col("source").eqNullSafe(F.col("mix_source"))))
    last = F.col("key") == F.col("last_key")
    chosen = (F.col("key") < F.col("last_key")) | (last & (F.col("taken") == F.col("tied")))
    if splits:
        # Only rows equal to each other are numbered.
        some = last & (F.col("taken") > 0) & (F.col("taken") < F.col("tied"))
        place = F.row_number().over(Window.partitionBy("source", "key").orderBy("size"))
        drawn = drawn.where(~some).withColumn("place", F.lit(0)).unionAll(drawn.where(some).withColumn("place", place))
        chosen = chosen | (F.col("place").between(1, F.col("taken")))
    copies = (F.col("epochs") + chosen.cast("int")).alias("copies")
    return drawn.select("doc.*", F.struct("size", "source_size", "target", copies).alias("_mix"))


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents: sources weigh 5, 2 and 1 in turn and make up 150 % of all words."""
    mixed = mix_sources(read_raw(spark, data_dir, "documents").select("doc_id", "text", "source"), (5, 2, 1), 1.5)
    return mixed.select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", (F.col("_mix.size") * F.col("_mix.copies")).alias("taken"))
