"""Near-duplicate documents by the share of common word shingles: MinHash bands, odd sketches, exact check.

Every distinct shingle set gets MinHash samples. Sets that agree on all samples of a band are
compared by odd sketches: bitmaps that hold the parity of how many samples fall on each bit. The
bits in which two sketches differ tell how many samples differ, most precisely for similar sets.
What the sketches connect is then confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest, xxh64_intdigest

from assay.llm.components import connected_components
from assay.llm.storage import materialize
from assay.llm.texts import filled, split_words, text_slices
from assay.sources import read_raw

# Sets of similarity 0.8 agree on no band in one of 150,000 cases, of 0.85 in one of 40 million.
BANDS, BAND_SAMPLES = 30, 5
SAMPLES = BANDS * BAND_SAMPLES
SKETCH_BITS = 1_024
# How often a pair at the wanted similarity may differ in more bits than the sketches allow.
RISK = 1e-9
# A sketch this near to its bucket's leader is represented by it.
ABSORBED_BITS = 32
BUCKET_ROWS = 4_096
# Shingles of one side that a task compares at once: 4 MB.
BLOCK_SHINGLES = 1 << 19
CHUNK = 2_048

_MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with every bit depending on all bits of ``x``."""
    x = x + np.uint64(_MIX[0])
    x = (x ^ (x >> np.uint64(30))) * np.uint64(_MIX[1])
    x = (x ^ (x >> np.uint64(27))) * np.uint64(_MIX[2])
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted, distinct 64-bit hashes of each text's runs of ``width`` words.

    Words lie between ASCII white space; A-Z count as a-z. Fewer words make one shingle, none
    make an empty set.
    """
    codes, distinct, starts = split_words(pc.ascii_lower(filled(texts)))
    words = np.fromiter((xxh64_intdigest(w) for w in distinct.cast(pa.large_binary()).to_pylist()), np.uint64, len(distinct))[codes]
    counts = np.diff(starts)
    at = np.arange(len(words))
    ends = np.repeat(starts[1:], counts)
    hashes = np.zeros(len(words), np.uint64)
    for i in range(width):
        hashes = np.where(at + i < ends, mixed(hashes ^ words[np.minimum(at + i, len(words) - 1)]), hashes) if len(words) else hashes
    for start, n in zip(starts[:-1].tolist(), counts.tolist()):
        yield np.unique(hashes[start:start + (max(n - width + 1, 1) if n else 0)])


@cache
def _functions() -> tuple[np.ndarray, np.ndarray]:
    """The salts and odd factors of the sampling functions, one column each."""
    seeds = mixed(np.arange(2 * SAMPLES, dtype=np.uint64))[:, None]
    return seeds[:SAMPLES], seeds[SAMPLES:] | np.uint64(1)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """For each sampling function the smallest value over a non-empty set."""
    salts, factors = _functions()
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), CHUNK):
        np.minimum(least, ((shingles[i:i + CHUNK] ^ salts) * factors).min(axis=1), out=least)
    return least


def odd_sketch(samples: np.ndarray) -> bytes:
    """A bitmap with each bit telling whether an odd number of samples fall on it."""
    places = mixed(samples ^ mixed(np.arange(SAMPLES, dtype=np.uint64))) % np.uint64(SKETCH_BITS)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).tobytes()


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per band, equal for sets that agree on all samples of the band."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples.reshape(BANDS, BAND_SAMPLES).T:
        keys = mixed(keys ^ column)
    return keys.view(np.int64)


@cache
def sketch_limit(similarity: float) -> int:
    """The differing bits that sets of at least ``similarity`` exceed with a chance of ``RISK`` at most.

    Each differing sample flips two random bits; the number of samples that differ is binomial.
    """
    odd = np.zeros(SKETCH_BITS + 1)
    odd[0] = 1.0
    steps, up = np.arange(SKETCH_BITS + 1), 1 - np.arange(SKETCH_BITS + 1) / SKETCH_BITS
    total = np.zeros(SKETCH_BITS + 1)
    for differing in range(SAMPLES + 1):
        total += odd * math.comb(SAMPLES, differing) * (1 - similarity) ** differing * similarity ** (SAMPLES - differing)
        for _ in range(2):
            flipped = np.zeros_like(odd)
            flipped[1:] = (odd * up)[:-1]
            flipped[:-1] += (odd * steps / SKETCH_BITS)[1:]
            odd = flipped
    return int(np.argmax(np.cumsum(total[::-1])[::-1] <= RISK)) - 1


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``, ``text_key``) the size ``n``, ``identity``, ``sketch`` and ``bands`` of its set."""
    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            n, identity, sketches, bands = [], [], [], []
            for own in shingle_sets(part.column("text"), width):
                samples = min_hashes(own) if len(own) else None
                n.append(len(own))
                identity.append(xxh3_128_digest(own.tobytes()))
                sketches.append(None if samples is None else odd_sketch(samples))
                bands.append(None if samples is None else band_keys(samples))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(n, pa.int64()), pa.array(identity, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "text_key", "n", "identity", "sketch", "bands"])

    return docs.mapInArrow(describe, "doc_id long, text_key long, n long, identity binary, sketch binary, bands array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """``row`` and the ``shingles`` of its ``text`` for each row of ``docs``."""
    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            sets = [own.view(np.int64) for own in shingle_sets(part.column("text"), width)]
            yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(sets, pa.list_(pa.int64()))], ["row", "shingles"])

    return docs.select("row", "text").mapInArrow(shingle, "row long, shingles array<long>")


def _sketches(column: pa.Array) -> np.ndarray:
    """Binary sketches as rows of 64-bit numbers."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(len(column), -1)


def _distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right).sum(axis=1, dtype=np.int64)


def lead_buckets(rows: np.ndarray, buckets: np.ndarray, sketches: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links (``a``, ``b``) within runs of equal ``buckets``, and the places of the buckets' leaders.

    The first row left in a bucket leads; rows within ``ABSORBED_BITS`` of it leave the search.
    Rows within ``limit`` of each other end up connected: their leaders are at most twice
    ``ABSORBED_BITS`` farther apart, and leaders that near are connected. What is known to be
    connected gets no further link, so a group of any size yields about one link per row.
    """
    left, a, b, leaders = np.arange(len(rows)), [], [], []
    label = left.copy()
    while len(left):
        new = np.concatenate([[True], buckets[left][1:] != buckets[left][:-1]])
        first = left[new][np.cumsum(new) - 1]
        apart = _distance(sketches[left], sketches[first])
        near = (apart <= limit + 2 * ABSORBED_BITS) & (label[left] != label[first])
        a.append(rows[first[near]])
        b.append(rows[left[near]])
        label[left[near]] = label[first[near]]
        leaders.append(left[new])
        left = left[apart > ABSORBED_BITS]
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b]), np.concatenate([none, *leaders])


def link_sketches(sketched: DataFrame, limit: int) -> DataFrame:
    """Links ``a``, ``b`` between rows (``row``, ``bucket``, ``part``, ``sketch``), and leaders (``a`` null).

    Leaders keep their ``bucket`` and ``sketch``. Each ``part`` of a bucket is searched by itself.
    """
    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in (*_tables(batches), None):
            held = batch if held is None else held if batch is None else pa.concat_tables([held, batch])
            if held is None:
                return
            keys = held.column("key").to_numpy()
            bounds = np.flatnonzero(np.diff(keys)) + 1
            end = len(keys) if batch is None else bounds[-1] if len(bounds) else 0
            now, held = held.slice(0, end).combine_chunks(), held.slice(end)
            if end:
                rows, buckets = now.column("row").to_numpy(), now.column("bucket")
                a, b, leaders = lead_buckets(rows, keys[:end], _sketches(now.column("sketch")), limit)
                yield pa.RecordBatch.from_pydict({"a": pa.array(a), "b": pa.array(b), "bucket": pa.nulls(len(a), pa.int64()), "sketch": pa.nulls(len(a), pa.binary())})
                kept = now.take(pa.array(leaders)).combine_chunks()
                yield pa.RecordBatch.from_arrays([pa.nulls(len(leaders), pa.int64()), *[kept.column(c).combine_chunks() for c in ("row", "bucket", "sketch")]],
                                                 ["a", "b", "bucket", "sketch"])

    keyed = sketched.select("row", "bucket", "sketch", F.xxhash64("bucket", "part").alias("key"))
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "a long, b long, bucket long, sketch binary")


def _tables(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    for batch in batches:
        yield pa.Table.from_batches([batch])


def cluster_sets(sets: DataFrame, similarity: float) -> DataFrame:
    """``row`` and ``cluster`` of distinct sets (``row``, ``sketch``, ``bands``) that sketches connect.

    Sets of at least ``similarity`` share a cluster; less similar ones may. Sets that meet no
    other are left out. A bucket with many sets is searched in parts, then by the parts' leaders.
    """
    limit = sketch_limit(similarity)
    keyed = sets.select("row", F.explode("bands").alias("bucket"))
    shared = materialize(keyed.groupBy("bucket").agg(F.count("*").alias("met")).where("met > 1"), "shared-bands")
    parts = F.ceil(F.col("met") / BUCKET_ROWS)
    met = (keyed.join(shared, "bucket").withColumn("part", F.pmod(F.xxhash64("row"), parts))
           .join(sets.select("row", "sketch"), "row"))
    within = materialize(link_sketches(met, limit), "band-links")
    large = shared.where(F.col("met") > BUCKET_ROWS).select("bucket")
    leaders = within.where("a IS NULL").select(F.col("b").alias("row"), "bucket", "sketch", F.lit(0).alias("part")).join(large, "bucket")
    links = within.unionByName(link_sketches(leaders, limit)).where("a IS NOT NULL").select("a", "b")
    return connected_components(links).select(F.col("node").alias("row"), F.col("root").alias("cluster"))


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets of distinct values have at least ``percent`` of all their values in common."""
    both = len(np.intersect1d(left, right, assume_unique=True))
    return 100 * both >= percent * (len(left) + len(right) - both)


def confirm_rest(members: DataFrame, limit: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` of the sets that are not linked to their cluster's centre.

    ``members`` has ``cluster``, ``row``, ``n``, ``sketch``, ``shingles`` and whether the set is
    ``central``. Both kinds are cut into blocks; each block of the rest meets every block of its
    cluster. So a task holds two blocks, and central sets never meet each other.
    """
    volume = materialize(members.groupBy("cluster").agg(
        F.ceil(F.sum(F.when(~F.col("central"), F.col("n"))) / BLOCK_SHINGLES).alias("rest"),
        F.ceil(F.sum(F.when(F.col("central"), F.col("n"))) / BLOCK_SHINGLES).alias("centre")), "cluster-blocks")
    block = F.pmod(F.xxhash64("row"), F.when(F.col("central"), F.col("centre")).otherwise(F.col("rest")))
    blocks = F.sequence(F.lit(0).cast("long"), F.when(F.col("central"), F.col("rest")).otherwise(F.col("centre") + F.col("rest")) - 1)
    other = F.col("met") - F.col("centre")
    placed = (members.join(volume.where("rest > 0"), "cluster").withColumn("block", block).withColumn("met", F.explode(blocks))
              .withColumn("one", F.when(F.col("central"), F.col("met")).when(other < 0, F.col("block")).otherwise(F.least("block", other)))
              .withColumn("two", F.when(F.col("central"), F.col("block")).when(other < 0, F.col("met")).otherwise(F.col("centre") + F.greatest("block", other)))
              .select("cluster", "one", "two", "block", "central", "row", "sketch", "shingles"))

    def meet(group: pa.Table) -> pa.Table:
        rows, central, block = (group.column(c).to_numpy() for c in ("row", "central", "block"))
        sketches, shingles = _sketches(group.column("sketch")), group.column("shingles").to_numpy()
        first = ~central & (block == group.column("one")[0].as_py())
        second = np.flatnonzero(first if first.all() else ~first)
        # Central sets are connected already, and so is all that links to one of them.
        labels, links = np.where(central, -1, np.arange(len(rows))), []
        for i in np.flatnonzero(first):
            apart = _distance(sketches[second], sketches[i])
            for j in second[np.argsort(apart, kind="stable")[:np.count_nonzero(apart <= limit)]]:
                if labels[i] != labels[j] and alike(shingles[i], shingles[j], percent):
                    links.append((rows[i], rows[j]))
                    labels[labels == labels[i]] = labels[j]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    return placed.groupBy("cluster", "one", "two").applyInArrow(meet, "a long, b long")


def link_sets(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect sets with at least ``percent`` of all their shingles in common.

    ``members`` has ``cluster``, ``row``, ``copies``, ``n``, ``sketch`` and ``shingles``. In each
    cluster the set with the most copies is the centre, which most others resemble. All are
    compared with it; only the rest is compared further.
    """
    best = members.groupBy("cluster").agg(F.max(F.struct("copies", -F.col("row"))).alias("best"))
    centres = materialize(best.select("cluster", (-F.col("best.col2")).alias("row")).join(members.drop("cluster"), "row").select(
        "cluster", F.col("row").alias("centre_row"), F.col("n").alias("centre_n"), F.col("shingles").alias("centre_shingles")), "set-centres")
    both = F.size(F.array_intersect("shingles", "centre_shingles"))
    compared = materialize(members.join(centres, "cluster").select(
        "cluster", "row", "centre_row", (100 * both >= percent * (F.col("n") + F.col("centre_n") - both)).alias("central")), "compared-sets")
    going = materialize(compared.groupBy("cluster").agg(F.bool_and("central").alias("done")).where("NOT done").select("cluster"), "open-clusters")
    rest = compared.join(going, "cluster").join(members.drop("cluster"), "row")
    links = compared.where("central").select(F.col("centre_row").alias("a"), F.col("row").alias("b"))
    return links.unionByName(confirm_rest(rest, sketch_limit(percent / 100), percent))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents are linked if at least ``percent`` of all their distinct shingles of ``width``
    words are common. ``component_id`` is the smallest ``doc_id`` reachable by links. A null text
    has no words; documents without words are linked with nothing. Rows without an id are linked
    as others; ``component_id`` is null only if no row reached has one. Repeated rows are alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    stored = materialize(sketch_documents(docs, width).withColumn("row", F.monotonically_increasing_id()), "document-sketches")
    distinct = materialize(stored.where("n > 0").groupBy("identity").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("least"), F.count("*").alias("copies")), "distinct-sets")
    clusters = materialize(cluster_sets(stored.select("row", "sketch", "bands").join(distinct.select("row"), "row"), percent / 100), "set-clusters")
    # Only the few texts in clusters are read again, found by id and a hash of the text.
    wanted = materialize(clusters.join(distinct.select("row", "copies"), "row").join(stored.select("row", "doc_id", "text_key", "n", "sketch"), "row"), "clustered-sets")
    texts = docs.alias("d").join(wanted.alias("w").hint("shuffle_hash"), (F.col("d.text_key") == F.col("w.text_key")) & F.col("d.doc_id").eqNullSafe(F.col("w.doc_id")))
    members = materialize(full_sets(texts.select("w.row", "d.text"), width).join(wanted.select("cluster", "row", "copies", "n", "sketch"), "row"), "shingle-sets")
    roots = connected_components(link_sets(members, percent)).withColumnRenamed("node", "row")
    rooted = materialize(distinct.join(roots, "row", "left").select("identity", "least", F.coalesce("root", "row").alias("root")), "rooted-sets")
    least = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "set-components")
    named = materialize(rooted.join(least, "root").select("identity", "component_id"), "named-sets")
    return stored.select("doc_id", "n", "identity").join(named, "identity", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: at least 80 % of the two-word shingles in common."""
    found = similar_documents(read_raw(spark, data_dir, "documents"), width=2, percent=80)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
