"""Near-duplicate documents by SimHash fingerprints and covering bit masks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from assay.llm.components import connected_components
from assay.llm.storage import materialize
from assay.llm.texts import text_slices
from assay.sources import read_raw

SEED = 42
CHUNK = 1 << 16
BLOCK_ROWS = 4_096


def fingerprint(text: str, shingle: int) -> int:
    """The 64-bit SimHash of a text's word shingles.

    Words lie between ASCII white space; A-Z count as a-z. Each run of ``shingle`` words
    (the whole text if it has fewer), joined by spaces, is hashed, repeats included. A bit is
    set if it is in more than half of the hashes. Without words the fingerprint is 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle, len(words)) - 1
    pairs = zip(starts[:len(words) - last].tolist(), ends[last:].tolist())
    hashes = np.fromiter((xxh64_intdigest(joined[a:b], SEED) for a, b in pairs), "<u8", len(words) - last)
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), CHUNK):
        counts += np.unpackbits(hashes[i:i + CHUNK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def with_fingerprints(docs: DataFrame, shingle: int, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of ``text`` (null: no words) as a signed 64-bit column."""
    schema = docs.select("*", F.lit(0).cast("long").alias(name)).schema
    at = docs.columns.index("text")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint(t or "", shingle) for part in text_slices([batch.select([at]).rename_columns(["text"])])
                     for t in part.column(0).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.int64())], [*batch.schema.names, name])

    return docs.mapInArrow(add, schema)


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """Bit masks such that any two 64-bit numbers within ``radius`` agree on all bits of one.

    Every bit gets a vector of ``radius + 1`` bits, not all zero. The mask of a non-zero vector
    v keeps the bits whose vector has an odd overlap with v. The vectors of ``radius`` differing
    bits span less than the whole space, so some v has an even overlap with all of them: its mask
    drops every differing bit. Bits share vectors as evenly as possible, so masks keep about half.
    """
    count = (1 << radius + 1) - 1
    order = np.random.default_rng(seed).permutation(64)
    vectors = [int(order[i]) % count + 1 for i in range(64)]
    return [sum(1 << i for i, own in enumerate(vectors) if (own & v).bit_count() & 1) for v in range(1, count + 1)]


def link_bucket(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within ``radius`` bits in one bucket of numbers.

    With ``right``, only links between the two sides count. Spreads from one number to all that
    it reaches; each number found leaves the search, so a tight group costs little more than its
    size and never yields all its pairs.
    """
    sides = [left] if right is None else [left, right]
    rest, a, b = [s.copy() for s in sides], [], []
    while len(rest[0]) and len(rest[-1]):
        queue, root = [(0, rest[0][0])], rest[0][0]
        rest[0] = rest[0][1:]
        while queue:
            side, x = queue.pop()
            other = len(sides) - 1 - side
            near = np.bitwise_count(rest[other] ^ x) <= radius
            found = rest[other][near]
            rest[other] = rest[other][~near]
            a += [root] * len(found)
            b += found.tolist()
            queue += [(other, y) for y in found]
    return np.array(a, np.uint64), np.array(b, np.uint64)


def link_fingerprints(marks: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``fingerprint``) that connect all
    that lie within ``radius`` bits of each other, directly or through others.

    Fingerprints meet in a bucket if they agree on a covering mask. Buckets are cut into blocks
    of about ``BLOCK_ROWS``, and each pair of blocks is searched by itself, so memory is bounded
    and large buckets spread over tasks.
    """
    mask = F.explode(F.array(*[F.struct(F.lit(i).alias("table"), F.lit(m - (1 << 64) if m >> 63 else m).alias("mask"))
                               for i, m in enumerate(covering_masks(radius))])).alias("m")
    kept = marks.select("fingerprint", mask).select("fingerprint", "m.table", F.col("fingerprint").bitwiseAND(F.col("m.mask")).alias("key"))
    shared = kept.groupBy("table", "key").agg(F.count("*").alias("n")).where("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    # Spark sizes both sides as if no row had been multiplied, and would send millions of rows to every task through the driver.
    met = (kept.join(shared.hint("merge"), ["table", "key"]).withColumn("blocks", blocks).withColumn("own", own)
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .select("fingerprint", F.xxhash64("table", "key", F.least("own", "other"), F.greatest("own", "other")).alias("bucket"),
                   ((F.col("own") > F.col("other")).cast("int") + (F.col("own") != F.col("other")).cast("int")).alias("side")))

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
        for batch in _then_none(batches):
            if batch is not None:
                new = [batch.column("fingerprint").to_numpy().view(np.uint64), batch.column("bucket").to_numpy(), batch.column("side").to_numpy()]
                held = [np.concatenate(x) for x in zip(held, new)]
            marks, buckets, sides = held
            bounds = np.flatnonzero(np.diff(buckets)) + 1
            end = len(buckets) if batch is None else bounds[-1] if len(bounds) else 0
            a, b = link_buckets(marks[:end], buckets[:end], sides[:end], radius)
            held = [x[end:] for x in held]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return met.repartition("bucket").sortWithinPartitions("bucket", "side").mapInArrow(link, "a long, b long").distinct()


def _then_none(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def link_buckets(marks: np.ndarray, buckets: np.ndarray, sides: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal ``buckets``; buckets of two, the most by far, all at once."""
    starts = np.concatenate([[0], np.flatnonzero(np.diff(buckets)) + 1, [len(buckets)]]) if len(buckets) else np.zeros(1, np.int64)
    sizes = np.diff(starts)
    two = starts[:-1][sizes == 2]
    near = two[np.bitwise_count(marks[two] ^ marks[two + 1]) <= radius]
    a, b = [marks[near]], [marks[near + 1]]
    for start, size in zip(starts[:-1][sizes > 2].tolist(), sizes[sizes > 2].tolist()):
        own, side = marks[start:start + size], sides[start:start + size]
        parts = (own, None) if side[0] == 0 else (own[side == 1], own[side == 2])
        found = link_bucket(*parts, radius)
        a.append(found[0])
        b.append(found[1])
    return np.concatenate(a), np.concatenate(b)


def group_fingerprints(rows: DataFrame, radius: int) -> DataFrame:
    """``fingerprint`` and ``component_id`` of all fingerprints of ``rows`` (``doc_id``, ``fingerprint``).

    ``component_id`` is the smallest ``doc_id`` among all documents linked to the fingerprint
    directly or through others. It is null only if none of them has an id.

    Joins here and on the result shuffle both sides. Spark compares the compressed size of stored
    tables with its broadcast limit, but the driver would hold them several times larger.
    """
    marks = materialize(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "fingerprints")
    roots = connected_components(link_fingerprints(marks, radius)).withColumnRenamed("node", "fingerprint")
    rooted = materialize(marks.join(roots.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")
    # Spark splits the partition of a hot key only in joins of stored tables.
    least = materialize(rooted.groupBy("root").agg(F.min("least").alias("component_id")), "components")
    return materialize(rooted.join(least.hint("merge"), "root").select("fingerprint", "component_id"), "grouped-fingerprints")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs`` (``doc_id``, ``text``)."""
    rows = materialize(with_fingerprints(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), shingle)
                       .select("doc_id", "fingerprint"), "document-fingerprints")
    return rows.join(group_fingerprints(rows, radius).hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows without an id come last; of rows equal in id and fingerprint one stays. All columns are
    kept, and documents without a near duplicate always stay.
    """
    mark, order = "_fingerprint", "_id_order"
    columns = docs.columns
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    marked = materialize(with_fingerprints(docs, shingle, mark), "fingerprinted")
    rows = marked.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(mark).alias("fingerprint"), key.alias("id_order"))
    groups = group_fingerprints(rows, radius)
    first = F.min(F.struct("id_order", "fingerprint"))
    kept = (rows.join(groups.hint("merge"), "fingerprint").withColumn("group", F.coalesce("component_id", "fingerprint"))
            .groupBy("group", F.col("component_id").isNull()).agg(first.alias("first"))
            .select(F.col("first.fingerprint").alias(mark), F.col("first.id_order").alias(order)))
    return marked.withColumn(order, key).join(kept, [mark, order], "left_semi").dropDuplicates([mark, order]).select(*columns)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all documents: shingles of four words, at most four bits apart."""
    found = near_duplicates(read_raw(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
