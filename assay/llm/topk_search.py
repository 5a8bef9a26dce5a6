"""Exact search for the vectors with the largest inner product, by the threshold algorithm.

Vectors lie in lists sorted by each dimension. Going down all lists at once, every vector met is
scored; the values at the current depth bound the score of all that are not met yet. A query is
done when that bound is below its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assay.llm.storage import materialize
from assay.sources import read_raw

# Vectors that meet in one task take this much memory on each side; a few working copies come on top.
BLOCK_BYTES = 16 << 20
# Queries of a block that are scored together.
ASKED_AT_ONCE = 1_024
STEP = 512
# Sums of whole numbers below this are exact in double precision.
EXACT = float(1 << 53)
NOTHING = np.iinfo(np.int64).max


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query, id, score) of one block of whole-numbered vectors for each query.

    Ties go to the smaller id, and a query never finds its own id. The lists are read from both
    ends, since a negative query component favours small values.
    """
    n, size = vectors.shape
    largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * max(size, 1)
    kind = np.float64 if largest < EXACT else np.int64
    order = np.argsort(vectors, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    depth = np.minimum(ranks, n - 1 - ranks).min(axis=1) if size else np.zeros(n, np.int64)
    met = np.lexsort([ids, depth])
    in_lists = np.take_along_axis(vectors, order, axis=0).astype(kind)
    rows, met_ids = vectors[met].astype(kind), ids[met]
    found = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in range(0, len(queries), ASKED_AT_ONCE):
        asked = slice(start, start + ASKED_AT_ONCE)
        best_ids, best = _descend(rows, met_ids, depth[met], in_lists, query_ids[asked], queries[asked].astype(kind), k)
        held = best_ids != NOTHING
        for column, values in zip(found, (np.repeat(query_ids[asked], held.sum(axis=1)), best_ids[held], best[held])):
            column.append(values)
    return tuple(np.concatenate(column) for column in found)


def _descend(rows: np.ndarray, ids: np.ndarray, depth: np.ndarray, in_lists: np.ndarray, query_ids: np.ndarray,
             queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best ``rows`` for each query; places left over hold ``NOTHING``.

    ``rows`` come in the order in which the lists reach them, at ``depth`` steps from an end.
    """
    n = len(rows)
    up, down = np.maximum(queries, 0), np.minimum(queries, 0)
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(queries), k), NOTHING)
    going, at = np.arange(len(queries)), 0
    while at < n and len(going):
        stop = min(at + STEP, n)
        scores = (queries[going] @ rows[at:stop].T).astype(np.int64)
        found = np.broadcast_to(ids[at:stop], scores.shape)
        own = found == query_ids[going][:, None]
        scores = np.concatenate([best[going], np.where(own, np.iinfo(np.int64).min, scores)], axis=1)
        found = np.concatenate([best_ids[going], np.where(own, NOTHING, found)], axis=1)
        top = np.lexsort([found, ~scores], axis=1)[:, :k]
        best[going], best_ids[going] = np.take_along_axis(scores, top, 1), np.take_along_axis(found, top, 1)
        if stop < n:
            # All vectors still unmet lie between the two ends reached in every list.
            reached = int(depth[stop])
            bound = up[going] @ in_lists[n - 1 - reached] + down[going] @ in_lists[reached]
            going = going[best[going, -1] <= bound]
        at = stop
    return best_ids, best


def whole_vectors(df: DataFrame, id_column: str, column: str, scale: int) -> DataFrame:
    """``id`` and ``vector`` of whole numbers ``floor(scale * x)``, without unusable vectors.

    Rows without an id, and vectors that are null or hold a null, NaN or infinite component,
    are left out.
    """
    as_double = F.col(column).cast("array<double>")
    usable = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return (df.where(F.col(id_column).isNotNull() & as_double.isNotNull() & F.coalesce(usable, F.lit(False)))
            .select(F.col(id_column).cast("long").alias("id"), F.transform(as_double, lambda x: F.floor(x * scale)).alias("vector")))


def blocks_of(df: DataFrame) -> int:
    """How many blocks of ``BLOCK_BYTES`` the vectors fill."""
    held = df.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("length")).first()
    return max(1, math.ceil(held["n"] * 8 * max(held["length"] or 0, 1) / BLOCK_BYTES))


def search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the largest inner product.

    Both have ``id`` and ``vector`` (array of long); scores must fit in a long. Only vectors of
    the query's length are compared. Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; ties go to the smaller id and a query does not find its own id. Repeated rows, on
    either side, count once; rows of one id must be equal.

    Blocks of rows meet blocks of queries. Both are as large as ``BLOCK_BYTES`` allows, so a vector
    is sent once for each such block of queries, and each pair of blocks yields ``k`` rows per query
    at most.
    """
    row_blocks, query_blocks = (blocks_of(df) for df in (vectors, queries))

    def spread(df: DataFrame, own: int, other: int, is_query: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("id"), F.lit(own))
        every = F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
        placed = df.select("*", F.size("vector").alias("length"), every.alias("_every"), mine.alias("_mine"))
        row, query = ("_every", "_mine") if is_query else ("_mine", "_every")
        return placed.select("id", "vector", "length", F.col(row).cast("long").alias("row_block"), F.col(query).cast("long").alias("query_block"))

    def arrays(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        flat = rows.column("vector").combine_chunks().flatten().to_numpy()
        ids, first = np.unique(rows.column("id").to_numpy(), return_index=True)
        return ids, flat.reshape(rows.num_rows, -1)[first]

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
        query_id, found, score = search_block(*arrays(rows), *arrays(asked), k)
        return pa.table({"query_id": query_id, "id": found, "score": score})

    keys = ["length", "row_block", "query_block"]
    near = (spread(vectors, row_blocks, query_blocks, False).groupBy(*keys)
            .cogroup(spread(queries, query_blocks, row_blocks, True).groupBy(*keys))
            .applyInArrow(meet, "query_id long, id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def run_search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth one."""
    vectors = materialize(whole_vectors(read_raw(spark, data_dir, "embeddings"), "vec_id", "embedding", 256), "whole-vectors")
    return search(vectors, vectors.where(F.col("id") % 50 == 0), 5).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
