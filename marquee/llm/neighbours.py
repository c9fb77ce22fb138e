"""Approximate nearest neighbours by counting collisions of single projections.

Every vector is projected on PROJECTIONS random lines; each line keeps its projections
in a sorted array. A query opens a window around its own projection on every line and
widens all windows step by step (virtual rehashing: no table is built again). A vector
inside the windows of at least THRESHOLD of the lines is compared exactly. A vector at
distance r from the query lies in a line's window of half-width 0.6745 r with a chance
of one half, so the search ends once the last neighbour wanted lies within the r that
the windows stand for.

Vectors are dealt into blocks by hash, each with its own arrays, and queries into blocks
of their own; every pair of blocks is one task. So memory is bounded, and a vector with
many copies fills no block alone.

Defined results: vectors that are null, all zero, or hold null or non-finite components
take no part, nor do rows without an id; of rows with a query's id none is its neighbour,
and the smallest of their vectors is the query; vectors of other lengths are not compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import stored

PROJECTIONS = 64
THRESHOLD = 0.33  # share of the lines; a vector at the search radius averages 0.5
HALF_WIDTH = 0.6745
WIDENING = 1.25
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 500


def _search(count: int):
    def run(key, queries: pa.Table, vectors: pa.Table) -> pa.Table:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if queries.num_rows and vectors.num_rows:
            ids = vectors["vec_id"].to_numpy()
            data = np.stack(vectors["vector"].to_numpy(zero_copy_only=False)).astype(float)
            lines = np.random.default_rng(11).normal(size=(data.shape[1], PROJECTIONS))
            places = data @ lines
            order = np.argsort(places, axis=0)
            arrays = np.take_along_axis(places, order, axis=0).T.copy()
            order = order.T.copy()
            start = max(1e-9, float(np.median(places.std(axis=0)))) / 8
            for query_id, vector in zip(queries["vec_id"].to_pylist(), queries["vector"].to_pylist()):
                found, scores = _nearest(np.array(vector, float), lines, arrays, order, data, ids != query_id, start, count)
                best = np.lexsort((ids[found], scores))[:count]
                out["query_id"] += [query_id] * len(best)
                out["vec_id"] += ids[found[best]].tolist()
                out["score"] += scores[best].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))
    return run


def _nearest(query, lines, arrays, order, data, other, radius, count) -> tuple[np.ndarray, np.ndarray]:
    """All vectors compared exactly, with their distances, when the search may end."""
    at = query @ lines
    hits = np.zeros(len(data), np.int32)
    begin = np.array([np.searchsorted(a, x) for a, x in zip(arrays, at)])
    end = begin.copy()
    found, scores = np.empty(0, np.int64), np.empty(0)
    compared = ~other
    while True:
        for j, line in enumerate(arrays):
            low = np.searchsorted(line, at[j] - HALF_WIDTH * radius)
            high = np.searchsorted(line, at[j] + HALF_WIDTH * radius, side="right")
            low, high = min(low, begin[j]), max(high, end[j])
            hits[order[j, low:begin[j]]] += 1
            hits[order[j, end[j]:high]] += 1
            begin[j], end[j] = low, high
        new = np.flatnonzero((hits >= THRESHOLD * PROJECTIONS) & ~compared)
        compared[new] = True
        found = np.append(found, new)
        scores = np.append(scores, np.sqrt(((data[new] - query) ** 2).sum(axis=1)))
        if compared.all() or (len(scores) >= count and np.partition(scores, count - 1)[count - 1] <= radius):
            return found, scores
        radius *= WIDENING


def _usable(vector: Column) -> Column:
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, count: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the `count` nearest found of each query, by distance.

    vectors: (vec_id, embedding); is_query marks the rows that are queries.
    """
    usable = stored(vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"),
        F.size("embedding").alias("length"), is_query.alias("asks")), "vectors")
    queries = usable.where("asks").groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("length", F.size("vector"))
    blocks = -(-usable.count() // BLOCK_VECTORS) or 1
    asking = -(-queries.count() // BLOCK_QUERIES) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    left = queries.withColumn("asking", block(asking)).withColumn("block", every(blocks))
    right = usable.drop("asks").withColumn("block", block(blocks)).withColumn("asking", every(asking))
    keys = ["length", "asking", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
        _search(count), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return near.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
