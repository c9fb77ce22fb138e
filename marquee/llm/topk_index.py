"""Exact top-k search by inner product in a bit-sliced index.

Components are quantised to integers. The index holds the vectors in blocks, and for each
block one bitmap per component and binary place: bit r of a bitmap belongs to row r. A
query adds the bitmaps of all components, each as often as its own component says, with
bitwise adders, so that the sums of all rows of a block come out as bitmaps too. The best
rows are then selected from the most significant bitmap downward.

The bitmaps hold the SLICES highest places of each component. What the places left out
can add to a score is bounded, so every row that may still be among the best is kept and
scored exactly; the result is exact whatever the vectors are.

Scale: a block is indexed where its rows are read, without a shuffle, and written once.
Queries go to the blocks in rounds of QUERIES, broadcast; each task returns the best
`count` per query of all its blocks.

Defined results: rows without an id and vectors that are null, empty or hold null or
non-finite components take no part; vectors of zeros do. Only vectors of equal length are
compared. Of several rows with a query's id, none is its neighbour, and the smallest of
their vectors is the query. Equal scores go to the smaller id, and a repeated row counts
each time. Components saturate where a score could pass 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import stored

SCALE = 1024
BLOCK_ROWS = 8192
SLICES = 6
QUERIES = 50_000  # per round; at 1,000 components 200 MB
INDEX = "length int, ids binary, vectors binary, lowest binary, left_out int, slices binary"


def _quantised(batch: pa.RecordBatch, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(ids, integer vectors) of the usable rows, by vector length."""
    column = batch.column("embedding")
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    known = pc.is_valid(batch.column("vec_id")).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[known & (lengths > 0)]):
        rows = pa.array(np.flatnonzero(known & (lengths == length)))
        flat = pc.fill_null(column.take(rows).flatten().cast(pa.float64()), np.nan).to_numpy(zero_copy_only=False)
        data = flat.reshape(len(rows), length)
        finite = np.isfinite(data).all(axis=1)
        limit = min(isqrt((1 << 62) // int(length)), (1 << 31) - 1)
        yield (batch.column("vec_id").take(rows).to_numpy()[finite],
               np.clip(np.floor(scale * data[finite]), -limit, limit).astype(np.int32))


def _sliced(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """One row of the index."""
    lowest = vectors.min(axis=0).astype(np.int64)
    raised = vectors - lowest
    left_out = max(0, int(raised.max()).bit_length() - SLICES)
    places = (raised >> left_out).astype(np.uint8).T
    spare = np.zeros((places.shape[0], -len(ids) % 64), np.uint8)  # bitmaps are read as 64-bit words
    places = np.concatenate([places, spare], axis=1)
    slices = np.stack([np.packbits(places >> k & 1, axis=1, bitorder="little") for k in range(SLICES)])
    return {"length": vectors.shape[1], "ids": ids.tobytes(), "vectors": vectors.tobytes(),
            "lowest": lowest.tobytes(), "left_out": left_out, "slices": slices.tobytes()}


def build(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """The index of vectors (vec_id, embedding), one row per block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}

        def blocks(length: int, least: int) -> Iterator[pa.RecordBatch]:
            ids, data = (np.concatenate(part) for part in zip(*held[length]))
            while len(ids) >= least:
                yield pa.RecordBatch.from_pylist([_sliced(ids[:BLOCK_ROWS], data[:BLOCK_ROWS])], schema)
                ids, data = ids[BLOCK_ROWS:], data[BLOCK_ROWS:]
            held[length] = [(ids, data)]

        for batch in batches:
            for ids, data in _quantised(batch, scale):
                held.setdefault(data.shape[1], []).append((ids, data))
                if sum(len(i) for i, _ in held[data.shape[1]]) >= BLOCK_ROWS:
                    yield from blocks(data.shape[1], BLOCK_ROWS)
        for length in held:
            yield from blocks(length, 1)

    schema = pa.schema([("length", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary()),
                        ("lowest", pa.binary()), ("left_out", pa.int32()), ("slices", pa.binary())])
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(run, INDEX)


def _sums(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Bitmaps of sum(weights * places), lowest first. slices: (place, component, words)."""
    columns: list[list[np.ndarray]] = [[] for _ in range(128)]
    for bit in range(int(weights.max()).bit_length()):
        chosen = np.flatnonzero(weights >> bit & 1)
        for place, bitmaps in enumerate(slices):
            columns[place + bit].append(bitmaps[chosen])
    sums = []
    for place, column in enumerate(columns):
        if not column:
            break
        left = np.concatenate(column)
        while len(left) > 1:  # full adders turn three bitmaps into a sum and a carry
            n = max(len(left) // 3, 1)
            a, b, c = left[:n], left[n:2 * n], left[2 * n:3 * n]
            if not len(c):
                c = np.zeros_like(a)
            half = a ^ b
            columns[place + 1].append(a & b | half & c)
            left = np.concatenate([half ^ c, left[3 * n:]])
        sums.append(left[0] if len(left) else np.zeros(slices.shape[2], np.uint64))
    return sums


def _best_sum(sums: list[np.ndarray], rows: np.ndarray, count: int) -> int:
    """The count-th highest sum among rows, a bitmap; 0 if there are fewer rows."""
    above, level, best = np.zeros_like(rows), rows, 0
    for place in reversed(range(len(sums))):
        ones = level & sums[place]
        if int(np.bitwise_count(above | ones).sum()) >= count:
            level, best = ones, best | 1 << place
        else:
            above, level = above | ones, level & ~sums[place]
    return best


def _at_least(sums: list[np.ndarray], rows: np.ndarray, least: int) -> np.ndarray:
    """The rows whose sum is least or more."""
    if least <= 0:
        return rows
    above, level = np.zeros_like(rows), rows
    for place in reversed(range(len(sums))):
        ones = level & sums[place]
        if least >> place & 1:
            level = ones
        else:
            above, level = above | ones, level & ~sums[place]
    return above | level


class _Block:
    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.vectors = np.frombuffer(row["vectors"], np.int32).reshape(len(self.ids), -1)
        self.slices = np.frombuffer(row["slices"], np.uint64).reshape(SLICES, row["length"], -1)
        self.left_out = row["left_out"]

    def best(self, query_id: int, query: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, ids) of the block's best rows for a query."""
        weights = np.abs(query)
        others = np.zeros(self.slices.shape[2] * 64, bool)
        others[:len(self.ids)] = self.ids != query_id
        rows = np.packbits(others, bitorder="little").view(np.uint64)
        # A negative weight counts the complement, which only shifts all sums alike.
        flipped = np.where(query < 0, ~np.uint64(0), np.uint64(0))
        sums = _sums(self.slices ^ flipped[None, :, None], weights)
        slack = ((1 << self.left_out) - 1) * int(weights.sum()) >> self.left_out
        near = _at_least(sums, rows, _best_sum(sums, rows, count) - slack)
        at = np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))
        scores = self.vectors[at].astype(np.int64) @ query
        order = np.lexsort((self.ids[at], -scores))[:count]
        return scores[order], self.ids[at[order]]


def _search(queries, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                block = _Block(row)
                for query_id, query in queries.value:
                    if len(query) != row["length"]:
                        continue
                    scores, ids = block.best(query_id, query, count)
                    if query_id in found:
                        scores, ids = np.append(found[query_id][0], scores), np.append(found[query_id][1], ids)
                        order = np.lexsort((ids, -scores))[:count]
                        scores, ids = scores[order], ids[order]
                    found[query_id] = scores, ids
        if found:
            yield pa.RecordBatch.from_pydict({
                "query_id": np.repeat(np.array(list(found)), [len(ids) for _, ids in found.values()]),
                "vec_id": np.concatenate([ids for _, ids in found.values()]),
                "score": np.concatenate([scores for scores, _ in found.values()])})
    return run


def top(vectors: DataFrame, is_query: Column, count: int = 10, scale: int = SCALE) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's `count` rows of highest inner product.

    vectors: (vec_id, embedding); is_query marks the rows that are queries.
    """
    spark = vectors.sparkSession
    index = stored(build(vectors, scale), "bit-slices")
    asking = stored(vectors.where(is_query & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .groupBy("vec_id").agg(F.min("embedding").alias("embedding")), "queries")
    rounds = max(1, -(-asking.count() // QUERIES))
    found = []
    for k in range(rounds):
        mine = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(rounds)) == k).toArrow()
        queries = [(query_id, vector) for batch in mine.to_batches() for ids, data in _quantised(batch, scale)
                   for query_id, vector in zip(ids.tolist(), data.astype(np.int64))]
        found.append(index.mapInArrow(_search(spark.sparkContext.broadcast(queries), count),
                                      "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return reduce(DataFrame.unionByName, found).select(
        "query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= count)
