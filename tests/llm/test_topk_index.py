"""Bit-sliced top-k search against plain integer products. All vectors are made up."""

import math
import random

from pyspark.sql import functions as F

from marquee.llm import topk_index

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain(rows, count):
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query_id in {i for i, _ in usable if i % 3 == 0}:
        query = min(v for i, v in usable if i == query_id)
        near = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in usable if i != query_id and len(v) == len(query))
        out += [(query_id, rank + 1, i, -score) for rank, (score, i) in enumerate(near[:count])]
    return sorted(out)


def search(spark, rows, count=4):
    found = topk_index.top(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 3 == 0, count)
    return sorted(map(tuple, found.collect()))


def test_equals_plain_search_with_odd_rows(spark):
    random.seed(5)
    vector = lambda n, scale: [round(random.uniform(-1, 1) * scale * 32) / 32 for _ in range(n)]
    rows = [(i, vector(9, random.choice([0.1, 1, 40])), 0, "x") for i in range(150)]
    rows += [(200 + i, [0.5] * 9, 0, "copies tie") for i in range(12)]
    rows += [(300, [0.0] * 9, 0, None), (301, [1.0, 2.0], 0, None), (303, [3.0, -2.0], 0, None), (306, [1.0], 0, "alone")]
    rows += [(309, None, 0, None), (312, [], 0, None), (315, [None] * 9, 0, None), (318, [float("nan")] * 9, 0, None),
             (321, [float("inf")] * 9, 0, None), (None, [0.5] * 9, 0, None)]
    assert search(spark, rows) == plain(rows, 4)


def test_rounds_of_queries_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk_index, "QUERIES", 7)
    rows = [(i, [i * k % 17 / 16 for k in range(1, 6)], 0, "") for i in range(100)]  # one block per partition
    assert search(spark, rows) == plain(rows, 4)


def test_empty_table(spark):
    assert search(spark, []) == []
