"""Gap-free numbering without a single-task window, checked against a plain sort."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.members import dense_ids
from marquee.operators.ordering import with_ordinal


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_ordinal_equals_sorted_position(spark, partitions):
    rng = random.Random(partitions)
    names = sorted({"".join(rng.choice("abcxyzÅß é") for _ in range(rng.randint(0, 6))) for _ in range(400)})
    df = spark.createDataFrame([(n,) for n in reversed(names)], "name string").repartition(5)
    out = with_ordinal(df, [F.col("name")], "pos", num_partitions=partitions)
    got = sorted((r.pos, r.name) for r in out.collect())
    assert got == list(enumerate(names, start=1))


def test_dense_ids_restart_per_group(spark):
    rows = [("b", "zeta"), ("a", "x"), ("b", "alpha"), ("a", "w"), ("b", "mu")]
    out = dense_ids(spark.createDataFrame(rows, "g string, name string"), groups=("g",))
    assert sorted((r.g, r.id, r.name) for r in out.collect()) == [
        ("a", 1, "w"), ("a", 2, "x"), ("b", 1, "alpha"), ("b", 2, "mu"), ("b", 3, "zeta")]


def test_empty_input(spark):
    out = with_ordinal(spark.createDataFrame([], "name string"), [F.col("name")], "pos")
    assert out.count() == 0
