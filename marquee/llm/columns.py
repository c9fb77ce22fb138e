"""Column helpers and intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import new_work_dir

# A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]"
BLOCK = 256


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, however often body uses it."""
    return F.transform(F.array(value), body)[0]


def text_of(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def running(values: Column, plus: Callable[[Column, Column], Column] = lambda a, b: a + b, first: int = 0) -> Column:
    """Each value of an int array combined with `first` and all values before it.

    Appending to an array copies it, so the values are taken in blocks of BLOCK: long
    arrays take time in proportion to their length, not to its square.
    """
    def append(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(plus(F.element_at(done, -1), value)))

    def joined(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(first), lambda a, v: plus(a, v)))
        return bind(F.aggregate(sums, F.array(F.lit(first)), append), lambda before: F.flatten(F.transform(
            blocks, lambda b, i: F.slice(F.aggregate(b, F.array(F.get(before, i)), append), F.lit(2), F.size(b)))))

    return bind(values, lambda all_: bind(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(all_, at + 1, F.lit(BLOCK))), joined))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written to the shared work folder and read back.

    It cuts the lineage, survives lost executors, and gives the optimiser the real
    size, so that a join broadcasts the table only if it is small.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
