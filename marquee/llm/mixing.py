"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. The ratio of the target to the source's
size splits into whole copies, which every document gets for certain, and a rest,
which a sample of its documents fills. The sample is drawn by Pareto order sampling:
a document with inclusion probability p and uniform draw u is ranked by
(u / (1 - u)) / (p / (1 - p)), and the lowest ranks are taken until their words fill
the rest. Longer documents are likelier to be taken, by the logarithm of their size.

No source is ever sorted or gathered in one task. Ranks are counted into 65,536 cells
per source, and the cell where the budget runs out is found from the cells' sums. The
words taken differ from the target by at most half of that cell, which in small
sources is half a document.

Defined results: a null text has no words; null is a source of its own, ordered last;
rows equal in id and text share one draw; an empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import stored, text_of, word_count

CELLS = 1 << 16
COARSE = 1 << 8


def _draw(seed: int) -> Column:
    """A uniform number in (0, 1) fixed by the document's id and text."""
    bits = F.shiftrightunsigned(F.xxhash64(F.col("doc_id"), F.col("text"), F.lit(seed)), 11)
    return (bits.cast("double") + 0.5) / F.lit(float(1 << 53))


def measured(docs: DataFrame, seed: int) -> DataFrame:
    """Each document's row with its source, size in words and random draw."""
    return docs.select(F.struct("*").alias("row"), F.col("source").alias("from_source"),
                       word_count(text_of()).alias("size"), _draw(seed).alias("draw"))


def source_targets(sizes: DataFrame, weights: Sequence[float], total: float,
                   max_copies: float) -> DataFrame:
    """Words wanted of each source: (from_source, source_size, ...) plus `target`.

    Sources in code-point order, null last, take the weights in turn. They share
    `total` times all words by weight; none gets more than `max_copies` times its own
    size, and the excess is shared again by weight. There is one row per source, so
    windows over all of them stay small.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("from_source").asc_nulls_last())
    fill = Window.orderBy("fills_at", F.col("from_source").asc_nulls_last())
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    choices = F.array(*[F.lit(float(w)) for w in weights])
    shares = (
        sizes.withColumn("weight", F.get(choices, (F.row_number().over(order) - 1) % len(weights)))
        .withColumn("most", F.col("source_size") * float(max_copies))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("budget", F.sum("source_size").over(everything) * float(total))
        # The level of words per weight if every source that fills up earlier is full.
        .withColumn("level", (F.col("budget") - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                    / (F.sum("weight").over(everything)
                       - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("shared_level",
                    F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything))
    )
    target = F.least(F.col("most"), F.coalesce(F.col("shared_level") * F.col("weight"), F.col("most")))
    return shares.withColumn("target", target).drop(
        "weight", "most", "fills_at", "budget", "level", "shared_level")


def _likeliness(size: Column) -> Column:
    return F.log2(size + 2.0)


def _cell(rows: DataFrame) -> Column:
    """The cell of a document's rank r, from r / (1 + r), which lies in (0, 1)."""
    p = F.least(F.lit(1.0), F.col("rest") * _likeliness(F.col("size")) / F.col("mean_likeliness"))
    u = F.col("draw")
    low = u * (1 - p)
    place = low / (low + p * (1 - u))
    return F.least(F.floor(place * CELLS), F.lit(CELLS - 1)).cast("int")


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    other = sources.withColumnRenamed("from_source", "named")
    return rows.join(other, rows["from_source"].eqNullSafe(other["named"]), "left").drop("named")


def _running_out(cells: DataFrame, cell: str) -> DataFrame:
    """Per source, the cell in which the budget of words runs out, and what is left there."""
    upto = Window.partitionBy("from_source").orderBy(cell)
    running = cells.withColumn("upto", F.sum("words").over(upto))
    here = F.struct(F.col(cell), (F.col("budget") - F.col("upto") + F.col("words")).alias("budget"),
                    F.col("words"))
    found = running.groupBy("from_source").agg(
        F.coalesce(F.min(F.when(F.col("upto") >= F.col("budget"), here)), F.max(here)).alias("at"))
    return found.select("from_source", "at.*")


def mixing_plan(rows: DataFrame, weights: Sequence[float] = (5, 2, 1), total: float = 1.5,
                max_copies: float = 2.0) -> DataFrame:
    """One row per source: its size and target, whole copies, and the last cell taken.

    rows: (from_source, size, draw), one per document; read twice.
    """
    sizes = rows.groupBy("from_source").agg(
        F.sum("size").alias("source_size"),
        F.try_divide(F.sum(_likeliness(F.col("size")) * F.col("size")), F.sum("size"))
        .alias("mean_likeliness"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = stored(
        source_targets(sizes, weights, total, max_copies)
        .withColumn("whole", F.floor(ratio + 1e-12).cast("int"))
        .withColumn("rest", F.greatest(F.lit(0.0), ratio - F.col("whole"))), "mix-sources")
    cells = stored(
        _with_sources(rows, sources).where("size > 0")
        .groupBy("from_source", _cell(rows).alias("cell")).agg(F.sum("size").alias("words")), "mix-cells")
    budgets = sources.select(F.col("from_source").alias("named"),
                             (F.col("rest") * F.col("source_size")).alias("budget"))
    coarse = cells.groupBy("from_source", F.floor(F.col("cell") / COARSE).alias("coarse")).agg(
        F.sum("words").alias("words"))
    coarse = _running_out(coarse.join(budgets, F.col("from_source").eqNullSafe(F.col("named"))), "coarse")
    inside = coarse.select(F.col("from_source").alias("named"), "coarse", "budget")
    fine = _running_out(
        cells.join(inside, F.col("from_source").eqNullSafe(F.col("named"))
                   & (F.floor(F.col("cell") / COARSE) == F.col("coarse"))).drop("named", "coarse"), "cell")
    # The cell where the budget runs out is taken if that comes nearer to the target.
    cuts = fine.select(F.col("from_source").alias("cut_source"), F.when(
        F.col("budget") * 2 >= F.col("words"), F.col("cell")).otherwise(F.col("cell") - 1).alias("cut"))
    return stored(
        sources.join(cuts, F.col("from_source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source"),
        "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """rows with their source's plan and `copies`, the times the mix takes each document."""
    planned = _with_sources(rows, plan)
    sampled = (F.col("rest") > 0) & (_cell(planned) <= F.col("cut"))
    return planned.withColumn("copies", F.col("whole") + F.coalesce(sampled, F.lit(False)).cast("int"))


def mix_report(docs: DataFrame, seed: int = 7, **plan) -> DataFrame:
    """Per document: doc_id, size, its source's size and target, copies, and words taken."""
    rows = stored(measured(docs, seed).select(F.col("row.doc_id").alias("doc_id"), "from_source",
                                              "size", "draw"), "mix-rows")
    return with_copies(rows, mixing_plan(rows, **plan)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "copies")


def mix(docs: DataFrame, seed: int = 7, **plan) -> DataFrame:
    """The mixed corpus: the columns of docs, each document as often as the mix takes it."""
    rows = measured(docs, seed)
    sized = stored(rows.drop("row"), "mix-rows")
    return (with_copies(rows, mixing_plan(sized, **plan)).where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
