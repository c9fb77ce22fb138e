"""Quality rules with limits that follow the data.

Each text is measured: words, their characters, symbols, repeated lines and repeated
three-word passages. Texts with under 50 words, or of which repeated passages cover
more than half, fail. For the rest there are no fixed cutoffs: quantile sketches of the
measures, one per language and source, set the limits. A measure fails if it lies far
above the upper quartile, by FENCE times the distance between the quartiles. So a
source of ordinary texts loses none of them, whatever its style.

A sketch counts values in buckets whose bounds grow by a constant factor. Sketches merge
by adding counts, in any order and with the same result, so reruns agree; a quantile is
off by at most the share ERROR of its value.

Defined results: a null or empty text has no words and fails; null languages and
sources are groups of their own; columns named like results are replaced.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import SPACE, WORD, bind, stored, text_of, word_count

MIN_WORDS = 50
FENCE = 6.0
ERROR = 0.01
ZERO = -(1 << 31)  # the bucket of the value 0
# Measures that the sketches judge, with the least distance between quartiles assumed.
RATIOS = {
    "symbol_share": ("n_symbols", "word_chars", 0.01),
    "repeated_line_share": ("n_dup_lines", "n_words", 0.01),
    "repeated_word_share": ("n_repeat_words", "n_words", 0.03),
    "word_length": ("word_chars", "n_words", 0.5),
}


def repeated_words(text: Column) -> Column:
    """Words that lie in a three-word window which occurs at least twice in the text.

    Each window becomes its hash and its place. Sorted, equal windows are neighbours.
    """

    def count(words: Column) -> Column:
        n = F.size(words)
        window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
        placed = F.sort_array(F.transform(
            F.sequence(F.lit(0), n - 3), lambda i: F.struct(window(i).alias("hash"), i.alias("at"))))
        repeats = lambda all_: F.filter(all_, lambda v, i: (
            (v["hash"] == F.get(all_, i - 1)["hash"]) | (v["hash"] == F.get(all_, i + 1)["hash"])))
        starts = F.sort_array(F.transform(bind(placed, repeats), lambda v: v["at"]))
        covered = lambda at: F.aggregate(at, F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")), lambda acc, s: F.struct(
            (acc["n"] + F.least(F.lit(3), s - acc["last"])).alias("n"), s.alias("last")), lambda acc: acc["n"].cast("long"))
        return F.when(n < 4, F.lit(0).cast("long")).otherwise(covered(starts))

    return bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), count)


def measures(text: Column) -> dict[str, Column]:
    with_word = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return {
        "n_words": word_count(text),
        "word_chars": (F.length(text) - F.regexp_count(text, F.lit(SPACE))).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bind(with_word, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(text),
    }


def _ratio(name: str) -> Column:
    part, whole, _ = RATIOS[name]
    return F.when(F.col("n_words") > 0, F.col(part) / F.col(whole))


def _quartiles(measured: DataFrame) -> DataFrame:
    """(lang, source, ratio, lower, upper): the quartiles of every ratio, from one sketch per group."""
    growth = (1 + ERROR) / (1 - ERROR)
    values = measured.select("lang", "source", F.explode(F.array(*[
        F.struct(F.lit(r).alias("ratio"), _ratio(r).alias("value")) for r in RATIOS])).alias("v")).select("lang", "source", "v.*")
    bucket = F.when(F.col("value") > 0, F.ceil(F.log("value") / math.log(growth)).cast("int")).otherwise(ZERO)
    sketch = values.where("value IS NOT NULL").groupBy("lang", "source", "ratio", bucket.alias("bucket")).count()
    group = Window.partitionBy("lang", "source", "ratio")
    ranked = sketch.withColumn("upto", F.sum("count").over(group.orderBy("bucket"))).withColumn("all", F.sum("count").over(group))

    def quantile(q: float) -> Column:
        first = F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("bucket")))
        return F.when(first == ZERO, 0.0).otherwise(2 * F.pow(F.lit(growth), first) / (growth + 1))

    return ranked.groupBy("lang", "source", "ratio").agg(quantile(0.25).alias("lower"), quantile(0.75).alias("upper"))


def _limits(measured: DataFrame) -> DataFrame:
    """(of_lang, of_source) and one upper limit per ratio."""
    def limit(name: str) -> Column:
        spread = F.greatest(F.col("upper") - F.col("lower"), F.lit(RATIOS[name][2]))
        return F.max(F.when(F.col("ratio") == name, F.col("upper") + FENCE * spread)).alias(f"most_{name}")

    return _quartiles(measured).groupBy(F.col("lang").alias("of_lang"), F.col("source").alias("of_source")).agg(*[limit(r) for r in RATIOS])


def judge(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, lang, source, the measures, base_failed and kept."""
    text = text_of()
    measured = stored(docs.select("doc_id", "lang", "source",
                                  *[m.alias(name) for name, m in measures(text).items()]), "rule-measures")
    limits = stored(_limits(measured), "rule-limits")
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    within = F.lit(True)
    for name in RATIOS:
        within &= F.coalesce(_ratio(name) <= F.col(f"most_{name}"), F.lit(True))
    return (measured.join(limits, F.col("lang").eqNullSafe(F.col("of_lang"))
                          & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & within)
            .select(*measured.columns, "base_failed", "kept"))
