"""Member names that are one typing error apart."""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def _decomposed(texts: pd.Series) -> pd.Series:
    """Canonical decomposition, for which Spark has no function."""
    return texts.str.normalize("NFD")


def bare_form(name: Column) -> Column:
    """Lower case without combining marks."""
    return F.regexp_replace(_decomposed(F.lower(name)), r"\p{Mn}+", "")


def typing_patterns(text: Column) -> Column:
    """Hashes of the text, and of the text without each of its letters in turn.

    Two texts have one in common if one typing error, or none, lies between them. Few others
    do, mostly those with a letter moved further (see `one_error_apart`).
    """
    size = F.length(text)
    shorter = F.transform(F.slice(F.sequence(F.lit(1), size + 1), 1, size), lambda i: F.xxhash64(
        F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, size))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), shorter))


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether the texts are equal, or become so by one letter added, removed or replaced, or two neighbours exchanged."""
    size = F.length(a)
    exchanged = F.exists(F.sequence(F.lit(1), size), lambda i: F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2, size)) == b)
    return (F.levenshtein(a, b, 1) >= 0) | ((size > 1) & (size == F.length(b)) & exchanged)


def member_usage(catalog: DataFrame, dimensions: tuple[str, ...]) -> DataFrame:
    """(dimension, name, titles): how many titles list each member; '' is none."""
    parts = [catalog.select(F.lit(d).alias("dimension"), F.explode(d).alias("name")) for d in dimensions]
    return reduce(DataFrame.unionByName, parts).where("name != ''").groupBy("dimension", "name").agg(
        F.count("*").alias("titles"))


def misspelt_members(members: DataFrame) -> DataFrame:
    """(dimension, name, titles, similar_name, similar_titles) for members one typing error apart.

    members: (dimension, name, titles). Case and accents do not count. The member with more
    titles comes first, ties by name. Names meet on their patterns, of which each has one more
    than letters, and the few pairs that meet are confirmed.
    """
    forms = members.withColumn("form", bare_form(F.col("name")))
    patterns = forms.withColumn("pattern", F.explode(typing_patterns(F.col("form"))))
    similar = patterns.select("dimension", "pattern", F.col("name").alias("similar_name"),
                              F.col("titles").alias("similar_titles"), F.col("form").alias("similar_form"))
    # The patterns are many times larger than the planner takes them for, so they are never broadcast.
    return patterns.join(similar.hint("merge"), ["dimension", "pattern"]).where(
        "titles > similar_titles OR titles = similar_titles AND name < similar_name").where(
        one_error_apart(F.col("form"), F.col("similar_form"))).select(
        "dimension", "name", "titles", "similar_name", "similar_titles").distinct()
