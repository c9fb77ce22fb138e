"""Bridges: each entity key linked once to each member its list names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.split import trimmed_pieces


def key_spellings(staged: DataFrame, key: str, column: str, keep_blank: bool) -> DataFrame:
    """Distinct (key, spelling) pairs of a list column: the shared input of a
    dimension and its bridge. Repeated names and repeated rows collapse here,
    before any shuffle, thanks to map-side partial aggregation."""
    return trimmed_pieces(staged, key, column, keep_blank, "spelling").distinct()


def lookup_ids(tokens: DataFrame, spelling_ids: DataFrame, token_col: str,
               id_col: str) -> DataFrame:
    """Replace each token by its member id; a token without a member is dropped.

    An inner equi-join on plain strings: adaptive execution broadcasts the lookup
    when its measured size is small and splits skewed token keys otherwise.
    """
    lookup = spelling_ids.select(F.col("spelling").alias(token_col), F.col("id").alias(id_col))
    return tokens.join(lookup, token_col)


def build_bridge(pairs: DataFrame, spelling_ids: DataFrame, key: str, id_col: str) -> DataFrame:
    """(key, id_col), one row per distinct pair."""
    return lookup_ids(pairs, spelling_ids, "spelling", id_col).select(key, id_col).distinct()
