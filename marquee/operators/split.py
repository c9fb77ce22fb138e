"""Generators that turn a list field into one row per piece."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.text import has_content, json_array_text, split_pieces, trim_spaces


def nonempty_lists(df: DataFrame, key: str, column: str) -> DataFrame:
    """Rows whose list field is neither null nor ''."""
    return df.where(has_content(F.col(column))).select(key, column)


def pieces(df: DataFrame, key: str, column: str, out: str = "piece") -> DataFrame:
    """One row per piece of a non-empty list, as split, untrimmed, in list order."""
    return nonempty_lists(df, key, column).select(
        key, F.explode(split_pieces(F.col(column))).alias(out))


def trimmed_pieces(df: DataFrame, key: str, column: str, keep_blank: bool,
                   out: str = "name") -> DataFrame:
    """Pieces trimmed of spaces; blank ones kept as '' or dropped."""
    p = pieces(df, key, column, "piece").select(key, trim_spaces(F.col("piece")).alias(out))
    return p if keep_blank else p.where(F.col(out) != "")


def split_with_position(df: DataFrame, key: str, column: str) -> DataFrame:
    """Tokens a left-to-right peel of the list emits, each with its 1-based level.

    The peel stops when the remainder is empty, so a final empty piece after a last
    comma is not emitted; empty inner pieces are. No limit on the number of levels.
    """
    rows = nonempty_lists(df, key, column)
    parts = split_pieces(F.col(column))
    exploded = rows.select(key, F.size(parts).alias("_n"), F.posexplode(parts).alias("_pos", "name"))
    trailing = (F.col("_pos") == F.col("_n") - 1) & (F.col("name") == "") & (F.col("_n") > 1)
    return exploded.where(~trailing).select(
        key, (F.col("_pos") + 1).cast("int").alias("level"), "name")


def first_and_later_tokens(df: DataFrame, key: str, column: str) -> DataFrame:
    """The peel's first tokens and its later tokens combined into one bag."""
    tokens = split_with_position(df, key, column)
    first = tokens.where(F.col("level") == 1).select(key, "name", F.lit(True).alias("first"))
    later = tokens.where(F.col("level") >= 2).select(key, "name", F.lit(False).alias("first"))
    return first.unionByName(later)


# A JSON array of strings: no raw quote or control character in a string, only JSON's own
# escapes, and a \u escape for half a surrogate pair only beside its other half.
_ESCAPE = (r'\\(?:["\\/bfnrt]|u(?![dD][89a-fA-F])[0-9a-fA-F]{4}'
           r'|u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})')
_STRING = rf'"(?:[^"\\\x00-\x1f]++|{_ESCAPE})*+"'
_STRINGS = rf'^\[{_STRING}(?: *, *{_STRING})*+\]\z'


def json_array_unnest(df: DataFrame, key: str, column: str, out: str) -> DataFrame:
    """Rebuild each list as a JSON array of strings and unnest it; invalid JSON yields nothing.

    The grammar is checked here, since `from_json` also takes texts that are not quite JSON.
    """
    docs = nonempty_lists(df, key, column).select(key, json_array_text(F.col(column)).alias("_doc"))
    elements = F.from_json("_doc", "array<string>")
    return docs.where(F.col("_doc").rlike(_STRINGS)).select(key, F.explode(elements).alias(out))
