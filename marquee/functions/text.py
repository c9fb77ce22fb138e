"""Pieces of comma-separated lists, as the list columns of an export hold them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELIMITER = ","


def trim_spaces(col: Column) -> Column:
    """Strip leading and trailing U+0020 spaces only; tabs and other white space stay."""
    return F.trim(col)


def split_pieces(col: Column) -> Column:
    """Every piece between commas, empty pieces and a final empty piece included."""
    return F.split(col, DELIMITER, -1)


def has_content(col: Column) -> Column:
    """Not null and not ''; a field of spaces or of commas has content."""
    return col.isNotNull() & (col != "")


def first_token(col: Column) -> Column:
    """Text before the first comma, or the whole text."""
    return F.substring_index(col, DELIMITER, 1)


def locate_delimiter(col: Column) -> Column:
    """1-based character position of the first comma, 0 when there is none."""
    return F.when(col.isNotNull(), F.locate(DELIMITER, col))


def substring_from(col: Column, pos: int) -> Column:
    """Characters from 1-based position pos on; '' when the text is shorter."""
    return F.substr(col, F.lit(pos))


def rest_after_first(col: Column) -> Column:
    """Text after the first comma, or '' when there is no comma."""
    p = F.locate(DELIMITER, col)
    return F.when(p > 0, F.substr(col, p + 1)).otherwise(F.lit(""))


def comma_count(col: Column) -> Column:
    return F.length(col) - F.length(F.replace(col, F.lit(DELIMITER), F.lit("")))


def split_levels(col: Column) -> Column:
    """Tokens a left-to-right peel emits: commas + 1, less one when the text ends in a comma."""
    return (comma_count(col) + 1 - F.when(col.endswith(DELIMITER), 1).otherwise(0)).cast("int")


def bracket(col: Column) -> Column:
    """'["' + text + '"]'; null when the text is null (never the brackets alone)."""
    return F.concat(F.lit('["'), col, F.lit('"]'))


def json_array_text(col: Column) -> Column:
    """The list as JSON array text: bracketed, each comma turned into '","'."""
    return bracket(replace_delimiter(col))


def replace_delimiter(col: Column) -> Column:
    return F.replace(col, F.lit(DELIMITER), F.lit('","'))
