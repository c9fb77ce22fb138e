"""Missing-value markers and typed cleaning of raw export text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The strings a raw export uses for a missing value; a field equal to one of them,
# exactly, is null. These are the default missing-value markers of the CSV reader the
# catalogue exports were first loaded with.
NULL_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# A whole number, optionally signed; a fractional part may hold zeros only.
_WHOLE = r"^([+-]?[0-9]+)(\.0*)?$"


def null_if_marker(col: Column, markers=NULL_MARKERS) -> Column:
    """The value, or null when it equals one of the markers."""
    return F.when(col.isin(list(markers)), F.lit(None).cast("string")).otherwise(col)


def is_marker(col: Column, markers=NULL_MARKERS) -> Column:
    return col.isin(list(markers))


def integral_year(col: Column) -> Column:
    """Text to int when, after trimming spaces, it is a whole decimal number; else null.

    '2020' and '2020.0' give 2020; '2020.5', 'soon' and values outside int give null.
    """
    return F.regexp_extract(F.trim(col), _WHOLE, 1).try_cast("int")
