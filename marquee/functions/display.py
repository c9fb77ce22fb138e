"""Display text for report cells and list text turned back into arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DataType

DASH = "-"


def stringify_or_dash(col: Column, dtype: DataType | None = None) -> Column:
    """Value as text; null, '' and an empty list give '-', while 0 stays '0'.

    Lists are joined with ',' in list order, dates written yyyy-MM-dd, numbers in
    plain decimal; other text is kept exactly.
    """
    if isinstance(dtype, ArrayType):
        text = F.array_join(col, ",")
    elif isinstance(dtype, DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(DASH))


def split_to_array(col: Column) -> Column:
    """Comma text to a list in order; null or '' gives [] (never [''])."""
    return F.when(col.isNull() | (col == ""), F.array().cast("array<string>")).otherwise(
        F.split(col, ",", -1))
