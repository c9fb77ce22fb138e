"""Cleaning raw export rows into the staged table and projecting the entity table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.dates import parse_mixed_dates
from marquee.functions.nulls import NULL_MARKERS, integral_year, null_if_marker
from marquee.spec import TITLE_CATALOG, CatalogSpec


def clean_export(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG,
                 markers=NULL_MARKERS) -> DataFrame:
    """Missing-value markers become null in every raw column and the year is typed.

    Columns other than the raw catalogue columns (feed metadata, source file) pass
    through unchanged. The date stays text here; `stage` parses it.
    """
    cols = []
    for name in raw.columns:
        if name in spec.raw_columns:
            c = null_if_marker(F.col(name), markers)
            if name == spec.year_column:
                c = integral_year(c)
            cols.append(c.alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols)


def stage(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG, markers=NULL_MARKERS) -> DataFrame:
    """Cleaned rows with the date parsed: the staged table, one row per raw row."""
    cleaned = clean_export(raw, spec, markers)
    return cleaned.withColumn(spec.date_column, parse_mixed_dates(F.col(spec.date_column)))


def staged_columns(df: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    return df.select(*spec.raw_columns)


def project_entity(staged: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The single-valued columns of every staged row; no dedupe, no filter."""
    return staged.select(*spec.entity_names)
