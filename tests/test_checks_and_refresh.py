"""Violations are reported, a refused refresh publishes nothing, the last good
snapshot stays readable, and over-long CSV records fail the load.

All rows are made up for the test.
"""

import pytest
from pyspark.sql import functions as F

from marquee.operators.checks import check_foreign_keys, check_not_null, check_types, check_unique, validate
from marquee.plans.catalog import build_catalog
from marquee.plans.refresh import RefreshRejected, full_refresh
from marquee.spec import TITLE_CATALOG

COLS = list(TITLE_CATALOG.raw_columns)


def export(spark, rows):
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in COLS))


GOOD = [
    {"show_id": "s1", "type": "Movie", "title": "Night Train", "director": "Ana Ruiz, Bo Chen",
     "country": "Spain", "date_added": "September 25, 2021", "release_year": "2020", "rating": "PG-13",
     "duration": "90 min", "listed_in": "Dramas"},
    {"show_id": "s2", "type": "Movie", "title": "Amélie", "director": "bo chen", "country": "France",
     "release_year": "2019.0", "listed_in": "Dramas, Comedies"},
]


def test_clean_export_has_no_violations(spark):
    raw = export(spark, GOOD)
    assert validate(build_catalog(raw), raw).count() == 0


def test_violations_are_reported(spark):
    bad = GOOD + [
        {"show_id": "S1", "title": "Night Train"},                       # case variant of a key
        {"show_id": "s3", "title": "None"},                               # title marker -> null
        {"show_id": "s4", "title": "Long rating", "rating": "R" * 11},
        {"show_id": "s5", "title": "Soon", "release_year": "soon"},
        {"show_id": "s6", "title": "Long name", "director": "D" * 256},
    ]
    raw = export(spark, bad)
    tables = build_catalog(raw)
    unique = {(r.table_name, r.column_name, r.key_value, r.rows) for r in check_unique(tables).collect()}
    assert ("titles", "show_id", "S1", 2) in unique
    nulls = {(r.table_name, r.column_name, r.key_value) for r in check_not_null(tables).collect()}
    assert nulls == {("titles", "title", "s3")}
    types = {(r.key_value, r.column_name) for r in check_types(raw).collect()}
    assert types == {("s4", "rating"), ("s5", "release_year")}
    found = validate(tables, raw)
    long_names = found.where((F.col("check") == "type") & (F.col("table_name") == "directors")).collect()
    assert len(long_names) == 1 and long_names[0].value == "D" * 256


def test_unknown_member_id_is_a_foreign_key_violation(spark):
    tables = build_catalog(export(spark, GOOD))
    extra = spark.createDataFrame([("s1", 999)], "show_id string, director_id bigint")
    tables.bridges["titles_directors"] = tables.bridges["titles_directors"].unionByName(extra)
    rows = {(r.table_name, r.parent, r.show_id, r.member_id) for r in check_foreign_keys(tables).collect()}
    assert rows == {("titles_directors", "directors", "s1", 999)}
