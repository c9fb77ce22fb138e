"""Delivery-feed laws on rows made up for the test: newest version wins whatever
the arrival or row order, merging is idempotent, existing ids never change."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators.versions import extend_members, incremental_update, latest_versions
from marquee.spec import TITLE_CATALOG

FEED_COLS = ["feed_file", "feed_line", "exported_at", "received_at"] + list(TITLE_CATALOG.raw_columns)
SCHEMA = ("feed_file string, feed_line int, exported_at timestamp, received_at timestamp, "
          + ", ".join(f"{c} string" for c in TITLE_CATALOG.raw_columns))


def t(day, hour=0):
    return dt.datetime(2026, 1, day, hour)


def row(file, line, exported, received, show_id, title, director=None):
    values = {"show_id": show_id, "title": title, "director": director}
    return (file, line, exported, received) + tuple(values.get(c) for c in TITLE_CATALOG.raw_columns)


FEED = [
    row("f1", 1, t(1), t(2), "s1", "old", "Ana Ruiz"),
    row("f2", 1, t(5), t(6), "s1", "newest", "Bo Chen, ana ruiz"),
    row("f3", 7, t(3), t(20), "s1", "late but older"),
    row("f2", 1, t(5), t(6), "s1", "newest", "Bo Chen, ana ruiz"),   # file delivered twice
    row("f4", 1, t(4), t(4), "s9", "new title", "Zoë Ray"),
    row("f4", 2, t(4), t(4), None, "no key"),
    row("f4", 3, t(4), t(4), "  ", "blank key"),
    row("f5", 1, t(5), t(7), "s1", "tie, later arrival"),
]


def test_newest_version_whatever_the_order(spark):
    a = latest_versions(spark.createDataFrame(FEED, SCHEMA))
    b = latest_versions(spark.createDataFrame(list(reversed(FEED)), SCHEMA).repartition(3))
    rows_a = sorted((r.show_id, r.title, r.versions) for r in a.collect())
    rows_b = sorted((r.show_id, r.title, r.versions) for r in b.collect())
    assert rows_a == rows_b == [("s1", "tie, later arrival", 4), ("s9", "new title", 1)]


def test_marker_as_key_is_a_version_but_no_title(spark):
    feed = spark.createDataFrame(FEED + [row("f6", 1, t(6), t(6), "NA", "unnamed", "Di Moss")], SCHEMA)
    assert {r.show_id for r in latest_versions(feed).collect()} == {"s1", "s9", "NA"}
    base = spark.createDataFrame([], ", ".join(f"{c.name} {c.dtype}" for c in TITLE_CATALOG.entity_columns))
    assert {r.show_id for r in incremental_update(base, feed).collect()} == {"s1", "s9"}
    known = spark.createDataFrame([], "dimension string, member_id bigint, name string")
    names = extend_members(known, latest_versions(feed)).where("dimension = 'directors'")
    assert {r.name for r in names.collect()} == {"Di Moss", "Zoë Ray"}


def test_incremental_update_is_idempotent(spark):
    base = spark.createDataFrame([("s1", "base"), ("s2", "kept")], "show_id string, title string")
    base = base.select("show_id", "title", *[F.lit(None).cast(c.dtype).alias(c.name)
                                             for c in TITLE_CATALOG.entity_columns[2:]])
    base = base.select(*TITLE_CATALOG.entity_names)
    feed = spark.createDataFrame(FEED, SCHEMA)
    once = incremental_update(base, feed)
    twice = incremental_update(once.drop("version_at"), feed)
    got = {r.show_id: (r.title, r.version_at) for r in once.collect()}
    assert got == {"s1": ("tie, later arrival", t(5)), "s2": ("kept", None), "s9": ("new title", t(4))}
    assert sorted(r.title for r in twice.collect()) == sorted(r.title for r in once.collect())


def test_existing_ids_kept_new_names_appended(spark):
    known = spark.createDataFrame([("directors", 1, "Ana Ruiz"), ("directors", 5, "Cy Dole"),
                                   ("countries", 2, "Spain")], "dimension string, member_id bigint, name string")
    latest = latest_versions(spark.createDataFrame(FEED, SCHEMA))
    out = {(r.dimension, r.member_id, r.name) for r in extend_members(known, latest).collect()}
    # The newest version of s1 names no director; s9's names one new director.
    assert out == {("directors", 1, "Ana Ruiz"), ("directors", 5, "Cy Dole"), ("countries", 2, "Spain"),
                   ("directors", 6, "Zoë Ray")}


def test_new_names_equal_to_known_ones_add_nothing(spark):
    known = spark.createDataFrame([("directors", 3, "Bo Chen")], "dimension string, member_id bigint, name string")
    feed = [row("g1", 1, t(1), t(1), "s7", "x", "bo chén, Ana Ruiz, ana ruiz, Ánà Ruiz")]
    latest = latest_versions(spark.createDataFrame(feed, SCHEMA))
    out = {(r.dimension, r.member_id, r.name) for r in extend_members(known, latest).collect()}
    assert out == {("directors", 3, "Bo Chen"), ("directors", 4, "Ana Ruiz")}
