"""Reports on hand-written titles and feed rows, all made up for the tests."""

from datetime import datetime

import pytest

from marquee import jobs
from marquee.operators import reports
from marquee.operators.search import filter_words
from marquee.spec import TITLE_CATALOG as SPEC


def day(n):
    return datetime(2026, 1, n)


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    raw = jobs.feed(spark, f"{data_dir}/sf0.001")
    # file, line, exported, received, key
    rows = [("b", 1, day(5), day(6), "s1"), ("b", 1, day(5), day(6), "s1"), ("b", 2, day(5), day(6), "new"),
            ("b", 3, day(5), day(6), "NA"), ("c", 1, day(4), day(7), "s1"), ("c", 2, day(7), day(7), "new"),
            ("c", 3, day(7), day(7), " "), ("c", 4, day(7), day(7), "new"), ("a", 1, day(1), day(8), None)]
    named = [dict(zip(("feed_file", "feed_line", "exported_at", "received_at", "show_id"), r)) for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in raw.columns) for r in named], raw.schema)


@pytest.fixture(scope="module")
def titles(spark, data_dir):
    schema = jobs.titles(spark, f"{data_dir}/sf0.001").schema
    return spark.createDataFrame([tuple({"show_id": k}.get(c) for c in schema.names) for k in ("s1", "s2")], schema)


def test_changes_per_batch(titles, feed):
    got = {r[0]: tuple(r)[1:] for r in reports.changes_per_batch(titles, feed).collect()}
    assert got == {"a": (day(8), 0, 0, 0, 1), "b": (day(6), 1, 1, 0, 1), "c": (day(7), 0, 1, 1, 1)}


def test_title_history(titles, feed):
    got = reports.title_history(titles, feed)
    assert got.columns == [*SPEC.entity_names, "valid_from", "valid_to"]
    periods = {(r.show_id, r.valid_from, r.valid_to) for r in got.collect()}
    assert got.count() == len(periods) and periods == {
        ("s1", None, day(4)), ("s1", day(4), day(5)), ("s1", day(5), None), ("s2", None, None),
        ("new", day(5), day(7)), ("new", day(7), None)}


def test_catalog_growth(spark):
    rows = [(["X", "Y"], day(3)), (["X"], None), (["X"], day(9)), (["X"], datetime(2026, 3, 1)), ([], day(1))]
    df = spark.createDataFrame(rows, "countries array<string>, date_added date")
    got = {(r.country, r.month and r.month.month): (r.added, r.total) for r in reports.catalog_growth(df).collect()}
    assert got == {("X", None): (1, 1), ("X", 1): (2, 3), ("X", 3): (1, 4), ("Y", 1): (1, 1)}


def test_director_actor_pairs(spark):
    rows = [("s1", "Ann, ann", "Bob,Ann,,"), ("s2", "ANN", "bob"), ("s3", None, "Bob"), ("gone", "Ann", "Bob")]
    staged = spark.createDataFrame(rows, "show_id string, director string, cast_list string")
    got = reports.director_actor_pairs(staged, staged.where("show_id != 'gone'"))
    assert {tuple(r) for r in got.collect()} == {("ANN", "Bob", 2), ("ANN", "Ann", 1)}


def test_words_match_in_either_text(spark):
    rows = [(1, "The Thief", "a\nPromise"), (2, "Promise", None), (3, "thiefs promise", ""), (4, None, None)]
    df = spark.createDataFrame(rows, "id int, title string, description string")
    found = lambda term: [r.id for r in filter_words(df, term, ("title", "description")).orderBy("id").collect()]
    assert found("PROMISE  thiéf") == [1, 3] and found(" ") == [1, 2, 3, 4] and found("th_ef") == [1, 3]
