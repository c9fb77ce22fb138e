"""Column functions on small rows built here, odd values included."""

import datetime as dt
import json

from pyspark.sql import functions as F

from marquee.functions import collation, dates, display, nulls, text
from marquee.operators import split
from marquee.operators.search import _like_pattern_text


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_null_markers_exact_match_only(spark):
    vals = ["NA", "na", " NA", "None", "", "null", "#N/A N/A", "ok", None]
    out = [r[0] for r in one_col(spark, vals).select(nulls.null_if_marker(F.col("v"))).collect()]
    assert out == [None, "na", " NA", None, None, None, None, "ok", None]


def test_integral_year(spark):
    vals = ["2020", "2020.0", " 2020 ", "2020.5", "soon", None, "", "99999999999", "-5", "1e3"]
    out = [r[0] for r in one_col(spark, vals).select(nulls.integral_year(F.col("v"))).collect()]
    assert out == [2020, 2020, 2020, None, None, None, None, None, -5, None]


def test_mixed_dates_first_pattern_wins(spark):
    vals = ["September 25, 2021", " August 4, 2017", "2019-03-07", "03/04/2020", "26/01/2022",
            "5 Sep 2021", "Sep 5, 2021", "2021-09-05 10:11:12", "2021-09-05T10:11:12", "20210905",
            "June 2021", "2021", "not a date", "2019-13-45", "03.04.2020", None, "5-Sep-2021", "2021/9/5",
            "25.09.2021", "31.31.2020", "+5.9.2021", "5,9,2021", "2021-9-5 1:2", "Sept 5, 2021", "２０２１"]
    out = [r[0] for r in one_col(spark, vals).select(dates.parse_mixed_dates(F.col("v"))).collect()]
    d = dt.date
    assert out == [d(2021, 9, 25), d(2017, 8, 4), d(2019, 3, 7), d(2020, 3, 4), d(2022, 1, 26),
                   d(2021, 9, 5), d(2021, 9, 5), d(2021, 9, 5), d(2021, 9, 5), d(2021, 9, 5),
                   d(2021, 6, 1), d(2021, 1, 1), None, None, d(2020, 3, 4), None, d(2021, 9, 5), d(2021, 9, 5),
                   d(2021, 9, 25), None, None, None, None, None, None]


def test_json_array_follows_the_grammar(spark):
    lists = ["a, b,", r"a\nb", r"say \"x\"", 'a"b', "tab\there", r"bad \x", "end\\", r"\ud83d\ude00", r"\ud83d", r"\ude00 x",
             r"\u00e9", r"a\,b", 'a"]', "w" * 200_000, "", None]
    rows = spark.createDataFrame(list(enumerate(lists)), "id int, v string")
    found = {}
    for r in sorted(split.json_array_unnest(rows, "id", "v", "item").collect(), key=lambda r: r.id):
        found.setdefault(lists[r.id], []).append(r.item)
    want = {}
    for v in filter(None, lists):
        try:
            items = json.loads('["' + v.replace(",", '","') + '"]')
            "".join(items).encode()  # half a surrogate pair is no text
            want[v] = items
        except ValueError:
            pass
    assert found == want and len(want) == 6


def test_timestamp_to_date_keeps_calendar_day(spark):
    vals = ["2021-09-05 23:59:59", "2021-09-05T00:00:00", "2021-09-05", "2021-09-05 25:00:00"]
    out = [r[0] for r in one_col(spark, vals).select(dates.timestamp_to_date(F.col("v"))).collect()]
    assert out == [dt.date(2021, 9, 5), dt.date(2021, 9, 5), None, None]


def test_pieces_and_positions(spark):
    vals = ["a,b,", ",", "a,,b", "abc", " x , y", "a,b"]
    df = one_col(spark, vals).select(
        text.split_levels(F.col("v")).alias("levels"), text.first_token(F.col("v")).alias("first"),
        text.locate_delimiter(F.col("v")).alias("pos"), text.rest_after_first(F.col("v")).alias("rest"),
        text.substring_from(F.col("v"), 3).alias("sub"))
    rows = [tuple(r) for r in df.collect()]
    assert rows == [(2, "a", 2, "b,", "b,"), (1, "", 1, "", ""), (3, "a", 2, ",b", ",b"),
                    (1, "abc", 0, "", "c"), (2, " x ", 4, " y", " , y"), (2, "a", 2, "b", "b")]


def test_trim_strips_spaces_only(spark):
    vals = [" a ", "\ta\t", " a ", "  "]
    out = [r[0] for r in one_col(spark, vals).select(text.trim_spaces(F.col("v"))).collect()]
    assert out == ["a", "\ta\t", " a ", ""]


def test_stringify_or_dash(spark):
    df = spark.createDataFrame([(0, "", [], None), (None, " x ", ["", "b"], dt.date(2020, 1, 2))],
                               "n int, s string, a array<string>, d date")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = [tuple(r) for r in df.select(*[display.stringify_or_dash(F.col(c), types[c]) for c in df.columns]).collect()]
    assert out == [("0", "-", "-", "-"), ("-", " x ", ",b", "2020-01-02")]


def test_split_to_array(spark):
    out = [r[0] for r in one_col(spark, [None, "", ",Ixland", "a,b"]).select(
        display.split_to_array(F.col("v"))).collect()]
    assert out == [[], [], ["", "Ixland"], ["a", "b"]]


def test_collated_equality_and_fold(spark):
    df = spark.createDataFrame([("Amélie", "AMELIE"), ("Straße", "strasse"), ("Øre", "ore"), ("ı", "i")],
                               "a string, b string")
    eq = [r[0] for r in df.select(collation.collated(F.col("a")) == F.col("b")).collect()]
    assert eq == [True, True, True, False]


def test_fold_follows_the_collation(spark):
    signs = [chr(c) for c in [*range(0x30, 0x530), *range(0x3041, 0x30FB), *range(0xFF10, 0xFF5B)] if chr(c).isalnum()]
    df = spark.createDataFrame([(s,) for s in signs], "text string")
    fold = collation.learn_fold(df)
    folded = df.select(collation.collated(F.col("text")).alias("text"), fold.of(F.col("text")).alias("f"),
                       fold.is_loose(F.col("text")).alias("loose"))
    assert folded.groupBy("text").agg(F.count_distinct("f").alias("n")).where("n > 1").count() == 0
    steady = folded.where("NOT loose")
    assert steady.groupBy("f").agg(F.count_distinct("text").alias("n")).where("n > 1").count() == 0
    assert steady.count() > 600


def test_like_pattern_escapes():
    assert _like_pattern_text("\\%") == "%\\%%"
    assert _like_pattern_text("a\\b") == "%ab%"
    assert _like_pattern_text("\\\\a") == "%\\\\a%"
    assert _like_pattern_text("n_ght") == "%n_ght%"
