"""Cleaning rules and CSV widths, with expected values written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions.collation import accent_fold
from marquee.functions.dates import parse_mixed_dates
from marquee.functions.nulls import integral_year
from marquee.operators.versions import newest_versions, quarantined, usable_key
from marquee.session import new_work_dir
from marquee.sources.csv_files import CsvShapeError, land_files, read_csv_folder, require_well_formed


def applied(spark, values, function):
    rows = spark.createDataFrame([(v,) for v in values], "v string").select(function(F.col("v"))).collect()
    return [r[0] for r in rows]


def test_years_are_whole_numbers(spark):
    values = ["2020", "2020.0", " 2020. ", "2020.9999999", "2020.0000001", "soon", "99999999999", None]
    assert applied(spark, values, integral_year) == [2020, 2020, 2020] + [None] * 5


def test_dates_keep_the_digits_of_their_format(spark):
    values = ["2021-009-05", "003/4/2020", "+12021-01-01", "3/4/2020", "13/4/2020", "20210905", "2021-09-05 7:08:09"]
    assert applied(spark, values, parse_mixed_dates) == [
        None, None, None, dt.date(2020, 3, 4), dt.date(2020, 4, 13), dt.date(2021, 9, 5), dt.date(2021, 9, 5)]


def test_only_latin_letters_lose_accents(spark):
    assert applied(spark, ["กี่", "É éx"], accent_fold) == ["กี่", "e ex"]


def test_missing_value_markers_are_versions_but_name_no_title(spark):
    feed = spark.createDataFrame(
        [(k, "f", i, dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)) for i, k in enumerate(["NA", "null", " ", None, "s1", "s1"])],
        "show_id string, feed_file string, feed_line int, exported_at timestamp, received_at timestamp")
    assert quarantined(feed).count() == 4
    newest = newest_versions(feed)
    assert {(r.show_id, r.feed_line) for r in newest.collect()} == {("NA", 0), ("null", 1), ("s1", 5)}
    assert [(r.show_id, r.feed_line) for r in newest.where(usable_key()).collect()] == [("s1", 5)]


@pytest.mark.parametrize("width", [12, 70, 500])
def test_wide_files_load_whatever_the_core_count(spark, width):
    extra = ",".join(f"x{i}" for i in range(width - 2))
    files = [(f"f{k}.csv", f"title,{extra},show_id\n" + "".join(
        f"t{k},{','.join('v' * (width - 2))},s{k}{i}\n" for i in range(3))) for k in range(6)]
    folder = land_files(spark.createDataFrame(files, "file_name string, body string"), new_work_dir(spark, "wide") + "/files")
    rows = read_csv_folder(spark, folder)
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        for cores in ("1", "7"):
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", cores)
            got = require_well_formed(rows).select("show_id", "title").collect()
            assert sorted(got) == sorted((f"s{k}{i}", f"t{k}") for k in range(6) for i in range(3))
    finally:
        spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        if before:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)


def test_overlong_records_are_refused_by_name(spark):
    files = [(f"f{k}.csv", "show_id,title\ns1,a,b\n") for k in range(3)]
    folder = land_files(spark.createDataFrame(files, "file_name string, body string"), new_work_dir(spark, "long") + "/files")
    with pytest.raises(CsvShapeError, match="f0.csv, f1.csv and 1 more files"):
        require_well_formed(read_csv_folder(spark, folder), named=2)
