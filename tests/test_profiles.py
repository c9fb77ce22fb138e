"""Profiles of the staged table and of a published snapshot, compared with plain counts."""

from collections import Counter

import pytest

from marquee import jobs

TABLES = {"staged", "titles", "directors", "countries", "categories", "titles_directors", "titles_countries", "titles_categories"}


def test_preview_shape(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    keys = [r.show_id for r in jobs.export(spark, folder).select("show_id").collect()]
    [row] = jobs.preview_shape(spark, folder).collect()
    assert (row.rows, row.columns, len(row.preview)) == (len(keys), 12, 5)
    assert not Counter(row.preview) - Counter(keys)


def test_table_scan_counts_every_table(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = jobs.table_scan(spark, folder).collect()
    built = jobs.catalog_tables(spark, folder).as_dict()
    assert {r.table_name: r.rows for r in rows} == {name: df.count() for name, df in built.items()}
    assert {r.table_name for r in rows} == TABLES and len({r.snapshot_id for r in rows}) == 1


def test_approx_member_counts_are_close(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    built = jobs.catalog_tables(spark, folder)
    exact = {name: dimension.members.count() for name, dimension in built.dimensions.items()}
    assert {r.dimension: r.members for r in jobs.approx_member_counts(spark, folder).collect()} == pytest.approx(exact, rel=0.03)
