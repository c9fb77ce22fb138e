"""Streams stopped and restarted between deliveries give the batch result; rows are
made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.operators.versions import feed_entities, incremental_update, merge_versions, newest_entities, newest_versions
from marquee.session import new_work_dir
from marquee.spec import TITLE_CATALOG
from marquee.streaming import title_updates

HEADER = "show_id,title,cast\n"


def land_files_append(df, folder):
    df.withColumnRenamed("body", "value").write.mode("append").partitionBy("file_name").text(folder)


def run_until_idle(query):
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def feed_rows(spark, rows):
    cols = TITLE_CATALOG.raw_columns
    schema = ("feed_file string, feed_line int, exported_at timestamp, received_at timestamp, "
              + ", ".join(f"{c} string" for c in cols))
    full = [(f, n, e, r) + tuple({"show_id": s, "title": t}.get(c) for c in cols) for f, n, e, r, s, t in rows]
    return spark.createDataFrame(full, schema)


def test_feed_stream_equals_batch_merge(spark):
    d = dt.datetime
    base = spark.createDataFrame([("s1", "base one"), ("s2", "base two")], "show_id string, title string")
    base = base.selectExpr("show_id", "title", "CAST(NULL AS STRING) type", "CAST(NULL AS INT) release_year",
                           "CAST(NULL AS STRING) rating", "CAST(NULL AS STRING) duration",
                           "CAST(NULL AS DATE) date_added", "CAST(NULL AS STRING) description")
    wave1 = [("f2", 1, d(2026, 1, 5), d(2026, 1, 5), "s1", "newer"), ("f2", 2, d(2026, 1, 5), d(2026, 1, 5), None, "q")]
    wave2 = [("f1", 1, d(2026, 1, 2), d(2026, 1, 9), "s1", "older, late"),
             ("f3", 1, d(2026, 1, 3), d(2026, 1, 9), "s3", "new")]
    wave3 = wave1  # a file delivered twice
    work = new_work_dir(spark, "test-stream-feed")
    feed_dir, ckpt, quarantine = f"{work}/feed", f"{work}/ckpt", f"{work}/quarantine"
    store = title_updates.titles_table(spark, f"{work}/titles")
    title_updates.initialize(store, base)
    for wave in (wave1, wave2, wave3):
        batch = feed_rows(spark, wave)
        batch.write.mode("append").parquet(feed_dir)
        run_until_idle(title_updates.start(spark, feed_dir, batch.schema, store, quarantine, ckpt))
    streamed = sorted(tuple(r) for r in title_updates.current_titles(store).collect())
    everything = feed_rows(spark, wave1 + wave2 + wave3)
    batch_result = sorted(tuple(r) for r in incremental_update(base, everything).collect())
    assert streamed == batch_result
    assert {r.show_id: r.title for r in title_updates.current_titles(store).collect()}["s1"] == "newer"
    assert spark.read.parquet(quarantine).count() == 2


def test_a_batch_rewrites_only_its_buckets_and_a_stop_changes_nothing(spark):
    d = dt.datetime
    base = spark.createDataFrame([(f"s{k}", f"base {k}") for k in range(200)], "show_id string, title string")
    base = base.selectExpr("show_id", "title", "CAST(NULL AS STRING) type", "CAST(NULL AS INT) release_year",
                           "CAST(NULL AS STRING) rating", "CAST(NULL AS STRING) duration",
                           "CAST(NULL AS DATE) date_added", "CAST(NULL AS STRING) description")
    work = new_work_dir(spark, "test-buckets")
    table = title_updates.titles_table(spark, f"{work}/titles", buckets=8)
    title_updates.initialize(table, base)
    before = set(table.read().inputFiles())
    batch = feed_rows(spark, [("f1", 1, d(2026, 1, 5), d(2026, 1, 5), "s7", "newer")])

    def stopped(current, incoming):
        merged = merge_versions(current, incoming)
        return merged.withColumn("title", F.when(F.col("show_id") == "s7", F.raise_error(F.lit("stopped"))).otherwise(F.col("title")))

    with pytest.raises(Exception, match="stopped"):
        table.merge(feed_entities(newest_versions(batch)), 1, stopped)
    assert table.version() == 0 and set(table.read().inputFiles()) == before
    for _ in range(2):  # the second time is a replay
        title_updates.merge_batch(batch, 0, table, f"{work}/quarantine")
    after = set(table.read().inputFiles())
    assert len(before) == len(after) == 8 and len(before & after) == 7
    titles = {r.show_id: r.title for r in table.read().collect()}
    assert len(titles) == 200 and titles["s7"] == "newer" and titles["s8"] == "base 8"


def test_lists_of_the_feed_are_not_shuffled_for_titles(spark):
    batch = feed_rows(spark, [("f1", 1, dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 5), "s7", "newer")]).withColumn("cast_list", F.lit("A, B"))
    plan = newest_entities(batch)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan and "A, B" not in plan and "cast_list" not in plan.split("Aggregate")[1].split("\n")[0]
