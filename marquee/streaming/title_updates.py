"""Apply the delivery feed as a stream that keeps the titles table current.

Feed files arrive in any order: days late, exported before older files, or twice.
Each micro-batch reduces its rows to the newest version per title (map-side
combined, so a title re-sent very often costs one row per partition) and merges them
into the current titles by version order (an older version never replaces a newer
one, a repeated row changes nothing). The titles lie in buckets of their key, and a
batch rewrites only the buckets of its titles. Rows with no usable key go to a
quarantine table. A batch replayed after a failure finds its own version already
committed and skips it, so nothing is merged twice; the checkpoint keeps which files
were read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.versions import merge_versions, newest_entities, quarantined, with_version_columns
from marquee.session import checkpointed
from marquee.sources.bucket_table import BUCKET, BucketTable
from marquee.spec import TITLE_CATALOG, CatalogSpec


def titles_table(spark: SparkSession, path: str, spec: CatalogSpec = TITLE_CATALOG, buckets: int = 32) -> BucketTable:
    """The table that the stream keeps current."""
    columns = spec.schemas[spec.entity_table]
    return BucketTable(spark, path, spec.key, f"{columns}, version_at timestamp, _received_at timestamp, "
                                              "_feed_file string, _feed_line int", buckets)


def initialize(table: BucketTable, base_titles: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> None:
    """Fill an empty table with the starting titles, which have no versions, once."""
    table.merge(with_version_columns(base_titles, spec), 0, lambda current, incoming: incoming)


def merge_batch(batch: DataFrame, batch_id: int, table: BucketTable, quarantine_path: str,
                spec: CatalogSpec = TITLE_CATALOG) -> None:
    quarantined(batch, spec.key).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")
    fresh = checkpointed(newest_entities(batch, spec))
    table.merge(fresh, batch_id + 1, lambda current, incoming: merge_versions(current, incoming, spec, (BUCKET,)))


def start(spark: SparkSession, feed_folder: str, feed_schema, table: BucketTable, quarantine_path: str,
          checkpoint: str, spec: CatalogSpec = TITLE_CATALOG, available_now: bool = True,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(feed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    writer = (reader.parquet(feed_folder).writeStream
              .foreachBatch(lambda df, bid: merge_batch(df, bid, table, quarantine_path, spec))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_titles(table: BucketTable, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    return table.read().select(*spec.entity_names, "version_at")
