"""Publishing the catalogue as its delivery feed arrives, for searches that read a store.

A release is written in full before readers see it and before an older one is retired, so
there is always one to read; a release that fails leaves the newest complete one in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.search import catalog_search
from marquee.operators.staging import stage, staged_columns
from marquee.operators.versions import current_rows, feed_entities, merge_versions, newest_versions, with_version_columns
from marquee.plans.catalog import current_catalog
from marquee.sources.snapshots import Snapshot, SnapshotStore
from marquee.spec import TITLE_CATALOG, CatalogSpec

CATALOG = "catalog"


def publish_current(raw: DataFrame, feed: DataFrame, store: SnapshotStore, keep: int = 2,
                    spec: CatalogSpec = TITLE_CATALOG) -> Snapshot:
    """Merge the feed into the export and publish the assembled catalogue.

    The merged rows are published beside it, as the staged table; this also cuts the
    lineage before the lists are built from them. `keep` catalogues stay readable, so that
    a search that began on the last one can finish.
    """
    snapshot = store.begin()
    store.write(snapshot, spec.staged_table, current_rows(staged_columns(stage(raw, spec), spec), feed, spec))
    store.write(snapshot, CATALOG, current_catalog(store.read(spec.staged_table, snapshot), spec))
    store.commit(snapshot, [spec.staged_table, CATALOG])
    store.retire(keep)
    return snapshot


def search_published(store: SnapshotStore, term: str | None) -> DataFrame:
    """The titles of the newest published catalogue that match term, ranked by title."""
    return catalog_search(store.read(CATALOG), term)


def release_monthly(titles: DataFrame, feed: DataFrame, store: SnapshotStore, keep: int = 1,
                    spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Release the titles table once for each month in which feed rows arrived.

    Each release merges one month's rows into the release before it. Returns (month,
    titles, updated, readable): the rows released, those that came from the feed, and
    whether the release can still be read at the end.
    """
    month = F.to_date(F.date_trunc("month", "received_at"))
    months = sorted(r.month for r in feed.select(month.alias("month")).distinct().collect())
    current, released = with_version_columns(titles, spec), []
    for first in months:
        start = F.lit(first).cast("timestamp")
        arrived = feed.where((F.col("received_at") >= start) & (F.col("received_at") < start + F.expr("INTERVAL 1 MONTH")))
        merged = merge_versions(current, feed_entities(newest_versions(arrived, spec.key), spec), spec)
        snapshot = store.publish({spec.entity_table: merged})
        current = store.read(spec.entity_table, snapshot)
        sizes = current.agg(F.count("*").alias("titles"), F.count("version_at").alias("updated")).first()
        released.append((first, sizes.titles, sizes.updated, snapshot.snapshot_id))
        store.retire(keep)
    readable = set(store.readable())
    return store.spark.createDataFrame([(m, t, u, sid in readable) for m, t, u, sid in released],
                                       "month date, titles bigint, updated bigint, readable boolean")
