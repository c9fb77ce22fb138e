"""The delivery feed: newest version per title, merging it into titles, extending
dimensions with new names and relinking changed titles.

Versions are ordered by (exported_at, received_at, feed_file, feed_line), so neither
arrival order nor row order changes any result. A title may be re-sent very often;
every per-title reduction is a max-by aggregate, which Spark combines on the map side
before the shuffle, so one hot title never lands in one task whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.collation import collated
from marquee.functions.dates import parse_mixed_dates
from marquee.functions.nulls import is_marker
from marquee.operators.assemble import valid_entities
from marquee.operators.members import extend_dimension, member_of_spelling
from marquee.operators.split import trimmed_pieces
from marquee.operators.staging import clean_export
from marquee.spec import TITLE_CATALOG, CatalogSpec

FEED_ID = ("feed_file", "feed_line")
VERSION_ORDER = ("exported_at", "received_at", "feed_file", "feed_line")


def has_key(key: str = "show_id"):
    """Whether the row was delivered with a key, be it a missing-value marker."""
    return F.col(key).isNotNull() & (F.trim(F.col(key)) != "")


def usable_key(key: str = "show_id"):
    """Whether the key still names a title once missing-value markers are null."""
    return has_key(key) & ~is_marker(F.col(key))


def quarantined(feed: DataFrame, key: str = "show_id") -> DataFrame:
    """Feed rows that cannot be merged: no key, a missing-value marker, or spaces only."""
    return feed.where(~F.coalesce(usable_key(key), F.lit(False)))


def newest_versions(feed: DataFrame, key: str = "show_id") -> DataFrame:
    """One row per key (exact text): its newest version, unchanged.

    A row delivered twice is the same version, so repeats need no removal first.
    """
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    row = F.struct(*[F.col(c) for c in feed.columns])
    newest = feed.where(has_key(key)).groupBy(key).agg(F.max_by(row, order).alias("_r"))
    return newest.select(*[F.col("_r")[c].alias(c) for c in feed.columns])


def latest_versions(feed: DataFrame, key: str = "show_id") -> DataFrame:
    """newest_versions plus `versions`, the number of distinct feed rows of that key.

    The count reads the key and the row's identity only.
    """
    counts = (feed.where(has_key(key)).select(key, *FEED_ID).distinct()
              .groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("versions")))
    return newest_versions(feed, key).join(counts, key).select(*feed.columns, "versions")


def cleaned_versions(latest: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Newest versions cleaned like an export: markers null, year typed, date parsed."""
    cleaned = clean_export(latest, spec)
    return cleaned.withColumn(spec.date_column, parse_mixed_dates(F.col(spec.date_column)))


def feed_entities(latest: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Entity columns of the newest versions with their version keys; titles need a usable key."""
    c = cleaned_versions(latest.where(usable_key(spec.key)), spec)
    return c.select(*spec.entity_names, F.col("exported_at").alias("version_at"),
                    F.col("received_at").alias("_received_at"), F.col("feed_file").alias("_feed_file"),
                    F.col("feed_line").alias("_feed_line"))


def newest_entities(feed: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """feed_entities of each title's newest version; the feed's other columns are left behind before the shuffle."""
    return feed_entities(newest_versions(feed.select(*spec.entity_names, *VERSION_ORDER), spec.key), spec)


def merge_versions(current: DataFrame, incoming: DataFrame, spec: CatalogSpec = TITLE_CATALOG,
                   together: tuple[str, ...] = ()) -> DataFrame:
    """Upsert by key: per key the row with the newest version wins.

    Both sides carry entity columns, version_at and the hidden tie-break columns; a
    base row without a version (version_at null) loses to any feed version. Merging
    the same rows again changes nothing, and the order of merges does not matter.
    `together` names columns that follow from the key: rows equal in them come in one
    partition, and the result keeps them.
    """
    cols = spec.entity_names + ["version_at", "_received_at", "_feed_file", "_feed_line"]
    both = current.select(*together, *cols).unionByName(incoming.select(*together, *cols))
    if together:
        both = both.repartition(*together)
    order = F.struct(F.col("version_at"), F.col("_received_at"), F.col("_feed_file"), F.col("_feed_line"))
    row = F.struct(*[F.col(c) for c in cols])
    best = both.groupBy(*together, spec.key).agg(F.max_by(row, order).alias("_r"))
    return best.select(*together, *[F.col("_r")[c].alias(c) for c in cols])


def with_version_columns(titles: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Base titles with empty version columns, ready to merge."""
    return titles.select(*spec.entity_names,
                         F.lit(None).cast("timestamp").alias("version_at"),
                         F.lit(None).cast("timestamp").alias("_received_at"),
                         F.lit(None).cast("string").alias("_feed_file"),
                         F.lit(None).cast("int").alias("_feed_line"))


def incremental_update(base_titles: DataFrame, feed: DataFrame,
                       spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Titles after merging a feed: entity columns and version_at."""
    merged = merge_versions(with_version_columns(base_titles, spec),
                            newest_entities(feed, spec), spec)
    return merged.select(*spec.entity_names, "version_at")


def current_rows(staged: DataFrame, feed: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The cleaned row that each title's values come from, lists included, and its version_at.

    That is the newest feed version of the title, or else its row in the staged export.
    """
    latest = newest_versions(feed, spec.key).where(usable_key(spec.key))
    fresh = cleaned_versions(latest, spec).select(*spec.raw_columns, F.col("exported_at").alias("version_at"))
    untouched = valid_entities(staged, spec, spec.raw_columns).join(latest.select(spec.key), spec.key, "left_anti")
    return fresh.unionByName(untouched.select(*spec.raw_columns, F.lit(None).cast("timestamp").alias("version_at")))


def feed_member_names(latest: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(dimension, name): every list piece of the newest versions, as the dimension
    builders take them (blanks dropped or kept per list column)."""
    cleaned = clean_export(latest, spec)
    parts = [trimmed_pieces(cleaned, spec.key, lc.column, lc.keep_blank, "name")
             .select(F.lit(lc.dimension).alias("dimension"), "name") for lc in spec.lists]
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


def extend_members(known: DataFrame, latest: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Published members plus names first seen in the feed, numbered after the largest id."""
    known = known.dropDuplicates(["dimension", "member_id"])
    names = feed_member_names(latest, spec)
    out = []
    for lc in spec.lists:
        existing = known.where(F.col("dimension") == lc.dimension).select("member_id", "name")
        fresh = names.where(F.col("dimension") == lc.dimension).select("name")
        out.append(extend_dimension(existing, fresh).select(
            F.lit(lc.dimension).alias("dimension"), "member_id", "name"))
    return reduce(lambda a, b: a.unionByName(b), out)


def relink(source_rows: DataFrame, members: DataFrame, dimension: str,
           spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(key, id) links of each row's list pieces to members equal under the collation."""
    lc = spec.list_column(dimension)
    pairs = trimmed_pieces(source_rows, spec.key, lc.column, lc.keep_blank, "spelling").distinct()
    spellings = member_of_spelling(pairs.select("spelling"))
    probe = spellings.select("spelling", collated(F.col("spelling")).alias("_c"))
    targets = members.select(F.col("member_id").alias(lc.id_column), collated(F.col("name")).alias("_c"))
    spelling_ids = probe.join(targets, "_c").select("spelling", lc.id_column)
    return pairs.join(spelling_ids, "spelling").select(spec.key, lc.id_column).distinct()


def incremental_bridge(export_staged: DataFrame, base_keys: DataFrame, feed: DataFrame,
                       members: DataFrame, dimension: str, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Links after a feed merge: changed and new titles take their newest version's
    list; untouched titles keep their export row's list."""
    latest = newest_versions(feed, spec.key).where(usable_key(spec.key))
    feed_rows = clean_export(latest, spec).select(*spec.raw_columns)
    untouched = (export_staged.select(*spec.raw_columns)
                 .join(base_keys.select(spec.key), spec.key, "left_semi")
                 .join(feed_rows.select(spec.key), spec.key, "left_anti"))
    rows = feed_rows.unionByName(untouched)
    dim_members = members.where(F.col("dimension") == dimension)
    return relink(rows, dim_members, dimension, spec)
