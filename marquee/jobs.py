"""Runnable jobs: each takes a SparkSession and the folder holding the input tables
(`title_export`, `title_updates`, `export_files`, `search_requests`,
`known_members` as Parquet) and returns its result as a DataFrame.

Jobs that write files (landing, staging, snapshots, exports) use a fresh folder
under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import dates, display, text
from marquee.operators import (assemble, bridges, checks, members, misspelt, related, reports, search, search_hits, split,
                               staging, stats, versions)
from marquee.plans import publish, refresh
from marquee.plans.catalog import build_catalog, build_dimension_for, search_export, search_words, searchable_catalog
from marquee.plans.load import load_export_files
from marquee.session import new_work_dir
from marquee.sources import jdbc
from marquee.sources.csv_files import land_files, read_csv_folder, require_well_formed
from marquee.sources.json_lines import read_json_lines, write_json_lines
from marquee.sources.snapshots import SnapshotStore
from marquee.sources.tables import append_by_name, create_empty, read_input
from marquee.spec import TITLE_CATALOG as SPEC
from marquee.spec import TITLE_CREDITS

KEY = SPEC.key
DEFAULT_TERM = ""
RESULT_COLUMNS = SPEC.entity_names + [lc.dimension for lc in SPEC.lists]


# ---- inputs -------------------------------------------------------------------

def export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "title_export")


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_input(spark, tables_dir, "title_updates")


def cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.clean_export(export(spark, tables_dir))


def staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staging.stage(export(spark, tables_dir))


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue's titles without their lists, which need no dimension."""
    return assemble.valid_entities(staged(spark, tables_dir))


def catalog_tables(spark: SparkSession, tables_dir: str, reuse_links: bool = True):
    return build_catalog(export(spark, tables_dir), reuse_links=reuse_links)


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The searchable catalogue."""
    return searchable_catalog(staged(spark, tables_dir))


# ---- cleaning and staging -----------------------------------------------------

def csv_infer_nulls(spark, tables_dir):
    return cleaned(spark, tables_dir).select(*SPEC.raw_columns)


def parse_mixed_dates_job(spark, tables_dir):
    c = cleaned(spark, tables_dir)
    return c.select(KEY, F.col("date_added").alias("date_text"),
                    dates.parse_mixed_dates(F.col("date_added")).alias("date_added"))


def timestamp_to_date(spark, tables_dir):
    c = cleaned(spark, tables_dir)
    day = dates.timestamp_to_date(F.col("date_added"))
    return c.select(KEY, F.col("date_added").alias("date_text"), day.alias("day")).where(F.col("day").isNotNull())


def fill_null_string(spark, tables_dir):
    return cleaned(spark, tables_dir).select(KEY, dates.fill_null_string(F.col("date_added")).alias("date_text"))


def project_titles(spark, tables_dir):
    return staging.project_entity(staged(spark, tables_dir))


def preview_shape(spark, tables_dir):
    return stats.preview_shape(spark, export(spark, tables_dir), KEY)


def date_parse_loss(spark, tables_dir):
    return stats.date_parse_loss(cleaned(spark, tables_dir))


def group_by_key(spark, tables_dir):
    return stats.rows_per_key(staging.project_entity(staged(spark, tables_dir)), KEY)


def stage_overwrite(spark, tables_dir):
    """Stage twice into one staging store; readers see only the second write."""
    store = SnapshotStore(spark, new_work_dir(spark, "staging"))
    rows = staged(spark, tables_dir).select(*SPEC.raw_columns)
    for _ in range(2):
        snap = store.begin()
        store.write(snap, SPEC.staged_table, rows)
        store.commit(snap, [SPEC.staged_table])
    return store.read(SPEC.staged_table)


def insert_select(spark, tables_dir):
    """Create titles empty, append the projection twice with columns in two orders."""
    path = new_work_dir(spark, "titles") + "/titles"
    create_empty(spark, path, "show_id string, title string, type string, release_year int, "
                              "rating string, duration string, date_added date, description string")
    rows = staging.project_entity(staged(spark, tables_dir))
    append_by_name(rows, path)
    append_by_name(rows.select(*reversed(rows.columns)), path)
    return spark.read.parquet(path)


# ---- list pieces --------------------------------------------------------------

def filter_nonempty_list(spark, tables_dir):
    return split.nonempty_lists(cleaned(spark, tables_dir), KEY, "director")


def filter_nonblank_token(spark, tables_dir):
    return split.trimmed_pieces(cleaned(spark, tables_dir), KEY, "director", keep_blank=False, out="name")


def split_with_position(spark, tables_dir):
    return split.split_with_position(cleaned(spark, tables_dir), KEY, "director")


def union_all(spark, tables_dir):
    return split.first_and_later_tokens(cleaned(spark, tables_dir), KEY, "director")


def json_array_unnest(spark, tables_dir):
    return split.json_array_unnest(cleaned(spark, tables_dir), KEY, "listed_in", "category")


def lateral_join(spark, tables_dir):
    return split.trimmed_pieces(cleaned(spark, tables_dir), KEY, "country", keep_blank=True, out="country")


def trim_token(spark, tables_dir):
    c = cleaned(spark, tables_dir).where(F.col("director").isNotNull())
    p = c.select(KEY, F.explode(text.split_pieces(F.col("director"))).alias("piece"))
    return p.select(KEY, "piece", text.trim_spaces(F.col("piece")).alias("trimmed"))


def first_token(spark, tables_dir):
    c = cleaned(spark, tables_dir).where(F.col("director").isNotNull())
    return c.select(KEY, text.first_token(F.col("director")).alias("first"))


def locate_delimiter(spark, tables_dir):
    return cleaned(spark, tables_dir).select(KEY, text.locate_delimiter(F.col("director")).cast("int").alias("pos"))


def substring_from(spark, tables_dir, pos: int = 5):
    return cleaned(spark, tables_dir).select(KEY, text.substring_from(F.col("director"), pos).alias("rest"))


def case_when(spark, tables_dir):
    c = cleaned(spark, tables_dir).where(F.col("director").isNotNull())
    return c.select(KEY, text.rest_after_first(F.col("director")).alias("remainder"))


def concat_strings(spark, tables_dir):
    return cleaned(spark, tables_dir).select(KEY, text.bracket(F.col("listed_in")).alias("doc"))


def replace_literal(spark, tables_dir):
    return cleaned(spark, tables_dir).select(KEY, text.replace_delimiter(F.col("listed_in")).alias("replaced"))


def integer_arithmetic(spark, tables_dir):
    c = split.nonempty_lists(cleaned(spark, tables_dir), KEY, "director")
    return c.select(KEY, text.split_levels(F.col("director")).alias("levels"))


# ---- dimensions and bridges ---------------------------------------------------

def _dimension(spark, tables_dir, dimension):
    return build_dimension_for(staging.stage(export(spark, tables_dir)), SPEC, dimension)


def dim_directors(spark, tables_dir):
    return _dimension(spark, tables_dir, "directors")[0].members


def dim_countries(spark, tables_dir):
    return _dimension(spark, tables_dir, "countries")[0].members


def dim_categories(spark, tables_dir):
    return _dimension(spark, tables_dir, "categories")[0].members


def bridge_directors(spark, tables_dir):
    return _dimension(spark, tables_dir, "directors")[1]


def bridge_countries(spark, tables_dir):
    return _dimension(spark, tables_dir, "countries")[1]


def bridge_categories(spark, tables_dir):
    return _dimension(spark, tables_dir, "categories")[1]


def distinct_names(spark, tables_dir):
    return dim_directors(spark, tables_dir).select("name")


def distinct_pairs(spark, tables_dir):
    pairs = bridges.key_spellings(cleaned(spark, tables_dir), KEY, "country", keep_blank=True)
    mapping = members.member_of_spelling(pairs.select("spelling"))
    return pairs.join(mapping, "spelling").select(KEY, F.col("member").alias("country")).distinct()


def lookup_join(spark, tables_dir):
    c = cleaned(spark, tables_dir)
    tokens = split.trimmed_pieces(c, KEY, "listed_in", keep_blank=True, out="token")
    dim = members.build_dimension(tokens.select(F.col("token").alias("spelling")))
    return bridges.lookup_ids(tokens, dim.spelling_ids, "token", "category_id").select(KEY, "token", "category_id")


def surrogate_keys(spark, tables_dir):
    """Dense ids for the director names of every feed row, all versions included."""
    rows = staging.clean_export(feed(spark, tables_dir))
    names = split.trimmed_pieces(rows, KEY, "director", keep_blank=False, out="spelling")
    return members.build_dimension(names.select("spelling")).members


def approx_member_counts(spark, tables_dir):
    return stats.approx_member_counts(cleaned(spark, tables_dir))


# ---- checks and refresh -------------------------------------------------------

def check_unique(spark, tables_dir):
    return checks.check_unique(catalog_tables(spark, tables_dir))


def check_not_null(spark, tables_dir):
    return checks.check_not_null(catalog_tables(spark, tables_dir))


def check_foreign_keys(spark, tables_dir):
    return checks.check_foreign_keys(catalog_tables(spark, tables_dir))


def check_types(spark, tables_dir):
    return checks.check_types(export(spark, tables_dir))


def validate_catalog(spark, tables_dir):
    return checks.validate(catalog_tables(spark, tables_dir), export(spark, tables_dir))


def full_refresh(spark, tables_dir, store_path: str | None = None):
    """Refresh the snapshot store at store_path, which keeps its earlier snapshots.

    A refresh that fails validation raises. Without a path the refresh is a trial in a
    new store, and a refused one returns its summary.
    """
    store = SnapshotStore(spark, store_path or new_work_dir(spark, "catalog"))
    if store_path:
        return refresh.full_refresh(spark, export(spark, tables_dir), store).summary
    try:
        return refresh.full_refresh(spark, export(spark, tables_dir), store).summary
    except refresh.RefreshRejected as rejected:
        return rejected.summary


def load_with_quarantine(spark, tables_dir, store_path: str | None = None):
    """Publish the catalogue tables from the export's valid rows; returns the refused ones."""
    store = SnapshotStore(spark, store_path or new_work_dir(spark, "catalog"), SPEC.schemas)
    return store.read(refresh.QUARANTINE, refresh.load_with_quarantine(spark, export(spark, tables_dir), store).snapshot)


def table_scan(spark, tables_dir):
    """Publish the built tables as a snapshot, then read the newest complete one."""
    store = SnapshotStore(spark, new_work_dir(spark, "catalog"))
    tables = catalog_tables(spark, tables_dir).as_dict()
    snap = store.begin()
    for name, df in tables.items():
        store.write(snap, name, df)
    store.commit(snap, list(tables))
    newest = store.latest()
    rows = [(name, newest.snapshot_id, store.read(name, newest).count()) for name in tables]
    return spark.createDataFrame(rows, "table_name string, snapshot_id string, rows bigint")


def jdbc_sink(spark, tables_dir, url: str | None = None, properties: dict | None = None):
    """Export the eight tables over JDBC and compare what is read back.

    Without a url, an in-memory embedded Derby database inside this JVM is used: only
    this process can see it.
    """
    url = url or "jdbc:derby:memory:catalog_export;create=true"
    properties = properties or {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    tables = catalog_tables(spark, tables_dir).as_dict()
    return jdbc.round_trip(spark, tables, url, properties)


# ---- catalogue and search -----------------------------------------------------

def assemble_catalog(spark, tables_dir):
    return catalog(spark, tables_dir)


def member_title_counts(spark, tables_dir):
    return assemble.member_title_counts(catalog_tables(spark, tables_dir))


def group_concat_distinct(spark, tables_dir):
    return assemble.group_concat_distinct(catalog_tables(spark, tables_dir), "countries")


def split_to_array(spark, tables_dir):
    g = group_concat_distinct(spark, tables_dir)
    return g.select(KEY, display.split_to_array(F.col("countries")).alias("countries"))


def left_join_chain(spark, tables_dir):
    return assemble.left_join_chain(catalog_tables(spark, tables_dir), "directors", "director")


def order_by_title(spark, tables_dir):
    return assemble.rank_by_title(titles(spark, tables_dir).select(KEY, "title"))


def title_search(spark, tables_dir, term: str | None = DEFAULT_TERM):
    return search.filter_titles(staging.project_entity(staged(spark, tables_dir)), term).select(KEY, "title")


def catalog_search(spark, tables_dir, term: str | None = DEFAULT_TERM):
    return search_export(staged(spark, tables_dir), term)


def title_search_by_description(spark, tables_dir, term: str | None = "PROMISE thiéf"):
    return search_words(staged(spark, tables_dir), term)


def catalog_growth(spark, tables_dir):
    return reports.catalog_growth(catalog(spark, tables_dir))


def director_actor_pairs(spark, tables_dir):
    return reports.director_actor_pairs(staged(spark, tables_dir), titles(spark, tables_dir))


def duplicate_titles(spark, tables_dir):
    return related.duplicate_titles(catalog(spark, tables_dir))


def title_recommendations(spark, tables_dir, k: int = 10):
    return related.recommendations(searchable_catalog(staged(spark, tables_dir), spec=TITLE_CREDITS), k)


def misspelt_members(spark, tables_dir):
    credits = searchable_catalog(staged(spark, tables_dir), spec=TITLE_CREDITS)
    return misspelt.misspelt_members(misspelt.member_usage(credits, tuple(lc.dimension for lc in TITLE_CREDITS.lists)))


def trending_searches(spark, tables_dir, k: int = 10):
    return reports.trending_searches(read_input(spark, tables_dir, "search_requests"), k)


def search_term_hits(spark, tables_dir):
    """Hits only need the catalogue's titles, so its lists are never built here."""
    requests = read_input(spark, tables_dir, "search_requests")
    return search_hits.term_hits(requests, assemble.valid_entities(staged(spark, tables_dir)))


def json_export(spark, tables_dir):
    """Write the whole catalogue as JSON Lines and return each written line with its rank."""
    ranked = search_export(staged(spark, tables_dir), "")
    folder = write_json_lines(ranked, RESULT_COLUMNS, new_work_dir(spark, "json") + "/catalog", "rank")
    lines = read_json_lines(spark, folder)
    keyed = lines.select("line", F.get_json_object("line", "$.show_id").alias(KEY))
    return keyed.join(ranked.select(KEY, "rank"), KEY).select("rank", "line")


def display_rows(spark, tables_dir, labels: dict | None = None):
    ranked = search_export(staged(spark, tables_dir), "")
    labels = labels or {c: c for c in RESULT_COLUMNS}
    types = {f.name: f.dataType for f in ranked.schema.fields}
    return ranked.select("rank", *[display.stringify_or_dash(F.col(c), types[c]).alias(labels[c])
                                   for c in RESULT_COLUMNS])


def stringify_or_dash(spark, tables_dir):
    t = staging.project_entity(staged(spark, tables_dir))
    return t.select(KEY, display.stringify_or_dash(F.col("rating")).alias("rating"),
                    display.stringify_or_dash(F.col("release_year")).alias("release_year"))


# ---- CSV deliveries -----------------------------------------------------------

def csv_scan(spark, tables_dir):
    """Land the delivered files and read them as raw text bound by header name."""
    files = read_input(spark, tables_dir, "export_files")
    folder = land_files(files, new_work_dir(spark, "landing") + "/files")
    return require_well_formed(read_csv_folder(spark, folder))


def load_catalog_csv(spark, tables_dir):
    files = read_input(spark, tables_dir, "export_files")
    return load_export_files(spark, files, new_work_dir(spark, "load")).staged


# ---- the delivery feed --------------------------------------------------------

def latest_title_versions(spark, tables_dir):
    return versions.latest_versions(feed(spark, tables_dir), KEY)


def incremental_update(spark, tables_dir):
    return versions.incremental_update(titles(spark, tables_dir), feed(spark, tables_dir))


def monthly_releases(spark, tables_dir, keep: int = 1):
    """Release the titles table month by month and remove superseded releases."""
    store = SnapshotStore(spark, new_work_dir(spark, "releases"))
    return publish.release_monthly(titles(spark, tables_dir), feed(spark, tables_dir), store, keep)


def publish_current_catalog(spark, tables_dir, store_path: str | None = None):
    """Publish the catalogue, brought up to date with the feed, and read it back.

    Without a path the store is a folder of the session's warehouse, where later runs and
    searches find it.
    """
    path = store_path or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/current_catalog"
    store = SnapshotStore(spark, path)
    snapshot = publish.publish_current(export(spark, tables_dir), feed(spark, tables_dir), store)
    return store.read(publish.CATALOG, snapshot)


def insert_ignore(spark, tables_dir):
    known = read_input(spark, tables_dir, "known_members")
    latest = versions.newest_versions(feed(spark, tables_dir), KEY)
    return versions.extend_members(known, latest)


def incremental_bridges(spark, tables_dir):
    known = read_input(spark, tables_dir, "known_members")
    updates = feed(spark, tables_dir)
    latest = versions.newest_versions(updates, KEY)
    members = versions.extend_members(known, latest)
    base_keys = titles(spark, tables_dir).select(KEY)
    export_rows = staging.clean_export(export(spark, tables_dir))
    return versions.incremental_bridge(export_rows, base_keys, updates, members, "directors")


def catalog_changes_report(spark, tables_dir):
    return reports.changes_per_batch(titles(spark, tables_dir), feed(spark, tables_dir))


def title_history(spark, tables_dir):
    return reports.title_history(titles(spark, tables_dir), feed(spark, tables_dir))
