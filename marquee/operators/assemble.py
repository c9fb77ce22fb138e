"""The searchable catalogue: one row per valid title with its three sorted lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.collation import collated
from marquee.operators.ordering import with_ordinal
from marquee.spec import TITLE_CATALOG, CatalogSpec


def _empty():
    return F.array().cast("array<string>")


def valid_entities(staged: DataFrame, spec: CatalogSpec = TITLE_CATALOG,
                   columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows whose key identifies one row, with the entity's columns or those given.

    Exact repeated rows count once; a key that still has several different rows, or
    equals another key ignoring case, is left out. One aggregation keyed by the
    lower-cased key keeps the smallest and largest whole row: they are equal exactly
    when every row of the group is the same. Partial aggregation keeps two rows per
    key per partition, so a hot key costs nothing extra.
    """
    row = F.struct(*[F.col(c) for c in spec.raw_columns])
    grouped = (staged.where(F.col(spec.key).isNotNull())
               .groupBy(F.lower(F.col(spec.key)).alias("_k"))
               .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    single = grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")))
    return single.select(*[F.col("_lo")[c].alias(c) for c in columns or spec.entity_names])


def named_links(tables, dimension: str, out_col: str = "name",
                spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(key, out_col): each bridge row with its member's name."""
    lc = spec.list_column(dimension)
    members = tables.dimensions[dimension].members.select(
        F.col("id").alias(lc.id_column), F.col("name").alias(out_col))
    return tables.bridges[lc.bridge].join(members, lc.id_column).select(spec.key, out_col)


def linked_names(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(key, kind, name) for every bridge row, with the member's name."""
    if tables.all_links is not None:
        members = tables.all_members.select(F.col("dimension").alias("kind"), "id", "name")
        return tables.all_links.select(spec.key, F.col("dimension").alias("kind"), "id").join(
            members, ["kind", "id"]).select(spec.key, "kind", "name")
    parts = []
    for lc in spec.lists:
        parts.append(named_links(tables, lc.dimension, "name", spec).select(
            spec.key, F.lit(lc.dimension).alias("kind"), "name"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def list_arrays(links: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(key, <dimension>...) with each key's different names sorted; links: (key, kind, name).

    The three branches are unioned and aggregated once per key, so titles are never
    multiplied across branches and only one shuffle by key is needed.
    """
    aggs = [F.array_sort(F.collect_set(F.when(F.col("kind") == lc.dimension, F.col("name"))))
            .alias(lc.dimension) for lc in spec.lists]
    return links.groupBy(spec.key).agg(*aggs)


def _served_list(col):
    """Never null; a list whose only name is '' is served as []."""
    arr = F.coalesce(col, _empty())
    return F.when((F.size(arr) == 1) & (F.try_element_at(arr, F.lit(1)) == ""), _empty()).otherwise(arr)


def assemble_catalog(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The catalogue from built tables, such as a published snapshot's."""
    return with_lists(valid_entities(tables.staged, spec), linked_names(tables, spec), spec)


def with_lists(titles: DataFrame, links: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """titles with the names that links (key, kind, name) give them."""
    joined = titles.join(list_arrays(links, spec), spec.key, "left")
    return joined.select(*titles.columns,
                         *[_served_list(F.col(lc.dimension)).alias(lc.dimension) for lc in spec.lists])


def group_concat_distinct(tables, dimension: str, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(key, text): the distinct linked names sorted and joined with ',', null when none.

    Complete: nothing is cut short, however long the list.
    """
    titles = valid_entities(tables.staged, spec).select(spec.key)
    names = named_links(tables, dimension, "_name", spec).groupBy(spec.key).agg(
        F.array_join(F.array_sort(F.collect_list("_name")), ",").alias(dimension))
    return titles.join(names, spec.key, "left")


def left_join_chain(tables, dimension: str, out_col: str, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Titles joined through the bridge to member names; titles with no link kept once."""
    titles = valid_entities(tables.staged, spec).select(spec.key, "title")
    return titles.join(named_links(tables, dimension, out_col, spec), spec.key, "left")


def title_order() -> list:
    """Display order: title under the collation, null titles first, ties by key."""
    return [collated(F.col("title")).asc_nulls_first(), F.col("show_id").asc()]


def rank_by_title(df: DataFrame, out_col: str = "rank") -> DataFrame:
    return with_ordinal(df, title_order(), out_col, dtype="int")


def member_title_counts(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(dimension, id, name, titles): how many catalogue titles link to each member,
    members without a valid title included with 0. Shows the most used members and
    spellings that may be near duplicates of each other."""
    keys = valid_entities(tables.staged, spec).select(spec.key)
    used = (tables.all_links.join(keys, spec.key, "left_semi")
            .groupBy("dimension", "id").agg(F.count(F.lit(1)).cast("bigint").alias("titles")))
    return tables.all_members.join(used, ["dimension", "id"], "left").select(
        "dimension", "id", "name", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))
