"""Build the eight catalogue tables from one raw export.

staged -> titles (projection); the list columns are split together into distinct
(dimension, key, spelling) rows, from which all dimensions (members with dense ids)
and all bridges (key, member id) are built in one pass each.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.assemble import valid_entities, with_lists
from marquee.operators.bridges import key_spellings
from marquee.operators.members import Dimension, build_dimension, member_of_spelling
from marquee.operators.search import filter_titles, filter_words, with_rank
from marquee.operators.staging import project_entity, stage, staged_columns
from marquee.session import checkpointed
from marquee.spec import TITLE_CATALOG, CatalogSpec, ListColumn

DIMENSION = "dimension"


@dataclass
class CatalogTables:
    spec: CatalogSpec
    staged: DataFrame
    titles: DataFrame
    dimensions: dict[str, Dimension] = field(default_factory=dict)
    bridges: dict[str, DataFrame] = field(default_factory=dict)
    # All members (dimension, id, name) and all links (dimension, key, id), when built together.
    all_members: DataFrame | None = None
    all_links: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        if name == self.spec.staged_table:
            return self.staged
        if name == self.spec.entity_table:
            return self.titles
        if name in self.dimensions:
            return self.dimensions[name].members
        if name in self.bridges:
            return self.bridges[name]
        raise KeyError(name)

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.spec.table_names}


def list_pairs(staged: DataFrame, spec: CatalogSpec, lists: list[ListColumn]) -> DataFrame:
    """Distinct (dimension, key, spelling) over the given list columns."""
    parts = [key_spellings(staged, spec.key, lc.column, lc.keep_blank)
             .select(F.lit(lc.dimension).alias(DIMENSION), spec.key, "spelling") for lc in lists]
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_lists(staged: DataFrame, spec: CatalogSpec = TITLE_CATALOG,
                lists: list[ListColumn] | None = None, reuse_links: bool = True):
    """(members, spelling_ids, links) for the given list columns, each tagged by dimension.

    With reuse_links the links are checkpointed, for callers that read them several
    times (bridges, checks); a caller reading them once leaves them lazy.
    """
    lists = list(lists or spec.lists)
    pairs = list_pairs(staged, spec, lists)
    dims = build_dimension(pairs.select(DIMENSION, "spelling"), groups=(DIMENSION,))
    links = pairs.join(dims.spelling_ids, [DIMENSION, "spelling"]).select(DIMENSION, spec.key, "id").distinct()
    # Bridges and checks read the links many times: materialise them once in the shared
    # checkpoint folder instead of re-splitting the lists for each reader.
    return dims.members, dims.spelling_ids, (checkpointed(links) if reuse_links else links)


def build_from_staged(staged: DataFrame, spec: CatalogSpec = TITLE_CATALOG,
                      lists: list[ListColumn] | None = None, reuse_links: bool = True) -> CatalogTables:
    lists = list(lists or spec.lists)
    tables = CatalogTables(spec=spec, staged=staged, titles=project_entity(staged, spec))
    members, spelling_ids, links = build_lists(staged, spec, lists, reuse_links)
    tables.all_members, tables.all_links = members, links
    for lc in lists:
        mine = F.col(DIMENSION) == lc.dimension
        tables.dimensions[lc.dimension] = Dimension(
            members=members.where(mine).select("id", "name"),
            spelling_ids=spelling_ids.where(mine).select("spelling", "id"))
        tables.bridges[lc.bridge] = links.where(mine).select(spec.key, F.col("id").alias(lc.id_column))
    return tables


def build_dimension_for(staged: DataFrame, spec: CatalogSpec, dimension: str) -> tuple[Dimension, DataFrame]:
    """One list column's dimension and bridge, built alone."""
    lc = spec.list_column(dimension)
    tables = build_from_staged(staged, spec, [lc])
    return tables.dimensions[dimension], tables.bridges[lc.bridge]


def build_catalog(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG, reuse_links: bool = True) -> CatalogTables:
    """All tables from a raw export (all-text columns as delivered)."""
    return build_from_staged(staged_columns(stage(raw, spec), spec), spec, reuse_links=reuse_links)


def _named_lists(staged: DataFrame, titles: DataFrame | None, spec: CatalogSpec) -> DataFrame:
    """(key, kind, name) for the given titles or all; members are named over all staged rows."""
    pairs = list_pairs(staged, spec, list(spec.lists))
    names = member_of_spelling(pairs, groups=(DIMENSION,))
    if titles is not None:
        pairs = pairs.join(titles.select(spec.key), spec.key, "left_semi")
    return pairs.join(names, [DIMENSION, "spelling"]).select(
        spec.key, F.col(DIMENSION).alias("kind"), F.col("member").alias("name"))


def searchable_catalog(staged: DataFrame, titles: DataFrame | None = None,
                       spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The given valid titles (by default all), each with its lists.

    Lists hold names, so no ids are made. Members are named over the whole export, but
    only the given titles' lists are put together.
    """
    links = _named_lists(staged, titles, spec)
    return with_lists(valid_entities(staged, spec) if titles is None else titles, links, spec)


def current_catalog(rows: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The searchable catalogue of titles that have one cleaned row each (see `current_rows`)."""
    return with_lists(rows.select(*spec.entity_names, "version_at"), _named_lists(rows, None, spec), spec).select(
        *spec.entity_names, *[lc.dimension for lc in spec.lists], "version_at")


def search_export(staged: DataFrame, term: str | None, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The catalogue's titles that match term, with their lists and rank in display order."""
    titles = filter_titles(valid_entities(staged, spec), term)
    return with_rank(searchable_catalog(staged, titles if term else None, spec), titles)


def search_words(staged: DataFrame, term: str | None, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Like search_export, but every word of term must match the title or the description."""
    titles = filter_words(valid_entities(staged, spec), term, ("title", "description"))
    return with_rank(searchable_catalog(staged, titles, spec), titles)
