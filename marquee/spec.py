"""Description of a catalogue: its key, its single-valued columns and its list columns.

The title catalogue is the first configuration; any table whose list-valued text
columns should become dimensions and bridges can be described the same way.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class ListColumn:
    """A comma-separated text column that becomes a dimension and a bridge.

    keep_blank: whether a piece that is empty after trimming becomes the member ''.
    max_length: the longest member name the published dimension accepts.
    """

    column: str
    dimension: str
    bridge: str
    id_column: str
    max_length: int
    keep_blank: bool


@dataclass(frozen=True)
class EntityColumn:
    """A single-valued column of the entity table with its declared type and length."""

    name: str
    dtype: str
    max_length: int | None = None
    required: bool = False


@dataclass(frozen=True)
class CatalogSpec:
    key: str
    entity_table: str
    staged_table: str
    raw_columns: tuple[str, ...]
    entity_columns: tuple[EntityColumn, ...]
    lists: tuple[ListColumn, ...]
    year_column: str
    date_column: str

    @property
    def entity_names(self) -> list[str]:
        return [c.name for c in self.entity_columns]

    @property
    def required_columns(self) -> list[str]:
        return [c.name for c in self.entity_columns if c.required]

    @property
    def table_names(self) -> list[str]:
        """All published tables: staging, entity, dimensions, then bridges."""
        return (
            [self.staged_table, self.entity_table]
            + [lc.dimension for lc in self.lists]
            + [lc.bridge for lc in self.lists]
        )

    @property
    def schemas(self) -> dict[str, str]:
        """The declared columns and types of every published table, as DDL."""
        typed = {self.year_column: "int", self.date_column: "date"}
        declared = {self.staged_table: [(c, typed.get(c, "string")) for c in self.raw_columns],
                    self.entity_table: [(c.name, c.dtype) for c in self.entity_columns]}
        for lc in self.lists:
            declared[lc.dimension] = [("id", "bigint"), ("name", "string")]
            declared[lc.bridge] = [(self.key, "string"), (lc.id_column, "bigint")]
        return {table: ", ".join(f"{name} {dtype}" for name, dtype in columns) for table, columns in declared.items()}

    def list_column(self, dimension: str) -> ListColumn:
        for lc in self.lists:
            if lc.dimension == dimension:
                return lc
        raise KeyError(dimension)


# The title catalogue: staging columns in file order, the eight columns of `titles`
# with their declared types and lengths, and the three list columns.
TITLE_CATALOG = CatalogSpec(
    key="show_id",
    entity_table="titles",
    staged_table="staged",
    raw_columns=(
        "show_id", "type", "title", "director", "cast_list", "country",
        "date_added", "release_year", "rating", "duration", "listed_in", "description",
    ),
    entity_columns=(
        EntityColumn("show_id", "string", 10, required=True),
        EntityColumn("title", "string", 255, required=True),
        EntityColumn("type", "string", 10),
        EntityColumn("release_year", "int"),
        EntityColumn("rating", "string", 10),
        EntityColumn("duration", "string", 20),
        EntityColumn("date_added", "date"),
        EntityColumn("description", "string"),
    ),
    lists=(
        ListColumn("director", "directors", "titles_directors", "director_id", 255, keep_blank=False),
        ListColumn("country", "countries", "titles_countries", "country_id", 100, keep_blank=True),
        ListColumn("listed_in", "categories", "titles_categories", "category_id", 100, keep_blank=True),
    ),
    year_column="release_year",
    date_column="date_added",
)

# The same catalogue with the cast as a fourth list, for jobs that compare titles by people.
TITLE_CREDITS = replace(TITLE_CATALOG, lists=(
    *TITLE_CATALOG.lists, ListColumn("cast_list", "actors", "titles_actors", "actor_id", 255, keep_blank=False)))
