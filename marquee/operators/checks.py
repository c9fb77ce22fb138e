"""Key, required-value, reference and type checks; each returns its violations.

Parquet tables do not enforce keys or NOT NULL, so the constraints the published
tables promise are checked as jobs before a refresh may publish.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.collation import collated
from marquee.functions.nulls import NULL_MARKERS, integral_year, null_if_marker
from marquee.functions.text import split_pieces, trim_spaces
from marquee.spec import TITLE_CATALOG, CatalogSpec

UNIQUE_SCHEMA = "table_name string, column_name string, key_value string, rows bigint"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def repeated_keys_collated(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values held by more than one row, equal ignoring case and accents.

    Rows are first counted per exact value (hash aggregate), so the collated
    comparison only sees distinct values.
    """
    exact = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    grouped = exact.groupBy(collated(F.col(column)).alias("_k")).agg(
        F.min(column).alias("key_value"), F.sum("_n").alias("rows"))
    return grouped.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
        "key_value", F.col("rows").cast("bigint"))


def repeated_keys_exact(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Single or composite keys held by more than one row, compared exactly."""
    counted = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > 1).select(
        F.lit(table).alias("table_name"), F.lit(",".join(columns)).alias("column_name"),
        F.concat_ws(",", *[F.col(c).cast("string") for c in columns]).alias("key_value"),
        F.col("rows").cast("bigint"))


def check_unique(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    checks = [repeated_keys_collated(tables.titles, spec.entity_table, spec.key)]
    for lc in spec.lists:
        members = tables.dimensions[lc.dimension].members
        checks.append(repeated_keys_collated(members, lc.dimension, "name"))
        checks.append(repeated_keys_exact(members, lc.dimension, ["id"]))
        checks.append(repeated_keys_exact(tables.bridges[lc.bridge], lc.bridge, [spec.key, lc.id_column]))
    return _union(checks)


def check_not_null(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Rows missing a required value, one row per (table, column, key)."""
    checks = []
    for col in spec.required_columns:
        checks.append(tables.titles.where(F.col(col).isNull()).select(
            F.lit(spec.entity_table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(spec.key).alias("key_value")))
    for lc in spec.lists:
        members = tables.dimensions[lc.dimension].members
        for col in ("id", "name"):
            checks.append(members.where(F.col(col).isNull()).select(
                F.lit(lc.dimension).alias("table_name"), F.lit(col).alias("column_name"),
                F.col("id").cast("string").alias("key_value")))
    return _union(checks).distinct()


def check_foreign_keys(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Bridge rows whose key or member id has no parent row."""
    # A title without a key still is the parent of its own links: null matches null.
    parents_key = tables.titles.select(F.col(spec.key).alias("_parent")).distinct()
    checks = []
    for lc in spec.lists:
        bridge = tables.bridges[lc.bridge]
        members = tables.dimensions[lc.dimension].members.select(F.col("id").alias(lc.id_column))
        orphan_key = bridge.join(parents_key, F.col(spec.key).eqNullSafe(F.col("_parent")), "left_anti").select(
            F.lit(lc.bridge).alias("table_name"), F.lit(spec.entity_table).alias("parent"),
            F.col(spec.key).alias("show_id"), F.col(lc.id_column).cast("bigint").alias("member_id"))
        orphan_member = bridge.join(members, lc.id_column, "left_anti").select(
            F.lit(lc.bridge).alias("table_name"), F.lit(lc.dimension).alias("parent"),
            F.col(spec.key).alias("show_id"), F.col(lc.id_column).cast("bigint").alias("member_id"))
        checks += [orphan_key, orphan_member]
    return _union(checks).distinct()


def type_faults(spec: CatalogSpec = TITLE_CATALOG, markers=NULL_MARKERS) -> Column:
    """The values of a raw row that do not fit their declared type or length, as an array of
    (column_name, value): a year that is present, not a marker and not a whole number; text
    longer than its declared length, counted in characters."""
    def fault(name: str, wrong: Column) -> Column:
        value = F.col(name)
        return F.when(~value.isin(list(markers)) & wrong, F.struct(F.lit(name).alias("column_name"), value.alias("value")))

    faults = [fault(spec.year_column, integral_year(F.col(spec.year_column)).isNull())]
    faults += [fault(c.name, F.length(c.name) > c.max_length) for c in spec.entity_columns if c.dtype == "string" and c.max_length]
    return F.array_compact(F.array(*faults))


def check_types(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG, markers=NULL_MARKERS) -> DataFrame:
    """Raw values that do not fit their declared type or length; nothing is truncated."""
    found = raw.select(null_if_marker(F.col(spec.key), markers).alias("key_value"), F.explode(type_faults(spec, markers)).alias("fault"))
    return found.select("key_value", "fault.column_name", "fault.value").distinct()


def row_reasons(raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """The different raw rows, each with the sorted `reasons` why it cannot be published.

    A reason reads column:check. Rows are judged in one pass, but for keys held by several
    rows: these are counted per exact key before keys are compared under the collation.
    """
    rows = raw.select(*spec.raw_columns).distinct()
    value = lambda c: null_if_marker(F.col(c))
    missing = [F.when(value(c).isNull(), f"{c}:not_null") for c in spec.required_columns]
    long_name = [F.when(F.exists(split_pieces(value(lc.column)), lambda p: F.length(trim_spaces(p)) > lc.max_length), f"{lc.column}:type")
                 for lc in spec.lists]
    wrong = F.transform(type_faults(spec), lambda f: F.concat(f["column_name"], F.lit(":type")))
    keyed = rows.withColumn("_key", value(spec.key))
    alike = Window.partitionBy(collated(F.col("_key")))
    shared = (keyed.where("_key IS NOT NULL").groupBy("_key").agg(F.count("*").alias("_rows"))
              .withColumn("_rows", F.sum("_rows").over(alike)).where("_rows > 1").select("_key", F.lit(f"{spec.key}:unique").alias("_shared")))
    reasons = F.concat(F.array_compact(F.array(*missing, *long_name, F.col("_shared"))), wrong)
    return keyed.join(shared, "_key", "left").select(*spec.raw_columns, F.array_sort(F.array_distinct(reasons)).alias("reasons"))


def long_member_names(tables, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Dimension members whose names exceed the published length."""
    checks = []
    for lc in spec.lists:
        members = tables.dimensions[lc.dimension].members
        checks.append(members.where(F.length("name") > lc.max_length).select(
            F.lit(lc.dimension).alias("table_name"), F.lit("name").alias("column_name"),
            F.col("id").cast("string").alias("key_value"), F.col("name").alias("value")))
    return _union(checks)


def _fk_column(spec: CatalogSpec):
    """The bridge column a broken reference sits in, from the parent it misses."""
    col = F.when(F.col("parent") == spec.entity_table, F.lit(spec.key))
    for lc in spec.lists:
        col = col.when(F.col("parent") == lc.dimension, F.lit(lc.id_column))
    return col


def validate(tables, raw: DataFrame, spec: CatalogSpec = TITLE_CATALOG, passed: frozenset[str] = frozenset()) -> DataFrame:
    """Every violation: (check, table_name, column_name, key_value, value).

    Empty exactly when the tables may be published. passed: checks already known to find
    nothing, of not_null, type and name.
    """
    none = F.lit(None).cast("string")
    unique = check_unique(tables, spec).select(
        F.lit("unique").alias("check"), "table_name", "column_name", "key_value", none.alias("value"))
    fk = check_foreign_keys(tables, spec).select(
        F.lit("foreign_key").alias("check"), "table_name",
        _fk_column(spec).alias("column_name"),
        F.concat_ws(",", "show_id", F.col("member_id").cast("string")).alias("key_value"),
        none.alias("value"))
    found = [unique, fk]
    if "not_null" not in passed:
        found.append(check_not_null(tables, spec).select(
            F.lit("not_null").alias("check"), "table_name", "column_name", "key_value", none.alias("value")))
    if "type" not in passed:
        found.append(check_types(raw, spec).select(
            F.lit("type").alias("check"), F.lit(spec.staged_table).alias("table_name"), "column_name", "key_value", "value"))
    if "name" not in passed:
        found.append(long_member_names(tables, spec).select(
            F.lit("type").alias("check"), "table_name", "column_name", "key_value", "value"))
    return _union(found).distinct()
