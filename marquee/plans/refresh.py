"""Full refresh: rebuild all eight tables from one export, validate, publish or refuse.

Order of work:
1. stage the cleaned export into a new, uncommitted snapshot;
2. build titles, dimensions and bridges from the staged table as written (this cuts
   the lineage, so the raw export is parsed once) and write them into the snapshot;
   meanwhile missing, mistyped and overlong values are counted as rows pass;
3. validate the written tables, looking for such values only if any were counted;
4. commit the snapshot only when there is no violation; otherwise raise, leaving the
   previous complete snapshot the one readers see.
A rerun starts a new snapshot, so a stopped run leaves nothing visible behind.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.functions.nulls import null_if_marker
from marquee.operators.checks import row_reasons, type_faults, validate
from marquee.operators.members import Dimension
from marquee.operators.staging import stage, staged_columns
from marquee.plans.catalog import CatalogTables, build_from_staged
from marquee.session import checkpointed
from marquee.sources.snapshots import Snapshot, SnapshotStore
from marquee.spec import TITLE_CATALOG, CatalogSpec

QUARANTINE = "quarantine"


class RefreshRejected(RuntimeError):
    """Validation found violations; nothing was published."""

    def __init__(self, summary: DataFrame, violations: int):
        super().__init__(f"refresh refused: {violations} violations; previous snapshot kept")
        self.summary = summary
        self.violations = violations


@dataclass
class RefreshResult:
    snapshot: Snapshot
    summary: DataFrame
    published: bool


def read_tables(store: SnapshotStore, snapshot: Snapshot, spec: CatalogSpec = TITLE_CATALOG) -> CatalogTables:
    """The tables of one snapshot as a CatalogTables (dimensions without spelling maps)."""
    def read(name: str) -> DataFrame:
        return store.read(name, snapshot)

    tables = CatalogTables(spec=spec, staged=read(spec.staged_table), titles=read(spec.entity_table))
    for lc in spec.lists:
        tables.dimensions[lc.dimension] = Dimension(members=read(lc.dimension), spelling_ids=None)
        tables.bridges[lc.bridge] = read(lc.bridge)
    return tables


def summarize(spark: SparkSession, tables: CatalogTables, violations: DataFrame,
              spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """(table_name, rows, violations, published) with every table listed."""
    counts = violations.groupBy("table_name").agg(F.count(F.lit(1)).cast("bigint").alias("violations"))
    per_table = {r.table_name: r.violations for r in counts.collect()}
    row_counts = reduce(lambda a, b: a.unionByName(b), [
        tables.table(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
        for n in spec.table_names])
    rows = {r.table_name: r.rows for r in row_counts.collect()}
    sizes = [(n, rows[n], per_table.get(n, 0)) for n in spec.table_names]
    ok = sum(v for _, _, v in sizes) == 0
    return spark.createDataFrame([(n, r, v, ok) for n, r, v in sizes],
                                 "table_name string, rows bigint, violations bigint, published boolean")


class _Counted:
    """Counts violations in rows while these are written."""

    def __init__(self, spec: CatalogSpec):
        self.spec = spec
        self.observed: list[Observation] = []

    def rows(self, df: DataFrame, **wrong: Column) -> DataFrame:
        self.observed.append(Observation())
        return df.observe(self.observed[-1], *[F.sum(n.cast("long")).alias(check) for check, n in wrong.items()])

    def export(self, raw: DataFrame) -> DataFrame:
        missing = [F.coalesce(null_if_marker(F.col(c)).isNull().cast("int"), F.lit(0)) for c in self.spec.required_columns]
        return self.rows(raw, type=F.size(type_faults(self.spec)), not_null=sum(missing, F.lit(0)))

    def members(self, df: DataFrame, longest: int) -> DataFrame:
        return self.rows(df, not_null=F.col("id").isNull() | F.col("name").isNull(),
                         name=F.coalesce(F.length("name") > longest, F.lit(False)))

    def passed(self) -> frozenset[str]:
        """The checks that would find nothing in the rows written."""
        found = [check for o in self.observed for check, n in o.get.items() if n]
        return frozenset({"type", "not_null", "name"} - set(found))


def full_refresh(spark: SparkSession, raw: DataFrame, store: SnapshotStore,
                 spec: CatalogSpec = TITLE_CATALOG, raise_on_violation: bool = True,
                 beside: dict[str, DataFrame] | None = None) -> RefreshResult:
    """Refresh the store from a raw export; tables given as `beside` are published with it."""
    snap = store.begin()
    counted = _Counted(spec)
    store.write(snap, spec.staged_table, staged_columns(stage(counted.export(raw), spec), spec))
    staged = store.read(spec.staged_table, snap)
    built = build_from_staged(staged, spec)
    longest = {lc.dimension: lc.max_length for lc in spec.lists}
    for name in spec.table_names[1:]:
        rows = built.table(name)
        store.write(snap, name, counted.members(rows, longest[name]) if name in longest else rows)
    for name, df in (beside or {}).items():
        store.write(snap, name, df)
    written = read_tables(store, snap, spec)
    violations = validate(written, raw, spec, counted.passed())
    summary = summarize(spark, written, violations, spec)
    bad = summary.agg(F.sum("violations")).first()[0] or 0
    # The summary is kept beside the snapshots whatever the outcome.
    summary.coalesce(1).write.mode("overwrite").parquet(f"{store.root}/reports/{snap.snapshot_id}")
    if bad:
        if raise_on_violation:
            raise RefreshRejected(summary, bad)
        return RefreshResult(snap, summary, False)
    store.commit(snap, [*spec.table_names, *(beside or {})])
    return RefreshResult(snap, summary, True)


def load_with_quarantine(spark: SparkSession, raw: DataFrame, store: SnapshotStore,
                         spec: CatalogSpec = TITLE_CATALOG) -> RefreshResult:
    """Publish the tables built from the rows that may be, and the others as `quarantine`."""
    store.create_tables()
    judged = checkpointed(row_reasons(raw, spec))
    accepted = judged.where(F.size("reasons") == 0).drop("reasons")
    return full_refresh(spark, accepted, store, spec, beside={QUARANTINE: judged.where(F.size("reasons") > 0)})
