"""Dimension members: distinct names under the collation, dense ids, spelling lookup.

Tokens are first reduced to distinct spellings with a plain hash aggregate (cheap,
map-side combined, immune to a hot name). Only that much smaller set is compared
under the collation, which groups the spellings of one member and names the member
by its smallest spelling in code-point order. The result is a `spelling -> id` map,
so the large token table joins it on plain strings.

Several dimensions can be built in one pass: rows carry a grouping column (the
dimension name), members are grouped and numbered within it, and one global
numbering with per-group offsets gives every dimension its own ids from 1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.collation import collated
from marquee.operators.ordering import with_ordinal


def member_of_spelling(spellings: DataFrame, col: str = "spelling", groups: tuple[str, ...] = ()) -> DataFrame:
    """(groups..., spelling, member): each distinct spelling with its member's name,
    the smallest spelling equal to it under the collation."""
    distinct = (spellings.select(*groups, F.col(col).alias("spelling"))
                .where(F.col("spelling").isNotNull()).distinct())
    w = Window.partitionBy(*groups, collated(F.col("spelling")))
    return distinct.withColumn("member", F.min("spelling").over(w))


def dense_ids(names: DataFrame, name_col: str = "name", id_col: str = "id",
              groups: tuple[str, ...] = ()) -> DataFrame:
    """(groups..., id, name) with ids 1, 2, 3, ... in code-point order of the names
    within each group, no gaps. Reproducible: the ids depend only on the set of names.
    """
    order = [F.col(g) for g in groups] + [F.col(name_col)]
    ranked = with_ordinal(names.select(*groups, name_col), order, "_ord")
    if not groups:
        return ranked.select(F.col("_ord").alias(id_col), name_col)
    # One row per group: the position just before the group's first member.
    starts = ranked.groupBy(*groups).agg((F.min("_ord") - 1).alias("_start"))
    return ranked.join(F.broadcast(starts), list(groups)).select(
        *groups, (F.col("_ord") - F.col("_start")).alias(id_col), name_col)


@dataclass
class Dimension:
    """A built dimension: its members with ids and the lookup from every spelling."""

    members: DataFrame      # (groups..., id bigint, name string)
    spelling_ids: DataFrame  # (groups..., spelling string, id bigint)


def build_dimension(spellings: DataFrame, col: str = "spelling", groups: tuple[str, ...] = ()) -> Dimension:
    mapping = member_of_spelling(spellings, col, groups)
    names = mapping.where(F.col("spelling") == F.col("member")).select(*groups, F.col("member").alias("name"))
    members = dense_ids(names, groups=groups)
    lookup = mapping.join(members.select(*groups, "id", F.col("name").alias("member")), [*groups, "member"]).select(
        *groups, "spelling", "id")
    return Dimension(members=members, spelling_ids=lookup)


def extend_dimension(existing: DataFrame, candidate_names: DataFrame,
                     id_col: str = "member_id", name_col: str = "name") -> DataFrame:
    """Append names not yet present (under the collation) to a published dimension.

    Existing ids never change; new members, grouped and named as in `build_dimension`,
    are numbered max(id)+1, +2, ... in code-point order of their names.
    """
    mapping = member_of_spelling(candidate_names, name_col)
    # Spellings equal to an existing member under the collation add nothing.
    known = existing.select(collated(F.col(name_col)).alias("_known"))
    fresh = mapping.withColumn("_probe", collated(F.col("spelling"))).join(
        known, F.col("_probe") == F.col("_known"), "left_anti")
    new_names = fresh.select(F.col("member").alias(name_col)).distinct()
    # The largest existing id is one scalar; it offsets the new members' ranks.
    top = existing.agg(F.max(id_col)).first()[0] or 0
    numbered = dense_ids(new_names, name_col, "_rank")
    appended = numbered.select((F.lit(top) + F.col("_rank")).cast("bigint").alias(id_col), name_col)
    return existing.select(id_col, name_col).unionByName(appended)
