"""Reports on the catalogue, its feed and its searches: growth, joint work, changes per batch, history, trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.bridges import key_spellings
from marquee.operators.members import member_of_spelling
from marquee.operators.versions import VERSION_ORDER, feed_entities, quarantined, usable_key
from marquee.spec import TITLE_CATALOG, CatalogSpec


def catalog_growth(catalog: DataFrame) -> DataFrame:
    """(country, month, added, total): titles added per month, and the running total.

    Titles without a date form the null month, which comes first.
    """
    added = (catalog.select(F.explode("countries").alias("country"), F.trunc("date_added", "month").alias("month"))
             .groupBy("country", "month").agg(F.count("*").alias("added")))
    upto = Window.partitionBy("country").orderBy(F.col("month").asc_nulls_first())
    return added.withColumn("total", F.sum("added").over(upto))


def director_actor_pairs(staged: DataFrame, titles: DataFrame, key: str = "show_id") -> DataFrame:
    """(director, actor, titles): how many of the given titles two people share.

    Names are spelt as in a dimension built over all staged rows.
    """
    def people(column: str, name: str) -> DataFrame:
        pairs = key_spellings(staged, key, column, keep_blank=False)
        spelt = pairs.join(titles.select(key), key, "left_semi").join(member_of_spelling(pairs), "spelling")
        return spelt.select(key, F.col("member").alias(name)).distinct()

    shared = people("director", "director").join(people("cast_list", "actor"), key)
    return shared.groupBy("director", "actor").agg(F.count("*").alias("titles"))


def changes_per_batch(titles: DataFrame, feed: DataFrame, key: str = "show_id") -> DataFrame:
    """(feed_file, received_at, added, replaced, late, quarantined) for every delivered file.

    Files apply in order of arrival. A file counts a title once, by its newest row: as
    added if nothing earlier has it, as late if an earlier file brought a newer row. A
    title often re-sent is reduced to one row per file before its files are compared.
    """
    batches = feed.groupBy("feed_file").agg(F.min("received_at").alias("arrived"))
    newest = feed.where(usable_key(key)).groupBy("feed_file", key).agg(
        F.max(F.struct(*VERSION_ORDER)).alias("version"))
    before = Window.partitionBy(key).orderBy("arrived", "feed_file").rowsBetween(Window.unboundedPreceding, -1)
    known = titles.select(key, F.lit(True).alias("known"))
    judged = (newest.join(batches, "feed_file").withColumn("earlier", F.max("version").over(before))
              .join(known, key, "left").select("feed_file", F.when(
                  F.col("earlier") > F.col("version"), "late").when(
                  F.col("earlier").isNull() & F.col("known").isNull(), "added").otherwise("replaced").alias("change")))
    unusable = quarantined(feed, key).distinct().select("feed_file", F.lit("quarantined").alias("change"))
    kinds = ["added", "replaced", "late", "quarantined"]
    counts = judged.unionByName(unusable).groupBy("feed_file").agg(
        *[F.count_if(F.col("change") == kind).alias(kind) for kind in kinds])
    return batches.join(counts, "feed_file", "left").select(
        "feed_file", F.col("arrived").alias("received_at"), *[F.coalesce(kind, F.lit(0)).alias(kind) for kind in kinds])


def title_history(titles: DataFrame, feed: DataFrame, spec: CatalogSpec = TITLE_CATALOG) -> DataFrame:
    """Every version of each title with the period (valid_from, valid_to) in which it held.

    A title's row in the catalogue comes first, with no valid_from; the newest version
    has no valid_to. The next version is looked for within the day, then among the
    days, so that a title re-sent without end is spread over tasks.
    """
    key = spec.key
    row = F.struct(*[F.col(c) for c in feed.columns])
    kept = feed.where(usable_key(key)).groupBy(key, "exported_at").agg(
        F.max_by(row, F.struct(*VERSION_ORDER)).alias("row")).select("row.*")
    versions = feed_entities(kept, spec).select(
        *spec.entity_names, F.col("version_at").alias("valid_from"), F.to_date("version_at").alias("day"))
    days = kept.groupBy(key, F.to_date("exported_at").alias("day")).agg(F.min("exported_at").alias("first"))
    days = days.withColumn("next_day", F.lead("first").over(Window.partitionBy(key).orderBy("day")))
    within = F.lead("valid_from").over(Window.partitionBy(key, "day").orderBy("valid_from"))
    later = versions.withColumn("within", within).join(days, [key, "day"]).select(
        *spec.entity_names, "valid_from", F.coalesce("within", "next_day").alias("valid_to"))
    begun = days.groupBy(key).agg(F.min("first").alias("valid_to"))
    first = titles.join(begun, key, "left").select(
        *spec.entity_names, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return first.unionByName(later)


def trending_searches(requests: DataFrame, k: int = 10) -> DataFrame:
    """(week, rank, term, requests, before): each week's k most frequent terms, and their requests the week before.

    Weeks begin on Monday. Terms equal ignoring case, accents and outer spaces are one,
    named by its smallest spelling; blank terms do not count.
    """
    asked = requests.select(F.trim("term").alias("spelling"), F.to_date(F.date_trunc("week", "requested_at")).alias("week"))
    asked = asked.where("spelling != ''").groupBy("spelling", "week").agg(F.count("*").alias("requests"))
    weekly = asked.join(member_of_spelling(asked), "spelling").groupBy(F.col("member").alias("term"), "week").agg(
        F.sum("requests").alias("requests"))
    earlier = Window.partitionBy("term").orderBy("week")
    was_before = F.lag("week").over(earlier) == F.date_sub("week", 7)
    weekly = weekly.withColumn("before", F.when(was_before, F.lag("requests").over(earlier)).otherwise(0))
    # Each task keeps its own first k terms of a week before they are shuffled.
    rank = F.row_number().over(Window.partitionBy("week").orderBy(F.desc("requests"), "term"))
    return weekly.withColumn("rank", rank).where(F.col("rank") <= k).select("week", "rank", "term", "requests", "before")
