"""Answering a whole search log at once: hits per distinct term without pairing
every term with every title.

Titles are indexed by the 1-, 2- and 3-character grams of their folded text
(`SearchFold`, at least as coarse as the collation). Plain terms that are equal under the
collation are matched once. Then, per kind of term:

* null or '' selects every title: hits is the catalogue's row count;
* a plain term folding to 3 characters or more joins the postings of its rarest
  trigram only; each candidate title is confirmed with the collated `contains`;
* a plain term folding to 1 or 2 characters is itself a gram: over titles whose
  letters all fold one-to-one its hits are that gram's document frequency, with no
  pairs at all; titles holding signs that fold otherwise (ß, æ, marks, ...) are confirmed
  one by one, and so are all titles if the term itself holds a sign whose fold is coarser;
* a wildcard pattern takes its longest literal run as the probe (rarest trigram, or
  the run itself when shorter) and confirms candidates with LIKE on folded text; a
  pattern without a literal run (only % and _) matches every title at least as long
  as its count of _, read off a histogram of title lengths.

The work grows with the postings of the chosen grams, not with terms x titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.collation import accent_fold, collated, learn_fold
from marquee.operators.search import like_pattern
from marquee.session import checkpointed

GRAM = 3
_LITERAL_RUN = r"(?:\\[%_\\]|[^%_\\])+"


def _substring_at(text: Column, size: int):
    def at(i: Column) -> Column:
        return F.substring(text, i, F.lit(size))
    return at


def grams(text: Column, sizes=(1, 2, 3)) -> Column:
    """Distinct substrings of the given lengths."""
    parts = [F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - n + 1, F.lit(0))),
                         _substring_at(text, n)) for n in sizes]
    return F.array_distinct(F.filter(F.flatten(F.array(*parts)), lambda g: F.length(g) > 0))


def _gram_index(folded: DataFrame, key: str):
    """Postings (key, gram, expanding) of the folded titles, and per gram its document
    frequency over all titles (`df`) and over titles without expanding letters (`df_plain`)."""
    postings = folded.select(key, F.explode(grams(F.col("_f"))).alias("gram"), "expanding")
    freq = postings.groupBy("gram").agg(
        F.count(F.lit(1)).alias("df"), F.count_if(~F.col("expanding")).alias("df_plain"))
    return postings, freq


def _rarest_gram(probes: DataFrame, probe_col: str, freq: DataFrame) -> DataFrame:
    """(term, gram): the probe's trigram with the fewest postings (0 when absent)."""
    tg = probes.select("term", F.explode(grams(F.col(probe_col), (GRAM,))).alias("gram"))
    scored = tg.join(freq.select("gram", "df"), "gram", "left").withColumn("df", F.coalesce("df", F.lit(0)))
    return scored.groupBy("term").agg(F.min_by("gram", F.struct("df", "gram")).alias("gram"))


def _length_histogram(folded: DataFrame) -> DataFrame:
    """(u, titles_at_least): non-null titles whose folded length is at least u."""
    lengths = folded.groupBy(F.col("_len").alias("len")).agg(F.count(F.lit(1)).alias("n"))
    # One row per distinct title length: bounded by the longest title.
    w = Window.orderBy(F.col("len").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = lengths.select("len", F.sum("n").over(w).alias("ge"))
    top = lengths.agg(F.max("len").alias("m"))
    all_u = top.select(F.explode(F.sequence(F.lit(0), F.coalesce("m", F.lit(0)))).alias("u"))
    w2 = Window.orderBy("u").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    filled = all_u.join(cum, F.col("u") == F.col("len"), "left").select(
        "u", F.first("ge", ignorenulls=True).over(w2).alias("ge"))
    return filled.select("u", F.coalesce("ge", F.lit(0)).alias("titles_at_least"))


def _holding(wanted: DataFrame, postings: DataFrame, key: str) -> DataFrame:
    """(term, key): the titles that hold each term's gram. wanted: (term, gram).

    Only the different grams asked for are broadcast, of which the signs in use allow few.
    Postings are many times larger than the titles they come from, which the planner can't
    know; so they must be shuffled, but only those of these grams.
    """
    asked = postings.join(F.broadcast(wanted.select("gram").distinct()), "gram", "left_semi")
    return wanted.select("term", "gram").join(asked.select("gram", key).hint("merge"), "gram").select("term", key)


def _spread(pairs: DataFrame, key: str) -> DataFrame:
    """Candidate pairs hash-partitioned by title key with a fixed partition count, so
    confirming them (collation or pattern matching, CPU-heavy) uses every core even
    when a few terms produce most candidates. A join on the key would shuffle by key
    anyway; fixing the count keeps small outputs from being merged into one task."""
    n = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n, key)


def term_hits(requests: DataFrame, catalog: DataFrame, key: str = "show_id") -> DataFrame:
    """(term, requests, hits) for every distinct term of the log; null is one term.

    Only the catalogue's keys and titles matter. Titles and distinct terms are folded
    once and checkpointed, since every branch below reads them.
    """
    counted = requests.groupBy("term").agg(F.count(F.lit(1)).cast("bigint").alias("requests"))
    fold = learn_fold(catalog.select(F.col("title").alias("text")).unionByName(counted.select(F.col("term").alias("text"))))
    everyone = checkpointed(catalog.select(key, "title", fold.of(F.col("title")).alias("_f"),
                                           fold.is_unsteady(F.col("title")).alias("expanding"),
                                           F.length(accent_fold(F.col("title"))).alias("_len")))
    total = everyone.count()
    # A null title never matches a non-empty term.
    folded = everyone.where(F.col("title").isNotNull())
    texts = folded.select(key, "title").hint("merge")  # meets candidates where these are
    postings, freq = _gram_index(folded, key)

    runs = F.regexp_extract_all(F.col("_p"), F.lit(_LITERAL_RUN), 0)
    unescaped = F.transform(runs, lambda r: fold.of(F.regexp_replace(r, r"\\(.)", "$1")))
    longest = F.try_element_at(F.array_sort(unescaped, lambda a, b: F.length(b) - F.length(a)), F.lit(1))
    terms = checkpointed(counted.where(F.col("term").isNotNull() & (F.col("term") != "")).select("term")
             .withColumn("_pattern", F.col("term").rlike(r"[%_\\]"))
             .withColumn("_f", fold.of(F.col("term")))
             .withColumn("_loose", fold.is_loose(F.col("term")))
             .withColumn("_as", F.when(F.col("_pattern") | F.col("_loose"), F.col("term")).otherwise(
                 F.min("term").over(Window.partitionBy("_pattern", "_loose", "_f"))))
             .withColumn("_p", F.when(F.col("_pattern"), like_pattern(F.col("term"))))
             .withColumn("_run", F.when(F.col("_pattern"), F.coalesce(longest, F.lit("")))))
    plain = terms.where(~F.col("_pattern") & (F.col("term") == F.col("_as")))
    pats = terms.where(F.col("_pattern"))

    # Plain terms folding to 3+ characters: rarest trigram, then collated confirmation.
    chosen = _rarest_gram(plain.where(F.length("_f") >= GRAM), "_f", freq)
    cand = _spread(_holding(chosen, postings, key), key)
    confirmed = (cand.join(texts, key)
                 .where(F.contains(collated(F.col("title")), F.col("term"))))
    long_hits = confirmed.groupBy("term").agg(F.count(F.lit(1)).alias("hits"))

    # Plain terms folding to 1-2 characters: the gram's document frequency over plain
    # titles, plus confirmed matches among titles with expanding letters.
    short = plain.where((F.length("_f") > 0) & (F.length("_f") < GRAM)).select("term", F.col("_f").alias("gram"), "_loose")
    short_plain = short.where("NOT _loose").join(freq.select("gram", "df_plain"), "gram", "left").select(
        "term", F.coalesce("df_plain", F.lit(0)).alias("hits"))
    short_cand = _spread(_holding(short.where("_loose"), postings, key).unionByName(
        _holding(short.where("NOT _loose"), postings.where("expanding"), key)), key)
    short_confirmed = (short_cand.join(texts, key)
                       .where(F.contains(collated(F.col("title")), F.col("term")))
                       .groupBy("term").agg(F.count(F.lit(1)).alias("hits")))
    short_hits = short_plain.unionByName(short_confirmed).groupBy("term").agg(F.sum("hits").alias("hits"))
    # Plain terms made only of characters without primary weight (a lone combining
    # accent) match nothing under the collation: they get no row here and hit 0.

    # Patterns: the longest literal run is the probe; LIKE on folded text confirms.
    chosen_p = _rarest_gram(pats.where(F.length("_run") >= GRAM), "_run", freq)
    short_runs = pats.where((F.length("_run") > 0) & (F.length("_run") < GRAM)).select(
        "term", F.col("_run").alias("gram"))
    cand_p = _holding(chosen_p.unionByName(short_runs), postings, key)
    with_p = _spread(cand_p.join(pats.select("term", "_p"), "term"), key).join(texts, key)
    confirmed_p = with_p.where(F.like(accent_fold(F.col("title")), F.col("_p"), F.lit("\\")))
    pattern_hits = confirmed_p.groupBy("term").agg(F.count(F.lit(1)).alias("hits"))
    # Only wildcards: count titles at least as long as the number of '_'.
    bare = pats.where(F.length("_run") == 0).select(
        "term", (F.length("_p") - F.length(F.replace(F.col("_p"), F.lit("_"), F.lit("")))).alias("u"))
    bare_hits = bare.join(_length_histogram(folded), "u", "left").select(
        "term", F.coalesce("titles_at_least", F.lit(0)).alias("hits"))

    found = long_hits.unionByName(short_hits).unionByName(pattern_hits).unionByName(bare_hits)
    found = terms.select(F.col("term").alias("_term"), "_as").join(
        found.select(F.col("term").alias("_as"), "hits"), "_as").select("_term", "hits")
    everything = F.col("term").isNull() | (F.col("term") == "")
    return counted.join(found, F.col("term").eqNullSafe(F.col("_term")), "left").select(
        "term", "requests",
        F.when(everything, F.lit(total)).otherwise(F.coalesce("hits", F.lit(0))).cast("bigint").alias("hits"))
