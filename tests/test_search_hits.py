"""Hits per search term agree with running the single-term search for each term.

Titles and terms are made up for the test, with odd ones: wildcards, escapes,
letters the collation equates with letter pairs, combining accents, emoji, spaces.
"""

import pytest

from marquee.operators.search import filter_titles
from marquee.operators.search_hits import _holding, term_hits

TITLES = ["Night Train", "Amélie Returns", "apple Days", "100% Wolf", "Zulu_Dawn", "Straße Blue",
          "Fjørd Market", "Amélie Again", "Big 🎬 Night", "  Leading", "A", None, "ab", "Œuvre",
          "Cipher: Part 3", "Cipher_Lantern", "x" * 300, "さくら", "Rocky Ⅱ", "Ten m²", "Ёлка", "Ойле", "Οδυσσέας",
          "กี่ ก", "Ame\u0301lie Third", "ŧop", "Thetop"]
TERMS = ["", None, "night", "NIGHT", "amelie", "AMÉLIE", "n_ght", "%", "_", "__", "\\%", "\\_", "100\\%",
         "ss", "strasse", "ø", "o", "fjord", "🎬", " ", "  ", "e", "ab", "a\\b", "\\", "zzz", "x" * 250,
         "サクラ", "サ", "II", "m2", "елка", "и", "й", "ОДΥΣ", "σέας", "ς", "ก", "กี่", "ก_่", "Amélie", "ŧ", "t", "2", "²",
         "oe", "cipher:", "cipher_", "%ght", "́", "p\\art"]


@pytest.fixture(scope="module")
def catalog(spark):
    rows = [(f"s{i}", t) for i, t in enumerate(TITLES)]
    return spark.createDataFrame(rows, "show_id string, title string")


def test_hits_match_single_term_search(spark, catalog):
    log = [(i, t) for i, t in enumerate(TERMS + TERMS[:5])]
    requests = spark.createDataFrame(log, "request_id bigint, term string")
    got = {r.term: (r.requests, r.hits) for r in term_hits(requests, catalog).collect()}
    assert len(got) == len(TERMS)
    for term in TERMS:
        expected = filter_titles(catalog, term if term is not None else "").count()
        repeats = 2 if term in TERMS[:5] else 1
        assert got[term] == (repeats, expected), term


def test_empty_and_null_terms_hit_every_title(spark, catalog):
    requests = spark.createDataFrame([(1, ""), (2, None)], "request_id bigint, term string")
    hits = {r.term: r.hits for r in term_hits(requests, catalog).collect()}
    assert hits == {"": len(TITLES), None: len(TITLES)}


def test_postings_are_not_sent_to_every_task(spark):
    wanted = spark.createDataFrame([("night", "nig"), ("nigh", "nig"), ("zoo", "zoo")], "term string, gram string")
    postings = spark.createDataFrame([("s1", "nig"), ("s2", "nig"), ("s2", "igh")], "show_id string, gram string")
    found = _holding(wanted, postings, "show_id")
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("nigh", "s1"), ("nigh", "s2"), ("night", "s1"), ("night", "s2")]
