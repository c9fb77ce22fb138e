"""Duplicate works, recommendations, misspelt members and search trends on small made-up rows."""

from datetime import date, datetime
from itertools import product
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from marquee.operators.misspelt import misspelt_members, typing_patterns
from marquee.operators.reports import trending_searches


def one_typo(a: str, b: str) -> bool:
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2:] for i in range(len(a) - 1)}
    cut = lambda s: {s[:i] + s[i + 1:] for i in range(len(s))}
    replaced = len(a) == len(b) and sum(x != y for x, y in zip(a, b)) <= 1
    return replaced or b in swaps or a in cut(b) or b in cut(a)


def test_misspelt_members_equal_all_pairs(spark):
    words = ["".join(w) for n in (1, 2, 3, 4) for w in product("abc", repeat=n)]
    members = spark.createDataFrame([("actors", w, len(w) % 3) for w in words], "dimension string, name string, titles long")
    got = [(r.name, r.similar_name) for r in misspelt_members(members).collect()]
    first = lambda w: (-(len(w) % 3), w)
    want = {(a, b) for a in words for b in words if first(a) < first(b) and one_typo(a, b)}
    assert len(got) == len(want) and set(got) == want


def test_misspelt_members_ignore_case_and_accents(spark):
    rows = [("actors", "Zoë Łuk", 1), ("actors", "zoe łuk", 4), ("actors", "Zo Łuk", 1), ("directors", "Zoe Łuk", 9), ("actors", "한국", 1),
            ("actors", "한극", 2)]
    members = spark.createDataFrame(rows, "dimension string, name string, titles long")
    assert {(r.name, r.similar_name) for r in misspelt_members(members).collect()} == {
        ("zoe łuk", "Zoë Łuk"), ("zoe łuk", "Zo Łuk"), ("Zo Łuk", "Zoë Łuk"), ("한극", "한국")}


def test_trending_searches(spark):
    monday = datetime(2026, 1, 5)
    asked = [("é", monday), (" E", monday), ("a", monday), (None, monday), ("  ", monday), ("e", datetime(2026, 1, 18, 23)),
             ("e", datetime(2026, 1, 12)), ("%", datetime(2026, 1, 26))]
    requests = spark.createDataFrame(asked, "term string, requested_at timestamp")
    assert {tuple(r) for r in trending_searches(requests, 1).collect()} == {
        (date(2026, 1, 5), 1, "E", 2, 0), (date(2026, 1, 12), 1, "E", 2, 2), (date(2026, 1, 26), 1, "%", 1, 0)}


def test_a_name_has_one_more_pattern_than_letters(spark):
    assert spark.sql("SELECT 'Bo Chens' name").select(F.size(typing_patterns(F.col("name")))).first()[0] == 9
