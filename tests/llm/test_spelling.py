"""Words one letter apart against all-pairs comparison. All words are made up."""

import random
import re
from collections import Counter

from marquee.llm import spelling

DOCS = "doc_id long, text string, word string, n long"


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain(counts, ratio=10):
    form, rows = {}, []
    for w, n in counts.items():
        around = [x for x in counts if near(w, x)]
        best = min(around, key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best and counts[best] >= ratio * n else None
        rows.append((w, len(around)))
    out = []
    for w, n_near in rows:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], n_near, counts.get(form[w])))
    return sorted(out)


def test_counts_whole_runs_of_letters(spark):
    texts = [None, "", "Éclairs Éclairs éclairs", "Letters-letters letters2 short abc", "x" * 50_000 + " " + "x" * 50_000, "日本lettersé LETTERS"]
    docs = spark.createDataFrame([(k, t, "clash", 0) for k, t in enumerate(texts)], DOCS)
    want = Counter()
    for t in texts:
        want.update("".join(c.lower() if c.isascii() else c for c in w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 7)
    assert dict(map(tuple, spelling.count_words(docs).collect())) == {w: n for w, n in want.items() if n > 1}


def test_variants_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BRANCH_WORDS", 40)
    random.seed(9)
    words = {"".join(random.choices("eniéc", k=random.randint(3, 6))) for _ in range(900)} | {"日本語", "日本", "é", "e", "n"}
    counts = {w: 10 ** random.randint(0, 4) * random.randint(1, 3) for w in sorted(words)}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect())) == plain(counts)


def test_chain_of_forms_and_ties(spark):
    counts = {"spelling": 5000, "speling": 400, "spelin": 30, "spelinx": 2, "spellinh": 5000, "alone": 3}
    got = spelling.variants(spark.createDataFrame(list(counts.items()), "word string, n long"))
    assert sorted(map(tuple, got.collect())) == plain(counts)


def test_no_words(spark):
    assert spelling.variants(spark.createDataFrame([], "word string, n long")).count() == 0
