"""Comparison of names and titles without regard to case or accents.

Equality, grouping, ordering and substring search use Spark's `UNICODE_CI_AI`
collation (Unicode root collation at primary strength). Spark's LIKE does not
accept that collation, so wildcard patterns are matched on a fold instead: lower
case, with Latin letters stripped of their accents.

A second, wider fold (`SearchFold`) serves only to find candidate titles for a
search term quickly; every candidate is then confirmed with the collation itself.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COLLATION = "UNICODE_CI_AI"


def collated(col: Column) -> Column:
    return F.collate(col, COLLATION)


def _latin_accent_table() -> tuple[str, str]:
    """Accented Latin letters and their bare lower-case letter, built from the
    canonical decompositions of the Latin-1, Latin Extended-A/B and Latin Extended
    Additional blocks."""
    src, dst = [], []
    blocks = list(range(0x00C0, 0x0250)) + list(range(0x1E00, 0x1F00))
    for cp in blocks:
        ch = chr(cp)
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if len(base) == 1 and base.isascii() and base.isalpha() and base != ch:
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


ACCENT_SOURCE, ACCENT_TARGET = _latin_accent_table()

def accent_fold(col: Column) -> Column:
    """Lower case, Latin letters without accents; other scripts keep their marks."""
    folded = F.translate(F.lower(col), ACCENT_SOURCE, ACCENT_TARGET)
    return F.regexp_replace(folded, r"(\p{IsLatin})\p{Mn}+", "$1")


# Letters without a decomposition that the collation reads as two.
LETTER_PAIRS = {"æ": "ae", "œ": "oe"}


def _bare(sign: str) -> str:
    """The sign in lower case, decomposed, without marks, format characters and the dot of l·l."""
    if "\uac00" <= sign <= "\ud7a3":  # Korean syllables stay whole
        return sign
    plain = unicodedata.normalize("NFKD", unicodedata.normalize("NFKD", sign).casefold())
    plain = "".join(LETTER_PAIRS.get(c, c) for c in plain)
    return "".join(c for c in plain if c != "·" and unicodedata.category(c) not in ("Mn", "Mc", "Me", "Cf"))


@dataclass(frozen=True)
class SearchFold:
    """A fold at least as coarse as the collation: what the collation finds in a text,
    plain comparison finds in the folded text."""

    source: str  # signs that become one other sign, or nothing
    target: str
    longer: dict[str, str]  # signs that become several
    loose: str  # signs whose fold the collation tells apart from them
    unsteady: str  # loose signs, and those that become several or nothing

    def of(self, text: Column) -> Column:
        for sign, signs in self.longer.items():
            text = F.replace(text, F.lit(sign), F.lit(signs))
        return F.translate(text, self.source, self.target)

    def is_loose(self, text: Column) -> Column:
        return F.translate(text, self.loose, "") != text

    def is_unsteady(self, text: Column) -> Column:
        return F.translate(text, self.unsteady, "") != text


def learn_fold(texts: DataFrame) -> SearchFold:
    """The fold for the signs that occur in texts (text), asked of the collation itself.

    The driver receives each different sign once, so no more than Unicode has.
    """
    spark = texts.sparkSession
    seen = texts.select(F.explode(F.split("text", "")).alias("sign")).where("sign != ''").distinct()
    signs = {r.sign for r in seen.collect()} | {chr(c) for c in range(32, 127)}
    signs |= {c for s in signs for c in s.lower()}
    signs |= {c for s in signs for c in _bare(s)}
    table = spark.createDataFrame([(s, _bare(s)) for s in sorted(signs)], "sign string, bare string")
    alike = Window.partitionBy(collated(F.col("sign")))
    rows = table.select("sign", "bare", F.min("sign").over(alike).alias("first"),
                        (collated(F.col("sign")) == collated(F.lit(""))).alias("nothing"),
                        (collated(F.col("sign")) == collated(F.col("bare"))).alias("same")).collect()

    root = {r.sign: r.sign for r in rows}

    def find(sign: str) -> str:
        while root[sign] != sign:
            sign = root[sign]
        return sign

    silent = {r.sign for r in rows if r.nothing or not r.bare}
    heard = [r for r in rows if r.sign not in silent]
    # Signs that the collation reads as several, and others equal to these.
    first = {r.sign: r.first for r in rows}
    several = {r.first: r.bare for r in heard if len(r.bare) > 1 and r.same and r.first not in {first[c] for c in r.bare}}
    single = [r for r in heard if r.first not in several]
    for r in single:
        for other in (r.first, r.bare):
            if other in root and other not in silent:
                a, b = sorted((find(r.sign), find(other)))
                root[b] = a
    classes: dict[str, set[str]] = {}
    for r in single:
        classes.setdefault(find(r.sign), set()).add(r.first)
    folded = dict.fromkeys(silent, "")
    folded |= {r.sign: find(r.sign) for r in single}
    folded |= {r.sign: "".join(find(c) for c in several[r.first] if c not in silent) for r in heard if r.first in several}
    loose = {r.sign for r in rows if r.sign in silent and not r.nothing}
    loose |= {r.sign for r in single if len(classes[find(r.sign)]) > 1}
    changed = sorted((s for s, f in folded.items() if len(f) < 2 and f != s), key=lambda s: (not folded[s], s))
    return SearchFold("".join(changed), "".join(folded[s] for s in changed),
                      {s: f for s, f in folded.items() if len(f) > 1}, "".join(sorted(loose)),
                      "".join(sorted(loose | {s for s, f in folded.items() if len(f) != 1})))
