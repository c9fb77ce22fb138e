"""Finding and masking secrets: fixed patterns plus a battery of randomness tests.

Three patterns find assigned passwords and tokens, access keys and long hex strings.
Beyond them, every long unbroken string is tested for being random. Its encoding (hex,
base 32, letters, letters and digits, base 64) is inferred from its characters, and with it the alphabet:

* chi-squared, runs and serial correlation: whether the string uses its alphabet as evenly,
  and in as little order, as random characters do. Strings such as `abcdef...` are let off.
* likelihood ratio: how much likelier the string is as random characters than as words,
  names and numbers, which prefer some letters and seldom change between letters, capitals
  and digits. One over this ratio bounds the chance that such text looks as random, so it
  serves as p-value for every encoding. Digits alone look like any other number.

A Benjamini-Hochberg limit then bounds the share of false findings. It is set for each
band of lengths from the p-values of the whole corpus, counted in a small histogram.

Spans count code points; their end is exclusive. Defined results: a null text is read
as empty; a text without findings has the spans ''; masking leaves it unchanged.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.columns import bind, running, text_of

# kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
RANDOM = "random"
KINDS = [p[0] for p in PATTERNS] + [RANDOM]
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

# Encodings, tried in this order: name, characters, alphabet as the tests count it.
LOWER, UPPER, DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ENCODINGS = (
    ("digits", "^[0-9]+$", DIGITS),
    ("hex", "^([0-9a-f]+|[0-9A-F]+)$", DIGITS + "abcdef"),
    ("base32", "^[A-Z2-7]+=*$", UPPER + "234567"),
    ("letters", "^([a-z]+|[A-Z][a-z]+|[A-Z]+)$", LOWER),
    ("alphanumeric", "^[A-Za-z0-9]+$", UPPER + LOWER + DIGITS),
    ("base64", "^.*$", UPPER + LOWER + DIGITS + "+/-_"),
)
CASELESS = ("hex", "letters")
# Letters of European languages in percent, and how text goes on after a character of
# each class: with a small letter, a capital, a digit or a sign.
LETTERS = dict(zip(LOWER, (8.5, 1.7, 3.2, 4.2, 13.5, 1.6, 1.8, 3.5, 7.2, 0.4, 0.9, 4.5, 2.8,
                           7.5, 6.8, 2.3, 0.6, 6.5, 7.0, 7.0, 4.0, 1.2, 1.3, 0.4, 1.2, 0.7)))
NEXT = ((0.74, 0.12, 0.04, 0.10), (0.50, 0.36, 0.06, 0.08), (0.12, 0.08, 0.70, 0.10), (0.55, 0.20, 0.20, 0.05))
BANDS = (20, 28, 40, 64, 128)  # least lengths of the bands
ORDER_LIMIT = 3.3  # standard deviations beyond which a string is not random
LEVELS = 300  # p-values are counted as whole tenths of -log10(p), up to this


def _hits(text: Column, pattern: str, group: int, least: int, kind: int) -> Column:
    """All leftmost non-overlapping matches: array of (start, kind, end, found)."""
    none = F.expr("array()").cast("array<struct<start:int,kind:int,end:int,found:string>>")

    def placed(found: Column) -> Column:
        # The text between the matches gives their places.
        between = F.transform(F.split(text, pattern, -1), F.length)
        ends = bind(between, lambda gaps: running(F.transform(found, lambda f, i: F.get(gaps, i) + F.length(f))))
        return bind(ends, lambda at: F.transform(found, lambda f, i: F.struct(
            (F.get(at, i) - F.length(f)).alias("start"), F.lit(kind).alias("kind"), F.get(at, i).alias("end"), f.alias("found"))))

    spans = bind(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                 lambda found: F.when(F.size(found) == 0, none).otherwise(placed(found)))
    if group == 0:
        return F.filter(spans, lambda s: F.length(s["found"]) >= least)
    return F.filter(spans, lambda s: F.length(F.regexp_extract(s["found"], pattern, group)) >= least)


def _surprise(alphabet: str) -> tuple[list[float], list[int], list[float]]:
    """log10 of how much likelier random characters are than text.

    Per character within its class; each character's class; per class after class (4 * before + after).
    """
    kind = [0 if c in LOWER else 1 if c in UPPER else 2 if c in DIGITS else 3 for c in alphabet]
    weight = [LETTERS.get(c.lower(), 1.0) for c in alphabet]
    within = [sum(w for w, k in zip(weight, kind) if k == of) for of in range(4)]
    signs = [-math.log10(len(alphabet) * w / within[k]) for w, k in zip(weight, kind)]
    moves = [-math.log10(p / sum(row[k] for k in set(kind))) for row in NEXT for p in row]
    return signs, kind, moves


def _p_value(found: Column) -> Column:
    """The most chance that text looks as random as this string; 1 if the string isn't random."""

    def tested(codes: Column, alphabet: str) -> Column:
        k = len(alphabet)
        n = F.size(codes).cast("double")
        squares = F.aggregate(F.transform(F.sequence(F.lit(1), F.lit(k)), lambda s: F.size(
            F.filter(codes, lambda c: c == s)).cast("double")), F.lit(0.0), lambda a, c: a + c * c)
        chi = squares * k / n - n
        pairs = F.transform(F.slice(codes, F.lit(1), F.size(codes) - 1),
                            lambda c, i: F.struct(c.alias("a"), F.get(codes, i + 1).alias("b")))
        high = F.size(F.filter(codes, lambda c: c > k / 2)).cast("double")
        runs = 1 + F.size(F.filter(pairs, lambda p: (p["a"] > k / 2) != (p["b"] > k / 2)))
        both = 2 * high * (n - high)
        spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
        mean = F.aggregate(codes, F.lit(0.0), lambda a, c: a + c) / n
        around = F.aggregate(codes, F.lit(0.0), lambda a, c: a + (c - mean) * (c - mean))
        serial = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
        signs, kinds, moves = (F.array(*[F.lit(x) for x in part]) for part in _surprise(alphabet))
        ratio = F.aggregate(codes, F.lit(0.0), lambda a, c: a + F.get(signs, c - 1)) + F.aggregate(
            pairs, F.lit(0.0), lambda a, p: a + F.get(moves, 4 * F.get(kinds, p["a"] - 1) + F.get(kinds, p["b"] - 1)))
        ordered = ((around <= 0) | (both <= n)
                   | (chi - (k - 1) > ORDER_LIMIT * math.sqrt(2 * (k - 1)))
                   | (F.abs(runs - both / n - 1) > ORDER_LIMIT * spread)
                   | (F.abs(F.try_divide(serial, around)) * F.sqrt(n) > ORDER_LIMIT))
        return F.when(ordered, 1.0).otherwise(F.pow(F.lit(10.0), -F.greatest(ratio, F.lit(0.0))))

    def in_alphabet(plain: Column, alphabet: str) -> Column:
        codes = F.filter(F.transform(F.split(plain, ""), lambda c: F.call_function("instr", F.lit(alphabet), c)), lambda c: c > 0)
        return bind(codes, lambda c: tested(c, alphabet))

    result = F.lit(1.0)
    for name, shape, alphabet in reversed(ENCODINGS):
        plain = F.lower(found) if name in CASELESS else found
        result = F.when(found.rlike(shape), in_alphabet(plain, alphabet)).otherwise(result)
    return result


def _band(length: Column) -> Column:
    band = F.lit(0)
    for i, least in enumerate(BANDS):
        band = F.when(length >= least, i).otherwise(band)
    return band


def _level(p: Column) -> Column:
    return F.least(F.lit(LEVELS), F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300))))).cast("int")


def _judged(text: Column) -> Column:
    """Candidates for randomness: array of (start, kind, end, band, level)."""
    return F.transform(_hits(text, CANDIDATE, 0, 20, len(PATTERNS)), lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"),
        _band(s["end"] - s["start"]).alias("band"), _level(_p_value(s["found"])).alias("level")))


def random_limits(docs: DataFrame, false_share: float = 0.01) -> list[int]:
    """Per band of lengths, the least level of -10 log10(p) that counts as random.

    Benjamini-Hochberg over every candidate of the corpus: the least level L such that
    10^(-L/10) <= false_share * (candidates at L or above) / (all candidates). The
    driver receives one number per band.
    """
    seen = docs.select(F.explode(_judged(text_of())).alias("c")).groupBy("c.band", "c.level").count()
    above = Window.partitionBy("band").orderBy(F.col("level").desc())
    passing = (seen.withColumn("above", F.sum("count").over(above))
               .withColumn("all", F.sum("count").over(Window.partitionBy("band")))
               .where(F.pow(F.lit(10.0), -F.col("level") / 10) <= false_share * F.col("above") / F.col("all")))
    found = dict(passing.groupBy("band").agg(F.min("level")).collect())
    return [found.get(band, LEVELS + 1) for band in range(len(BANDS))]


def findings(text: Column, limits: list[int]) -> Column:
    """All spans of one text, sorted: array of (start, kind, end). Kinds index KINDS."""
    plain = lambda spans: F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    base = F.concat(*[plain(_hits(text, pattern, group, least, k))
                      for k, (_, pattern, group, least) in enumerate(PATTERNS)])
    least = F.array(*[F.lit(x) for x in limits])
    random = F.filter(_judged(text), lambda c: c["level"] >= F.get(least, c["band"]))
    return bind(plain(random), lambda found: F.when(F.size(found) == 0, F.array_sort(base)).otherwise(
        bind(F.array_sort(F.concat(base, found)), _apart)))


def _apart(spans: Column) -> Column:
    """Sorted spans without the random ones that overlap one of another kind."""
    none = (1 << 31) - 1
    is_random = lambda s: s["kind"] == len(PATTERNS)
    ends = running(F.transform(spans, lambda s: F.when(is_random(s), 0).otherwise(s["end"])), F.greatest)
    starts = F.reverse(running(F.reverse(F.transform(
        spans, lambda s: F.when(is_random(s), none).otherwise(s["start"]))), F.least, none))
    return bind(F.struct(ends.alias("ends"), starts.alias("starts")), lambda near: F.filter(spans, lambda s, i: ~is_random(s) | (
        (F.get(near["ends"], i) <= s["start"]) & (F.get(near["starts"], i) >= s["end"]))))


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Per document: doc_id, findings per pattern, a digest of these, and all spans."""
    limits = random_limits(docs, false_share)
    of_kind = lambda spans, k: F.size(F.filter(spans, lambda s: s["kind"] == k)).cast("long")
    found = docs.select("doc_id", bind(findings(text_of(), limits), lambda spans: F.struct(
        *[of_kind(spans, k).alias(f"n_{name}") for k, name in enumerate(KINDS)],
        F.sha2(_joined(F.filter(spans, lambda s: s["kind"] < len(PATTERNS))), 256).alias("base_sha256"),
        _joined(spans).alias("spans"))).alias("found"))
    return found.select("doc_id", "found.*")


def mask(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """docs with every secret in `text` replaced by its kind in square brackets."""
    limits = random_limits(docs, false_share)
    names = F.array(*[F.lit(f"[{k}]") for k in KINDS])

    def masked(text: Column, spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
        step = lambda acc, s: F.when(s["start"] >= acc["at"], F.struct(
            s["end"].alias("at"),
            F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]),
                     F.get(names, s["kind"])).alias("out"))
        ).otherwise(F.struct(F.greatest(s["end"], acc["at"]).alias("at"), acc["out"].alias("out")))
        return F.aggregate(spans, start, step, lambda acc: F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))

    return docs.withColumn("text", bind(findings(text_of(), limits), lambda spans: F.when(
        F.size(spans) == 0, F.col("text")).otherwise(masked(text_of(), spans))))
