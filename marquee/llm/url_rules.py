"""URL filters: allow and block rules on hosts and path prefixes.

A rule (host, path) fits the host itself and all its subdomains if the URL's path
starts with the rule's path. The longest fitting rule wins; of equally long ones the
one with the longer host, then a block rule.

Each URL is expanded into pairs of a host suffix and a path prefix that ends in a
slash, no longer than the rules' own. The pairs meet the rules in an equi-join on the
first eight digits of their SHA-256; then the whole digest and the rest of the rule's
path are compared. So the work per URL does not grow with the number of rules.

Defined results: a null URL, or one without `://`, has an empty host and path; a URL
that no rule fits gets the verdict `otherwise`; rules with a null host, path or verdict fit nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 8


def host_and_path(url: Column) -> tuple[Column, Column]:
    known = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(known, PARTS, 1), UPPER, LOWER), F.regexp_extract(known, PARTS, 2)


def _slashes(path: Column) -> Column:
    return F.regexp_count(path, F.lit("/"))


def _cut(text: Column, at: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(at), count)


def _expressions(host: Column, path: Column, labels: int, slashes: int) -> Column:
    """All pairs of the host's last labels (at most `labels`) and the path's prefixes."""
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.lit(labels), F.size(F.split(host, r"\.")))),
                           lambda n: _cut(host, ".", -n))
    # The n-th prefix ends in the n-th slash; the first one is empty.
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.lit(slashes), _slashes(path))),
        lambda n: F.when(n == 0, "").when(n > _slashes(path) - 1, F.regexp_extract(path, "(?s)^(.*/)", 1))
        .otherwise(F.concat(_cut(path, "/", n), F.lit("/"))))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(
        prefixes, lambda p: F.struct(s.alias("host"), p.alias("path")))))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def judge(urls: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """urls with the columns host, path, rule and verdict (replacing any of these names).

    rules: (host, path, verdict), verdict being 'allow' or 'block'.
    """
    anchor = F.regexp_extract("path", "(?s)^(.*/)", 1)
    keyed = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                 F.col("verdict"), F.concat("host", "path").alias("rule")).alias("fit"),
        F.col("path").alias("rule_path"), _digest(F.col("host"), anchor).alias("rule_digest"),
        F.size(F.split("host", r"\.")).alias("labels"), _slashes(F.col("path")).alias("slashes"))
    most = keyed.agg(F.max("labels"), F.max("slashes")).first()
    host, path = host_and_path(F.col(url))
    pages = urls.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"),
                        F.monotonically_increasing_id().alias("at"))
    pairs = pages.withColumn("pair", F.explode(_expressions(
        F.col("host"), F.col("path"), most[0] or 1, most[1] or 0)))
    pairs = pairs.withColumn("digest", _digest(F.col("pair.host"), F.col("pair.path")))
    fits = ((F.substring("digest", 1, SHORT) == F.substring("rule_digest", 1, SHORT))
            & (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path"))
    best = pairs.join(keyed, fits, "left").groupBy("at").agg(
        F.first("row").alias("row"), F.first("host").alias("host"), F.first("path").alias("path"),
        F.max("fit").alias("fit"))
    kept = [F.col("row")[c].alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    return best.select(*kept, "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", F.lit(otherwise)).alias("verdict"))
