"""Title search: a term matched ignoring case and accents, or a wildcard pattern."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.collation import accent_fold, collated
from marquee.operators.assemble import rank_by_title

WILDCARDS = ("%", "_", "\\")

# In a LIKE pattern a backslash makes the next character literal; before a character
# that is neither a wildcard nor a backslash it means nothing and is dropped.
_ESCAPE_PAIR = r"(\\[%_\\])|\\([^%_\\])"


def is_pattern(term: str | None) -> bool:
    return term is not None and any(w in term for w in WILDCARDS)


def like_pattern(term: Column) -> Column:
    """'%' + term + '%' with meaningless escapes removed and both folded."""
    p = F.concat(F.lit("%"), term, F.lit("%"))
    return accent_fold(F.regexp_replace(p, _ESCAPE_PAIR, "$1$2"))


def _like_pattern_text(term: str) -> str:
    return re.sub(_ESCAPE_PAIR, lambda m: m.group(1) or m.group(2), "%" + term + "%", flags=re.S)


def title_matches(title: Column, term: str | None) -> Column | None:
    """The match predicate for one term, or None when the term selects everything.

    A plain term must occur in the title under the collation. A term with %, _ or \\
    is a LIKE pattern on folded text (lower case, Latin accents removed). The term is
    bound as a literal and never trimmed.
    """
    if term is None or term == "":
        return None
    if is_pattern(term):
        pattern = accent_fold(F.lit(_like_pattern_text(term)))
        return F.like(accent_fold(title), pattern, F.lit("\\"))
    return F.contains(collated(title), F.lit(term))


def filter_titles(df: DataFrame, term: str | None, title_col: str = "title") -> DataFrame:
    pred = title_matches(F.col(title_col), term)
    return df if pred is None else df.where(F.coalesce(pred, F.lit(False)))


def filter_words(df: DataFrame, term: str | None, columns: tuple[str, ...]) -> DataFrame:
    """Rows of which some column matches, for each of the term's space-separated words."""
    for word in sorted({w for w in (term or "").split(" ") if w}):
        hit = F.lit(False)
        for column in columns:
            hit |= F.coalesce(title_matches(F.col(column), word), F.lit(False))
        df = df.where(hit)
    return df


def with_rank(rows: DataFrame, titles: DataFrame) -> DataFrame:
    """rows with their rank in display order among titles (show_id, title, ...).

    Only keys and titles are sorted; the other columns join their rank afterwards.
    """
    ranked = rank_by_title(titles.select("show_id", "title"))
    return rows.join(ranked.select("show_id", "rank"), "show_id")


def catalog_search(catalog: DataFrame, term: str | None) -> DataFrame:
    """Matching rows of a stored catalogue with their rank in display order."""
    matching = filter_titles(catalog, term)
    return with_rank(matching, matching)
