"""Reference SQL (DuckDB dialect) stating what some jobs return, over the input tables
registered as views under their names. Tests compare the jobs with it.

`cleaned_export.sql` is the shared first step; each query file selects from a CTE
named `cleaned` that it provides.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


# A query file pulls in another file's query with {name}: for example {cleaned_export},
# {catalog_tables} (a list of CTEs) or {catalog_rows} (CTEs ending in `catalog`).
_PART = re.compile(r"\{([a-z_]+)\}")
_ALIASES = {"cleaned": "cleaned_export"}


# Names compared ignoring case and accents: lower case, accents stripped, and the
# letters the root collation reads as others at primary strength.
_FOLD = re.compile(r"FOLDKEY\(([^()]*)\)")
_FOLD_SQL = r"replace(replace(strip_accents(lower(\1)), 'ß', 'ss'), 'ø', 'o')"


# Titles in display order: the fold, with ASCII white space and punctuation given the
# root collation's order (all before digits and letters). These are the characters in
# that order: space, then _ - , ; : ! ? . ' " ( ) [ ] { } @ * / \ & # % ` ^ + < = > | ~ $
_ROOT_PUNCTUATION = " _-,;:!?.'\"()[]{}@*/\\&#%`^+<=>|~$"
_ORDER = re.compile(r"ORDERKEY\(([^()]*)\)")


def _order_sql(match: re.Match) -> str:
    folded = _FOLD_SQL.replace(r"\1", match.group(1))
    source = _ROOT_PUNCTUATION.replace("'", "''")
    target = " || ".join(f"chr({i + 1})" for i in range(len(_ROOT_PUNCTUATION)))
    return f"translate({folded}, '{source}', {target})"


def _body(name: str) -> str:
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def _expand(text: str, depth: int = 0) -> str:
    def part(match: re.Match) -> str:
        name = _ALIASES.get(match.group(1), match.group(1))
        if not (_HERE / f"{name}.sql").exists():
            return match.group(0)
        return _expand(_body(name), depth + 1)
    if depth > 8:
        raise ValueError("reference SQL parts nest too deeply")
    return _PART.sub(part, text)


def load(name: str) -> str:
    """The SQL of `<name>.sql` with the parts it names expanded."""
    return _FOLD.sub(_FOLD_SQL, _ORDER.sub(_order_sql, _expand((_HERE / f"{name}.sql").read_text())))


def available() -> list[str]:
    shared = {"cleaned_export", "catalog_tables", "catalog_rows", "catalog_violations",
              "newest_feed_rows_cleaned", "extended_members", "catalog_names"}
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in shared)
