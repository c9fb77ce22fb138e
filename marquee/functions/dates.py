"""Dates whose format varies from row to row."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date formats tried in order on the trimmed text; the first that matches the whole
# text with a real calendar date wins. Month first when ambiguous (3/4/2020 is 4 March).
DATE_PATTERNS = (
    "MMMM d, yyyy",
    "MMM d, yyyy",
    "yyyy-M-d",
    "yyyy-M-d H:mm:ss",
    "yyyy-M-d'T'H:mm:ss",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "M.d.yyyy",
    "d.M.yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "yyyyMMdd",
    "MMMM yyyy",
    "yyyy",
)

# Formats that carry a time of day after the date.
TIMESTAMP_PATTERNS = ("yyyy-M-d H:mm:ss", "yyyy-M-d'T'H:mm:ss")


_FIELD = {"yyyy": "[0-9]{4}", "MMMM": "[A-Za-z]+", "MMM": "[A-Za-z]+", "MM": "[0-9]{2}", "dd": "[0-9]{2}",
          "mm": "[0-9]{2}", "ss": "[0-9]{2}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}", "H": "[0-9]{1,2}", "'T'": "T", ".": r"\."}
_LETTERS_AND_DIGITS = "".join(map(chr, [*range(48, 58), *range(65, 91), *range(97, 123)]))


def _shape(pattern: str) -> str:
    """The regular expression of texts written in a date format, digit for digit.

    The date parser alone would also take signs and surplus leading zeros.
    """
    return "^" + re.sub("yyyy|M+|d+|H|mm|ss|'T'|[.]", lambda m: _FIELD[m[0]], pattern) + "$"


def parse_mixed_dates(col: Column, patterns=DATE_PATTERNS) -> Column:
    """Date of the first pattern that parses the space-trimmed text; null if none does.

    What stands between a text's letters and digits tells which few patterns can fit it;
    only these are tried.
    """
    t = F.trim(col)
    between = F.translate(t, _LETTERS_AND_DIGITS, "")
    alike: dict[str, list[Column]] = {}
    for p in patterns:
        alike.setdefault(re.sub("'T'|[A-Za-z]", "", p), []).append(F.when(t.rlike(_shape(p)), F.try_to_date(t, p)))
    parsed = F.lit(None).cast("date")
    for marks, tries in alike.items():
        parsed = F.when(between == marks, F.coalesce(*tries)).otherwise(parsed)
    return parsed


def timestamp_to_date(col: Column, patterns=TIMESTAMP_PATTERNS) -> Column:
    """The calendar date of a date-and-time text, the time dropped, no zone shift."""
    return parse_mixed_dates(col, patterns)


def fill_null_string(col: Column) -> Column:
    """Text, with null replaced by ''."""
    return F.coalesce(col.cast("string"), F.lit(""))
