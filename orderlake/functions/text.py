"""String expressions: white-space handling, blanks, name normalisation, tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing spaces, tabs, carriage returns and line feeds."""
    return F.btrim(c, F.lit(" \t\r\n"))


def is_blank(c: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return c.isNull() | ~c.rlike(r"\S")


def blank_to_null(c: Column) -> Column:
    return F.when(~is_blank(c), c)


def collapse_spaces(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space; blank gives null."""
    out = F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r"^ | $", "")
    return F.when(out != "", out)


def digit_runs(c: Column) -> Column:
    """Sequence of digit runs in the text, as one comparable string."""
    return F.array_join(F.regexp_extract_all(c, F.lit(r"(\p{Nd}+)"), 1), ",")


def word_tokens(c: Column) -> Column:
    """Distinct lower-case runs of Unicode letters and decimal digits."""
    return F.array_distinct(F.regexp_extract_all(F.lower(c), F.lit(r"([\p{L}\p{Nd}]+)"), 1))


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes as HTML entities."""
    s = F.replace(c, F.lit("&"), F.lit("&amp;"))
    s = F.replace(s, F.lit("<"), F.lit("&lt;"))
    s = F.replace(s, F.lit(">"), F.lit("&gt;"))
    s = F.replace(s, F.lit('"'), F.lit("&quot;"))
    return F.replace(s, F.lit("'"), F.lit("&#x27;"))
