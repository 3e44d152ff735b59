"""Text expressions: storage sanitising, search patterns and URL encoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of stored text (PHP's trim set):
# space, tab, newline, carriage return, NUL and vertical tab.
TRIM_CHARS = " \t\n\r\x00\x0b"

# HTML entities written for special characters, applied in this order
# ("&" first so that the other entities are not escaped again).
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")]


def trim_blanks(col: Column) -> Column:
    """Trim PHP's blank characters from both ends (Spark's ``trim`` only strips spaces)."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def escape_html(col: Column) -> Column:
    """Escape ``& < > " '`` as HTML entities, ``&`` first."""
    for raw, entity in HTML_ENTITIES:
        col = F.replace(col, F.lit(raw), F.lit(entity))
    return col


def clean_text(col: Column) -> Column:
    """Trim, then HTML-escape, as text is sanitised before it is stored. Null stays null."""
    return escape_html(trim_blanks(col))


def clean_text_array(col: Column) -> Column:
    """``clean_text`` applied to each element of a string array."""
    return F.transform(col, clean_text)


def is_blank(col: Column) -> Column:
    """True when the value is null or empty after trimming blanks."""
    return col.isNull() | (trim_blanks(col) == F.lit(""))


def clean_term(term: str) -> str:
    """A search term prepared like stored text (trimmed and escaped), in Python."""
    term = term.strip(TRIM_CHARS)
    for raw, entity in HTML_ENTITIES:
        term = term.replace(raw, entity)
    return term


def contains_pattern(term: str) -> str:
    """A LIKE pattern matching values that contain ``term``.

    ``%`` and ``_`` in the term keep their wildcard meaning; a backslash is
    escaped so that it matches itself.
    """
    return "%" + term.replace("\\", "\\\\") + "%"


def matches_any(columns: list[str], term: str) -> Column:
    """Case-insensitive containment of ``term`` in any of ``columns``; nulls never match."""
    pattern = contains_pattern(term)
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.col(c).ilike(pattern), F.lit(False))
    return cond


def contains_literally(columns: list[str], term: str) -> Column:
    """Case-insensitive plain substring match (no wildcards, no escaping), as the staff screens filter."""
    needle = F.lit(term.lower())
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.coalesce(F.lower(F.col(c)).contains(needle), F.lit(False))
    return cond


def form_urlencode(col: Column) -> Column:
    """Form-encode text: spaces as ``+``, every byte other than letters, digits, ``-_.`` as ``%XX``.

    Spark's ``url_encode`` leaves ``*`` as is, so it is encoded afterwards.
    """
    return F.replace(F.url_encode(col), F.lit("*"), F.lit("%2A"))


def upper_first(col: Column) -> Column:
    """Upper-case the first character and keep the rest as is."""
    return F.concat(F.upper(F.substring(col, 1, 1)), F.substring(col, 2, 2147483647))
