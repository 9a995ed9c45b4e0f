"""Text normalisation for search terms and email addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: str | Column) -> Column:
    """Remove leading and trailing U+0020 spaces only (tabs and NBSP stay)."""
    return F.trim(_col(c))


def non_blank(c: str | Column) -> Column:
    """Text that is neither NULL nor empty after removing outer spaces."""
    col = _col(c)
    return col.isNotNull() & (strip_spaces(col) != F.lit(""))


def search_term(c: str | Column) -> Column:
    """Normalised search text: outer spaces removed, lower-cased.

    Inner spaces, tabs, non-breaking spaces and accent forms are kept, so
    composed and decomposed accents stay different terms.
    """
    return F.lower(strip_spaces(c))


# Leading or trailing white space of an email address: ASCII white space
# (space, tab, line feed, vertical tab, form feed, carriage return).
_OUTER_WHITESPACE = r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$"


def email_key(c: str | Column) -> Column:
    """Matching key of an email: outer white space removed, lower-cased.

    Dots and plus tags are significant; nothing else is changed.
    """
    return F.lower(F.regexp_replace(_col(c), _OUTER_WHITESPACE, ""))
