"""Text normalisation.

Spark's ``trim`` removes only the space character U+0020, so tabs and
non-breaking spaces survive it; the cleaning rules rely on exactly that.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces (U+0020 only); case is kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def fold_upper(col: Column | str) -> Column:
    """Trim spaces, then upper-case: for codes such as mill identifiers."""
    return F.upper(strip_spaces(col))


def fold_lower(col: Column | str) -> Column:
    """Trim spaces, then lower-case: for categories and status words."""
    return F.lower(strip_spaces(col))


def blank_or_null(col: Column | str) -> Column:
    """True when the value is null or the empty string."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))
