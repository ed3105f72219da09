"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake import values as V


def trim_spaces(col: Column | str) -> Column:
    """Remove leading and trailing U+0020 only; other white space is kept."""
    return F.trim(F.col(col) if isinstance(col, str) else col)


def upper_trimmed(col: Column | str) -> Column:
    """Trim U+0020 and upper-case (day types, statuses)."""
    return F.upper(trim_spaces(col))


def canonical_fare(col: Column | str) -> Column:
    """Trim and upper-case a fare label and map known synonyms onto one category.

    Accented or unknown labels pass through unchanged, so that reports can show them.
    """
    cleaned = upper_trimmed(col)
    out = cleaned
    for synonym, canonical in V.FARE_SYNONYMS.items():
        out = F.when(cleaned == F.lit(synonym), F.lit(canonical)).otherwise(out)
    return out


def is_known_fare(col: Column | str) -> Column:
    """True when a cleaned fare label is one of the seven known categories."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(*V.FARE_CATEGORIES), F.lit(False))


def is_blank(col: Column | str) -> Column:
    """NULL or empty once U+0020 is trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (trim_spaces(c) == F.lit(""))
