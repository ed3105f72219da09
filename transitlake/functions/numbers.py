"""Numeric cleaning: suppressed counts, decimal commas and numeric ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions.text import trim_spaces

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WHOLE_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_number_spaces(col: Column | str) -> Column:
    """Remove spaces, no-break spaces and narrow no-break spaces anywhere in the text."""
    return F.translate(_col(col), V.NUMBER_SPACES, "")


def read_decimal(col: Column | str) -> Column:
    """Read text as a double when it is a plain decimal number, else NULL."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast("double"))


def clean_count(col: Column | str) -> tuple[Column, Column]:
    """Return (validations, is_suppressed) for a raw count.

    Spaces are removed first.  Text containing the suppression marker in any
    case is a withheld count: (NULL, true).  A decimal number is truncated
    toward zero: (value, false).  Other text is (NULL, false) and NULL stays
    (NULL, NULL), so suppressed counts sum as zero and totals are lower bounds.
    """
    raw = _col(col)
    compact = strip_number_spaces(raw)
    suppressed = F.lower(compact).contains(V.SUPPRESSED_MARKER)
    # whole numbers are read as such, since a double would change those above 2^53
    value = F.when(compact.rlike(WHOLE_PATTERN), compact.try_cast("bigint")).otherwise(read_decimal(compact).try_cast("bigint"))
    validations = F.when(raw.isNull() | suppressed, F.lit(None).cast("bigint")).otherwise(value)
    is_suppressed = F.when(raw.isNull(), F.lit(None).cast("boolean")).otherwise(suppressed)
    return validations, is_suppressed


def clean_share(col: Column | str) -> Column:
    """Read an hourly share in percent; a decimal comma reads as a point ('12,34' is 12.34)."""
    t = F.translate(trim_spaces(col), ",", ".")
    return read_decimal(t)


def clean_numeric_id(col: Column | str) -> Column:
    """Write an id stored as a stringified double as integer digits.

    '100468.0' gives '100468' and '1.6777217E7' gives '16777217'; the value is
    parsed as a double, never by stripping a suffix.
    """
    return read_decimal(trim_spaces(col)).try_cast("bigint").cast("string")


def lenient_int(col: Column | str) -> Column:
    """Text to int, NULL when it is not an integer ('3.0' and 'x' give NULL)."""
    return trim_spaces(col).try_cast("int")
