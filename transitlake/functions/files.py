"""File-name rules: feed routing, period labels and file kinds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitlake import values as V

# Year, optional '_', half-year or quarter letter and its digit: 2015s1, 2024_t3.
PERIOD_PATTERN = r"(20[0-9]{2})_?([st])([1-4])"
# Ordinal quarter followed by an optional year: 1er-trimestre-2025, 2eme-trimestre.
QUARTER_PATTERN = r"(1er|2eme|3eme|4eme)-trimestre(-(20[0-9]{2}))?"


def _lower(name: Column | str) -> Column:
    return F.lower(F.col(name) if isinstance(name, str) else name)


def feed_of(name: Column | str) -> Column:
    """PROFIL or NB, then FER or SURFACE, by substrings of the lower-cased name."""
    n = _lower(name)
    kind = F.when(n.contains("profil"), F.lit("PROFIL")).otherwise(F.lit("NB"))
    mode = F.when(n.contains("fer"), F.lit(V.RAIL)).otherwise(F.lit(V.SURFACE))
    return F.concat_ws("_", kind, mode)


def period_of(name: Column | str, default_year: int = V.DEFAULT_FILE_YEAR) -> Column:
    """Period label such as 2015S1 or 2024T3 from a file name, else NULL."""
    n = _lower(name)
    plain = F.when(
        n.rlike(PERIOD_PATTERN),
        F.concat(
            F.regexp_extract(n, PERIOD_PATTERN, 1),
            F.upper(F.regexp_extract(n, PERIOD_PATTERN, 2)),
            F.regexp_extract(n, PERIOD_PATTERN, 3),
        ),
    )
    year = F.regexp_extract(n, QUARTER_PATTERN, 3)
    quarter = F.when(
        n.rlike(QUARTER_PATTERN),
        F.concat(
            F.when(year == F.lit(""), F.lit(str(default_year))).otherwise(year),
            F.lit("T"),
            F.substring(F.regexp_extract(n, QUARTER_PATTERN, 1), 1, 1),
        ),
    )
    return F.coalesce(plain, quarter)


def kind_of(name: Column | str) -> Column:
    """'text' for .csv or .txt, 'parquet' for .parquet, else 'other' (any letter case)."""
    n = _lower(name)
    return (
        F.when(n.endswith(".csv") | n.endswith(".txt"), F.lit("text"))
        .when(n.endswith(".parquet"), F.lit("parquet"))
        .otherwise(F.lit("other"))
    )


def period_end(period_label: Column | str) -> Column:
    """Last day of the half-year (S1, S2) or quarter (T1-T4) a label names."""
    p = F.col(period_label) if isinstance(period_label, str) else period_label
    year = F.substring(p, 1, 4).cast("int")
    letter = F.substring(p, 5, 1)
    digit = F.substring(p, 6, 1).cast("int")
    months = F.when(letter == F.lit("S"), digit * 6).when(letter == F.lit("T"), digit * 3)
    first_next = F.make_date(year, F.lit(1), F.lit(1))
    return F.date_sub(F.add_months(first_next, months), 1)
