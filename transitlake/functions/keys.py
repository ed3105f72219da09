"""Reconciliation of join keys whose column name drifts between periods."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions.numbers import clean_numeric_id
from transitlake.functions.text import trim_spaces


def present(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The names among ``names`` that are columns of ``df``, in the given order."""
    cols = set(df.columns)
    return [n for n in names if n in cols]


def coalesce_aliases(df: DataFrame, names: Sequence[str], numeric: Sequence[str] = ()) -> Column:
    """First non-NULL value among the alias columns that exist, trimmed.

    Aliases listed in ``numeric`` arrive as stringified doubles and are written
    as integer digits.  Raises only when none of the aliases exists.
    """
    found = present(df, names)
    if not found:
        raise ValueError(f"none of the columns {list(names)} exists")
    parts = [clean_numeric_id(n) if n in numeric else trim_spaces(n) for n in found]
    # NULL-ness is decided on the raw value, so the chosen alias is the first
    # non-NULL one even if cleaning it gives NULL.
    out = parts[-1]
    for n, part in zip(reversed(found[:-1]), reversed(parts[:-1])):
        out = F.when(F.col(n).isNotNull(), part).otherwise(out)
    return out


def alias_origin(df: DataFrame, aliases: Sequence[tuple[str, str, bool]]) -> Column:
    """Tag which alias gave the key: the origin of the first non-NULL alias, else NULL."""
    marks = [F.when(F.col(name).isNotNull(), origin) for name, origin, _ in aliases if name in df.columns]
    return F.coalesce(*marks, F.lit(None).cast("string"))


def rail_key(df: DataFrame, aliases: Sequence[tuple[str, str, bool]]) -> tuple[Column, Column]:
    """(point_id, key_origin) from one ordered list of (alias, origin, numeric)."""
    names = [n for n, _, _ in aliases]
    numeric = [n for n, _, is_num in aliases if is_num]
    return coalesce_aliases(df, names, numeric), alias_origin(df, aliases)
