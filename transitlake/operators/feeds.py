"""Conformed ridership feeds: raw text rows to stable typed columns.

Each conformer is one projection: no row is dropped or added, so conforming
runs as a map-only stage fused by whole-stage code generation.  The raw input
must carry the lineage columns ``source_file`` and ``period_label``; use
:func:`with_file_lineage` to attach them from the landed-file catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.functions import (
    canonical_fare,
    clean_count,
    clean_day,
    clean_share,
    coalesce_aliases,
    rail_key,
    trim_spaces,
    upper_trimmed,
)
from transitlake.operators.joins import lookup_join
from transitlake.operators.manifest import accepted_files

RAIL_COUNT_COLUMNS = (
    "day", "operator_id", "network_id", "stop_code", "stop_label", "point_id", "key_origin",
    "fare_category", "validations", "is_suppressed", "network_mode", "source_file", "period_label",
)
SURFACE_COUNT_COLUMNS = (
    "day", "operator_id", "network_id", "line_code", "line_label", "line_group_id", "fare_category",
    "validations", "is_suppressed", "network_mode", "source_file", "period_label",
)


def col_or_null(df: DataFrame, name: str) -> Column:
    """The column when the raw table has it, else a text NULL (older files lack newer columns)."""
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def with_file_lineage(raw: DataFrame, landed: DataFrame, landed_rows: int | None = None) -> DataFrame:
    """Attach source_file and period_label of each row's file; rows of rejected files drop out.

    The catalogue holds one row per file: its row count (from Parquet metadata,
    or ``landed_rows`` when known) bounds the lookup, which is then broadcast
    to the feed rows without shuffling them.
    """
    bound = landed_rows if landed_rows is not None else landed.count()
    return lookup_join(raw, accepted_files(landed), "file_id", "inner", row_bound=bound)


def _counts(df: DataFrame) -> tuple[Column, Column, Column]:
    validations, suppressed = clean_count(col_or_null(df, "nb_vald"))
    return clean_day(col_or_null(df, "jour")), validations, suppressed


def _carried(raw: DataFrame, carry) -> list[Column]:
    """Raw columns kept beside the conformed ones: file_id as it is, others as raw_<name>."""
    return [F.col(c) if c == "file_id" else col_or_null(raw, c).alias(f"raw_{c}") for c in carry]


def conform_rail_counts(raw: DataFrame, carry=()) -> DataFrame:
    """Rail daily counts: one stop key from drifting aliases, clean day, count and fare.

    ``carry`` names raw columns to keep beside the conformed ones (as
    raw_<name>, except file_id, which keeps its name).
    """
    day, validations, suppressed = _counts(raw)
    point_id, origin = rail_key(raw, V.RAIL_COUNT_KEY_ALIASES)
    return raw.select(
        day.alias("day"),
        col_or_null(raw, "code_stif_trns").alias("operator_id"),
        col_or_null(raw, "code_stif_res").alias("network_id"),
        trim_spaces(col_or_null(raw, "code_stif_arret")).alias("stop_code"),
        trim_spaces(col_or_null(raw, "libelle_arret")).alias("stop_label"),
        point_id.alias("point_id"),
        origin.alias("key_origin"),
        canonical_fare(col_or_null(raw, "categorie_titre")).alias("fare_category"),
        validations.alias("validations"),
        suppressed.alias("is_suppressed"),
        F.lit(V.RAIL).alias("network_mode"),
        F.col("source_file"),
        F.col("period_label"),
        *_carried(raw, carry),
    )


def conform_surface_counts(raw: DataFrame, carry=()) -> DataFrame:
    """Bus and tram daily counts with clean day, count, fare label and line-group key."""
    day, validations, suppressed = _counts(raw)
    return raw.select(
        day.alias("day"),
        col_or_null(raw, "code_stif_trns").alias("operator_id"),
        col_or_null(raw, "code_stif_res").alias("network_id"),
        trim_spaces(col_or_null(raw, "code_stif_ligne")).alias("line_code"),
        trim_spaces(col_or_null(raw, "libelle_ligne")).alias("line_label"),
        coalesce_aliases(raw, V.SURFACE_COUNT_GROUP_ALIASES).alias("line_group_id"),
        canonical_fare(col_or_null(raw, "categorie_titre")).alias("fare_category"),
        validations.alias("validations"),
        suppressed.alias("is_suppressed"),
        F.lit(V.SURFACE).alias("network_mode"),
        F.col("source_file"),
        F.col("period_label"),
        *_carried(raw, carry),
    )


def _share(raw: DataFrame) -> Column:
    names = [n for n in V.SHARE_ALIASES if n in raw.columns]
    if not names:
        raise ValueError(f"none of the share columns {list(V.SHARE_ALIASES)} exists")
    return clean_share(F.coalesce(*[F.col(n) for n in names]))


def conform_rail_profile(raw: DataFrame) -> DataFrame:
    """Rail hourly profiles: one stop key from four aliases, day type, hour band, share."""
    point_id, origin = rail_key(raw, V.RAIL_PROFILE_KEY_ALIASES)
    return raw.select(
        col_or_null(raw, "code_stif_trns").alias("operator_id"),
        col_or_null(raw, "code_stif_res").alias("network_id"),
        trim_spaces(col_or_null(raw, "code_stif_arret")).alias("stop_code"),
        trim_spaces(col_or_null(raw, "libelle_arret")).alias("stop_label"),
        point_id.alias("point_id"),
        origin.alias("key_origin"),
        upper_trimmed(col_or_null(raw, "cat_jour")).alias("day_type"),
        trim_spaces(col_or_null(raw, "trnc_horr_60")).alias("hour_band"),
        _share(raw).alias("share"),
        F.lit(V.RAIL).alias("network_mode"),
        F.col("source_file"),
        F.col("period_label"),
    )


def conform_surface_profile(raw: DataFrame) -> DataFrame:
    """Bus and tram hourly profiles; one-off extra columns are not carried."""
    return raw.select(
        col_or_null(raw, "code_stif_trns").alias("operator_id"),
        col_or_null(raw, "code_stif_res").alias("network_id"),
        trim_spaces(col_or_null(raw, "code_stif_ligne")).alias("line_code"),
        trim_spaces(col_or_null(raw, "libelle_ligne")).alias("line_label"),
        coalesce_aliases(raw, V.SURFACE_PROFILE_GROUP_ALIASES).alias("line_group_id"),
        upper_trimmed(col_or_null(raw, "cat_jour")).alias("day_type"),
        trim_spaces(col_or_null(raw, "trnc_horr_60")).alias("hour_band"),
        _share(raw).alias("share"),
        F.lit(V.SURFACE).alias("network_mode"),
        F.col("source_file"),
        F.col("period_label"),
    )


CONFORMERS = {
    V.NB_FER: conform_rail_counts,
    V.NB_SURFACE: conform_surface_counts,
    V.PROFIL_FER: conform_rail_profile,
    V.PROFIL_SURFACE: conform_surface_profile,
}
