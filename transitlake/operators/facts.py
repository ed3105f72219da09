"""Star-schema facts: rail and surface rows stacked under one layout (UNION ALL)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _null_text():
    return F.lit(None).cast("string")


def fact_daily_validations(rail_counts: DataFrame, surface_counts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Daily validations: rail rows carry a point key, surface rows a line group; lineage is dropped, but for ``keep``."""
    rail = rail_counts.select(
        "day", "point_id", "key_origin", _null_text().alias("line_group_id"), "fare_category",
        "validations", "is_suppressed", "network_mode", *keep,
    )
    surface = surface_counts.select(
        "day", _null_text().alias("point_id"), _null_text().alias("key_origin"), "line_group_id",
        "fare_category", "validations", "is_suppressed", "network_mode", *keep,
    )
    return rail.unionByName(surface)


def fact_hourly_profile(rail_profile: DataFrame, surface_profile: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hourly shares of both modes; the period is dropped, unless in ``keep``, so points recur once per period."""
    rail = rail_profile.select(
        "point_id", "key_origin", _null_text().alias("line_group_id"), "day_type", "hour_band", "share",
        "network_mode", *keep,
    )
    surface = surface_profile.select(
        _null_text().alias("point_id"), _null_text().alias("key_origin"), "line_group_id", "day_type",
        "hour_band", "share", "network_mode", *keep,
    )
    return rail.unionByName(surface)
