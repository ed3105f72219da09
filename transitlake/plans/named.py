"""Names of the stored tables, and the published indicators as lasting views over them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from transitlake import values as V
from transitlake.sources.named import NamedTables
from transitlake.sources.store import TableCatalog

#: Stored tables of each layer, by their folder below the root.
STORED = {
    "conformed": ("operator_stops", "stops", "stop_areas", "interchanges", "lines", "operators",
                  "rail_counts", "surface_counts", "rail_profile", "surface_profile"),
    "dims": ("dim_stop_or_interchange", "dim_line_group", "dim_operator", "dim_calendar", "dim_fare_category"),
    "facts": ("fact_daily_validations", "fact_hourly_profile"),
}
#: Partition columns of the tables that a refresh rebuilds period by period.
PARTITIONS = {name: ["period_label"] for name in ("rail_counts", "surface_counts", "rail_profile", "surface_profile")} | {
    name: ["network_mode", "period_label"] for name in STORED["facts"]}
LAYER_OF = {"conformed": "conformed", "dims": "star", "facts": "star"}

#: Definition of each indicator over the star tables; withheld counts add nothing.
VIEWS = {
    "kpi_monthly_by_mode": """
        SELECT trunc(day, 'month') AS month, network_mode,
               sum(ifnull(validations, 0)) AS total_validations, count_if(is_suppressed) AS suppressed_rows
        FROM {fact_daily_validations} GROUP BY ALL""",
    "kpi_rail_stop_totals": f"""
        WITH per_key AS (
            SELECT point_id AS id, sum(ifnull(validations, 0)) AS validations FROM {{fact_daily_validations}}
            WHERE network_mode = '{V.RAIL}' AND key_origin IN ('{V.ORIGIN_STOP}', '{V.ORIGIN_INTERCHANGE}') GROUP BY ALL)
        SELECT name, town, granularity, sum(validations) AS total_validations
        FROM per_key JOIN {{dim_stop_or_interchange}} USING (id) GROUP BY ALL""",
    "kpi_hourly_profile": """
        SELECT network_mode, day_type, hour_band, avg(share) AS avg_share FROM {fact_hourly_profile} GROUP BY ALL""",
}


def name_stored_tables(spark: SparkSession, root: str, database: str | None = None) -> NamedTables:
    """Name every table in force under ``root``, then define the views whose tables exist."""
    catalog, names, found = TableCatalog(spark, root), NamedTables(spark, database), {}
    for layer, tables in STORED.items():
        for name in tables:
            stored = f"{layer}/{name}"
            parts = {unit: part.path for unit, part in catalog.parts(stored).items() if part.path}
            if parts:
                names.point_at_parts(name, catalog.read(stored), PARTITIONS[name], parts, f"{root}/{stored}")
            elif catalog.path(stored):
                names.point(name, catalog.path(stored))
            else:
                continue
            found[name] = names.full(name)
    for view, query in VIEWS.items():
        try:
            names.define_view(view, query.format(**found))
        except KeyError:  # a table that the other refresh has not written yet
            continue
    return names
