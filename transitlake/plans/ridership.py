"""Ridership jobs over a data folder: conformed feeds, facts and published indicators.

Every function takes the session and the folder of landing tables and returns
a DataFrame plan; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transitlake.operators import kpis, manifest
from transitlake.plans.inputs import Layers


def classify_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed, period label, file kind and acceptance of every landed file."""
    return Layers(spark, folder).classified


def sniff_file_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Encoding, mark, delimiter and header columns of each landed text file, from its head bytes."""
    return manifest.sniff_file_layout(Layers(spark, folder).landed)


def conform_rail_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).rail_counts


def conform_surface_counts(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).surface_counts


def conform_rail_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).rail_profile


def conform_surface_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).surface_profile


def fact_daily_validations(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).fact_daily


def fact_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).fact_profile


def kpi_monthly_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly validations per network mode with the count of suppressed rows."""
    return kpis.kpi_monthly_by_mode(Layers(spark, folder).fact_daily)


def kpi_hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_hourly_profile(Layers(spark, folder).fact_profile)


def rail_validations_with_stop(spark: SparkSession, folder: str) -> DataFrame:
    return Layers(spark, folder).rail_with_stop


def kpi_rail_stop_totals(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_rail_stop_totals(Layers(spark, folder).rail_with_stop)


def top_rail_stops(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    return kpis.top_rail_stops(kpis.kpi_rail_stop_totals(Layers(spark, folder).rail_with_stop), k)


def kpi_monthly_by_fare(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_monthly_by_fare(Layers(spark, folder).fact_daily)


def kpi_monthly_by_operator(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return kpis.kpi_monthly_by_operator(layers.rail_counts, layers.surface_counts)


def kpi_line_group_monthly(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return kpis.kpi_line_group_monthly(layers.fact_daily, layers.line_groups)


def kpi_weekday_weekend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_weekday_weekend(Layers(spark, folder).fact_daily)


def suppressed_bounds_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.suppressed_bounds_monthly(Layers(spark, folder).fact_daily)


def kpi_yearly_change_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_yearly_change_by_stop(Layers(spark, folder).fact_daily)
