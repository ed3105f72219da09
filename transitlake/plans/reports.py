"""Data-quality reports and analytics jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.operators import (
    analytics, dims, feeds, hierarchy, history, proximity, register, reports, service,
)
from transitlake.operators.joins import dealt_by_value
from transitlake.plans.inputs import REGISTER_TABLES, Layers


def audit_freshness(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.audit_freshness({name: layers.table(name) for name in REGISTER_TABLES})


def audit_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.audit_null_keys({
        "rail_counts": (layers.rail_counts, "point_id"),
        "surface_counts": (layers.surface_counts, "line_group_id"),
        "rail_profile": (layers.rail_profile, "point_id"),
        "surface_profile": (layers.surface_profile, "line_group_id"),
    })


def audit_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.audit_period_coverage({feed: layers.raw_with_lineage(feed) for feed in V.FEEDS})


def validate_count_rows(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    carry = ("jour", "nb_vald", "categorie_titre")
    return reports.validate_count_rows({
        V.NB_FER: (feeds.conform_rail_counts(layers.raw_with_lineage(V.NB_FER), carry), "point_id"),
        V.NB_SURFACE: (feeds.conform_surface_counts(layers.raw_with_lineage(V.NB_SURFACE), carry), "line_group_id"),
    })


def schema_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.schema_drift_report({feed: layers.raw_with_lineage(feed) for feed in V.FEEDS})


def unknown_fare_labels(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.unknown_fare_labels({V.NB_FER: layers.raw(V.NB_FER), V.NB_SURFACE: layers.raw(V.NB_SURFACE)})


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.duplicate_rows_report({feed: layers.raw(feed) for feed in V.FEEDS}, layers.landed)


def reconcile_layer_totals(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return reports.reconcile_layer_totals(
        {V.RAIL: layers.raw_with_lineage(V.NB_FER), V.SURFACE: layers.raw_with_lineage(V.NB_SURFACE)},
        {V.RAIL: layers.rail_counts, V.SURFACE: layers.surface_counts},
        layers.fact_daily,
    )


def late_delivery_report(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_delivery_report(Layers(spark, folder).landed)


def grain_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grain_conflicts(Layers(spark, folder).fact_daily)


def rolling_7day_validations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.rolling_7day_validations(Layers(spark, folder).rail_counts)


def detect_ridership_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.detect_ridership_anomalies(Layers(spark, folder).rail_counts)


def top_stops_per_month(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.top_stops_per_month(Layers(spark, folder).rail_counts, k)


def fare_mix_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.fare_mix_by_stop(Layers(spark, folder).rail_counts)


def stop_activity_span(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stop_activity_span(Layers(spark, folder).rail_counts)


def estimated_hourly_validations(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return analytics.estimated_hourly_validations(layers.rail_counts, layers.rail_profile)


def peak_hour_band(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return analytics.peak_hour_band(layers.rail_profile, layers.surface_profile)


def kpi_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return analytics.kpi_hierarchy_rollup(layers.fact_daily, layers.stops, layers.stop_areas)


def orphan_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return analytics.orphan_keys_report(layers.fact_daily, layers.stops, layers.interchanges, layers.line_groups)


def zdc_granularity_match(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return analytics.zdc_granularity_match(layers.rail_counts, layers.stops, layers.interchanges)


def hierarchy_resolution(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hierarchy.hierarchy_resolution(layers.operator_stops, layers.stops, layers.stop_areas, layers.interchanges)


def hierarchy_integrity(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hierarchy.hierarchy_integrity(layers.operator_stops, layers.stops, layers.stop_areas, layers.interchanges)


def label_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    layers = Layers(spark, folder)
    return hierarchy.label_mismatch_report(layers.rail_counts, layers.points)


def stop_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    per_snapshot = register.latest_version(Layers(spark, folder).table("stop_snapshots"), register.STOP, per_snapshot=True)
    return history.validity_ranges(per_snapshot, "id", history.STOP_TRACKED)


def line_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    per_snapshot = register.conform_lines(Layers(spark, folder).table("line_snapshots"), per_snapshot=True)
    return history.validity_ranges(per_snapshot, "id", history.LINE_TRACKED)


def register_change_log(spark: SparkSession, folder: str) -> DataFrame:
    per_snapshot = register.latest_version(Layers(spark, folder).table("stop_snapshots"), register.STOP, per_snapshot=True)
    return history.snapshot_changes(per_snapshot, "id", history.STOP_TRACKED)


def approx_distinct_keys_monthly(spark: SparkSession, folder: str) -> DataFrame:
    from transitlake.operators import approx

    return approx.approx_distinct_keys_monthly(Layers(spark, folder).fact_daily)


def approx_daily_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    from transitlake.operators import approx

    return approx.approx_daily_total_quantiles(Layers(spark, folder).fact_daily)


def approx_top_line_groups(spark: SparkSession, folder: str) -> DataFrame:
    from transitlake.operators import approx

    return approx.approx_top_line_groups(Layers(spark, folder).fact_daily)


def cluster_hourly_profiles(spark: SparkSession, folder: str) -> DataFrame:
    from transitlake.operators import cluster

    layers = Layers(spark, folder)
    return cluster.kmeans(cluster.profile_vectors(layers.rail_profile, layers.surface_profile))


def deduplicate_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed rail counts with lines repeated within one file counted once (file_id kept)."""
    layers = Layers(spark, folder)
    distinct_raw = feeds.with_file_lineage(dealt_by_value(layers.raw(V.NB_FER)).distinct(), layers.landed)
    out = feeds.conform_rail_counts(distinct_raw, carry=("file_id",))
    return out.select("file_id", *feeds.RAIL_COUNT_COLUMNS)


def impute_suppressed_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated values of suppressed counts from similar keys, fares and day classes."""
    from transitlake.operators import impute

    return impute.impute_suppressed_counts(impute.stored_fact(Layers(spark, folder).fact_daily))


def forecast_daily_validations(spark: SparkSession, folder: str) -> DataFrame:
    """Next quarter's daily validations per rail stop key and line group."""
    from transitlake.operators import forecast

    return forecast.forecast_daily_validations(Layers(spark, folder).fact_daily)


def _day_types(layers: Layers, days: DataFrame) -> DataFrame:
    """Day type of each ``day`` under the holiday calendar of the folder."""
    periods = layers.table("calendar_periods")
    school = dims.holiday_periods(periods, V.SCHOOL_HOLIDAY, V.SCHOOL_ZONE)
    return dims.day_type_calendar(days, school, dims.days_off(periods))


def day_type_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Day type of every day the ridership feeds cover, from the supplied holiday calendar."""
    layers = Layers(spark, folder)
    return _day_types(layers, dims.calendar_between(layers.fact_daily.select("day")))


def service_vs_ridership(spark: SparkSession, folder: str) -> DataFrame:
    """Surface validations per line and period against the trips and service days of the line."""
    layers = Layers(spark, folder)
    timetable = layers.table("scheduled_trips")
    days = service.days_of_periods(timetable)
    trips = service.trips_run(timetable, days.join(_day_types(layers, days).select("day", "day_type"), "day"))
    return service.service_vs_ridership(layers.surface_counts, layers.table("line_snapshots"), trips)


def hourly_crowding_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated passengers per scheduled trip, for each hour of each bus and tram line."""
    layers = Layers(spark, folder)
    day_types = _day_types(layers, dims.calendar_between(layers.surface_counts.select("day")))
    return service.hourly_crowding_by_line(layers.surface_counts, layers.surface_profile, layers.table("scheduled_trips"), day_types)


def weekday_profile_by_stop(spark: SparkSession, folder: str, last_day: str | None = None) -> DataFrame:
    """Mean validations per weekday and rail stop key over the 364 days up to ``last_day``."""
    return analytics.weekday_profile_by_stop(Layers(spark, folder).rail_counts, last_day)


def town_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rail ridership of each town and year: total, change, share of the region and busiest stop."""
    layers = Layers(spark, folder)
    return analytics.town_yearly_report(layers.rail_counts, layers.points)


def rejected_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files the ridership load refuses, with the reason."""
    from transitlake.plans.loads import rejected_files

    return rejected_files(Layers(spark, folder).landed)


def kpi_stop_area_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rail validations per stop area, from stop-level keys and the register hierarchy."""
    layers = Layers(spark, folder)
    return analytics.kpi_stop_area_monthly(layers.fact_daily, layers.stops, layers.stop_areas)


def suppression_rate_by_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Share of withheld counts per stop key and fare category."""
    return analytics.suppression_rate_by_stop(Layers(spark, folder).rail_counts)


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Data files found directly in ``folder``: path, name, size and modification time."""
    from transitlake.sources.files import landing_manifest as listing

    return listing(spark, folder)


def imputed_monthly_by_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly validations per mode with suppressed counts replaced by their estimates."""
    from transitlake.operators import impute

    fact = impute.stored_fact(Layers(spark, folder).fact_daily)
    return impute.imputed_monthly_by_mode(fact, impute.impute_suppressed_counts(fact))


def kpi_interchange_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly rail validations per interchange, from stop-level and interchange-level keys kept apart."""
    layers = Layers(spark, folder)
    return analytics.kpi_interchange_monthly(layers.fact_daily, layers.stops, layers.stop_areas, layers.interchanges)


def nearest_interchange_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each stop's interchange in the register beside the nearest one on the map."""
    layers = Layers(spark, folder)
    return proximity.nearest_interchange_audit(layers.stops, layers.stop_areas, layers.interchanges)


def orphan_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Stops and interchanges whose name is used for a rail key that the register lacks."""
    layers = Layers(spark, folder)
    no_groups = spark.createDataFrame([], "line_group_id string")
    rail = layers.rail_counts.withColumn("line_group_id", F.lit(None).cast("string"))
    orphans = analytics.orphan_keys_report(rail, layers.stops, layers.interchanges, no_groups)
    return hierarchy.orphan_key_candidates(layers.rail_counts, orphans, layers.points)
