"""DuckDB SQL stating the expected result of jobs, used to test them.

Each statement lives in its own .sql file beside this module, named for what
it computes, and reads the landing tables registered as views by name.  A
statement may include another with ``{{name}}``, which expands to the named
statement in parentheses.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent
INCLUDE = re.compile(r"\{\{(\w+)\}\}")

# Job name -> file of the statement stating its result.
STATEMENTS: dict[str, str] = {
    "classify_landed_files": "landed_file_classes",
    "conform_rail_counts": "rail_counts_conformed",
    "conform_surface_counts": "surface_counts_conformed",
    "conform_rail_profile": "rail_profile_conformed",
    "conform_surface_profile": "surface_profile_conformed",
    "fact_daily_validations": "daily_validations_fact",
    "fact_hourly_profile": "hourly_profile_fact",
    "kpi_monthly_by_mode": "monthly_validations_by_mode",
    "stream_monthly_kpi": "monthly_validations_by_mode",
    "kpi_hourly_profile": "mean_hourly_share",
    "kpi_monthly_by_fare": "monthly_validations_by_fare",
    "suppressed_bounds_monthly": "monthly_validation_bounds",
    "kpi_monthly_by_operator": "monthly_validations_by_operator",
    "conform_operator_stops": "operator_stops_latest",
    "conform_stops": "stops_latest",
    "upsert_register_latest": "stops_latest",
    "stream_register_latest": "stops_latest",
    "conform_stop_areas": "stop_areas_latest",
    "conform_interchanges": "interchanges_latest",
    "conform_lines": "lines_preferred",
    "dim_operator": "operators_latest",
    "dim_line_group": "line_groups_represented",
    "dim_stop_or_interchange": "stop_or_interchange_points",
    "rail_validations_with_stop": "rail_validations_at_points",
    "kpi_rail_stop_totals": "rail_stop_totals",
    "top_rail_stops": "rail_stop_ranking",
    "kpi_line_group_monthly": "line_group_monthly_validations",
    "audit_freshness": "snapshot_freshness",
    "audit_null_keys": "null_join_keys",
    "audit_period_coverage": "period_coverage",
    "ingest_landed_files": "rows_per_loaded_file",
    "stream_landed_files": "rows_per_loaded_file",
    "rerun_after_stop": "rows_per_feed",
    "unknown_fare_labels": "fare_label_inventory",
    "late_delivery_report": "delivery_timeliness",
    "reconcile_layer_totals": "layer_reconciliation",
    "stop_activity_span": "stop_key_activity",
    "fare_mix_by_stop": "fare_shares_by_stop",
    "top_stops_per_month": "busiest_stops_per_month",
    "rolling_7day_validations": "trailing_week_validations",
    "detect_ridership_anomalies": "deviating_stop_days",
    "kpi_yearly_change_by_stop": "yearly_stop_change",
    "kpi_weekday_weekend": "weekday_weekend_averages",
    "estimated_hourly_validations": "hourly_estimates",
    "peak_hour_band": "peak_bands",
    "hierarchy_resolution": "quay_hierarchy",
    "hierarchy_integrity": "broken_parent_links",
    "orphan_keys_report": "orphan_ridership_keys",
    "zdc_granularity_match": "key_granularity_matches",
    "kpi_hierarchy_rollup": "hierarchy_rollup",
    "grain_conflicts": "conflicting_grain_rows",
    "duplicate_rows_report": "repeated_rows_per_file",
    "validate_count_rows": "failed_count_rows",
    "deduplicate_repeated_rows": "distinct_rail_counts_conformed",
    "backfill_period": "latest_period_rail_counts",
    "ingest_register_snapshots": "appended_snapshots",
    "refresh_ridership": "ridership_refresh_counts",
    "refresh_register": "register_refresh_counts",
    "approx_top_line_groups": "heavy_line_groups",
    "reload_corrected_file": "current_delivery_rows",
    "stop_history_scd2": "stop_validity_ranges",
    "register_change_log": "stop_changes_between_snapshots",
    "line_history_scd2": "line_validity_ranges",
    "rejected_landed_files": "refused_landed_files",
    "kpi_stop_area_monthly": "stop_area_monthly_validations",
    "suppression_rate_by_stop": "withheld_share_by_stop",
    "schema_drift_report": "filled_columns_by_period",
    "label_mismatch_report": "stop_label_agreement",
    "kpi_interchange_monthly": "interchange_monthly_validations",
}


def sql_text(name: str) -> str:
    """The statement in ``sql/<name>.sql`` with its includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return INCLUDE.sub(lambda m: "(" + sql_text(m.group(1)) + ")", text)


def oracle_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL of its expected result."""
    return {job: sql_text(stmt) for job, stmt in STATEMENTS.items()}
