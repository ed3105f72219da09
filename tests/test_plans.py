"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import re

from transitlake.plans import loads, register, ridership


def plan_text(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


def test_no_python_on_the_feed_row_path(spark, sf001):
    for df in (ridership.conform_rail_counts(spark, sf001), ridership.kpi_monthly_by_mode(spark, sf001),
               ridership.fact_hourly_profile(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(ridership.kpi_monthly_by_mode(spark, sf001))
    assert "libelle_arret" not in text and "code_stif_ligne" not in text and "categorie_titre" not in text


def test_file_catalogue_is_broadcast(spark, sf001):
    text = plan_text(ridership.conform_rail_counts(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_latest_version_limits_before_the_shuffle(spark, sf001):
    text = plan_text(register.conform_stops(spark, sf001))
    assert "WindowGroupLimit" in text


def test_aggregates_combine_before_the_shuffle(spark, sf001):
    text = plan_text(ridership.kpi_monthly_by_mode(spark, sf001))
    assert "partial_sum" in text
