"""Register reduction rules on rows built here (ids, names and towns are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transitlake.operators import dims, kpis, register

T1 = dt.datetime(2026, 1, 5, 5, 0)
T2 = dt.datetime(2026, 1, 6, 5, 0)
T3 = dt.datetime(2026, 1, 7, 5, 0)

STOP_SCHEMA = (
    "arrid string, arrversion string, arrcreated timestamp_ntz, arrchanged timestamp_ntz, arrname string, arrtype string, "
    "arrxepsg2154 int, arryepsg2154 int, arrtown string, arrpostalregion string, arraccessibility string, "
    "arrfarezone string, zdaid string, arrgeopoint binary, source_file string, ingested_at timestamp_ntz"
)


def stop(arrid, version, changed, name, ingested, town="Town A"):
    return (arrid, version, None, changed, name, "bus", 1, 2, town, "75001", None, "1", "Z1", b"\x01", "arrets.parquet", ingested)


def test_version_ten_beats_nine_and_junk_is_null(spark):
    rows = [stop("A", "9", T1, "nine", T2), stop("A", "10", T1, "ten", T1), stop("A", "x", T3, "junk", T3)]
    out = register.conform_stops(spark.createDataFrame(rows, STOP_SCHEMA)).collect()
    assert [(r.id, r.version, r.name) for r in out] == [("A", 10, "ten")]


def test_ties_break_on_change_time_then_ingestion_then_output(spark):
    rows = [
        stop("B", "3", T1, "older change", T3), stop("B", "3", T2, "newer change", T1),
        stop("C", "3", None, "late load", T3), stop("C", "3", None, "early load", T1),
        stop("D", "3", T1, "zz", T1), stop("D", "3", T1, "aa", T1),
    ]
    out = {r.id: r.name for r in register.conform_stops(spark.createDataFrame(rows, STOP_SCHEMA)).collect()}
    assert out == {"B": "newer change", "C": "late load", "D": "aa"}


def test_null_keys_form_one_group_and_missing_keys_survive(spark):
    rows = [stop(None, "1", T1, "n1", T1), stop(None, "2", T1, "n2", T2), stop("E", "1", T1, "only first", T1),
            stop("F", "1", T1, "later", T2)]
    out = {r.id: r.name for r in register.conform_stops(spark.createDataFrame(rows, STOP_SCHEMA)).collect()}
    assert out == {None: "n2", "E": "only first", "F": "later"}


def test_repartitioning_does_not_change_the_result(spark, sf001):
    from transitlake.sources import read_table

    snaps = read_table(spark, sf001, "stop_snapshots")
    a = register.conform_stops(snaps)
    b = register.conform_stops(snaps.repartition(7, "arrname"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == a.select("id").distinct().count()


LINE_SCHEMA = (
    "id_line string, name_line string, shortname_line string, transportmode string, transportsubmode string, "
    "type string, operatorref string, operatorname string, networkname string, colourweb_hexa string, "
    "id_groupoflines string, shortname_groupoflines string, valid_fromdate date, valid_todate date, status string, "
    "privatecode string, source_file string, ingested_at timestamp_ntz"
)


def line(id_line, status, ingested, group="G1", name="L"):
    return (id_line, name, "s", "bus", None, None, "OP1 ", "Op", "Net", None, group, None, None, None, status, None,
            "lignes.parquet", ingested)


def test_older_active_beats_newer_inactive(spark):
    rows = [line("L1", "active", T1, name="old"), line("L1", "Active ", T3, name="padded"), line("L1", "INACTIVE", T2)]
    out = register.conform_lines(spark.createDataFrame(rows, LINE_SCHEMA)).collect()
    assert [(r.name, r.status, r.operator_id) for r in out] == [("old", "ACTIVE", "OP1")]


def test_line_group_takes_smallest_line_and_drops_null_group(spark):
    rows = [line("L2", "active", T1, name="two"), line("L10", "active", T1, name="ten"), line("L3", "active", T1, group=None)]
    lines = register.conform_lines(spark.createDataFrame(rows, LINE_SCHEMA))
    out = dims.dim_line_group(lines).collect()
    assert [(r.line_group_id, r.example_line_id, r.name) for r in out] == [("G1", "L10", "ten")]


def test_padded_operator_ids_merge(spark):
    rows = [(" OP1", "Old name", "T", None, None, None, None, "f", T1), ("OP1 ", "New name", "T", None, None, None, None, "f", T2)]
    df = spark.createDataFrame(rows, "operatorref string, operatorname string, town string, postcode string, phone string, "
                                     "url string, email string, source_file string, ingested_at timestamp_ntz")
    assert [(r.id, r.name) for r in register.dim_operator(df).collect()] == [("OP1", "New name")]


def test_id_at_both_granularities_matches_twice(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "7", "ARRET", None, "NAVIGO", 10, False, "FER"),
         (dt.date(2024, 1, 1), "8", "INCONNU_2025", None, "NAVIGO", 5, False, "FER")],
        "day date, point_id string, key_origin string, line_group_id string, fare_category string, validations bigint, "
        "is_suppressed boolean, network_mode string",
    )
    points = spark.createDataFrame(
        [("7", "Stop", "T", None, None, None, 1.0, 2.0, "ARRET"), ("7", "Hub", "T", None, None, None, 1.0, 2.0, "ZDC_A_CONFIRMER"),
         ("8", "Other", "T", None, None, None, 1.0, 2.0, "ARRET")],
        "id string, name string, town string, town_code string, mode string, fare_zone string, x_lambert93 double, "
        "y_lambert93 double, granularity string",
    )
    joined = kpis.rail_validations_with_stop(fact, points)
    assert sorted(r.granularity for r in joined.collect()) == ["ARRET", "ZDC_A_CONFIRMER"]
    ranked = kpis.top_rail_stops(kpis.kpi_rail_stop_totals(joined)).collect()
    assert [(r.position, r.name) for r in ranked] == [(1, "Hub"), (2, "Stop")]


def test_global_positions_are_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("total_validations"), F.col("id").cast("string").alias("name"),
                                     F.lit("t").alias("town"), F.lit("ARRET").alias("granularity"))
    ranked = kpis.top_rail_stops(df.repartition(9)).collect()
    assert [r.position for r in ranked] == list(range(1, 5001))
    totals = [r.total_validations for r in ranked]
    assert totals == sorted(totals, reverse=True)
    top = kpis.top_rail_stops(df, k=3).collect()
    assert [r.name for r in top] == [r.name for r in ranked[:3]]


def test_granularity_match_option_matches_once(spark):
    fact = spark.createDataFrame(
        [(dt.date(2024, 1, 1), "7", "ARRET", None, "NAVIGO", 10, False, "FER")],
        "day date, point_id string, key_origin string, line_group_id string, fare_category string, validations bigint, "
        "is_suppressed boolean, network_mode string",
    )
    points = spark.createDataFrame(
        [("7", "Stop", "T", None, None, None, 1.0, 2.0, "ARRET"), ("7", "Hub", "T", None, None, None, 1.0, 2.0, "ZDC_A_CONFIRMER")],
        "id string, name string, town string, town_code string, mode string, fare_zone string, x_lambert93 double, "
        "y_lambert93 double, granularity string",
    )
    out = kpis.rail_validations_with_stop(fact, points, match_granularity=True).collect()
    assert [(r.granularity, r.name) for r in out] == [("ARRET", "Stop")]


def test_text_version_order_is_available(spark):
    rows = [stop("A", "9", T1, "nine", T1), stop("A", "10", T1, "ten", T1)]
    snaps = spark.createDataFrame(rows, STOP_SCHEMA)
    assert [r.name for r in register.latest_version(snaps, register.STOP, version_as_text=True).collect()] == ["nine"]
    assert [r.name for r in register.latest_version(snaps, register.STOP).collect()] == ["ten"]
