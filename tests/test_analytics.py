"""Analytics without a SQL statement, tested against brute force or known answers.

Rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.operators import approx, cluster, dims, forecast, history, impute
from transitlake.operators.hierarchy import label_mismatch_report
from transitlake.plans import reports, ridership
from transitlake.plans.inputs import Layers

FACT_SCHEMA = (
    "day date, point_id string, key_origin string, line_group_id string, fare_category string, validations bigint, "
    "is_suppressed boolean, network_mode string"
)


def brute_kmeans(keys, vectors, k_max=8, rounds=100):
    order = sorted(range(len(keys)), key=lambda i: keys[i])
    k = min(k_max, len(keys))
    cents = [vectors[i].copy() for i in order[:k]]
    prev = None
    assign = None
    used = cents
    for _ in range(rounds):
        used = [c.copy() for c in cents]
        assign = [min(range(k), key=lambda j: (np.linalg.norm(v - used[j]), j)) for v in vectors]
        if assign == prev:
            break
        prev = assign
        for j in range(k):
            members = [vectors[i] for i in range(len(vectors)) if assign[i] == j]
            if members:
                cents[j] = np.mean(members, axis=0)
    return assign, cents


def test_kmeans_matches_brute_force(spark, sf001):
    layers = Layers(spark, sf001)
    vectors = cluster.profile_vectors(layers.rail_profile, layers.surface_profile)
    rows = vectors.collect()
    keys = [(r.network_mode, r.key) for r in rows]
    vecs = [np.array(r.vector, dtype=float) for r in rows]
    assign, cents = brute_kmeans(keys, vecs)
    got = {(r.network_mode, r.key): (r.cluster, r.distance) for r in cluster.kmeans(vectors).collect()}
    for key, a, v in zip(keys, assign, vecs):
        assert got[key][0] == a
        assert math.isclose(got[key][1], float(np.linalg.norm(v - cents[a])), rel_tol=1e-6, abs_tol=1e-9)


def test_kmeans_with_fewer_vectors_than_clusters(spark):
    df = spark.createDataFrame([("FER", "a", [0.0] * 24), ("FER", "b", [1.0] * 24)], "network_mode string, key string, vector array<double>")
    out = sorted((r.key, r.cluster, r.distance) for r in cluster.kmeans(df).collect())
    assert out == [("a", 0, 0.0), ("b", 1, 0.0)]


def test_approx_distinct_within_five_percent(spark, sf001):
    fact = Layers(spark, sf001).fact_daily
    got = {(r.month, r.network_mode): r.approx_keys for r in approx.approx_distinct_keys_monthly(fact).collect()}
    key = F.when(F.col("network_mode") == "FER", F.col("point_id")).otherwise(F.col("line_group_id"))
    exact = (fact.select("network_mode", F.trunc("day", "month").alias("month"), key.alias("key"))
             .where("month IS NOT NULL AND key IS NOT NULL").groupBy("month", "network_mode")
             .agg(F.countDistinct("key").alias("n")).collect())
    assert len(exact) == len(got)
    for r in exact:
        assert abs(got[(r.month, r.network_mode)] - r.n) <= 0.05 * r.n


def test_quantiles_rank_within_one_percent(spark, sf001):
    fact = Layers(spark, sf001).fact_daily
    daily = forecast.daily_key_totals(fact).withColumn("year", F.year("day")).collect()
    groups = {}
    for r in daily:
        groups.setdefault((r.year, r.network_mode), []).append(r.total)
    out = approx.approx_daily_total_quantiles(fact).collect()
    assert len(out) == len(groups)
    for r in out:
        values = sorted(groups[(r.year, r.network_mode)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_imputation_recovers_censored_poisson_mean(spark):
    rng = np.random.default_rng(7)
    rows = []
    start = dt.date(2024, 1, 1)
    truth = {}
    for key, rate in (("low", 3.0), ("mid", 8.0)):
        for i in range(2000):
            x = int(rng.poisson(rate))
            day = start + dt.timedelta(days=i % 365)
            rows.append((day, key, "ARRET", None, "NAVIGO", None if x < 5 else x, x < 5, "FER"))
        below = [x for x in rng.poisson(rate, 200000) if x < 5]
        truth[key] = float(np.mean(below))
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    out = impute.impute_suppressed_counts(fact).groupBy("key").agg(F.avg("estimated_validations").alias("e")).collect()
    for r in out:
        assert abs(r.e - truth[r.key]) < 0.15, (r.key, r.e, truth[r.key])
    assert impute.impute_suppressed_counts(fact).count() == sum(1 for r in rows if r[6])


def test_forecast_beats_a_flat_mean_on_a_held_out_quarter(spark):
    rows = []
    day = dt.date(2022, 1, 1)
    weekly = [0.4, 1.2, 1.1, 1.0, 1.0, 1.1, 0.6]
    rng = random.Random(3)
    while day < dt.date(2024, 4, 1):
        level = 1000 * (1 + 0.1 * (day.year - 2022))
        value = int(level * weekly[day.weekday()] * (1 + rng.uniform(-0.05, 0.05)))
        rows.append((day, "S1", "ARRET", None, "NAVIGO", value, False, "FER"))
        day += dt.timedelta(days=1)
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    horizon = dt.date(2024, 1, 1)
    pred = {r.day: r.forecast_validations for r in forecast.forecast_daily_validations(fact, horizon).collect()}
    actual = {r[0]: r[5] for r in rows if r[0] >= horizon}
    assert set(pred) == set(actual)
    history_mean = np.mean([r[5] for r in rows if r[0] < horizon])
    err = np.mean([abs(pred[d] - actual[d]) / actual[d] for d in actual])
    flat = np.mean([abs(history_mean - actual[d]) / actual[d] for d in actual])
    assert err < 0.1 and err < flat / 2


def test_day_types_follow_public_holidays(spark):
    days = spark.createDataFrame([(dt.date(2024, m, d),) for m, d in [(1, 1), (4, 1), (5, 9), (5, 20), (5, 21), (6, 1), (6, 2),
                                                                       (7, 15), (12, 25)]], "day date")
    school = spark.createDataFrame([(dt.date(2024, 7, 6), dt.date(2024, 9, 1))], "start date, end date")
    got = {r.day: r.day_type for r in dims.day_type_calendar(days, school).collect()}
    assert got == {
        dt.date(2024, 1, 1): "DIJFP", dt.date(2024, 4, 1): "DIJFP", dt.date(2024, 5, 9): "DIJFP",
        dt.date(2024, 5, 20): "DIJFP", dt.date(2024, 5, 21): "JOHV", dt.date(2024, 6, 1): "SAHV",
        dt.date(2024, 6, 2): "DIJFP", dt.date(2024, 7, 15): "JOVS", dt.date(2024, 12, 25): "DIJFP",
    }


def test_label_comparison_ignores_case_accents_and_spacing(spark):
    rail = spark.createDataFrame(
        [("1", "ARRET", "Gare  de l'Est ", ), ("1", "ARRET", "GARE DE L'EST"), ("2", "ZDC_A_CONFIRMER", "Châtelet")],
        "point_id string, key_origin string, stop_label string",
    )
    points = spark.createDataFrame(
        [("1", "Gare de l’Est", "ARRET"), ("2", "Chatelet", "ZDC_A_CONFIRMER"), ("1", "Gare de l'Est", "ZDC_A_CONFIRMER")],
        "id string, name string, granularity string",
    )
    got = {(r.point_id, r.granularity, r.stop_label): r.same_name for r in label_mismatch_report(rail, points).collect()}
    assert got[("2", "ZDC_A_CONFIRMER", "Châtelet")] is True
    assert got[("1", "ZDC_A_CONFIRMER", "GARE DE L'EST")] is True
    assert got[("1", "ARRET", "GARE DE L'EST")] is False


def test_validity_ranges_close_on_absence_and_change(spark):
    t = [dt.datetime(2026, 1, d, 5) for d in (5, 6, 7, 8)]
    rows = [("A", 1, t[0]), ("A", 1, t[1]), ("A", 2, t[2]), ("B", 1, t[0]), ("B", 1, t[2]), ("B", 1, t[3])]
    per_snapshot = spark.createDataFrame(rows, "id string, version int, ingested_at timestamp_ntz")
    got = sorted((r.id, r.version, r.effective_from, r.effective_to, r.is_current)
                 for r in history.validity_ranges(per_snapshot, "id", ["version"]).collect())
    assert got == [
        ("A", 1, t[0], t[2], False), ("A", 2, t[2], t[3], False),
        ("B", 1, t[0], t[1], False), ("B", 1, t[2], None, True),
    ]
    changes = sorted((r.ingested_at, r.id, r.change) for r in history.snapshot_changes(per_snapshot, "id", ["version"]).collect())
    assert changes == [(t[1], "B", "removed"), (t[2], "A", "changed"), (t[2], "B", "added"), (t[3], "A", "removed")]


def test_schema_drift_counts_filled_cells(spark, sf001):
    out = reports.schema_drift_report(spark, sf001)
    layers = Layers(spark, sf001)
    raw = layers.raw_with_lineage(V.NB_FER)
    for r in out.where("feed = 'NB_FER' AND column_name = 'ida'").collect():
        part = raw.where(F.col("period_label") == r.period_label)
        assert r.rows == part.count()
        assert r.filled_rows == part.where(F.col("ida").isNotNull() & (F.trim("ida") != "")).count()
    assert out.select("column_name").distinct().count() == len(set(layers.raw(V.NB_FER).columns + layers.raw(V.PROFIL_SURFACE).columns
                                                                  + layers.raw(V.NB_SURFACE).columns + layers.raw(V.PROFIL_FER).columns) - {"file_id"})


def test_service_days_respect_validity(spark, sf001):
    out = reports.service_vs_ridership(spark, sf001)
    assert out.where("service_days < 0 OR service_days > 184").count() == 0
    assert out.where("line_id IS NULL AND service_days IS NOT NULL").count() == 0
    total = out.agg(F.sum("total_validations")).first()[0]
    direct = ridership.conform_surface_counts(spark, sf001).where("line_code IS NOT NULL").agg(
        F.sum(F.coalesce("validations", F.lit(0)))).first()[0]
    assert total == direct


def test_forecast_follows_growth_beyond_double(spark):
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(730)]
    rows = [(d, "grown", "ARRET", None, "NAVIGO", 400 if d.year == 2023 else 100, False, "FER") for d in days]
    rows += [(d, "half", "ARRET", None, "NAVIGO", 1000, False, "FER") for d in days if d.year == 2023 or d.month > 6]
    out = forecast.forecast_daily_validations(spark.createDataFrame(rows, FACT_SCHEMA), dt.date(2024, 1, 1))
    mean = {r.key: r.f for r in out.groupBy("key").agg(F.avg("forecast_validations").alias("f")).collect()}
    assert 1500 < mean["grown"] < 1650  # four times the same quarter, as the year before
    assert 990 < mean["half"] < 1010  # half a year of missing days is no growth


def test_suppressed_rows_without_key_fare_or_day_are_estimated(spark):
    day = dt.date(2024, 1, 2)
    rows = [(day, "a", "ARRET", None, "NAVIGO", 6, False, "FER")] * 8
    rows += [(d, key, "ARRET", None, fare, None, True, "FER") for d in (day, None) for key in ("a", None) for fare in ("NAVIGO", None)]
    fact = spark.createDataFrame(rows, FACT_SCHEMA)
    estimates = impute.impute_suppressed_counts(fact)
    found = estimates.collect()
    assert len(found) == 8 and all(0 < r.estimated_validations < 5 for r in found)
    assert {r.estimated_from for r in found if r.day and r.key is None} == {"mode_fare_dayclass", "mode_dayclass"}
    months = impute.imputed_monthly_by_mode(fact, estimates).collect()
    assert {r.month: (r.suppressed_rows, r.estimated_rows) for r in months} == {dt.date(2024, 1, 1): (4, 4), None: (4, 4)}


def test_imputed_monthly_totals_add_estimates_to_the_lower_bound(spark, sf001):
    fact = Layers(spark, sf001).fact_daily
    estimates = impute.impute_suppressed_counts(fact)
    out = impute.imputed_monthly_by_mode(fact, estimates).collect()
    published = {(r.month, r.network_mode): r.total_validations for r in ridership.kpi_monthly_by_mode(spark, sf001).collect()}
    assert {(r.month, r.network_mode): r.observed_total for r in out} == published
    for r in out:
        assert r.estimated_rows == r.suppressed_rows
        assert r.observed_total <= r.estimated_total <= r.observed_total + 4 * r.suppressed_rows + 1e-6
    assert sum(r.estimated_rows for r in out) == estimates.count()


def test_estimates_read_the_fact_once_beyond_the_group_statistics(spark, scratch, capsys):
    fact = spark.createDataFrame([
        (V.RAIL, dt.date(2024, 1, 2), "1", None, "NAVIGO", 12, False), (V.RAIL, dt.date(2024, 1, 3), "1", None, "NAVIGO", None, True),
    ], "network_mode string, day date, point_id string, line_group_id string, fare_category string, validations long, is_suppressed boolean")
    fact.write.parquet(f"{scratch}/fact")
    out = impute.impute_suppressed_counts(spark.read.parquet(f"{scratch}/fact"))
    out.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "is_suppressed#" in line]
    assert len(scans) == 1
    assert [(r.key, r.estimated_from) for r in out.collect()] == [("1", "mode_fare_dayclass")]


def test_imputed_months_read_the_fact_twice_beyond_the_group_statistics(spark, scratch, capsys):
    day = dt.date(2024, 1, 2)
    rows = [(day, "1", "ARRET", None, "NAVIGO", 12, False, V.RAIL), (day, "1", "ARRET", None, "NAVIGO", None, True, V.RAIL)]
    spark.createDataFrame(rows, FACT_SCHEMA).write.parquet(f"{scratch}/fact")
    fact = spark.read.parquet(f"{scratch}/fact")
    out = impute.imputed_monthly_by_mode(fact, impute.impute_suppressed_counts(fact))
    out.explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line and "is_suppressed#" in line]
    assert len(scans) == 2
    assert [(r.observed_total, r.estimated_rows) for r in out.collect()] == [(12, 1)]


def test_imputed_months_conform_the_raw_feeds_once(spark, scratch, capsys):
    tables = {
        "landed_files": ([(1, "2023_T1_NB_FER.csv", "landing", b"", dt.datetime(2023, 5, 1), 9), (2, "2023_T1_NB_SURFACE.txt", "landing", b"", dt.datetime(2023, 5, 1), 9)],
                         "file_id long, file_name string, folder string, head binary, modified_at timestamp, size_bytes long"),
        "rail_day_counts": ([(1, "02/01/2023", "71", "NAVIGO", "12"), (1, "02/01/2023", "71", "NAVIGO", "12"), (1, None, None, None, "Moins de 5")],
                            "file_id long, jour string, id_zdc string, categorie_titre string, nb_vald string"),
        "surface_day_counts": ([(2, "02/01/2023", "9", "NAVIGO", "7")],
                               f"file_id long, jour string, {V.SURFACE_COUNT_GROUP_ALIASES[0]} string, categorie_titre string, nb_vald string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    out = reports.imputed_monthly_by_mode(spark, scratch)
    out.explain("formatted")
    assert "day_counts" not in capsys.readouterr().out
    months = {(r.month, r.network_mode): (r.observed_total, r.estimated_rows) for r in out.collect()}
    assert months == {(dt.date(2023, 1, 1), V.RAIL): (24, 0), (None, V.RAIL): (0, 1), (dt.date(2023, 1, 1), V.SURFACE): (7, 0)}
