"""Load jobs keep their promises across reruns, stops and re-deliveries."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from transitlake import values as V
from transitlake.operators.joins import lookup_join
from transitlake.operators.manifest import accepted_files
from transitlake.plans import loads, named, ridership
from transitlake.plans.inputs import REGISTER_TABLES, Layers


def feed_totals(store):
    return {feed: (store.read(feed).count() if store.read(feed) is not None else 0) for feed in V.FEEDS}


def accepted_totals(layers):
    return {feed: layers.raw_with_lineage(feed).count() for feed in V.FEEDS}


def test_second_ingest_loads_nothing(spark, sf0001, scratch):
    first = loads.ingest_landed_files(spark, sf0001, scratch).collect()
    assert first and all(r.rows > 0 for r in first)
    assert loads.ingest_landed_files(spark, sf0001, scratch).count() == 0
    assert feed_totals(loads.feed_store(spark, scratch)) == accepted_totals(Layers(spark, sf0001))


def test_restart_after_stop_inside_a_write(spark, sf0001, scratch):
    layers = Layers(spark, sf0001)
    tables = {f: layers.raw(f) for f in V.FEEDS}
    store = loads.feed_store(spark, scratch)
    run_id = store.new_run_id()
    pending = accepted_files(layers.landed)
    store.stage(V.NB_FER, lookup_join(tables[V.NB_FER], pending, "file_id"), run_id)
    cut = lookup_join(tables[V.NB_SURFACE], pending, "file_id").limit(10)
    cut.write.mode("overwrite").parquet(store.run_path(V.NB_SURFACE, run_id))
    assert feed_totals(store) == {feed: 0 for feed in V.FEEDS}
    loads.load_landed_files(store, layers.landed, tables)
    assert feed_totals(store) == accepted_totals(layers)


def test_restart_keeps_committed_feeds(spark, sf0001, scratch):
    layers = Layers(spark, sf0001)
    tables = {f: layers.raw(f) for f in V.FEEDS}
    store = loads.feed_store(spark, scratch)
    pending = accepted_files(layers.landed)
    store.append({V.NB_FER: lookup_join(tables[V.NB_FER], pending, "file_id")}, run_id="first-nb_fer")
    committed = feed_totals(store)
    assert committed[V.NB_FER] == accepted_totals(layers)[V.NB_FER] and committed[V.NB_SURFACE] == 0
    report = loads.load_landed_files(store, layers.landed, tables)
    assert report.where(F.col("feed") == V.NB_FER).count() == 0
    assert feed_totals(store) == accepted_totals(layers)
    assert loads.load_landed_files(store, layers.landed, tables).count() == 0


def test_redelivered_file_replaces_older_rows(spark, scratch):
    # two deliveries of one file name, made up for the test
    landed = spark.createDataFrame(
        [(1, "2020_S1_NB_FER.txt", "a", 10, dt.datetime(2020, 7, 1), b"JOUR"),
         (2, "2020_S1_NB_FER.txt", "b", 10, dt.datetime(2020, 9, 1), b"JOUR"),
         (3, "2020_S2_NB_FER.txt", "a", 10, dt.datetime(2021, 1, 5), b"JOUR")],
        "file_id long, file_name string, folder string, size_bytes long, modified_at timestamp_ntz, head binary",
    )
    rail = spark.createDataFrame(
        [(1, "01/02/2020", "100"), (1, "02/02/2020", "100"), (2, "01/02/2020", "120"), (3, "01/08/2020", "7")],
        "file_id long, jour string, nb_vald string",
    )
    empty = spark.createDataFrame([], "file_id long, jour string, nb_vald string")
    tables = {V.NB_FER: rail, V.NB_SURFACE: empty, V.PROFIL_FER: empty, V.PROFIL_SURFACE: empty}
    store = loads.feed_store(spark, scratch)
    loads.load_landed_files(store, landed, tables)
    assert store.read(V.NB_FER).count() == 4
    report = {r.source_file: (r.feed, r.file_id, r.rows) for r in loads.reload_current_deliveries(store, landed, tables).collect()}
    assert report == {"2020_S1_NB_FER.txt": ("NB_FER", 2, 1), "2020_S2_NB_FER.txt": ("NB_FER", 3, 1)}
    kept = sorted((r.file_id, r.nb_vald) for r in store.read(V.NB_FER).collect())
    assert kept == [(2, "120"), (3, "7")]


def test_backfill_rewrites_one_partition_only(spark, sf0001, scratch):
    before = loads.backfill_period(spark, sf0001, "2015S1", root=scratch).count()
    base = loads.TableCatalog(spark, scratch).path(loads.RAIL_COUNTS_PATH)
    stamps = {p: os.path.getmtime(os.path.join(base, p)) for p in os.listdir(base) if p.startswith("period_label=")}
    target = "period_label=2015S1"
    others = {p: t for p, t in stamps.items() if p != target}
    assert others and target in stamps
    files_before = {p: sorted(os.listdir(os.path.join(base, p))) for p in others}
    after = loads.backfill_period(spark, sf0001, "2015S1", root=scratch)
    assert after.count() == before == ridership.conform_rail_counts(spark, sf0001).where("period_label = '2015S1'").count()
    assert {p: sorted(os.listdir(os.path.join(base, p))) for p in others} == files_before
    assert loads.backfill_period(spark, sf0001, "1999S1", root=scratch).count() == 0
    assert {p: sorted(os.listdir(os.path.join(base, p))) for p in others} == files_before


def test_register_snapshots_load_once(spark, sf0001, scratch):
    first = loads.ingest_register_snapshots(spark, sf0001, scratch)
    layers = Layers(spark, sf0001)
    expected = sum(layers.table(t).select("ingested_at").distinct().count() for t in REGISTER_TABLES)
    assert first.count() == expected
    assert loads.ingest_register_snapshots(spark, sf0001, scratch).count() == 0


def test_strict_load_refuses_unloadable_files(spark, sf0001, scratch):
    import pytest

    layers = Layers(spark, sf0001)
    if layers.classified.where("NOT accepted").count() == 0:
        pytest.skip("every landed file is loadable in this sample")
    store = loads.feed_store(spark, scratch)
    with pytest.raises(loads.RejectedFiles):
        loads.load_landed_files(store, layers.landed, {f: layers.raw(f) for f in V.FEEDS}, strict=True)
    assert feed_totals(store) == {feed: 0 for feed in V.FEEDS}


def test_null_key_audit_can_fail(spark, sf0001):
    import pytest

    from transitlake.operators import reports as report_ops

    layers = Layers(spark, sf0001)
    tables = {"rail_counts": (layers.rail_counts, "point_id")}
    if layers.rail_counts.where("point_id IS NULL").count() == 0:
        pytest.skip("no NULL key in this sample")
    with pytest.raises(report_ops.NullKeysFound):
        report_ops.audit_null_keys(tables, fail=True)
