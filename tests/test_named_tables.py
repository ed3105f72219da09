"""Layers read back by name, and views that follow when their table is replaced."""

from __future__ import annotations

import uuid

import pytest

from transitlake import values as V
from transitlake.plans import loads, published, register, ridership
from transitlake.plans.inputs import Layers
from transitlake.sources.named import NamedTables


@pytest.fixture()
def database() -> str:
    return f"layers_{uuid.uuid4().hex[:8]}"


def rows_of(frame):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in frame.collect()), key=str)


def test_every_layer_reads_by_name(spark, sf0001, scratch, database):
    first = rows_of(published.publish_named_layers(spark, sf0001, scratch, database))
    assert len(first) == 30 and len({row[1] for row in first}) == 30
    assert rows_of(published.publish_named_layers(spark, sf0001, scratch, database)) == first
    counts, layers = {name: rows for _, name, _, rows in first}, Layers(spark, sf0001)
    assert counts["stop_snapshots"] == layers.table("stop_snapshots").count()
    assert counts["raw_nb_fer"] == layers.raw_with_lineage(V.NB_FER).count()
    in_force = loads.feed_store(spark, scratch).read(V.NB_FER)
    assert rows_of(spark.table(f"{database}.raw_nb_fer").drop("load")) == rows_of(in_force)
    assert rows_of(spark.table(f"{database}.stops")) == rows_of(register.conform_stops(spark, sf0001))
    for view, job in {
        "kpi_monthly_by_mode": ridership.kpi_monthly_by_mode, "kpi_rail_stop_totals": ridership.kpi_rail_stop_totals,
        "kpi_hourly_profile": ridership.kpi_hourly_profile,
    }.items():
        by_name, expected = spark.table(f"{database}.{view}"), job(spark, sf0001)
        assert by_name.dtypes == expected.dtypes
        assert rows_of(by_name) == rows_of(expected)
        assert spark.catalog.getTable(f"{database}.{view}").tableType == "VIEW"


def test_superseded_rows_are_not_read_by_name(spark, scratch, database):
    store, names = loads.feed_store(spark, scratch), NamedTables(spark, database)
    frame = lambda *rows: spark.createDataFrame(rows, "source_file string, n int")
    names.point_at_loads("raw", store, "feed", frame())
    assert names.read("raw").count() == 0
    store.append({"feed": frame(("a.csv", 1), ("b.csv", 2))})
    names.point_at_loads("raw", store, "feed", frame())
    assert rows_of(names.read("raw").drop("load")) == [("a.csv", 1), ("b.csv", 2)]
    store.append({"feed": frame(("a.csv", 9))}, mode="replace")
    for _ in range(2):
        names.point_at_loads("raw", store, "feed", frame())
        assert rows_of(names.read("raw").drop("load")) == [("a.csv", 9), ("b.csv", 2)]
