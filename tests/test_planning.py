"""Service planning jobs on small rows with answers worked out by hand."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from transitlake.operators import analytics, dims, service
from transitlake.streaming.sources import table_stream

D = dt.date


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_day_types_from_supplied_periods(spark):
    periods = spark.createDataFrame([
        (" vacances", "C", "winter", D(2024, 2, 12), D(2024, 2, 17)), ("VACANCES", "A", "winter", D(2024, 2, 19), D(2024, 2, 20)),
        ("FERIE", None, "x", D(2024, 2, 13), D(2024, 2, 13)), ("Ferie ", None, "y", D(2024, 2, 13), D(2024, 2, 13)),
        ("PONT", None, "bridge", D(2024, 2, 14), D(2024, 2, 14)), ("FERIE", None, "reversed", D(2024, 2, 20), D(2024, 2, 16)),
    ], "kind string, zone string, name string, start_date date, end_date date")
    days = spark.createDataFrame([(D(2024, 2, d),) for d in range(12, 20)], "day date")
    out = dims.day_type_calendar(days, dims.holiday_periods(periods, "VACANCES", "C"), dims.days_off(periods))
    assert [r.day_type for r in out.orderBy("day").collect()] == ["JOVS", "DIJFP", "DIJFP", "JOVS", "JOVS", "SAVS", "DIJFP", "JOHV"]
    assert out.where("day = '2024-02-13'").first().holiday_name == "x / y"


def test_trips_run_on_every_day_of_their_type(spark):
    trips = spark.createDataFrame([(" L1", "2015S1", "johv"), ("L1", "2015S1", "JOHV "), ("L1", "2015S1", "SAHV")], "line_code string, period_label string, day_type string")
    days = spark.createDataFrame([("2015S1", D(2015, 1, d), "SAHV" if d == 3 else "JOHV") for d in range(1, 5)], "period_label string, day date, day_type string")
    assert rows(service.trips_run(trips, days)) == [("L1", "2015S1", 2 * 3 + 1)]
    span = service.days_of_periods(trips).agg(F.min("day"), F.max("day"), F.count("*")).first()
    assert tuple(span) == (D(2015, 1, 1), D(2015, 6, 30), 181)


def test_hourly_crowding(spark):
    counts = spark.createDataFrame([
        ("L1", "P", D(2024, 1, 2), 60), ("L1", "P", D(2024, 1, 2), None), ("L1", "P", D(2024, 1, 3), 140), ("L1", "P", None, 999), (None, "P", D(2024, 1, 3), 5),
    ], "line_code string, period_label string, day date, validations bigint")
    profile = spark.createDataFrame([
        ("L1", "P", "JOHV", "7H-8H", 10.0), ("L1", "P", "JOHV", "7H-8H", 30.0), ("L1", "P", "JOHV", "1H-2H", 5.0), ("L1", "P", "JOHV", "9H-10H", None),
        ("L1", "P", "JOHV", "2H-3H", 1.0), ("L1", "P", "SAHV", "7H-8H", 1.0),
    ], "line_code string, period_label string, day_type string, hour_band string, share double")
    trips = spark.createDataFrame([("L1 ", "P", " johv", t) for t in ("7:05", "07:59", "25:10", "7h05", None)], "line_code string, period_label string, day_type string, departure string")
    day_types = spark.createDataFrame([(D(2024, 1, 2), "JOHV"), (D(2024, 1, 3), "JOHV")], "day date, day_type string")
    got = rows(service.hourly_crowding_by_line(counts, profile, trips, day_types))
    assert got == [
        ("L1", "P", "JOHV", "1H-2H", 100.0, 5.0, 5.0, 1, 5.0), ("L1", "P", "JOHV", "2H-3H", 100.0, 1.0, 1.0, 0, None),
        ("L1", "P", "JOHV", "7H-8H", 100.0, 20.0, 20.0, 2, 10.0),
    ]


RAIL = "point_id string, key_origin string, day date, validations bigint, is_suppressed boolean"


def test_weekday_profile_covers_364_days(spark):
    counts = spark.createDataFrame([
        ("1", "s", D(2024, 12, 30), 52, False), ("1", "s", D(2024, 12, 30), 52, False), ("1", "s", D(2024, 12, 23), None, True),
        ("1", "s", D(2024, 1, 1), 1000, False), ("1", "s", D(2024, 1, 2), 26, False), ("2", "s", D(2024, 1, 1), 7, False), (None, "s", D(2024, 12, 30), 9, False),
    ], RAIL)
    got = rows(analytics.weekday_profile_by_stop(counts))
    assert got == [("1", k, *{2: (104, 1, 2, 2.0), 3: (26, 0, 1, 0.5)}.get(k, (0, 0, 0, 0.0))) for k in range(1, 8)]
    assert {r[0] for r in rows(analytics.weekday_profile_by_stop(counts, "2024-01-01"))} == {"1", "2"}


def test_town_yearly_report(spark):
    counts = spark.createDataFrame([
        ("1", "s", D(2023, 5, 1), 10, False), ("1", "s", D(2024, 5, 1), 15, False), ("2", "s", D(2024, 5, 2), 15, False), ("1", "z", D(2024, 5, 1), 30, False),
        ("9", "s", D(2024, 5, 1), 99, False), ("1", "s", None, 99, False), ("1", "s", D(2026, 5, 1), None, True),
    ], RAIL)
    points = spark.createDataFrame([("1", "s", "One", "B", "01"), ("2", "s", "Two", "A", "01"), ("1", "z", "Hub", None, None)],
                                   "id string, granularity string, name string, town string, town_code string")
    assert rows(analytics.town_yearly_report(counts, points)) == sorted([
        ("01", 2023, "B", 1, 10, None, 1.0, "1", "One", 10), ("01", 2024, "A", 2, 30, 2.0, 0.5, "1", "One", 15),
        (None, 2024, None, 1, 30, None, 0.5, "1", "Hub", 30), ("01", 2026, "B", 1, 0, None, None, "1", "One", 0),
    ], key=str)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_a_table_stored_as_a_folder(spark, scratch, parts):
    spark.range(30).repartition(parts).write.parquet(os.path.join(scratch, "counts.parquet"))
    query = (table_stream(spark, scratch, "counts").writeStream.format("parquet").option("checkpointLocation", os.path.join(scratch, "ck"))
             .trigger(availableNow=True).start(os.path.join(scratch, "out")))
    query.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch, "out")).count() == 30
