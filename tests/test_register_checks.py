"""Geography and names as checks of the register, on rows made up for the tests."""

from __future__ import annotations

import math
import random

from transitlake.operators.hierarchy import orphan_key_candidates
from transitlake.operators.proximity import nearest_interchange_audit, nearest_points
from transitlake.plans import reports
from transitlake.plans.inputs import Layers


def nearest(place, points):
    return min(((math.sqrt((place[0] - x) ** 2 + (place[1] - y) ** 2), name) for name, x, y in points), default=(None, None))


def test_nearest_points_equal_brute_force(spark):
    draw = random.Random(3)
    points = [(f"i{k}", float(draw.randrange(0, 9000)), float(draw.randrange(0, 9000))) for k in range(150)]
    points += [("a", 100.0, 100.0), ("b", 100.0, 100.0), ("far", -400_000.0, 7.0), (None, 5.0, 5.0), ("z", None, 5.0)]
    places = [(float(draw.randrange(-3000, 12_000)), float(draw.randrange(-3000, 12_000))) for _ in range(150)]
    places += [(0.0, 0.0), (0.0, 0.0), (100.0, 100.0), (2_000_000.0, -2_000_000.0), (-390_000.0, 0.0), (None, 1.0)]
    found = nearest_points(spark.createDataFrame(places, "x double, y double"), spark.createDataFrame(points, "id string, x double, y double"))
    known = [p for p in points if None not in p]
    expected = {(x, y, *nearest((x, y), known)[::-1]) for x, y in places if x is not None}
    rows = [tuple(row) for row in found.collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_audit_compares_own_with_nearest(spark):
    stops = spark.createDataFrame(
        [("s1", "a1", 0.0, 0.0), ("s2", "a2", 0.0, 0.0), ("s3", None, 900.0, 0.0), ("s4", "a3", 10.0, 0.0), ("s5", "a1", None, 0.0), (None, "a1", 0.0, 0.0)],
        "id string, stop_area_id string, x_lambert93 double, y_lambert93 double")
    areas = spark.createDataFrame([("a1", "near"), ("a2", "unknown"), ("a3", "off"), (None, "near")], "id string, interchange_id string")
    interchanges = spark.createDataFrame([("near", 3.0, 4.0), ("next", 4.0, 3.0), ("off", None, 1.0)], "id string, x_centroid double, y_centroid double")
    rows = {row[0]: tuple(row)[1:] for row in nearest_interchange_audit(stops, areas, interchanges).collect()}
    beyond = nearest((900.0, 0.0), [("near", 3.0, 4.0), ("next", 4.0, 3.0)])
    assert rows == {
        "s1": ("near", 5.0, "near", 5.0, True), "s2": (None, None, "near", 5.0, False),
        "s3": (None, None, beyond[1], beyond[0], False), "s4": ("off", None, "next", math.sqrt(45), False),
    }
    alone = nearest_interchange_audit(stops, areas, interchanges.limit(0)).collect()
    assert [tuple(row)[1:] for row in alone] == [(None, None, None, None, False)] * 4


def test_audit_of_the_sample_equals_brute_force(spark, sf0001):
    layers = Layers(spark, sf0001)
    points = [tuple(r) for r in layers.interchanges.select("id", "x_centroid", "y_centroid").collect() if None not in tuple(r)]
    places = {r["id"]: (r["x_lambert93"], r["y_lambert93"]) for r in layers.stops.collect() if None not in (r["id"], r["x_lambert93"], r["y_lambert93"])}
    rows = reports.nearest_interchange_audit(spark, sf0001).collect()
    assert {r["stop_id"]: (r["nearest_distance_m"], r["nearest_interchange_id"]) for r in rows} == {k: nearest(p, points) for k, p in places.items()}
    assert all(r["own_distance_m"] is None or r["nearest_distance_m"] <= r["own_distance_m"] for r in rows)


def test_candidates_share_a_name_with_the_unknown_key(spark):
    counts = spark.createDataFrame(
        [("ARRET", "1", "Châtelet  Les Halles ")] * 3 + [("ARRET", "1", "CHATELET LES HALLES"), ("ARRET", "1", None), ("ARRET", "1", "Other"),
         ("ZDC_A_CONFIRMER", "1", "Nation"), ("ARRET", "2", ""), ("ARRET", "2", "Nowhere"), ("ARRET", "3", "Nation")],
        "key_origin string, point_id string, stop_label string")
    orphans = spark.createDataFrame([("ARRET", "1"), ("ZDC_A_CONFIRMER", "1"), ("ARRET", "2")], "key_origin string, key string")
    points = spark.createDataFrame(
        [("ARRET", "7", "chatelet les halles", "Paris"), ("ZDC_A_CONFIRMER", "1", "Châtelet les Halles", None), ("ARRET", None, "Other", "x"),
         ("ARRET", "1", "NATION", "Paris"), ("ARRET", "8", "", "x"), ("ARRET", "9", None, "x")],
        "granularity string, id string, name string, town string")
    assert {tuple(row) for row in orphan_key_candidates(counts, orphans, points).collect()} == {
        ("ARRET", "1", "ARRET", "7", "chatelet les halles", "Paris", 4, 6, False, 2),
        ("ARRET", "1", "ZDC_A_CONFIRMER", "1", "Châtelet les Halles", None, 4, 6, True, 2),
        ("ZDC_A_CONFIRMER", "1", "ARRET", "1", "NATION", "Paris", 1, 1, True, 1),
        ("ARRET", "2", None, None, None, None, 0, 2, None, 0),
    }


def test_every_unknown_rail_key_is_reported(spark, sf0001):
    found = reports.orphan_key_candidates(spark, sf0001)
    expected = reports.orphan_keys_report(spark, sf0001).where("network_mode = 'FER'")
    totals = found.select("key_origin", "key", "orphan_rows").distinct()
    assert sorted(map(tuple, totals.collect())) == sorted(map(tuple, expected.select("key_origin", "key", "rows").collect()))
    assert found.groupBy("key_origin", "key").count().join(found, ["key_origin", "key"]).where("count <> greatest(candidates, 1)").count() == 0
