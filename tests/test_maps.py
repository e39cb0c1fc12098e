"""Distances on the sphere and map tiles, against brute force over made-up places."""

import math
import random

import pytest
from pyspark.sql import functions as F

from panelkit.operators.nearby import nearby_places
from panelkit.plans import maps
from panelkit.plans.maps import map_markers, nearby_rates

EDGES = [(90.0, 0.0), (90.0, 77.0), (-90.0, 10.0), (89.5, -170.0), (89.6, 12.0), (0.0, 180.0), (0.0, -180.0), (0.3, 179.9),
         (0.0, -179.5), (-0.0, 0.0), (60.0, 179.99), (60.0, -179.2)]
POINT = "country string, code string, year_group int, period_label string, income_group string, " \
        "vaccination_category string, cases_per_million double, lat double, lon double"


def km(a, b):
    h = (math.sin(math.radians(a[0] - b[0]) / 2) ** 2
         + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin(math.radians(a[1] - b[1]) / 2) ** 2)
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def made_up_places(n):
    rng = random.Random(5)
    crowd = [(round(rng.uniform(40, 43), 1), round(rng.uniform(178, 181), 1)) for _ in range(n // 2)]
    spread = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(n // 2)]
    return list(dict.fromkeys(EDGES + [(a, b - 360 if b > 180 else b) for a, b in crowd] + spread))


@pytest.mark.parametrize("distance", [5.0, 100.0, 3000.0, 20_100.0])
def test_all_pairs_within_a_distance(spark, distance):
    places = made_up_places(160)
    table = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "id int, lat double, lon double").withColumn("k", F.lit(1))
    pairs = nearby_places(table, distance, ["k"]).select("lat", "lon", "near.id").collect()
    got = sorted((places.index((r.lat, r.lon)), r.id) for r in pairs)
    assert got == [(i, j) for i, a in enumerate(places) for j, b in enumerate(places) if km(a, b) <= distance]


def points(shift=0.0):
    rng = random.Random(8)
    places = made_up_places(120)
    rows = []
    for i in range(400):
        lat, lon = rng.choice(places)
        lon = (lon + shift + 180) % 360 - 180
        # Two codes of one entity share its place.
        rows += [(f"e{i}", code, 1980 + 3 * (i % 2), "p", "g", "c", float(rng.randint(0, 9)), lat, lon) for code in ("AAA", "BBB")[:1 + i % 5 // 4]]
    return rows + [("far", "AAA", 1980, "p", "g", "c", 1.0, 91.0, 0.0), ("nan", "AAA", 1980, "p", "g", "c", 1.0, math.nan, 0.0)]


@pytest.mark.parametrize("shift", [0.0, 90.0])
def test_nearby_rates(spark, shift):
    rows = points(shift)
    got = {(r.country, r.code): (r.neighbours, r.nearby_cases_per_million, r.nearby_max)
           for r in nearby_rates(spark.createDataFrame(rows, POINT)).collect()}
    real = rows[:-2]
    expected = {}
    for a in real:
        near = [b[6] for b in real if b[2] == a[2] and b[0] != a[0] and km(a[7:], b[7:]) <= 100]
        expected[a[:2]] = (len(near), pytest.approx(sum(near) / len(near)) if near else None, max(near, default=None))
    assert got == expected and sum(n for n, _, _ in got.values()) % 2 == 0
    assert nearby_rates(spark.createDataFrame([], POINT)).count() == 0


def test_places_are_paired_once_for_many_periods(spark, monkeypatch):
    paired = []
    monkeypatch.setattr(maps, "nearby_places", lambda places, *args: paired.append(places.count()) or nearby_places(places, *args))
    rows = [(f"e{i}", "AAA", 1900 + 3 * period, "p", "g", "c", float(i + period), i / 2, 0.0)
            for period in range(20) for i in range(5) if i != period % 7]
    got = {(r.country, r.year_group): (r.neighbours, r.nearby_cases_per_million, r.nearby_max)
           for r in nearby_rates(spark.createDataFrame(rows, POINT)).collect()}
    expected = {}
    for a in rows:
        near = [b[6] for b in rows if b[2] == a[2] and b[0] != a[0] and km(a[7:], b[7:]) <= 100]
        expected[a[0], a[2]] = (len(near), pytest.approx(sum(near) / len(near)) if near else None, max(near, default=None))
    assert got == expected and paired == [10]


def test_markers_hold_all_points_at_every_zoom(spark):
    rows = points()
    markers = map_markers(spark.createDataFrame(rows, POINT), max_zoom=5).collect()
    for zoom in range(6):
        for period in (1980, 1983):
            tiles = {(r.x, r.y): r for r in markers if r.zoom == zoom and r.year_group == period}
            held = {}
            for r in rows[:-2]:
                if r[2] == period:
                    x, y = (min(int(v * 2 ** zoom), 2 ** zoom - 1) for v in ((r[8] + 180) / 360, (90 - r[7]) / 180))
                    held.setdefault((x, y), []).append(r[6])
            assert {k: (t.points, t.cases_per_million, t.max_cases_per_million) for k, t in tiles.items()} == {
                k: (len(v), pytest.approx(sum(v) / len(v)), max(v)) for k, v in held.items()}
