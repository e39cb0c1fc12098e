"""Outbreaks against brute force over made-up cases."""

import math
import random

import pytest

from panelkit.operators.components import connected_components
from panelkit.plans import outbreaks as plan
from panelkit.plans.outbreaks import outbreaks
from tests.test_maps import EDGES, km


def by_hand(cases, places, distance):
    sizes = {}
    for entity, year, n in cases:
        if n is not None and n > 0 and entity in places and abs(places[entity][0]) <= 90 and abs(places[entity][1]) <= 180:
            sizes[entity, year] = max(n, sizes.get((entity, year), 0))
    left, found = set(sizes), []
    while left:
        group = [left.pop()]
        for e, y in group:
            near = {(f, z) for f, z in left if abs(y - z) <= 1 and km(places[e], places[f]) <= distance}
            left -= near
            group += near
        first = min((y, e) for e, y in group)
        found.append((*first, max(y for _, y in group), len({e for e, _ in group}), len(group), sum(sizes[k] for k in group)))
    return sorted(found)


@pytest.mark.parametrize("distance", [25.0, 300.0])
def test_outbreaks(spark, distance):
    rng = random.Random(4)
    spots = EDGES + [(rng.uniform(50, 52), rng.choice([-1, 1]) * rng.uniform(178.5, 180)) for _ in range(70)]
    spots += [(rng.uniform(89.5, 90), rng.uniform(-180, 180)) for _ in range(15)] + [spots[20], (91.0, 0.0), (0.0, math.inf)]
    places = {f"e{i}": spot for i, spot in enumerate(spots)}
    cases = [(e, rng.randint(1980, 1992), rng.choice([0.0, 1.0, 2.0, 5.0, None, math.nan])) for e in places for _ in range(5)] + [("no place", 1980, 1.0)]
    table = lambda rows: spark.createDataFrame(rows, "country string, year int, num_cases double")
    coordinates = spark.createDataFrame([(e, *p) for e, p in places.items()], "country string, lat double, lon double")
    expected = by_hand(cases, places, distance)
    assert max(row[3] for row in expected) > 3
    assert sorted(map(tuple, outbreaks(table(cases * 2), coordinates, distance).collect())) == expected


def test_no_cases(spark):
    empty = spark.createDataFrame([], "country string, year int, num_cases double")
    assert outbreaks(empty, spark.createDataFrame([("A", 0.0, 0.0)], "country string, lat double, lon double")).count() == 0


def test_years_without_a_break_are_linked_once(spark, monkeypatch):
    links = []
    monkeypatch.setattr(plan, "connected_components", lambda edges: links.append(edges.count()) or connected_components(edges))
    cases = spark.createDataFrame([(e, y, 1.0) for e in "AB" for y in range(1980, 2010)], "country string, year int, num_cases double")
    places = spark.createDataFrame([("A", 0.0, 0.0), ("B", 0.2, 0.0)], "country string, lat double, lon double")
    assert list(map(tuple, outbreaks(cases, places).collect())) == [(1980, "A", 2009, 2, 60, 60.0)]
    assert links == [1]
