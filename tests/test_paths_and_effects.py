"""Groups of similar paths, and the response of case rates to coverage, against brute force on made-up values."""

import itertools
import math
import random

import numpy as np
import pytest

from panelkit.operators.clusters import clustered
from panelkit.operators.joins import materialized
from panelkit.plans import effects
from panelkit.plans.effects import coverage_effect
from panelkit.plans.trajectories import trajectory_groups
from tests.test_plans import plan_text


def squares(points):
    return float(((points - points.mean(axis=0)) ** 2).sum())


def test_clusters_come_close_to_the_best_split(spark):
    rng = np.random.default_rng(3)
    points = rng.random((9, 2)).round(3)
    rows = [(i, points[i % 9].tolist()) for i in range(12)]  # three points come twice
    got = clustered(spark.createDataFrame(rows, "id int, v array<double>"), "v", 3).collect()
    assert len(got) == 12
    twice = np.array([v for _, v in rows])
    best = min(sum(squares(twice[[labels[i % 9] == c for i in range(12)]]) for c in range(3))
               for labels in itertools.product(range(3), repeat=9) if len(set(labels)) == 3)
    assert sum(r.distance ** 2 for r in got) <= 1.05 * best
    cluster = {r.id: r.cluster for r in got}
    assert set(cluster.values()) == {1, 2, 3} and all(cluster[i] == cluster[i + 9] for i in range(3))


@pytest.mark.parametrize("different", [0, 1, 3, 5])
def test_few_different_vectors_have_a_cluster_each(spark, different):
    rows = [([float(i % different), 1.0],) for i in range(3 * different)]
    got = clustered(spark.createDataFrame(rows, "v array<double>"), "v", 5).collect()
    assert len({r.cluster for r in got}) == different and all(r.distance == 0 for r in got) and len(got) == len(rows)


def test_rows_stay_in_place_once_clusters_are_found(spark):
    rows = spark.range(400).selectExpr("id", "array(CAST(id % 40 AS DOUBLE), CAST(id % 7 AS DOUBLE)) AS v")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = clustered(rows, "v", 3, starts=1)
        assert "Exchange hashpartitioning" not in plan_text(got)
        assert got.count() == 400 and got.select("v", "cluster").distinct().count() == rows.select("v").distinct().count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_paths_take_the_entitys_mean_in_missing_periods(spark):
    rows = [("A", None, "Low", 1980, 50.0, 20.0), ("A", None, "Low", 1983, 70.0, 40.0), ("B", "B", "Low", 1980, 60.0, 30.0),
            ("C", "C", "Low", 1980, 60.0, math.inf), ("D", "D", None, 1983, 60.0, 30.0)]
    summary = spark.createDataFrame(rows, "country string, code string, income_group string, year_group int, "
                                          "pol3_immunization_rate double, bubble_size double")
    got = {r.country: r for r in trajectory_groups(summary, groups=2).collect()}
    assert {c: r.periods for c, r in got.items()} == {"A": 2, "B": 1, "D": 1}  # C has an infinite value
    assert got["B"].cluster == got["D"].cluster != got["A"].cluster and {r.distance for r in got.values()} == {0.0}


def by_dummies(rates, coverage, lag):
    """The same fit with one indicator column for every entity and year."""
    seen = sorted((e, y) for e, y in rates if (e, y - lag) in coverage)
    if not seen:
        return None
    columns = sorted({e for e, _ in seen}) + sorted({y for _, y in seen}, key=str)
    levels = np.array([[float(c in (e, y)) for c in columns] for e, y in seen])
    x = np.array([coverage[e, y - lag] for e, y in seen])
    y = np.array([rates[k] for k in seen])
    rest = lambda v: v - levels @ np.linalg.lstsq(levels, v, rcond=None)[0]
    x, y = rest(x), rest(y)
    entities = {e for e, _ in seen}
    if (x ** 2).sum() < 1e-12:
        return len(seen), len(entities), None, None
    slope = x @ y / (x @ x)
    sums = [sum(a * (b - slope * a) for (e, _), a, b in zip(seen, x, y) if e == one) for one in entities]
    return len(seen), len(entities), pytest.approx(slope), pytest.approx(math.sqrt(sum(s * s for s in sums)) / (x @ x))


@pytest.mark.parametrize("entities, shift", [(25, 0.0), (25, 1e4), (2, 0.0), (1, 0.0), (0, 0.0)])
def test_effect_equals_a_fit_with_indicators(spark, entities, shift):
    rng = random.Random(8)
    keys = [(f"e{e}", y) for e in range(entities) for y in (1980, 1981, 1982, 1984, 1985, 1990) if rng.random() < 0.8]
    coverage = {k: float(rng.randint(20, 99)) for k in keys}
    rates = {(e, y): 50 - coverage[e, y] / 3 + rng.random() * 9 + (shift if e == "e0" else 0) for e, y in keys if rng.random() < 0.9}
    table = lambda values, name, odd: spark.createDataFrame(
        [(e, y, v + d) for (e, y), v in values.items() for d in (-1.0, 1.0)] + [("e0", 1980, v) for v in odd if values], f"country string, year int, {name} double")
    got = coverage_effect(table(rates, "cases_per_million", [None, math.inf]), table(coverage, "pol3", [None, -math.inf])).collect()
    assert {r.lag: tuple(r)[1:] for r in got} == {lag: fit for lag in range(6) if (fit := by_dummies(rates, coverage, lag))}
    assert len(got) == len({r.lag for r in got})


def test_entities_are_dealt_out_once(spark, monkeypatch):
    shuffles = {}

    def counted(df, label):
        shuffles[label] = plan_text(df).count("Exchange hashpartitioning")
        return materialized(df, label)

    monkeypatch.setattr(effects, "materialized", counted)
    rows = spark.createDataFrame([("a", 1980, 1.0), ("a", 1981, 2.0)], "country string, year int, value double")
    coverage_effect(rows.withColumnRenamed("value", "cases_per_million"), rows.withColumnRenamed("value", "pol3"))
    assert shuffles == {"entities": 1, "remainders": 0}
