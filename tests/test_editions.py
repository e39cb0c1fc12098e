"""Revised case files: what they change, and names brought to one spelling."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.plans.spellings import folded
from panelkit.plans.trends import coverage_fill_error
from tests.golden import write_golden


def test_an_edition_compared_with_itself_is_unchanged(spark, scratch):
    folder = write_golden(spark, f"{scratch}/golden")
    cases = spark.read.parquet(f"{folder}/polio_cases.parquet")
    same = jobs.edition_impact(spark, folder, cases, cases.repartition(5)).collect()
    assert {r.status for r in same} == {"unchanged"} and {r.change for r in same} == {0.0, None}


def test_changes_between_editions(spark, scratch):
    folder = write_golden(spark, f"{scratch}/golden")
    current = spark.read.parquet(f"{folder}/polio_cases.parquet").where("entity IN ('Alba', 'Cora')")
    revised = current.where("NOT (entity = 'Alba' AND year = 1982) AND entity <> 'Cora'").withColumn(
        "paralytic_cases", F.when(F.col("year") == 1981, 70.0).otherwise(F.col("paralytic_cases"))).unionByName(
        current.where("entity = 'Alba' AND year = 1983").withColumn("year", F.lit(1979)))
    got = {(r.income_group[:3], r.year): (r.status, r.current_cases, r.revised_cases, r.change)
           for r in jobs.edition_impact(spark, folder, current, revised).collect()}
    assert got == {("Hig", 1979): ("removed", 1.0, None, None), ("Hig", 1980): ("removed", 0.0, None, None),
                   ("Low", 1979): ("added", None, 0.0, None), ("Low", 1980): ("unchanged", 100.0, 100.0, 0.0),
                   ("Low", 1981): ("changed", 50.0, 70.0, 10.0), ("Low", 1982): ("removed", 0.0, None, None),
                   ("Low", 1983): ("unchanged", 0.0, 0.0, 0.0)}


def test_folded_names():
    assert folded("  ÉSTA  \n do Sul ") == folded("ésta do sul") == "ésta do sul"
    assert folded("Esta") != folded("Ésta") and folded("A\x1fB") == "a\x1fb"


def test_spellings_and_rewritten_tables(spark, scratch):
    # Made-up names: two spellings in the case table, others elsewhere.
    table = lambda name, rows, schema: spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/in/{name}.parquet")
    cases = [("Ésta", 1), ("Ésta", 2), ("ésta", 3), ("Brio", 4), ("BRIO", 5), ("Alba", 6), (None, 7)]
    coverage = [("ÉSTA", 1), ("Brio  ", 2), ("Zeta", 3), ("Alba", 4), ("Alba", 4)]
    table("polio_cases", cases, "entity string, n int")
    table("vaccination_coverage", coverage, "entity string, n int")
    table("area_coordinates", [("esta", 0.0), ("brio", 1.0)], "country string, lat double")
    got = {(r.source[0], r.name): (r.rows, r.entity, r.status) for r in jobs.entity_spellings(spark, f"{scratch}/in", f"{scratch}/out").collect()}
    # Of Brio and BRIO, with a row each, capitals come first.
    assert got == {("p", "Ésta"): (2, "Ésta", "same"), ("p", "ésta"): (1, "Ésta", "respelled"), ("p", "Brio"): (1, "BRIO", "respelled"),
                   ("p", "BRIO"): (1, "BRIO", "same"), ("p", "Alba"): (1, "Alba", "same"), ("v", "ÉSTA"): (1, "Ésta", "respelled"),
                   ("v", "Brio  "): (1, "BRIO", "respelled"), ("v", "Zeta"): (1, None, "unmatched"), ("v", "Alba"): (2, "Alba", "same"),
                   ("a", "esta"): (1, None, "unmatched"), ("a", "brio"): (1, "BRIO", "respelled")}
    back = lambda name: sorted(map(tuple, spark.read.parquet(f"{scratch}/out/{name}.parquet").collect()), key=lambda r: r[1])
    assert back("polio_cases") == [("Ésta", 1), ("Ésta", 2), ("Ésta", 3), ("BRIO", 4), ("BRIO", 5), ("Alba", 6), (None, 7)]
    assert back("vaccination_coverage") == [("Ésta", 1), ("BRIO", 2), ("Zeta", 3), ("Alba", 4), ("Alba", 4)]


def test_hidden_coverage_is_estimated_both_ways(spark):
    values = [("A", 1980, 10.0), ("A", 1980, 30.0), ("A", 1982, 50.0), ("A", 1990, 90.0), ("A", 1991, math.inf), ("A", 1992, None),
              ("A", 1986, 0.0), ("B", 1980, 5.0)]
    coverage = spark.createDataFrame(values, "country string, year int, pol3 double")
    cases = spark.createDataFrame([(e, y) for e in "AB" for y in (1980, 1980, 1982, 1990, 1991, 1992)], "country string, year int")
    got = {(r.method, r.period_label): (r.n, r.bias, r.mean_abs_error) for r in coverage_fill_error(cases, coverage).collect()}
    # Known: 20 in 1980, 50 in 1982, 90 in 1990; 1986 has no case row, and B has no other value.
    assert got == {("entity_mean", "1980-1982"): (2, pytest.approx(27.5), pytest.approx(27.5)),
                   ("entity_mean", "1989-1991"): (1, -55.0, 55.0),
                   ("interpolated", "1980-1982"): (2, pytest.approx((30 - 16) / 2), pytest.approx((30 + 16) / 2)),
                   ("interpolated", "1989-1991"): (1, -40.0, 40.0)}
