"""End-to-end results on the made-up golden panel (see tests/golden.py)."""

import pytest
from pyspark.sql import functions as F

from panelkit import jobs
from tests.golden import write_golden


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def test_enriched_and_imputed_panel(spark, golden):
    order = ["Alba", "Brio", "Cora", "Duna", "Esta", "Total", "Zone"]
    rows = jobs.imputed_panel(spark, golden).collect()
    rows.sort(key=lambda r: (order.index(r.country), r.year))
    assert [r.cases_per_million for r in rows] == [
        50.0, 25.0, None, 0.0, 1.0, None, 0.25, 0.0, 9.0, None, 4.0, 7.5625, None]
    assert [r.pol3_immunization_rate for r in rows] == [
        40.0, 60.0, 55.0, 85.0, 49.0, 49.0, 70.0, 95.0, None, None, 80.0, 60.0, 30.0]
    assert jobs.enriched_panel(spark, golden).count() == 13


def test_group_year_rates(spark, golden):
    got = {(r.income_group, r.year): (r.cases_per_million, r.num_cases, r.total_pop,
                                      r.income_cases_per_million)
           for r in jobs.group_year_rates(spark, golden).collect()}
    assert got == {
        ("High income", 1979): (0.25, 1.0, 4e6, 0.25),
        ("High income", 1980): (0.0, 0.0, 4e6, 0.0),
        ("Low income", 1980): (9.0, 9.0, 1e6, 9.0),
        ("Low income", 1981): (None, 3.0, 0.0, None),
        ("Lower middle income", 1980): (25.5, 108.0, 10e6, 10.8),
        ("Lower middle income", 1981): (25.0, 56.0, 2e6, 28.0),
        ("Lower middle income", 1982): (None, 0.0, 2e6, 0.0),
        ("Lower middle income", 1983): (0.0, 0.0, 2e6, 0.0),
    }


def test_stacked_series(spark, golden):
    rows = jobs.stacked_series(spark, golden).collect()
    assert len(rows) == 15 and sum(r.filled for r in rows) == 8
    ranks = {r.income_group: r.series_rank for r in rows}
    assert ranks == {"Lower middle income": 1, "Low income": 2, "High income": 3}
    y1980 = {r.income_group: (r.lower, r.upper) for r in rows if r.year == 1980}
    assert y1980["Lower middle income"] == pytest.approx((0.0, 10.8))
    assert y1980["Low income"] == pytest.approx((10.8, 19.8))
    assert y1980["High income"] == pytest.approx((19.8, 19.8))
    means = {r.income_group: r.mean_rate for r in jobs.series_ranking(spark, golden).collect()}
    assert means == pytest.approx({"Lower middle income": 7.76, "Low income": 1.8, "High income": 0.05})


EXPECTED_SUMMARY = {
    ("Cora", 1977): ("1977-1979", 70.0, 0.25, 4e6, "Media (70-84%)", 9.0),
    ("Alba", 1980): ("1980-1982", 50.0, 37.5, 2e6, "Baja (50-69%)", 40.0),
    ("Brio", 1980): ("1980-1982", 49.0, 1.0, 8e6, "Muy Baja (<50%)", 13.0),
    ("Cora", 1980): ("1980-1982", 95.0, 0.0, 4e6, "Muy Alta (≥95%)", 3.0),
    ("Alba", 1983): ("1983-1985", 85.0, 0.0, 2e6, "Alta (85-94%)", 3.0),
}


def test_period_summary(spark, golden):
    got = {(r.country, r.year_group): (r.period_label, r.pol3_immunization_rate, r.cases_per_million,
                                       r.total_pop, r.vaccination_category, r.bubble_size)
           for r in jobs.period_summary(spark, golden).collect()}
    assert got == EXPECTED_SUMMARY


def test_geo_overlay_and_frames(spark, golden):
    overlay = {(r.country, r.year_group) for r in jobs.geo_overlay(spark, golden).collect()}
    assert overlay == {k for k in EXPECTED_SUMMARY if k[0] != "Brio"}
    frames = jobs.period_frames(spark, golden).orderBy("year_group").collect()
    assert [(f.frame_index, len(f.areas), len(f.points)) for f in frames] == [(1, 1, 1), (2, 3, 2), (3, 1, 1)]
    assert [a.country for a in frames[1].areas] == ["Alba", "Brio", "Cora"]
    assert [(p.country, p.lat, p.lon, p.cases_rounded) for p in frames[1].points] == [
        ("Alba", 10.0, 20.0, 37.5), ("Cora", 0.0, -30.0, 0.0)]
    first = jobs.first_period_view(spark, golden).collect()
    assert [(r.country, r.lat, r.lon) for r in first] == [("Cora", 0.0, -30.0)]


def test_imputation_audit(spark, golden):
    got = {r.country: (r.rows, r.observed, r.imputed, r.still_null, r.country_mean)
           for r in jobs.imputation_audit(spark, golden).collect()}
    assert got["Alba"] == (4, 3, 1, 0, 60.0)
    assert got["Brio"] == (2, 1, 1, 0, 49.0)
    assert got["Duna"] == (2, 0, 0, 2, None)


def test_entity_lookup_matches_exactly(spark, golden):
    assert jobs.entity_panel_lookup(spark, golden, "Alba").count() == 4
    assert jobs.entity_panel_lookup(spark, golden, "alba").count() == 0
    assert jobs.entity_panel_lookup(spark, golden, "Alba ").count() == 0


def test_summary_is_unchanged_by_a_hot_group_of_copies(spark, golden, tmp_path):
    """Thousands of copies of one coverage row weigh in, but never fan out the join."""
    from panelkit.plans import panel, periods
    from panelkit.sources.tables import PanelInputs
    from tests.oracle import compare

    i = PanelInputs.from_folder(spark, golden)
    copies = i.coverage.where((F.col("country") == "Alba") & (F.col("year") == 1980))
    hot = i.coverage.unionByName(
        copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5000)))).drop("_copy"))
    enriched = panel.enriched_panel(i.cases, i.metadata, panel.population_long(i.population_wide))
    lean = periods.period_summary_from_panel(enriched, hot)
    plain = periods.period_summary(panel.imputed_panel(enriched, hot, keep_exact=True))
    diff = compare(lean.columns, [tuple(r) for r in lean.collect()],
                   plain.columns, [tuple(r) for r in plain.collect()])
    assert diff is None, diff
    alba = lean.where((F.col("country") == "Alba") & (F.col("year_group") == 1980)).first()
    # 5001 rows of 40 and one filled row: the entity mean is pulled towards 40.
    assert alba.pol3_immunization_rate < 45
