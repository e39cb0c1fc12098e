"""Means of coverage are right for every value a double can hold, and bands follow the unrounded mean."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.plans import panel, periods
from panelkit.sources.tables import PanelInputs
from tests.golden import write_golden

# Pol3 values of Alba in 1980 and 1982 (its value of 1981 is missing and gets their mean), that mean, and its band.
CASES = [
    ((1e8, 3e8), 2e8, "Muy Alta (≥95%)"),
    ((math.inf, 50.0), math.inf, "Muy Alta (≥95%)"),
    ((69.9999999999999, 69.9999999999999), 69.9999999999999, "Baja (50-69%)"),
    ((69.9, 70.1), 70.0, "Media (70-84%)"),
    ((1e-300, 0.0), 5e-301, "Muy Baja (<50%)"),
]


@pytest.mark.parametrize("values, mean, band", CASES)
def test_means_and_bands(spark, scratch, values, mean, band):
    folder = write_golden(spark, f"{scratch}/golden")
    inputs = PanelInputs.from_folder(spark, folder)
    first, last = values
    coverage = inputs.coverage.where("country = 'Alba' AND year <= 1982").withColumn(
        "pol3", F.when(F.col("year") == 1980, first).when(F.col("year") == 1982, last))
    # A case value in every year, so that all three count for the period.
    cases = inputs.cases.where("country = 'Alba' AND year <= 1982").fillna({"num_cases": 1.0})
    enriched = panel.enriched_panel(cases, inputs.metadata, panel.population_long(inputs.population_wide))
    imputed = panel.imputed_panel(enriched, coverage, keep_exact=True)
    filled = {r.year: r.pol3_immunization_rate for r in imputed.collect()}
    assert filled == {1980: first, 1981: pytest.approx(mean, rel=1e-15), 1982: last}
    for summary in (periods.period_summary(imputed), periods.period_summary_from_panel(enriched, coverage)):
        rows = summary.collect()
        assert [r.vaccination_category for r in rows] == [band]
        assert rows[0].pol3_immunization_rate == pytest.approx(mean, rel=1e-15)
    audit = panel.imputation_audit(enriched, coverage).collect()
    assert [(r.observed, r.imputed, r.country_mean) for r in audit] == [(2, 1, pytest.approx(mean, rel=1e-15))]


def test_antigen_bands(spark, scratch):
    rows = [("A", "AAA", 1980, 69.9999999999999), ("B", "BBB", 1980, 1e9), ("C", "CCC", 1980, 70.0), ("D", "DDD", 1980, math.inf)]
    folder = f"{scratch}/tables"
    spark.createDataFrame([(*r, *[None] * 4) for r in rows], "entity string, code string, year int, pol3_pct double, "
                          "dtp3_pct double, mcv1_pct double, bcg_pct double, hepb3_pct double"
                          ).write.parquet(f"{folder}/vaccination_coverage.parquet")
    got = {r.country: (r.coverage, r.category[:4]) for r in jobs.antigen_band_summary(spark, folder).collect()}
    assert got == {"A": (rows[0][3], "Baja"), "B": (1e9, "Muy "), "C": (70.0, "Medi"), "D": (math.inf, "Muy ")}
