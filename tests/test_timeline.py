"""The end of cases per entity, on hand-worked years."""

from panelkit import jobs
from panelkit.plans.trends import elimination_timeline


def test_peaks_free_years_and_returns(spark):
    years = {
        "Back": {1980: 5.0, 1981: 0.0, 1982: 0.0, 1983: 0.0, 1984: 2.0, 1985: -1.0, 1986: None, 1987: 0.0},
        "Silent": {1990: None},
        "Free": {1990: 0.0, 1991: 0.0},
        "Tied": {1980: 3.0, 1981: 0.0, 1982: 3.0},
        "Late": {1980: 0.0, 1981: 0.0, 1982: 0.0, 1983: 1.0},
    }
    rows = [(name, y, v) for name, values in years.items() for y, v in values.items()]
    cases = spark.createDataFrame(rows + rows + [("Back", 1980, None)], "country string, year int, num_cases double")
    assert {tuple(r) for r in elimination_timeline(cases).collect()} == {
        ("Back", 1980, 5.0, 1984, 1985, 2, 1),
        ("Silent", None, None, None, None, 0, 0),
        ("Free", None, None, None, 1990, 2, 0),
        ("Tied", 1980, 3.0, 1982, None, 0, 0),
        ("Late", 1983, 1.0, 1983, None, 0, 0),
    }


def test_every_entity_has_one_row(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    entities = spark.read.parquet(f"{folder}/polio_cases.parquet").select("entity").distinct().count()
    assert jobs.elimination_timeline(spark, folder).count() == entities
