"""A small made-up panel with known results, written as the five raw input tables.

All names, codes and numbers are invented for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

YEARS = list(range(1979, 1984))

# (entity, code, year, cases, population cell, coverage or "absent")
PANEL = [
    ("Alba", "ALB", 1980, 100.0, 2_000_000.0, 40.0),
    ("Alba", "ALB", 1981, 50.0, 2_000_000.0, None),
    ("Alba", "ALB", 1982, None, 2_000_000.0, 55.0),
    ("Alba", "ALB", 1983, 0.0, 2_000_000.0, 85.0),
    ("Brio", "BRI", 1980, 8.0, 8_000_000.0, 49.0),
    ("Brio", "BRI", 1981, 6.0, None, "absent"),
    ("Cora", "COR", 1979, 1.0, 4_000_000.0, 70.0),
    ("Cora", "COR", 1980, 0.0, 4_000_000.0, 95.0),
    ("Duna", "DUN", 1980, 9.0, 1_000_000.0, "absent"),
    ("Duna", "DUN", 1981, 3.0, None, "absent"),
    ("Esta", "EST", 1980, 4.0, 1_000_000.0, 80.0),
    ("Total", "AGG_ALL", 1980, 121.0, 16_000_000.0, 60.0),
    ("Zone", None, 1980, 9.0, None, 30.0),
]
EXTRA_COVERAGE = [("Alba", "ALB", 1990, 99.0)]
METADATA = [("ALB", "North", "Lower middle income"), ("BRI", "North", "Lower middle income"),
            ("COR", "West", "High income"), ("DUN", "South", "Low income"), ("EST", "South", None)]
COORDINATES = [("Alba", 10.0, 20.0), ("Cora", 0.0, -30.0), ("Duna", -5.0, 15.0)]


def write_golden(spark: SparkSession, folder: str) -> str:
    cases = [(e, c, y, n) for e, c, y, n, _, _ in PANEL]
    spark.createDataFrame(cases, "entity string, code string, year int, paralytic_cases double") \
        .write.parquet(f"{folder}/polio_cases.parquet")

    coverage = [(e, c, y, v, None, None, None, None) for e, c, y, _, _, v in PANEL if v != "absent"]
    coverage += [(e, c, y, v, None, None, None, None) for e, c, y, v in EXTRA_COVERAGE]
    spark.createDataFrame(coverage, "entity string, code string, year int, pol3_pct double, "
                                    "dtp3_pct double, mcv1_pct double, bcg_pct double, hepb3_pct double") \
        .write.parquet(f"{folder}/vaccination_coverage.parquet")

    spark.createDataFrame([(c, r, g, None, c) for c, r, g in METADATA],
                          "country_code string, region string, income_group string, "
                          "special_notes string, table_name string") \
        .write.parquet(f"{folder}/country_metadata.parquet")

    cells: dict[str, dict[int, float | None]] = {}
    for e, c, y, _, pop, _ in PANEL:
        if c is not None and not (e == "Zone"):
            cells.setdefault(c, {})[y] = pop
    year_cols = ", ".join(f"y{y} double" for y in YEARS)
    rows = [(c, c, "Population, mid-year total", "POP.TOTAL.CNT",
             *[cells[c].get(y) for y in YEARS], None) for c in cells]
    spark.createDataFrame(rows, f"country_name string, country_code string, indicator_name string, "
                                f"indicator_code string, {year_cols}, trailing_blank string") \
        .write.parquet(f"{folder}/total_population.parquet")

    spark.createDataFrame(COORDINATES, "country string, lat double, lon double") \
        .write.parquet(f"{folder}/area_coordinates.parquet")
    return folder
