"""The panel's inputs as their publishers release them: CSV files under their own headers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelkit.sources.csv import read_headed_csv

# Headers of the published files, with the working column and type of each.
CASES = {
    "Entity": ("country", "string"),
    "Code": ("code", "string"),
    "Year": ("year", "int"),
    "Estimated number of paralytic polio cases using reported number of cases after polio free "
    "certification (WHO, 2018 and Tebbens et al., 2011)": ("num_cases", "double"),
}
METADATA = {
    "Country Code": ("code", "string"),
    "Region": ("region", "string"),
    "IncomeGroup": ("income_group", "string"),
}
POPULATION = {"Country Code": ("country_code", "string")}
POPULATION_YEAR = re.compile(r"[0-9]+")
COVERAGE = {
    "Entity": ("country", "string"),
    "Year": ("year", "int"),
    "Pol3 (% of one-year-olds immunized)": ("pol3", "double"),
}


@dataclass(frozen=True)
class PublishedPanel:
    """Paths of the four published CSV files; each can be a folder of part files.

    Columns bind by header in every file, and other columns are ignored. A missing
    header raises. ``multiline`` allows line breaks inside quoted fields.
    """

    cases: str
    metadata: str
    population: str
    coverage: str
    multiline: bool = True

    def _read(self, spark: SparkSession, path: str, headers: dict, **options) -> DataFrame:
        return read_headed_csv(spark, path, headers, multiline=self.multiline, **options)

    def read_cases(self, spark: SparkSession) -> DataFrame:
        """``country, code, year, num_cases``."""
        return self._read(spark, self.cases, CASES)

    def read_metadata(self, spark: SparkSession) -> DataFrame:
        """``code, region, income_group``."""
        return self._read(spark, self.metadata, METADATA)

    def read_population(self, spark: SparkSession) -> DataFrame:
        """Wide population: ``country_code`` and a ``y<year>`` column per all-digit header."""
        wide = self._read(spark, self.population, POPULATION, numbers=POPULATION_YEAR)
        return wide.toDF(*(f"y{int(c)}" if POPULATION_YEAR.fullmatch(c) else c for c in wide.columns))

    def read_coverage(self, spark: SparkSession) -> DataFrame:
        """``country, year, pol3``."""
        return self._read(spark, self.coverage, COVERAGE)
