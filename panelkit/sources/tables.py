"""Readers for the five raw panel inputs.

Each reader binds columns by header name, gives them the working names the
plans use, and turns floating NaN into NULL on entry, so that no later step
has to tell the two apart. Only the columns a plan needs are selected, which
lets the Parquet scan prune the rest.

Working schemas:

* cases: ``country, code, year, num_cases``
* coverage: ``country, code, year, pol3, dtp3, mcv1, bcg, hepb3``
* metadata: ``code, region, income_group``
* population (wide): ``code`` plus one ``y<year>`` column per year
* coordinates: ``country, lat, lon``
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import nan_to_null

# Input table names, as stored in a panel folder (``<folder>/<name>.parquet``).
CASES = "polio_cases"
COVERAGE = "vaccination_coverage"
METADATA = "country_metadata"
POPULATION = "total_population"
COORDINATES = "area_coordinates"

# Coverage antigen columns and the antigen names used in long tables.
ANTIGENS: tuple[tuple[str, str], ...] = (
    ("pol3_pct", "Pol3"),
    ("dtp3_pct", "DTP3"),
    ("mcv1_pct", "MCV1"),
    ("bcg_pct", "BCG"),
    ("hepb3_pct", "HepB3"),
)

# Columns the working readers use. Parquet binds them by name, so giving the
# schema skips inference and ignores any other columns in the files.
CASES_SCHEMA = "entity string, code string, year int, paralytic_cases double"
COVERAGE_SCHEMA = ("entity string, code string, year int, pol3_pct double, dtp3_pct double, "
                   "mcv1_pct double, bcg_pct double, hepb3_pct double")
METADATA_SCHEMA = "country_code string, region string, income_group string"
COORDINATES_SCHEMA = "country string, lat double, lon double"


@dataclass(frozen=True)
class PanelPaths:
    """Locations of the five inputs."""

    cases: str
    coverage: str
    metadata: str
    population: str
    coordinates: str

    @classmethod
    def in_folder(cls, folder: str) -> "PanelPaths":
        folder = folder.rstrip("/")
        return cls(
            cases=f"{folder}/{CASES}.parquet",
            coverage=f"{folder}/{COVERAGE}.parquet",
            metadata=f"{folder}/{METADATA}.parquet",
            population=f"{folder}/{POPULATION}.parquet",
            coordinates=f"{folder}/{COORDINATES}.parquet",
        )


def cases_working(raw: DataFrame) -> DataFrame:
    """Raw case rows to ``country, code, year, num_cases`` (NaN as NULL)."""
    return raw.select(
        F.col("entity").alias("country"),
        F.col("code"),
        F.col("year").cast("int").alias("year"),
        nan_to_null(F.col("paralytic_cases").cast("double")).alias("num_cases"),
    )


def coverage_working(raw: DataFrame) -> DataFrame:
    """Raw coverage rows to ``country, code, year`` plus the five antigens (NaN as NULL)."""
    return raw.select(
        F.col("entity").alias("country"),
        F.col("code"),
        F.col("year").cast("int").alias("year"),
        *[nan_to_null(F.col(src).cast("double")).alias(src.removesuffix("_pct"))
          for src, _ in ANTIGENS],
    )


def metadata_working(raw: DataFrame) -> DataFrame:
    """Raw metadata to ``code, region, income_group``."""
    return raw.select(F.col("country_code").alias("code"), "region", "income_group")


def coordinates_working(raw: DataFrame) -> DataFrame:
    """Raw coordinates to ``country, lat, lon`` (NaN as NULL)."""
    return raw.select(
        "country",
        nan_to_null(F.col("lat").cast("double")).alias("lat"),
        nan_to_null(F.col("lon").cast("double")).alias("lon"),
    )


def read_cases(spark: SparkSession, path: str) -> DataFrame:
    return cases_working(spark.read.schema(CASES_SCHEMA).parquet(path))


def read_coverage(spark: SparkSession, path: str) -> DataFrame:
    return coverage_working(spark.read.schema(COVERAGE_SCHEMA).parquet(path))


def read_metadata(spark: SparkSession, path: str) -> DataFrame:
    return metadata_working(spark.read.schema(METADATA_SCHEMA).parquet(path))


def read_population_wide(spark: SparkSession, path: str) -> DataFrame:
    """The wide population table as stored: one row per code, one column per year."""
    return spark.read.parquet(path)


def read_coordinates(spark: SparkSession, path: str) -> DataFrame:
    return coordinates_working(spark.read.schema(COORDINATES_SCHEMA).parquet(path))


class PanelInputs:
    """The five raw inputs in working names (NaN as NULL), each read on first use."""

    def __init__(self, spark: SparkSession, paths: PanelPaths):
        self.spark = spark
        self.paths = paths

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "PanelInputs":
        return cls(spark, PanelPaths.in_folder(folder))

    @cached_property
    def cases(self) -> DataFrame:
        return read_cases(self.spark, self.paths.cases)

    @cached_property
    def coverage(self) -> DataFrame:
        return read_coverage(self.spark, self.paths.coverage)

    @cached_property
    def metadata(self) -> DataFrame:
        return read_metadata(self.spark, self.paths.metadata)

    @cached_property
    def population_wide(self) -> DataFrame:
        return read_population_wide(self.spark, self.paths.population)

    @cached_property
    def coordinates(self) -> DataFrame:
        return read_coordinates(self.spark, self.paths.coordinates)
