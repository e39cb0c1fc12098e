"""Name-to-coordinates mappings as lookup tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import nan_to_null

COORDINATES_SCHEMA = "country string, lat double, lon double"


def mapping_table(spark: SparkSession, mapping: Mapping[str, Sequence[float]]) -> DataFrame:
    """A small in-memory mapping {name: [lat, lon]} as a (country, lat, lon) table.

    For mappings written by hand; large mappings belong in a table and go
    through :func:`entries_table`.
    """
    rows = [(name, float(v[0]) if v[0] is not None else None,
             float(v[1]) if v[1] is not None else None) for name, v in mapping.items()]
    return spark.createDataFrame(rows, COORDINATES_SCHEMA)


def entries_table(entries: DataFrame, key: str = "name", value: str = "coords") -> DataFrame:
    """Mapping entries (one row per name with a two-element [lat, lon] array) as a lookup table.

    The name is kept unchanged; lat is the first element and lon the second.
    """
    v = F.col(value)
    return entries.select(
        F.col(key).alias("country"),
        nan_to_null(F.try_element_at(v, F.lit(1)).cast("double")).alias("lat"),
        nan_to_null(F.try_element_at(v, F.lit(2)).cast("double")).alias("lon"),
    )
