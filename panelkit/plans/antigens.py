"""Long-form reshapes of the wide inputs and the per-antigen period bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import exact_mean, mean_band, period_label, period_start
from panelkit.operators.reshape import unpivot_columns
from panelkit.sources.tables import ANTIGENS

# Working coverage columns (as read by panelkit.sources.tables) and antigen names.
ANTIGEN_COLUMNS = [(src.removesuffix("_pct"), name) for src, name in ANTIGENS]


def coverage_long(coverage: DataFrame) -> DataFrame:
    """One row per coverage row and antigen: country, code, year, antigen, coverage.

    Missing cells are kept (NaN as NULL), values above 100 too; repeated
    input rows give repeated output rows.
    """
    return unpivot_columns(coverage, {"country": "country", "code": "code", "year": "year"},
                           ANTIGEN_COLUMNS, "antigen", "coverage")


def antigen_band_summary(coverage: DataFrame, code_length: int = 3) -> DataFrame:
    """Per entity, code, three-year period and antigen: mean coverage, row count and band.

    Only rows with a code of exactly ``code_length`` characters count, and
    for each antigen only rows with a value; the band uses the unrounded mean,
    summed exactly as decimals where they hold all values, so that it does not depend
    on row order.
    """
    rows = (coverage.where(F.col("code").isNotNull() & (F.length("code") == code_length))
            .withColumn("year_group", period_start("year")))
    # All five antigens are aggregated in one wide grouping, then turned into
    # rows: each (entity, code, period) key crosses the shuffle once, not
    # once per antigen.
    per_antigen = [F.struct(F.lit(name).alias("antigen"),
                            exact_mean(col).alias("_exact"), F.avg(col).alias("_mean"),
                            F.count(col).cast("long").alias("rows")).alias(f"_{col}")
                   for col, name in ANTIGEN_COLUMNS]
    wide = rows.groupBy("country", "code", "year_group").agg(*per_antigen)
    long = wide.select("country", "code", "year_group",
                       F.inline(F.array(*[f"_{col}" for col, _ in ANTIGEN_COLUMNS])))
    return long.where(F.col("rows") > 0).select(
        "country", "code", "year_group", period_label("year_group").alias("period_label"),
        "antigen", F.coalesce(F.col("_exact").cast("double"), "_mean").alias("coverage"), "rows",
        mean_band("_exact", "_mean").alias("category"))
