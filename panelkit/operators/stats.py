"""Grouped statistics: correlation and simple least-squares lines.

Built from Spark's population covariance and variance aggregates, which
merge partial results stably. Spark's own ``corr``/``regr_*`` raise under
ANSI mode when a variance is zero, so degenerate groups are detected with an
exact min == max test instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _moments(df: DataFrame, keys: Sequence[str], x: str, y: str,
             extra: dict[str, Column] | None = None) -> DataFrame:
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    return pairs.groupBy(*keys).agg(
        *[agg.alias(name) for name, agg in (extra or {}).items()],
        F.count(F.lit(1)).alias("n"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.covar_pop(x, y).alias("_cxy"),
        (F.min(x) == F.max(x)).alias("_x_const"),
        (F.min(y) == F.max(y)).alias("_y_const"),
    )


def pearson(df: DataFrame, keys: Sequence[str], x: str, y: str, min_rows: int = 2) -> DataFrame:
    """Per group with at least ``min_rows`` rows: ``n`` and ``pearson_r``.

    ``pearson_r`` is NULL when x or y is constant in the group.
    """
    m = _moments(df, keys, x, y).where(F.col("n") >= min_rows)
    r = F.when(~F.col("_x_const") & ~F.col("_y_const"),
               F.try_divide(F.col("_cxy"), F.sqrt(F.col("_vx") * F.col("_vy"))))
    return m.select(*keys, F.col("n").cast("long").alias("n"), r.alias("pearson_r"))


def least_squares(df: DataFrame, keys: Sequence[str], x: str, y: str,
                  extra: dict[str, Column] | None = None) -> DataFrame:
    """Per group with at least 2 rows and non-constant x: ``n, slope, intercept, r2``.

    The line minimises the squared residuals of y - (intercept + slope * x).
    ``r2`` = 1 - SS_res / SS_tot, which for this line equals
    cov(x, y)^2 / (var(x) var(y)); it is NULL when y is constant.
    ``extra`` names further aggregates over the same rows (those with x and
    y), computed in the same grouping and returned after ``r2``.
    """
    m = _moments(df, keys, x, y, extra).where((F.col("n") >= 2) & ~F.col("_x_const"))
    slope = F.try_divide(F.col("_cxy"), F.col("_vx"))
    r2 = F.when(~F.col("_y_const"), F.try_divide(F.col("_cxy") * F.col("_cxy"), F.col("_vx") * F.col("_vy")))
    return m.select(
        *keys,
        F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        r2.alias("r2"),
        *(extra or {}),
    )
