"""Compare a revised case file with the one in use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS
from panelkit.plans.panel import enriched_panel
from panelkit.plans.rates import group_year_rates

# Sums of the same doubles in another order differ by far less than this share.
TOLERANCE = 1e-9


def differs(a: str, b: str, tolerance: float = TOLERANCE) -> Column:
    """True if just one value is NULL, or they differ by more than ``tolerance`` of the larger one."""
    x, y = F.col(a), F.col(b)
    size = F.greatest(F.abs(x), F.abs(y))
    far = (F.abs(x - y) > tolerance * size) | (size == float("inf"))
    return ~x.eqNullSafe(y) & (x.isNull() | y.isNull() | far)


def edition_impact(current: DataFrame, revised: DataFrame, metadata: DataFrame, population: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per income group and year: the pooled rate in two editions of the case table, and what changes.

    ``status`` is 'added' or 'removed' where one edition alone has the group and year,
    'changed' where cases or rate differ by more than rounding, else 'unchanged'.
    ``change`` is the revised rate minus the current one.
    """
    def rates(cases: DataFrame, edition: str) -> DataFrame:
        pooled = group_year_rates(enriched_panel(cases, metadata, population, max_broadcast_rows))
        return pooled.select("income_group", "year", F.lit(True).alias(f"in_{edition}"), F.col("num_cases").alias(f"{edition}_cases"),
                             F.col("income_cases_per_million").alias(f"{edition}_rate"))

    both = rates(current, "current").join(rates(revised, "revised"), ["income_group", "year"], "full")
    status = (F.when(F.isnull("in_current"), "added").when(F.isnull("in_revised"), "removed")
              .when(differs("current_cases", "revised_cases") | differs("current_rate", "revised_rate"), "changed")
              .otherwise("unchanged"))
    change = F.col("revised_rate") - F.col("current_rate")
    return both.withColumn("status", status).select(
        "income_group", "year", "status", "current_cases", "revised_cases", "current_rate", "revised_rate",
        F.when((F.col("status") == "unchanged") & change.isNotNull(), 0.0).otherwise(change).alias("change"))
