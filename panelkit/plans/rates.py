"""Group rates over the enriched panel: by income group, region and period.

Every rate table carries two measures that answer different questions:
``cases_per_million`` is the unweighted mean of the entities' own rates,
while the pooled rate divides summed cases by summed population.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import period_label, period_start
from panelkit.operators.aggregate import pooled_rates
from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join

# Relative standard deviation of the HyperLogLog++ sketch behind approximate
# distinct counts; 1% keeps estimates well inside a 5% error budget.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10_000


def group_year_rates(enriched: DataFrame) -> DataFrame:
    """Per income group and year: mean entity rate, summed cases and population, pooled rate.

    Rows without an income group are left out; groups compare exactly, so
    'Not classified' or a value with a trailing space is a group of its own.
    """
    rows = enriched.where(F.col("income_group").isNotNull())
    return pooled_rates(rows, ["income_group", "year"], "income_cases_per_million")


def region_year_rates(enriched: DataFrame) -> DataFrame:
    """Per region and year: the same measures as :func:`group_year_rates`."""
    rows = enriched.where(F.col("region").isNotNull())
    return pooled_rates(rows, ["region", "year"], "region_cases_per_million")


def period_group_rates(enriched: DataFrame) -> DataFrame:
    """Per income group and three-year period: mean entity rate and pooled rate."""
    rows = (enriched.where(F.col("income_group").isNotNull())
            .withColumn("year_group", period_start("year")))
    rates = pooled_rates(rows, ["income_group", "year_group"], "pooled_cases_per_million")
    return rates.select("income_group", "year_group", period_label("year_group").alias("period_label"),
                        "cases_per_million", "num_cases", "total_pop", "pooled_cases_per_million")


def approx_rate_percentiles(enriched: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per income group and year: row count and approximate median and 90th percentile
    of the row rates. The sketches merge map-side, so no group is gathered whole."""
    rows = enriched.where(F.col("income_group").isNotNull() & F.col("cases_per_million").isNotNull())
    agg = rows.groupBy("income_group", "year").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("cases_per_million", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("income_group", "year", "n",
                      F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_entities(enriched: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per income group and year: approximate number of distinct reporting entities."""
    rows = enriched.where(F.col("income_group").isNotNull())
    return rows.groupBy("income_group", "year").agg(
        F.approx_count_distinct("country", rsd).cast("double").alias("approx_entities"))


def group_year_coverage(coverage: DataFrame, metadata: DataFrame,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per income group and year: observed Pol3 coverage of the group's entities.

    The coverage counterpart of :func:`group_year_rates`: coverage rows with a
    value take their income group from the metadata by exact code (a
    size-checked lookup, so the coverage rows are not shuffled for it) and
    rows without a group are left out. ``entity_years`` counts the rows
    (repeats included); ``mean_coverage`` is their unweighted mean, next to
    the lowest and highest value. Nothing is gap-filled, and values above
    100 count as reported, as they do in the panel.
    """
    rows = lookup_join(coverage.where(F.col("pol3").isNotNull()).select("code", "year", "pol3"),
                       metadata.select("code", "income_group"), ["code"],
                       max_broadcast_rows=max_broadcast_rows)
    return rows.where(F.col("income_group").isNotNull()).groupBy("income_group", "year").agg(
        F.count(F.lit(1)).cast("long").alias("entity_years"),
        F.avg("pol3").alias("mean_coverage"),
        F.min("pol3").alias("min_coverage"),
        F.max("pol3").alias("max_coverage"),
    )
