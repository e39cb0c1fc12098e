"""How entities develop over the years: coverage trends, gaps, and the end of cases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import period_label, period_start
from panelkit.operators.stats import least_squares


def coverage_trend(coverage: DataFrame) -> DataFrame:
    """Per entity: least-squares line of observed Pol3 coverage on year.

    Uses the entity's coverage rows with a value (repeats counted). One row
    per entity with at least two rows in more than one year: ``n``,
    ``first_year``, ``last_year``, ``slope`` (percentage points per year),
    ``intercept`` (at year 0), and ``r2`` (NULL when coverage is constant).
    A falling slope flags an entity whose coverage is slipping.
    """
    rows = coverage.where(F.col("pol3").isNotNull()).select(
        "country", F.col("year").cast("double").alias("year"), "pol3")
    # The year span rides in the fit's own grouping: one pass, one shuffle.
    fit = least_squares(rows, ["country"], "year", "pol3",
                        extra={"first_year": F.min("year").cast("int"),
                               "last_year": F.max("year").cast("int")})
    return fit.select("country", "n", "first_year", "last_year", "slope", "intercept", "r2")


def panel_gap_report(cases: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per entity: years with case rows, years with coverage rows, and the years only one has.

    ``case_years_without_coverage`` are the years whose coverage the imputed
    panel fills with the entity mean; ``coverage_years_without_cases`` are
    coverage years that never reach the panel (and do not count toward the
    mean). Names compare exactly. Both sides are reduced to distinct
    (entity, year) keys before a full outer join.
    """
    case_keys = cases.select("country", "year").distinct().withColumn("_case", F.lit(True))
    cov_keys = coverage.select("country", "year").distinct().withColumn("_cov", F.lit(True))
    keys = case_keys.join(cov_keys, ["country", "year"], "full")
    has_case, has_cov = F.col("_case").isNotNull(), F.col("_cov").isNotNull()
    return keys.groupBy("country").agg(
        F.count_if(has_case).cast("long").alias("case_years"),
        F.count_if(has_cov).cast("long").alias("coverage_years"),
        F.count_if(has_case & ~has_cov).cast("long").alias("case_years_without_coverage"),
        F.count_if(has_cov & ~has_case).cast("long").alias("coverage_years_without_cases"),
    )


def elimination_timeline(cases: DataFrame) -> DataFrame:
    """Per entity: when cases peaked, when they last occurred, since when it is free of them, and how often they returned.

    A year is a case year when any of its rows has a value above 0, a free year when it has
    only other values, and unknown without any. Cases have returned in a case year that
    follows an earlier one and whose three nearest earlier known years are all free.
    Rows are reduced to one per entity and year first, so a window holds no more than an entity's years.
    """
    years = (cases.groupBy("country", "year").agg(F.max("num_cases").alias("most"))
             .withColumn("has_cases", F.col("most") > 0))
    known = Window.partitionBy("country", F.col("most").isNotNull())
    by_year = known.orderBy("year")
    before = by_year.rowsBetween(Window.unboundedPreceding, -1)
    returned = F.col("has_cases") & F.max("has_cases").over(before)
    for years_back in (1, 2, 3):
        returned &= ~F.lag("has_cases", years_back).over(by_year)
    marked = years.select(
        "*", returned.alias("returned"), F.max(F.when(F.col("has_cases"), F.col("year"))).over(known).alias("last_case"))
    free = ~F.col("has_cases") & (F.col("last_case").isNull() | (F.col("year") > F.col("last_case")))
    peak = F.max(F.when(F.col("has_cases"), F.struct("most", (-F.col("year")).alias("earliness"))))
    return marked.groupBy("country").agg(
        peak.alias("peak"), F.max("last_case").alias("last_case_year"),
        F.min(F.when(free, F.col("year"))).alias("free_since"),
        F.count_if(free).alias("free_years"), F.count_if("returned").alias("returns"),
    ).select("country", (-F.col("peak.earliness")).alias("peak_year"), F.col("peak.most").alias("peak_cases"),
             "last_case_year", "free_since", "free_years", "returns")


def coverage_fill_error(cases: DataFrame, coverage: DataFrame) -> DataFrame:
    """How far filled-in Pol3 coverage lies from the truth, per period and way to fill it.

    Every known value is hidden in turn and estimated from the entity's other known
    values: by their mean (``entity_mean``, as in the gap-filled panel), and on the straight
    line between the nearest known years before and after (``interpolated``; beyond the first
    or last of them, the nearest value). A value is the mean of an entity-year's finite
    coverage rows, and counts if the case table has that entity-year too.

    Rows are reduced to entity-years before they meet, so a window holds an entity's
    years, a number bounded by the year span.
    """
    known = (coverage.where(F.abs("pol3") < float("inf")).groupBy("country", "year").agg(F.avg("pol3").alias("value"))
             .join(cases.select("country", "year").distinct().hint("shuffle_merge"), ["country", "year"], "left_semi"))
    years = Window.partitionBy("country").orderBy("year")
    before, after = years.rowsBetween(Window.unboundedPreceding, -1), years.rowsBetween(1, Window.unboundedFollowing)
    point = F.struct("year", "value")
    hidden = known.select("year", "value", F.lag(point).over(years).alias("last"), F.lead(point).over(years).alias("next"),
                          *(F.struct(F.count("value").over(w).alias("n"), F.coalesce(F.sum("value").over(w), F.lit(0.0)).alias("sum"))
                            .alias(name) for name, w in (("before", before), ("after", after))))
    hidden = hidden.where(F.col("last").isNotNull() | F.col("next").isNotNull())
    mean = (F.col("before.sum") + F.col("after.sum")) / (F.col("before.n") + F.col("after.n"))
    share = (F.col("year") - F.col("last.year")) / (F.col("next.year") - F.col("last.year"))
    line = F.coalesce(F.col("last.value") + (F.col("next.value") - F.col("last.value")) * share, "last.value", "next.value")
    error = lambda name, estimate: F.struct(F.lit(name).alias("method"), (estimate - F.col("value")).alias("error"))
    errors = hidden.select(period_start("year").alias("year_group"),
                           F.inline(F.array(error("entity_mean", mean), error("interpolated", line))))
    return errors.groupBy("method", "year_group").agg(
        F.count(F.lit(1)).alias("n"), F.avg("error").alias("bias"), F.avg(F.abs("error")).alias("mean_abs_error")).select(
        "method", "year_group", period_label("year_group").alias("period_label"), "n", "bias", "mean_abs_error")
