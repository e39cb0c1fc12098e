"""The case panel: enrichment, coverage pairing and gap filling.

enriched_panel
    Every case row with its area's region and income group, the population
    for its code and year, and cases per million inhabitants.
imputed_panel
    The enriched panel paired with Pol3 coverage by entity name and year,
    missing coverage filled with the entity's mean coverage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import exact, exact_ratio, per_million
from panelkit.functions.columns import EXACT_MEAN
from panelkit.operators.impute import pairing_weights, with_group_means
from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join
from panelkit.operators.reshape import unpivot_years

ENRICHED_COLUMNS = ["country", "code", "year", "num_cases", "region", "income_group",
                    "total_pop", "cases_per_million"]
IMPUTED_COLUMNS = ENRICHED_COLUMNS + ["pol3_immunization_rate"]
COVERAGE_VALUE = "pol3_immunization_rate"
# Exact decimal copy of the filled coverage, kept for means taken further on.
COVERAGE_EXACT = "pol3_exact"


def population_long(population_wide: DataFrame) -> DataFrame:
    """Wide population (one ``y<year>`` column per year) to ``code, year, total_pop``.

    One row per input row and year column, missing cells included; NaN is
    NULL and 0 is kept. Other columns are not values.
    """
    return unpivot_years(population_wide, {"country_code": "code"}, "total_pop")


def enriched_panel(cases: DataFrame, metadata: DataFrame, population: DataFrame,
                   max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Cases with region, income group, population and cases per million.

    ``cases``: country, code, year, num_cases. ``metadata``: code, region,
    income_group. ``population``: code, year, total_pop (long form). Both
    lookups are left joins on exact codes, so every case row is kept and a
    NULL code matches nothing. They are broadcast when their checked size
    allows, which keeps the case table from being shuffled at all.
    """
    with_meta = lookup_join(cases, metadata.select("code", "region", "income_group"), ["code"],
                            max_broadcast_rows=max_broadcast_rows)
    with_pop = lookup_join(with_meta, population.select("code", "year", "total_pop"),
                           ["code", "year"], max_broadcast_rows=max_broadcast_rows)
    return with_pop.select(
        "country", "code", "year", "num_cases", "region", "income_group", "total_pop",
        per_million("num_cases", "total_pop").alias("cases_per_million"),
    )


def pol3_coverage(coverage: DataFrame) -> DataFrame:
    """Coverage rows as ``country, year, pol3_immunization_rate`` (values over 100 kept)."""
    return coverage.select("country", "year", F.col("pol3").alias(COVERAGE_VALUE))


def imputed_panel(enriched: DataFrame, coverage: DataFrame, keep_exact: bool = False) -> DataFrame:
    """The enriched panel with Pol3 coverage attached by exact name and year, gaps filled.

    Each panel row pairs with every coverage row of its (country, year), so
    repeated coverage keys repeat it; an unmatched row is kept once with a
    NULL rate. NULL rates then take the country's mean over the paired rows;
    a country with no rate keeps its NULLs. Both tables cross the network once,
    dealt out by country. With ``keep_exact`` the result also carries ``pol3_exact``, the same coverage
    as an exact decimal (NULL where it has none), which
    :func:`panelkit.plans.periods.period_summary` averages without rounding drift.
    """
    paired = with_group_means(enriched.select(*ENRICHED_COLUMNS), pol3_coverage(coverage), "country", "year", COVERAGE_VALUE, each=True)
    gaps = (F.greatest("_m", F.lit(1)) - F.col("_c")).cast("int")
    rows = paired.withColumn("_value", F.explode(F.concat("_values", F.array_repeat(F.lit(None).cast("double"), gaps))))
    exact_value = F.when(F.col("_value").isNotNull(), exact("_value").cast(EXACT_MEAN)).otherwise(F.col("_exact_mean"))
    return rows.select(*ENRICHED_COLUMNS, F.coalesce("_value", "_mean").alias(COVERAGE_VALUE),
                       *([exact_value.alias(COVERAGE_EXACT)] if keep_exact else []))


def entity_panel_lookup(enriched: DataFrame, coverage: DataFrame, name: str) -> DataFrame:
    """All imputed-panel rows of one entity, matched exactly (no trimming or case folding).

    The name filter is applied to both inputs first, so the scans skip other
    entities' row groups and the entity's mean is computed from its rows only.
    """
    wanted = F.col("country") == F.lit(name)
    return imputed_panel(enriched.where(wanted), coverage.where(wanted))


def imputation_audit(enriched: DataFrame, coverage: DataFrame) -> DataFrame:
    """Per country: paired rows, observed, imputed and still-missing coverage, and the fill mean.

    Counted over the panel-coverage pairing before filling, without forming
    it: a panel row whose key has ``m`` coverage rows (``c`` with a value)
    pairs into ``max(m, 1)`` rows, ``c`` of them observed.
    """
    weights = pairing_weights(enriched.select("country", "year"), pol3_coverage(coverage),
                              ["country", "year"], COVERAGE_VALUE)
    agg = weights.groupBy("country").agg(
        F.sum(F.greatest(F.col("_m"), F.lit(1))).cast("long").alias("rows"),
        F.sum("_c").cast("long").alias("observed"),
        F.sum("_s").alias("_sum"), F.sum("_e").alias("_exact"), F.sum("_p").alias("_plain"),
    )
    missing = F.col("rows") - F.col("observed")
    has_mean = F.col("observed") > 0
    return agg.select(
        "country", "rows", "observed",
        F.when(has_mean, missing).otherwise(F.lit(0)).cast("long").alias("imputed"),
        F.when(has_mean, F.lit(0)).otherwise(missing).cast("long").alias("still_null"),
        F.when(F.col("_exact") == F.col("observed"), exact_ratio("_sum", "observed").cast("double"))
        .otherwise(F.col("_plain") / F.col("observed")).alias("country_mean"),
    )
