"""Period summaries for the vaccination map and the reports built on them.

period_summary
    Per entity and three-year period: mean coverage, mean rate and mean
    population, a coverage band and a marker size.
geo_overlay
    Summary rows that can be drawn as map points.
period_frames
    One animation frame per period: an area layer and a point layer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import exact_mean, marker_size, mean_band, period_label, period_start, round_half_even
from panelkit.functions.columns import EXACT_MEAN
from panelkit.operators.impute import with_group_means
from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join, materialized
from panelkit.operators.ordering import global_position, top_k_per_group
from panelkit.operators.reshape import packed_groups
from panelkit.operators.stats import least_squares, pearson
from panelkit.plans.panel import COVERAGE_VALUE, pol3_coverage
from panelkit.plans.rates import QUANTILE_ACCURACY
from panelkit.session import new_run_folder
from panelkit.sources.publish import export_partitioned

SUMMARY_KEY = ["country", "code", "year_group", "income_group"]
SUMMARY_COLUMNS = ["country", "code", "year_group", "period_label", "income_group",
                   "pol3_immunization_rate", "cases_per_million", "total_pop",
                   "vaccination_category", "bubble_size"]
OVERLAY_COLUMNS = SUMMARY_COLUMNS + ["lat", "lon"]
# Length of the entity codes drawn on the map; longer codes are aggregates.
MAP_CODE_LENGTH = 3


def period_summary(imputed: DataFrame) -> DataFrame:
    """Per (country, code, period, income group): means, band and marker size.

    Uses imputed-panel rows with coverage, rate, code and income group, and a
    code of exactly three characters. These filters reach the case scan and
    the lookup joins; the coverage means were computed before them. The band
    uses the unrounded mean coverage, summed exactly as decimals (from the
    panel's ``pol3_exact`` column when it has one), so that a mean lying on
    a band's lower bound gets that band however the rows were partitioned.
    """
    coverage = F.col("pol3_exact") if "pol3_exact" in imputed.columns else None
    rows = imputed.where(
        F.col("pol3_immunization_rate").isNotNull()
        & F.col("cases_per_million").isNotNull()
        & F.col("code").isNotNull()
        & (F.length("code") == MAP_CODE_LENGTH)
        & F.col("income_group").isNotNull())
    grouped = rows.withColumn("year_group", period_start("year")).groupBy(*SUMMARY_KEY).agg(
        exact_mean(COVERAGE_VALUE, coverage).alias("_exact"),
        F.avg(COVERAGE_VALUE).alias("_coverage"),
        F.avg("cases_per_million").alias("cases_per_million"),
        F.avg("total_pop").alias("total_pop"),
    )
    return _summary_columns(grouped)


def _summary_columns(grouped: DataFrame) -> DataFrame:
    """Period rows from grouped means (``_exact``: mean coverage as a decimal, NULL where it has none)."""
    return grouped.select(
        "country", "code", "year_group", period_label("year_group").alias("period_label"),
        "income_group", F.coalesce(F.col("_exact").cast("double"), "_coverage").alias("pol3_immunization_rate"),
        "cases_per_million", "total_pop",
        mean_band("_exact", "_coverage").alias("vaccination_category"),
        marker_size("cases_per_million").alias("bubble_size"),
    )


def period_summary_from_panel(enriched: DataFrame, coverage: DataFrame) -> DataFrame:
    """The same rows as ``period_summary(imputed_panel(enriched, coverage))``, built leaner.

    Panel rows are not repeated for each coverage row of their key: they are weighted by the number, and
    coverage comes as the sum of the observed values and the country's mean for the others. Weighted
    means equal the plain means over the repeated rows; the coverage mean is still summed
    exactly. Both tables cross the network once, dealt out by country, and all groupings follow in place.
    """
    paired = with_group_means(enriched.select("country", "code", "year", "income_group", "cases_per_million", "total_pop"),
                              pol3_coverage(coverage), "country", "year", COVERAGE_VALUE)
    rows = paired.where(
        F.col("_mean").isNotNull() & F.col("cases_per_million").isNotNull() & F.col("code").isNotNull()
        & (F.length("code") == MAP_CODE_LENGTH) & F.col("income_group").isNotNull())
    w = F.greatest("_m", F.lit(1))
    gaps = w - F.col("_c")
    # decimal(9,0) x decimal(28,20) is exact in 38 digits and holds every value that EXACT_VALUE does.
    filled = F.when(gaps > 0, gaps.cast("decimal(9,0)") * F.col("_exact_mean").cast("decimal(28,20)"))
    grouped = (rows.withColumn("year_group", period_start("year"))
               .groupBy(*SUMMARY_KEY)
               .agg(F.sum("_s").alias("_observed"), F.sum(filled).alias("_filled"),
                    F.sum(w).alias("_w_sum"),
                    F.sum(F.col("_e") + F.when(F.col("_exact_mean").isNotNull(), gaps).otherwise(0)).alias("_w_exact"),
                    F.sum(F.coalesce("_p", F.lit(0.0)) + F.when(gaps > 0, gaps * F.col("_mean")).otherwise(0.0)).alias("_plain_sum"),
                    F.sum(w * F.col("cases_per_million")).alias("_rate_sum"),
                    F.sum(w * F.col("total_pop")).alias("_pop_sum")))
    # One digit less than a decimal can have, so that the sum of both keeps all places.
    part = lambda c: F.coalesce(F.col(c).cast("decimal(37,20)"), F.lit(0).cast("decimal(37,20)"))
    means_row = grouped.select(
        *SUMMARY_KEY,
        F.when(F.col("_w_exact") == F.col("_w_sum"),
               F.try_divide(part("_observed") + part("_filled"), F.col("_w_sum").cast("decimal(20,0)")).cast(EXACT_MEAN)).alias("_exact"),
        (F.col("_plain_sum") / F.col("_w_sum")).alias("_coverage"),
        (F.col("_rate_sum") / F.col("_w_sum")).alias("cases_per_million"),
        (F.col("_pop_sum") / F.col("_w_sum")).alias("total_pop"),
    )
    return _summary_columns(means_row)


def _with_points(summary: DataFrame, coordinates: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Summary rows with lat/lon where the row is drawable as a point, else NULL."""
    joined = lookup_join(summary, coordinates.select("country", "lat", "lon"), ["country"],
                         max_broadcast_rows=max_broadcast_rows)
    drawable = (F.col("lat").isNotNull() & F.col("lon").isNotNull()
                & (F.col("cases_per_million") >= 0))
    return joined.select(
        *SUMMARY_COLUMNS,
        F.when(drawable, F.col("lat")).alias("lat"),
        F.when(drawable, F.col("lon")).alias("lon"),
    )


def geo_overlay(summary: DataFrame, coordinates: DataFrame,
                max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Summary rows whose country has coordinates (exact name) and whose rate is >= 0."""
    rows = summary.where(F.col("cases_per_million") >= 0)
    joined = lookup_join(rows, coordinates.select("country", "lat", "lon"), ["country"], how="inner",
                         max_broadcast_rows=max_broadcast_rows)
    return joined.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(*OVERLAY_COLUMNS)


def map_layers(summary: DataFrame, coordinates: DataFrame,
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Every summary row with the point coordinates of its overlay row, or NULL without one."""
    return _with_points(summary, coordinates, max_broadcast_rows)


def period_frames(summary: DataFrame, coordinates: DataFrame,
                  max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """One row per period: frame_index, the area layer and the point layer.

    Both layers come from one pass over the summary with coordinates
    attached; a period without points gets an empty point array. Elements
    are sorted by country, then code. Each frame holds a whole period, so
    frame size grows with the number of entities per period, and only a few
    frames are packed at a time.
    """
    layers = materialized(_with_points(summary, coordinates, max_broadcast_rows), "frame_layers")
    # Periods are numbered before they are packed: numbering them afterwards would
    # send every packed frame through one task.
    numbers = materialized(_frame_index(layers), "frame_numbers")
    return _packed_frames(lookup_join(layers, numbers, ["year_group"], max_broadcast_rows=max_broadcast_rows))


def write_period_frames(summary: DataFrame, coordinates: DataFrame, folder: str,
                        max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> None:
    """Write the rows of :func:`period_frames` to ``folder``, replacing earlier output.

    A frame takes many times the memory of its file while it is packed and written. So
    frames are written one after another, each in a job and a file of its own,
    and no executor ever holds two. The layers are first split by period,
    so every job reads its own rows only.
    """
    layers = _with_points(summary, coordinates, max_broadcast_rows)
    split = new_run_folder(summary.sparkSession, "written/frame_layers")
    export_partitioned(layers, split, ["year_group"])
    layers = summary.sparkSession.read.schema(layers.schema).parquet(split)
    _packed_frames(layers.withColumn("frame_index", F.lit(0)).limit(0)).write.mode("overwrite").parquet(folder)
    for period in _frame_index(layers).collect():
        rows = layers.where(F.col("year_group").eqNullSafe(F.lit(period["year_group"])))
        _packed_frames(rows.withColumn("frame_index", F.lit(period["frame_index"])), at_once=1).write.mode("append").parquet(folder)


def _packed_frames(numbered: DataFrame, at_once: int = 3) -> DataFrame:
    """Layer rows with their ``frame_index`` packed into one row per period."""
    area = F.struct("code", "country", F.col("pol3_immunization_rate").alias("coverage"), F.col("vaccination_category").alias("category"))
    point = F.struct("country", "lat", "lon", "bubble_size", round_half_even("cases_per_million", 2).alias("cases_rounded"))
    return packed_groups(numbered.withColumns({"areas": area, "points": F.when(F.col("lat").isNotNull(), point)}),
                         "year_group", along=["period_label", "frame_index"], lists=["areas", "points"],
                         sort_by=["country", "code", "income_group", "lat", "lon"], at_once=at_once)


def _frame_index(layers: DataFrame) -> DataFrame:
    """Periods with their ``frame_index``. A row per period, so one task can number them."""
    index = F.row_number().over(Window.orderBy("year_group")).cast("int").alias("frame_index")
    return layers.select("year_group").distinct().select("year_group", index)


FRAMES_LONG_COLUMNS = ["year_group", "period_label", "frame_index", "layer", "country", "code",
                       "coverage", "category", "lat", "lon", "bubble_size", "cases_rounded"]


def period_frames_long(summary: DataFrame, coordinates: DataFrame,
                       max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The frames of :func:`period_frames` as long rows: one per layer element.

    Each summary row gives an ``areas`` row (coverage and band) and, when
    drawable, a ``points`` row (coordinates, marker size, rounded rate);
    fields of the other layer are NULL. ``country`` and ``code`` order the
    elements within a layer. Unlike the nested frames, no step gathers a
    period: the layers come from one pass over the summary (written once to
    the shared folder), and only the list of periods, bounded by the year
    span and size-checked, is numbered in one task and broadcast.
    """
    layers = materialized(_with_points(summary, coordinates, max_broadcast_rows), "frame_layers")
    no_double = F.lit(None).cast("double")
    area = F.struct(F.lit("areas").alias("layer"),
                    F.col("pol3_immunization_rate").alias("coverage"),
                    F.col("vaccination_category").alias("category"),
                    no_double.alias("lat"), no_double.alias("lon"),
                    no_double.alias("bubble_size"), no_double.alias("cases_rounded"))
    point = F.when(F.col("lat").isNotNull(), F.struct(
        F.lit("points").alias("layer"), no_double.alias("coverage"),
        F.lit(None).cast("string").alias("category"), "lat", "lon", "bubble_size",
        round_half_even("cases_per_million", 2).alias("cases_rounded")))
    rows = (layers.select("year_group", "period_label", "country", "code",
                          F.explode(F.array(area, point)).alias("_e"))
            .where(F.col("_e").isNotNull())
            .select("year_group", "period_label", "country", "code", "_e.*"))
    return lookup_join(rows, _frame_index(layers), ["year_group"], max_broadcast_rows=max_broadcast_rows
                       ).select(*FRAMES_LONG_COLUMNS)


def first_period_view(summary: DataFrame, coordinates: DataFrame,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Summary rows of the earliest period, with point coordinates where they exist.

    The summary is written once to the shared folder; the earliest period
    and its rows are then read from that (much smaller) table, so the inputs
    behind the summary are read once rather than once for the period and
    again for its rows.
    """
    summary = materialized(summary, "period_summary")
    first = summary.select(F.min("year_group")).scalar()
    rows = summary.where(F.col("year_group") == first)
    return _with_points(rows, coordinates, max_broadcast_rows)


def ordered_period_summary(summary: DataFrame) -> DataFrame:
    """The summary with a global ``position`` by period start, country, code, income group.

    A global sort reads its input twice, first for the bounds of its ranges. So the summary
    is written once to the shared folder rather than computed for both.
    """
    order = ["year_group", "country", "code", "income_group"]
    positioned = global_position(materialized(summary, "period_summary"), [F.asc(c) for c in order])
    return positioned.select("position", *SUMMARY_COLUMNS)


def band_period_counts(summary: DataFrame) -> DataFrame:
    """Per period and coverage band: entities, their mean rate and summed population."""
    return summary.groupBy("year_group", "period_label", "vaccination_category").agg(
        F.count(F.lit(1)).cast("long").alias("entities"),
        F.avg("cases_per_million").alias("mean_cases_per_million"),
        F.sum("total_pop").alias("total_pop_sum"),
    )


def income_band_matrix(summary: DataFrame) -> DataFrame:
    """Per income group and coverage band, across periods: entity-periods and their means."""
    return summary.groupBy("income_group", "vaccination_category").agg(
        F.count(F.lit(1)).cast("long").alias("entity_periods"),
        F.avg("cases_per_million").alias("mean_cases_per_million"),
        F.avg("pol3_immunization_rate").alias("mean_coverage"),
    )


def top_burden_per_period(summary: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` entities with the highest mean rate in each period, ranked 1..k."""
    order = [F.desc("cases_per_million"), F.asc("country"), F.asc("code"), F.asc("income_group")]
    top = top_k_per_group(summary, ["year_group"], order, k)
    return top.select("year_group", "period_label", "rank", "country", "code", "income_group",
                      "cases_per_million", "pol3_immunization_rate")


def band_transitions(summary: DataFrame) -> DataFrame:
    """Each entity's band in a period next to its band in its next summarised period.

    The window holds one entity's periods, a number bounded by the year span.
    """
    w = Window.partitionBy("country", "code", "income_group").orderBy("year_group")
    nxt = summary.select(
        "country", "code", "income_group",
        F.col("year_group").alias("from_year_group"),
        F.lead("year_group").over(w).alias("to_year_group"),
        F.col("vaccination_category").alias("from_category"),
        F.lead("vaccination_category").over(w).alias("to_category"),
        (F.lead("pol3_immunization_rate").over(w) - F.col("pol3_immunization_rate")).alias("coverage_change"),
        (F.lead("cases_per_million").over(w) - F.col("cases_per_million")).alias("rate_change"),
    )
    return nxt.where(F.col("to_year_group").isNotNull())


def coverage_case_correlation(summary: DataFrame) -> DataFrame:
    """Per period with at least two rows: Pearson correlation of mean coverage and mean rate."""
    r = pearson(summary, ["year_group", "period_label"], "pol3_immunization_rate", "cases_per_million")
    return r.select("year_group", "period_label", "n", "pearson_r")


def coverage_case_fit(summary: DataFrame) -> DataFrame:
    """Per income group: least-squares line of mean rate on mean coverage, with r2."""
    return least_squares(summary, ["income_group"], "pol3_immunization_rate", "cases_per_million")


def approx_coverage_quantiles(summary: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per period: row count and approximate quartiles of mean coverage."""
    agg = summary.groupBy("year_group", "period_label").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("pol3_immunization_rate", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    )
    return agg.select("year_group", "period_label", "n", F.col("_q")[0].alias("q25"),
                      F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"))
