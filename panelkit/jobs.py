"""Runnable jobs: each takes a SparkSession and the folder holding the five inputs.

A job reads the inputs it needs (by column name), builds its plan and
returns the result as a DataFrame; jobs that publish tables write them
first and return what they wrote, read back. Jobs that write take an output
folder; by default they use a fresh folder below the cluster's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, materialized
from panelkit.plans import (antigens, charts, editions, effects, maps, outbreaks as outbreak_plans, panel, periods, quality,
                            rates, spellings, trajectories, trends)
from panelkit.session import new_run_folder, shared_folder
from panelkit.sources.editions import edition_runs, record_edition
from panelkit.sources.publish import export_partitioned, publish_run, read_published
from panelkit.sources.published import PublishedPanel
from panelkit.sources.tables import CASES, COORDINATES, COVERAGE, PanelInputs, PanelPaths, cases_working
from panelkit.streaming import panel as streaming


def _inputs(spark: SparkSession, folder: str) -> PanelInputs:
    return PanelInputs.from_folder(spark, folder)


def _raw(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _enriched_from(i: PanelInputs) -> DataFrame:
    return panel.enriched_panel(i.cases, i.metadata, panel.population_long(i.population_wide))


def _summary_from(i: PanelInputs) -> DataFrame:
    return periods.period_summary_from_panel(_enriched_from(i), i.coverage)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched_from(_inputs(spark, folder))


def _imputed(spark: SparkSession, folder: str) -> DataFrame:
    i = _inputs(spark, folder)
    return panel.imputed_panel(_enriched_from(i), i.coverage)


def _summary(spark: SparkSession, folder: str) -> DataFrame:
    return _summary_from(_inputs(spark, folder))


# Panel -----------------------------------------------------------------------

def enriched_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every case row with region, income group, population and cases per million."""
    return _enriched(spark, folder)


def imputed_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched panel with Pol3 coverage by name and year, gaps filled with entity means."""
    return _imputed(spark, folder)


def panel_from_csv(spark: SparkSession, files: PublishedPanel, output: str | None = None) -> DataFrame:
    """The gap-filled panel from the four CSV files as published.

    Also writes their income group and year rates, as the table ``group_year_rates`` in
    ``output``. The case table is parsed once for both.
    """
    output = output or new_run_folder(spark, "panel_from_csv")
    enriched = materialized(panel.enriched_panel(files.read_cases(spark), files.read_metadata(spark),
                                                 panel.population_long(files.read_population(spark))), "enriched_panel")
    rates.group_year_rates(enriched).write.mode("overwrite").parquet(f"{output}/group_year_rates")
    return panel.imputed_panel(enriched, files.read_coverage(spark))


def busiest_entity(spark: SparkSession, folder: str) -> str | None:
    """The entity with the most case rows (ties by name): the default detail view."""
    top = (_inputs(spark, folder).cases.groupBy("country").count()
           .orderBy(F.desc("count"), F.asc("country")).limit(1).collect())
    return top[0]["country"] if top else None


def entity_panel_lookup(spark: SparkSession, folder: str, name: str | None = None) -> DataFrame:
    """All gap-filled panel rows of entity ``name`` (default: the busiest entity)."""
    if name is None:
        name = busiest_entity(spark, folder) or ""
    i = _inputs(spark, folder)
    return panel.entity_panel_lookup(_enriched_from(i), i.coverage, name)


def imputation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: observed, imputed and still-missing coverage rows and the fill mean."""
    i = _inputs(spark, folder)
    return panel.imputation_audit(_enriched_from(i), i.coverage)


def population_long(spark: SparkSession, folder: str) -> DataFrame:
    """The wide population table as one row per code and year."""
    return panel.population_long(_raw(spark, PanelPaths.in_folder(folder).population))


def coverage_long(spark: SparkSession, folder: str) -> DataFrame:
    """Coverage as one row per entity, year and antigen."""
    return antigens.coverage_long(_inputs(spark, folder).coverage)


def antigen_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity, period and antigen: mean coverage, rows and band."""
    return antigens.antigen_band_summary(_inputs(spark, folder).coverage)


def coverage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: least-squares trend of observed Pol3 coverage over the years."""
    return trends.coverage_trend(_inputs(spark, folder).coverage)


def elimination_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: peak and last case year, the years free of cases since, and returns of cases."""
    return trends.elimination_timeline(_inputs(spark, folder).cases)


def coverage_fill_error(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: how far coverage filled with entity means or by interpolation lies from known values."""
    i = _inputs(spark, folder)
    return trends.coverage_fill_error(i.cases, i.coverage)


def panel_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: case and coverage years, and the years only one of the two tables has."""
    i = _inputs(spark, folder)
    return trends.panel_gap_report(i.cases, i.coverage)


# Rates and charts ------------------------------------------------------------

def group_year_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group and year: mean entity rate and pooled cases per million."""
    return rates.group_year_rates(_enriched(spark, folder))


def region_year_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and year: mean entity rate and pooled cases per million."""
    return rates.region_year_rates(_enriched(spark, folder))


def period_group_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group and three-year period: mean entity rate and pooled rate."""
    return rates.period_group_rates(_enriched(spark, folder))


def group_year_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group and year: entity-years with Pol3 coverage, their mean, lowest and highest."""
    i = _inputs(spark, folder)
    return rates.group_year_coverage(i.coverage, i.metadata)


def approx_rate_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group and year: approximate median and 90th percentile of entity rates."""
    return rates.approx_rate_percentiles(_enriched(spark, folder))


def approx_distinct_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group and year: approximate number of reporting entities."""
    return rates.approx_distinct_entities(_enriched(spark, folder))


def stacked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, ranked and stacked pooled rates per income group and year."""
    return charts.stacked_series(rates.group_year_rates(_enriched(spark, folder)))


def region_stacked_series(spark: SparkSession, folder: str) -> DataFrame:
    """Dense, ranked and stacked pooled rates per region and year."""
    return charts.stacked_series(rates.region_year_rates(_enriched(spark, folder)),
                                 group="region", rate_col="region_cases_per_million")


def series_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Stack order of the income-group series with their zero-filled mean rates."""
    return charts.series_ranking(rates.group_year_rates(_enriched(spark, folder)))


def income_group_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Wide year-by-income-group matrix of pooled rates, zero where missing."""
    return charts.income_group_matrix(rates.group_year_rates(_enriched(spark, folder)))


# Period summary and map --------------------------------------------------------

def period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity and three-year period: mean coverage, rate, population, band and size."""
    return _summary(spark, folder)


def geo_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Period summary rows drawable as map points."""
    i = _inputs(spark, folder)
    return periods.geo_overlay(_summary_from(i), i.coordinates)


def nearby_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per map point: the points of other entities within 100 km in its period, and their case rates."""
    return maps.nearby_rates(geo_overlay(spark, folder))


def map_markers(spark: SparkSession, folder: str) -> DataFrame:
    """Map points merged into markers per period, zoom level and tile."""
    return maps.map_markers(geo_overlay(spark, folder))


def outbreaks(spark: SparkSession, folder: str) -> DataFrame:
    """Cases within 25 km and a year of each other, joined into outbreaks."""
    i = _inputs(spark, folder)
    return outbreak_plans.outbreaks(i.cases, i.coordinates)


def period_frames(spark: SparkSession, folder: str) -> DataFrame:
    """One map animation frame per period with its area and point layers."""
    i = _inputs(spark, folder)
    return periods.period_frames(_summary_from(i), i.coordinates)


def period_frames_long(spark: SparkSession, folder: str) -> DataFrame:
    """The map frames as long rows, one per area or point element, with the frame index."""
    i = _inputs(spark, folder)
    return periods.period_frames_long(_summary_from(i), i.coordinates)


def first_period_view(spark: SparkSession, folder: str) -> DataFrame:
    """The map's opening view: the earliest period's rows with point coordinates."""
    i = _inputs(spark, folder)
    return periods.first_period_view(_summary_from(i), i.coordinates)


def ordered_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The period summary with a global position by period, country, code, income group."""
    return periods.ordered_period_summary(_summary(spark, folder))


def band_period_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Entities per coverage band and period, with mean rate and summed population."""
    return periods.band_period_counts(_summary(spark, folder))


def income_band_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-periods per income group and coverage band, with mean rate and coverage."""
    return periods.income_band_matrix(_summary(spark, folder))


def top_burden_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entities with the highest mean rate in each period."""
    return periods.top_burden_per_period(_summary(spark, folder))


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Each entity's band per period next to its band in its next summarised period."""
    return periods.band_transitions(_summary(spark, folder))


def coverage_case_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: correlation of entities' mean coverage and mean rate."""
    return periods.coverage_case_correlation(_summary(spark, folder))


def coverage_case_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per income group: least-squares line of mean rate on mean coverage."""
    return periods.coverage_case_fit(_summary(spark, folder))


def approx_coverage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per period: approximate quartiles of entity mean coverage."""
    return periods.approx_coverage_quantiles(_summary(spark, folder))


def trajectory_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Entities in five clusters of similar coverage and case rates over the periods."""
    return trajectories.trajectory_groups(_summary(spark, folder))


def coverage_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Per lag of 0 to 5 years: how case rates respond to coverage, between-entity and yearly levels taken out."""
    i = _inputs(spark, folder)
    return effects.coverage_effect(_enriched_from(i), i.coverage)


# Input checks ----------------------------------------------------------------

def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-violation counts per input table and rule."""
    p = PanelPaths.in_folder(folder)
    return quality.validate_inputs(_raw(spark, p.cases), _raw(spark, p.coverage),
                                   _raw(spark, p.metadata), _raw(spark, p.population))


def unmatched_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Case codes and entities without a partner row, with the case rows affected."""
    p = PanelPaths.in_folder(folder)
    return quality.unmatched_keys_report(_raw(spark, p.cases), _raw(spark, p.metadata),
                                         _raw(spark, p.population), _raw(spark, p.coverage),
                                         _raw(spark, p.coordinates))


def conflicting_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entity-years repeated in the case or coverage table and whether their values differ."""
    p = PanelPaths.in_folder(folder)
    return quality.conflicting_key_report(_raw(spark, p.cases), _raw(spark, p.coverage))


def case_series_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity of the case table: span, present and missing years, repeats, missing values."""
    return quality.case_series_completeness(_raw(spark, PanelPaths.in_folder(folder).cases))


def quarantine_cases(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Split raw case rows into clean and quarantined tables; return the quarantined rows.

    The clean rows go to the folder ``clean`` of ``output``, with the input's columns, and the
    others to ``quarantine``, with their reason. Earlier output is replaced.
    """
    output = output or new_run_folder(spark, "quarantine_cases")
    routed = quality.route_cases(_raw(spark, PanelPaths.in_folder(folder).cases))
    clean, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    routed.where(clean).drop("reason").write.mode("overwrite").parquet(f"{output}/clean")
    routed.where(bad).write.mode("overwrite").parquet(f"{output}/quarantine")
    return quality.quarantined_view(spark.read.schema(routed.schema).parquet(f"{output}/quarantine"))


def entity_spellings(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every spelling of an area name with the one to use, and the case and coverage tables rewritten with it.

    The rewritten tables go to ``output`` under their own names, so it can serve as an input folder for
    them. Earlier output is replaced.
    """
    output = output or new_run_folder(spark, "entity_spellings")
    p = PanelPaths.in_folder(folder)
    tables = {CASES: (_raw(spark, p.cases), "entity"), COVERAGE: (_raw(spark, p.coverage), "entity"),
              COORDINATES: (_raw(spark, p.coordinates), "country")}
    found = spellings.entity_spellings(tables, leading=CASES)
    for source in (CASES, COVERAGE):
        spellings.respelled(*tables[source], found, source).write.mode("overwrite").parquet(f"{output}/{source}.parquet")
    return found


def edition_impact(spark: SparkSession, folder: str, current: DataFrame, revised: DataFrame) -> DataFrame:
    """Pooled group rates that a revised case table adds, removes or changes.

    Both editions have the columns of the case table; metadata and population come from ``folder``.
    """
    i = _inputs(spark, folder)
    return editions.edition_impact(cases_working(current), cases_working(revised), i.metadata,
                                   panel.population_long(i.population_wide))


def edition_history(spark: SparkSession, editions: Sequence[DataFrame], output: str | None = None) -> DataFrame:
    """Record further editions of the case table, in order; return which editions hold which rows.

    ``output`` is the folder of the history. Any edition can be read back from it with
    :func:`panelkit.sources.editions.read_edition`.
    """
    output = output or new_run_folder(spark, "edition_history")
    tables = [cases_working(e) for e in editions]
    for table in tables:
        record_edition(spark, output, table)
    return edition_runs(spark, output, tables[0])


# Publishing ------------------------------------------------------------------

def frames_export(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the map layers partitioned by period label; return the rows read back.

    A rerun replaces the folder's content whole.
    """
    output = output or f"{shared_folder(spark)}/panelkit/frames_export"
    i = _inputs(spark, folder)
    layers = periods.map_layers(_summary_from(i), i.coordinates)
    export_partitioned(layers, output, ["period_label"])
    back = spark.read.schema(layers.schema).parquet(output)
    return back.select(*periods.OVERLAY_COLUMNS)


DASHBOARD_TABLES = ("group_year_rates", "stacked_series", "imputed_panel", "period_summary",
                    "geo_overlay", "period_frames")


def dashboard_refresh(spark: SparkSession, folder: str, output: str | None = None,
                      max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Build and publish every dashboard table once; return (dataset, row_count) per table.

    The enriched panel is written once and feeds both branches; each
    published table is read back to build the next, so nothing is computed
    twice. Tables are published as one versioned run (see
    :mod:`panelkit.sources.publish`): readers switch from the previous
    complete set to the new one in one step.
    """
    output = output or f"{shared_folder(spark)}/panelkit/dashboard"
    i = _inputs(spark, folder)

    def build(run: str) -> list[str]:
        def write(df: DataFrame, name: str) -> DataFrame:
            df.write.mode("overwrite").parquet(f"{run}/{name}")
            return spark.read.parquet(f"{run}/{name}")

        enriched = write(panel.enriched_panel(i.cases, i.metadata,
                                              panel.population_long(i.population_wide),
                                              max_broadcast_rows), "_enriched_panel")
        gyr = write(rates.group_year_rates(enriched), "group_year_rates")
        write(charts.stacked_series(gyr), "stacked_series")
        imputed = write(panel.imputed_panel(enriched, i.coverage, keep_exact=True),
                        "_imputed_panel_exact")
        write(imputed.select(*panel.IMPUTED_COLUMNS), "imputed_panel")
        summary = write(periods.period_summary(imputed), "period_summary")
        write(periods.geo_overlay(summary, i.coordinates, max_broadcast_rows), "geo_overlay")
        periods.write_period_frames(summary, i.coordinates, f"{run}/period_frames", max_broadcast_rows)
        return list(DASHBOARD_TABLES)

    run_id = publish_run(spark, output, build)
    counts = [read_published(spark, output, name, run_id)
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("dataset"), "row_count")
              for name in DASHBOARD_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


# Streaming -------------------------------------------------------------------

def streaming_enriched_panel(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Stream the case rows through enrichment into a table; return the table."""
    run = run or new_run_folder(spark, "streaming_enriched_panel")
    streaming.stream_enriched_panel(spark, PanelPaths.in_folder(folder), f"{run}/output",
                                    f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/output").select(*panel.ENRICHED_COLUMNS)


def streaming_group_year_rates(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Maintain the income group and year rates over streamed case rows; return the table."""
    run = run or new_run_folder(spark, "streaming_group_year_rates")
    streaming.stream_group_year_rates(spark, PanelPaths.in_folder(folder), f"{run}/output",
                                      f"{run}/checkpoint")
    return streaming.latest_version(spark, f"{run}/output")


def streaming_quarantine_cases(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Route streamed case rows to clean and quarantine tables; return the quarantine table."""
    run = run or new_run_folder(spark, "streaming_quarantine_cases")
    streaming.stream_quarantine_cases(spark, PanelPaths.in_folder(folder), f"{run}/clean",
                                      f"{run}/quarantine", f"{run}/checkpoint")
    return streaming.read_batches(spark, f"{run}/quarantine")


def streaming_period_summary(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Keep the period summary current over streamed case and coverage rows; return it."""
    run = run or new_run_folder(spark, "streaming_period_summary")
    streaming.stream_period_summary(spark, PanelPaths.in_folder(folder), f"{run}/output",
                                    f"{run}/state", f"{run}/checkpoint")
    return streaming.latest_version(spark, f"{run}/output").select(*periods.SUMMARY_COLUMNS)
