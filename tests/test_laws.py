"""Invariants that hold between the tables, checked on the irregular 'odd' tables."""

import math

import pytest
from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.sources.tables import PanelPaths
from tests.oracle import compare


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_stack_top_edge_is_year_total(spark, odd):
    st = jobs.stacked_series(spark, odd)
    per_year = st.groupBy("year").agg(F.max("upper").alias("top"), F.sum("rate").alias("total"))
    for r in per_year.collect():
        assert r.top == pytest.approx(r.total, rel=1e-12, abs=1e-12)
    ranks = {r.income_group: r.series_rank for r in jobs.series_ranking(spark, odd).collect()}
    assert ranks == {r.income_group: r.series_rank for r in st.select("income_group", "series_rank").distinct().collect()}


def test_overlay_is_subset_of_summary(spark, odd):
    summary = jobs.period_summary(spark, odd)
    overlay = jobs.geo_overlay(spark, odd)
    assert overlay.select(*summary.columns).exceptAll(summary).count() == 0
    assert overlay.where(F.col("cases_per_million") < 0).count() == 0


def test_band_counts_add_up(spark, odd):
    summary = jobs.period_summary(spark, odd)
    per_period = {r.year_group: r["count"] for r in summary.groupBy("year_group").count().collect()}
    bands = jobs.band_period_counts(spark, odd).groupBy("year_group").agg(F.sum("entities").alias("n"))
    assert {r.year_group: r.n for r in bands.collect()} == per_period
    total = jobs.income_band_matrix(spark, odd).agg(F.sum("entity_periods")).first()[0]
    assert total == summary.count()


def test_frames_hold_every_summary_and_overlay_row(spark, odd):
    frames = jobs.period_frames(spark, odd).collect()
    summary = {r.year_group: r["count"] for r in jobs.period_summary(spark, odd).groupBy("year_group").count().collect()}
    overlay = {r.year_group: r["count"] for r in jobs.geo_overlay(spark, odd).groupBy("year_group").count().collect()}
    assert [f.frame_index for f in sorted(frames, key=lambda f: f.year_group)] == list(range(1, len(frames) + 1))
    for f in frames:
        assert len(f.areas) == summary[f.year_group]
        assert len(f.points) == overlay.get(f.year_group, 0)
        keys = [(a.country, a.code) for a in f.areas]
        assert keys == sorted(keys)


def test_long_frames_unnest_the_nested_frames(spark, odd):
    frames = jobs.period_frames(spark, odd)
    areas = frames.select("year_group", "period_label", "frame_index", F.inline("areas")).select(
        "year_group", "period_label", "frame_index", F.lit("areas").alias("layer"), "country", "code",
        "coverage", "category")
    points = frames.select("year_group", "period_label", "frame_index", F.inline("points")).select(
        "year_group", "period_label", "frame_index", F.lit("points").alias("layer"), "country",
        "lat", "lon", "bubble_size", "cases_rounded")
    long = jobs.period_frames_long(spark, odd)
    long_areas = long.where(F.col("layer") == "areas").select(*areas.columns)
    long_points = long.where(F.col("layer") == "points").select(*points.columns)
    assert long.where(~F.col("layer").isin("areas", "points")).count() == 0
    for nested, flat in ((areas, long_areas), (points, long_points)):
        diff = compare(nested.columns, [tuple(r) for r in nested.collect()],
                       flat.columns, [tuple(r) for r in flat.collect()])
        assert diff is None, diff


def test_population_long_round_trips(spark, odd):
    wide = spark.read.parquet(PanelPaths.in_folder(odd).population)
    year_cols = [c for c in wide.columns if c.startswith("y") and c[1:].isdigit()]
    long = jobs.population_long(spark, odd)
    assert long.count() == wide.count() * len(year_cols)
    back = long.groupBy("code").pivot("year").agg(F.first("total_pop"))
    for r in wide.collect():
        b = back.where(F.col("code") == r.country_code).first()
        for c in year_cols:
            v = r[c]
            v = None if v is not None and math.isnan(v) else v
            assert b[c[1:]] == v


def test_coverage_long_has_five_rows_per_input_row(spark, odd):
    n = spark.read.parquet(PanelPaths.in_folder(odd).coverage).count()
    assert jobs.coverage_long(spark, odd).count() == 5 * n


def test_imputation_audit_balances(spark, odd):
    audit = jobs.imputation_audit(spark, odd)
    assert audit.where(F.col("rows") != F.col("observed") + F.col("imputed") + F.col("still_null")).count() == 0
    assert audit.where((F.col("imputed") > 0) & (F.col("still_null") > 0)).count() == 0
    assert audit.agg(F.sum("rows")).first()[0] == jobs.imputed_panel(spark, odd).count()


def test_observed_coverage_never_changes(spark, odd):
    imputed = jobs.imputed_panel(spark, odd)
    enriched = jobs.enriched_panel(spark, odd)
    assert imputed.select(*enriched.columns).distinct().exceptAll(enriched.distinct()).count() == 0
    coverage = spark.read.parquet(f"{odd}/vaccination_coverage.parquet").select(
        F.col("entity").alias("country"), "year", F.col("pol3_pct").alias("pol3_immunization_rate"))
    observed = coverage.where("pol3_immunization_rate IS NOT NULL AND NOT isnan(pol3_immunization_rate)").distinct()
    # Every observed value of a panel row's entity and year is in the panel as it was observed.
    paired = observed.join(enriched.select("country", "year").distinct(), ["country", "year"])
    assert paired.join(imputed, paired.columns, "left_anti").count() == 0


def test_ordered_positions_are_consecutive(spark, odd):
    ordered = jobs.ordered_period_summary(spark, odd)
    rows = ordered.orderBy("position").collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(r.year_group, r.country, r.code, r.income_group) for r in rows]
    assert keys == sorted(keys)


def test_top_burden_matches_brute_force(spark, odd):
    summary = jobs.period_summary(spark, odd).collect()
    top = jobs.top_burden_per_period(spark, odd).collect()
    by_period = {}
    for r in summary:
        by_period.setdefault(r.year_group, []).append(r)
    expected = set()
    for yg, rows in by_period.items():
        rows.sort(key=lambda r: (-r.cases_per_million, r.country, r.code, r.income_group))
        expected |= {(yg, i + 1, r.country, r.code) for i, r in enumerate(rows[:10])}
    assert {(r.year_group, r.rank, r.country, r.code) for r in top} == expected


def _exact_quantile(values, q):
    values = sorted(values)
    n = len(values)
    for v in values:
        if sum(1 for x in values if x <= v) >= q * n:
            return v
    return values[-1]


def test_approx_percentiles_within_rank_error(spark, odd):
    enriched = jobs.enriched_panel(spark, odd).where(
        F.col("income_group").isNotNull() & F.col("cases_per_million").isNotNull())
    groups = {}
    for r in enriched.select("income_group", "year", "cases_per_million").collect():
        groups.setdefault((r.income_group, r.year), []).append(r.cases_per_million)
    approx = {(r.income_group, r.year): r for r in jobs.approx_rate_percentiles(spark, odd).collect()}
    assert set(approx) == set(groups)
    for key, vals in groups.items():
        r = approx[key]
        assert r.n == len(vals)
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = _exact_quantile(vals, max(q - 0.01, 0.0))
            hi = _exact_quantile(vals, min(q + 0.01, 1.0))
            assert lo <= est <= hi


def test_approx_distinct_within_five_percent(spark, odd):
    exact = (jobs.enriched_panel(spark, odd).where(F.col("income_group").isNotNull())
             .groupBy("income_group", "year").agg(F.countDistinct("country").alias("n")))
    got = {(r.income_group, r.year): r.approx_entities for r in jobs.approx_distinct_entities(spark, odd).collect()}
    ex = {(r.income_group, r.year): r.n for r in exact.collect()}
    assert set(got) == set(ex)
    for k, n in ex.items():
        assert abs(got[k] - n) <= 0.05 * n


def test_approx_quartiles_within_rank_error(spark, odd):
    groups = {}
    for r in jobs.period_summary(spark, odd).select("year_group", "pol3_immunization_rate").collect():
        groups.setdefault(r.year_group, []).append(r.pol3_immunization_rate)
    for r in jobs.approx_coverage_quantiles(spark, odd).collect():
        vals = groups[r.year_group]
        assert r.n == len(vals)
        for q, est in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _exact_quantile(vals, max(q - 0.01, 0)) <= est <= _exact_quantile(vals, min(q + 0.01, 1))


def test_quarantine_and_clean_rows_partition_the_input(spark, odd, scratch):
    quarantined = jobs.quarantine_cases(spark, odd, output=scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    raw = spark.read.parquet(PanelPaths.in_folder(odd).cases)
    assert clean.count() + quarantined.count() == raw.count()
    assert clean.exceptAll(raw).count() == 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_results_ignore_input_partitioning(spark, odd, scratch):
    paths = PanelPaths.in_folder(odd)
    for name in ("polio_cases", "vaccination_coverage", "country_metadata", "total_population",
                 "area_coordinates"):
        src = getattr(paths, {"polio_cases": "cases", "vaccination_coverage": "coverage",
                              "country_metadata": "metadata", "total_population": "population",
                              "area_coordinates": "coordinates"}[name])
        spark.read.parquet(src).repartition(13).write.parquet(f"{scratch}/{name}.parquet")
    a = jobs.period_summary(spark, odd)
    b = jobs.period_summary(spark, scratch)
    # Keys, labels and bands agree exactly; rate means up to rounding.
    diff = compare(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()])
    assert diff is None, diff
