"""Streaming jobs: arriving files are processed once, across stops and restarts."""

import pytest
from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.plans.periods import SUMMARY_COLUMNS
from panelkit.sources.tables import PanelPaths
from panelkit.streaming import panel as streaming
from tests.oracle import compare
from tests.test_plans import plan_text


def rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(a, b):
    diff = compare(a.columns, rows(a), b.columns, rows(b))
    assert diff is None, diff


@pytest.fixture()
def arriving(spark, data_dir, scratch):
    """Case and coverage files that arrive in two waves, in a fresh source folder."""
    base = PanelPaths.in_folder(f"{data_dir}/sf0.001")
    paths = PanelPaths(cases=f"{scratch}/cases", coverage=f"{scratch}/coverage",
                       metadata=base.metadata, population=base.population,
                       coordinates=base.coordinates)
    cases = spark.read.parquet(base.cases)
    coverage = spark.read.parquet(base.coverage)

    def wave(n: int) -> None:
        early = F.col("year") < 1995
        cond = early if n == 1 else ~early
        cases.where(cond).repartition(2).write.mode("append").parquet(paths.cases)
        coverage.where(cond).repartition(2).write.mode("append").parquet(paths.coverage)

    return paths, wave, f"{data_dir}/sf0.001"


def test_enriched_panel_resumes_without_loss_or_repeats(spark, arriving, scratch):
    paths, wave, full = arriving
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    wave(1)
    streaming.stream_enriched_panel(spark, paths, out, ckpt, max_files_per_trigger=1)
    first = spark.read.parquet(out).count()
    wave(2)
    streaming.stream_enriched_panel(spark, paths, out, ckpt, max_files_per_trigger=1)
    streaming.stream_enriched_panel(spark, paths, out, ckpt)  # nothing new: no repeats
    result = spark.read.parquet(out)
    assert 0 < first < result.count()
    assert_same(result, jobs.enriched_panel(spark, full))


def test_group_rates_keep_running_totals(spark, arriving, scratch):
    paths, wave, full = arriving
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    wave(1)
    streaming.stream_group_year_rates(spark, paths, out, ckpt, max_files_per_trigger=1)
    wave(2)
    streaming.stream_group_year_rates(spark, paths, out, ckpt, max_files_per_trigger=1)
    expected = jobs.group_year_rates(spark, full)
    assert_same(streaming.latest_version(spark, out), expected)
    # A later version whose writer died before its commit stays invisible.
    expected.limit(1).write.parquet(f"{out}/runs/{'9' * 12}-unfinished/rows")
    assert_same(streaming.latest_version(spark, out), expected)


def test_quarantine_routes_each_row_once(spark, arriving, scratch):
    paths, wave, full = arriving
    clean, quarantine, ckpt = f"{scratch}/clean", f"{scratch}/quarantine", f"{scratch}/ckpt"
    wave(1)
    streaming.stream_quarantine_cases(spark, paths, clean, quarantine, ckpt, max_files_per_trigger=1)
    wave(2)
    streaming.stream_quarantine_cases(spark, paths, clean, quarantine, ckpt, max_files_per_trigger=1)
    q = streaming.read_batches(spark, quarantine)
    c = streaming.read_batches(spark, clean)
    raw = spark.read.parquet(f"{full}/polio_cases.parquet")
    assert q.count() + c.count() == raw.count()
    assert c.exceptAll(raw).count() == 0
    assert_same(q, jobs.quarantine_cases(spark, full, output=f"{scratch}/batch"))


def test_period_summary_refills_touched_entities(spark, arriving, scratch):
    paths, wave, full = arriving
    out, state, ckpt = f"{scratch}/out", f"{scratch}/state", f"{scratch}/ckpt"
    wave(1)
    streaming.stream_period_summary(spark, paths, out, state, ckpt, max_files_per_trigger=2)
    wave(2)
    streaming.stream_period_summary(spark, paths, out, state, ckpt, max_files_per_trigger=2)
    result = streaming.latest_version(spark, out).select(*SUMMARY_COLUMNS)
    assert_same(result, jobs.period_summary(spark, full))


def test_a_batch_with_many_entities_moves_no_rows_to_pick_them(spark, arriving, scratch, monkeypatch):
    paths, wave, full = arriving
    out, plans, publish = f"{scratch}/out", [], streaming._publish_version

    def publish_and_keep_plan(spark, rows, output, batch_id):
        plans.append(plan_text(rows))
        publish(spark, rows, output, batch_id)

    monkeypatch.setattr(streaming, "_publish_version", publish_and_keep_plan)
    for n in (1, 2):
        wave(n)
        streaming.stream_period_summary(spark, paths, out, f"{scratch}/state", f"{scratch}/ckpt", max_broadcast_rows=0)
    assert len(plans) == 2 and not any(kind in plan for plan in plans for kind in ("LeftSemi", "LeftAnti"))
    assert_same(streaming.latest_version(spark, out).select(*SUMMARY_COLUMNS), jobs.period_summary(spark, full))
