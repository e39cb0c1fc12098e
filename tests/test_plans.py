"""Physical plans: built-in expressions only, no cartesian products, pruned and pushed-down scans."""

import pytest

from panelkit import jobs

PLAN_JOBS = ["enriched_panel", "group_year_rates", "imputed_panel", "stacked_series",
             "period_summary", "geo_overlay", "period_frames", "top_burden_per_period",
             "validate_inputs", "unmatched_keys_report", "antigen_band_summary",
             "period_frames_long", "group_year_coverage"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_no_python_udf_or_cartesian_product(spark, data_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name} plans {node}"


def test_small_lookups_are_broadcast(spark, data_dir):
    plan = plan_text(jobs.enriched_panel(spark, f"{data_dir}/sf0.01"))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = plan_text(jobs.group_year_rates(spark, f"{data_dir}/sf0.01"))
    assert "special_notes" not in plan and "table_name" not in plan
    assert "PushedFilters: [IsNotNull(income_group)" in plan or "IsNotNull(income_group)" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    df = jobs.top_burden_per_period(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = plan_text(df)
    assert "WindowGroupLimit" in plan


def test_lookups_beyond_the_bound_shuffle_and_agree(spark, data_dir):
    from panelkit.plans import panel
    from panelkit.sources.tables import PanelInputs
    from tests.oracle import compare

    i = PanelInputs.from_folder(spark, f"{data_dir}/odd")
    pop = panel.population_long(i.population_wide)
    broadcast = panel.enriched_panel(i.cases, i.metadata, pop)
    shuffled = panel.enriched_panel(i.cases, i.metadata, pop, max_broadcast_rows=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        rows = shuffled.collect()
        plan = plan_text(shuffled)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    diff = compare(broadcast.columns, [tuple(r) for r in broadcast.collect()],
                   shuffled.columns, [tuple(r) for r in rows])
    assert diff is None, diff


@pytest.mark.parametrize("name", ["validate_inputs", "conflicting_key_report", "group_year_rates"])
def test_rows_are_reduced_before_every_shuffle(spark, data_dir, name):
    # A group of identical rows, or one hot key, must shrink on the map side:
    # every shuffle here is fed by a partial aggregation, never by raw rows.
    lines = plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).splitlines()
    shuffles = [i for i, line in enumerate(lines)
                if "Exchange hashpartitioning" in line or "Exchange SinglePartition" in line]
    assert shuffles
    for i in shuffles:
        assert "HashAggregate" in lines[i + 1], f"{name}: {lines[i].strip()} is fed by {lines[i + 1].strip()}"


@pytest.mark.parametrize("name", ["imputed_panel", "period_summary"])
def test_cases_and_coverage_cross_the_network_once(spark, data_dir, name):
    assert plan_text(getattr(jobs, name)(spark, f"{data_dir}/sf0.001")).count("Exchange hashpartitioning") == 1
