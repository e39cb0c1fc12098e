"""Unusual sizes and values: many series, very large coverage, reruns under other settings."""

from pyspark.sql import functions as F

from panelkit import jobs
from panelkit.operators import impute
from panelkit.operators.joins import possible_matches, selective_join
from panelkit.operators.reshape import dense_grid, packed_groups
from panelkit.operators.ordering import global_position
from panelkit.plans import periods
from panelkit.sources.tables import PanelPaths
from tests.golden import write_golden
from tests.test_plans import plan_text


def test_grid_spans_any_number_of_groups(spark):
    cells = spark.range(10_001).select((F.col("id") % 2).cast("int").alias("year"), F.col("id").alias("g"), F.lit(1.0).alias("v"))
    grid = dense_grid(cells, "year", "g", "v")
    assert grid.count() == 20_002 and grid.where("filled").count() == 10_001


def test_very_large_coverage_is_averaged(spark, scratch):
    golden, folder = PanelPaths.in_folder(write_golden(spark, f"{scratch}/golden")), f"{scratch}/large"
    large = PanelPaths.in_folder(folder)
    for table in ("cases", "coverage", "metadata", "population", "coordinates"):
        rows = spark.read.parquet(getattr(golden, table))
        if table == "coverage":
            rows = rows.withColumn("pol3_pct", F.when(F.col("pol3_pct").isNotNull(), 150_000.0))
        rows.write.parquet(getattr(large, table))
    means = {r.pol3_immunization_rate for r in jobs.period_summary(spark, folder).collect()}
    assert means == {150_000.0}


def test_packed_frames_are_not_sent_through_one_task(spark, data_dir):
    plan = plan_text(jobs.period_frames(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan.split("ObjectHashAggregate")[0]


def test_selective_join_moves_few_other_rows(spark):
    rows = spark.range(100_000).selectExpr("IF(id % 1000 = 1, NULL, id) AS id", "id AS n")
    keys = spark.range(0, 200_000, 50).withColumn("label", F.col("id") + 1)
    marked = possible_matches(rows, keys, "id").where("possible")
    assert marked.where("id % 50 = 0").count() == 2000 and marked.count() < 2050
    for how in ("inner", "left_anti"):
        got, expected = selective_join(rows, keys, "id", how, max_broadcast_rows=0), rows.join(keys, "id", how)
        assert got.columns == expected.columns and got.count() == expected.count() > 0
        assert got.exceptAll(expected).isEmpty()


def test_large_groups_are_packed_in_order(spark):
    rows = spark.range(50_000).selectExpr("IF(id % 5 = 0, NULL, CAST(id % 5 AS INT)) AS g", "(id * 7919) % 50000 AS n")
    rows = rows.withColumns({"all": F.struct("n"), "some": F.when(F.col("g") > 2, F.struct("n"))})
    packed = {r.g: r for r in packed_groups(rows, "g", along=[], lists=["all", "some"], sort_by=["n"], at_once=2).collect()}
    assert packed.keys() == {None, 1, 2, 3, 4}
    for g, row in packed.items():
        expected = sorted(i * 7919 % 50000 for i in range(g or 0, 50_000, 5))
        assert [e.n for e in row["all"]] == expected
        assert [e.n for e in row["some"]] == (expected if (g or 0) > 2 else [])


def test_large_tables_are_dealt_out_to_more_tasks(spark, monkeypatch):
    cases = spark.range(20_000).selectExpr("CAST(id % 500 AS STRING) AS country", "CAST(id DIV 500 AS INT) AS year")
    coverage = cases.where("year % 3 > 0").withColumn("v", F.col("year").cast("double"))
    paired = lambda: impute.with_group_means(cases, coverage, "country", "year", "v")
    expected = sorted(map(tuple, paired().collect()))
    monkeypatch.setattr(impute, "ROWS_PER_TASK", 1000)
    assert paired().rdd.getNumPartitions() == 33
    assert sorted(map(tuple, paired().collect())) == expected and len(expected) == 20_000


def test_summary_is_computed_once_for_its_order(spark, data_dir, monkeypatch):
    sorted_plans = []
    monkeypatch.setattr(periods, "global_position", lambda df, *args: sorted_plans.append(plan_text(df)) or global_position(df, *args))
    assert jobs.ordered_period_summary(spark, f"{data_dir}/sf0.001").count() > 0
    assert "Window" not in sorted_plans[0] and "Exchange" not in sorted_plans[0]
