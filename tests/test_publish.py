"""Publishing: versioned all-or-nothing runs and partitioned exports."""

from pyspark.sql import functions as F

from panelkit import jobs
from tests.golden import write_golden


def test_frames_export_replaces_earlier_output(spark, data_dir, scratch, tmp_path):
    target = f"{scratch}/frames"
    big = jobs.frames_export(spark, f"{data_dir}/sf0.001", output=target)
    n_big = big.count()
    golden = write_golden(spark, str(tmp_path / "golden"))
    small = jobs.frames_export(spark, golden, output=target)
    assert small.count() == 5 < n_big
    labels = {r.period_label for r in spark.read.parquet(target).select("period_label").distinct().collect()}
    assert labels == {"1977-1979", "1980-1982", "1983-1985"}
    back = spark.read.parquet(f"{target}/period_label=1980-1982")
    assert back.count() == 3
    assert small.where(F.col("lat").isNull()).count() == 1
