import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.functions import (clamp, coverage_band, marker_size, nan_to_null, per_million,
                                period_label, period_start, round_half_even)


def values(spark, col_type, items):
    return spark.createDataFrame([(v,) for v in items], f"v {col_type}")


def test_period_start_uses_floor_division(spark):
    df = values(spark, "int", [1979, 1980, 1982, 1983, 2016, 1977])
    got = [(r[0], r[1]) for r in df.select(period_start("v"), period_label(period_start("v"))).collect()]
    assert got == [(1977, "1977-1979"), (1980, "1980-1982"), (1980, "1980-1982"),
                   (1983, "1983-1985"), (2016, "2016-2018"), (1977, "1977-1979")]


def test_period_start_other_origin(spark):
    df = values(spark, "int", [1996, 1997, 2000])
    got = [r[0] for r in df.select(period_start("v", origin=1997, width=3)).collect()]
    assert got == [1994, 1997, 2000]


def test_coverage_band_edges(spark):
    df = values(spark, "double", [95.0, 94.9, 85.0, 84.999, 70.0, 50.0, 49.99, None])
    got = [r[0] for r in df.select(coverage_band("v")).collect()]
    assert got == ["Muy Alta (≥95%)", "Alta (85-94%)", "Alta (85-94%)", "Media (70-84%)",
                   "Media (70-84%)", "Baja (50-69%)", "Muy Baja (<50%)", "Muy Baja (<50%)"]


def test_marker_size_jumps_at_zero_and_clamps(spark):
    df = values(spark, "double", [-1.0, 0.0, 1.0, 19.140625, 100.0, None])
    got = [r[0] for r in df.select(marker_size("v")).collect()]
    assert got == [3.0, 3.0, 13.0, 40.0, 40.0, 3.0]


def test_clamp_keeps_null(spark):
    df = values(spark, "double", [None, 1.0, 50.0, 10.0])
    assert [r[0] for r in df.select(clamp("v", 3, 40)).collect()] == [None, 3.0, 40.0, 10.0]


def test_round_half_even_matches_numpy(spark):
    xs = [i / 1000 for i in range(20000)]
    df = values(spark, "double", xs)
    got = [r[0] for r in df.select(round_half_even("v", 2)).collect()]
    assert got == [float(v) for v in np.round(np.array(xs), 2)]
    small = values(spark, "double", [0.125, 0.545, 0.575])
    assert [r[0] for r in small.select(round_half_even("v", 2)).collect()] == [0.12, 0.55, 0.57]


def test_per_million_zero_and_null(spark):
    df = spark.createDataFrame([(3.0, 0.0), (0.0, 0.0), (None, 5.0), (2.0, 4.0), (-1.0, 0.0)],
                               "n double, d double")
    assert [r[0] for r in df.select(per_million("n", "d")).collect()] == [None, None, None, 500000.0, None]
    inf = [r[0] for r in df.select(per_million("n", "d", on_zero="inf")).collect()]
    assert inf == [float("inf"), None, None, 500000.0, float("-inf")]
    with pytest.raises(ValueError):
        per_million("n", "d", on_zero="nan")


def test_nan_to_null(spark):
    df = values(spark, "double", [float("nan"), 1.0, None])
    assert [r[0] for r in df.select(nan_to_null("v")).collect()] == [None, 1.0, None]
    assert df.select(nan_to_null(F.col("v"))).schema[0].dataType.simpleString() == "double"
