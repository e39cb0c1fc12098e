"""The history of editions gives back every edition and stores unchanged rows once."""

import pytest

from panelkit.sources.editions import changed_rows, edition_runs, read_edition, record_edition
from tests.test_plans import plan_text

# Made-up rows: repeats, nulls and NaN.
NAN = float("nan")
EDITIONS = [
    [("A", None, 1.0), ("A", None, 1.0), ("B", 1, None), ("B", 1, NAN), ("C", 2, 0.0)],
    [("A", None, 1.0), ("B", 1, None), ("B", 1, NAN), ("C", 2, -0.0)],
    [("A", None, 1.0), ("A", None, 1.0), ("C", 2, 0.0), ("C", 2, 5.0)],
    [],
    [("C", 2, 5.0)],
]


def test_every_edition_reads_back(spark, scratch):
    table = lambda rows: spark.createDataFrame(rows, "country string, code int, num_cases double")
    text = lambda rows: sorted(str((a, b, c if c is None else c + 0.0)) for a, b, c in rows)
    like, root = table([]), f"{scratch}/history"
    for n, rows in enumerate(EDITIONS, 1):
        assert record_edition(spark, root, table(rows)) == n
    for n, rows in enumerate(EDITIONS, 1):
        assert text(map(tuple, read_edition(spark, root, n, like).collect())) == text(rows)
    runs = {(r.country, str(r.num_cases), r.first_edition): (r.copies, r.last_edition) for r in edition_runs(spark, root, like).collect()}
    assert runs == {("A", "1.0", 1): (2, 1), ("A", "1.0", 2): (1, 2), ("A", "1.0", 3): (2, 3), ("B", "None", 1): (1, 2),
                    ("B", "nan", 1): (1, 2), ("C", "0.0", 1): (1, 3), ("C", "5.0", 3): (1, 3), ("C", "5.0", 5): (1, None)}


def test_an_equal_edition_stores_nothing_and_a_failed_one_is_ignored(spark, scratch):
    rows = spark.createDataFrame(EDITIONS[0], "country string, code int, num_cases double")
    with pytest.raises(FileNotFoundError):
        edition_runs(spark, scratch, rows)
    record_edition(spark, scratch, rows)
    before = sorted(map(str, edition_runs(spark, scratch, rows).collect()))
    rows.limit(1).selectExpr("*", "9L copies", "2 edition").write.parquet(f"{scratch}/runs/failed/changes")  # without a commit
    record_edition(spark, scratch, rows.repartition(3))
    assert sorted(map(str, edition_runs(spark, scratch, rows).collect())) == before
    assert spark.read.parquet(f"{scratch}/runs/*/changes").where("edition = 2 AND copies <> 9").count() == 0


def test_an_edition_meets_the_history_in_one_shuffle(spark):
    rows = spark.createDataFrame(EDITIONS[0], "country string, code int, num_cases double")
    changed = changed_rows(rows, rows.limit(1).selectExpr("*", "1L copies", "1 edition"), 2)
    assert plan_text(changed).count("Exchange hashpartitioning") == 1
