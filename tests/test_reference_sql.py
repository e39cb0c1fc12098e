"""Each job with reference SQL returns what DuckDB computes from the same tables."""

import pytest

from panelkit import jobs
from tests.oracle import SQL_FOLDER, compare, reference_sql, run_duckdb

NAMES = sorted(p.stem for p in SQL_FOLDER.glob("*.sql"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_dir, name, tables):
    folder = f"{data_dir}/{tables}"
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = run_duckdb(reference_sql(name), folder)
    diff = compare(df.columns, rows, cols, ref)
    assert diff is None, diff
