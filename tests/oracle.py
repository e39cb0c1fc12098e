"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

from panelkit.sources.tables import CASES, COORDINATES, COVERAGE, METADATA, POPULATION

SQL_FOLDER = Path(__file__).resolve().parent.parent / "panelkit" / "plans" / "sql"
TABLES = (CASES, COVERAGE, METADATA, POPULATION, COORDINATES)


def reference_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()


def run_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    try:
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        rel = con.execute(sql)
        cols = [d[0] for d in rel.description]
        return cols, rel.fetchall()
    finally:
        con.close()


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.9g}")
    return (3, str(v))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def compare(spark_cols: list[str], spark_rows: list[tuple], ref_cols: list[str],
            ref_rows: list[tuple]) -> str | None:
    """None when equal as multisets (floats within 1e-9), else a description of the first difference."""
    if [c.lower() for c in spark_cols] != [c.lower() for c in ref_cols]:
        return f"columns differ: {spark_cols} vs {ref_cols}"
    if len(spark_rows) != len(ref_rows):
        return f"row counts differ: {len(spark_rows)} vs {len(ref_rows)}"
    a = sorted((tuple(r) for r in spark_rows), key=lambda r: tuple(_key(v) for v in r))
    b = sorted((tuple(r) for r in ref_rows), key=lambda r: tuple(_key(v) for v in r))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            return f"rows differ: {x} vs {y}"
    return None
