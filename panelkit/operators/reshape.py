"""Reshaping: wide-to-long, long-to-wide, dense grids and packed groups."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from panelkit.functions import nan_to_null

# Year columns of a wide time-series table: 'y' followed by a four-digit year.
YEAR_COLUMN = re.compile(r"^y(\d{4})$")

# Most distinct headings brought to the driver to name pivot columns or to
# span a grid; the same default as spark.sql.pivotMaxValues.
MAX_HEADINGS = 10_000


def year_columns(df: DataFrame, pattern: re.Pattern = YEAR_COLUMN) -> list[tuple[str, int]]:
    """(column, year) for each column whose name matches ``pattern``; schema only."""
    found = []
    for name in df.columns:
        m = pattern.match(name)
        if m:
            found.append((name, int(m.group(1))))
    return found


def unpivot_columns(df: DataFrame, ids: dict[str, str], columns: Sequence[tuple[str, str]],
                    name_col: str, value_col: str, value_type: str = "double") -> DataFrame:
    """One row per input row and listed column, missing cells included.

    ``ids`` maps source to output names of the columns kept on every row;
    ``columns`` lists (source column, label) pairs to turn into rows, the label
    going to ``name_col`` and the cell (NaN as NULL) to ``value_col``.
    """
    labels = [label for _, label in columns]
    selected = df.select(
        *[F.col(src).alias(dst) for src, dst in ids.items()],
        *[nan_to_null(F.col(src).cast(value_type)).alias(label) for src, label in columns],
    )
    return selected.unpivot(list(ids.values()), labels, name_col, value_col)


def unpivot_years(wide: DataFrame, ids: dict[str, str], value_col: str,
                  year_col: str = "year", pattern: re.Pattern = YEAR_COLUMN) -> DataFrame:
    """Wide year columns (such as y1990) to rows of (ids..., year INT, value)."""
    cols = year_columns(wide, pattern)
    if not cols:
        raise ValueError("no year columns found")
    long = unpivot_columns(wide, ids, [(name, str(year)) for name, year in cols],
                           year_col, value_col)
    return long.withColumn(year_col, F.col(year_col).cast("int"))


def distinct_headings(df: DataFrame, column: str, max_values: int = MAX_HEADINGS) -> list:
    """Sorted distinct non-null values of ``column``, at most ``max_values`` of them.

    This is the only place values reach the driver, and their number is
    bounded: more than ``max_values`` distinct values is an error.
    """
    rows = (df.where(F.col(column).isNotNull()).select(column).distinct()
            .orderBy(column).limit(max_values + 1).collect())
    if len(rows) > max_values:
        raise ValueError(f"{column} has more than {max_values} distinct values")
    return [r[0] for r in rows]


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str,
                 values: Sequence | None = None, fill: float | None = None) -> DataFrame:
    """Long to wide without aggregating: one output column per value of ``column``.

    A repeated (index, column) cell raises an error rather than being merged.
    Absent and NULL cells become ``fill`` when it is given.
    """
    if values is None:
        values = distinct_headings(df, column)
    cells = df.groupBy(*index, column).agg(
        F.when(F.count(F.lit(1)) > 1,
               F.raise_error(F.lit(f"pivot_unique: repeated cell in {value}")))
        .otherwise(F.first(value)).alias(value))
    wide = cells.groupBy(*index).pivot(column, list(values)).agg(F.first(value))
    if fill is not None:
        wide = wide.fillna(fill, subset=[str(v) for v in values])
    return wide


def dense_grid(df: DataFrame, time: str, group: str, value: str, fill: float = 0.0,
               filled_col: str = "filled") -> DataFrame:
    """Every observed ``time`` for every observed ``group``, absent cells filled.

    The short list of times (years) is exploded onto the distinct groups, of
    which there may be any number, and the observed cells are joined on. No
    cartesian product is planned. ``filled_col`` marks cells that were absent or NULL.
    """
    times = distinct_headings(df, time)
    if not times:
        return df.select(time, group, F.lit(fill).alias(value),
                         F.lit(True).alias(filled_col)).limit(0)
    grid = (df.where(F.col(group).isNotNull()).select(group).distinct()
            .select(F.explode(F.array(*[F.lit(t) for t in times])).alias(time), group))
    cells = df.select(time, group, F.col(value).alias("_observed"))
    dense = grid.join(cells, [time, group], "left")
    return dense.select(
        time, group,
        F.coalesce(F.col("_observed"), F.lit(fill)).alias(value),
        F.col("_observed").isNull().alias(filled_col),
    )


def packed_groups(df: DataFrame, group: str, along: Sequence[str], lists: Sequence[str], sort_by: Sequence[str],
                  at_once: int = 3) -> DataFrame:
    """One row per ``group``: the values of each of the ``lists`` columns as an array, ordered by ``sort_by``.

    NULLs are left out, so an array can be empty. ``along`` are columns that have one value in a group.
    Text sorts by code point, as Spark compares UTF-8 bytes.

    For groups so large that only a few packed rows fit in memory. ``at_once`` tasks sort the rows,
    on disk if need be, and pack one group after another, column by column.
    """
    keys = [group, *along]
    rows = df.repartitionByRange(at_once, group).sortWithinPartitions(group, *sort_by).select(*keys, *lists)
    fields = [rows.schema[k] for k in keys] + [StructField(c, ArrayType(rows.schema[c].dataType)) for c in lists]
    return rows.mapInArrow(_packing(keys, lists), StructType(fields))


def _packing(keys: Sequence[str], lists: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that packs sorted rows by the first of ``keys``."""
    def packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        columns = [parts[0].column(k)[:1] for k in keys]
        for c in lists:
            values = pa.concat_arrays([p.column(c).drop_null() for p in parts])
            columns.append(pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values))
        return pa.RecordBatch.from_arrays(columns, [*keys, *lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in filter(len, batches):
            runs, start = pc.run_end_encode(batch.column(keys[0])), 0
            for value, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if parts and value != group:
                    yield packed(parts)
                    parts = []
                parts.append(batch.slice(start, end - start))
                group, start = value, end
        if parts:
            yield packed(parts)

    return run
