"""How case rates respond to vaccination coverage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.joins import materialized
from panelkit.operators.reshape import distinct_headings

MAX_LAG = 5


def coverage_effect(enriched: DataFrame, coverage: DataFrame, max_lag: int = MAX_LAG) -> DataFrame:
    """Change in cases per million for each point of Pol3 coverage, 0 to ``max_lag`` years later.

    For each lag, least squares fits an entity's rate in a year as a level of the entity, a level
    of the year, and ``slope`` times its coverage ``lag`` years earlier. So neither lasting
    differences between entities nor worldwide trends count as an effect. ``std_error`` allows for errors
    that go together within an entity. Both are NULL where coverage doesn't vary beyond the levels.
    Rates and coverage are means of an entity-year's finite values.

    Entities enter as one row each, with a value per year. Their levels drop out by taking each
    entity's means off. What remains are the levels of the years: a system of one equation per year,
    whose coefficients the tasks add up, however many entities there are.
    """
    finite = lambda c: F.when(F.abs(c) < float("inf"), F.col(c))
    nothing = F.lit(None).cast("double")
    values = enriched.select("country", "year", finite("cases_per_million").alias("rate"), nothing.alias("coverage")).unionAll(
        coverage.select("country", "year", nothing, finite("pol3")))
    years = sorted(distinct_headings(enriched.select("year").unionAll(coverage.select("year")), "year"))
    # Dealt out by entity once; both groupings follow in place.
    yearly = values.where("year IS NOT NULL").repartition("country").groupBy("country", "year").agg(
        F.avg("rate").alias("rate"), F.avg("coverage").alias("coverage"))
    by_year = F.map_from_entries(F.collect_list(F.struct("year", F.struct("rate", "coverage"))))
    series = lambda c: F.transform(F.array(*map(F.lit, years)).cast("array<int>"), lambda y: F.col("by_year")[y][c]).alias(c)
    entities = materialized(yearly.groupBy("country").agg(by_year.alias("by_year")).select(series("rate"), series("coverage")), "entities")

    lags = _lagged_columns(years, max_lag)
    sums = (entities.mapInArrow(_in_batches(_year_equations, lags), "lag int, i int, j int, value double")
            .groupBy("lag", "i", "j").agg(F.sum("value").alias("value")).collect())  # at most (years + 2)^2 rows a lag
    levels = {lag: _year_levels([r for r in sums if r.lag == lag], len(years)) for lag in lags}
    parts = materialized(entities.mapInArrow(_in_batches(_remainders, lags, levels),
                                             "lag int, n long, size double, xx double, xy double"), "remainders")
    slopes = parts.groupBy("lag").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("entities"), F.sum("xx").alias("all_xx"),
                                      # Below this share of the values themselves, remainders are rounding.
                                      F.when(F.sum("xx") > 1e-20 * F.sum("size"), F.sum("xy") / F.sum("xx")).alias("slope"))
    error = F.col("xy") - F.col("slope") * F.col("xx")
    return parts.select("lag", "xx", "xy").join(F.broadcast(slopes), "lag").groupBy("lag", "n", "entities", "slope").agg(
        (F.sqrt(F.sum(error * error)) / F.first("all_xx")).alias("std_error"))


def _lagged_columns(years: list[int], max_lag: int) -> dict[int, tuple[list[int], list[int]]]:
    """Per lag: positions of the years that have a year ``lag`` earlier, and the positions of those."""
    at = {y: i for i, y in enumerate(years)}
    return {lag: ([at[y] for y in years if y - lag in at], [at[y - lag] for y in years if y - lag in at])
            for lag in range(max_lag + 1)}


def _in_batches(work, lags, *more):
    """A function for ``mapInArrow`` that calls ``work`` with each batch's observations, lag by lag."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rate, coverage = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                              for c in ("rate", "coverage"))
            for lag, (now, earlier) in lags.items():
                y, x = np.full_like(rate, np.nan), np.full_like(rate, np.nan)
                y[:, now], x[:, now] = rate[:, now], coverage[:, earlier]
                seen = ~np.isnan(x) & ~np.isnan(y)
                some = seen.any(axis=1)
                if some.any():
                    seen = seen[some]
                    yield work(lag, seen, np.where(seen, x[some], 0.0), np.where(seen, y[some], 0.0), *more)
    return run


def _centred(values: np.ndarray, seen: np.ndarray) -> np.ndarray:
    return np.where(seen, values - values.sum(axis=1, keepdims=True) / seen.sum(axis=1, keepdims=True), 0.0)


def _year_equations(lag: int, seen: np.ndarray, x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
    """Products of the centred year indicators with each other, with x and with y."""
    share = seen / np.sqrt(seen.sum(axis=1, keepdims=True))
    products = np.column_stack([np.diag(seen.sum(axis=0)) - share.T @ share, _centred(x, seen).sum(axis=0), _centred(y, seen).sum(axis=0)])
    i, j = np.indices(products.shape, dtype=np.int32)
    return pa.RecordBatch.from_pydict({"lag": np.full(products.size, lag, np.int32), "i": i.ravel(), "j": j.ravel(), "value": products.ravel()})


def _year_levels(sums: list, years: int) -> np.ndarray:
    """Levels of the years in x and in y, as two columns."""
    if not sums:
        return np.zeros((years, 2))
    system = np.zeros((years, years + 2))
    for r in sums:
        system[r.i, r.j] = r.value
    return np.linalg.lstsq(system[:, :years], system[:, years:], rcond=1e-11)[0]


def _remainders(lag: int, seen: np.ndarray, x: np.ndarray, y: np.ndarray, levels: dict[int, np.ndarray]) -> pa.RecordBatch:
    """Per entity: observations, and products of what is left of x and y without the levels."""
    rest_x, rest_y = (_centred(np.where(seen, v - level, 0.0), seen) for v, level in zip((x, y), levels[lag].T))
    return pa.RecordBatch.from_pydict({
        "lag": np.full(len(x), lag, np.int32), "n": seen.sum(axis=1).astype(np.int64), "size": (x * x).sum(axis=1),
        "xx": (rest_x * rest_x).sum(axis=1), "xy": (rest_x * rest_y).sum(axis=1)})
