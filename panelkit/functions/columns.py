"""Scalar column expressions.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Coverage bands of the vaccination map: inclusive lower bound in percent and
# label, highest band first. Values below the last bound get LOWEST_BAND.
COVERAGE_BANDS: tuple[tuple[float, str], ...] = (
    (95.0, "Muy Alta (≥95%)"),
    (85.0, "Alta (85-94%)"),
    (70.0, "Media (70-84%)"),
    (50.0, "Baja (50-69%)"),
)
LOWEST_BAND = "Muy Baja (<50%)"

# Period grid of the map: three-year periods anchored at 1980.
PERIOD_ORIGIN = 1980
PERIOD_WIDTH = 3


# Exact arithmetic for coverage means that feed band thresholds. Values are
# summed as decimals, which add exactly and in any order, so a mean that is
# exactly on a cut (say 70) is not pushed below it by the order in which a
# cluster happened to add the values. Decimals hold 12 places (a double
# percentage such as 87.3 comes back as exactly 87.3); means keep 20. A group with
# a value that they can't hold (from 1e8 on, infinite, or finer) gets its plain mean.
EXACT_VALUE = "decimal(20,12)"
EXACT_MEAN = "decimal(38,20)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as a missing value (NULL)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact(c: Column | str) -> Column:
    """A double value as a decimal (see EXACT_VALUE), NULL where that would change it."""
    value = _col(c).try_cast(EXACT_VALUE)
    return F.when(value.cast("double") == _col(c), value)


def exact_ratio(total: Column | str, n: Column | str) -> Column:
    """An exact decimal sum divided by a count, as a decimal; NULL when the count is 0."""
    return F.try_divide(_col(total).cast("decimal(30,12)"), _col(n).cast("decimal(20,0)")).cast(EXACT_MEAN)


def exact_mean(value: Column | str, decimal: Column | None = None) -> Column:
    """Mean of a group's values from exact sums, or NULL where a value has no exact decimal.

    ``decimal`` is the values' exact form, where it is known.
    """
    decimal = exact(value) if decimal is None else decimal
    return F.when(F.count(decimal) == F.count(_col(value)), F.avg(decimal).cast(EXACT_MEAN))


def per_million(numerator: Column | str, denominator: Column | str,
                per: float = 1_000_000.0, on_zero: str = "null") -> Column:
    """numerator / denominator * per, dividing first.

    A NULL operand gives NULL. A zero denominator gives NULL by default; with
    ``on_zero="inf"`` it gives a signed infinity instead (and 0/0 stays NULL),
    which mirrors floating-point division in pandas.
    """
    n, d = _col(numerator), _col(denominator)
    rate = F.try_divide(n, d) * F.lit(per)
    if on_zero == "null":
        return rate
    if on_zero != "inf":
        raise ValueError(f"on_zero must be 'null' or 'inf', not {on_zero!r}")
    signed_inf = (F.when(n > 0, F.lit(float("inf")))
                  .when(n < 0, F.lit(float("-inf"))))
    return F.when(d == 0, signed_inf).otherwise(rate)


def period_start(year: Column | str, origin: int = PERIOD_ORIGIN,
                 width: int = PERIOD_WIDTH) -> Column:
    """First year of the fixed-width period holding ``year``.

    Floor semantics: with origin 1980 and width 3, 1979 belongs to 1977.
    ``pmod`` keeps the remainder non-negative, unlike ``%`` or ``div``.
    """
    y = _col(year)
    return (y - F.pmod(y - F.lit(origin), F.lit(width))).cast("int")


def period_label(start: Column | str, width: int = PERIOD_WIDTH) -> Column:
    """Inclusive label of a period, such as '1980-1982'."""
    s = _col(start)
    return F.concat(s.cast("string"), F.lit("-"), (s + F.lit(width - 1)).cast("string"))


def coverage_band(value: Column | str,
                  bands: tuple[tuple[float, str], ...] = COVERAGE_BANDS,
                  lowest: str = LOWEST_BAND) -> Column:
    """Band label of a coverage value; bounds are inclusive, checked highest first.

    A NULL value falls through to the lowest band. NaN must already be NULL.
    """
    v = _col(value)
    expr = None
    for bound, label in sorted(bands, key=lambda b: -b[0]):
        cut = F.lit(str(bound)).cast("decimal(10,4)")
        expr = (F.when(v >= cut, F.lit(label)) if expr is None
                else expr.when(v >= cut, F.lit(label)))
    return F.lit(lowest) if expr is None else expr.otherwise(F.lit(lowest))


def mean_band(decimal: Column | str, value: Column | str) -> Column:
    """Band of a mean: of its exact decimal where there is one, else of the double."""
    return F.when(_col(decimal).isNotNull(), coverage_band(decimal)).otherwise(coverage_band(value))


def clamp(x: Column | str, lo: float, hi: float) -> Column:
    """Limit x to [lo, hi]; a NULL stays NULL (unlike least/greatest)."""
    x = _col(x)
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def marker_size(x: Column | str, gain: float = 8.0, offset: float = 5.0,
                floor: float = 3.0, cap: float = 40.0) -> Column:
    """Map marker size: sqrt(x) * gain + offset for x > 0, else ``floor``; clamped."""
    x = _col(x)
    raw = F.when(x > 0, F.sqrt(x) * F.lit(gain) + F.lit(offset)).otherwise(F.lit(floor))
    return clamp(raw, floor, cap)


def round_half_even(x: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even on the scaled value.

    Scaling, rounding with ``rint`` and unscaling reproduces NumPy's rounding
    exactly; ``round``/``bround`` on the decimal value do not.
    """
    scale = float(10 ** digits)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)
