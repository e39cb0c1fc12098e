"""Column expressions shared by the plans: rates, periods, bands, sizes."""

from panelkit.functions.columns import (
    COVERAGE_BANDS,
    LOWEST_BAND,
    clamp,
    coverage_band,
    exact,
    exact_mean,
    exact_ratio,
    mean_band,
    marker_size,
    nan_to_null,
    per_million,
    period_label,
    period_start,
    round_half_even,
)

__all__ = [
    "COVERAGE_BANDS",
    "LOWEST_BAND",
    "clamp",
    "coverage_band",
    "exact",
    "exact_mean",
    "exact_ratio",
    "mean_band",
    "marker_size",
    "nan_to_null",
    "per_million",
    "period_label",
    "period_start",
    "round_half_even",
]
