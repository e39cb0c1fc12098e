"""Entities whose coverage and case rates developed alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.operators.clusters import clustered
from panelkit.operators.joins import materialized
from panelkit.operators.reshape import distinct_headings

GROUPS = 5
# Measures of a period, each with the value that counts as 1.
MEASURES = (("pol3_immunization_rate", 100.0), ("bubble_size", 40.0))


def trajectory_groups(summary: DataFrame, groups: int = GROUPS) -> DataFrame:
    """The entities of a period summary in ``groups`` clusters of similar paths.

    An entity's path holds its coverage and its marker size in every period of the summary; in
    periods that it lacks, the mean of its own values. Entities with an infinite value, or
    without any value of a measure, are left out. ``distance`` is how far an entity lies from
    the mean path of its cluster. Cluster numbers carry no meaning.
    """
    summary = materialized(summary.select("country", "code", "income_group", "year_group", *(m for m, _ in MEASURES)), "paths")
    periods = F.array(*(F.lit(p) for p in distinct_headings(summary, "year_group")))
    entity = ["country", "code", "income_group"]
    values = F.map_from_entries(F.collect_list(F.struct("year_group", F.struct(*(m for m, _ in MEASURES)))))
    paths = summary.groupBy(*entity).agg(F.count(F.lit(1)).alias("periods"), values.alias("values"),
                                         *(F.avg(m).alias(f"mean_{m}") for m, _ in MEASURES))

    def path_of(measure: str, one: float):
        return F.transform(periods, lambda p: F.coalesce(F.col("values")[p][measure], F.col(f"mean_{measure}")) / one)

    path = F.concat(*(path_of(*m) for m in MEASURES))
    finite = F.forall("path", lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return clustered(paths.select(*entity, "periods", path.alias("path")).where(finite), "path", groups).select(
        *entity, "periods", "cluster", "distance")
