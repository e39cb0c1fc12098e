"""Map tables over the overlay points: rates nearby, and markers for every zoom level."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelkit.functions import marker_size
from panelkit.operators.joins import materialized
from panelkit.operators.nearby import nearby_places, on_the_map, tile

NEARBY_KM = 100.0
MAX_ZOOM = 8
# Periods whose sums a place carries side by side while it is paired with others.
PERIODS_AT_ONCE = 16


def nearby_rates(overlay: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Per map point: how many points of other entities lie within ``km`` in its period, and their rates.

    ``overlay`` holds the rows of :func:`panelkit.plans.periods.geo_overlay`, in which an entity
    has one place. Points at impossible places are left out. The mean and the largest rate
    are NULL without neighbours.

    Points are summed up by place, and only places are paired. So any number of
    points at one place costs one row in the join, and its points see each other through
    running sums before and after their own entity, which leave out exactly that. A place
    carries its sums of up to ``PERIODS_AT_ONCE`` periods side by side, so that two places are
    measured once and not again in every period.
    """
    points = materialized(overlay.where(on_the_map() & F.col("year_group").isNotNull()), "map_points")
    place, rate = ["year_group", "lat", "lon"], "cases_per_million"
    elsewhere = _sums_nearby(points, km).select(*place, F.struct("n", "total", "top").alias("elsewhere"))
    entity = F.dense_rank().over(Window.partitionBy(*place).orderBy("country"))

    def beside(order: Column) -> Column:
        others = Window.partitionBy(*place).orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
        return F.struct(F.count(F.lit(1)).over(others).alias("n"), F.sum(rate).over(others).alias("total"), F.max(rate).over(others).alias("top"))

    seen = (points.withColumn("_entity", entity)
            .withColumns({"before": beside(F.col("_entity")), "after": beside(-F.col("_entity"))})
            .join(elsewhere, place, "left"))
    parts = ("before", "after", "elsewhere")
    add = lambda field, zero: sum((F.coalesce(F.col(f"{p}.{field}"), F.lit(zero)) for p in parts[1:]),
                                  F.coalesce(F.col(f"{parts[0]}.{field}"), F.lit(zero)))
    return seen.select(
        "country", "code", "year_group", "period_label", "income_group", "vaccination_category", rate, add("n", 0).alias("neighbours"),
        F.try_divide(add("total", 0.0), add("n", 0)).alias("nearby_cases_per_million"), F.greatest(*(f"{p}.top" for p in parts)).alias("nearby_max"))


def _sums_nearby(points: DataFrame, km: float) -> DataFrame:
    """Per period and place: ``n``, ``total`` and ``top`` over all other places within ``km``; no row without any."""
    number = F.row_number().over(Window.orderBy("year_group")) - 1
    # A row per period, so one task can number them.
    periods = F.broadcast(points.select("year_group").distinct().select(
        "year_group", F.floor(number / PERIODS_AT_ONCE).alias("block"), (number % PERIODS_AT_ONCE).alias("slot")))
    slots, fields = range(PERIODS_AT_ONCE), {"n": F.sum, "total": F.sum, "top": F.max}
    rate = F.col("cases_per_million")
    sums = [(f"{k}_{field}", add) for k in slots for field, add in fields.items()]
    places = (points.join(periods, "year_group").groupBy("block", "lat", "lon").pivot("slot", list(slots))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(rate).alias("total"), F.max(rate).alias("top")))
    near = (nearby_places(places, km, ["block"])
            .where((F.col("near.lat") != F.col("lat")) | (F.col("near.lon") != F.col("lon")))
            .groupBy("block", "lat", "lon").agg(*(add(f"near.{c}").alias(c) for c, add in sums)))
    by_slot = F.array(*(F.struct(*(F.col(f"{k}_{field}").alias(field) for field in fields)) for k in slots))
    return (near.select("block", "lat", "lon", F.posexplode(by_slot).alias("slot", "sums")).where("sums.n IS NOT NULL")
            .join(periods, ["block", "slot"]).select("year_group", "lat", "lon", "sums.*"))


def map_markers(overlay: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Map points merged into one marker per period, zoom level and tile.

    At each zoom from 0 to ``max_zoom`` the map is cut into 2^zoom by 2^zoom tiles, equal in
    degrees. Points at impossible places are left out. The points are summed up once, in the
    finest tiles; every coarser tile adds up finer ones, so the work above the finest
    level depends on the tiles in use, not on the points.
    """
    rate = "cases_per_million"
    finest = (overlay.where(on_the_map())
              .groupBy("year_group", "period_label", tile(F.col("lon") + 180, 360, max_zoom).alias("x"),
                       tile(90 - F.col("lat"), 180, max_zoom).alias("y"))
              .agg(F.count(F.lit(1)).alias("points"), *(F.sum(F.col(c).cast("decimal(16,12)")).alias(c) for c in ("lat", "lon")),
                   F.sum(rate).alias("rates"), F.max(rate).alias("top")))
    up = F.lit(max_zoom) - F.col("zoom")
    levels = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    # Shifting by a column needs SQL: functions take a fixed number of bits.
    levels = levels.withColumn("_up", up).withColumns({c: F.expr(f"shiftright({c}, _up)") for c in ("x", "y")})
    markers = levels.groupBy("year_group", "period_label", "zoom", "x", "y").agg(
        *(F.sum(c).alias(c) for c in ("points", "lat", "lon", "rates")), F.max("top").alias("top"))
    mean = lambda c: F.col(c) / F.col("points")
    # Places are summed as decimals, so that a mean between two roundings always goes the same way.
    place = lambda c: F.round(F.col(c).cast("decimal(28,12)") / F.col("points").cast("decimal(18,0)"), 6).cast("double").alias(c)
    return markers.select("year_group", "period_label", "zoom", "x", "y", "points", place("lat"), place("lon"), mean("rates").alias(rate),
                          F.col("top").alias("max_cases_per_million"), marker_size(mean("rates")).alias("bubble_size"))
