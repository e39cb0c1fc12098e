"""Outbreaks: cases that are close in place and time, directly or through others."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.components import connected_components
from panelkit.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join, materialized
from panelkit.operators.nearby import EARTH_RADIUS_KM, nearby_places, on_the_map

OUTBREAK_KM = 25.0


def outbreaks(cases: DataFrame, coordinates: DataFrame, km: float = OUTBREAK_KM,
              max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Case years joined into outbreaks: when each began, how long it lasted and how many areas it reached.

    A case year is an entity's year with a value above 0, sized by its largest value. Two are linked
    when their years differ by at most 1 and their places lie at most ``km`` apart; an outbreak is
    all that links connect. Entities without a possible place are left out.

    The map is cut into cells so small that all places of a cell lie within ``km``. So the cases of a cell
    in years without a break are one node of the graph, and a crowded place costs no pairs of its own. Only
    places in different cells are paired, once for all years.
    """
    sizes = (cases.where((F.col("num_cases") > 0) & ~F.isnan("num_cases")).select("country", "year", "num_cases")
             .repartition("country").groupBy("country", "year").agg(F.max("num_cases").alias("size")))
    case_years = materialized(
        lookup_join(sizes, coordinates.where(on_the_map()), ["country"], "inner", max_broadcast_rows)
        .select("country", "year", "size", "lat", "lon", _cell(km).alias("cell")), "case_years")
    # All arrays are bounded by the span of the years, whatever the number of cases.
    years = F.sort_array(F.collect_set("year")).alias("years")
    spells = case_years.groupBy("cell").agg(years).select("cell", _firsts("years").alias("spells"))
    # The first year of the cell's spell that holds a year.
    spell = lambda year: F.array_max(F.filter("spells", lambda first: first <= year))
    places = materialized(
        case_years.groupBy("lat", "lon", "cell").agg(years).join(spells.hint("shuffle_merge"), "cell")
        .select("lat", "lon", "cell", F.transform(F.arrays_zip(_firsts("years").alias("first"), _lasts("years").alias("last")), lambda r: F.struct(
            r["first"].alias("first"), r["last"].alias("last"), spell(r["first"]).alias("spell"))).alias("runs")), "places")
    near = (nearby_places(places.withColumn("all", F.lit(1)), km, ["all"], keep=["cell", "runs"])
            .where(F.col("cell") < F.col("near.cell")))
    found = connected_components(_links(near)).withColumnsRenamed({"node": "cell_spell", "component": "outbreak"})
    areas = (case_years.join(spells.hint("shuffle_merge"), "cell").groupBy("cell", spell(F.col("year")).alias("spell"), "country")
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count(F.lit(1)).alias("case_years"), F.sum("size").alias("cases"))
             .withColumn("cell_spell", _node(F.col("cell"), F.col("spell"))))
    joined = areas.join(found.hint("shuffle_merge"), "cell_spell", "left").withColumn("outbreak", F.coalesce("outbreak", "cell_spell"))
    first = F.min(F.struct("first_year", "country")).alias("first")
    return (joined.groupBy("outbreak", "country")
            .agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"), F.sum("case_years").alias("case_years"), F.sum("cases").alias("cases"))
            .groupBy("outbreak").agg(first, F.max("last_year").alias("last_year"), F.count(F.lit(1)).alias("areas"),
                                     F.sum("case_years").alias("case_years"), F.sum("cases").alias("cases"))
            .select("first.first_year", F.col("first.country").alias("first_country"), "last_year", "areas", "case_years", "cases"))


def _firsts(years: str) -> Column:
    """Of sorted years, those that begin a run without a break."""
    return F.filter(years, lambda y: ~F.array_contains(years, y - 1))


def _lasts(years: str) -> Column:
    return F.filter(years, lambda y: ~F.array_contains(years, y + 1))


def _cell(km: float) -> Column:
    """Number of the cell that holds a place. Sides of two thirds of ``km`` keep the diagonal below it."""
    side = math.degrees(km / 1.5 / EARTH_RADIUS_KM)
    rows = math.ceil(180 / side)
    row = F.least(F.floor((F.col("lat") + 90) / side), F.lit(rows - 1))
    south = row * side - 90
    # The longest circle of latitude in the row decides how many columns it takes.
    widest = F.when((south <= 0) & (south + side >= 0), 0.0).otherwise(F.least(F.abs(south), F.abs(south + side)))
    columns = F.ceil(F.cos(F.radians(widest)) * 360 / side)
    return row * math.ceil(360 / side + 1) + F.least(F.floor((F.col("lon") + 180) / 360 * columns), columns - 1)


def _node(cell: Column, spell: Column) -> Column:
    return F.struct(cell.alias("cell"), spell.alias("spell"))


def _links(pairs: DataFrame) -> DataFrame:
    """Edges between the spells of two cells in which near places have cases at most a year apart."""
    beside = lambda r: F.filter("near.runs", lambda n: (n["first"] <= r["last"] + 1) & (r["first"] <= n["last"] + 1))
    linked = F.flatten(F.transform("runs", lambda r: F.transform(beside(r), lambda n: F.struct(
        _node(F.col("cell"), r["spell"]).alias("a"), _node(F.col("near.cell"), n["spell"]).alias("b")))))
    return pairs.select(F.explode(F.array_distinct(linked)).alias("link")).select("link.a", "link.b").distinct()
