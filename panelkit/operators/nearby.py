"""Places on a sphere: neighbours within a distance, and tiles of a zoomable map."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def on_the_map(lat: str = "lat", lon: str = "lon") -> Column:
    """True for a latitude from -90 to 90 and a longitude from -180 to 180; false for NULL and NaN."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def nearby_places(places: DataFrame, km: float, by: Sequence[str], lat: str = "lat", lon: str = "lon",
                  keep: Sequence[str] = ()) -> DataFrame:
    """Pairs of places that lie at most ``km`` apart along the great circle and share the ``by`` columns.

    Returns ``by``, ``lat``, ``lon`` and the ``keep`` columns, and the other place as a struct ``near`` of
    all its columns. Every pair comes in both orders, and each place with itself. Places must be
    ``on_the_map``; pass different ones, as a place given twice is paired with itself twice more.

    The sphere is cut into cells about ``km`` high and wide. Each place looks in its own cell
    for the others, which are entered in every cell that their circle touches, about
    nine. So it is an equi-join, and each pair is met once. Cells wrap around at the date
    line, and a circle that holds a pole touches all cells around it.
    """
    grid = _Grid(km)
    here = places.select(*by, lat, lon, *keep, grid.row(lat).alias("_row")).withColumn("_column", grid.column(lon, "_row"))
    there = (places.select(*by, F.struct("*").alias("near"))
             .withColumn("_row", F.explode(grid.rows_touched(f"near.{lat}")))
             .withColumn("_column", F.explode(grid.columns_touched(f"near.{lat}", f"near.{lon}", "_row"))))
    # Both sides grow with the data; a crowded cell makes a skewed partition, which AQE splits.
    pairs = here.join(there.hint("shuffle_merge"), [*by, "_row", "_column"])
    return pairs.where(within(km, lat, lon, f"near.{lat}", f"near.{lon}")).select(*by, lat, lon, *keep, "near")


def within(km: float, lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """True if two places lie at most ``km`` apart along the great circle, the same in either order."""
    half = lambda a, b: F.sin(F.radians(F.col(a) - F.col(b)) / 2)
    # The product of the cosines comes first, so that both orders round alike.
    haversine = (half(lat, other_lat) ** 2
                 + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon) ** 2)
    return haversine <= math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2) ** 2


class _Grid:
    """Rows of equal height in degrees, each cut into as many columns of that width as fit around it."""

    def __init__(self, km: float):
        self.radius = math.degrees(km / EARTH_RADIUS_KM) + 1e-9
        self.height = max(self.radius, 0.01)
        self.rows = max(1, math.ceil(180 / self.height))

    def row(self, lat: str | Column) -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        return F.greatest(F.lit(0), F.least(F.floor((lat + 90) / self.height), F.lit(self.rows - 1))).cast("int")

    def columns(self, row: str) -> Column:
        """Columns of a row, by the length of its edge nearer to a pole."""
        south = F.col(row) * self.height - 90
        edge = F.least(F.greatest(F.abs(south), F.abs(south + self.height)), F.lit(90.0))
        return F.greatest(F.lit(1), F.floor(360 * F.cos(F.radians(edge)) / self.height)).cast("int")

    def column(self, lon: str, row: str) -> Column:
        columns = self.columns(row)
        return F.pmod(F.floor((F.col(lon) + 180) / 360 * columns), columns).cast("int")

    def rows_touched(self, lat: str) -> Column:
        return F.sequence(self.row(F.col(lat) - self.radius), self.row(F.col(lat) + self.radius))

    def columns_touched(self, lat: str, lon: str, row: str) -> Column:
        columns = self.columns(row)
        holds_pole = F.abs(F.col(lat)) + self.radius >= 90
        sine = math.sin(math.radians(min(self.radius, 90))) / F.cos(F.radians(lat))
        reach = F.when(holds_pole, 180.0).otherwise(F.degrees(F.asin(F.least(sine, F.lit(1.0)))) + 1e-9)
        first = F.floor((F.col(lon) - reach + 180) / 360 * columns)
        last = F.floor((F.col(lon) + reach + 180) / 360 * columns)
        # A circle all around meets each column once.
        return F.transform(F.sequence(first, F.least(last, first + columns - 1)), lambda c: F.pmod(c, columns).cast("int"))


def tile(value: Column, size: float, zoom: int) -> Column:
    """Number of the tile that holds ``value`` (0 to ``size``) when ``size`` is cut into 2^zoom; the end belongs to the last."""
    return F.least(F.floor(value / size * (1 << zoom)), F.lit((1 << zoom) - 1)).cast("int")
