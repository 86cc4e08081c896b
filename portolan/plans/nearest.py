"""The nearest place on the globe, by cells that widen until the answer is certain.

Positions become points on the unit sphere, and space is cut into cubes. A
point is compared only with the places in its own cube and the cubes around
it. Every place closer than one cube's edge lies there, so a match within that
distance is final; the points left go on with wider cubes. Points in space have
no seam at the 180th meridian and no special case at the poles.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.functions import cast_double
from portolan.sources.files import written

EARTH_RADIUS_KM = 6371.0
#: Edges of the cubes on a sphere of radius 1, from about 100 km to more than its whole width.
EDGES = (1 / 64, 1 / 16, 1 / 4, 1.0, 4.0)


def _within(degrees: Column, limit: int) -> Column:
    return F.when(F.abs(degrees) <= limit, degrees)


def signed_position(text: str) -> tuple[Column, Column]:
    """Latitude and longitude from ``'longitude, latitude'`` in signed degrees; NULL if unreadable."""
    parts = F.split(text, ",")
    ok = F.size(parts) == 2
    return (F.when(ok, _within(cast_double(F.get(parts, F.lit(1))), 90)), F.when(ok, _within(cast_double(F.get(parts, F.lit(0))), 180)))


def hemisphere_degrees(text: str, positive: str, negative: str, limit: int) -> Column:
    """Degrees from text such as ``41.23N``; NULL if unreadable."""
    side, value = F.regexp_extract(text, rf"^\s*[0-9.]+\s*([{positive}{negative}])\s*$", 1), F.regexp_extract(text, r"^\s*([0-9.]+)", 1)
    degrees = F.when(side != "", cast_double(value))
    return _within(F.when(side == negative, -degrees).otherwise(degrees), limit)


def _on_sphere(df: DataFrame) -> DataFrame:
    """Add ``xyz``, the point on the unit sphere at ``lat`` and ``lon``."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return df.withColumn("xyz", F.array(F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))


def _cube(edge: float, step: tuple[int, int, int] = (0, 0, 0)) -> Column:
    return F.struct(*[(F.floor(F.col("xyz")[i] / edge) + d).alias(f"c{i}") for i, d in enumerate(step)])


def half_chord_squared(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Haversine of the angle between two positions in degrees."""
    sine = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), 2)
    return sine(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * sine(lon, other_lon)


def nearest_place(points: DataFrame, places: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``(key, *order, distance_km)``: the nearest of ``places`` for every point that has a position.

    Both tables have ``lat`` and ``lon`` in degrees. Ties go to the place with
    the lowest ``order``. Without any places, nothing is returned.
    """
    left = written(_on_sphere(points.where("lat is not null and lon is not null").select(key, "lat", "lon")), "points")
    around = written(_on_sphere(places.where("lat is not null and lon is not null").select(*order, "lat", "lon")), "places").select(
        *order, "xyz", F.col("lat").alias("place_lat"), F.col("lon").alias("place_lon"))
    answers = []
    for edge in EDGES:
        near = around.select("*", F.explode(F.array(*[_cube(edge, step) for step in product((-1, 0, 1), repeat=3)])).alias("cube")).drop("xyz")
        far = half_chord_squared("lat", "lon", "place_lat", "place_lon")
        met = left.withColumn("cube", _cube(edge)).join(near, "cube").groupBy(key).agg(F.min(F.struct(far.alias("far"), *order)).alias("best"))
        # The haversine is the square of half the chord. A hair is left for rounding.
        best = written(met.where(F.col("best.far") <= (edge / 2) ** 2 * (1 - 1e-9)), "nearest")
        answers.append(best)
        left = written(left.join(best.select(key), key, "left_anti"), "points")
        if left.isEmpty():
            break
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt("best.far"), F.lit(1.0)))
    return found.select(key, *[f"best.{c}" for c in order], distance.alias("distance_km"))


def nearest_temperature_site(airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Every airport with the nearest temperature site and the site's long-run mean.

    A site is a distinct city name and position text, whatever its country;
    repeated rows weigh in its mean, missing readings don't. Airports whose
    position is missing or unreadable keep their row without a site.
    """
    site = ["City", "Latitude", "Longitude"]
    sites = written(temperatures.groupBy(*site).agg(F.avg(cast_double("AverageTemperature")).alias("mean_temperature")), "sites")
    placed = sites.withColumns({"lat": hemisphere_degrees("Latitude", "N", "S", 90), "lon": hemisphere_degrees("Longitude", "E", "W", 180)})
    lat, lon = signed_position("coordinates")
    found = nearest_place(airports.select("ident", lat.alias("lat"), lon.alias("lon")), placed, "ident", site)
    described = found.join(sites, site)
    return airports.select("ident").join(described, "ident", "left").select(
        "ident", F.col("City").alias("site_city"), F.col("Latitude").alias("site_latitude"), F.col("Longitude").alias("site_longitude"),
        "distance_km", "mean_temperature")
