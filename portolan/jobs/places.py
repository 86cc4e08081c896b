"""Place jobs: groups of linked places, and the nearest temperature site of every airport."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portolan.jobs import inputs
from portolan.plans import nearest, places

_DEGREES = lambda c, minus: f"CAST(regexp_extract({c}, '^([0-9.]+)', 1) AS DOUBLE) * CASE WHEN {c} LIKE '%{minus}' THEN -1 ELSE 1 END"

NEAREST_TEMPERATURE_SITE_SQL = f"""
WITH s AS (SELECT City, Latitude, Longitude, avg(TRY_CAST(AverageTemperature AS DOUBLE)) AS mean_temperature,
                  radians({_DEGREES('Latitude', 'S')}) AS lat, radians({_DEGREES('Longitude', 'W')}) AS lon
           FROM city_temperatures GROUP BY City, Latitude, Longitude),
a AS (SELECT ident, radians(TRY_CAST(trim(split_part(coordinates, ',', 2)) AS DOUBLE)) AS lat,
             radians(TRY_CAST(trim(split_part(coordinates, ',', 1)) AS DOUBLE)) AS lon FROM airport_codes),
d AS (SELECT ident, City, Latitude, Longitude, mean_temperature,
             pow(sin((s.lat - a.lat) / 2), 2) + cos(a.lat) * cos(s.lat) * pow(sin((s.lon - a.lon) / 2), 2) AS h
      FROM a, s WHERE a.lat IS NOT NULL AND a.lon IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ident ORDER BY h, City, Latitude, Longitude) AS n FROM d)
SELECT a.ident, City AS site_city, Latitude AS site_latitude, Longitude AS site_longitude,
       2 * {nearest.EARTH_RADIUS_KM} * asin(least(sqrt(h), 1)) AS distance_km, mean_temperature
FROM a LEFT JOIN r ON r.ident = a.ident AND r.n = 1
"""


def city_link_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ports, airports and city names grouped into connected place groups."""
    return places.city_link_components(inputs.ports(spark, data_dir, with_id=False),
                                       inputs.raw(spark, data_dir, "airport_codes"))


def nearest_temperature_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airport with the climate of the nearest temperature site."""
    return nearest.nearest_temperature_site(inputs.raw(spark, data_dir, "airport_codes"), inputs.raw(spark, data_dir, "city_temperatures"))
