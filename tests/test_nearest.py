"""Nearest places on the globe against a search over all of them."""

import math
import random

from portolan.plans.nearest import EARTH_RADIUS_KM, nearest_place, nearest_temperature_site

AIRPORTS = "ident string, coordinates string"
SITES = "dt string, AverageTemperature string, City string, Country string, Latitude string, Longitude string"


def _distance(a, b):
    (lat, lon), (lat2, lon2) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(min(1, math.sqrt(h)))


def test_equals_a_search_over_all_places(spark):
    """Dense and lonely places, both poles and both sides of the 180th meridian."""
    draw = random.Random(4)
    anywhere = lambda: (draw.uniform(-90, 90), draw.uniform(-180, 180))
    places = [(f"p{i}", *(anywhere() if i % 4 else (40 + draw.uniform(0, 2), -100 + draw.uniform(0, 2)))) for i in range(60)]
    places += [("east", 10.0, 179.9), ("west", 10.0, -179.8), ("pole", -90.0, 0.0)]
    points = [(i, *anywhere()) for i in range(300)] + [(900, 10.0, 180.0), (901, 10.0, -180.0), (902, -89.9, 170.0), (903, 90.0, 5.0), (904, None, 1.0)]
    found = nearest_place(spark.createDataFrame(points, "id int, lat double, lon double"),
                          spark.createDataFrame(places, "name string, lat double, lon double"), "id", ["name"])
    got = {r.id: (r.name, round(r.distance_km, 6)) for r in found.collect()}
    best = {i: min((_distance((lat, lon), p[1:]), p[0]) for p in places) for i, lat, lon in points if lat is not None}
    assert got == {i: (name, round(d, 6)) for i, (d, name) in best.items()}


def test_sites_ties_means_and_unreadable_positions(spark):
    sites = [("2000-01-01", "10", "B", "X", "10.0N", "20.0E"), ("2000-02-01", "20", "B", "Y", "10.0N", "20.0E"), ("2000-02-01", "20", "B", "Y", "10.0N", "20.0E"),
             ("2000-03-01", None, "B", "X", "10.0N", "20.0E"), ("2000-01-01", "bad", "A", "X", "10.0N", "20.0E"), ("2000-01-01", "5", "C", "X", "north", "20.0E"),
             ("2000-01-01", "1", "D", "X", "10.0S", "20.0W")]
    airports = [("one", "20.0, 10.0"), ("two", "-20, -11"), ("three", None), ("four", "20"), ("five", "x, 10"), ("six", "20.0, 100.0")]
    got = {r.ident: tuple(r)[1:] for r in nearest_temperature_site(spark.createDataFrame(airports, AIRPORTS), spark.createDataFrame(sites, SITES)).collect()}
    assert got["one"] == ("A", "10.0N", "20.0E", 0.0, None)
    assert got["two"][:3] == ("D", "10.0S", "20.0W") and abs(got["two"][3] - math.radians(1) * EARTH_RADIUS_KM) < 1e-6 and got["two"][4] == 1.0
    assert all(got[i] == (None,) * 5 for i in ("three", "four", "five", "six"))
    lonely = nearest_temperature_site(spark.createDataFrame(airports, AIRPORTS), spark.createDataFrame(sites, SITES).where("City = 'B'"))
    assert {r.mean_temperature for r in lonely.where("ident = 'one'").collect()} == {50 / 3}
    assert nearest_temperature_site(spark.createDataFrame(airports, AIRPORTS), spark.createDataFrame([], SITES)).count() == len(airports)
