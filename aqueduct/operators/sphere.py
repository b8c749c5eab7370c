"""Find places near each other on the globe through a grid, without comparing all pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """The great-circle distance of two places given in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(lon, other_lon)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def near_places(places: DataFrame, lat: str, lon: str, radius_km: float) -> DataFrame:
    """(lat, lon, near_lat, near_lon) of distinct places at most ``radius_km`` apart, each place with itself too.

    The globe stands in a grid of cubes with sides of the radius, so places that near each other lie in
    the same or in touching cubes, also across the date line and at the poles.
    """
    places = places.where(F.col(lat).isNotNull() & F.col(lon).isNotNull()).select(lat, lon).distinct()
    a, b = F.radians(lat), F.radians(lon)
    cube = [F.floor(c * EARTH_KM / radius_km) for c in (F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a))]
    steps = F.array(*[F.struct(*[F.lit(d).alias(n) for d, n in zip((x, y, z), "xyz")]) for x in (-1, 0, 1) for y in (-1, 0, 1) for z in (-1, 0, 1)])
    held = places.select(F.col(lat).alias(f"near_{lat}"), F.col(lon).alias(f"near_{lon}"), F.struct(*cube).alias("_cube"))
    asked = places.withColumn("_step", F.explode(steps)).withColumn("_cube", F.struct(*[c + F.col(f"_step.{n}") for c, n in zip(cube, "xyz")]))
    pairs = asked.join(held, "_cube").select(lat, lon, f"near_{lat}", f"near_{lon}")
    return pairs.where(distance_km(*[F.col(c) for c in pairs.columns]) <= radius_km)
