"""Comparing cities by where they lie."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
_KM_PER_DEGREE = math.pi * EARTH_RADIUS_KM / 180


def distance_km(lat_1: Column, lon_1: Column, lat_2: Column, lon_2: Column) -> Column:
    """Great-circle distance between two points in degrees."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    h = half(lat_1, lat_2) + F.cos(F.radians(lat_1)) * F.cos(F.radians(lat_2)) * half(lon_1, lon_2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _cells_around(band: Column, size: float) -> Column:
    """How many cells, each at least `size` degrees of latitude wide on the ground, go round the earth in a band of latitude."""
    farthest = F.least(F.greatest(F.abs(band), F.abs(band + 1)) * size, F.lit(90.0))
    return F.greatest(F.floor(360 * F.cos(F.radians(farthest)) / size), F.lit(1))


def nearest_within(points: DataFrame, places: DataFrame, km: float) -> DataFrame:
    """For each point the nearest place of its group at most `km` away; equal distances go to the lowest place id.

    `points` has point, group, lat, lon, `places` has place, group, lat, lon. The earth is cut
    into cells at least `km` wide, so only places in the cells around a
    point are compared with it. Points without a place near by drop out.
    """
    size = km * 1.001 / _KM_PER_DEGREE
    here = F.floor(F.col("lat") / size)
    cell = lambda band: F.floor((F.col("lon") + 180) / 360 * _cells_around(band, size))
    of_places = places.withColumn("band", here).withColumn("cell", F.pmod(cell(F.col("band")), _cells_around(F.col("band"), size)))
    around = points.withColumn("band", F.explode(F.sequence(here - 1, here + 1)))
    near = F.array_distinct(F.transform(F.array(F.lit(-1), F.lit(0), F.lit(1)), lambda d: F.pmod(cell(F.col("band")) + d, _cells_around(F.col("band"), size))))
    around = around.withColumn("cell", F.explode(near))
    pairs = around.join(of_places.withColumnsRenamed({"lat": "lat_2", "lon": "lon_2"}), ["group", "band", "cell"])
    apart = distance_km(F.col("lat"), F.col("lon"), F.col("lat_2"), F.col("lon_2"))
    return (pairs.select("point", apart.alias("km"), "place").where(F.col("km") <= km)
            .groupBy("point").agg(F.min(F.struct("km", "place"))["place"].alias("place")))


def neighbour_differences(readings: DataFrame, cities: DataFrame, side: float) -> DataFrame:
    """How far each city's hourly mean temperature lies from that of the other cities in its square: city_id, hour, difference.

    `readings` has id (text), t and temp, `cities` id, lat, lon. Squares have `side` degrees. Raw readings
    are reduced to one mean per city and hour first. Hours without another city in the square give no row.
    """
    hourly = (readings.groupBy("id", F.floor(F.col("t") / 3600).alias("hour")).agg(F.avg(F.col("temp").cast("double")).alias("temp")))
    placed = cities.select(F.col("id").alias("city_id"), F.col("id").cast("string").alias("id"),
                           F.floor(F.col("lat") / side).alias("row"), F.floor(F.col("lon") / side).alias("column"))
    values = hourly.join(placed, "id").select("city_id", "row", "column", "hour", "temp")
    square = ["row", "column", "hour"]
    whole = values.groupBy(*square).agg(F.sum("temp").alias("total"), F.count("*").alias("n")).where("n > 1")
    others = (F.col("total") - F.col("temp")) / (F.col("n") - 1)
    return values.join(whole, square).select("city_id", "hour", (F.col("temp") - others).alias("difference"))
