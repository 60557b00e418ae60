"""Checks of stations and of the city catalog by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import NUMBER_TEXT
from obsengine.operators import catalog as C
from obsengine.operators.flatten import filter_not_null, readings
from obsengine.operators.places import nearest_within, neighbour_differences
from obsengine.plans.catalog import CATALOG_CTE, NUMBER_SQL, _dims
from obsengine.plans.history import READINGS_SQL
from obsengine.sinks.files import stored
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.observations import read_observations


def station_bias(spark: SparkSession, table_dir: str, side: float = 2.0) -> DataFrame:
    """Cities that keep reading warmer or colder than the cities around them, a sign of a faulty station."""
    cities = read_dimension(spark, table_dir, "cities").select("id", "name", "coord.lat", "coord.lon").where("lat is not null and lon is not null")
    r = filter_not_null(readings(read_observations(spark, table_dir)), "t", "temp", "city_id").select(F.col("city_id").alias("id"), "t", "temp")
    bias, spread = F.avg("difference"), F.avg(F.abs("difference"))
    found = neighbour_differences(r, cities, side).groupBy("city_id").agg(
        F.count("*").alias("n_hours"), bias.alias("bias"), F.greatest(spread, F.abs(bias)).alias("abs_diff"))
    return found.join(cities, F.col("city_id") == F.col("id")).select("city_id", F.col("name").alias("city_name"), "n_hours", "bias", "abs_diff")


STATION_BIAS_SQL = f"""
WITH {READINGS_SQL},
v AS (SELECT c.id, c.name, floor(c.coord.lat / 2) AS i, floor(c.coord.lon / 2) AS j, r.t // 3600 AS h, avg(r.temp) AS v
      FROM readings r JOIN cities c ON r.city_id = CAST(c.id AS VARCHAR)
      WHERE r.temp IS NOT NULL AND r.t IS NOT NULL AND c.coord.lat IS NOT NULL AND c.coord.lon IS NOT NULL GROUP BY ALL),
d AS (SELECT a.id, a.name, a.h, a.v - avg(b.v) AS d FROM v a JOIN v b ON a.i = b.i AND a.j = b.j AND a.h = b.h AND a.id <> b.id
      GROUP BY a.id, a.name, a.h, a.v)
SELECT id AS city_id, name AS city_name, count(*) AS n_hours, avg(d) AS bias, avg(abs(d)) AS abs_diff FROM d GROUP BY ALL
"""

#: A population row belongs to the nearest city of its country up to this far away.
PLACE_KM = 10.0


def audit_catalog(codes: DataFrame, region: DataFrame, cities: DataFrame, populations: DataFrame,
                  threshold: float = C.POPULATION_THRESHOLD) -> DataFrame:
    """Catalog cities and large cities that the catalog lacks, judged by where populations lie instead of by name.

    `confirmed` cities are large themselves, a `namesake` owes its place to another
    city of its name, and `missed` ones are large but not in the catalog.
    """
    number = lambda c: F.when(F.col(c).cast("string").rlike(NUMBER_TEXT), F.trim(F.col(c).cast("string")).try_cast("double"))
    valid = "abs(lat) <= 90 and abs(lon) <= 180"
    people = (populations.select(F.col("iso2").alias("group"), number("lat").alias("lat"), number("lng").alias("lon"), C.parse_decimal("population").alias("people"))
              .where(valid).where("people is not null").distinct())
    people = stored(people.withColumn("point", F.monotonically_increasing_id()), "population_places")
    places = cities.select(F.col("id").alias("place"), F.col("country").alias("group"), "coord.lat", "coord.lon").where(valid)
    found = nearest_within(people.drop("people"), places, PLACE_KM).join(people, "point").groupBy("place").agg(F.max("people").alias("here"))
    listed = C.build_catalog(codes, region, cities, populations, threshold).select("CityID", C.parse_decimal("population").alias("listed"))
    rows = (C.join_country_cities(C.join_region_countries(codes, region), cities)
            .join(listed, "CityID", "left").join(found, F.col("CityID") == F.col("place"), "left"))
    large = F.coalesce(F.col("here") > threshold, F.lit(False))
    verdict = F.when(F.col("listed").isNull(), "missed").when(large, "confirmed").otherwise("namesake")
    return rows.where(F.col("listed").isNotNull() | large).select(
        F.col("CityID").alias("city_id"), F.col("CityName").alias("city_name"), F.col("CountryCode").alias("country_code"),
        F.col("listed").cast("double").alias("catalog_population"), F.col("here").cast("double").alias("place_population"), verdict.alias("verdict"))


def catalog_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Which cities owe their place in the catalog to a namesake, and which large ones it lacks."""
    return audit_catalog(*_dims(spark, table_dir))


CATALOG_AUDIT_SQL = f"""
WITH {CATALOG_CTE},
p AS (SELECT DISTINCT iso2, TRY_CAST(lat AS DOUBLE) AS lat, TRY_CAST(lng AS DOUBLE) AS lon, {NUMBER_SQL} AS pv
      FROM populations WHERE {NUMBER_SQL} IS NOT NULL),
pairs AS (
  SELECT p.*, c.id, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(c.coord.lat - p.lat) / 2), 2)
         + cos(radians(p.lat)) * cos(radians(c.coord.lat)) * pow(sin(radians(c.coord.lon - p.lon) / 2), 2)))) AS km
  FROM p JOIN cities c ON c.country = p.iso2 WHERE abs(p.lat) <= 90 AND abs(p.lon) <= 180),
nearest AS (SELECT arg_min(id, (km, id)) AS id, pv FROM pairs WHERE km <= 10 GROUP BY iso2, lat, lon, pv),
here AS (SELECT id, max(pv) AS people FROM nearest GROUP BY id),
listed AS (SELECT CityID, CAST(pv AS DOUBLE) AS people FROM catalog)
SELECT rc.CityID AS city_id, rc.CityName AS city_name, rc.CountryCode AS country_code, l.people AS catalog_population,
       CAST(h.people AS DOUBLE) AS place_population,
       CASE WHEN l.people IS NULL THEN 'missed' WHEN h.people > 105500 THEN 'confirmed' ELSE 'namesake' END AS verdict
FROM rc LEFT JOIN listed l ON l.CityID = rc.CityID LEFT JOIN here h ON h.id = rc.CityID
WHERE l.people IS NOT NULL OR h.people > 105500
"""
