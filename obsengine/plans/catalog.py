"""Catalog jobs: from the dimension tables to the city catalog, the roster
the poller reads, and the checks around them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.operators import catalog as C
from obsengine.operators.quality import population_reason
from obsengine.schemas import CATALOG_SCHEMA, ROSTER_SCHEMA
from obsengine.session import new_run_dir
from obsengine.sinks.files import write_enveloped_json
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.envelopes import envelope_payloads, scan_enveloped_json


def _dims(spark: SparkSession, table_dir: str):
    return (read_dimension(spark, table_dir, "country_codes"),
            read_dimension(spark, table_dir, "region_countries"),
            read_dimension(spark, table_dir, "cities"),
            read_dimension(spark, table_dir, "populations"))


def _region_cities(spark: SparkSession, table_dir: str) -> DataFrame:
    codes, region, cities, _ = _dims(spark, table_dir)
    return C.join_country_cities(C.join_region_countries(codes, region), cities)


# DuckDB building blocks shared by the catalog statements.
NUMBER_SQL = ("CASE WHEN regexp_full_match(population, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+) *') "
              "THEN TRY_CAST(trim(population) AS DECIMAL(38,6)) END")
REGION_CITIES_CTE = """
countries AS (SELECT c.code, c.name FROM country_codes c WHERE c.code IN (SELECT code FROM region_countries)),
rc AS (SELECT ci.country AS CountryCode, co.name AS CountryName, ci.name AS CityName, ci.id AS CityID,
              ci.coord.lat AS lat, ci.coord.lon AS lon
       FROM cities ci JOIN countries co ON ci.country = co.code)"""
CATALOG_CTE = f"""{REGION_CITIES_CTE},
pop AS (SELECT city, iso2, id AS pop_id, population, {NUMBER_SQL} AS pv FROM populations),
m AS (SELECT rc.*, pop.pop_id, pop.population, pop.pv FROM rc JOIN pop ON pop.city = rc.CityName
      WHERE pop.pv > 105500),
catalog AS (
  SELECT * EXCLUDE (k) FROM (
    SELECT *, row_number() OVER (PARTITION BY CityName ORDER BY pv DESC, CityID, pop_id) AS k FROM m)
  WHERE k = 1)"""


def country_codes_in_region(spark: SparkSession, table_dir: str) -> DataFrame:
    """The country code list restricted to the region allow-list."""
    codes, region, _, _ = _dims(spark, table_dir)
    return C.join_region_countries(codes, region)


COUNTRY_CODES_IN_REGION_SQL = """
SELECT code, name FROM country_codes WHERE code IN (SELECT code FROM region_countries)
"""


def region_cities(spark: SparkSession, table_dir: str) -> DataFrame:
    """All cities of the allow-listed countries, sorted by country code."""
    return C.sort_by_key(_region_cities(spark, table_dir), "CountryCode", "CityID")


REGION_CITIES_SQL = f"""
WITH {REGION_CITIES_CTE}
SELECT CountryCode, CountryName, CityName, CityID, lat, lon FROM rc ORDER BY CountryCode
"""


def city_population_by_name(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population rows attached to region cities by exact name alone."""
    populations = read_dimension(spark, table_dir, "populations")
    m = C.join_city_population(_region_cities(spark, table_dir), populations)
    return m.select("CityID", "CityName", "CountryCode", "iso2", "pop_id", "population")


CITY_POPULATION_BY_NAME_SQL = f"""
WITH {REGION_CITIES_CTE}
SELECT rc.CityID, rc.CityName, rc.CountryCode, p.iso2, p.id AS pop_id, p.population
FROM rc JOIN populations p ON p.city = rc.CityName
"""


def city_population_by_name_and_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population attached by exact name and country code; unreadable
    populations left out, exact repeats counted once."""
    populations = C.population_values(read_dimension(spark, table_dir, "populations")) \
        .where(F.col("pop_value").isNotNull()) \
        .select("city", "iso2", "id", "population", "pop_value").distinct()
    m = C.join_city_population(_region_cities(spark, table_dir), populations, match_country=True)
    return m.select("CityID", "CityName", "CountryCode", "pop_id", "population")


CITY_POPULATION_BY_NAME_AND_COUNTRY_SQL = f"""
WITH {REGION_CITIES_CTE},
p AS (SELECT DISTINCT city, iso2, id, population FROM populations WHERE {NUMBER_SQL} IS NOT NULL)
SELECT rc.CityID, rc.CityName, rc.CountryCode, p.id AS pop_id, p.population
FROM rc JOIN p ON p.city = rc.CityName AND p.iso2 = rc.CountryCode
"""


def population_threshold_filter(spark: SparkSession, table_dir: str,
                                threshold: float = C.POPULATION_THRESHOLD) -> DataFrame:
    """Population rows strictly above `threshold`, all columns as they are."""
    return C.filter_above_threshold(read_dimension(spark, table_dir, "populations"), threshold)


POPULATION_THRESHOLD_FILTER_SQL = f"""
SELECT * FROM populations WHERE {NUMBER_SQL} > 105500
"""


def city_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """One population-matched region city per name, chosen deterministically."""
    kept = C.choose_cities(_region_cities(spark, table_dir), read_dimension(spark, table_dir, "populations"))
    return kept.select("CityName", "CityID", "CountryCode", "pop_id", "population")


CITY_DEDUPE_SQL = f"""
WITH {CATALOG_CTE}
SELECT CityName, CityID, CountryCode, pop_id, population FROM catalog
"""


def catalog_for(spark: SparkSession, table_dir: str) -> DataFrame:
    """The city catalog of a table folder (not written)."""
    return C.build_catalog(*_dims(spark, table_dir))


def write_catalog(spark: SparkSession, catalog: DataFrame, out: str) -> DataFrame:
    """Replace `out` with the catalog as enveloped JSON sorted by country
    code, and read it back."""
    write_enveloped_json(catalog, out, sort_by=["CountryCode", "CityName"])
    return scan_enveloped_json(spark, out, CATALOG_SCHEMA)


def catalog_build(spark: SparkSession, table_dir: str) -> DataFrame:
    """Choose the large cities of the allow-listed countries and write the catalog."""
    written = write_catalog(spark, catalog_for(spark, table_dir), new_run_dir(spark, "catalog"))
    return C.sort_by_key(written, "CountryCode", "CityName")


CATALOG_BUILD_SQL = f"""
WITH {CATALOG_CTE}
SELECT CountryName, CityName, CountryCode, lat, lon, CityID, population FROM catalog ORDER BY CountryCode
"""


def roster_build(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per country, the aligned city name and id lists the poller reads,
    written as one enveloped line per country and read back."""
    roster = C.collect_roster(catalog_for(spark, table_dir))
    out = new_run_dir(spark, "roster")
    write_enveloped_json(roster, out)
    return scan_enveloped_json(spark, out, ROSTER_SCHEMA)


ROSTER_BUILD_SQL = f"""
WITH {CATALOG_CTE}
SELECT CountryName, list(CityName ORDER BY CityName, CityID) AS CityName,
       list(CityID ORDER BY CityName, CityID) AS CityID
FROM catalog GROUP BY CountryName
"""


def catalog_country_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Catalog cities and their people per allow-listed country."""
    cat = catalog_for(spark, table_dir)
    return cat.groupBy("CountryCode").agg(
        F.count(F.lit(1)).alias("n_cities"),
        F.sum(C.parse_decimal("population")).cast("double").alias("population"))


CATALOG_COUNTRY_COUNTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT CountryCode, count(*) AS n_cities, CAST(sum(pv) AS DOUBLE) AS population
FROM catalog GROUP BY CountryCode
"""


def ambiguous_city_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """City names used by more than one country."""
    return C.ambiguous_names(read_dimension(spark, table_dir, "cities"))


AMBIGUOUS_CITY_NAMES_SQL = """
SELECT name, count(DISTINCT country) AS n_countries, count(*) AS n_cities,
       list(DISTINCT country ORDER BY country) AS countries
FROM cities WHERE country IS NOT NULL GROUP BY name HAVING count(DISTINCT country) >= 2
"""


def population_parse_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Population rows whose number cannot be read, with the reason."""
    p = read_dimension(spark, table_dir, "populations")
    labeled = p.select("id", "city", "iso2", "population", population_reason(F.col("population")).alias("reason"))
    return labeled.where(F.col("reason").isNotNull())


POPULATION_PARSE_QUARANTINE_SQL = f"""
SELECT id, city, iso2, population,
       CASE WHEN population IS NULL THEN 'null'
            WHEN regexp_full_match(population, '\\s*') THEN 'empty'
            ELSE 'not_a_number' END AS reason
FROM populations WHERE population IS NULL OR {NUMBER_SQL} IS NULL
"""


# ------------------------------------------------------------------- rosters

def read_rosters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roster envelopes from the lines of a roster output folder."""
    lines = read_dimension(spark, table_dir, "roster_files")
    return envelope_payloads(lines, ROSTER_SCHEMA)


def roster_explode(spark: SparkSession, table_dir: str) -> DataFrame:
    """One row per listed city position of every roster envelope."""
    return C.explode_roster(read_rosters(spark, table_dir))


ROSTER_ENVELOPES_CTE = """
env AS (
  SELECT json_extract_string(line, '$.value') AS v FROM roster_files
  WHERE file_name LIKE '%.json' AND trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'),
r AS (
  SELECT json_extract_string(v, '$.CountryName') AS country_name, json_extract(v, '$.CityName') AS names,
         json_extract(v, '$.CityID') AS ids,
         CAST(coalesce(json_array_length(json_extract(v, '$.CityName')), 0) AS BIGINT) AS n_names,
         CAST(coalesce(json_array_length(json_extract(v, '$.CityID')), 0) AS BIGINT) AS n_ids
  FROM env WHERE v IS NOT NULL)"""

ROSTER_EXPLODE_SQL = f"""
WITH {ROSTER_ENVELOPES_CTE},
p AS (SELECT country_name, names, ids, unnest(range(0, greatest(n_names, n_ids))) AS pos FROM r)
SELECT country_name, CAST(pos AS INTEGER) AS pos,
       json_extract_string(names, '$[' || pos || ']') AS city_name,
       TRY_CAST(json_extract_string(ids, '$[' || pos || ']') AS BIGINT) AS city_id
FROM p
"""


def roster_city_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many cities the poller calls per round, and how many rosters."""
    return C.count_roster(read_rosters(spark, table_dir))


ROSTER_CITY_COUNT_SQL = f"""
WITH {ROSTER_ENVELOPES_CTE}
SELECT CAST(coalesce(sum(n_ids), 0) AS BIGINT) AS n_cities, count(*) AS n_rosters FROM r
"""


def request_manifest(spark: SparkSession, table_dir: str, rounds: int = 2,
                     base_url: str = C.WEATHER_ENDPOINT) -> DataFrame:
    """The fetch list: one URL per polling round and roster city."""
    return C.request_manifest(read_rosters(spark, table_dir), rounds, base_url)


REQUEST_MANIFEST_SQL = f"""
WITH {ROSTER_ENVELOPES_CTE},
p AS (SELECT country_name, names, ids, unnest(range(0, least(n_names, n_ids))) AS pos FROM r WHERE ids IS NOT NULL),
c AS (SELECT country_name AS country, json_extract_string(names, '$[' || pos || ']') AS city_name,
             TRY_CAST(json_extract_string(ids, '$[' || pos || ']') AS BIGINT) AS city_id FROM p)
SELECT CAST(rnd AS INTEGER) AS round, country, city_name, city_id,
       '{C.WEATHER_ENDPOINT}' || '?id=' || city_id || '&units=metric' AS url
FROM c, range(1, 3) t(rnd) WHERE city_id IS NOT NULL
"""


def catalog_job(spark: SparkSession, codes_path: str, region_path: str, cities_path: str,
                populations_path: str, catalog_out: str, roster_out: str) -> DataFrame:
    """The catalog job over the raw dimension files the poller ships with:
    the code list and the allow-list as one-line JSON arrays, the city list
    as multi-line JSON, the population list as CSV with a header. Writes the
    catalog (sorted by country code) and the roster as enveloped JSON,
    replacing both folders, and returns the roster read back."""
    from obsengine.sources.dimensions import scan_csv_header, scan_json_lookup, scan_json_multiline
    codes = scan_json_lookup(spark, codes_path)
    region = scan_json_lookup(spark, region_path)
    cities_schema = "id long, name string, country string, coord struct<lat double, lon double>"
    cities = scan_json_multiline(spark, cities_path, cities_schema)
    populations = scan_csv_header(spark, populations_path)
    written = write_catalog(spark, C.build_catalog(_lower_keys(codes), _lower_keys(region), cities, populations),
                            catalog_out)
    write_enveloped_json(C.collect_roster(written), roster_out)
    return scan_enveloped_json(spark, roster_out, ROSTER_SCHEMA)


def collection_plan(spark: SparkSession, codes_path: str, region_path: str, cities_path: str, populations_path: str,
                    out: str, rounds: int = 2, calls_per_minute: int = 60, base_url: str = C.WEATHER_ENDPOINT) -> DataFrame:
    """Everything a collection run needs, from the raw dimension files.

    Writes the catalog and the roster below `out`, and returns the requests of
    all rounds, numbered in calling order, each with the minute in which it
    may go out without passing the service's limit. No request is sent.
    """
    roster = catalog_job(spark, codes_path, region_path, cities_path, populations_path, f"{out}/catalog", f"{out}/roster")
    return C.timed_requests(roster, rounds, calls_per_minute, base_url)


def _lower_keys(df: DataFrame) -> DataFrame:
    """Code lists spell their columns `Code`/`Name` or `code`/`name`."""
    return df.select(*[F.col(c).alias(c.lower()) for c in df.columns])
