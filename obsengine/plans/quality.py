"""Quality jobs over the observation history: validation, de-duplication,
per-city coverage and gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.operators.flatten import filter_not_null, flatten_observations, readings
from obsengine.operators.quality import dedupe_readings, label_observations, poll_coverage, poll_gaps
from obsengine.plans.history import READINGS_SQL
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sinks.files import write_table
from obsengine.sources.observations import read_observations


def validate_observations(spark: SparkSession, observations: DataFrame, out: str) -> DataFrame:
    """Label rows with their first rejection reason and write them in one
    pass, partitioned by reason: `reason=accepted` is the usable flat table,
    every other partition is the quarantine. Returns the written table."""
    labeled = label_observations(observations)
    flat = flatten_observations(labeled, keep=["reason"])
    write_table(flat, out, partition_by=["reason"], rebalance=False)
    return spark.read.schema(flat.schema).parquet(out)


def observation_validation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows per validation reason and country; the counts sum to the input."""
    ensure_utc(spark)
    written = validate_observations(spark, read_observations(spark, table_dir),
                                    new_run_dir(spark, "observations_validated"))
    return written.groupBy("reason", "sys_country").agg(F.count(F.lit(1)).alias("rows"))


OBSERVATION_VALIDATION_SQL = """
SELECT CASE WHEN cod IS NULL OR cod <> '200' THEN 'error_response'
            WHEN sys.country IS NULL THEN 'no_country'
            WHEN dt IS NULL OR NOT regexp_full_match(dt, '-?[0-9]+') THEN 'bad_time'
            ELSE 'accepted' END AS reason,
       sys.country AS sys_country, count(*) AS rows
FROM observations GROUP BY 1, 2
"""


def observation_dedupe(spark: SparkSession, table_dir: str) -> DataFrame:
    """One reading per city id and event time; the de-duplicated flat table
    is written and read back."""
    ensure_utc(spark)
    flat = flatten_observations(read_observations(spark, table_dir))
    deduped = dedupe_readings(flat)
    out = new_run_dir(spark, "observations_deduped")
    write_table(deduped, out)
    return spark.read.parquet(out).select(
        "general_id", "general_date", "sys_country", "main_temp", "main_pressure",
        "main_humidity", "clouds_cloudiness")


OBSERVATION_DEDUPE_SQL = """
WITH flat AS (
  SELECT coord.lon AS longitude, coord.lat AS latitude,
         weather[1].id AS weather_condition_id, weather[1].main AS weather_group,
         weather[1].description AS weather_description, weather[1].icon AS weather_icon,
         base AS general_base, main.temp AS main_temp, main.pressure AS main_pressure,
         main.humidity AS main_humidity, main.temp_min AS main_temp_min, main.temp_max AS main_temp_max,
         visibility AS general_visibility, wind.speed AS wind_speed, wind.deg AS wind_direction_degree,
         clouds['all'] AS clouds_cloudiness,
         CASE WHEN regexp_full_match(dt, '-?[0-9]+') THEN make_timestamp(TRY_CAST(dt AS BIGINT) * 1000000) END AS general_date,
         sys.type AS sys_type, sys.id AS sys_id, sys.country AS sys_country,
         CASE WHEN regexp_full_match(sys.sunrise, '-?[0-9]+') THEN make_timestamp(TRY_CAST(sys.sunrise AS BIGINT) * 1000000) END AS sys_sunrise,
         CASE WHEN regexp_full_match(sys.sunset, '-?[0-9]+') THEN make_timestamp(TRY_CAST(sys.sunset AS BIGINT) * 1000000) END AS sys_sunset,
         timezone AS general_timezone, id AS general_id, name AS general_name, cod AS general_cod
  FROM observations),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY general_id, general_date
    ORDER BY longitude NULLS FIRST, latitude NULLS FIRST, weather_condition_id NULLS FIRST,
             weather_group NULLS FIRST, weather_description NULLS FIRST, weather_icon NULLS FIRST,
             general_base NULLS FIRST, main_temp NULLS FIRST, main_pressure NULLS FIRST,
             main_humidity NULLS FIRST, main_temp_min NULLS FIRST, main_temp_max NULLS FIRST,
             general_visibility NULLS FIRST, wind_speed NULLS FIRST, wind_direction_degree NULLS FIRST,
             clouds_cloudiness NULLS FIRST, sys_type NULLS FIRST, sys_id NULLS FIRST,
             sys_country NULLS FIRST, sys_sunrise NULLS FIRST, sys_sunset NULLS FIRST,
             general_timezone NULLS FIRST, general_name NULLS FIRST, general_cod NULLS FIRST) AS k
  FROM flat WHERE general_id IS NOT NULL AND general_date IS NOT NULL)
SELECT general_id, general_date, sys_country, main_temp, main_pressure, main_humidity, clouds_cloudiness
FROM ranked WHERE k = 1
"""


def city_poll_coverage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city id: readings, distinct times, first and last time, bad times."""
    ensure_utc(spark)
    r = filter_not_null(readings(read_observations(spark, table_dir)), "city_id")
    return poll_coverage(r)


CITY_POLL_COVERAGE_SQL = f"""
WITH {READINGS_SQL}
SELECT city_id, count(*) AS rows, count(DISTINCT t) AS distinct_times,
       make_timestamp(min(t) * 1000000) AS first_time, make_timestamp(max(t) * 1000000) AS last_time,
       count(*) FILTER (WHERE t IS NULL) AS bad_time
FROM readings WHERE city_id IS NOT NULL GROUP BY city_id
"""


def city_poll_gaps(spark: SparkSession, table_dir: str, limit: int = 1800) -> DataFrame:
    """Gaps longer than `limit` seconds between consecutive readings of a city."""
    ensure_utc(spark)
    return poll_gaps(readings(read_observations(spark, table_dir)), limit)


CITY_POLL_GAPS_SQL = f"""
WITH {READINGS_SQL},
d AS (SELECT DISTINCT city_id, t FROM readings WHERE city_id IS NOT NULL AND t IS NOT NULL),
p AS (SELECT city_id, lag(t) OVER (PARTITION BY city_id ORDER BY t) AS s, t AS e FROM d)
SELECT city_id, make_timestamp(s * 1000000) AS gap_start, make_timestamp(e * 1000000) AS gap_end,
       e - s AS gap_seconds
FROM p WHERE s IS NOT NULL AND e - s > 1800
"""


def city_freshness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per city id: its last reading and how long it had been silent when
    the newest reading of any city arrived, to find cities the poller no
    longer reaches. The newest time is a scalar subquery."""
    ensure_utc(spark)
    r = filter_not_null(readings(read_observations(spark, table_dir)), "city_id", "t")
    newest = r.agg(F.max("t")).scalar()
    per_city = r.groupBy("city_id").agg(F.count(F.lit(1)).alias("rows"), F.max("t").alias("last"))
    return per_city.select("city_id", "rows", F.timestamp_seconds("last").alias("last_time"),
                           (newest - F.col("last")).alias("silent_seconds"))


CITY_FRESHNESS_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE city_id IS NOT NULL AND t IS NOT NULL)
SELECT city_id, count(*) AS rows, make_timestamp(max(t) * 1000000) AS last_time,
       (SELECT max(t) FROM r) - max(t) AS silent_seconds
FROM r GROUP BY city_id
"""
