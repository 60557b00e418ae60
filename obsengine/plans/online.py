"""Streaming jobs over a table folder: the observations table is read as a
file stream and each job runs until everything present is processed
(`availableNow`). Outputs and checkpoints go to a fresh run folder; the
result is the sink's content read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from obsengine.plans.history import HOPS_SQL, READINGS_SQL, WINDOW_STARTS_SQL, _bound_sql, build_baseline
from obsengine.plans.models import train_country_model
from obsengine.plans.reports import CLOSED_WINDOWS_SQL
from obsengine.schemas import WINDOW_METRICS_SCHEMA
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sinks.files import write_csv_by_key
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.observations import read_observations, stream_observation_table
from obsengine.streaming import analysis as A
from obsengine.streaming import online as O


def _source(spark: SparkSession, table_dir: str) -> DataFrame:
    return stream_observation_table(spark, table_dir)


def online_window_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming window metrics per country, appended as headerless CSV."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_window_metrics")
    O.run_window_metrics(_source(spark, table_dir), f"{root}/metrics", root)
    return O.read_window_metrics(spark, f"{root}/metrics")


ONLINE_WINDOW_METRICS_SQL = f"""
{CLOSED_WINDOWS_SQL}
SELECT sys_country, on_avg, on_max, on_min, on_diff,
       {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd
FROM closed
"""


def online_country_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming window metrics routed into one folder per allow-listed country."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_country_metrics")
    allowed = read_dimension(spark, table_dir, "region_countries")
    O.run_country_metrics(_source(spark, table_dir), allowed, f"{root}/by_country", root)
    return O.read_window_metrics(spark, f"{root}/by_country", partitions=("sys_country",))


ONLINE_COUNTRY_METRICS_SQL = f"""
{CLOSED_WINDOWS_SQL}
SELECT sys_country, on_avg, on_max, on_min, on_diff,
       {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd
FROM closed WHERE sys_country IN (SELECT code FROM region_countries)
"""


def online_baseline_deltas(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming window metrics minus the historical baseline, which is built
    first, written, and passed in read back with its real types."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_baseline_deltas")
    baseline = build_baseline(spark, read_observations(spark, table_dir), f"{root}/baseline")
    O.run_baseline_deltas(_source(spark, table_dir), baseline, f"{root}/deltas", root)
    return O.read_baseline_deltas(spark, f"{root}/deltas")


ONLINE_BASELINE_DELTAS_SQL = f"""
{CLOSED_WINDOWS_SQL},
base AS (SELECT sys_country, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
         FROM readings WHERE sys_country IS NOT NULL GROUP BY 1)
SELECT c.sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       c.on_avg - b.a AS avg_compare, c.on_max::DOUBLE - b.hi::DOUBLE AS max_compare,
       c.on_min::DOUBLE - b.lo::DOUBLE AS min_compare, c.on_diff::DOUBLE - b.d::DOUBLE AS diff_compare
FROM closed c JOIN base b ON c.sys_country = b.sys_country
"""


def online_cluster_predictions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming cluster label per country-window from the saved country model."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_cluster_predictions")
    model_path = f"{root}/model"
    train_country_model(spark, read_observations(spark, table_dir), model_path)
    O.run_cluster_predictions(_source(spark, table_dir), model_path, f"{root}/predictions", root)
    return O.read_predictions(spark, f"{root}/predictions")


def online_flat_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every observation with a country streamed out as a flat row."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_flat_rows")
    O.run_flat_rows(_source(spark, table_dir), f"{root}/flat", root)
    return O.read_flat_rows(spark, f"{root}/flat")


ONLINE_FLAT_ROWS_SQL = """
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
FROM observations WHERE sys.country IS NOT NULL
"""


def city_window_metrics_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Streaming per-city window metrics, state kept in RocksDB."""
    ensure_utc(spark)
    root = new_run_dir(spark, "city_window_metrics_stream")
    O.run_city_window_metrics(spark, _source(spark, table_dir), f"{root}/metrics", root)
    schema = T.StructType([
        T.StructField("city_id", T.StringType()), T.StructField("windowStart", T.StringType()),
        T.StructField("windowEnd", T.StringType()), T.StructField("n", T.LongType()),
        T.StructField("on_avg", T.DoubleType()), T.StructField("on_max", T.FloatType()),
        T.StructField("on_min", T.FloatType()), T.StructField("on_diff", T.FloatType())])
    return O.read_csv_output(spark, f"{root}/metrics", schema)


CITY_WINDOW_METRICS_STREAM_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE t IS NOT NULL AND city_id IS NOT NULL),
win AS (
  SELECT city_id, {WINDOW_STARTS_SQL} AS ws, count(*) AS n, avg(temp) AS on_avg, max(temp) AS on_max,
         min(temp) AS on_min
  FROM r, {HOPS_SQL} GROUP BY 1, 2)
SELECT city_id, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       n, on_avg, on_max, on_min, on_max - on_min AS on_diff
FROM win WHERE ws + 600 <= (SELECT max(t) FROM r) - 600
"""


def compact_csv(spark: SparkSession, inputs: list[str], out: str, key: str = "sys_country",
                schema=WINDOW_METRICS_SCHEMA) -> DataFrame:
    """Merge every micro-batch CSV file of `inputs` into one summary per key
    under `out` (a folder apart from the inputs, so a rerun is safe).
    Rows are kept as they are, duplicates included."""
    rows = O.read_csv_output(spark, inputs, schema)
    write_csv_by_key(rows, out, key)
    return O.read_csv_output(spark, out, schema, partitions=(key,))


def results_compaction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the streaming window metrics, then merge their part files into one
    summary per country."""
    ensure_utc(spark)
    root = new_run_dir(spark, "results_compaction")
    O.run_window_metrics(_source(spark, table_dir), f"{root}/metrics", root)
    return compact_csv(spark, [f"{root}/metrics"], f"{root}/summary")


def online_analysis(spark: SparkSession, table_dir: str) -> DataFrame:
    """The full streaming job; returns the rows written per output."""
    ensure_utc(spark)
    root = new_run_dir(spark, "online_analysis")
    obs = read_observations(spark, table_dir)
    baseline = build_baseline(spark, obs, f"{root}/baseline")
    train_country_model(spark, obs, f"{root}/model")
    allowed = read_dimension(spark, table_dir, "region_countries")
    A.start_online_analysis(spark, lambda: _source(spark, table_dir), baseline, f"{root}/model",
                            allowed, f"{root}/out", root)
    return A.online_outputs(spark, f"{root}/out")
