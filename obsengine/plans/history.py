"""Batch analyses of the observation history: baselines, window metrics,
their deltas, clustering features and per-city views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import format_time, value_range
from obsengine.operators import metrics as M
from obsengine.operators.flatten import filter_not_null, flatten_observations, readings
from obsengine.schemas import BASELINE_SCHEMA
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sinks.files import write_enveloped_json, write_table
from obsengine.sources.envelopes import scan_enveloped_json
from obsengine.sources.observations import read_observations

# Shared DuckDB preamble: the reading view of the observations.
READINGS_SQL = """
readings AS (
  SELECT sys.country AS sys_country, id AS city_id,
         CASE WHEN regexp_full_match(dt, '-?[0-9]+') THEN TRY_CAST(dt AS BIGINT) END AS t,
         main.temp AS temp, main.pressure AS pressure, main.humidity AS humidity,
         clouds['all'] AS clouds, weather[1].main AS weather_group, cod
  FROM observations)"""


def _readings(spark: SparkSession, table_dir: str) -> DataFrame:
    ensure_utc(spark)
    return readings(read_observations(spark, table_dir))


def _timed(spark: SparkSession, table_dir: str, key: str = "sys_country") -> DataFrame:
    """Readings with a usable event time and key."""
    return filter_not_null(_readings(spark, table_dir), "t", key)


def country_partials(observations: DataFrame, measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """5-minute bucket partials per country (rows without a country dropped;
    rows without a time kept in the null bucket for whole-history figures)."""
    r = filter_not_null(readings(observations), "sys_country")
    return M.bucket_partials(r, ["sys_country"], "t", 300, measures)


FEATURE_MEASURES = ("temp", "pressure", "humidity", "clouds")


def _window_metrics(windows: DataFrame, key: str = "sys_country") -> DataFrame:
    """Metric columns (on_avg, on_max, on_min, on_diff) of combined windows."""
    return windows.select(key, "window", *M.stats_columns("temp", "on_"))


# ---------------------------------------------------------------- flattening

def observations_flatten(spark: SparkSession, table_dir: str) -> DataFrame:
    """The nested history as the flat 26-column table, written as Parquet.

    Every row is kept (repeats, null countries, bad times); the result is
    the written table read back.
    """
    ensure_utc(spark)
    flat = flatten_observations(read_observations(spark, table_dir))
    out = new_run_dir(spark, "observations_flat")
    write_table(flat, out)
    return spark.read.parquet(out)


OBSERVATIONS_FLATTEN_SQL = """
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
FROM observations
"""


# ----------------------------------------------------------------- baselines

def country_baseline(observations: DataFrame) -> DataFrame:
    """Per-country temperature baseline over every row with a country."""
    r = filter_not_null(readings(observations), "sys_country")
    return M.key_stats(r, "sys_country", "temp").select("sys_country", "avg", "max", "min", "diff")


def baseline_from_partials(partials: DataFrame) -> DataFrame:
    """The per-country baseline combined from bucket partials (all rows)."""
    totals = M.totals_from_partials(partials, ["sys_country"])
    return totals.select("sys_country", *M.stats_columns("temp"))


def build_baseline(spark: SparkSession, observations: DataFrame, out: str) -> DataFrame:
    """Write the baseline as one enveloped JSON file (replacing `out`) and
    read it back with its real types."""
    write_enveloped_json(country_baseline(observations), out, single_file=True)
    return scan_enveloped_json(spark, out, BASELINE_SCHEMA)


def baseline_build(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-country baseline: avg, max, min and range of temperature, all history."""
    ensure_utc(spark)
    return build_baseline(spark, read_observations(spark, table_dir), new_run_dir(spark, "baseline"))


BASELINE_BY_COUNTRY_SQL = f"""
WITH {READINGS_SQL}
SELECT sys_country, avg(temp) AS avg, max(temp) AS max, min(temp) AS min,
       max(temp) - min(temp) AS diff
FROM readings WHERE sys_country IS NOT NULL GROUP BY sys_country
"""


def country_features(spark: SparkSession, table_dir: str) -> DataFrame:
    """The six clustering features per country over all history."""
    r = filter_not_null(_readings(spark, table_dir), "sys_country")
    return M.key_features(r)


COUNTRY_FEATURES_SQL = f"""
WITH {READINGS_SQL}
SELECT sys_country, avg(temp) AS avg, max(temp) AS max, min(temp) AS min,
       avg(pressure) AS pressure, avg(humidity) AS humidity, avg(clouds) AS clouds
FROM readings WHERE sys_country IS NOT NULL GROUP BY sys_country
"""


# ------------------------------------------------------------ window metrics

def country_windows(partials: DataFrame, measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """10-minute windows sliding by 5 per country, combined from partials."""
    return M.windows_from_partials(partials, ["sys_country"], 600, 300, measures)


def window_metrics_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding-window metrics per country over the whole history, every window.

    Raw rows are aggregated once into 5-minute buckets; each window combines
    its two buckets.
    """
    ensure_utc(spark)
    partials = country_partials(read_observations(spark, table_dir))
    return M.window_metrics_columns(_window_metrics(country_windows(partials)))


# DuckDB windows: a row at t is in the windows starting at floor(t/300)*300 and 300 s before.
WINDOW_STARTS_SQL = "(t // 300) * 300 - hop.i * 300"
HOPS_SQL = "(VALUES (0), (1)) hop(i)"


def _bound_sql(seconds: str) -> str:
    return f"strftime(make_timestamp(({seconds}) * 1000000), '%Y-%m-%d %H:%M:%S')"


WINDOW_METRICS_BATCH_SQL = f"""
WITH {READINGS_SQL},
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS on_avg, max(temp) AS on_max, min(temp) AS on_min
  FROM readings, {HOPS_SQL}
  WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2)
SELECT sys_country, on_avg, on_max, on_min, on_max - on_min AS on_diff,
       {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd
FROM win
"""


def window_deltas_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """How far each country's 10-minute window is from its own history.

    One scan and one aggregation of raw rows (5-minute bucket partials);
    the windows and the baseline are both combined from the partials.
    """
    ensure_utc(spark)
    partials = country_partials(read_observations(spark, table_dir))
    windows = M.window_metrics_columns(_window_metrics(country_windows(partials)))
    return M.baseline_deltas(M.join_baseline(windows, baseline_from_partials(partials)))


WINDOW_DELTAS_BATCH_SQL = f"""
WITH {READINGS_SQL},
base AS (
  SELECT sys_country, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
  FROM readings WHERE sys_country IS NOT NULL GROUP BY 1),
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo,
         max(temp) - min(temp) AS d
  FROM readings, {HOPS_SQL}
  WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2)
SELECT w.sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       w.a - b.a AS avg_compare, w.hi::DOUBLE - b.hi::DOUBLE AS max_compare,
       w.lo::DOUBLE - b.lo::DOUBLE AS min_compare, w.d::DOUBLE - b.d::DOUBLE AS diff_compare
FROM win w JOIN base b ON w.sys_country = b.sys_country
"""


def features_from_windows(windows: DataFrame) -> DataFrame:
    """The six clustering features of combined windows, with text bounds."""
    f = windows.select("sys_country", "window", M.mean_of("temp").alias("avg"),
                       F.col("temp_max").alias("max"), F.col("temp_min").alias("min"),
                       M.mean_of("pressure").alias("pressure"), M.mean_of("humidity").alias("humidity"),
                       M.mean_of("clouds").alias("clouds"))
    return M.format_window_bounds(f)


def window_features_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Clustering features per country and 10-minute window, every window."""
    ensure_utc(spark)
    partials = country_partials(read_observations(spark, table_dir), FEATURE_MEASURES)
    f = features_from_windows(country_windows(partials, FEATURE_MEASURES))
    return f.select("sys_country", "windowStart", "windowEnd", *M.feature_stats_names())


WINDOW_FEATURES_BATCH_SQL = f"""
WITH {READINGS_SQL},
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS avg, max(temp) AS max, min(temp) AS min,
         avg(pressure) AS pressure, avg(humidity) AS humidity, avg(clouds) AS clouds
  FROM readings, {HOPS_SQL}
  WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2)
SELECT sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       avg, max, min, pressure, humidity, clouds
FROM win
"""


def hourly_country_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Temperature metrics per country in tumbling one-hour windows."""
    ensure_utc(spark)
    r = filter_not_null(readings(read_observations(spark, table_dir)), "sys_country")
    partials = M.bucket_partials(r, ["sys_country"], "t", 3600)
    w = M.windows_from_partials(partials, ["sys_country"], 3600, 3600)
    w = M.format_window_bounds(w.select("sys_country", "window", F.col("rows").alias("n"),
                                        *M.stats_columns("temp", "on_")))
    return w.select("sys_country", "windowStart", "windowEnd", "n", "on_avg", "on_max", "on_min", "on_diff")


HOURLY_COUNTRY_METRICS_SQL = f"""
WITH {READINGS_SQL},
win AS (
  SELECT sys_country, (t // 3600) * 3600 AS ws, count(*) AS n, avg(temp) AS on_avg,
         max(temp) AS on_max, min(temp) AS on_min
  FROM readings WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2)
SELECT sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 3600')} AS windowEnd,
       n, on_avg, on_max, on_min, on_max - on_min AS on_diff
FROM win
"""


def daily_country_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per country and UTC day: rows, reporting cities, temperature stats.

    The distinct city count is exact; Spark plans it as a second aggregation
    over (country, day, city), so no group is ever held whole.
    """
    r = _timed(spark, table_dir).withColumn("day", F.to_date("ts"))
    d = r.groupBy("sys_country", "day").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("city_id").alias("cities"),
        *M.temperature_stats("temp"))
    return d.select("sys_country", "day", "n", "cities", "avg", "max", "min",
                    value_range("max", "min").alias("diff"))


DAILY_COUNTRY_SUMMARY_SQL = f"""
WITH {READINGS_SQL}
SELECT sys_country, CAST(make_timestamp(((t // 86400) * 86400) * 1000000) AS DATE) AS day,
       count(*) AS n, count(DISTINCT city_id) AS cities, avg(temp) AS avg, max(temp) AS max,
       min(temp) AS min, max(temp) - min(temp) AS diff
FROM readings WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2
"""


# Resolutions of the one-pass report: name, window length and slide in seconds.
RESOLUTIONS = [("10m", 600, 300), ("1h", 3600, 3600), ("1d", 86400, 86400)]


def multi_resolution_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Country metrics at 10-minute sliding, hourly and daily resolution from
    one aggregation of raw rows: 5-minute bucket partials are combined into
    10-minute windows, and re-bucketed into hours and days."""
    ensure_utc(spark)
    partials = country_partials(read_observations(spark, table_dir))
    keyed = ["sys_country"]
    parts = []
    for name, size, slide in RESOLUTIONS:
        source = partials if slide == 300 else M.rebucket(partials, keyed, 300, slide)
        w = M.windows_from_partials(source, keyed, size, slide)
        parts.append(w.select(F.lit(name).alias("resolution"), "sys_country", "window",
                              F.col("rows").alias("n"), M.mean_of("temp").alias("on_avg"),
                              F.col("temp_max").alias("on_max"), F.col("temp_min").alias("on_min")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return M.format_window_bounds(out).select("resolution", "sys_country", "windowStart", "windowEnd",
                                              "n", "on_avg", "on_max", "on_min")


MULTI_RESOLUTION_METRICS_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE t IS NOT NULL AND sys_country IS NOT NULL),
w AS (
  SELECT '10m' AS resolution, sys_country, temp, {WINDOW_STARTS_SQL} AS ws, 600 AS size FROM r, {HOPS_SQL}
  UNION ALL SELECT '1h', sys_country, temp, (t // 3600) * 3600, 3600 FROM r
  UNION ALL SELECT '1d', sys_country, temp, (t // 86400) * 86400, 86400 FROM r)
SELECT resolution, sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + size')} AS windowEnd,
       count(*) AS n, avg(temp) AS on_avg, max(temp) AS on_max, min(temp) AS on_min
FROM w GROUP BY resolution, sys_country, ws, size
"""


def recent_vs_history_deltas(spark: SparkSession, table_dir: str,
                             cut: str = "2025-10-25 00:00:00") -> DataFrame:
    """Windows from `cut` on compared with a baseline of the history before it.

    One aggregation of raw rows into 5-minute partials keyed by country and
    side of the cut, so a cut inside a bucket still splits rows exactly.
    """
    ensure_utc(spark)
    cut_ts = F.to_timestamp(F.lit(cut))
    r = _timed(spark, table_dir).withColumn("recent", F.col("ts") >= cut_ts)
    partials = M.bucket_partials(r, ["sys_country", "recent"], "t", 300)
    history = partials.where(~F.col("recent")).drop("recent")
    recent = partials.where(F.col("recent")).drop("recent")
    baseline = baseline_from_partials(history)
    windows = _window_metrics(country_windows(recent)).where(F.col("window.start") >= cut_ts)
    return M.baseline_deltas(M.join_baseline(M.window_metrics_columns(windows), baseline))


RECENT_VS_HISTORY_DELTAS_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT *, epoch(TIMESTAMP '2025-10-25 00:00:00')::BIGINT AS cut FROM readings
      WHERE t IS NOT NULL AND sys_country IS NOT NULL),
base AS (
  SELECT sys_country, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
  FROM r WHERE t < cut GROUP BY 1),
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, any_value(cut) AS cut, avg(temp) AS a,
         max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
  FROM r, {HOPS_SQL} WHERE t >= cut GROUP BY 1, 2)
SELECT w.sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       w.a - b.a AS avg_compare, w.hi::DOUBLE - b.hi::DOUBLE AS max_compare,
       w.lo::DOUBLE - b.lo::DOUBLE AS min_compare, w.d::DOUBLE - b.d::DOUBLE AS diff_compare
FROM win w JOIN base b ON w.sys_country = b.sys_country
WHERE ws >= w.cut
"""


# ------------------------------------------------------------------ per city

def city_partials(observations: DataFrame) -> DataFrame:
    """5-minute partials per city id and country (rows without id dropped)."""
    r = filter_not_null(readings(observations), "city_id")
    return M.bucket_partials(r, ["city_id", "sys_country"], "t", 300)


def city_baseline_from_partials(partials: DataFrame) -> DataFrame:
    """Per city id: its most frequent country (ties to the lower code), rows
    and temperature baseline, combined from (city, country) partials.

    A city with a third of all rows is only a few pre-aggregated rows here.
    """
    per_country = M.totals_from_partials(partials, ["city_id", "sys_country"])
    # Smallest (is-null, -rows, code) is the most frequent non-null country.
    rank = F.struct(F.col("sys_country").isNull().alias("missing"), (-F.col("rows")).alias("neg_rows"),
                    F.col("sys_country").alias("code"))
    per_city = per_country.groupBy("city_id").agg(F.min(rank).alias("mode"), *M._combine(("temp",)))
    return per_city.select(
        "city_id", F.when(~F.col("mode.missing"), F.col("mode.code")).alias("sys_country"),
        F.col("rows").alias("n"), *M.stats_columns("temp"))


def city_baseline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Historical temperature baseline per city id."""
    ensure_utc(spark)
    return city_baseline_from_partials(city_partials(read_observations(spark, table_dir)))


CITY_BASELINE_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE city_id IS NOT NULL),
modes AS (
  SELECT city_id, sys_country FROM (
    SELECT city_id, sys_country, row_number() OVER (PARTITION BY city_id ORDER BY count(*) DESC, sys_country) AS k
    FROM r WHERE sys_country IS NOT NULL GROUP BY city_id, sys_country) WHERE k = 1),
stats AS (
  SELECT city_id, count(*) AS n, avg(temp) AS avg, max(temp) AS max, min(temp) AS min,
         max(temp) - min(temp) AS diff
  FROM r GROUP BY city_id)
SELECT s.city_id, m.sys_country, s.n, s.avg, s.max, s.min, s.diff
FROM stats s LEFT JOIN modes m ON s.city_id = m.city_id
"""


def city_windows(partials: DataFrame) -> DataFrame:
    """Per-city sliding windows (rows, temperature metrics), text bounds."""
    per_city = partials.groupBy("city_id", "bucket").agg(*M._combine(("temp",)))
    return _city_window_rows(M.windows_from_partials(per_city, ["city_id"], 600, 300))


def _city_window_rows(w: DataFrame) -> DataFrame:
    w = M.format_window_bounds(w.select("city_id", "window", F.col("rows").alias("n"),
                                        *M.stats_columns("temp", "on_")))
    return w.select("city_id", "windowStart", "windowEnd", "n", "on_avg", "on_max", "on_min", "on_diff")


def city_window_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sliding-window temperature metrics per city id, every window."""
    ensure_utc(spark)
    observations = read_observations(spark, table_dir)
    r = filter_not_null(readings(observations), "city_id", "t")
    # A city rarely has two readings in five minutes.
    return _city_window_rows(M.windows_from_partials(M.row_partials(r, ["city_id"]), ["city_id"], 600, 300, source=observations))


CITY_WINDOW_METRICS_SQL = f"""
WITH {READINGS_SQL},
win AS (
  SELECT city_id, {WINDOW_STARTS_SQL} AS ws, count(*) AS n, avg(temp) AS on_avg,
         max(temp) AS on_max, min(temp) AS on_min
  FROM readings, {HOPS_SQL} WHERE t IS NOT NULL AND city_id IS NOT NULL GROUP BY 1, 2)
SELECT city_id, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       n, on_avg, on_max, on_min, on_max - on_min AS on_diff
FROM win
"""


def city_window_deltas(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-city windows compared with each city's own baseline.

    Windows and baselines come from the same partials. Both sides are keyed
    by city id and grow with the data, so this is a shuffle join on city id
    (adaptive execution may still broadcast the baseline when it measures
    small).
    """
    ensure_utc(spark)
    partials = city_partials(read_observations(spark, table_dir))
    base = city_baseline_from_partials(partials)
    windows = city_windows(partials)
    return (windows.join(base.select("city_id", F.col("avg").alias("b_avg"), F.col("max").alias("b_max"),
                                     F.col("min").alias("b_min"), F.col("diff").alias("b_diff")),
                         "city_id")
            .select("city_id", "windowStart", "windowEnd",
                    (F.col("on_avg") - F.col("b_avg")).alias("avg_compare"),
                    (F.col("on_max").cast("double") - F.col("b_max").cast("double")).alias("max_compare"),
                    (F.col("on_min").cast("double") - F.col("b_min").cast("double")).alias("min_compare"),
                    (F.col("on_diff").cast("double") - F.col("b_diff").cast("double")).alias("diff_compare")))


CITY_WINDOW_DELTAS_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE city_id IS NOT NULL),
base AS (SELECT city_id, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
         FROM r GROUP BY 1),
win AS (
  SELECT city_id, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo,
         max(temp) - min(temp) AS d
  FROM r, {HOPS_SQL} WHERE t IS NOT NULL GROUP BY 1, 2)
SELECT w.city_id, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       w.a - b.a AS avg_compare, w.hi::DOUBLE - b.hi::DOUBLE AS max_compare,
       w.lo::DOUBLE - b.lo::DOUBLE AS min_compare, w.d::DOUBLE - b.d::DOUBLE AS diff_compare
FROM win w JOIN base b ON w.city_id = b.city_id
"""


# ---------------------------------------------------------------- conditions

def condition_share_by_country(spark: SparkSession, table_dir: str) -> DataFrame:
    """Share of each main weather condition among a country's rows.

    The per-country total is a window over the already aggregated
    (country, condition) rows, which are few.
    """
    r = filter_not_null(_readings(spark, table_dir), "sys_country")
    counts = r.groupBy("sys_country", "weather_group").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(_country_window())
    return counts.select("sys_country", "weather_group", "n", (F.col("n") / total).alias("share"))


def _country_window():
    from pyspark.sql import Window
    return Window.partitionBy("sys_country")


CONDITION_SHARE_BY_COUNTRY_SQL = f"""
WITH {READINGS_SQL},
c AS (SELECT sys_country, weather_group, count(*) AS n FROM readings
      WHERE sys_country IS NOT NULL GROUP BY 1, 2)
SELECT sys_country, weather_group, n, n / sum(n) OVER (PARTITION BY sys_country) AS share FROM c
"""


# -------------------------------------------------------------- approximate

def country_temp_quantiles_approx(spark: SparkSession, table_dir: str,
                                  accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per country.

    `percentile_approx` keeps a bounded summary per group and merges them;
    with accuracy 10000 the rank error is at most 0.01 % of the rows.
    """
    r = filter_not_null(_readings(spark, table_dir), "sys_country", "temp")
    q = r.groupBy("sys_country").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp", [0.1, 0.5, 0.9], accuracy).alias("q"))
    return q.select("sys_country", "n", F.col("q")[0].cast("float").alias("p10"),
                    F.col("q")[1].cast("float").alias("p50"), F.col("q")[2].cast("float").alias("p90"))


def window_distinct_cities_approx(spark: SparkSession, table_dir: str, lg_config_k: int = 12) -> DataFrame:
    """Rows and an HLL estimate of distinct cities per country and window.

    The DataSketches HLL sketch keeps exact coupon lists for small groups
    and about 1.6 % relative error (lgConfigK 12) for large ones; sketches
    merge map-side, so a hot country never collects its ids.
    """
    r = filter_not_null(_timed(spark, table_dir), "city_id")
    w = r.groupBy("sys_country", M.window_column("ts").alias("window")).agg(
        F.count(F.lit(1)).alias("n"),
        F.hll_sketch_estimate(F.hll_sketch_agg("city_id", lg_config_k)).alias("cities"))
    return w.select("sys_country", format_time(F.col("window.start")).alias("windowStart"), "n", "cities")


# ---------------------------------------------------- partitioned flat write

def flat_observations_partitioned_write(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write the flat table partitioned by country and UTC day; report rows
    per written partition (read back from the written folders)."""
    ensure_utc(spark)
    flat = flatten_observations(read_observations(spark, table_dir)) \
        .withColumn("day", F.to_date("general_date"))
    out = new_run_dir(spark, "observations_by_country_day")
    write_table(flat, out, partition_by=["sys_country", "day"])
    # With the schema given, a country such as '12' stays text. Both columns come from folder names.
    written = spark.read.schema(flat.schema).parquet(out)
    return written.groupBy("sys_country", "day").agg(F.count(F.lit(1)).alias("rows"))


FLAT_OBSERVATIONS_PARTITIONED_WRITE_SQL = """
SELECT sys.country AS sys_country,
       CAST(CASE WHEN regexp_full_match(dt, '-?[0-9]+') THEN make_timestamp(TRY_CAST(dt AS BIGINT) * 1000000) END AS DATE) AS day,
       count(*) AS rows
FROM observations GROUP BY 1, 2
"""


# ---------------------------------------------------------------- anomalies

def window_anomalies(spark: SparkSession, table_dir: str, threshold: float = 3.0) -> DataFrame:
    """Windows whose average temperature lies more than `threshold` sample
    standard deviations from the country's whole-history average.

    The windows come from the 5-minute partials; the spread is a separate
    algebraic aggregate (`stddev_samp`) per country, which holds one row per
    country and is joined like the baseline.
    """
    ensure_utc(spark)
    obs = read_observations(spark, table_dir)
    partials = country_partials(obs)
    windows = M.window_metrics_columns(_window_metrics(country_windows(partials)))
    spread = (filter_not_null(readings(obs), "sys_country").groupBy("sys_country")
              .agg(F.avg("temp").alias("avg"), F.stddev_samp("temp").alias("std")))
    z = (F.col("on_avg") - F.col("avg")) / F.col("std")
    return (M.join_baseline(windows, spread)
            .where((F.col("std") > 0) & (F.abs(z) > threshold))
            .select("sys_country", "windowStart", "windowEnd", "on_avg", "avg", "std", z.alias("z")))


WINDOW_ANOMALIES_SQL = f"""
WITH {READINGS_SQL},
base AS (SELECT sys_country, avg(temp) AS a, stddev_samp(temp) AS s FROM readings
         WHERE sys_country IS NOT NULL GROUP BY 1),
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS on_avg
  FROM readings, {HOPS_SQL} WHERE t IS NOT NULL AND sys_country IS NOT NULL GROUP BY 1, 2)
SELECT w.sys_country, {_bound_sql('ws')} AS windowStart, {_bound_sql('ws + 600')} AS windowEnd,
       w.on_avg, b.a AS avg, b.s AS std, (w.on_avg - b.a) / b.s AS z
FROM win w JOIN base b ON w.sys_country = b.sys_country
WHERE b.s > 0 AND abs((w.on_avg - b.a) / b.s) > 3
"""
