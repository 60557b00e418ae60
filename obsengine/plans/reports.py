"""Reports over closed windows: what a streaming run would have emitted.

A window is closed once the watermark (newest event time minus 10 minutes)
has passed its end; these jobs compute the same rows in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import widen
from obsengine.operators import metrics as M
from obsengine.operators.reports import series_index, top_deviation, window_extremes
from obsengine.plans.history import (HOPS_SQL, READINGS_SQL, WINDOW_STARTS_SQL, _bound_sql, _window_metrics,
                                     baseline_from_partials, country_baseline, country_partials,
                                     country_windows)
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sinks.files import write_enveloped_json
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.envelopes import ENVELOPE_SCHEMA, baseline_payloads
from obsengine.sources.observations import read_observations


def closed_country_metrics(observations: DataFrame, partials: DataFrame | None = None) -> DataFrame:
    """Country window metrics of closed windows, with text bounds.

    Windows and the newest event time both come from one aggregation of raw
    rows into 5-minute partials.
    """
    partials = country_partials(observations) if partials is None else partials
    windows = _window_metrics(country_windows(partials))
    return M.window_metrics_columns(M.closed_by_watermark(windows, partials))


def plot_series_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Plot-ready series: each country's closed windows numbered by start."""
    ensure_utc(spark)
    return series_index(closed_country_metrics(read_observations(spark, table_dir)))


# Closed windows: end <= newest time - 600 s over rows with time and country.
CLOSED_WINDOWS_SQL = f"""
WITH {READINGS_SQL},
r AS (SELECT * FROM readings WHERE t IS NOT NULL AND sys_country IS NOT NULL),
newest AS (SELECT max(t) AS m FROM r),
win AS (
  SELECT sys_country, {WINDOW_STARTS_SQL} AS ws, avg(temp) AS on_avg, max(temp) AS on_max,
         min(temp) AS on_min, max(temp) - min(temp) AS on_diff
  FROM r, {HOPS_SQL} GROUP BY 1, 2),
closed AS (SELECT * FROM win WHERE ws + 600 <= (SELECT m FROM newest) - 600)"""

PLOT_SERIES_INDEX_SQL = f"""
{CLOSED_WINDOWS_SQL}
SELECT sys_country, row_number() OVER (PARTITION BY sys_country ORDER BY ws) AS idx,
       {_bound_sql('ws')} AS windowStart, on_avg
FROM closed
"""


def window_extremes_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hottest and coldest country of each closed window by average temperature."""
    ensure_utc(spark)
    return window_extremes(closed_country_metrics(read_observations(spark, table_dir)))


WINDOW_EXTREMES_SQL = f"""
{CLOSED_WINDOWS_SQL},
ranked AS (
  SELECT ws, sys_country, on_avg,
         row_number() OVER (PARTITION BY ws ORDER BY on_avg DESC, sys_country) AS hot_k,
         row_number() OVER (PARTITION BY ws ORDER BY on_avg ASC, sys_country) AS cold_k
  FROM closed WHERE on_avg IS NOT NULL)
SELECT {_bound_sql('h.ws')} AS windowStart, h.sys_country AS hottest, h.on_avg AS hottest_avg,
       c.sys_country AS coldest, c.on_avg AS coldest_avg
FROM ranked h JOIN ranked c ON h.ws = c.ws AND c.cold_k = 1
WHERE h.hot_k = 1
"""


def closed_deltas(observations: DataFrame) -> DataFrame:
    """Closed-window deltas from the country baseline over all history."""
    partials = country_partials(observations)
    return M.baseline_deltas(M.join_baseline(closed_country_metrics(observations, partials),
                                             baseline_from_partials(partials)))


def top_baseline_deviation(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """The k closed country-windows whose average is furthest from the baseline."""
    ensure_utc(spark)
    return top_deviation(closed_deltas(read_observations(spark, table_dir)), "avg_compare", k)


TOP_BASELINE_DEVIATION_SQL = f"""
{CLOSED_WINDOWS_SQL},
base AS (SELECT sys_country, avg(temp) AS a FROM readings WHERE sys_country IS NOT NULL GROUP BY 1),
d AS (SELECT c.sys_country, {_bound_sql('ws')} AS windowStart, c.on_avg - b.a AS avg_compare
      FROM closed c JOIN base b ON c.sys_country = b.sys_country)
SELECT row_number() OVER (ORDER BY abs(avg_compare) DESC NULLS LAST, sys_country, windowStart) AS rank,
       sys_country, windowStart, avg_compare
FROM d ORDER BY rank LIMIT 10
"""


def baseline_export_enveloped(spark: SparkSession, table_dir: str) -> DataFrame:
    """The baseline written as one enveloped JSON file (replacing the folder),
    returned as written: (sys_country, value) with each row's JSON text."""
    ensure_utc(spark)
    out = new_run_dir(spark, "baseline")
    write_enveloped_json(country_baseline(read_observations(spark, table_dir)), out, single_file=True)
    envelopes = spark.read.schema(ENVELOPE_SCHEMA).option("pathGlobFilter", "*.json").json(out)
    return envelopes.select(F.get_json_object("value", "$.sys_country").alias("sys_country"), "value")


def shifts(stored: DataFrame, current: DataFrame) -> DataFrame:
    """How far each country's figures moved from a stored baseline to the current one.

    Every stored row appears, repeats included, and every current country
    without a stored row once. A figure missing on either side gives null.
    """
    old, new = stored.alias("old"), current.alias("new")
    moved = lambda c: (widen(f"new.{c}") - widen(f"old.{c}")).alias(f"{c}_shift")
    return old.join(new, F.col("old.sys_country") == F.col("new.sys_country"), "full_outer").select(
        F.coalesce("old.sys_country", "new.sys_country").alias("sys_country"),
        F.col("old.avg").alias("old_avg"), F.col("new.avg").alias("new_avg"), *map(moved, ["avg", "max", "min", "diff"]))


def baseline_shift(spark: SparkSession, table_dir: str) -> DataFrame:
    """The baseline that an earlier run stored against the one of today's history."""
    ensure_utc(spark)
    stored = baseline_payloads(read_dimension(spark, table_dir, "baseline_files"))
    return shifts(stored, country_baseline(read_observations(spark, table_dir)))


BASELINE_SHIFT_SQL = f"""
WITH {READINGS_SQL},
env AS (
  SELECT json_extract_string(line, '$.value') AS v FROM baseline_files
  WHERE file_name LIKE '%.json' AND json_valid(line) AND json_type(line) = 'OBJECT'),
whole AS (SELECT CASE WHEN json_valid(v) THEN v END AS v FROM env),
old AS (
  SELECT v ->> '$.sys_country' AS c, TRY_CAST(v ->> '$.avg' AS DOUBLE) AS a, TRY_CAST(v ->> '$.max' AS FLOAT) AS hi,
         TRY_CAST(v ->> '$.min' AS FLOAT) AS lo,
         TRY_CAST(coalesce(v ->> '$.diff', v ->> '$."(max - min)"') AS FLOAT) AS d
  FROM whole WHERE v ->> '$.sys_country' IS NOT NULL),
now AS (SELECT sys_country AS c, avg(temp) AS a, max(temp) AS hi, min(temp) AS lo, max(temp) - min(temp) AS d
        FROM readings WHERE sys_country IS NOT NULL GROUP BY 1)
SELECT coalesce(old.c, now.c) AS sys_country, old.a AS old_avg, now.a AS new_avg, now.a - old.a AS avg_shift,
       now.hi::DOUBLE - old.hi::DOUBLE AS max_shift, now.lo::DOUBLE - old.lo::DOUBLE AS min_shift,
       now.d::DOUBLE - old.d::DOUBLE AS diff_shift
FROM old FULL JOIN now ON old.c = now.c
"""
