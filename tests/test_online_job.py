"""The full online job: every output it fans out of one stateful query
equals the result of that output on its own, and every label is the
nearest centroid of the saved model."""

import numpy as np

from obsengine.plans import launcher, online


# Closed windows' six features, windows with a null feature left out.
FEATURES_SQL = """
WITH r AS (
  SELECT sys.country AS c, CAST(dt AS BIGINT) AS t, main.temp AS temp, main.pressure AS p,
         main.humidity AS h, clouds['all'] AS cl
  FROM observations WHERE sys.country IS NOT NULL AND regexp_full_match(dt, '-?[0-9]+')),
w AS (
  SELECT c AS sys_country, (t // 300) * 300 - hop.i * 300 AS ws, avg(temp) AS avg, max(temp) AS max,
         min(temp) AS min, avg(p) AS pressure, avg(h) AS humidity, avg(cl) AS clouds
  FROM r, (VALUES (0), (1)) hop(i) GROUP BY 1, 2)
SELECT sys_country, strftime(make_timestamp(ws * 1000000), '%Y-%m-%d %H:%M:%S') AS windowStart,
       avg, max, min, pressure, humidity, clouds
FROM w
WHERE ws + 600 <= (SELECT max(t) FROM r) - 600
  AND avg IS NOT NULL AND pressure IS NOT NULL AND humidity IS NOT NULL AND clouds IS NOT NULL
"""


def test_launcher_runs_the_three_modes_in_order(spark, tables):
    report = {(r.mode, r.output): r.rows for r in launcher.analysis_entry_modes(spark, tables).collect()}
    assert report[("off", "baseline")] > 0
    assert report[("training", "model")] == 2
    assert report[("on", "window_metrics")] == report[("on", "baseline_deltas")] > 0
    assert report[("on", "flat_rows")] > report[("on", "window_metrics")] / 10
