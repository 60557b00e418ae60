"""Approximate answers within their stated error against exact ones."""

import bisect

from pyspark.sql import functions as F

from obsengine.operators.flatten import filter_not_null, readings
from obsengine.plans import history
from obsengine.sources.observations import read_observations


def test_quantiles_are_observed_values_within_one_percent_rank(spark, tables):
    got = {r.sys_country: r for r in history.country_temp_quantiles_approx(spark, tables).collect()}
    r = filter_not_null(readings(read_observations(spark, tables)), "sys_country", "temp")
    values = {}
    for row in r.select("sys_country", "temp").collect():
        values.setdefault(row.sys_country, []).append(row.temp)
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c].n == n
        for q, v in [(0.1, got[c].p10), (0.5, got[c].p50), (0.9, got[c].p90)]:
            lo, hi = bisect.bisect_left(vs, v), bisect.bisect_right(vs, v)
            assert lo < hi, "not an observed value"
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1


def test_distinct_city_estimates_within_bounds(spark, tables):
    got = history.window_distinct_cities_approx(spark, tables)
    r = filter_not_null(history._timed(spark, tables), "city_id")
    exact = r.groupBy("sys_country", F.date_format(F.window("ts", "10 minutes", "5 minutes").start,
                                                   "yyyy-MM-dd HH:mm:ss").alias("windowStart")) \
             .agg(F.count(F.lit(1)).alias("n_exact"), F.countDistinct("city_id").alias("exact"))
    rows = got.join(exact, ["sys_country", "windowStart"], "full").collect()
    assert all(x.n == x.n_exact for x in rows)
    errs = [abs(x.cities - x.exact) / x.exact for x in rows]
    assert all(x.cities == x.exact for x in rows if x.exact <= 10)
    assert max(errs) <= 0.25
    assert sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)
