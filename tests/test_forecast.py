"""Forecasts: better than the country's mean, and made from the past alone."""

import math

from pyspark.sql import functions as F

from obsengine.plans.forecast import hourly_forecast, temperature_forecast
from obsengine.sources.observations import read_observations

CUT = 1761350400  # 2025-10-25 00:00:00 UTC
DOCUMENT = "main struct<temp float, pressure int, humidity int>, clouds struct<all int>, weather array<struct<main string>>, dt string, sys struct<country string>, id string, cod string"


def _rows(spark, readings):
    """Made-up observations from (country, epoch seconds or text, temperature)."""
    return spark.createDataFrame([((temp, None, None), None, None, str(t), (c,), "1", "200") for c, t, temp in readings], DOCUMENT)


def test_errors_stay_below_those_of_the_country_mean(spark, tables):
    got = temperature_forecast(spark, tables).toPandas()
    past = read_observations(spark, tables).select(F.col("sys.country").alias("c"), F.expr("try_cast(dt as long)").alias("t"), "main.temp")
    hours = past.where(f"t < {CUT} and c is not null and temp is not null").groupBy("c", F.floor(F.col("t") / 3600)).agg(
        F.avg("temp").alias("on_avg"), F.max("temp").alias("on_max"), F.min("temp").alias("on_min"))
    mean = hours.groupBy("c").agg(*[F.avg(m).alias(m) for m in ("on_avg", "on_max", "on_min")]).toPandas().set_index("c")
    assert len(got) > 1000 and not got.isna().any().any()
    for m in ("avg", "max", "min"):
        constant = (got[f"on_{m}"] - got["sys_country"].map(mean[f"on_{m}"])).abs().mean()
        assert (got[f"on_{m}"] - got[f"pred_{m}"]).abs().mean() < 0.7 * constant
    assert (got["pred_min"] <= got["pred_avg"]).all() and (got["pred_avg"] <= got["pred_max"]).all()


def test_later_readings_change_no_prediction(spark, tables):
    rows = read_observations(spark, tables)
    later = F.expr("try_cast(dt as long)") >= CUT
    warmer = rows.withColumn("main", F.when(later, F.col("main").withField("temp", (F.col("main.temp") + 50).cast("float"))).otherwise(F.col("main")))
    read = lambda df: {(r.sys_country, r.windowStart): (r.pred_avg, r.pred_max, r.pred_min) for r in hourly_forecast(df, CUT).collect()}
    before, after = read(rows), read(warmer)
    assert before.keys() == after.keys()
    assert all(math.isclose(a, b, rel_tol=1e-9) for k in before for a, b in zip(before[k], after[k]))


def test_a_daily_cycle_is_learnt_and_unknown_countries_are_left_out(spark):
    wave = lambda h: 10 + 5 * math.sin(h % 24 / 24 * 2 * math.pi)
    history = [("A", CUT + h * 3600, wave(h)) for h in range(-240, 24)]
    rows = _rows(spark, history + [("B", CUT + 60, 3.0), ("A", "x", 99.0), (None, CUT - 60, 99.0), ("A", CUT - 60, None)])
    got = hourly_forecast(rows, CUT).collect()
    assert {r.sys_country for r in got} == {"A"} and len(got) == 24
    assert max(abs(r.pred_avg - r.on_avg) for r in got) < 0.01


def test_readings_at_the_cut_do_not_count_when_it_divides_an_hour(spark):
    cut = CUT + 1800
    rows = _rows(spark, [("A", cut - 60, 10.0), ("A", cut, 90.0), ("A", CUT + 3600, 11.0)])
    got = hourly_forecast(rows, cut).collect()
    assert [(r.windowStart, r.pred_avg) for r in got] == [("2025-10-25 01:00:00", 10.0)]


def test_empty_history(spark):
    assert hourly_forecast(_rows(spark, []), CUT).count() == 0
