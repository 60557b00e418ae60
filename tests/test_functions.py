"""Column expressions on small made-up rows, including odd values."""

import datetime as dt

from pyspark.sql import functions as F

from obsengine.functions.columns import (epoch_seconds, epoch_to_timestamp, first_element, format_time,
                                         parse_decimal)
from obsengine.operators import metrics as M


def test_epoch_seconds_accepts_integer_text_only(spark):
    df = spark.createDataFrame([("1572139800",), ("x",), (None,), ("1.5",), ("n/a",), ("-5",),
                                ("99999999999999999999999",)], "dt string")
    got = [r[0] for r in df.select(epoch_seconds("dt")).collect()]
    assert got == [1572139800, None, None, None, None, -5, None]


def test_epoch_to_timestamp_is_the_same_instant_in_any_session_zone(spark):
    df = spark.createDataFrame([("1572139800",)], "dt string")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        secs = df.select(F.unix_timestamp(epoch_to_timestamp("dt"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert secs == 1572139800


def test_first_element_of_null_empty_and_two_element_arrays(spark):
    df = spark.createDataFrame(
        [(None,), ([],), ([{"main": "Rain"}, {"main": "Clouds"}],)],
        "weather array<struct<main string>>")
    assert [r[0] for r in df.select(first_element("weather", "main")).collect()] == [None, None, "Rain"]


def test_parse_decimal_reads_plain_numbers_only(spark):
    vals = ["105500", "105501", "200000.0", "n/a", None, "", "  ", " 120 ", "1e5", "NaN", "-3.25"]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(parse_decimal("p")).collect()]
    assert [None if g is None else float(g) for g in got] == \
        [105500.0, 105501.0, 200000.0, None, None, None, None, 120.0, None, None, -3.25]


def test_event_on_a_boundary_is_in_the_two_windows_starting_there_and_before(spark):
    df = spark.createDataFrame([("A", dt.datetime(2025, 10, 1, 0, 10, 0), 1.0)], "k string, ts timestamp, temp float")
    w = M.window_metrics_columns(M.sliding_stats(df, "k", "ts", "temp"), "k")
    starts = sorted(r.windowStart for r in w.collect())
    assert starts == ["2025-10-01 00:05:00", "2025-10-01 00:10:00"]


def test_window_bounds_are_utc_text(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 10, 26, 1, 30),)], "ts timestamp")
    assert df.select(format_time("ts")).first()[0] == "2025-10-26 01:30:00"


def test_equal_window_and_baseline_maxima_give_zero_delta(spark):
    windows = spark.createDataFrame([("A", 2.0, 2.7000003, 1.0, 1.7000003, "s", "e")],
                                    "sys_country string, on_avg double, on_max float, on_min float, "
                                    "on_diff float, windowStart string, windowEnd string")
    base = spark.createDataFrame([("A", 1.5, 2.7000003, 1.0, 1.7000003)],
                                 "sys_country string, avg double, max float, min float, diff float")
    d = M.baseline_deltas(M.join_baseline(windows, base)).first()
    assert d.max_compare == 0.0 and d.min_compare == 0.0 and d.diff_compare == 0.0
    assert d.avg_compare == 0.5


def test_a_country_missing_from_the_baseline_has_no_delta(spark):
    windows = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 0.0, "s", "e"), ("B", 1.0, 1.0, 1.0, 0.0, "s", "e")],
                                    "sys_country string, on_avg double, on_max float, on_min float, "
                                    "on_diff float, windowStart string, windowEnd string")
    base = spark.createDataFrame([("A", 1.0, 1.0, 1.0, 0.0)],
                                 "sys_country string, avg double, max float, min float, diff float")
    assert [r.sys_country for r in M.baseline_deltas(M.join_baseline(windows, base)).collect()] == ["A"]


def test_filter_keys_and_rename_and_drop(spark):
    from obsengine.operators.flatten import filter_keys, rename_and_drop
    df = spark.createDataFrame([("DE", 1), ("NL", 2), ("FR", 3)], "sys_country string, v int")
    kept = filter_keys(df, "sys_country", ["DE", "FR"])
    assert sorted(r.sys_country for r in kept.collect()) == ["DE", "FR"]
    renamed = rename_and_drop(df.withColumn("helper", F.lit(0)), {"sys_country": "CountryCode"}, ["helper"])
    assert renamed.columns == ["CountryCode", "v"]


def test_windows_from_partials_equal_spark_sliding_windows(spark):
    import random
    rng = random.Random(5)
    base = 1759276800
    rows = []
    for _ in range(400):
        t = base + rng.choice([0, 299, 300, 301, 599, 600]) + 300 * rng.randint(0, 40)
        temp = None if rng.random() < 0.1 else float(rng.randint(-50, 350)) / 10
        rows.append((rng.choice(["A", "B", "C"]), None if rng.random() < 0.05 else t, temp))
    df = spark.createDataFrame(rows, "k string, t long, temp float")
    timed = df.where("t is not null").withColumn("ts", F.timestamp_seconds("t"))
    direct = M.window_metrics_columns(M.sliding_stats(timed, "k", "ts", "temp"), "k")
    partials = M.bucket_partials(df, ["k"], "t", 300)
    combined = M.windows_from_partials(partials, ["k"], 600, 300)
    via = M.window_metrics_columns(combined.select("k", "window", *M.stats_columns("temp", "on_")), "k")
    a = sorted((tuple(r) for r in direct.collect()), key=lambda r: (r[0], r[5]))
    b = sorted((tuple(r) for r in via.collect()), key=lambda r: (r[0], r[5]))
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[0] == y[0] and x[5:] == y[5:] and x[2:5] == y[2:5]
        assert (x[1] is None and y[1] is None) or abs(x[1] - y[1]) <= 1e-9 * max(1.0, abs(x[1]))
