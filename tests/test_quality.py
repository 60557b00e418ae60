"""Quality operators against brute-force versions on small made-up rows."""

import random

from pyspark.sql import functions as F

from obsengine.operators.quality import (dedupe_readings, late_readings, poll_gaps, population_reason,
                                         validation_reason)
from obsengine.schemas import FLAT_SCHEMA


def test_gaps_match_brute_force_across_bucket_edges(spark):
    rng = random.Random(7)
    rows = []
    for city in ["a", "b", "c"]:
        t = 0
        for _ in range(60):
            t += rng.choice([60, 120, 900, 1900, 4000])
            rows.append((city, t))
            if rng.random() < 0.2:
                rows.append((city, t))  # a repeated poll
    rows.append((None, 5))
    rows.append(("a", None))
    df = spark.createDataFrame(rows, "city_id string, t long")
    got = sorted((r.city_id, r.gap_seconds) for r in poll_gaps(df, 1800, bucket_seconds=3600).collect())
    expected = []
    for city in ["a", "b", "c"]:
        ts = sorted({t for c, t in rows if c == city and t is not None})
        expected += [(city, b - a) for a, b in zip(ts, ts[1:]) if b - a > 1800]
    assert got == sorted(expected)


def test_late_readings_match_brute_force_across_blocks(spark):
    rng = random.Random(3)
    rows, t = [], 1000
    for dump in range(3):
        for seq in range(40):
            t += 60
            late = rng.random() < 0.15
            rows.append((dump, seq, t - (rng.randint(11, 240) * 60 if late else 0)))
    df = spark.createDataFrame(rows, "dump_id long, seq int, t long")
    got = sorted((r.dump_id, r.seq, r.newest) for r in late_readings(df, 600, block_size=7).collect())
    expected, newest = [], None
    for d, s, x in sorted(rows):
        if newest is not None and x < newest - 600:
            expected.append((d, s, newest))
        newest = x if newest is None else max(newest, x)
    assert got == expected


def test_validation_reasons_in_order(spark):
    df = spark.createDataFrame(
        [("429", None, "1"), (None, "DE", "1"), ("200", None, "x"), ("200", "DE", "n/a"), ("200", "DE", None),
         ("200", "DE", "1700000000")], "cod string, country string, dt string")
    got = [r[0] for r in df.select(validation_reason(F.col("cod"), F.col("country"), F.col("dt"))).collect()]
    assert got == ["error_response", "error_response", "no_country", "bad_time", "bad_time", "accepted"]


def test_population_reasons(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("n/a",), ("259816.0",), ("120000",)], "p string")
    got = [r[0] for r in df.select(population_reason(F.col("p"))).collect()]
    assert got == ["null", "empty", "empty", "not_a_number", None, None]


def test_dedupe_keeps_the_smallest_row_nulls_first(spark):
    import datetime as dt
    base = {f.name: None for f in FLAT_SCHEMA.fields}
    when = dt.datetime(2025, 10, 1, 12, 0)
    a = dict(base, general_id="1", general_date=when, longitude="2.0", main_temp=5.0, sys_country="DE")
    b = dict(base, general_id="1", general_date=when, longitude=None, main_temp=9.0, sys_country="DE")
    c = dict(base, general_id="1", general_date=when, longitude="2.0", main_temp=5.0, sys_country="DE")
    d = dict(base, general_id="2", general_date=when, longitude="1.0", main_temp=1.0, sys_country="FR")
    df = spark.createDataFrame([tuple(r[f.name] for f in FLAT_SCHEMA.fields) for r in [a, b, c, d]], FLAT_SCHEMA)
    got = {r.general_id: r for r in dedupe_readings(df).collect()}
    assert got["1"].main_temp == 9.0 and got["1"].longitude is None
    assert got["2"].main_temp == 1.0
