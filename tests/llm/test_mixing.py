"""Poisson copies against the distribution and the target mix."""

import math

from pyspark.sql import functions as F

from obsengine.llm.mixing import draw, mixed, poisson, repetition_rates

SCHEMA = "doc_id long, text string, source string, copy string"


def test_poisson_inverts_the_distribution(spark):
    for mean in (0.0, 0.3, 4.0, 90.0):
        grid = [i / 200 for i in range(200)]
        got = spark.createDataFrame([(u,) for u in grid], "u double").select("u", poisson(F.col("u"), F.lit(mean)).alias("n")).collect()
        for r in got:
            total, n = math.exp(-mean), 0
            while total <= r.u:
                n += 1
                total += math.exp(n * math.log(mean) - mean - math.lgamma(n + 1))
            assert r.n == n


def test_copies_meet_the_weights(spark):
    rows = [(i, f"t{i}", "big" if i % 10 else ("small" if i % 20 else None), "clash") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mixed(docs, {"big": 1.0, "small": 3.0})
    counts = {r.source: r["count"] for r in got.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"}
    assert abs(counts["small"] - 15_000) < 600 and abs(counts["big"] - 5_000) < 350
    assert got.collect() == mixed(docs, {"big": 1.0, "small": 3.0}).collect()
    places = [r.place for r in got.collect()]
    assert places == sorted(places) and got.where("copy = 0").select("doc_id").distinct().count() == got.where("copy = 0").count()
    even = mixed(docs).count()
    assert abs(even - 20_000) < 800


def test_large_rates_vary_like_poisson_numbers(spark):
    # 4000 documents each drawn with a mean of 1800, in four draws.
    n = spark.range(4000).select(draw(3, F.xxhash64("id"), F.lit(1800.0)).alias("n")).agg(F.avg("n").alias("mean"), F.var_samp("n").alias("var")).first()
    assert abs(n.mean - 1800) < 4 and abs(n["var"] / 1800 - 1) < 0.12


def test_odd_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mixed(none).count() == 0
    one = spark.createDataFrame([(None, None, None, None)] * 3, SCHEMA)
    assert repetition_rates(one).first().rate == 1.0
    assert mixed(one).count() % 3 == 0 and mixed(one, {}).count() == 0
