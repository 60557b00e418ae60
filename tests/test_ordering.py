"""Numbering and running maxima over ranges against plain Python."""

import random

from obsengine.operators.catalog import timed_requests
from obsengine.operators.ordering import number_rows, running_max_before


def test_numbers_have_no_gaps_and_follow_the_order(spark):
    rng = random.Random(4)
    rows = [(rng.choice("abcd"), rng.randint(0, 30)) for _ in range(500)]
    df = spark.createDataFrame(rows, "a string, b int").repartition(7)
    got = sorted((r.n, r.a, r.b) for r in number_rows(df, ["a", "b"], "n").collect())
    assert [g[0] for g in got] == list(range(500))
    assert [g[1:] for g in got] == sorted(rows)
    assert number_rows(df.limit(0), ["a"], "n").collect() == []


def test_running_maximum_sees_only_rows_before(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([None, rng.randint(0, 1000)])) for i in range(400)]
    df = spark.createDataFrame(rows, "i int, v long").repartition(5)
    got = {r.i: r.top for r in running_max_before(df, ["i"], "v", "top").collect()}
    top = None
    for i, v in rows:
        assert got[i] == top
        top = v if top is None else max(top, v or 0)


def test_plans_use_no_window_over_all_rows(spark):
    df = spark.range(100).selectExpr("id as i", "id as v")
    plan = running_max_before(df, ["i"], "v", "top")._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(range_no" in plan


def test_calls_run_on_across_rounds_within_the_limit(spark):
    rosters = spark.createDataFrame([("B", ["x", "y"], [5, 4]), ("A", ["z", "z", "w"], [9, 3, None]), ("C", ["q"], None)],
                                    "CountryName string, CityName array<string>, CityID array<long>")
    got = sorted(timed_requests(rosters, rounds=2, calls_per_minute=3, base_url="b").collect())
    assert [(r.call_no, r.round, r.minute, r.country, r.city_id) for r in got] == [
        (1, 1, 0, "A", 3), (2, 1, 0, "A", 9), (3, 1, 0, "B", 5), (4, 1, 1, "B", 4),
        (5, 2, 1, "A", 3), (6, 2, 1, "A", 9), (7, 2, 2, "B", 5), (8, 2, 2, "B", 4)]
    assert got[0].url == "b?id=3&units=metric"
