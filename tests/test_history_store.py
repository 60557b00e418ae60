"""Loading landings into the stored history: replays, broken loads and days touched."""

import os

from pyspark.sql import functions as F

from obsengine.operators.history_store import load_landing, read_history, read_loaded
from obsengine.schemas import OBSERVATION_SCHEMA

DAY = 86_400


def _rows(spark, readings):
    """Made-up observations from (city id, time in days or text, status)."""
    df = spark.createDataFrame([(c, str(int(t * DAY)) if isinstance(t, (int, float)) else t, cod) for c, t, cod in readings], "id string, dt string, cod string")
    typed = [F.struct(*[F.lit("A" if s.name == "country" else None).cast(s.dataType).alias(s.name) for s in f.dataType]).alias("sys") if f.name == "sys"
             else F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in OBSERVATION_SCHEMA.fields]
    return df.select(*typed)


def _loaded(spark, store):
    return sorted((r.landing, str(r.day), r.n, r.n_new) for r in read_loaded(spark, store).collect())


def test_each_reading_is_stored_once(spark, scratch):
    first = _rows(spark, [("a", 1, "200"), ("a", 1, "200"), ("b", 2.5, "200"), (None, 1, "200"), ("a", "x", "200"), (None, None, "429")])
    second = _rows(spark, [("a", 1, "200"), ("c", 2.5, "200"), ("b", 2.5, "200")])
    assert load_landing(first, 0, scratch) and load_landing(second, 1, scratch)
    want = [(0, "1970-01-02", 2, 1), (0, "1970-01-03", 1, 1), (0, "None", 3, 0), (1, "1970-01-02", 1, 0), (1, "1970-01-03", 2, 1)]
    assert _loaded(spark, scratch) == want
    assert not load_landing(second, 1, scratch) and _loaded(spark, scratch) == want
    assert sorted((r.id, r.landing) for r in read_history(spark, scratch).collect()) == [("a", 0), ("b", 0), ("c", 1)]
    # The second landing brought nothing new for the first day.
    assert not os.path.exists(f"{scratch}/readings/day=1970-01-02/landing=1")
    reasons = spark.read.parquet(f"{scratch}/rejected").groupBy("reason").count().collect()
    assert {r.reason: r["count"] for r in reasons} == {"no_city": 1, "bad_time": 1, "error_response": 1}


def test_a_load_that_broke_off_is_replaced(spark, scratch):
    rows = _rows(spark, [("a", 1, "200"), ("b", 2, "200")])
    load_landing(rows, 3, scratch)
    os.rename(f"{scratch}/loaded", f"{scratch}/lost")
    assert load_landing(rows, 3, scratch)
    assert _loaded(spark, scratch) == [(3, "1970-01-02", 1, 1), (3, "1970-01-03", 1, 1)] and read_history(spark, scratch).count() == 2
