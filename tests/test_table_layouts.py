"""Streaming jobs give the same rows for a table in one file and in several parts."""

import os

import pytest
from pyspark.sql import functions as F

from obsengine.functions.columns import epoch_to_timestamp
from obsengine.functions.json import is_json_object
from obsengine.plans import online


@pytest.mark.parametrize("job", [online.online_window_metrics, online.online_flat_rows])
def test_streams_read_tables_of_several_files(spark, scratch, job):
    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name in ("observations", "poll_dumps"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    one, parts = job(spark, small), job(spark, scratch)
    exact = [c for c in one.columns if not c.endswith("avg")]
    assert one.count() > 100
    assert one.select(*exact).exceptAll(parts.select(*exact)).count() == 0 and one.count() == parts.count()


def test_complete_json_objects(spark):
    # Made-up pieces: whole objects first, then everything that only looks like one.
    whole = ['{"a":1}', ' {"a":{"b":[1]}}\n', '\t{}']
    others = ['{"a":1}\n{"b":2}', '{"a":1} x {"b":2}', '{"a":1}}', '{"a":1},{"b":2}', '{"a":1', "[1]", "1", "", "x", '{"a":1}],[{"b":2}', None]
    rows = spark.createDataFrame([(t,) for t in whole + others], "t string").select(F.coalesce(is_json_object("t"), F.lit(False)).alias("ok"))
    assert [r.ok for r in rows.collect()] == [True] * len(whole) + [False] * len(others)


def test_epoch_text_ends_with_its_digits(spark):
    got = spark.createDataFrame([("5\n",), ("5",)], "t string").select(epoch_to_timestamp(F.col("t")).isNull().alias("none")).collect()
    assert [r.none for r in got] == [True, False]
