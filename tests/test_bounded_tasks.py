"""What one task reads, holds or sorts does not grow with the input."""

import glob

from obsengine.operators import parts
from obsengine.sinks.files import write_table
from obsengine.streaming import runner


def test_csv_sinks_write_short_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(runner, "ROWS_PER_FILE", 10)
    spark.range(0, 35, 1, 1).write.parquet(f"{scratch}/in")
    rows = spark.readStream.schema("id long").parquet(f"{scratch}/in")
    runner.run(runner.csv_writer(rows, f"{scratch}/out", scratch, "short_files"))
    assert len(glob.glob(f"{scratch}/out/*.csv")) == 4
    assert spark.read.csv(f"{scratch}/out").count() == 35


def test_a_write_to_few_partitions_does_not_sort(spark, scratch):
    df = spark.range(100).selectExpr("id", "id % 3 AS part")
    write_table(df, f"{scratch}/t", partition_by=["part"], rebalance=False)
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "Insert" in plan and "Sort" not in plan
    assert spark.read.parquet(f"{scratch}/t").groupBy("part").count().count() == 3


def test_parts_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(parts, "ROWS_PER_TASK", 10)
    df = spark.range(400)
    assert parts.in_bounded_parts(df, df, "id").rdd.getNumPartitions() == 40
