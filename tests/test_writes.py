"""What the jobs write: partition layouts, overwrite scope, round trips."""

import datetime as dt
import os

from pyspark.sql import functions as F

from obsengine.plans import history, online, quality, reports
from obsengine.schemas import BASELINE_SCHEMA
from obsengine.sinks.files import write_table


def test_partitioned_write_replaces_only_the_partitions_written(spark, scratch):
    rows = [("DE", dt.date(2025, 10, 1), 1), ("DE", dt.date(2025, 10, 2), 2), ("NL", dt.date(2025, 10, 1), 3)]
    df = spark.createDataFrame(rows, "sys_country string, day date, v int")
    write_table(df, f"{scratch}/t", partition_by=["sys_country", "day"])
    update = spark.createDataFrame([("DE", dt.date(2025, 10, 2), 20)], "sys_country string, day date, v int")
    write_table(update, f"{scratch}/t", partition_by=["sys_country", "day"])
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/t").select("sys_country", "day", "v").collect())
    assert got == [("DE", dt.date(2025, 10, 1), 1), ("DE", dt.date(2025, 10, 2), 20), ("NL", dt.date(2025, 10, 1), 3)]
    assert os.path.isdir(f"{scratch}/t/sys_country=NL/day=2025-10-01")


def test_exported_baseline_reads_back_exactly(spark, tables):
    exported = reports.baseline_export_enveloped(spark, tables)
    back = exported.select(F.from_json("value", BASELINE_SCHEMA).alias("r")).select("r.*")
    base = history.baseline_build(spark, tables)
    assert back.exceptAll(base).count() == 0 and base.exceptAll(back).count() == 0
    assert exported.where(F.col("value").startswith('{"sys_country":')).count() == exported.count()


def test_validation_counts_sum_to_the_input(spark, tables):
    counts = quality.observation_validation(spark, tables)
    total = counts.agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(os.path.join(tables, "observations.parquet")).count()
    assert {r.reason for r in counts.collect()} <= {"error_response", "no_country", "bad_time", "accepted"}


def test_partition_report_and_validation_count_written_rows(spark, scratch):
    # Observations made up for the test: a code that looks like a number, a null code and a null time.
    rows = [(c, t) for c, t, n in (("12", "1759276800", 3), (None, "1759276800", 2), ("DE", None, 1)) for _ in range(n)]
    made = spark.createDataFrame(rows, "c string, dt string").select(F.struct(F.col("c").alias("country")).alias("sys"), "dt", F.lit("200").alias("cod"))
    made.write.parquet(f"{scratch}/observations.parquet")
    got = {(r.sys_country, r.day): r.rows for r in history.flat_observations_partitioned_write(spark, scratch).collect()}
    assert got == {("12", dt.date(2025, 10, 1)): 3, (None, dt.date(2025, 10, 1)): 2, ("DE", None): 1}
    reasons = {(r.reason, r.sys_country): r.rows for r in quality.observation_validation(spark, scratch).collect()}
    assert reasons == {("accepted", "12"): 3, ("no_country", None): 2, ("bad_time", "DE"): 1}
