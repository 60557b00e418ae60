"""An incrementally maintained per-country baseline.

Instead of recomputing all history, each new batch of observations is
reduced to per-country partial sums (rows with temperature, sum, max, min)
and merged into the stored state: countries new in the batch are inserted,
existing ones updated. The state is a small table, one row per country,
written as a new version per merge; a log of merged batch ids makes the
replay of a merged batch a no-op.

Layout under the state folder:
  versions/version=N/   the state after the N-th merge
  merged/               one row per merged batch: batch_id, version
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsengine.functions.columns import value_range
from obsengine.operators.flatten import filter_not_null, readings

STATE_SCHEMA = T.StructType([
    T.StructField("sys_country", T.StringType()),
    T.StructField("temp_n", T.LongType()),
    T.StructField("temp_sum", T.DoubleType()),
    T.StructField("max", T.FloatType()),
    T.StructField("min", T.FloatType()),
])
LOG_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("version", T.LongType())])


def batch_partials(observations: DataFrame) -> DataFrame:
    """Per-country partial aggregates of one batch of observations."""
    r = filter_not_null(readings(observations), "sys_country")
    return r.groupBy("sys_country").agg(
        F.count("temp").alias("temp_n"), F.sum(F.col("temp").cast("double")).alias("temp_sum"),
        F.max("temp").alias("max"), F.min("temp").alias("min"))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def merge_log(spark: SparkSession, state_dir: str) -> DataFrame:
    path = f"{state_dir}/merged"
    if not _exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(path)


def current_version(spark: SparkSession, state_dir: str) -> int:
    """The version of the latest completed merge (0 before the first)."""
    row = merge_log(spark, state_dir).agg(F.max("version")).first()
    return int(row[0]) if row[0] is not None else 0


def read_state(spark: SparkSession, state_dir: str, version: int | None = None) -> DataFrame:
    v = current_version(spark, state_dir) if version is None else version
    if v == 0:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{state_dir}/versions/version={v}")


def merge_batch(spark: SparkSession, state_dir: str, batch: DataFrame, batch_id: int) -> bool:
    """Merge one batch into the state; returns False when it was merged before.

    The new version is written before the log entry, so a failure between
    the two leaves the old version current and the retry rewrites the same
    version folder.
    """
    log = merge_log(spark, state_dir)
    if not log.where(F.col("batch_id") == batch_id).isEmpty():
        return False
    version = current_version(spark, state_dir)
    merged = (read_state(spark, state_dir, version).unionByName(batch_partials(batch))
              .groupBy("sys_country")
              .agg(F.sum("temp_n").alias("temp_n"), F.sum("temp_sum").alias("temp_sum"),
                   F.max("max").alias("max"), F.min("min").alias("min")))
    merged.write.mode("overwrite").parquet(f"{state_dir}/versions/version={version + 1}")
    entry = spark.createDataFrame([(int(batch_id), version + 1)], LOG_SCHEMA)
    entry.write.mode("append").parquet(f"{state_dir}/merged")
    return True


def baseline_from_state(state: DataFrame) -> DataFrame:
    """The baseline rows of a state: avg = sum / count, diff in float."""
    return state.select(
        "sys_country",
        F.when(F.col("temp_n") > 0, F.col("temp_sum") / F.col("temp_n")).alias("avg"),
        "max", "min", value_range("max", "min").alias("diff"))
