"""A stored history of readings that grows with every delivery of a feed.

  <store>/readings/day=D/landing=L/  each reading once, from the landing that brought it first
  <store>/rejected/landing=L/        unusable rows with the reason
  <store>/loaded/landing=L/          what the landing held per day; written last

A landing that is recorded under `loaded` is not loaded again. One that broke
off before leaves files that its next load replaces, so nothing counts twice.
Only days that get new readings are written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import epoch_seconds
from obsengine.operators.quality import ACCEPTED, label_observations
from obsengine.schemas import OBSERVATION_SCHEMA

NO_CITY = "no_city"
LOADED = "landing long, day date, n long, n_new long"


def _folders(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders that match a pattern, in the file system that holds them."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().getName() for f in found or []]


def read_history(spark: SparkSession, store: str) -> DataFrame:
    """All readings stored so far, with `t`, `day` and `landing`."""
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields)
    return spark.read.schema(f"{fields}, t long, day date, landing long").parquet(f"{store}/readings")


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """Per landing and day: its rows, and the readings that no earlier landing brought. Rejected rows have no day."""
    return spark.read.schema(LOADED).parquet(f"{store}/loaded").select("landing", "day", "n", "n_new")


def load_landing(rows: DataFrame, landing: int, store: str) -> bool:
    """Add one landing's observations to the store; returns False if it was loaded before.

    Rows of one city id and time are one reading. Landings come in rising order.
    """
    spark = rows.sparkSession
    if _folders(spark, f"{store}/loaded/landing={landing}/_SUCCESS"):
        return False
    reason = F.when((F.col("reason") == ACCEPTED) & F.col("id").isNull(), NO_CITY).otherwise(F.col("reason"))
    seconds = epoch_seconds("dt")
    labelled = (label_observations(rows.select(*OBSERVATION_SCHEMA.names)).withColumn("reason", reason)
                .withColumns({"t": seconds, "day": F.to_date(F.timestamp_seconds(seconds))})).persist()
    try:
        labelled.where(F.col("reason") != ACCEPTED).drop("t", "day").write.mode("overwrite").parquet(f"{store}/rejected/landing={landing}")
        good = labelled.where(F.col("reason") == ACCEPTED).drop("reason")
        columns = [c for c in good.columns if c not in ("id", "t", "day")]
        once = good.groupBy("day", "id", "t").agg(F.min(F.struct(*columns)).alias("row"))
        days = [r.day for r in good.select("day").distinct().collect()]
        if _folders(spark, f"{store}/readings/day=*"):
            # Only the days at hand are read, and nothing that an earlier try of this landing left.
            known = read_history(spark, store).where(F.col("day").isin(days) & (F.col("landing") < landing)).select("day", "id", "t")
            once = once.join(known, ["day", "id", "t"], "left_anti")
        new = once.select(*[F.col("id") if c == "id" else F.col(f"row.{c}").alias(c) for c in OBSERVATION_SCHEMA.names], "t", "day", F.lit(landing).alias("landing"))
        (new.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "landing").parquet(f"{store}/readings"))
        stored = read_history(spark, store).where(F.col("day").isin(days) & (F.col("landing") == landing))
        counts = (labelled.select(F.when(F.col("reason") == ACCEPTED, F.col("day")).alias("day"), F.lit(1).alias("n"), F.lit(0).alias("new"))
                  .unionByName(stored.select("day", F.lit(0).alias("n"), F.lit(1).alias("new"))))
        counts.groupBy("day").agg(F.sum("n").alias("n"), F.sum("new").alias("n_new")).write.mode("overwrite").parquet(f"{store}/loaded/landing={landing}")
    finally:
        labelled.unpersist()
    return True
