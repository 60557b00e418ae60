"""Small helpers shared by the operators: stored steps, text columns, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.session import new_run_dir, shuffles_freed


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read of shared files,
    not a new run of the steps before. Nothing needs the step's shuffle files
    any more, so they go at once.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Most rows of a few short columns that are sent to every executor (some 30 MB).
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """Mark a stored step for a broadcast join if it is counted to be small; else Spark shuffles it."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def last_of_first(keys: DataFrame, n: int) -> int | None:
    """The largest of the `n` smallest distinct values of the column `key`."""
    return keys.select("key").distinct().orderBy("key").limit(n).agg(F.max("key")).first()[0]


def connected(links: DataFrame, name: str = "components") -> DataFrame:
    """Components of an undirected graph given as rows (a, b) of long ids.

    Returns (node, root) for every node that has a link; root is the smallest
    id of its component. Each round takes the smallest root among neighbours
    and then follows roots once more, so long chains halve every round.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .where("a <> b").distinct(), f"{name}-edges")
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                   .select("node", F.least("node", "m").alias("root")), f"{name}-roots")
    while True:
        near = (both.join(roots.withColumnRenamed("node", "b"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near")))
        lower = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("low"))
        jump = roots.select(F.col("node").alias("low"), F.col("root").alias("far"))
        after = stored(lower.join(jump, "low", "left")
                       .select("node", F.least("low", "far").alias("root"), (F.least("low", "far") < F.col("root")).alias("moved")),
                       f"{name}-roots")
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
