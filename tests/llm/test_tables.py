import glob
import time

from pyspark.sql import functions as F

from obsengine.llm.tables import stored


def _shuffle_files(spark) -> set[str]:
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for folder in folders for f in glob.glob(f"{folder}/**/shuffle_*.data", recursive=True)}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    kept = spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count()
    step = stored(kept, "freed")
    until = time.time() + 5
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    # Neither the step nor what it was made from is lost.
    assert step.count() == kept.count() == 100
