"""Watch a live feed for cities that fall silent.

A city is silent when its newest reading is older than the feed's by more
than a limit. Whether that holds can change for every known city with each
landing, also for those it has no reading of. So the watch keeps one row per
city, and brings it up to date with every batch.

The rows are written anew under each batch's number, and a batch starts from
those of the batch before. A replayed batch therefore gives the same result
and replaces its own files. Old rows may be deleted, but for the newest.

  <out>/cities/batch_id=N/   city_id, last (newest time), silent, was (silent before its last landing)
  <out>/changes/batch_id=N/  what changed with the batch
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import epoch_seconds
from obsengine.streaming.runner import checkpoint_path, run

SILENCE_WATCH = "silence_watch"
LIMIT_SECONDS = 86_400

CITIES = "city_id string, last long, silent boolean"
CHANGES = "landing long, city_id string, state string, last_time timestamp, lag_seconds long"


def clocks_after(cities: DataFrame, readings: DataFrame) -> list[tuple[int, int]]:
    """Each landing of some readings (landing, city_id, t) in order, with the feed's newest time after it."""
    known = cities.select(F.lit(None).cast("long").alias("landing"), F.col("last").alias("t"))
    newest = dict(readings.select("landing", "t").unionByName(known).groupBy("landing").agg(F.max("t")).collect())
    clock, clocks = newest.pop(None, None), []
    for landing, top in sorted(newest.items()):
        clock = top if clock is None else max(clock, top)
        clocks.append((landing, clock))
    return clocks


def after_landing(cities: DataFrame, readings: DataFrame, clock: int, limit_seconds: int) -> DataFrame:
    """The known cities after some readings (city_id, t), with `was` (silent before), when the feed's newest time is `clock`.

    Readings are reduced to one per city in each task before they meet; late
    ones count, and a city without earlier readings was not silent.
    """
    rows = cities.select("city_id", "last", "silent").unionByName(
        readings.select("city_id", F.col("t").alias("last"), F.lit(False).alias("silent")))
    known = rows.groupBy("city_id").agg(F.max("last").alias("last"), F.bool_or("silent").alias("was"))
    return known.select("city_id", "last", (clock - F.col("last") > limit_seconds).alias("silent"), "was")


def changed_cities(after: DataFrame, landing: int, clock: int) -> DataFrame:
    """What a landing changed, from the cities after it."""
    return after.where("silent <> was").select(
        F.lit(landing).cast("long").alias("landing"), "city_id", F.when(F.col("silent"), "silent").otherwise("back").alias("state"),
        F.timestamp_seconds("last").alias("last_time"), (clock - F.col("last")).alias("lag_seconds"))


def watch_batches(out: str, limit_seconds: int = LIMIT_SECONDS):
    """foreachBatch writer of the watch. A batch that holds several landings goes through them in order.

    Changes with the last landing are taken from the cities as written. Rows
    kept in memory would stay in as many partitions as the session shuffles
    into, and each batch would write, and the next one read, that many files.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = (batch.select("landing", F.col("id").alias("city_id"), epoch_seconds("dt").alias("t"))
                         .where("landing is not null and city_id is not null and t is not null").persist())
        used = [readings]
        written = f"{out}/cities/batch_id={batch_id}"
        try:
            before = f"{out}/cities/batch_id={batch_id - 1}"
            cities = spark.read.schema(CITIES).parquet(before) if batch_id else spark.createDataFrame([], CITIES)
            clocks = clocks_after(cities, readings)
            after, changes = cities.withColumn("was", F.col("silent")), []
            for n, (landing, clock) in enumerate(clocks):
                after = after_landing(after, readings.where(F.col("landing") == landing), clock, limit_seconds)
                if n < len(clocks) - 1:
                    used.append(after.persist())
                    changes.append(changed_cities(after, landing, clock))
            after.write.mode("overwrite").parquet(written)
            if clocks:
                changes.append(changed_cities(spark.read.schema(after.schema).parquet(written), *clocks[-1]))
            found = reduce(DataFrame.unionByName, changes) if changes else spark.createDataFrame([], CHANGES)
            found.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")
        finally:
            for df in used:
                df.unpersist()

    return write


def run_silence_watch(feed: DataFrame, out: str, root: str, limit_seconds: int = LIMIT_SECONDS,
                      name: str = SILENCE_WATCH, available_now: bool = True):
    """Report changes in a streamed feed of observations with their `landing`, the number of the delivery.

    Landings arrive in rising order. A city's changes alternate, silence first.
    The columns are chosen before the stream starts: a batch comes with all that
    its stream reads.
    """
    writer = (feed.select("landing", "id", "dt").writeStream.queryName(name).option("checkpointLocation", checkpoint_path(root, name))
              .foreachBatch(watch_batches(out, limit_seconds)))
    return run(writer, available_now)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """All changes reported so far."""
    return spark.read.schema(CHANGES).parquet(f"{out}/changes").drop("batch_id")
