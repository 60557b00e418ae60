"""Loading the recorded feed into the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.operators.history_store import load_landing, read_loaded
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.observations import FILES_PER_LANDING


def load_feed(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Load all landings of a feed that the store lacks, in order; returns what each landing held per day.

    A landing's rows are found by a range of file numbers, which the Parquet
    scan skips other row groups by.
    """
    number = F.floor(F.col("file_id") / FILES_PER_LANDING)
    for (landing,) in feed.select(number.alias("landing")).distinct().orderBy("landing").collect():
        first = landing * FILES_PER_LANDING
        load_landing(feed.where(F.col("file_id").between(first, first + FILES_PER_LANDING - 1)), landing, store)
    return read_loaded(spark, store)


def history_load(spark: SparkSession, table_dir: str) -> DataFrame:
    """The recorded feed loaded landing by landing: rows and new readings per landing and UTC day."""
    ensure_utc(spark)
    return load_feed(spark, read_dimension(spark, table_dir, "observation_files"), new_run_dir(spark, "history_load"))


HISTORY_LOAD_SQL = """
WITH r AS (
  SELECT file_id // 100 AS landing, id, cod = '200' AND sys.country IS NOT NULL AND id IS NOT NULL
         AND coalesce(regexp_full_match(dt, '-?[0-9]+'), false) AS good, TRY_CAST(dt AS BIGINT) AS t FROM observation_files),
g AS (SELECT *, min(landing) OVER (PARTITION BY good, id, t) AS first FROM r)
SELECT landing, CASE WHEN good THEN CAST(make_timestamp(t * 1000000) AS DATE) END AS day, count(*) AS n,
       count(DISTINCT CASE WHEN good AND landing = first THEN {'id': id, 't': t} END) AS n_new
FROM g GROUP BY 1, 2
"""
