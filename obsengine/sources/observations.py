"""Observation history (batch) and observation streams.

Both read with the fixed nested schema, so unknown fields are ignored and
an unparsable JSON line becomes a row of nulls instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsengine.schemas import OBSERVATION_SCHEMA
from obsengine.session import stream_path, table_path


def scan_observations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read observation documents (JSON lines or Parquet) with the fixed schema."""
    reader = spark.read.schema(OBSERVATION_SCHEMA)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """The `observations` table of a table folder."""
    return scan_observations(spark, table_path(table_dir, "observations"))


def stream_observations(spark: SparkSession, folder: str, fmt: str = "parquet",
                        files_per_trigger: int | None = 1,
                        file_glob: str | None = None) -> DataFrame:
    """Read a folder of observation files as a stream.

    `files_per_trigger` bounds each micro-batch (the live feed lands one file
    at a time); `file_glob` restricts which files of the folder are read.
    """
    reader = spark.readStream.schema(OBSERVATION_SCHEMA).format(fmt)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.load(folder)


def stream_observation_table(spark: SparkSession, table_dir: str,
                             files_per_trigger: int | None = None) -> DataFrame:
    """The `observations` table of a table folder, read as a stream.

    The table arrives as a whole unless `files_per_trigger` deals out its
    files; rows of later files can then be too late for closed windows.
    """
    return stream_observations(spark, stream_path(table_dir, "observations"), "parquet", files_per_trigger)


# A file number of the recorded feed is its landing's number times this, plus the poller's number.
FILES_PER_LANDING = 100


def stream_feed(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files with numbered feed files, as a stream of observations with their `landing`."""
    schema = T.StructType([T.StructField("file_id", T.LongType()), *OBSERVATION_SCHEMA.fields])
    reader = spark.readStream.schema(schema).format("parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(folder).withColumn("landing", F.floor(F.col("file_id") / FILES_PER_LANDING))
