"""Starting, naming and finishing streaming queries."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def checkpoint_path(root: str, name: str) -> str:
    """The stable checkpoint folder of query `name` under `root`."""
    return f"{root.rstrip('/')}/checkpoints/{name}"


#: What stands for null in CSV sinks, so that empty text stays empty text.
NULL_TEXT = "\\N"

#: Most rows of a CSV file. Values may hold line breaks, so a file is read by one task.
ROWS_PER_FILE = 200_000


def csv_writer(df: DataFrame, path: str, root: str, name: str, partition_by: list[str] | None = None):
    """Append headerless CSV under a stable query name and checkpoint.

    White space inside values is kept (Spark's CSV writer trims it unless
    told otherwise), and a value with a line break is quoted. Files are kept
    short, because a reader cannot split them.
    """
    writer = (df.writeStream.queryName(name).outputMode("append").format("csv")
              .option("path", path)
              .option("checkpointLocation", checkpoint_path(root, name))
              .option("header", False)
              .option("maxRecordsPerFile", ROWS_PER_FILE)
              .option("nullValue", NULL_TEXT)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def run(writer, available_now: bool = True) -> StreamingQuery:
    """Start a query; with `available_now`, process everything present and stop.

    `availableNow` also runs the final no-data batch, so windows closed by
    the last watermark are emitted before the query ends.
    """
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


@contextmanager
def state_store(spark: SparkSession, provider: str = ROCKSDB_PROVIDER):
    """Use a state store provider for queries started inside the block.

    RocksDB keeps window state off the JVM heap, for queries with state for
    many keys. The provider is fixed per checkpoint when a query first starts.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    spark.conf.set(key, provider)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)
