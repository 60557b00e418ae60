"""Batch writers.

Every writer replaces its target (or, for partitioned tables, only the
partitions it writes), so rerunning a job is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from obsengine.functions.json import rows_to_json
from obsengine.session import new_run_dir, setting, shuffles_freed

OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
#: Partitions that a task writes side by side; it sorts its rows only when it meets more.
FEW_VALUES = 16


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step to the shared folder and read it back.

    What reads the step later starts from shared files, so neither a second
    use nor a lost executor runs the steps before it again.
    """
    path = new_run_dir(df.sparkSession, name)
    with shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_enveloped_json(df: DataFrame, path: str, single_file: bool = False,
                         sort_by: list[str] | None = None) -> None:
    """Replace `path` with one envelope line per row: {"value": "<row JSON>"}.

    `single_file` is meant for tables with a proven small bound, such as one
    row per two-letter country code; `sort_by` range-partitions and sorts
    the rows so the part files are in that order.
    """
    out = df
    if single_file:
        # A shuffle of the finished rows; coalesce would pull the work that makes them into one task.
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by:
        out = out.orderBy(*sort_by)
    rows_to_json(out).write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet", rebalance: bool = True) -> None:
    """Write a table; with `partition_by`, overwrite only the partitions written.

    Rows are rebalanced on the partition columns first, into the session's
    shuffle partition count: each partition folder gets few files, all tasks
    write, and adaptive execution splits a hot partition value over several
    tasks instead of one. Without `rebalance` rows stay where they are: each
    task keeps a file open per partition, so nothing is shuffled or sorted,
    which suits columns with a handful of values.
    """
    writer_df = df
    if partition_by and rebalance:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer_df = df.hint("rebalance", n, *partition_by)
    writer = writer_df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = (writer.partitionBy(*partition_by)
                  .option("partitionOverwriteMode", "dynamic"))
    with setting(df.sparkSession, OPEN_FILES, "0" if rebalance else str(FEW_VALUES)):
        writer.save(path)


def write_csv_by_key(df: DataFrame, path: str, key: str) -> None:
    """One headerless CSV summary per key value, in `<path>/<key>=<value>/`.

    Rows of one key go to one task, so each key gets one file; the input
    rows are kept as they are, duplicates included.
    """
    (df.repartition(key)
       .write.mode("overwrite")
       .partitionBy(key)
       .option("header", False)
       .option("nullValue", "\\N")
       .csv(path))
