"""Partitions whose size does not grow with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many rows one task groups.
ROWS_PER_TASK = 250_000


def in_bounded_parts(df: DataFrame, source: DataFrame, *keys: str) -> DataFrame:
    """`df` dealt out by `keys`, for grouping by them when most groups have few rows.

    Such groups cannot be reduced before the shuffle, so a task would hold its
    whole share of them in memory. The number of partitions grows with the rows
    of `source`, which `df` comes from and which is cheap to count.
    """
    few = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(few, -(-source.count() // ROWS_PER_TASK)), *[F.col(k) for k in keys])
