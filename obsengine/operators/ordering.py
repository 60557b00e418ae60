"""Work along a global order without giving all rows to one task.

The rows are sorted into ranges, one per task. What each range needs to know
of those before it, a count or a maximum, is one value per range; these few
values are combined on their own and handed to all tasks.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsengine.sinks.files import stored

# Spark's increasing ids count from 0 within a task and hold the task's number above these bits.
_PLACE_BITS = 33


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """`df` sorted by `order`, with `range_no` (rising along the order) and `range_place` (from 0 in each range).

    The sorted rows are stored, because sorting again could cut the ranges elsewhere.
    """
    placed = df.orderBy(*order).withColumn("__at", F.monotonically_increasing_id())
    return stored(placed.select(*df.columns, F.shiftright("__at", _PLACE_BITS).alias("range_no"),
                                F.col("__at").bitwiseAND((1 << _PLACE_BITS) - 1).alias("range_place")), "in_ranges")


def _of_range(values: dict[int, int | None]) -> Column:
    """The value of each row's range, from a constant list; there are at most as many ranges as shuffle partitions."""
    known = F.array(*[F.lit(values.get(i)) for i in range(max(values, default=-1) + 1)]).cast("array<long>")
    return F.get(known, F.col("range_no").cast("int"))


def number_rows(df: DataFrame, order: list[str], column: str) -> DataFrame:
    """Number all rows from 0 without gaps in the given order; equal rows are numbered in any order."""
    ranges = in_ranges(df, order)
    sizes = ranges.groupBy("range_no").count().orderBy("range_no").collect()
    starts = list(accumulate((r["count"] for r in sizes), initial=0))
    before = {r.range_no: start for r, start in zip(sizes, starts)}
    return ranges.select(*df.columns, (_of_range(before) + F.col("range_place")).alias(column))


def running_max_before(df: DataFrame, order: list[str], value: str, column: str) -> DataFrame:
    """The greatest `value` (a whole number) of all rows before each row, null for the first; nulls are ignored."""
    ranges = in_ranges(df, order)
    tops = ranges.groupBy("range_no").agg(F.max(value).alias("top")).orderBy("range_no").collect()
    before, top = {}, None
    for r in tops:
        before[r.range_no] = top
        top = r.top if top is None or (r.top is not None and r.top > top) else top
    inside = Window.partitionBy("range_no").orderBy("range_place").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.select(*df.columns, F.greatest(F.max(value).over(inside), _of_range(before)).alias(column))
