"""Report-ready views of window results: plot series, extremes per window,
the largest deviations from the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def series_index(windows: DataFrame, key: str = "sys_country", order: str = "windowStart",
                 value: str = "on_avg") -> DataFrame:
    """Number each key's windows 1..n by start time, for plotting.

    The window partitions are per key over window rows, which are bounded
    by the length of the observed period, not by the number of readings.
    """
    idx = F.row_number().over(Window.partitionBy(key).orderBy(order))
    return windows.select(key, idx.alias("idx"), order, value)


def window_extremes(windows: DataFrame, key: str = "sys_country", group: str = "windowStart",
                    value: str = "on_avg") -> DataFrame:
    """Hottest and coldest key per window; ties go to the lower key.

    Each extreme is a `min` over a (rank value, key) struct, an ordinary
    aggregate that Spark combines map-side.
    """
    rows = windows.where(F.col(value).isNotNull())
    hot = F.min(F.struct((-F.col(value)).alias("v"), F.col(key).alias("k")))
    cold = F.min(F.struct(F.col(value).alias("v"), F.col(key).alias("k")))
    agg = rows.groupBy(group).agg(hot.alias("hot"), cold.alias("cold"))
    return agg.select(group,
                      F.col("hot.k").alias("hottest"), (-F.col("hot.v")).alias("hottest_avg"),
                      F.col("cold.k").alias("coldest"), F.col("cold.v").alias("coldest_avg"))


def top_deviation(deltas: DataFrame, metric: str = "avg_compare", k: int = 10,
                  key: str = "sys_country", order: str = "windowStart") -> DataFrame:
    """The k rows with the largest absolute `metric`, ranked 1..k.

    `orderBy(...).limit(k)` plans as a distributed top-k (each task keeps k
    rows); the rank is then numbered over those k rows only.
    """
    ordering = [F.abs(F.col(metric)).desc_nulls_last(), F.col(key).asc(), F.col(order).asc()]
    top = deltas.select(key, order, metric).orderBy(*ordering).limit(k)
    rank = F.row_number().over(Window.orderBy(*ordering))
    return top.select(rank.alias("rank"), key, order, metric)
