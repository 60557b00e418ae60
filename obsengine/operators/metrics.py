"""Temperature metrics: per key over all history, and per sliding window.

All aggregates are algebraic (count, sum, max, min), so Spark combines them
map-side before the shuffle; a key that holds a third of the rows costs one
partial row per task, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsengine.functions.columns import format_time, value_range, widen
from obsengine.operators.parts import in_bounded_parts

WINDOW_SIZE = "10 minutes"
WINDOW_SLIDE = "5 minutes"
WATERMARK_DELAY = "10 minutes"
WATERMARK_SECONDS = 600


def temperature_stats(value: str = "temp", prefix: str = "") -> list[Column]:
    """avg (double), max and min (float) of the value; nulls are ignored."""
    return [F.avg(value).alias(f"{prefix}avg"),
            F.max(value).alias(f"{prefix}max"),
            F.min(value).alias(f"{prefix}min")]


def feature_stats() -> list[Column]:
    """The six clustering features: temperature avg, max, min and the means
    of pressure, humidity and cloudiness (as double)."""
    return temperature_stats() + [F.avg("pressure").alias("pressure"),
                                  F.avg("humidity").alias("humidity"),
                                  F.avg("clouds").alias("clouds")]


def feature_stats_names() -> list[str]:
    """Names of the six clustering features, in model order."""
    return ["avg", "max", "min", "pressure", "humidity", "clouds"]


def key_stats(df: DataFrame, key: str = "sys_country", value: str = "temp") -> DataFrame:
    """Baseline per key: avg, max, min and the float range `diff`."""
    return (df.groupBy(key).agg(*temperature_stats(value))
              .withColumn("diff", value_range("max", "min")))


def key_features(df: DataFrame, key: str = "sys_country") -> DataFrame:
    """The six clustering features per key over all rows."""
    return df.groupBy(key).agg(*feature_stats())


def window_column(time: str = "ts", size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> Column:
    """Epoch-aligned [start, end) windows; sliding when `slide` < `size`."""
    if slide is None or slide == size:
        return F.window(time, size)
    return F.window(time, size, slide)


def format_window_bounds(df: DataFrame, window: str = "window") -> DataFrame:
    """Replace the window struct by 'yyyy-MM-dd HH:mm:ss' start and end text."""
    others = [c for c in df.columns if c != window]
    return df.select(*others,
                     format_time(F.col(f"{window}.start")).alias("windowStart"),
                     format_time(F.col(f"{window}.end")).alias("windowEnd"))


def sliding_stats(df: DataFrame, key: str = "sys_country", time: str = "ts", value: str = "temp",
                  size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE,
                  with_count: bool = False) -> DataFrame:
    """on_avg, on_max, on_min and on_diff per key and window (window struct kept)."""
    aggs = ([F.count(F.lit(1)).alias("n")] if with_count else []) + [
        F.avg(value).alias("on_avg"), F.max(value).alias("on_max"), F.min(value).alias("on_min")]
    return (df.groupBy(key, window_column(time, size, slide).alias("window"))
              .agg(*aggs)
              .withColumn("on_diff", value_range("on_max", "on_min")))


def sliding_features(df: DataFrame, key: str = "sys_country", time: str = "ts",
                     size: str = WINDOW_SIZE, slide: str | None = WINDOW_SLIDE) -> DataFrame:
    """The six clustering features per key and window (window struct kept)."""
    return df.groupBy(key, window_column(time, size, slide).alias("window")).agg(*feature_stats())


def window_metrics_columns(df: DataFrame, key: str = "sys_country") -> DataFrame:
    """Window metrics in output order, with text bounds."""
    return format_window_bounds(df.select(key, "on_avg", "on_max", "on_min", "on_diff", "window"))


def join_baseline(windows: DataFrame, baseline: DataFrame, key: str = "sys_country") -> DataFrame:
    """Inner join of window rows with the baseline on the key.

    Keys without a baseline drop out. The baseline has one row per country,
    so Spark broadcasts it after checking its size against
    `spark.sql.autoBroadcastJoinThreshold` (adaptive execution checks the
    measured size at run time) and falls back to a sort-merge join beyond.
    """
    return windows.join(baseline, key, "inner")


def baseline_deltas(joined: DataFrame, key: str = "sys_country") -> DataFrame:
    """Signed window - baseline differences; floats widened to double first."""
    return joined.select(
        key, "windowStart", "windowEnd",
        (F.col("on_avg") - F.col("avg")).alias("avg_compare"),
        (widen("on_max") - widen("max")).alias("max_compare"),
        (widen("on_min") - widen("min")).alias("min_compare"),
        (widen("on_diff") - widen("diff")).alias("diff_compare"),
    )


# ------------------------------------------------- bucketed (two-level) path

def bucket_partials(df: DataFrame, keys: list[str], time: str = "t", slide_seconds: int = 300,
                    measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """Pre-aggregate rows per key and `slide_seconds` bucket of `time`.

    Per bucket: rows, newest time, and per measure the non-null count, sum
    (as double), max and min. Rows without a time fall in a null bucket, so
    whole-history figures can still be built from the same partials. This
    is the only aggregation over raw rows; sliding windows, baselines and
    cut-offs are then built from the much smaller bucket table.
    """
    aggs = [F.count(F.lit(1)).alias("rows"), F.max(time).alias("t_max")]
    for m in measures:
        aggs += [F.count(m).alias(f"{m}_n"), F.sum(F.col(m).cast("double")).alias(f"{m}_sum"),
                 F.max(m).alias(f"{m}_max"), F.min(m).alias(f"{m}_min")]
    return df.groupBy(*keys, F.floor(F.col(time) / slide_seconds).alias("bucket")).agg(*aggs)


def row_partials(df: DataFrame, keys: list[str], time: str = "t", slide_seconds: int = 300,
                 measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """Each row as partials of its own, for keys with too few rows per bucket to reduce them first."""
    cols = [F.lit(1).cast("long").alias("rows"), F.col(time).alias("t_max")]
    for m in measures:
        cols += [F.col(m).isNotNull().cast("long").alias(f"{m}_n"), F.col(m).cast("double").alias(f"{m}_sum"),
                 F.col(m).alias(f"{m}_max"), F.col(m).alias(f"{m}_min")]
    return df.select(*keys, F.floor(F.col(time) / slide_seconds).alias("bucket"), *cols)


def _combine(measures: tuple[str, ...]) -> list[Column]:
    aggs = [F.sum("rows").alias("rows"), F.max("t_max").alias("t_max")]
    for m in measures:
        aggs += [F.sum(f"{m}_n").alias(f"{m}_n"), F.sum(f"{m}_sum").alias(f"{m}_sum"),
                 F.max(f"{m}_max").alias(f"{m}_max"), F.min(f"{m}_min").alias(f"{m}_min")]
    return aggs


def rebucket(partials: DataFrame, keys: list[str], from_seconds: int, to_seconds: int,
             measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """Combine partials into coarser buckets (`to_seconds` a multiple of `from_seconds`)."""
    coarse = F.floor(F.col("bucket") * from_seconds / to_seconds)
    return (partials.where(F.col("bucket").isNotNull())
                    .groupBy(*keys, coarse.alias("bucket")).agg(*_combine(measures)))


def mean_of(m: str) -> Column:
    """The mean of a measure from its combined count and sum (null if no value)."""
    return F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum") / F.col(f"{m}_n"))


def windows_from_partials(partials: DataFrame, keys: list[str], size_seconds: int = 600,
                          slide_seconds: int = 300, measures: tuple[str, ...] = ("temp",),
                          source: DataFrame | None = None) -> DataFrame:
    """Sliding windows combined from bucket partials.

    A window of `size_seconds` starting every `slide_seconds` is the union of
    size/slide consecutive buckets; each bucket is sent to the windows that
    contain it and the partials are combined. The result has the combined
    partial columns and a `window` struct of start and end timestamps, the
    same shape as `F.window`. With `source`, the rows that the partials come
    from, the work is dealt out in parts that do not grow with them.
    """
    if size_seconds % slide_seconds:
        raise ValueError("window size must be a multiple of the slide")
    hops = size_seconds // slide_seconds
    cols = [c for c in partials.columns if c not in (*keys, "bucket")]
    starts = F.explode(F.array(*[F.col("bucket") - i for i in range(hops)]))
    # The null bucket (rows without a time) is dropped after the explode, so
    # the filter stays above the partial aggregation: every consumer of the
    # same partials then shares one shuffle, which adaptive execution reuses.
    spread = (partials.select(*keys, starts.alias("start_bucket"), *cols)
                      .where(F.col("start_bucket").isNotNull()))
    if source is not None:
        spread = in_bounded_parts(spread, source, *keys, "start_bucket")
    combined = spread.groupBy(*keys, "start_bucket").agg(*_combine(measures))
    start = F.col("start_bucket") * slide_seconds
    window = F.struct(F.timestamp_seconds(start).alias("start"),
                      F.timestamp_seconds(start + size_seconds).alias("end"))
    return combined.select(*keys, window.alias("window"), *[c for c in combined.columns
                                                              if c not in (*keys, "start_bucket")])


def totals_from_partials(partials: DataFrame, keys: list[str], measures: tuple[str, ...] = ("temp",)) -> DataFrame:
    """Whole-history partials per key (rows with and without a time)."""
    return partials.groupBy(*keys).agg(*_combine(measures))


def stats_columns(m: str = "temp", prefix: str = "") -> list[Column]:
    """avg, max, min and the float range of a measure from combined partials."""
    return [mean_of(m).alias(f"{prefix}avg"), F.col(f"{m}_max").alias(f"{prefix}max"),
            F.col(f"{m}_min").alias(f"{prefix}min"),
            value_range(f"{m}_max", f"{m}_min").alias(f"{prefix}diff")]


def newest_time(partials: DataFrame) -> Column:
    """The newest event time, as a scalar subquery over the partials."""
    return partials.where(F.col("bucket").isNotNull()).agg(F.max("t_max")).scalar()


def closed_by_watermark(windows: DataFrame, partials: DataFrame, delay_seconds: int = WATERMARK_SECONDS) -> DataFrame:
    """Windows whose end is at or before the newest time minus the delay."""
    cutoff = F.timestamp_seconds(newest_time(partials) - F.lit(delay_seconds))
    return windows.where(F.col("window.end") <= cutoff)
