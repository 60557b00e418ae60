"""Data-quality operators: validation with reasons, de-duplication of
repeated polls, per-city coverage and gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsengine.functions.columns import INTEGER_TEXT, parse_decimal
from obsengine.operators.ordering import running_max_before
from obsengine.operators.parts import in_bounded_parts
from obsengine.schemas import FLAT_COLUMNS

# Rejection reasons, checked in this order; the first that applies wins.
ERROR_RESPONSE = "error_response"
NO_COUNTRY = "no_country"
BAD_TIME = "bad_time"
ACCEPTED = "accepted"


def validation_reason(cod: Column, country: Column, dt: Column) -> Column:
    """The first rejection reason of an observation, or 'accepted'."""
    return (F.when(cod.isNull() | (cod != "200"), F.lit(ERROR_RESPONSE))
             .when(country.isNull(), F.lit(NO_COUNTRY))
             .when(dt.isNull() | ~dt.rlike(INTEGER_TEXT), F.lit(BAD_TIME))
             .otherwise(F.lit(ACCEPTED)))


def label_observations(observations: DataFrame) -> DataFrame:
    """Nested observations with a `reason` column."""
    return observations.withColumn(
        "reason", validation_reason(F.col("cod"), F.col("sys.country"), F.col("dt")))


def dedupe_by_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the row smallest in `order_by` (ascending, nulls first).

    The choice is a `min` over a struct whose leading fields are the order
    columns, an ordinary aggregate combined map-side: copies of one key are
    reduced in every task before the shuffle, and the survivor does not
    depend on partitioning.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in [*order_by, *rest]])).alias("row"))
    return best.select(*keys, *[F.col(f"row.{c}").alias(c) for c in df.columns if c not in keys])


def dedupe_readings(flat: DataFrame, key: str = "general_id", time: str = "general_date") -> DataFrame:
    """One row per (key, time): among differing copies, the row whose flat
    columns are smallest in column order, nulls first."""
    keep = in_bounded_parts(flat.where(F.col(key).isNotNull() & F.col(time).isNotNull()), flat, key, time)
    others = [c for c in FLAT_COLUMNS if c not in (key, time)]
    return dedupe_by_key(keep.select(key, time, *others), [key, time], others)


def poll_coverage(r: DataFrame, key: str = "city_id", time: str = "t") -> DataFrame:
    """Per key: rows, distinct times, first and last time, rows without time."""
    return r.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(time).alias("distinct_times"),
        F.timestamp_seconds(F.min(time)).alias("first_time"),
        F.timestamp_seconds(F.max(time)).alias("last_time"),
        F.sum(F.when(F.col(time).isNull(), 1).otherwise(0)).cast("long").alias("bad_time"),
    )


def poll_gaps(r: DataFrame, limit_seconds: int = 1800, key: str = "city_id", time: str = "t",
              bucket_seconds: int = 86400) -> DataFrame:
    """Gaps longer than `limit_seconds` between consecutive distinct times of a key.

    A two-level scan keeps every window partition bounded: times are
    bucketed by `bucket_seconds`, consecutive pairs are found inside each
    (key, bucket) with `lag`, and the pairs that cross buckets come from the
    per-bucket first and last times, which are few. A key with a third of all
    rows still holds at most one bucket of distinct times per partition.
    """
    times = (r.where(F.col(key).isNotNull() & F.col(time).isNotNull())
              .select(key, time).distinct()
              .withColumn("bucket", F.floor(F.col(time) / bucket_seconds)))
    within = Window.partitionBy(key, "bucket").orderBy(time)
    inner = (times.withColumn("prev", F.lag(time).over(within))
                  .where(F.col("prev").isNotNull())
                  .select(key, F.col("prev").alias("gap_start"), F.col(time).alias("gap_end")))
    edges = times.groupBy(key, "bucket").agg(F.min(time).alias("first"), F.max(time).alias("last"))
    across = Window.partitionBy(key).orderBy("bucket")
    crossing = (edges.withColumn("prev_last", F.lag("last").over(across))
                     .where(F.col("prev_last").isNotNull())
                     .select(key, F.col("prev_last").alias("gap_start"), F.col("first").alias("gap_end")))
    pairs = inner.unionByName(crossing)
    return (pairs.withColumn("gap_seconds", F.col("gap_end") - F.col("gap_start"))
                 .where(F.col("gap_seconds") > limit_seconds)
                 .select(key, F.timestamp_seconds("gap_start").alias("gap_start"),
                         F.timestamp_seconds("gap_end").alias("gap_end"), "gap_seconds"))


def population_reason(population: Column) -> Column:
    """Why a population text cannot be read as a number, or null if it can."""
    return (F.when(population.isNull(), F.lit("null"))
             .when(population.rlike(r"^\s*$"), F.lit("empty"))
             .when(parse_decimal(population).isNull(), F.lit("not_a_number")))


def late_readings(records: DataFrame, delay_seconds: int = 600, order: tuple[str, str] = ("dump_id", "seq"),
                  time: str = "t", block_size: int = 65536) -> DataFrame:
    """Readings more than `delay_seconds` behind the newest reading received
    before them, in arrival order (`order`).

    The running maximum has three levels: a maximum per block of `block_size`
    arrivals, a running maximum over the blocks, itself split into ranges of
    blocks (`running_max_before`), and one inside each block. No task sees
    more than one block or one range, however many files have arrived.
    """
    major, minor = order
    r = records.withColumn("block", F.floor(F.col(minor) / block_size))
    blocks = r.groupBy(major, "block").agg(F.max(time).alias("block_max"))
    before_block = running_max_before(blocks, [major, "block"], "block_max", "before_block").drop("block_max")
    inside = Window.partitionBy(major, "block").orderBy(minor).rowsBetween(Window.unboundedPreceding, -1)
    with_prev = r.withColumn("before_row", F.max(time).over(inside)).join(before_block, [major, "block"])
    newest = F.greatest("before_block", "before_row")
    return (with_prev.withColumn("newest", newest)
                     .where(F.col(time) < F.col("newest") - delay_seconds)
                     .drop("block", "before_block", "before_row"))
