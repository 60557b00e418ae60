"""Temperature forecasts per country, set beside what was measured."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import format_time, widen
from obsengine.operators import metrics as M
from obsengine.operators.flatten import filter_not_null, readings
from obsengine.operators.forecast import fit_levels, predict
from obsengine.session import ensure_utc
from obsengine.sinks.files import stored
from obsengine.sources.observations import read_observations

HOUR = 3600


def hourly_forecast(observations: DataFrame, cut: int) -> DataFrame:
    """Forecasts of every country-hour from `cut` (epoch seconds) on that has a temperature.

    Only readings before `cut` shape the forecast. The raw rows are read and
    aggregated once, into hours; an hour that `cut` divides gives two rows.
    """
    r = filter_not_null(readings(observations), "t", "sys_country", "temp").withColumn("past", F.col("t") < cut)
    partials = M.bucket_partials(r, ["sys_country", "past"], "t", HOUR)
    hours = stored(partials.select("sys_country", "past", F.col("bucket").alias("hour"), M.mean_of("temp").alias("on_avg"),
                                   F.col("temp_max").alias("on_max"), F.col("temp_min").alias("on_min")), "hourly_temperatures")
    history = hours.where("past").select("sys_country", "hour", F.col("on_avg").alias("avg"),
                                         widen("on_max").alias("max"), widen("on_min").alias("min"))
    later = hours.where(F.col("hour") * HOUR >= cut).drop("past")
    rows = predict(later, fit_levels(history, "sys_country", cut // HOUR), "sys_country")
    bound = lambda h: format_time(F.timestamp_seconds(h * HOUR))
    return rows.select("sys_country", bound(F.col("hour")).alias("windowStart"), bound(F.col("hour") + 1).alias("windowEnd"),
                       "on_avg", "on_max", "on_min", "pred_avg", "pred_max", "pred_min")


def temperature_forecast(spark: SparkSession, table_dir: str, cut: str = "2025-10-25 00:00:00") -> DataFrame:
    """Hourly average, maximum and minimum per country after `cut` (UTC), predicted from the readings before it."""
    ensure_utc(spark)
    at = int(datetime.fromisoformat(cut).replace(tzinfo=timezone.utc).timestamp())
    return hourly_forecast(read_observations(spark, table_dir), at)
