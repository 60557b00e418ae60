"""Flattening the nested observation and the basic filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsengine.functions.columns import epoch_seconds, epoch_to_timestamp, first_element


def flat_columns(prefix: str = "") -> list:
    """The 26 flat column expressions over a nested observation.

    `prefix` addresses the observation when it sits in a struct column
    (for instance 'obs.' for parsed dump records).
    """
    p = prefix
    return [
        F.col(f"{p}coord.lon").alias("longitude"),
        F.col(f"{p}coord.lat").alias("latitude"),
        first_element(f"{p}weather", "id").alias("weather_condition_id"),
        first_element(f"{p}weather", "main").alias("weather_group"),
        first_element(f"{p}weather", "description").alias("weather_description"),
        first_element(f"{p}weather", "icon").alias("weather_icon"),
        F.col(f"{p}base").alias("general_base"),
        F.col(f"{p}main.temp").alias("main_temp"),
        F.col(f"{p}main.pressure").alias("main_pressure"),
        F.col(f"{p}main.humidity").alias("main_humidity"),
        F.col(f"{p}main.temp_min").alias("main_temp_min"),
        F.col(f"{p}main.temp_max").alias("main_temp_max"),
        F.col(f"{p}visibility").alias("general_visibility"),
        F.col(f"{p}wind.speed").alias("wind_speed"),
        F.col(f"{p}wind.deg").alias("wind_direction_degree"),
        F.col(f"{p}clouds.all").alias("clouds_cloudiness"),
        epoch_to_timestamp(f"{p}dt").alias("general_date"),
        F.col(f"{p}sys.type").alias("sys_type"),
        F.col(f"{p}sys.id").alias("sys_id"),
        F.col(f"{p}sys.country").alias("sys_country"),
        epoch_to_timestamp(f"{p}sys.sunrise").alias("sys_sunrise"),
        epoch_to_timestamp(f"{p}sys.sunset").alias("sys_sunset"),
        F.col(f"{p}timezone").alias("general_timezone"),
        F.col(f"{p}id").alias("general_id"),
        F.col(f"{p}name").alias("general_name"),
        F.col(f"{p}cod").alias("general_cod"),
    ]


def flatten_observations(df: DataFrame, keep: Iterable[str] = (), prefix: str = "") -> DataFrame:
    """The nested document as the 26 flat columns, in one projection."""
    return df.select(*keep, *flat_columns(prefix))


def readings(df: DataFrame, key: str = "sys.country", key_alias: str = "sys_country") -> DataFrame:
    """The columns the metrics need, straight from nested observations.

    t is whole epoch seconds (null unless dt is integer text) and ts the same
    instant as a timestamp. Reading only these nested fields lets the Parquet
    scan prune every other column.
    """
    t = epoch_seconds("dt")
    return df.select(
        F.col(key).alias(key_alias),
        F.col("id").alias("city_id"),
        t.alias("t"),
        F.timestamp_seconds(t).alias("ts"),
        F.col("main.temp").alias("temp"),
        F.col("main.pressure").alias("pressure"),
        F.col("main.humidity").alias("humidity"),
        F.col("clouds.all").alias("clouds"),
        first_element("weather", "main").alias("weather_group"),
        F.col("cod").alias("cod"),
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows where any of the columns is null."""
    cond = None
    for c in columns:
        part = F.col(c).isNotNull()
        cond = part if cond is None else cond & part
    return df.where(cond) if cond is not None else df


def filter_keys(df: DataFrame, key: str, values: Iterable[str]) -> DataFrame:
    """Keep rows whose key is one of a short, fixed list of values."""
    return df.where(F.col(key).isin(list(values)))


def rename_and_drop(df: DataFrame, mapping: dict[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """Rename columns so joins are unambiguous, then drop helper columns."""
    return df.withColumnsRenamed(mapping).drop(*drop)
