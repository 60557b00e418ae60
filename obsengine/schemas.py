"""Fixed schemas of the observation document and of the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

# One current-weather response. Every field is nullable; coordinates, wind,
# ids and epoch times stay text as the service sends them, temperature is a
# 32-bit float and pressure, humidity and cloudiness are 32-bit integers.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("coord", T.StructType([
        T.StructField("lon", T.StringType()),
        T.StructField("lat", T.StringType()),
    ])),
    T.StructField("weather", T.ArrayType(T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("main", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("icon", T.StringType()),
    ]))),
    T.StructField("base", T.StringType()),
    T.StructField("main", T.StructType([
        T.StructField("temp", T.FloatType()),
        T.StructField("pressure", T.IntegerType()),
        T.StructField("humidity", T.IntegerType()),
        T.StructField("temp_min", T.StringType()),
        T.StructField("temp_max", T.StringType()),
    ])),
    T.StructField("visibility", T.StringType()),
    T.StructField("wind", T.StructType([
        T.StructField("speed", T.StringType()),
        T.StructField("deg", T.StringType()),
    ])),
    T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
    T.StructField("dt", T.StringType()),
    T.StructField("sys", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("sunrise", T.StringType()),
        T.StructField("sunset", T.StringType()),
    ])),
    T.StructField("timezone", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.StringType()),
])

# The 26 flat columns, in output order, with the nested path each one reads.
FLAT_COLUMNS = [
    "longitude", "latitude",
    "weather_condition_id", "weather_group", "weather_description", "weather_icon",
    "general_base",
    "main_temp", "main_pressure", "main_humidity", "main_temp_min", "main_temp_max",
    "general_visibility",
    "wind_speed", "wind_direction_degree",
    "clouds_cloudiness",
    "general_date",
    "sys_type", "sys_id", "sys_country", "sys_sunrise", "sys_sunset",
    "general_timezone", "general_id", "general_name", "general_cod",
]

FLAT_SCHEMA = T.StructType([
    T.StructField(name, dtype) for name, dtype in [
        ("longitude", T.StringType()), ("latitude", T.StringType()),
        ("weather_condition_id", T.StringType()), ("weather_group", T.StringType()),
        ("weather_description", T.StringType()), ("weather_icon", T.StringType()),
        ("general_base", T.StringType()),
        ("main_temp", T.FloatType()), ("main_pressure", T.IntegerType()),
        ("main_humidity", T.IntegerType()), ("main_temp_min", T.StringType()),
        ("main_temp_max", T.StringType()),
        ("general_visibility", T.StringType()),
        ("wind_speed", T.StringType()), ("wind_direction_degree", T.StringType()),
        ("clouds_cloudiness", T.IntegerType()),
        ("general_date", T.TimestampType()),
        ("sys_type", T.StringType()), ("sys_id", T.StringType()),
        ("sys_country", T.StringType()), ("sys_sunrise", T.TimestampType()),
        ("sys_sunset", T.TimestampType()),
        ("general_timezone", T.StringType()), ("general_id", T.StringType()),
        ("general_name", T.StringType()), ("general_cod", T.StringType()),
    ]
])

# Per-country historical baseline: the range is computed in float.
BASELINE_SCHEMA = T.StructType([
    T.StructField("sys_country", T.StringType()),
    T.StructField("avg", T.DoubleType()),
    T.StructField("max", T.FloatType()),
    T.StructField("min", T.FloatType()),
    T.StructField("diff", T.FloatType()),
])

# Window metrics as written by the streaming jobs (headerless CSV).
WINDOW_METRICS_SCHEMA = T.StructType([
    T.StructField("sys_country", T.StringType()),
    T.StructField("on_avg", T.DoubleType()),
    T.StructField("on_max", T.FloatType()),
    T.StructField("on_min", T.FloatType()),
    T.StructField("on_diff", T.FloatType()),
    T.StructField("windowStart", T.StringType()),
    T.StructField("windowEnd", T.StringType()),
])

WINDOW_DELTAS_SCHEMA = T.StructType([
    T.StructField("sys_country", T.StringType()),
    T.StructField("windowStart", T.StringType()),
    T.StructField("windowEnd", T.StringType()),
    T.StructField("avg_compare", T.DoubleType()),
    T.StructField("max_compare", T.DoubleType()),
    T.StructField("min_compare", T.DoubleType()),
    T.StructField("diff_compare", T.DoubleType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("sys_country", T.StringType()),
    T.StructField("prediction", T.IntegerType()),
    T.StructField("windowStart", T.StringType()),
    T.StructField("windowEnd", T.StringType()),
])

# Catalog of chosen cities, one row per city name.
CATALOG_SCHEMA = T.StructType([
    T.StructField("CountryName", T.StringType()),
    T.StructField("CityName", T.StringType()),
    T.StructField("CountryCode", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("CityID", T.LongType()),
    T.StructField("population", T.StringType()),
])

# Roster read by the poller: aligned name and id lists per country.
ROSTER_SCHEMA = T.StructType([
    T.StructField("CountryName", T.StringType()),
    T.StructField("CityName", T.ArrayType(T.StringType())),
    T.StructField("CityID", T.ArrayType(T.LongType())),
])

# Lines of a text file with their position: dump files and roster folders.
DUMP_LINES_SCHEMA = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# Six clustering features, in model order.
FEATURE_COLUMNS = ["avg", "max", "min", "pressure", "humidity", "clouds"]
