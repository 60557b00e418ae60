"""Clustering jobs: the country model, its scoring of windows, a sweep over
k and a model trained at window grain."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.operators import metrics as M
from obsengine.operators.clustering import clustering_cost, kmeans_fit, kmeans_score, model_save_load
from obsengine.operators.flatten import filter_not_null, readings
from obsengine.plans.history import FEATURE_MEASURES, country_partials, country_windows, features_from_windows
from obsengine.schemas import FEATURE_COLUMNS
from obsengine.session import ensure_utc, new_run_dir
from obsengine.sources.observations import read_observations


def country_feature_table(observations: DataFrame) -> DataFrame:
    """Six features per country; countries with a null feature left out."""
    f = M.key_features(filter_not_null(readings(observations), "sys_country"))
    return f.dropna(subset=M.feature_stats_names())


def window_feature_rows(observations: DataFrame) -> DataFrame:
    """The six features of every country-window, from 5-minute partials."""
    partials = country_partials(observations, FEATURE_MEASURES)
    return features_from_windows(country_windows(partials, FEATURE_MEASURES))


def train_country_model(spark: SparkSession, observations: DataFrame, model_path: str,
                        k: int = 2) -> PipelineModel:
    """Fit the country model and save it (overwriting); returns the reloaded model."""
    features = country_feature_table(observations).persist()
    try:
        model = kmeans_fit(features, k=k)
    finally:
        features.unpersist()
    return model_save_load(model, model_path)


def model_training(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit and save the 2-cluster country model; each country's cluster."""
    ensure_utc(spark)
    obs = read_observations(spark, table_dir)
    model = train_country_model(spark, obs, new_run_dir(spark, "model") + "/country_kmeans")
    return kmeans_score(country_feature_table(obs), model, ["sys_country"])


def window_cluster_scoring_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Label every historical country-window with the saved country model."""
    ensure_utc(spark)
    obs = read_observations(spark, table_dir)
    model = train_country_model(spark, obs, new_run_dir(spark, "model") + "/country_kmeans")
    return kmeans_score(window_feature_rows(obs), model, ["sys_country", "windowStart", "windowEnd"])


def kmeans_k_sweep(spark: SparkSession, table_dir: str, k_min: int = 2, k_max: int = 8,
                   parallelism: int = 4) -> DataFrame:
    """Fit the country model for each k from `k_min` to `k_max` (at most the
    number of countries): labels and the cost per k: squared distances to the clusters' means.

    The feature table has one row per country and is persisted across the
    fits. The fits are independent, so up to `parallelism` of them run at
    once from a thread pool, as Spark ML's tuning estimators do; each fit
    is itself a distributed Spark job.
    """
    ensure_utc(spark)
    features = country_feature_table(read_observations(spark, table_dir)).persist()
    try:
        n = features.count()
        ks = list(range(k_min, min(k_max, n) + 1))
        if not ks:
            return spark.createDataFrame([], "k int, sys_country string, prediction int, cost double")

        def fit(k: int) -> DataFrame:
            model = kmeans_fit(features, k=k)
            scored = kmeans_score(features, model, ["sys_country", *FEATURE_COLUMNS])
            return scored.select(F.lit(k).cast("int").alias("k"), "sys_country", "prediction",
                                 F.lit(clustering_cost(scored)).alias("cost"))

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(fit, ks))
        return _materialize(spark, reduce(DataFrame.unionByName, results))
    finally:
        features.unpersist()


def _materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Write a small result to the shared folder so it outlives the cache."""
    path = new_run_dir(spark, "kmeans_k_sweep")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def window_kmeans_training(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the 2-cluster model on window features and label every window."""
    ensure_utc(spark)
    windows = window_feature_rows(read_observations(spark, table_dir)).dropna(subset=M.feature_stats_names())
    path = new_run_dir(spark, "model") + "/window_kmeans"
    out = new_run_dir(spark, "window_clusters")
    windows.write.mode("overwrite").parquet(out + "/features")
    features = spark.read.parquet(out + "/features")
    model = model_save_load(kmeans_fit(features, k=2), path)
    return kmeans_score(features, model, ["sys_country", "windowStart"])


def cluster_drift(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per country and UTC day, how its scored windows split over the
    clusters of the country model: windows and share per label, to see
    weather regimes change. The day total is a window over the few
    aggregated (country, day, label) rows."""
    from pyspark.sql import Window

    scored = window_cluster_scoring_batch(spark, table_dir)
    day = F.to_date(F.to_timestamp("windowStart", "yyyy-MM-dd HH:mm:ss"))
    counts = scored.groupBy("sys_country", day.alias("day"), "prediction").agg(F.count(F.lit(1)).alias("windows"))
    total = F.sum("windows").over(Window.partitionBy("sys_country", "day"))
    return counts.select("sys_country", "day", "prediction", "windows", (F.col("windows") / total).alias("share"))
