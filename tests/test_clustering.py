"""K-means on well-separated made-up groups, where membership is known,
and validity of the country model on the sf0.01 tables."""

import numpy as np

from obsengine.operators.clustering import kmeans_fit, kmeans_score, model_save_load, ordered_centers
from obsengine.plans import models

COLS = ["avg", "max", "min", "pressure", "humidity", "clouds"]


def _groups(spark):
    rows = []
    for i in range(10):
        rows.append((f"hot{i}", 30.0 + i * 0.1, 35.0, 25.0, 1010.0, 40.0, 10.0))
        rows.append((f"cold{i}", -5.0 - i * 0.1, 0.0, -10.0, 1020.0, 80.0, 90.0))
    rows.append(("gap", None, 1.0, 1.0, 1.0, 1.0, 1.0))
    return spark.createDataFrame(rows, "key string, " + ", ".join(f"{c} double" for c in COLS))


def test_known_groups_get_labels_ordered_by_first_coordinate(spark, scratch):
    df = _groups(spark)
    model = model_save_load(kmeans_fit(df, k=2), f"{scratch}/m")
    labels = {r.key: r.prediction for r in kmeans_score(df, model, ["key"]).collect()}
    assert "gap" not in labels
    assert {labels[f"cold{i}"] for i in range(10)} == {0}
    assert {labels[f"hot{i}"] for i in range(10)} == {1}
    centers = ordered_centers(model)
    assert centers[0][0] < centers[1][0]


def _check_valid(features, labels, k):
    x = np.array(features, dtype=float)
    y = np.array(labels)
    assert set(y) == set(range(k))
    centers = np.array([x[y == j].mean(axis=0) for j in range(k)])
    assert all(centers[j][0] < centers[j + 1][0] for j in range(k - 1))
    d = ((x[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(y)), y]
    assert np.all(own <= d.min(axis=1) * (1 + 1e-6) + 1e-9)


def test_country_model_is_a_valid_clustering(spark, tables):
    labels = {r.sys_country: r.prediction for r in models.model_training(spark, tables).collect()}
    from obsengine.plans.history import country_features
    feats = {r.sys_country: [r[c] for c in COLS] for r in country_features(spark, tables).collect()
             if all(r[c] is not None for c in COLS)}
    assert set(labels) == set(feats)
    keys = sorted(feats)
    _check_valid([feats[k] for k in keys], [labels[k] for k in keys], 2)


def test_sweep_labels_are_valid_for_every_k(spark, tables):
    out = models.kmeans_k_sweep(spark, tables, 2, 4).collect()
    from obsengine.plans.history import country_features
    feats = {r.sys_country: [r[c] for c in COLS] for r in country_features(spark, tables).collect()
             if all(r[c] is not None for c in COLS)}
    for k in (2, 3, 4):
        rows = [r for r in out if r.k == k]
        keys = sorted(r.sys_country for r in rows)
        labels = {r.sys_country: r.prediction for r in rows}
        _check_valid([feats[c] for c in keys], [labels[c] for c in keys], k)
        x = np.array([feats[c] for c in keys])
        y = np.array([labels[c] for c in keys])
        cost = sum(((x[y == j] - x[y == j].mean(axis=0)) ** 2).sum() for j in range(k))
        assert abs(rows[0].cost - cost) <= 1e-6 * max(1.0, cost)


def test_cluster_drift_shares_sum_to_one_per_country_and_day(spark, tables):
    from pyspark.sql import functions as F
    drift = models.cluster_drift(spark, tables)
    sums = drift.groupBy("sys_country", "day").agg(F.sum("share").alias("s"), F.sum("windows").alias("w"))
    assert sums.where(F.abs(F.col("s") - 1.0) > 1e-9).count() == 0
    scored = models.window_cluster_scoring_batch(spark, tables)
    assert sums.agg(F.sum("w")).first()[0] == scored.count()
