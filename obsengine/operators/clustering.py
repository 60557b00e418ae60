"""K-means over the six weather features, with Spark ML.

The fitted model is a PipelineModel of three stages: the feature assembler
(rows with a null feature are skipped), k-means, and a relabelling step that
numbers clusters by the ascending first coordinate of their centroids, so a
label means the same thing across refits and partitionings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsengine.schemas import FEATURE_COLUMNS

FEATURES = "features"
RAW_CLUSTER = "cluster"
LABEL = "prediction"


def assemble_features(columns: list[str] | None = None, output: str = FEATURES) -> VectorAssembler:
    """Pack the feature columns, in order and unscaled, into one vector."""
    return VectorAssembler(inputCols=list(columns or FEATURE_COLUMNS), outputCol=output,
                           handleInvalid="skip")


def _relabel_stage(centers) -> SQLTransformer:
    order = sorted(range(len(centers)), key=lambda i: (float(centers[i][0]), i))
    label_of = [0] * len(centers)
    for new, old in enumerate(order):
        label_of[old] = new
    labels = ", ".join(str(x) for x in label_of)
    return SQLTransformer(statement=(
        f"SELECT *, CAST(element_at(array({labels}), {RAW_CLUSTER} + 1) AS INT) AS {LABEL} FROM __THIS__"))


def kmeans_fit(features: DataFrame, k: int = 2, seed: int = 1, max_iter: int = 20, tol: float = 1e-4,
               columns: list[str] | None = None) -> PipelineModel:
    """Fit k-means (Euclidean, k-means|| initialisation) on the feature columns."""
    fitted = Pipeline(stages=[
        assemble_features(columns),
        KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol=FEATURES,
               predictionCol=RAW_CLUSTER, distanceMeasure="euclidean"),
    ]).fit(features)
    centers = fitted.stages[1].clusterCenters()
    return PipelineModel(stages=[*fitted.stages, _relabel_stage(centers)])


def ordered_centers(model: PipelineModel) -> list[list[float]]:
    """Centroids in label order."""
    centers = [list(map(float, c)) for c in model.stages[1].clusterCenters()]
    return sorted(centers, key=lambda c: c[0])


def clustering_cost(labelled: DataFrame, columns: list[str] | None = None) -> float:
    """Sum of squared distances of labelled rows to the mean of their cluster."""
    names = columns or FEATURE_COLUMNS
    spread = sum(F.var_pop(F.col(c).cast("double")) for c in names) * F.count(F.lit(1))
    return float(labelled.groupBy(LABEL).agg(spread.alias("cost")).agg(F.sum("cost")).first()[0] or 0.0)


def model_save_load(model: PipelineModel, path: str) -> PipelineModel:
    """Overwrite the saved model at `path` and load it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def kmeans_score(rows: DataFrame, model: PipelineModel, keep: list[str]) -> DataFrame:
    """Label each row with its nearest centroid; rows with a null feature drop out."""
    return model.transform(rows).select(*keep, LABEL)


def kmeans_score_all(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """All rows and columns with the label of the nearest centroid, null where a feature is missing.

    The model leaves out rows that it can't label, so they are added back
    as they are. `rows` is read twice and should be stored.
    """
    lacks = F.lit(False)
    for c in FEATURE_COLUMNS:
        lacks = lacks | F.col(c).isNull() | F.isnan(c)
    return kmeans_score(rows, model, rows.columns).unionByName(rows.where(lacks).withColumn(LABEL, F.lit(None).cast("int")))
