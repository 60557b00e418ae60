"""The full online job from one observation source: flat rows, window
metrics, per-country folders, baseline deltas and cluster predictions.

Two queries instead of one per output: a stateless one for flat rows, and
one stateful aggregation of the six window features, whose rows hold every
window metric too. Each micro-batch of closed windows is fanned out to the
four windowed outputs in `foreachBatch`. That sink may replay a batch after
a failure, so every output is written to a `batch_id=N` partition with
dynamic overwrite: a replay replaces the batch instead of adding to it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.functions.columns import value_range
from obsengine.operators import metrics as M
from obsengine.streaming import online as O
from obsengine.streaming.runner import NULL_TEXT, ROWS_PER_FILE, checkpoint_path

FEATURE_WINDOWS = "feature_windows"


def _write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str]) -> None:
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, "batch_id")
       .option("header", False).option("maxRecordsPerFile", ROWS_PER_FILE).option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False).option("nullValue", NULL_TEXT)
       .csv(path))


def fan_out(baseline: DataFrame, model: PipelineModel, allowed: DataFrame | None, out: str):
    """The per-batch writer of the windowed outputs."""
    allowed_keys = None if allowed is None else allowed.select(F.col("code").alias("sys_country")).distinct()

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            metrics = batch.select("sys_country", F.col("avg").alias("on_avg"), F.col("max").alias("on_max"),
                                   F.col("min").alias("on_min"), value_range("max", "min").alias("on_diff"),
                                   "windowStart", "windowEnd")
            _write_batch(metrics, f"{out}/{O.WINDOW_METRICS}", batch_id, [])
            by_country = metrics if allowed_keys is None else metrics.join(allowed_keys, "sys_country", "left_semi")
            _write_batch(by_country, f"{out}/{O.COUNTRY_METRICS}", batch_id, ["sys_country"])
            deltas = M.baseline_deltas(M.join_baseline(metrics, baseline))
            _write_batch(deltas, f"{out}/{O.BASELINE_DELTAS}", batch_id, [])
            labels = model.transform(batch).select("sys_country", "prediction", "windowStart", "windowEnd")
            _write_batch(labels, f"{out}/{O.CLUSTER_PREDICTIONS}", batch_id, [])
        finally:
            batch.unpersist()

    return write


def start_online_analysis(spark: SparkSession, source_factory, baseline: DataFrame, model_path: str,
                          allowed: DataFrame | None, out: str, root: str, available_now: bool = True):
    """Start both queries; returns them (already finished with `available_now`).

    `source_factory()` returns a fresh streaming DataFrame of observations;
    each query reads the source on its own.
    """
    model = PipelineModel.load(model_path)
    flat = O.csv_writer(O.flat_rows_stream(source_factory()), f"{out}/{O.FLAT_ROWS}", root, O.FLAT_ROWS)
    windows = (O.window_features_stream(source_factory())
               .writeStream.queryName(FEATURE_WINDOWS).outputMode("append")
               .option("checkpointLocation", checkpoint_path(root, FEATURE_WINDOWS))
               .foreachBatch(fan_out(baseline, model, allowed, out)))
    if available_now:
        flat = flat.trigger(availableNow=True)
        windows = windows.trigger(availableNow=True)
    queries = [flat.start(), windows.start()]
    if available_now:
        for q in queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()
    return queries


def online_outputs(spark: SparkSession, out: str) -> DataFrame:
    """Rows written per output of the online job."""
    from obsengine.schemas import (FLAT_SCHEMA, PREDICTIONS_SCHEMA, WINDOW_DELTAS_SCHEMA,
                                   WINDOW_METRICS_SCHEMA)
    counts = []
    for name, schema in [(O.FLAT_ROWS, FLAT_SCHEMA), (O.WINDOW_METRICS, WINDOW_METRICS_SCHEMA),
                         (O.COUNTRY_METRICS, WINDOW_METRICS_SCHEMA),
                         (O.BASELINE_DELTAS, WINDOW_DELTAS_SCHEMA),
                         (O.CLUSTER_PREDICTIONS, PREDICTIONS_SCHEMA)]:
        parts = ("sys_country",) if name == O.COUNTRY_METRICS else ()
        df = O.read_csv_output(spark, f"{out}/{name}", schema, parts)
        counts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
