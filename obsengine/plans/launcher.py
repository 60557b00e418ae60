"""One launcher for the three analysis modes, run in this order:

  off       batch baseline of the observation history
  training  the k-means model over per-country features
  on        the streaming job over a folder where observation files land

All paths derive from one base folder:
  <base>/baseline   enveloped JSON baseline (written by off, read by on)
  <base>/model      saved PipelineModel (written by training, read by on)
  <base>/online     the streaming outputs
  <base>/checkpoints/<query>  stable checkpoints, so `on` resumes on restart
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.plans.history import build_baseline
from obsengine.plans.models import train_country_model
from obsengine.session import build_session, ensure_utc, new_run_dir
from obsengine.sources.dimensions import read_dimension
from obsengine.sources.envelopes import scan_baseline
from obsengine.sources.observations import read_observations, scan_observations, stream_observation_table, stream_observations
from obsengine.streaming import analysis as A

MODES = ("off", "training", "on")


@dataclass(frozen=True)
class JobPaths:
    base: str

    @property
    def baseline(self) -> str:
        return f"{self.base}/baseline"

    @property
    def model(self) -> str:
        return f"{self.base}/model"

    @property
    def online(self) -> str:
        return f"{self.base}/online"


def launch(spark: SparkSession, mode: str, base: str, history: DataFrame, source_factory,
           allowed: DataFrame, available_now: bool = True) -> DataFrame:
    """Run one mode; returns a small report of what it wrote.

    `history` is the batch observation history (for off and training);
    `source_factory()` returns a fresh streaming DataFrame (for on).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    ensure_utc(spark)
    paths = JobPaths(base.rstrip("/"))
    if mode == "off":
        baseline = build_baseline(spark, history, paths.baseline)
        return baseline.agg(F.count(F.lit(1)).alias("rows")) \
                       .select(F.lit("off").alias("mode"), F.lit("baseline").alias("output"), "rows")
    if mode == "training":
        model = train_country_model(spark, history, paths.model)
        k = len(model.stages[1].clusterCenters())
        return spark.range(1).select(F.lit("training").alias("mode"), F.lit("model").alias("output"),
                                     F.lit(k).cast("long").alias("rows"))
    baseline = scan_baseline(spark, paths.baseline)
    A.start_online_analysis(spark, source_factory, baseline, paths.model, allowed, paths.online,
                            paths.base, available_now)
    return A.online_outputs(spark, paths.online).select(F.lit("on").alias("mode"), "output", "rows")


def analysis_entry_modes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run off, training and on in order over a table folder's observations."""
    base = new_run_dir(spark, "analysis")
    history = read_observations(spark, table_dir)
    allowed = read_dimension(spark, table_dir, "region_countries")

    def source():
        return stream_observation_table(spark, table_dir)

    reports = [launch(spark, mode, base, history, source, allowed) for mode in MODES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def main(argv: list[str] | None = None) -> None:
    """Command line: <mode> <observations folder> <base folder> [<allow-list table>] [--format json|parquet].

    In `on` mode the observations folder is streamed, otherwise it is read
    as a whole. A path that ends in .json is taken as JSON unless told otherwise.
    """
    parser = argparse.ArgumentParser(prog="python -m obsengine", description="Run one analysis mode over a folder of observations.")
    parser.add_argument("mode", choices=MODES)
    parser.add_argument("observations", help="folder of observation files")
    parser.add_argument("base", help="folder for the baseline, the model, the outputs and the checkpoints")
    parser.add_argument("allowed", nargs="?", help="Parquet table of the country codes that get files of their own")
    parser.add_argument("--format", choices=("json", "parquet"), help="format of the observation files")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session()
    fmt = args.format or ("json" if args.observations.endswith(".json") else "parquet")
    history = scan_observations(spark, args.observations, fmt)
    allowed = spark.read.parquet(args.allowed) if args.allowed else None
    report = launch(spark, args.mode, args.base, history,
                    lambda: stream_observations(spark, args.observations, fmt, 1), allowed)
    report.show(truncate=False)
