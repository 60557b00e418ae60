"""Session settings and the shared work folder.

Every job formats window bounds as UTC text, so sessions built here pin the
session time zone to UTC; `ensure_utc` does the same for a session made
elsewhere.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "obsengine", extra: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect (UTC, AQE on, UI off)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Window bounds and days are defined in UTC; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Use a session setting for what runs inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def shuffles_freed(spark: SparkSession):
    """Delete the shuffle files of each job inside the block when it ends.

    They would otherwise stay until the driver collects its garbage, so the
    files of many steps add up.
    """
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster the setting must name storage that every executor and the
    driver can reach. Only a local-mode session without the setting gets a
    private temporary folder, set as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="obsengine-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/obsengine/{name}/run-{uuid.uuid4().hex[:12]}"


def stream_path(table_dir: str, name: str) -> str:
    """Path of one table for a streaming reader, whether it is a file or a folder of files.

    A streaming source takes a plain path only for a folder; a pattern that
    matches just this name takes both.
    """
    return f"{table_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def table_path(table_dir: str, name: str) -> str:
    """Path of one table, stored as `<table_dir>/<name>.parquet`."""
    return f"{table_dir.rstrip('/')}/{name}.parquet"
