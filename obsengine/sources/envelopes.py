"""Enveloped JSON: each line is {"value": "<row as JSON text>"}.

Baselines, catalogs and rosters are exchanged in this form. A folder may
also hold empty part files, `_SUCCESS` markers and `.crc` checksums, which
are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsengine.functions.columns import NUMBER_TEXT
from obsengine.functions.json import is_json_object
from obsengine.schemas import BASELINE_SCHEMA

ENVELOPE_SCHEMA = T.StructType([T.StructField("value", T.StringType())])


def scan_enveloped_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an enveloped folder back into typed rows.

    Only `*.json` files are read; lines that are not an envelope give no row.
    """
    raw = (spark.read.schema(ENVELOPE_SCHEMA)
           .option("pathGlobFilter", "*.json")
           .option("mode", "PERMISSIVE")
           .json(path))
    return (raw.where(F.col("value").isNotNull())
               .select(F.from_json("value", schema).alias("r"))
               .select("r.*"))


def scan_baseline(spark: SparkSession, path: str) -> DataFrame:
    """Read a per-country baseline; its range may be named `diff` or `(max - min)`."""
    older = T.StructField("(max - min)", T.FloatType())
    rows = scan_enveloped_json(spark, path, T.StructType([*BASELINE_SCHEMA.fields, older]))
    return rows.withColumn("diff", F.coalesce("diff", F.col(f"`{older.name}`"))).select(*BASELINE_SCHEMA.names)


def envelope_values(lines: DataFrame, file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """The text inside each envelope line, as column `value` beside the other columns.

    Keeps lines of files named `*.json` only, and skips empty lines and lines
    that are not an envelope.
    """
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    return (lines
            .where(F.col(file_col).endswith(".json"))
            .where(line.isNotNull() & (F.trim(line) != ""))
            .where(is_json_object(line))
            .select(*keep, F.from_json(line, ENVELOPE_SCHEMA).getField("value").alias("value"))
            .where(F.col("value").isNotNull()))


def envelope_payloads(lines: DataFrame, schema: T.StructType,
                      file_col: str = "file_name", line_col: str = "line") -> DataFrame:
    """Envelope lines listed with their file name, their payload expanded with `schema`.

    The file name and line number columns are kept for tracing.
    """
    keep = [c for c in lines.columns if c != line_col]
    return (envelope_values(lines, file_col, line_col)
            .select(*keep, F.from_json("value", schema).alias("__r"))
            .select(*keep, "__r.*"))


def baseline_payloads(lines: DataFrame) -> DataFrame:
    """Per-country baseline rows from the lines of a baseline folder (file_name, line).

    Numbers may be held as text, and the range may be named `diff` or
    `(max - min)`; what is missing or no number is null. Values that are cut
    off or name no country give no row. Repeated rows stay.
    """
    older = "(max - min)"
    fields = [*BASELINE_SCHEMA.names, older]
    text = T.StructType([T.StructField(name, T.StringType()) for name in fields])
    rows = (envelope_values(lines).where(is_json_object("value")).select(F.from_json("value", text).alias("r")).select("r.*")
            .where(F.col("sys_country").isNotNull())
            .withColumn("diff", F.coalesce("diff", F.col(f"`{older}`"))))
    number = lambda f: F.when(F.col(f.name).rlike(NUMBER_TEXT), F.trim(f.name).try_cast(f.dataType)).alias(f.name)
    return rows.select("sys_country", *[number(f) for f in BASELINE_SCHEMA.fields if f.name != "sys_country"])
