"""Dimension files that choose the polled cities.

The code list and allow-list ship as one-line JSON arrays, the city list as
one multi-line JSON document, and the population list as CSV with a header
whose columns all stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsengine.session import table_path


def scan_json_lookup(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """A JSON array on one line: one row per element, schema inferred."""
    return spark.read.option("encoding", encoding).json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A JSON document spanning lines (the city list)."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv_header(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header; every column is read as text, white space and line breaks included.

    A quote inside a quoted value is doubled, as spreadsheets write it. As
    values may hold line breaks, each file is read by one task.
    """
    return (spark.read.option("header", True).option("inferSchema", False).option("multiLine", True)
            .option("escape", '"').csv(path))


def read_dimension(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """One of the dimension tables of a table folder, stored as Parquet."""
    return spark.read.parquet(table_path(table_dir, name))
