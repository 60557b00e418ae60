"""From raw documents to packed training sequences, in stages that each read the one before as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsengine.llm import jaccard_join, mixing, packing, pii, toxicity
from obsengine.llm.tables import read_table, stored


def without_near_duplicates(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.keep_one_of_each_group(docs)


#: Name and function of each stage. All but the last return the columns of `documents`.
STAGES = [
    ("toxicity", toxicity.without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("personal_data", pii.redacted),
    ("mixing", mixing.resampled),
    ("packing", packing.packed_stage),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """All stages over the whole `documents` table; returns the packed pieces."""
    docs = read_table(spark, table_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, table_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, table_dir)
