"""Mix sources to target weights by Poisson replication.

A source's mean repetition is its target share over its own share. Each
document draws its number of copies from a Poisson distribution with that
mean, by inverting the distribution at a number hashed from the seed and the
document; no state is kept, so a task that runs again draws the same copies.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, small, stored

SEED = 17
#: Sources weigh as their size to this power, unless weights are given: 1 keeps the mix, 0 evens it out.
TEMPERATURE = 0.5

#: Largest mean that is drawn at once; the smallest terms of larger ones are too small for a double.
LARGEST_MEAN = 500


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) hashed from a seed and columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(1 << 53)


def poisson(u: Column, mean: Column) -> Column:
    """Inverse of the Poisson distribution at `u`, for a mean of up to `LARGEST_MEAN`.

    Adds up terms until their sum passes `u`; steps end 12 standard deviations
    above the mean, beyond any number that 53 bits can ask for.
    """
    steps = F.sequence(F.lit(1), F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int"))
    first = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("sum"), F.lit(0).alias("n"))

    def step(s: Column, k: Column) -> Column:
        term = s["term"] * mean / k
        return F.struct(term.alias("term"), (s["sum"] + term).alias("sum"), (s["n"] + (u >= s["sum"]).cast("int")).alias("n"))

    return F.aggregate(steps, first, step, lambda s: s["n"])


def draw(seed: int, row: Column, mean: Column) -> Column:
    """A Poisson number for a row's hash. A large mean is split evenly over several draws, whose sum has the same distribution."""
    times = F.greatest(F.ceil(mean / LARGEST_MEAN).cast("int"), F.lit(1))
    return F.aggregate(F.sequence(F.lit(1), times), F.lit(0), lambda n, i: n + poisson(uniform(seed, row, i), mean / times))


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """Mean copies (source, rate) that turn the mix of `docs` into the target, for as many rows as `docs` has.

    Sources that `weights` doesn't name get rate 0; a null source is a source of its own.
    """
    counts = docs.groupBy("source").count()
    if weights is None:
        goal = F.pow(F.col("count"), TEMPERATURE)
    else:
        named = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair)) if weights else F.lit(None).cast("map<string,double>")
        goal = F.coalesce(F.try_element_at(named, F.coalesce("source", F.lit(""))).cast("double"), F.lit(0.0))
    counts = stored(counts.withColumn("goal", goal), "mixing-sources")
    total = counts.agg(F.sum("count"), F.sum("goal")).first()
    if not total[1]:
        return counts.select("source", F.lit(0.0).alias("rate"))
    return counts.select("source", (F.col("goal") * (total[0] / total[1]) / F.col("count")).alias("rate"))


def mixed(docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = SEED) -> DataFrame:
    """Copies of the rows of `docs` in a global random order, with `copy` (from 0) and `place` (the order) added.

    Rows that repeat a doc_id draw alike if their texts are equal. Null texts
    are texts. Columns named `copy` or `place` are replaced.
    """
    docs = docs.drop("copy", "place")
    rates = repetition_rates(docs, weights).select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    rated = docs.join(small(rates), F.col("source").eqNullSafe(F.col("_source")))
    copies = F.when(F.col("_rate") <= LARGEST_MEAN, poisson(uniform(seed, F.col("doc_id"), F.col("text")), F.col("_rate"))).otherwise(
        draw(seed, F.xxhash64("doc_id", "text"), F.col("_rate")))
    rows = (rated.withColumn("_copies", copies).where("_copies > 0")
            .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
            .withColumn("place", uniform(seed + 1, F.col("doc_id"), F.col("text"), F.col("copy"))))
    # Places are uniform, so equal ranges of them are equal shares of the rows.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartitionById(parts, F.floor(F.col("place") * parts).cast("int"))
            .sortWithinPartitions("place").select(*docs.columns, "copy", "place"))


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole `documents` table, its sources evened out, in a global random order."""
    return mixed(read_table(spark, table_dir, "documents"))


def resampled(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Copies of the rows of `docs` by its sources' rates, with the columns of `docs`."""
    return mixed(docs).select(*docs.columns)
