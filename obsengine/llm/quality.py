"""Quality rules whose limits adapt to each language and source.

Fixed base rules drop texts that are too short or repeat themselves. Three
further measures have no good fixed limit; theirs come from quantile sketches
of the texts of the same language and source. Sketches merge, so a small
group uses its language's merged sketch, and a small language everyone's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, small, stored
from obsengine.llm.words import blocks, mix, text_bytes, word_bounds, word_hashes

WINDOW = 8
#: Least number of texts for limits of their own.
LEAST_TEXTS = 200
#: How far beyond the middle half a measure may lie, in widths of that half.
REACH = 4.0
#: Measures per text, and the least width that their middle half counts as.
MEASURES = {"symbols_per_word": 0.05, "characters_per_word": 0.4, "repeated_lines_per_word": 0.005}
COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_BLANK = " \t\n\v\f\r"


def _repeated_lines(text: str | None) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)] if text else []
    return len(lines) - len(set(lines))


def _counts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Words, code points in words, symbols and words in repeated windows of each text."""
    n = len(offsets) - 1
    words, first = word_hashes(data, offsets, lower=False)
    starts, ends, _ = word_bounds(data, offsets)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    per_word = np.append(0, np.cumsum(points[ends] - points[starts]))
    symbols = np.append(0, np.cumsum(_SYMBOLS[data]))
    covered = np.zeros(len(words) + 1, np.int64)
    owner = np.repeat(np.arange(n), np.diff(first))
    if len(words) >= WINDOW:
        last = len(words) - WINDOW + 1
        runs = owner[:last].astype(np.uint64) + np.uint64(1)
        for k in range(WINDOW):
            runs = mix(runs * np.uint64(0x9E3779B97F4A7C15) + words[k:last + k])
        inside = np.flatnonzero(owner[:last] == owner[WINDOW - 1:])
        _, which, times = np.unique(runs[inside], return_inverse=True, return_counts=True)
        again = inside[times[which] > 1]
        np.add.at(covered, again, 1)
        np.add.at(covered, again + WINDOW, -1)
    repeated = np.append(0, np.cumsum(np.cumsum(covered)[:-1] > 0))
    return [np.diff(first), np.diff(per_word[first]), np.diff(symbols[offsets]), np.diff(repeated[first])]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        parts = [_counts(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in blocks(offsets)]
        n_words, chars, symbols, repeated = (np.concatenate([np.zeros(0, np.int64), *p]) for p in (zip(*parts) if parts else [()] * 4))
        lines = np.fromiter(map(_repeated_lines, batch["text"].to_pylist()), np.int64, batch.num_rows)
        kept = [i for i, name in enumerate(batch.schema.names) if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in kept), *(pa.array(c.astype(np.int64)) for c in (n_words, chars, symbols, lines, repeated))],
            [*(batch.schema.names[i] for i in kept), *(c.split()[0] for c in COUNTS.split(", "))])


def _per_word() -> dict[str, Column]:
    """The adaptive measures; null for texts without words."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return dict(zip(MEASURES, (F.col("n_symbols") / words, F.col("word_chars") / words, F.col("n_dup_lines") / words)))


def limits(counts: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure for every (lang, source)."""
    measured = counts.select("lang", "source", *(c.alias(m) for m, c in _per_word().items())).where("characters_per_word is not null")
    own = stored(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES)), "quality-sketches")
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(m).alias(m) for m in MEASURES)]
    levels = [own, own.groupBy("lang").agg(*merged), own.agg(*merged)]
    joined = levels[0].select("lang", "source", F.struct("n", *MEASURES).alias("s0"))
    joined = joined.join(levels[1].select(F.col("lang").alias("l"), F.struct("n", *MEASURES).alias("s1")), F.col("lang").eqNullSafe(F.col("l"))).drop("l")
    joined = joined.join(F.broadcast(levels[2].select(F.struct("n", *MEASURES).alias("s2"))))
    joined = joined.withColumn("s", F.when(F.col("s0.n") >= LEAST_TEXTS, F.col("s0")).when(F.col("s1.n") >= LEAST_TEXTS, F.col("s1")).otherwise(F.col("s2")))
    at = lambda m, rank: F.kll_sketch_get_quantile_double(F.col(f"s.{m}"), F.lit(rank))
    bounds = []
    for m, least in MEASURES.items():
        reach = REACH * F.greatest(at(m, 0.75) - at(m, 0.25), F.lit(least))
        bounds += [(at(m, 0.25) - reach).alias(f"low_{m}"), (at(m, 0.75) + reach).alias(f"high_{m}")]
    return joined.select("lang", "source", *bounds)


def judged(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text, lang, source): its counts, `base_failed` and `kept`.

    A text fails the base rules with fewer than 20 words, or with over 30 % of
    its words in repeated windows of 8 words; null and empty texts fail. Others
    are kept if every measure is within the limits of their language and
    source; nulls there are groups of their own.
    """
    counts = stored(docs.select("doc_id", "text", "lang", "source").mapInArrow(
        _measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang string, source string, {COUNTS}"), "quality-counts")
    bounds = stored(limits(counts), "quality-limits").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    within = F.lit(True)
    for m, value in _per_word().items():
        within &= value.between(F.col(f"low_{m}"), F.col(f"high_{m}"))
    return (counts.join(small(bounds), F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
            .select(*counts.columns, failed.alias("base_failed"), (~failed & F.coalesce(within, F.lit(False))).alias("kept")))


def document_quality(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts and verdict of every row of `documents`."""
    return judged(read_table(spark, table_dir, "documents")).drop("lang", "source")
