"""What a chain of filters removes, in every order of the filters.

With five filters there are 32 sets of them. A text survives a set if it fails
none of its filters, so its fate is one 32-bit word with a bit per set. Adding
up these words bit by bit gives the number of survivors of every set, and
from these follow all orders at once: a filter removes what survives the ones
before it less what survives with it.

The words are added in Spark tasks by carry-save adders, which turn three
words into a sum and a carry without looking at single bits. Tasks emit a row
of 32 counts per part and label, whatever the number of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, stored
from obsengine.llm.words import blocks, text_bytes, word_hashes

#: The filters, and what makes a text fail.
FILTERS = {
    "A": "fewer than 100 words",
    "B": "fewer than 80 % of its words are different",
    "C": "over 10 % of its characters are capitals A-Z",
    "D": "one of the characters #$%&*|",
    "E": "the text of a smaller id",
}
SETS = 1 << len(FILTERS)
#: Rows counted together: all texts, those labelled good, those labelled toxic.
LABELS = ["every", "good", "toxic"]

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[*b"#$%&*|"]] = True
#: For each set of failed filters the word of sets that a text survives.
_SURVIVES = np.array([sum(1 << s for s in range(SETS) if not s & failed) for failed in range(SETS)], np.uint32)


def _failed(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Failed filters of each text as bits, A lowest; E is left open."""
    sums = lambda flags: np.diff(np.append(0, np.cumsum(flags))[offsets])
    words, first = word_hashes(data, offsets, lower=False)
    n = np.diff(first)
    owner = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((words, owner))
    words, owner = words[order], owner[order]
    new = np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)]
    different = np.bincount(owner[new], minlength=len(n))
    capitals, length = sums((data >= 65) & (data <= 90)), sums(data >> 6 != 2)
    return (n < 100) + 2 * (100 * different < 80 * n) + 4 * (100 * capitals > 10 * length) + 8 * (sums(_SYMBOL[data]) > 0)


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Failed filters of each row, and a 128-bit hash of its text."""
    for batch in batches:
        data, offsets = text_bytes(batch["text"])
        failed = [_failed(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]) for i, j in blocks(offsets)]
        view = memoryview(np.ascontiguousarray(data))
        copy = [blake2b(view[a:b], digest_size=16).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["part"], pa.array(np.concatenate([np.zeros(0, int), *failed]).astype(np.int32)), pa.array(copy, pa.binary())],
            ["doc_id", "part", "failed", "copy"])


def bit_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set, lowest bit first."""
    counts, worth = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += worth * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, worth = np.concatenate([words[:0], *carries]), 2 * worth
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every set of filters among a task's rows, per part and label."""
    held: dict[str, list[np.ndarray]] = {}
    counts: dict[str, np.ndarray] = {}

    def add_up(part: str) -> None:
        failed, good, toxic = np.concatenate(held.pop(part), axis=1)
        words = _SURVIVES[failed]
        counts[part] = counts.get(part, 0) + np.stack([bit_counts(words), bit_counts(words[good == 1]), bit_counts(words[toxic == 1])])

    for batch in batches:
        parts = batch["part"].dictionary_encode()
        rows = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("failed", "good", "toxic")])
        place = parts.indices.to_numpy()
        for i, part in enumerate(parts.dictionary.to_pylist()):
            held.setdefault(part, []).append(rows[:, place == i])
            if sum(r.shape[1] for r in held[part]) >= 1 << 16:
                add_up(part)
    for part in list(held):
        add_up(part)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), *(pa.array([c[k].tolist() for c in counts.values()], pa.list_(pa.int64())) for k in range(3))], ["part", *LABELS])


def survivors(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per part, how many texts survive each of the 32 sets of filters: arrays `every`, `good` and `toxic`.

    `docs` has doc_id, text and part, `labels` doc_id, quality and toxic (a
    document with several labels counts if any says 1). Null texts are empty.
    Rows without an id are no copies and have none; rows of one id with one
    text are not copies of each other. Place s of an array holds the set
    whose filters are the bits of s.
    """
    checked = stored(docs.select("doc_id", "text", "part").mapInArrow(_checked, "doc_id long, part string, failed int, copy binary"), "failed-filters")
    # One id per text: copies meet in every task first, and the ids found are joined back by id, so no text draws all its copies together.
    first = (checked.where("doc_id is not null").groupBy("copy").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "copy", F.lit(True).alias("first")))
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    rows = checked.join(first, ["doc_id", "copy"], "left").join(known, "doc_id", "left").select(
        "part", (F.col("failed") + F.when(copied, 1 << 4).otherwise(0)).alias("failed"), *(F.coalesce(c, F.lit(0)).alias(c) for c in LABELS[1:]))
    found = rows.mapInArrow(_survivors, "part string, every array<long>, good array<long>, toxic array<long>")
    total = lambda label: F.array(*(F.sum(F.col(label)[s]) for s in range(SETS))).alias(label)
    return found.groupBy("part").agg(*map(total, LABELS))


def _steps() -> list[Column]:
    """Every step of every order: the filter, and the sets of filters before and after it."""
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order):
            name = "".join([*FILTERS][i] for i in order)
            out.append(F.struct(F.lit(name).alias("filter_order"), F.lit(step + 1).alias("step"), F.lit(f).alias("f"),
                                F.lit(before).alias("before"), F.lit(before | 1 << f).alias("after")))
            before |= 1 << f
    return out


def orders(found: DataFrame) -> DataFrame:
    """Counts of every step of all 120 orders, per part, from the survivors of each set."""
    n, last = F.col("every"), len(FILTERS) - 1

    def over_all_orders(f: int) -> Column:
        """What filter `f` removes, summed over the orders: each set before it occurs in as many as its filters and the others can be arranged."""
        sets = [s for s in range(SETS) if not s >> f & 1]
        return sum((factorial(s.bit_count()) * factorial(last - s.bit_count()) * (n[s] - n[s | 1 << f]) for s in sets), F.lit(0))

    alone = F.array(*(n[SETS - 1 - (1 << f)] - n[SETS - 1] for f in range(len(FILTERS))))
    fails = F.array(*(n[0] - n[1 << f] for f in range(len(FILTERS))))
    rows = found.select("part", *LABELS, alone.alias("alone"), fails.alias("fails"), F.array(*map(over_all_orders, range(len(FILTERS)))).alias("share"),
                        F.explode(F.array(*_steps())).alias("s"))
    lost = lambda label: F.get(label, F.col("s.before")) - F.get(label, F.col("s.after"))
    return rows.select(
        "part", "s.filter_order", "s.step", F.get("every", F.col("s.after")).alias("kept"), lost("every").alias("removed"),
        (F.get("fails", F.col("s.f")) - lost("every")).alias("redundant"), F.get("alone", F.col("s.f")).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("share", F.col("s.f")).alias("shapley"))


def document_filter_orders(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each filter removes from `documents`, by language, in every order of the filters."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("part"))
    return orders(survivors(docs, read_table(spark, table_dir, "labels")))


#: The same counts by applying the filters one after the other.
FILTER_ORDERS_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words, min(doc_id) OVER (PARTITION BY text) AS first FROM t),
f AS (
  SELECT w.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         {'A': len(words) < 100, 'B': 100 * len(list_distinct(words)) < 80 * len(words),
          'C': 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text),
          'D': regexp_matches(text, '[#$%&*|]'), 'E': coalesce(w.doc_id > first, false)} AS fails
  FROM w LEFT JOIN labels l ON l.doc_id = w.doc_id),
masks AS (
  SELECT part, good, toxic, [fails.A, fails.B, fails.C, fails.D, fails.E] AS fails, count(*) AS n FROM f GROUP BY ALL),
letters AS (SELECT unnest(range(1, 6)) AS i),
o AS (
  SELECT [a.i, b.i, c.i, d.i, e.i] AS seq FROM letters a, letters b, letters c, letters d, letters e
  WHERE len(list_distinct([a.i, b.i, c.i, d.i, e.i])) = 5),
s AS (
  SELECT part, array_to_string([substr('ABCDE', x, 1) for x in seq], '') AS filter_order, i AS step, seq[i] AS f, good, toxic, n,
         fails[seq[i]] AS hit, len([x for x in seq[1:i - 1] if fails[x]]) AS earlier, len([x for x in fails if x]) AS all_fails
  FROM masks, o, letters),
r AS (
  SELECT part, filter_order, step, f, coalesce(sum(n) FILTER (NOT hit AND earlier = 0), 0) AS kept,
         coalesce(sum(n) FILTER (hit AND earlier = 0), 0) AS removed, coalesce(sum(n) FILTER (hit AND earlier > 0), 0) AS redundant,
         coalesce(sum(n) FILTER (hit AND all_fails = 1), 0) AS unique_fails,
         coalesce(sum(n) FILTER (hit AND earlier = 0 AND good), 0) AS good_lost,
         coalesce(sum(n) FILTER (hit AND earlier = 0 AND toxic), 0) AS toxic_lost
  FROM s GROUP BY ALL)
SELECT * EXCLUDE (f), sum(removed) OVER (PARTITION BY part, f) AS shapley FROM r
"""
