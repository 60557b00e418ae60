"""Log probabilities of texts by partial matching over bytes, beside a word model.

The byte model counts which byte follows each context of up to five bytes.
A context gives the bytes it has seen their share, and an escape to the next
shorter context, which is asked only for bytes not seen (symbol exclusion).
Tasks ask for the distinct runs of six bytes in a batch of texts. All that
decides about a run is counted where the three bytes before its last are
dealt to, so the counts stay spread out however many there are.

The word model needs the corpus-wide count of every word of every text. Tasks
ask for the counts of the distinct words of a batch at once and get them back
by a join, so neither the vocabulary nor the texts pass through one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, stored
from obsengine.llm.words import BLOCK_BYTES, blocks, text_bytes, tidy, word_hashes

#: A byte that UTF-8 never uses stands before and after every text.
EDGE = 0xFF
#: Bytes of the longest contexts.
ORDER = 5
#: Bytes of text whose runs are counted, and asked for, together.
BATCH = 8 << 20
#: Bytes of text for each part that runs are dealt out in, and the least number of parts.
PART_TEXT, LEAST_PARTS = 8 << 20, 128
TRAINING = "not coalesce(crc32(cast(cast(doc_id as string) as binary)) % 7 = 2, false)"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _runs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Every byte and the end of each text, as a number made of it and the five bytes before it."""
    n = len(offsets) - 1
    s = np.full(len(data) + ORDER * (n + 1), EDGE, np.uint8)
    s[np.arange(len(data)) + np.repeat(ORDER * np.arange(1, n + 1), np.diff(offsets))] = _LOWER[data]
    run = np.zeros(len(s) - ORDER, np.int64)
    for k in range(ORDER + 1):
        run <<= 8
        run |= s[k:len(s) - ORDER + k]
    # Of the edges between texts only the first is a symbol.
    return run[np.arange(len(data) + n) + np.repeat((ORDER - 1) * np.arange(n), np.diff(offsets) + 1)]


def _begins(ordered: np.ndarray) -> np.ndarray:
    """Whether each of some ordered values is the first of its kind."""
    return np.append(np.ones(min(len(ordered), 1), bool), ordered[1:] != ordered[:-1])


def _add_up(runs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs in order and how often each was seen."""
    order = np.argsort(runs)
    runs = runs[order]
    first = np.flatnonzero(_begins(runs))
    return runs[first], np.add.reduceat(times[order], first)


def _distinct(data: np.ndarray, offsets: np.ndarray, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of some texts in order, and how often each stands in those that are not held out."""
    runs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for a, b in blocks(offsets, 2 * BLOCK_BYTES):
        part = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
        # The lowest bit tells whether a run is held out.
        own, n = np.unique(_runs(*part) * 2 + np.repeat(held[a:b], np.diff(part[1]) + 1), return_counts=True)
        runs, times = _add_up(np.append(runs, own >> 1), np.append(times, n * (1 - (own & 1))))
    return runs, times


def _order_of_parts(runs: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs' order by part, then run, and where each further part begins. The three bytes before the last decide."""
    part = ((runs >> 8 & 0xFFFFFF) * 2654435761 >> 16) % parts
    return np.argsort(part, kind="stable"), np.cumsum(np.bincount(part, minlength=parts))[:-1]


def _packed(values: np.ndarray) -> bytes:
    """Numbers with their first bytes together, then their second and so on, which compresses far better."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _packed_runs(runs: np.ndarray) -> bytes:
    """Runs in order as the distances between them."""
    return _packed(np.diff(runs, prepend=0))


def _unpacked_runs(packed: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(packed, np.int64))


def probabilities(runs: np.ndarray, times: np.ndarray, p: np.ndarray, orders: range) -> np.ndarray:
    """Probability of each run's last byte after its others, by contexts of the given lengths.

    `p` is what shorter contexts say. `runs` are distinct, in order, and hold
    all that were seen after their contexts.
    """
    for order in orders:
        last = (1 << 8 * (order + 1)) - 1
        if len(runs) and runs[-1] > last:
            ends, one, at = np.unique(runs & last, return_index=True, return_inverse=True)
            n, below = np.bincount(at, times, len(ends)), p[one]
        else:
            ends, at, n, below = runs, slice(None), times, p
        context = np.cumsum(_begins(ends >> 8)) - 1
        seen = n > 0
        total, kinds = np.bincount(context, n), np.bincount(context, seen)
        left = np.maximum(1 - np.bincount(context, below * seen), 1e-12)
        # A context that has seen every byte has nothing to escape to.
        escape = np.where(kinds < 256, kinds, 0)
        known = (n + np.where(seen, 0, (escape / left)[context] * below)) / np.maximum(total + escape, 1)[context]
        p = np.where(total[context] > 0, known, below)[at]
    return p


def _distinct_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word hashes of some texts in order, the place of each word among them, and the number of words of each text."""
    found = [word_hashes(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a], lower=True) for a, b in blocks(offsets)]
    distinct, index = np.unique(np.concatenate([words for words, _ in found]), return_inverse=True)
    return distinct, index, np.concatenate([np.diff(first) for _, first in found])


def _byte_scores(data: np.ndarray, offsets: np.ndarray, parts: int, logs: np.ndarray) -> np.ndarray:
    """log10 probability of each text, its end included, from those of all distinct runs in the order of `_order_of_parts`."""
    found = []
    for i, j in blocks(offsets):
        at = offsets[i:j + 1] - offsets[i]
        own, place = np.unique(_runs(data[offsets[i]:offsets[j]], at), return_inverse=True)
        found.append((at, own, place.astype(np.int32)))
    runs = np.sort(np.concatenate([own for _, own, _ in found]))
    runs = runs[_begins(runs)]
    in_order = np.empty(len(runs), np.float32)
    in_order[_order_of_parts(runs, parts)[0]] = logs
    return np.concatenate([np.diff(np.append(0, np.cumsum(in_order[np.searchsorted(runs, own)][place], dtype=np.float64))[at + np.arange(len(at))])
                           for at, own, place in found])


BATCHES = "batch long, doc_id array<long>, held_out array<boolean>, text binary, offsets array<long>, runs array<binary>, times array<binary>, ends array<int>, ends_times array<int>, hashes array<long>, counts array<int>"


def scored(docs: DataFrame, training: str) -> DataFrame:
    """Scores of every row of `docs` (doc_id, text), learnt from the rows that meet the condition `training`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score. Tokens are words with ASCII letters in lower case, and one end.
    Null texts are empty: their only token is the end. Without training rows
    all words are unknown.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", (~F.expr(training)).alias("held_out"))

    # More text is dealt out in more parts, so each keeps its size.
    parts = max(LEAST_PARTS, (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_TEXT)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = 0
        for batch in batches:
            data, offsets = text_bytes(batch["text"])
            held, ids = batch["held_out"].to_numpy(zero_copy_only=False), batch["doc_id"]
            for i, j in blocks(offsets, BATCH):
                text, at = data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
                distinct, index, sizes = _distinct_words(text, at)
                counts = np.bincount(index[np.repeat(~held[i:j], sizes)], minlength=len(distinct))
                runs, times = _distinct(text, at, held[i:j])
                order, cuts = _order_of_parts(runs, parts)
                ends, ends_times = _add_up(runs & 0xFFFFFF, times)
                yield pa.RecordBatch.from_pylist([{
                    "batch": (int(batch["task"][0].as_py()) << 32) + number, "doc_id": ids.slice(i, j - i).to_pylist(),
                    "held_out": held[i:j].tolist(), "text": pa.compress(text, "zstd", asbytes=True), "offsets": at,
                    "runs": [_packed_runs(x) for x in np.split(runs[order], cuts)], "times": [_packed(x) for x in np.split(times[order].astype(np.int32), cuts)],
                    "ends": ends.astype(np.int32), "ends_times": ends_times.astype(np.int32), "hashes": distinct.view(np.int64), "counts": counts.astype(np.int32)}], schema)
                number += 1

    schema = pa.schema([("batch", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("text", pa.binary()),
                        ("offsets", pa.list_(pa.int64())), ("runs", pa.list_(pa.binary())), ("times", pa.list_(pa.binary())),
                        ("ends", pa.list_(pa.int32())), ("ends_times", pa.list_(pa.int32())),
                        ("hashes", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])
    batches = stored(docs.withColumn("task", F.spark_partition_id()).mapInArrow(tidy(read), BATCHES), "words-of-batches")

    # The last three bytes of runs; there are at most 2**24 of these.
    short = (batches.select(F.explode(F.arrays_zip(F.col("ends").alias("run"), F.col("ends_times").alias("n"))).alias("end"))
             .groupBy("end.run").agg(F.sum("end.n").alias("n")).orderBy("run").toArrow())
    ends_of_runs = short["run"].to_numpy()
    by_short = probabilities(ends_of_runs, short["n"].to_numpy(), np.full(len(ends_of_runs), 1 / 256), range(3))

    def rate(part: pa.Table) -> pa.Table:
        asked = [_unpacked_runs(x.as_py()) for x in part["runs"]]
        runs, at = np.unique(np.concatenate(asked), return_inverse=True)
        times = np.bincount(at, np.concatenate([_unpacked(x.as_py(), np.int32) for x in part["times"]]), len(runs))
        p = probabilities(runs, times, by_short[np.searchsorted(ends_of_runs, runs & 0xFFFFFF)], range(3, ORDER + 1))
        logs = np.split(np.log10(p).astype(np.float32)[at], np.cumsum([len(x) for x in asked])[:-1])
        return pa.table({"batch": part["batch"], "part": part["part"], "logs": pa.array([_packed(x) for x in logs], pa.binary())})

    dealt = (batches.select("batch", F.posexplode(F.arrays_zip("runs", "times")).alias("part", "of")).select("batch", "part", "of.runs", "of.times")
             .where("length(runs) > 0"))
    rated = (dealt.groupBy("part").applyInArrow(rate, "batch long, part int, logs binary")
             .groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("part", "logs")))["logs"].alias("logs")))

    word = Window.partitionBy("hash")
    asked = (batches.select("batch", F.posexplode(F.arrays_zip(F.col("hashes").alias("hash"), F.col("counts").alias("n"))).alias("at", "word"))
             .select("batch", "at", "word.hash", "word.n"))
    found = stored(asked.withColumns({"count": F.sum("n").over(word), "here": F.max("batch").over(word) == F.col("batch")}).drop("hash"), "word-counts")
    ends = docs.where("not held_out").count()
    n_words, kinds = found.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("here") & (F.col("count") > 0))).first()
    total, kinds = n_words + ends, kinds + (ends > 0)

    def finish(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cost = np.log10(total + kinds + 1)
        for batch in rows:
            for r in range(batch.num_rows):
                offsets, held = batch["offsets"][r].values.to_numpy(), batch["held_out"][r].values
                data = np.frombuffer(pa.decompress(batch["text"][r].as_py(), int(offsets[-1]), "zstd", asbytes=True), np.uint8)
                distinct, index, n = _distinct_words(data, offsets)
                count, places = np.zeros(len(distinct)), batch["known"][r].values
                if places is not None:
                    count[places.field("at").to_numpy()] = places.field("count").to_numpy()
                own, first = count[index], np.append(0, np.cumsum(n))
                known, logs = (np.diff(np.append(0, np.cumsum(x))[first]) for x in (own > 0, np.log10(own + 1)))
                n = n.astype(np.int64) + 1
                # The texts have the runs that were asked for, in the order in which the answers come.
                score = _byte_scores(data, offsets, parts, np.concatenate([_unpacked(x.as_py(), np.float32) for x in batch["logs"][r].values]))
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"][r].values, held, pa.array(n), pa.array(known.astype(np.int64) + (ends > 0)),
                     pa.array(np.full(len(n), total, np.int64)), pa.array(logs + np.log10(ends + 1) - n * cost), pa.array(score)],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    known = found.where("count > 0").groupBy("batch").agg(F.collect_list(F.struct("at", "count")).alias("known"))
    return batches.select("batch", "doc_id", "held_out", "text", "offsets").join(rated, "batch").join(known, "batch", "left").mapInArrow(
        tidy(finish), "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Scores of every row of `documents`; a seventh of them is held out from training."""
    return scored(read_table(spark, table_dir, "documents"), TRAINING)
