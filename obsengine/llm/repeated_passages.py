"""Removal of passages of 100 bytes or more that stand earlier in the same or another text.

Equal strings of 100 bytes hold equal anchors: the 40-byte part with the
smallest hash. Neighbouring strings mostly share their anchor and form a run.
Texts that are copies as a whole are settled first, then runs that are copies
as a whole. Single strings are hashed and compared only in the first copies of
runs whose anchor also stands in a run that differs, as at the edges of a copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, small, stored
from obsengine.llm.words import mix, text_bytes

LENGTH, ANCHOR = 100, 40
# A place holds, from the high bits down, the text's turn among rows that share a
# doc_id, the byte where a run starts, and the number of strings in the run.
TURN_BITS, START_BITS, COUNT_BITS = 42, 36, 6
_CODE = np.random.default_rng(99).integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Bytes of a text that are handled at once.
STEP = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


_UP, _DOWN = _powers(_BASE, STEP + LENGTH), _powers(_INVERSE, STEP + LENGTH)


def _hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """Hash of every string of `size` bytes, from running sums of coded bytes."""
    n = len(sums) - size
    return mix((sums[size:] - sums[:n]) * _DOWN[:n] + np.uint64(size))


#: Low bits of a part's hash that give way to its place, so the first of equal parts is the anchor.
_PLACE = np.uint64((1 << 21) - 1)


def _anchors(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For steps of a text: where it starts, running sums, and the hash and place of each string's anchor."""
    for begin in range(0, len(data) - LENGTH + 1, STEP):
        part = data[begin:begin + STEP + LENGTH - 1]
        sums = np.append(np.uint64(0), np.cumsum(_CODE[part] * _UP[:len(part)]))
        parts = _hashes(sums, ANCHOR)
        least, width, want = parts & ~_PLACE | np.arange(len(parts), dtype=np.uint64), 1, LENGTH - ANCHOR + 1
        while width < want:
            more = min(width, want - width)
            least, width = np.minimum(least[:len(least) - more], least[more:]), width + more
        place = (least & _PLACE).astype(np.int64)
        yield begin, sums, parts[place], place


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Anchor, hash and place of every run of strings that share an anchor.

    A run that repeats an earlier one of the same thousand texts is known to be
    a copy: it has no hash, and a number of its text stands in for its anchor,
    so that frequent passages do not gather in one task.
    """
    for batch in batches:
        for k in range(0, batch.num_rows, 1000):
            part = batch.slice(k, 1000)
            data, at = text_bytes(part["text"])
            anchors, spans, places, owners = ([np.zeros(0, t)] for t in (np.uint64, np.uint64, np.int64, np.int64))
            earliest = pc.sort_indices(part.select(["doc_id", "turn"]), [("doc_id", "ascending"), ("turn", "ascending")], null_placement="at_start")
            for i in earliest.to_pylist():
                a, b, turn = at[i], at[i + 1], part["turn"][i].as_py() << TURN_BITS
                for begin, sums, anchor, place in _anchors(data[a:b]):
                    start = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
                    count = np.diff(np.append(start, len(place)))
                    anchors.append(anchor[start])
                    spans.append(mix((sums[start + count + LENGTH - 1] - sums[start]) * _DOWN[start] + count.astype(np.uint64)))
                    places.append((start + begin << COUNT_BITS) + count + turn)
                    owners.append(np.full(len(start), i))
            anchors, spans, places = np.concatenate(anchors), np.concatenate(spans), np.concatenate(places)
            doc_ids = part["doc_id"].take(pa.array(np.concatenate(owners)))
            copy = np.ones(len(spans), bool)
            copy[np.unique(mix(anchors) + spans, return_index=True)[1]] = False
            texts = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)
            anchors[copy] = mix(texts[copy] + (places[copy] >> 20).view(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors.view(np.int64)), pa.array(spans.view(np.int64), mask=copy), doc_ids, pa.array(places)],
                ["anchor", "span", "doc_id", "place"])


def _starts(places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and number of strings of runs."""
    return places >> COUNT_BITS & (1 << START_BITS) - 1, places & (1 << COUNT_BITS) - 1


def _string_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash and place of every string of the given runs."""
    for batch in batches:
        for row in range(batch.num_rows):
            data, _ = text_bytes(batch["text"].slice(row, 1))
            start, count = _starts(np.sort(batch["places"][row].values.to_numpy()))
            cuts = np.searchsorted(start, np.arange(0, len(data) + STEP, STEP))
            for step, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())):
                if i == j:
                    continue
                begin, n = step * STEP, count[i:j]
                part = data[begin:begin + STEP + LENGTH - 1]
                sums = np.append(np.uint64(0), np.cumsum(_CODE[part] * _UP[:len(part)]))
                own = np.repeat(start[i:j] - begin - np.cumsum(n) + n, n) + np.arange(n.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix((sums[own + LENGTH] - sums[own]) * _DOWN[own]).view(np.int64)),
                     batch["doc_id"].take(pa.array(np.full(len(own), row))),
                     pa.array((own + begin << COUNT_BITS) + 1 + (batch["turn"][row].as_py() << TURN_BITS))], ["string", "doc_id", "place"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, texts = [], []
        data, at = text_bytes(batch["text"])
        for i, (a, b) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
            own, gone = data[a:b], np.zeros(b - a + 1, np.int64)
            starts = batch["places"][i].values
            if batch["copied"][i].as_py():
                gone[0] = 1
            elif starts is not None and len(starts):
                begins, count = _starts(starts.to_numpy())
                np.add.at(gone, begins, 1)
                np.add.at(gone, begins + count + LENGTH - 1, -1)
            gone = np.cumsum(gone)[:-1] > 0
            left = own[~gone].tobytes()
            spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            rows.append((b - a, int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
            texts.append(left.decode("utf-8", "ignore"))
        columns = list(zip(*rows)) or [(), (), (), ()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()), pa.array(texts, pa.string())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of `docs` (doc_id, text) without bytes of strings that start earlier elsewhere.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes),
    kept_sha256 (of the bytes left) and text (those bytes, without characters
    cut in half). Earlier means a smaller doc_id, or the same one and an
    earlier start; a null doc_id comes first. Rows that share a doc_id count
    as one text after another, ordered by a hash. Null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_id", F.xxhash64("text"))
    long = docs.where(F.octet_length("text") >= LENGTH)
    rows = stored(long.groupBy("text_id", "doc_id").agg(F.count("*").alias("n")), "repeats-rows")
    # Of equal texts only the first is searched; texts of one doc_id take turns.
    firsts = small(stored(rows.groupBy("text_id").agg(F.min(F.struct("doc_id"))["doc_id"].alias("first_id"))
                          .withColumn("turn", F.row_number().over(Window.partitionBy("first_id").orderBy("text_id")) - 1), "repeats-firsts"))
    texts = long.join(firsts, "text_id").where(F.col("doc_id").eqNullSafe(F.col("first_id")))

    here = F.struct("doc_id", "place")
    same_anchor, same_run = Window.partitionBy("anchor"), Window.partitionBy("anchor", "span")
    runs = (texts.select("text", "doc_id", "turn").mapInArrow(_run_rows, "anchor long, span long, doc_id long, place long")
            .withColumn("differ", F.min("span").over(same_anchor) < F.max("span").over(same_anchor))
            .withColumn("later", F.col("span").isNull() | (here > F.min(here).over(same_run))).where("later or differ"))
    runs = stored(runs.select("doc_id", "place", "later"), "repeats-runs")

    def per_text(places: DataFrame, name: str) -> DataFrame:
        """The places of each text, by text_id."""
        lists = places.groupBy("doc_id", F.shiftright("place", TURN_BITS).cast("int").alias("turn")).agg(F.collect_list("place").alias("places"))
        return stored(lists.join(firsts.withColumnRenamed("turn", "own"), F.col("doc_id").eqNullSafe(F.col("first_id")) & (F.col("turn") == F.col("own")))
                      .select("text_id", "places"), name)

    open_runs = per_text(runs.where("not later"), "repeats-open")
    strings = (texts.join(open_runs, "text_id").select("text", "doc_id", "turn", "places")
               .mapInArrow(_string_rows, "string long, doc_id long, place long")
               .withColumn("first", F.min(here).over(Window.partitionBy("string"))).where(here > F.col("first")))
    places = per_text(runs.where("later").select("doc_id", "place").union(strings.select("doc_id", "place")), "repeats-places")

    # Of rows that are equal in doc_id and text, one stays.
    twice = small(rows.where("n > 1").select("text_id").distinct())
    again = F.row_number().over(Window.partitionBy("text_id", "doc_id").orderBy(F.lit(0))) > 1
    marked = (docs.join(twice, "text_id", "left_anti").withColumn("again", F.lit(False))
              .unionByName(docs.join(twice, "text_id", "left_semi").withColumn("again", again)))
    return (marked.join(firsts, "text_id", "left").join(places, "text_id", "left")
            .select("doc_id", "text", "places", ((F.octet_length("text") >= LENGTH) & (F.col("again") | ~F.col("doc_id").eqNullSafe(F.col("first_id")))).alias("copied"))
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"))


def document_repeats(spark: SparkSession, table_dir: str) -> DataFrame:
    """What stays of every row of `documents` without passages that stand earlier."""
    return without_repeats(read_table(spark, table_dir, "documents")).drop("text")
