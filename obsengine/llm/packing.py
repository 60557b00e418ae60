"""Best-fit packing of documents into training sequences, planned on length counts.

Documents are cut into pieces of at most 1024 tokens. How full sequences are
filled depends only on how many pieces there are of each length, so best fit
runs over these at most 1024 counts; each step places many equal pieces at
once and yields slots. Pieces then take slots by their rank within their length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsengine.llm.tables import read_table, stored
from obsengine.llm.words import tidy

CAPACITY = 1024
END = 2
#: How byte-level BPE splits a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space before a space: only then does a word's encoding depend on the word before.
_RUNS = "[\\s\\x{1c}-\\x{1f}\\x{85}\\p{Z}] "
#: Most words whose tokens a worker remembers.
REMEMBERED = 300_000


class Tokens:
    """Token ids of whole texts by a byte-level BPE vocabulary file of the `tokenizers` library.

    Texts are cut at single spaces and every distinct word is encoded once.
    The file's added tokens, such as <|endoftext|>, have their own ids in texts.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            file = json.load(f)
        vocabulary, added = file["model"]["vocab"], {t["content"]: t["id"] for t in file["added_tokens"]}
        # The file writes each byte as a printable character: its own, or one from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in word): i for word, i in vocabulary.items() if all(c in byte for c in word)}
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        self.known: dict[str, np.ndarray] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.encoding.encode(text, allowed_special="all"), np.uint32)

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text of an array without nulls."""
        whole = pc.match_substring_regex(texts, _RUNS).to_pylist()
        words = pc.split_pattern(texts, " ")
        distinct = words.flatten().dictionary_encode()
        index, known = distinct.indices.to_numpy(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        table = []
        for word in distinct.dictionary.to_pylist():
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.encode(" " + word)
            table.append(ids)
        sizes = np.fromiter(map(len, table), np.int64, len(table))
        flat, begins = np.concatenate([*table, np.zeros(0, np.uint32)]), np.cumsum(sizes) - sizes
        at = words.offsets.to_numpy() - words.offsets[0].as_py()
        for k, odd in enumerate(whole):
            if odd:
                yield self.encode(texts[k].as_py())
                continue
            own = index[at[k]:at[k + 1]]
            head = self.encode(distinct.dictionary[int(own[0])].as_py())
            n = sizes[own[1:]]
            places = np.repeat(begins[own[1:]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            yield np.concatenate([head, flat[places]])


_tokens: dict[str, Tokens] = {}


def tokens(path: str) -> Tokens:
    """The vocabulary at `path`, read once per worker."""
    if path not in _tokens:
        _tokens[path] = Tokens(path)
    return _tokens[path]


PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"


def pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of at most 1024 tokens of every row; the first one takes what the others leave.

    `task` and `place` number the pieces of a length within a task.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(CAPACITY + 1, np.int64)
        for batch in batches:
            for part in (batch.slice(i, 2000) for i in range(0, batch.num_rows, 2000)):
                rows = []
                texts = part["text"].cast(pa.large_string()).fill_null("")
                for doc, task, ids in zip(part["doc_id"].to_pylist(), part["task"].to_pylist(), tokens(tokenizer).encode_all(texts)):
                    ids = np.append(ids, np.uint32(END)).astype("<u4")
                    start, end = 0, len(ids) % CAPACITY or CAPACITY
                    piece = 0
                    while start < len(ids):
                        rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end].tobytes()), task, int(count[end - start])))
                        count[end - start] += 1
                        start, end, piece = end, end + CAPACITY, piece + 1
                names = [c.split()[0] for c in PIECES.split(", ")]
                kinds = [pa.int32() if c.endswith(" int") else pa.int64() for c in PIECES.split(", ")]
                columns = list(zip(*rows)) or [()] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.spark_partition_id().alias("task")).mapInArrow(tidy(cut), PIECES)


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Best fit, longest pieces first, over counts of pieces by length.

    Returns slots (length, first rank, number, first sequence, offset): pieces
    of that length from that rank on go to as many sequences from that one on.
    Equal sequences are handled together, so the number of slots depends on the
    different lengths, not on the number of pieces.
    """
    slots, made = [], 0
    rooms: list[int] = []  # free space that some sequences have, in order
    runs: dict[int, list[tuple[int, int]]] = {}  # those sequences, as (first, number)

    def leave(room: int, first: int, number: int) -> None:
        if room:
            if room not in runs:
                runs[room] = []
                insort(rooms, room)
            runs[room].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            new = at == len(rooms)
            room = capacity if new else rooms[at]
            # A sequence stays the best fit for the next equal piece until it has no room for it.
            fit = room // length
            number = -(-left // fit)
            if new:
                first, made = made, made + number
            else:
                first, there = runs[room].pop()
                if there > number:
                    runs[room].append((first + number, there - number))
                elif not runs[room]:
                    del runs[room], rooms[at]
                number = min(number, there)
            full, last = divmod(min(left, number * fit), fit)
            for k in range(fit):
                here = full + (k < last)
                if here:
                    slots.append((length, rank, here, first, capacity - room + k * length))
                    rank, left = rank + here, left - here
            leave(room - fit * length, first, full)
            if last:
                leave(room - last * length, first + full, 1)
    return slots


def packed(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Pieces of every row of `docs` (doc_id, text) with their sequence and offset there.

    Null texts are empty; an empty text is one piece, its end token. Rows that
    repeat are packed each. `tokenizer` is a path that every worker can read.
    """
    cut = stored(pieces(docs, tokenizer), "packing-pieces")
    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    ranks = by_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = np.array(plan(counts), np.int64).reshape(-1, 5)
    slots = slots[np.lexsort((slots[:, 1], slots[:, 0]))]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths and ranks in one number, so one search finds each piece's slot.
        keys = (slots[:, 0] << 50) + slots[:, 1]
        for batch in batches:
            rank = batch["before"].to_numpy() + batch["place"].to_numpy()
            own = slots[np.searchsorted(keys, (batch["length"].to_numpy() << 50) + rank, "right") - 1] if batch.num_rows else slots[:0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(own[:, 3] + rank - own[:, 1]), pa.array(own[:, 4])],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    out = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return cut.join(ranks, ["length", "task"]).select(*(c.split()[0] for c in PIECES.split(", ")[:5]), "place", "before").mapInArrow(place, out)


def tokenizer_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole `documents` table packed into sequences of 1024 tokens."""
    return packed(read_table(spark, table_dir, "documents"), tokenizer_path())


def packed_stage(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """`docs` packed into sequences of 1024 tokens."""
    return packed(docs, tokenizer_path())
